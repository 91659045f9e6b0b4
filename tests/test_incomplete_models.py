"""Jobs over stored models and rows that lack parts."""

from sevkit.plans import model_queries


def test_pruning_a_tree_with_an_absent_child(spark, odd_dir):
    tree = spark.read.parquet(f"{odd_dir}/tree_nodes.parquet").where("model_name = 'sev_tree_a' and tree_id = 0")
    ids = {r["node_id"] for r in tree.collect()}
    kept = model_queries.prune_given_tree(spark, odd_dir).collect()
    assert kept and {r["node_id"] for r in kept} <= ids
    assert len({r["node_id"] for r in kept}) == len(kept)
