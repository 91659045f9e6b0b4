"""Named queries that score with, check and explain stored tree models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevkit.operators import forest_scoring, metrics
from sevkit.operators import nodes as N
from sevkit.plans import common, ingest_queries
from sevkit.plans.ingest_queries import blind_rows
from sevkit.session import scratch_path, ship_package
from sevkit.sources import sinks
from sevkit.sources.tables import read_table

SEVERITY_TREE, CLASS_TREE, STUMP = "sev_tree_a", "cls_tree_a", "sev_stump_a"
SEVERITY_FOREST, CLASS_FOREST = "sev_forest_a", "cls_forest_a"


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def _single_tree(spark: SparkSession, data_dir: str, model: str) -> dict[int, dict]:
    trees = N.collect_trees(N.model_nodes(_nodes(spark, data_dir), model, 0))
    if 0 not in trees:
        raise ValueError(f"model {model!r} has no tree 0")
    return trees[0]


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation scored by each stored single-tree model."""
    return predict_with_trees(common.obs(spark, data_dir), _nodes(spark, data_dir), (SEVERITY_TREE, CLASS_TREE, STUMP))


def predict_with_trees(rows: DataFrame, nodes: DataFrame, models: Sequence[str]) -> DataFrame:
    """(id, model_name, prediction) of each row by tree 0 of each model. Small trees are compiled
    into one expression; larger ones are walked in tasks, page by page if need be."""
    compiled, parts = [], []
    for name in models:
        tree = N.model_nodes(nodes, name, 0)
        if N.compiles(tree):
            compiled.append(F.struct(F.lit(name).alias("model_name"), N.tree_prediction(N.collect_trees(tree)[0]).alias("prediction")))
        else:
            parts.append(forest_scoring.mean_prediction(rows, tree).select("id", F.lit(name).alias("model_name"), "prediction"))
    if compiled:
        parts.append(rows.select("id", F.inline(F.array(*compiled))))
    return reduce(DataFrame.union, parts)


def forest_predict_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation scored by the stored regression forest (mean of trees)."""
    nodes, rows = N.model_nodes(_nodes(spark, data_dir), SEVERITY_FOREST), common.obs(spark, data_dir)
    if not N.compiles(nodes):
        return forest_scoring.mean_prediction(rows, nodes).withColumn("trees", F.col("trees").cast("int"))
    mean, count = N.forest_mean(N.collect_trees(nodes))
    return rows.select("id", mean.alias("prediction"), F.lit(count).cast("int").alias("trees"))


def forest_predict_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation scored by the stored classification forest (hard vote)."""
    nodes, rows = N.model_nodes(_nodes(spark, data_dir), CLASS_FOREST), common.obs(spark, data_dir)
    if not N.compiles(nodes):
        return forest_scoring.majority_vote(rows, nodes)
    vote = N.forest_vote(N.collect_trees(nodes))
    return rows.select("id", vote["cls"].cast("int").alias("prediction"), vote["votes"].cast("int").alias("votes"))


def node_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node of the stored single trees: rows, severity moments, impurities, majority."""
    rows = common.usable(spark, data_dir)
    parts = []
    for m in (SEVERITY_TREE, CLASS_TREE):
        model = N.model_nodes(_nodes(spark, data_dir), m, 0)
        tree = N.collect_trees(model)[0]
        parts.append(N.node_statistics(rows, N.tree_path(tree), model))
    return parts[0].unionByName(parts[1])


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-gain importances of the stored single trees."""
    nodes = _nodes(spark, data_dir).filter(F.col("model_name").isin(SEVERITY_TREE, CLASS_TREE))
    return N.importances(nodes.dropDuplicates(list(N.NODE_KEYS)), weighted=True)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-gain importances of the stored forests (and the stump)."""
    nodes = _nodes(spark, data_dir).filter(F.col("model_name").isin(SEVERITY_FOREST, CLASS_FOREST, STUMP))
    return N.importances(nodes.dropDuplicates(list(N.NODE_KEYS)), weighted=False)


def node_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure problems per stored tree."""
    return N.structure_check(_nodes(spark, data_dir))


PRUNE_SCHEMA = T.StructType([T.StructField("node_id", T.LongType()), T.StructField("is_leaf", T.BooleanType())])


def prune_nodes(nodes: DataFrame, alpha: float) -> DataFrame:
    """Weakest-link pruning of every (model, tree) in ``nodes``, one tree per group
    on the executors; returns model_name, tree_id, node_id, is_leaf."""
    cols = ["model_name", "tree_id", "node_id", "feature", "left_id", "right_id", "impurity", "weight"]

    def prune(key, pdf):
        import pandas as pd

        out = N.cost_complexity_prune(pdf, alpha)
        out.insert(0, "tree_id", key[1])
        out.insert(0, "model_name", key[0])
        return out if len(out) else pd.DataFrame(columns=["model_name", "tree_id", "node_id", "is_leaf"])

    schema = "model_name string, tree_id int, node_id bigint, is_leaf boolean"
    ship_package(nodes.sparkSession)
    return nodes.select(*cols).groupBy("model_name", "tree_id").applyInPandas(prune, schema)


def prune_given_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes kept by cost-complexity pruning of the stored severity tree at alpha 1."""
    model = N.model_nodes(_nodes(spark, data_dir), SEVERITY_TREE, 0)
    return prune_nodes(model, 1.0).select("node_id", "is_leaf")


def blind_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(i, pred_gi, pred_yi) for every parsed blind observation."""
    sev = N.tree_prediction(_single_tree(spark, data_dir, SEVERITY_TREE))
    cls = N.tree_prediction(_single_tree(spark, data_dir, CLASS_TREE))
    return blind_rows(spark, data_dir).select(
        F.col("id").alias("i"), sev.alias("pred_gi"), cls.cast("int").alias("pred_yi")
    )


def score_blind_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score blind rows with the stored trees, write the prediction CSV, return it."""
    out = scratch_path(spark, "blind-tree")
    preds = blind_predictions(spark, data_dir)
    sinks.write_predictions(preds, out)
    schema = "i bigint, pred_gi double, pred_yi int"
    return spark.read.schema(schema).option("header", True).csv(out)


def blind_accuracy(preds: DataFrame, truth: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one-row coverage and accuracy summary, per-class report of matched ids)."""
    p = preds.select(F.col("i").alias("id"), F.col("pred_yi").alias("pred_label")).dropDuplicates(["id"])
    t = truth.select("id", "label").withColumn("_t", F.lit(1))
    both = p.withColumn("_p", F.lit(1)).join(t, "id", "full")
    summary = both.agg(
        F.count(F.col("_p")).alias("scored"),
        F.count(F.col("_t")).alias("truth_rows"),
        F.count(F.when(F.col("_p").isNotNull() & F.col("_t").isNotNull(), F.lit(1))).alias("matched"),
        F.count(F.when(F.col("_t").isNull(), F.lit(1))).alias("scored_only"),
        F.count(F.when(F.col("_p").isNull(), F.lit(1))).alias("truth_only"),
        F.count(F.when(F.col("label") == F.col("pred_label"), F.lit(1))).alias("correct"),
    )
    summary = summary.select(
        "*",
        F.when(F.col("matched") > 0, F.col("correct") / F.col("matched")).alias("accuracy"),
        (F.col("scored") == F.col("truth_rows")).alias("counts_agree"),
    )
    matched = both.filter(F.col("_p").isNotNull() & F.col("_t").isNotNull()).withColumn("run_id", F.lit(0))
    report = metrics.classification_report(matched, keys=("run_id",)).drop("run_id")
    return summary, report


def blind_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-tree blind classes against the true classes, matched by id; the
    accuracy (as a percentage) and the per-class report are written as files."""
    summary, report = blind_accuracy(blind_predictions(spark, data_dir), read_table(spark, data_dir, "blind_truth"))
    sinks.write_report(summary, report, scratch_path(spark, "blind-report"))
    return summary


def blind_severity_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored severity tree against the severities shipped in the blind files."""
    sev = N.tree_prediction(_single_tree(spark, data_dir, SEVERITY_TREE))
    rows = blind_rows(spark, data_dir).select("layout", "severity", sev.alias("pred_gi"))
    err = F.when(F.col("severity").isNotNull(), F.col("severity") - F.col("pred_gi"))
    aggs = [
        F.count("severity").alias("pairs"),
        F.count(F.when(F.col("severity").isNull(), F.lit(1))).alias("skipped"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    ]
    per_layout = rows.groupBy("layout").agg(*aggs)
    overall = rows.agg(*aggs).select(F.lit("all").alias("layout"), "*")
    grid = spark.createDataFrame([("full",), ("reduced",)], "layout string")
    per_layout = grid.join(per_layout, "layout", "left").select(
        "layout",
        F.coalesce("pairs", F.lit(0)).alias("pairs"),
        F.coalesce("skipped", F.lit(0)).alias("skipped"),
        "rmse",
        "mae",
    )
    return per_layout.unionByName(overall)


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten and last five blind predictions by id, each once, with position."""
    preds = blind_predictions(spark, data_dir)
    total = preds.count()
    head = preds.orderBy("i").limit(10)
    tail = preds.orderBy(F.desc("i")).limit(5)
    # Both sides hold at most 15 rows; the windows number those rows only.
    head = head.withColumn("position", F.row_number().over(Window.orderBy("i")).cast("bigint"))
    tail = tail.withColumn(
        "position", (F.lit(total) - F.row_number().over(Window.orderBy(F.desc("i"))) + 1).cast("bigint")
    )
    return head.unionByName(tail).dropDuplicates(["i"])


# ---------------------------------------------------------------- oracle SQL
# The same results in DuckDB SQL over views named like the tables. Routing is a
# recursive walk: every (row, model, tree, node) on a row's path, starting at
# node 0, going left when the feature value is <= threshold, else right (also
# when the value is null), until a node without a feature. A path that reaches a
# child the table does not hold ends there with a null prediction.

_VALUE_SQL = "CASE n.feature WHEN 'qpa' THEN w.qpa WHEN 'pulse' THEN w.pulse WHEN 'resp' THEN w.resp END"


def route_sql(rows_sql: str, model_filter: str) -> str:
    """CTEs ``nodes_``, ``walk`` (every node on each path) and ``leaf`` (the end of
    each path) for the rows of ``rows_sql`` (id, qpa, pulse, resp) and the trees
    picked by ``model_filter``. Follow with a SELECT; start the query with
    ``WITH RECURSIVE``."""
    return f"""
nodes_ AS (SELECT DISTINCT model_name, tree_id, node_id, depth, feature, threshold, left_id, right_id, prediction
           FROM tree_nodes WHERE {model_filter}),
walk AS (
  SELECT r.id, r.qpa, r.pulse, r.resp, t.model_name, t.tree_id, CAST(0 AS BIGINT) AS node_id
  FROM ({rows_sql}) r, (SELECT DISTINCT model_name, tree_id FROM nodes_) t
  UNION ALL
  SELECT w.id, w.qpa, w.pulse, w.resp, w.model_name, w.tree_id,
         CASE WHEN {_VALUE_SQL} <= n.threshold THEN n.left_id ELSE n.right_id END
  FROM walk w JOIN nodes_ n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NOT NULL),
leaf AS (
  SELECT w.id, w.model_name, w.tree_id, n.node_id, n.prediction
  FROM walk w LEFT JOIN nodes_ n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.node_id IS NULL OR n.feature IS NULL)"""


_SINGLE_TREES = "model_name IN ('sev_tree_a', 'cls_tree_a', 'sev_stump_a') AND tree_id = 0"

TREE_PREDICT_SQL = f"""WITH RECURSIVE {route_sql("SELECT id, qpa, pulse, resp FROM vital_obs", _SINGLE_TREES)}
SELECT id, model_name, prediction FROM leaf"""

FOREST_PREDICT_MEAN_SQL = f"""WITH RECURSIVE {route_sql("SELECT id, qpa, pulse, resp FROM vital_obs", "model_name = 'sev_forest_a'")}
SELECT id, avg(prediction) AS prediction, CAST(count(*) AS INTEGER) AS trees FROM leaf GROUP BY id"""

FOREST_PREDICT_VOTE_SQL = f"""WITH RECURSIVE {route_sql("SELECT id, qpa, pulse, resp FROM vital_obs", "model_name = 'cls_forest_a'")},
v AS (SELECT id, CAST(prediction AS INTEGER) AS cls, count(*) AS votes, min(tree_id) AS first_tree
      FROM leaf WHERE prediction IS NOT NULL GROUP BY id, cls),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY votes DESC, first_tree) AS rk FROM v)
         WHERE rk = 1)
SELECT o.id, best.cls AS prediction, CAST(best.votes AS INTEGER) AS votes FROM vital_obs o LEFT JOIN best USING (id)"""

NODE_STATISTICS_SQL = f"""WITH RECURSIVE {route_sql(common.USABLE_SQL, "model_name IN ('sev_tree_a', 'cls_tree_a') AND tree_id = 0")},
on_path AS (SELECT w.model_name, w.node_id, u.severity, u.label FROM walk w JOIN ({common.USABLE_SQL}) u USING (id)),
tot AS (SELECT model_name, node_id, count(*) AS n, avg(severity) AS m, var_pop(severity) AS v FROM on_path GROUP BY ALL),
cls AS (SELECT model_name, node_id, label, count(*) AS c FROM on_path GROUP BY ALL),
mix AS (SELECT cls.model_name, cls.node_id, 1 - sum((c / n) * (c / n)) AS gini,
               -sum((c / n) * log2(c / n + 1e-10)) AS entropy, first(label ORDER BY c DESC, label) AS majority
        FROM cls JOIN tot USING (model_name, node_id) GROUP BY ALL)
SELECT n.model_name, n.node_id, n.depth, coalesce(tot.n, 0) AS rows, tot.m AS severity_mean,
       coalesce(tot.v, 0) AS severity_var, coalesce(mix.gini, 0) AS gini, coalesce(mix.entropy, 0) AS entropy,
       CAST(mix.majority AS INTEGER) AS majority_label
FROM nodes_ n LEFT JOIN tot USING (model_name, node_id) LEFT JOIN mix USING (model_name, node_id)"""


def _importance_sql(models: str, contribution: str) -> str:
    return f"""
WITH n AS (SELECT DISTINCT * FROM tree_nodes WHERE model_name IN ({models})),
g AS (SELECT m.model_name, f.feature FROM (SELECT DISTINCT model_name FROM n) m,
             (VALUES ('qpa'), ('pulse'), ('resp')) f(feature)),
raw AS (SELECT g.model_name, g.feature, coalesce(sum({contribution}), 0) AS r
        FROM g LEFT JOIN n ON n.model_name = g.model_name AND n.feature = g.feature GROUP BY ALL),
t AS (SELECT *, CASE WHEN sum(r) OVER (PARTITION BY model_name) = 0 THEN 0.0
                     ELSE r / sum(r) OVER (PARTITION BY model_name) END AS importance FROM raw)
SELECT model_name, feature, importance,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature) AS INTEGER) AS rank
FROM t"""


TREE_IMPORTANCE_SQL = _importance_sql("'sev_tree_a', 'cls_tree_a'", "n.weight * n.gain")
FOREST_IMPORTANCE_SQL = _importance_sql("'sev_forest_a', 'cls_forest_a', 'sev_stump_a'", "n.gain")

NODE_TABLE_CHECK_SQL = """
WITH n AS (SELECT DISTINCT * FROM tree_nodes),
refs AS (SELECT model_name, tree_id, node_id AS parent, depth AS pdepth, unnest([left_id, right_id]) AS child
         FROM n WHERE feature IS NOT NULL),
ref_ok AS (SELECT r.model_name, r.tree_id, r.parent,
                  min(CASE WHEN r.child IS NOT NULL AND c.depth = r.pdepth + 1 THEN 1 ELSE 0 END) AS ok, count(*) AS refs
           FROM refs r LEFT JOIN n c ON c.model_name = r.model_name AND c.tree_id = r.tree_id AND c.node_id = r.child
           GROUP BY ALL),
par AS (SELECT model_name, tree_id, child AS node_id, count(*) AS parents FROM refs WHERE child IS NOT NULL GROUP BY ALL),
f AS (SELECT n.*, CASE WHEN n.feature IS NULL
                       THEN n.threshold IS NOT NULL OR n.left_id IS NOT NULL OR n.right_id IS NOT NULL OR n.gain IS NOT NULL
                       ELSE coalesce(o.ok, 0) = 0 OR coalesce(o.refs, 0) < 2 END
                  OR (n.node_id <> 0 AND coalesce(p.parents, 0) <> 1) AS bad
      FROM n LEFT JOIN ref_ok o ON o.model_name = n.model_name AND o.tree_id = n.tree_id AND o.parent = n.node_id
             LEFT JOIN par p ON p.model_name = n.model_name AND p.tree_id = n.tree_id AND p.node_id = n.node_id),
g AS (SELECT model_name, tree_id, count(*) AS nodes, count(*) FILTER (WHERE feature IS NULL) AS leaves,
             CAST(max(depth) AS INTEGER) AS max_depth,
             count(*) FILTER (WHERE bad) + CASE WHEN count(*) FILTER (WHERE node_id = 0 AND depth = 0) = 0 THEN 1 ELSE 0 END
               AS problems
      FROM f GROUP BY ALL)
SELECT model_name, tree_id, nodes, leaves, max_depth, problems, problems = 0 AS valid FROM g"""

_BLIND_SQL = "SELECT id, qpa, pulse, resp, severity, layout FROM (" + ingest_queries.INGEST_BLIND_LINES_SQL + ")"

_BLIND_SCORED_SQL = f"""WITH RECURSIVE b AS ({_BLIND_SQL}),
{route_sql("SELECT id, qpa, pulse, resp FROM b", "model_name IN ('sev_tree_a', 'cls_tree_a') AND tree_id = 0")},
scored AS (SELECT id AS i, max(prediction) FILTER (WHERE model_name = 'sev_tree_a') AS pred_gi,
                  CAST(max(prediction) FILTER (WHERE model_name = 'cls_tree_a') AS INTEGER) AS pred_yi
           FROM leaf GROUP BY id)"""

SCORE_BLIND_TREE_JOB_SQL = f"{_BLIND_SCORED_SQL}\nSELECT i, pred_gi, pred_yi FROM scored"

BLIND_ACCURACY_REPORT_SQL = f"""{_BLIND_SCORED_SQL},
j AS (SELECT s.i, s.pred_yi, t.id AS tid, t.label FROM scored s FULL JOIN blind_truth t ON s.i = t.id)
SELECT count(i) AS scored, count(tid) AS truth_rows, count(*) FILTER (WHERE i IS NOT NULL AND tid IS NOT NULL) AS matched,
       count(*) FILTER (WHERE tid IS NULL) AS scored_only, count(*) FILTER (WHERE i IS NULL) AS truth_only,
       count(*) FILTER (WHERE pred_yi = label) AS correct,
       CASE WHEN count(*) FILTER (WHERE i IS NOT NULL AND tid IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE pred_yi = label) / count(*) FILTER (WHERE i IS NOT NULL AND tid IS NOT NULL) END
         AS accuracy,
       count(i) = count(tid) AS counts_agree
FROM j"""

BLIND_SEVERITY_RMSE_SQL = f"""{_BLIND_SCORED_SQL},
p AS (SELECT b.layout, b.severity, s.pred_gi, b.severity - s.pred_gi AS e FROM b JOIN scored s ON s.i = b.id),
agg AS (SELECT layout, count(severity) AS pairs, count(*) FILTER (WHERE severity IS NULL) AS skipped,
               sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae FROM p GROUP BY layout
        UNION ALL
        SELECT 'all', count(severity), count(*) FILTER (WHERE severity IS NULL), sqrt(avg(e * e)), avg(abs(e)) FROM p)
SELECT l.layout, coalesce(a.pairs, 0) AS pairs, coalesce(a.skipped, 0) AS skipped, a.rmse, a.mae
FROM (VALUES ('full'), ('reduced'), ('all')) l(layout) LEFT JOIN agg a USING (layout)"""

PREDICTION_PREVIEW_SQL = f"""{_BLIND_SCORED_SQL},
r AS (SELECT *, row_number() OVER (ORDER BY i) AS position, row_number() OVER (ORDER BY i DESC) AS back FROM scored)
SELECT i, pred_gi, pred_yi, position FROM r WHERE position <= 10 OR back <= 5"""
