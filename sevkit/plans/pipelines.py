"""The three end-to-end jobs: single trees, forests and the severity network.

Each job loads the labeled table, splits it, fits its models as distributed
jobs, evaluates and explains them, and returns a summary DataFrame with one
``(section, name, value)`` row per figure. Files a job writes (prediction
files, reports) go to a fresh folder below the shared checkpoint root, whose
path is a summary row of its own (``value`` null, the path in ``name``).

Only model-sized results reach the driver: node tables of bounded depth,
network weights, and one-row metric tables.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevkit import FEATURES
from sevkit.functions.classes import classify_by_thresholds
from sevkit.operators import metrics, mlp, profile, sampling
from sevkit.operators import nodes as N
from sevkit.operators.grower import TreeConfig, grow
from sevkit.operators.prepare import select_model_columns
from sevkit.plans import common, forest_queries, mlp_queries, model_queries, tree_queries
from sevkit.plans.ingest_queries import blind_rows
from sevkit.plans.mlp_queries import shapley_values
from sevkit.session import scratch_path
from sevkit.sources import sinks
from sevkit.sources.tables import labeled_rows, read_table, usable_rows

SUMMARY_SCHEMA = "section string, name string, value double"

# The single-tree job's presets: severity regressor and class tree.
TREE_REGRESSOR = TreeConfig(task="regression", criterion="variance", max_depth=7, min_split=2, min_leaf=10,
                            min_weighted_decrease=0.001)
TREE_REGRESSOR_LEAVES, TREE_REGRESSOR_ALPHA = 30, 0.01
TREE_CLASSIFIER = TreeConfig(task="classification", criterion="gini", max_depth=7, min_split=2, min_leaf=5)
TREE_CLASSIFIER_ALPHA = 0.001


class Summary:
    """Collects (section, name, value) rows and stage times."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self._t = time.perf_counter()

    def add(self, section: str, name: str, value) -> None:
        self.rows.append((section, name, None if value is None else float(value)))

    def add_row(self, section: str, row, names) -> None:
        for n in names:
            self.add(section, n, row[n])

    def stage(self, name: str) -> None:
        now = time.perf_counter()
        self.add("stage_seconds", name, now - self._t)
        self._t = now

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, SUMMARY_SCHEMA)


def trim_tree(nodes: pd.DataFrame, max_leaves: int | None, alpha: float) -> dict[int, dict]:
    """A grown single tree (model-sized frame) after the best-first leaf cap and
    weakest-link pruning, as a {node_id: node} dict ready to compile."""
    frame = nodes.copy()
    if max_leaves:
        kept = N.best_first_cap(frame, max_leaves)
        frame = frame[frame["node_id"].isin(kept)].copy()
        cut = ~frame["left_id"].isin(kept)
        frame.loc[cut, "feature"] = None
    pruned = N.cost_complexity_prune(frame, alpha)
    frame = frame.merge(pruned, on="node_id")
    tree = {}
    for r in frame.to_dict("records"):
        if r["is_leaf"]:
            r["feature"] = None
        tree[int(r["node_id"])] = r
    return tree


def _grown_frame(nodes: DataFrame) -> pd.DataFrame:
    # A depth-limited single tree: at most 2**(depth + 1) - 1 nodes.
    return nodes.select(
        "node_id", "depth", "feature", "threshold", "left_id", "right_id", "weight", "impurity", "gain", "prediction"
    ).toPandas()


def _tree_importance_rows(summary: Summary, tree: dict[int, dict], section: str) -> None:
    raw = {f: 0.0 for f in FEATURES}
    for r in tree.values():
        if r["feature"] is not None:
            raw[r["feature"]] += float(r["gain"]) * float(r["weight"])
    total = sum(raw.values())
    for f in FEATURES:
        summary.add(section, f"importance_{f}", raw[f] / total if total else 0.0)


def tree_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-tree job: plain 70/30 split for severity, stratified 70/30 split for
    the class, fit both trees (leaf cap and pruning as the presets say; balanced
    class weights for the class tree), evaluate
    on the held-out rows, rank features, score the blind files, write the
    prediction file, compute the learning curve and summarise."""
    s = Summary()
    out = scratch_path(spark, "tree-run")
    s.add("files", out, None)
    obs = select_model_columns(read_table(spark, data_dir, "vital_obs"))
    usable = usable_rows(obs)
    reg_split = sampling.holdout_split(usable, common.HOLDOUT_FRACTION, common.HOLDOUT_SEED)
    cls_split = sampling.stratified_split(labeled_rows(obs), 0.3, 42)
    s.stage("load_and_split")

    reg_rows = reg_split.select(F.lit(0).alias("key"), "id", *FEATURES, "severity",
                                F.when(F.col("split") == "train", 1).otherwise(0).alias("w"))
    reg_tree = trim_tree(_grown_frame(grow(reg_rows, TREE_REGRESSOR).nodes), TREE_REGRESSOR_LEAVES,
                         TREE_REGRESSOR_ALPHA)
    # Balanced class weights from the training rows (one row per class): they
    # weigh impurities and predictions, while the row minimums still count rows.
    class_weights = profile.balanced_class_weights(cls_split.filter(F.col("split") == "train"))
    train = F.col("split") == "train"
    cls_rows = cls_split.join(F.broadcast(class_weights.select("label", F.col("weight").alias("_cw"))), "label", "left")
    cls_rows = cls_rows.select(F.lit(0).alias("key"), "id", *FEATURES, "label",
                               F.when(train, F.col("_cw")).otherwise(0.0).alias("w"),
                               F.when(train, 1).otherwise(0).alias("c"))
    cls_tree = trim_tree(_grown_frame(grow(cls_rows, TREE_CLASSIFIER, count="c").nodes), None, TREE_CLASSIFIER_ALPHA)
    s.add("regressor", "leaves", sum(1 for r in reg_tree.values() if r["feature"] is None))
    s.add("classifier", "leaves", sum(1 for r in cls_tree.values() if r["feature"] is None))
    s.stage("fit")

    sev = N.tree_prediction(reg_tree, 1)
    klass = N.tree_prediction(cls_tree, 1).cast("int")
    val_reg = reg_split.filter(F.col("split") == "validation").select(
        F.lit(0).alias("run_id"), "id", "severity", sev.alias("pred_severity"))
    s.add_row("regressor", metrics.regression_metrics(val_reg).first(), ["pairs", "rmse", "mae", "r2"])
    val_cls = cls_split.filter(F.col("split") == "validation").select(
        F.lit(0).alias("run_id"), "id", "label", klass.alias("pred_label"))
    s.add_row("classifier", metrics.accuracy(val_cls).first(), ["rows", "accuracy"])
    report = metrics.classification_report(val_cls)
    for r in report.collect():  # classes x 4 figures
        s.add("classifier_report", f"{r['name']}_f1", r["f1"])
    sinks.write_table(metrics.confusion_matrix(val_cls), f"{out}/confusion_matrix")
    _tree_importance_rows(s, reg_tree, "regressor")
    _tree_importance_rows(s, cls_tree, "classifier")
    s.stage("evaluate_and_explain")

    blind = blind_rows(spark, data_dir).select("id", "severity", sev.alias("pred_gi"), klass.alias("pred_yi"))
    sinks.write_predictions(blind.select(F.col("id").alias("i"), "pred_gi", "pred_yi"), f"{out}/blind_predictions")
    blind_pairs = blind.select(F.lit(0).alias("run_id"), "id", "severity", F.col("pred_gi").alias("pred_severity"))
    s.add_row("blind", metrics.regression_metrics(blind_pairs).first(), ["pairs", "rmse"])
    s.stage("score_blind")

    # Curves for both tasks with the presets' growth rules (the leaf cap, pruning
    # and class weights belong to the final fits, not to the 100 curve refits).
    reg_folds = sampling.kfold_assignment(usable, common.FOLDS, common.FOLD_SEED)
    for r in tree_queries.curve(reg_folds, TREE_REGRESSOR, "severity").orderBy("step").collect():  # ten steps
        s.add("learning_curve_regressor", f"step_{r['step']}_train_rmse", r["train_rmse"])
        s.add("learning_curve_regressor", f"step_{r['step']}_val_rmse", r["val_rmse"])
    cls_folds = sampling.stratified_kfold_assignment(labeled_rows(obs), common.FOLDS, common.FOLD_SEED)
    for r in tree_queries.curve(cls_folds, TREE_CLASSIFIER, "label").orderBy("step").collect():  # ten steps
        s.add("learning_curve_classifier", f"step_{r['step']}_train_accuracy", r["train_accuracy"])
        s.add("learning_curve_classifier", f"step_{r['step']}_val_accuracy", r["val_accuracy"])
    s.stage("learning_curves")
    return s.frame(spark)


def forest_experiment_run(spark: SparkSession, data_dir: str, cross_validate: bool = True) -> DataFrame:
    """Forest job: profile the table, stratified 80/20 split, fit the regression
    and classification forest presets with held-out rows scored by every tree,
    evaluate (mean and hard vote), cross-validate both forests on the whole table,
    compute plain-gain importances, and summarise with stage times."""
    s = Summary()
    obs = select_model_columns(read_table(spark, data_dir, "vital_obs"))
    for r in profile.class_distribution(obs).collect():  # one row per class
        s.add("profile", f"class_{r['label']}_rows", r["count"])
    split = sampling.stratified_split(labeled_rows(obs), common.FOREST_FRACTION,
                                      common.FOREST_SEED)
    prof = profile.dataset_profile(obs, split.filter(F.col("severity").isNotNull()))
    for r in prof.collect():  # one row per scope
        s.add("profile", f"{r['scope']}_rows", r["rows"])
        s.add("profile", f"{r['scope']}_severity_mean", r["severity_mean"])
    s.stage("profile_and_split")

    train = split.filter(F.col("split") == "train")
    val = split.filter(F.col("split") == "validation")
    reg = grow(forest_queries.forest_rows(train.filter(F.col("severity").isNotNull()), forest_queries.REGRESSOR_TREES,
                                          forest_queries.REGRESSOR_SEED, "severity",
                                          val.filter(F.col("severity").isNotNull())),
               forest_queries.FOREST_REGRESSOR, training_leaves=False)
    mean = forest_queries.forest_mean_of_scored(reg).join(val.select("id", "severity"), "id")
    pairs = mean.select(F.lit(0).alias("run_id"), "id", "severity", F.col("prediction").alias("pred_severity"))
    s.add_row("regressor", metrics.regression_metrics(pairs).first(), ["pairs", "rmse", "mae", "r2"])
    s.add("regressor", "nodes", reg.nodes.count())
    s.stage("fit_regressor")

    clf = grow(forest_queries.forest_rows(train, forest_queries.CLASSIFIER_TREES, forest_queries.CLASSIFIER_SEED,
                                          "label", val), forest_queries.FOREST_CLASSIFIER, training_leaves=False)
    voted = forest_queries.forest_vote_of_scored(clf).join(val.select("id", "label"), "id")
    val_cls = voted.select(F.lit(0).alias("run_id"), "id", "label", F.col("prediction").alias("pred_label"))
    s.add_row("classifier", metrics.accuracy(val_cls).first(), ["rows", "accuracy"])
    for r in metrics.classification_report(val_cls).collect():
        s.add("classifier_report", f"{r['name']}_f1", r["f1"])
    s.stage("fit_classifier")

    for name, grown in (("regressor", reg), ("classifier", clf)):
        imp = N.importances(grown.nodes.withColumn("model_name", F.lit(name)), weighted=False)
        for r in imp.collect():  # three features
            s.add(name, f"importance_{r['feature']}", r["importance"])
    s.stage("importances")

    if cross_validate:
        for r in forest_queries.cv_forests(spark, data_dir).where("fold is null").collect():  # one row per task
            name = "regressor" if r["task"] == "regression" else "classifier"
            s.add(name, "cv_mean", r["score"])
            s.add(name, "cv_std", r["score_std"])
        s.stage("cross_validate")
    return s.frame(spark)


def mlp_severity_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network job: plain 80/20 split, training-row moments, the preset network
    with early stopping, class cuts fitted on training rows, validation metrics
    and classes, exact Shapley values, blind scoring with the fitted cuts (the
    formatted file), and accuracy against the blind truth matched by id."""
    s = Summary()
    out = scratch_path(spark, "mlp-run")
    s.add("files", out, None)
    split = common.holdout(spark, data_dir, common.MLP_HOLDOUT_FRACTION)
    train = split.filter(F.col("split") == "train")
    val = split.filter(F.col("split") == "validation")
    s.stage("split")

    fit = mlp_queries.fit_preset(spark, data_dir)
    net = fit.network
    best = fit.history[fit.history["is_best"]].iloc[0]
    s.add("training", "epochs", len(fit.history))
    s.add("training", "best_epoch", best["epoch"])
    s.add("training", "best_val_loss", best["val_loss"])
    sinks.write_table(spark.createDataFrame(mlp.network_rows(net), mlp.LAYER_SCHEMA), f"{out}/layers")
    sinks.write_table(spark.createDataFrame(mlp.norm_rows(net), mlp.NORM_SCHEMA), f"{out}/norm")
    s.stage("train")

    cuts = {r["boundary"]: r["threshold"] for r in profile.class_thresholds(train).collect()}  # three rows
    for b in (1, 2, 3):
        s.add("cuts", f"t{b}", cuts[b])
    lit = lambda v: F.lit(v).cast("double")
    pred = mlp.predict_column(net)
    scored = val.select(F.lit(0).alias("run_id"), "id", "severity", "label", pred.alias("pred_severity"))
    scored = scored.withColumn(
        "pred_label", classify_by_thresholds(F.col("pred_severity"), lit(cuts[1]), lit(cuts[2]), lit(cuts[3])))
    s.add_row("validation", metrics.regression_metrics(scored).first(), ["pairs", "rmse", "mae", "r2"])
    s.add_row("validation", metrics.accuracy(scored).first(), ["accuracy"])
    s.stage("validate")

    usable = common.usable(spark, data_dir)
    shap = shapley_values(sampling.hash_sample(usable, mlp_queries.EXPLAIN_ROWS, 42, "explain"),
                          sampling.hash_sample(usable, 100, 42, "sample"), net)
    for r in shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("m")).collect():  # three features
        s.add("shap", f"mean_abs_{r['feature']}", r["m"])
    s.stage("explain")

    blind = blind_rows(spark, data_dir).select(F.col("id").alias("i"), pred.alias("gravid"))
    blind = blind.withColumn("classe", classify_by_thresholds(F.col("gravid"), lit(cuts[1]), lit(cuts[2]), lit(cuts[3])))
    sinks.write_formatted_predictions(blind, f"{out}/blind_predictions")
    truth = read_table(spark, data_dir, "blind_truth")
    summary, report = model_queries.blind_accuracy(blind.select("i", F.col("classe").alias("pred_yi")), truth)
    row = summary.first()
    s.add_row("blind", row, ["scored", "truth_rows", "matched", "correct", "accuracy"])
    sinks.write_report(summary, report, f"{out}/blind_report")
    s.stage("score_and_report")
    return s.frame(spark)
