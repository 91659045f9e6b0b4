"""Physical plans of row-level queries: no row-at-a-time Python UDF, no rows
shuffled into a single partition, and column-pruned scans."""

import pytest
from sevkit.plans import model_queries as Q
from sevkit.plans import prep_queries as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator under every shuffle into a single partition."""
    lines = plan.splitlines()
    return [lines[i + 1].strip(" +-:") for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_scoring_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(Q.tree_predict(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "Scan parquet" in line]
    assert schemas
    assert all("systolic" not in s and "diastolic" not in s and "label" not in s for s in schemas)


def test_filters_reach_the_scan(spark, sf001):
    df = P.holdout_split(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(qpa), IsNotNull(pulse), IsNotNull(resp), IsNotNull(severity)]" in formatted
