"""Plan shape: no Python in the hot path, no single-task windows over rows, pruned scans."""

from __future__ import annotations
from ratecast.plans import feature_queries as fq
from ratecast.plans import monitoring as mo
from ratecast.plans import preprocess as pp


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_native_and_partitioned(spark, small_dir):
    plan = _plan(fq.feature_table(spark, small_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_monitoring_scan_reads_only_needed_columns(spark, small_dir):
    plan = mo.decide(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "scored_at" not in plan and "feed_id" not in plan


def test_processed_lines_shuffle_rows_once(spark, small_dir):
    plan = _plan(pp.processed_rows(spark, small_dir))
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(feed_id" in line
            and "usd_rub" in line]
    assert len(wide) <= 1


def _shuffled(plan: str, column: str) -> bool:
    """Whether any exchange of the plan passes on ``column``, as its output or in what it reads."""
    return any("Exchange hashpartitioning" in line for line in plan.splitlines()) and column in plan.split("Exchange hashpartitioning", 1)[1]


def test_ranking_does_not_shuffle_feature_rows(spark, small_dir):
    assert not _shuffled(_plan(fq.ranked_features(spark, small_dir)), "USD_RUB_MA_7")


def test_raw_lines_are_graded_once_for_the_offsets(spark, small_dir):
    # The rows themselves are one scan; the offsets of their ranges are read as written.
    plan = _plan(fq.feature_table(spark, small_dir))
    assert sum("FileScan parquet" in line and "comment" in line for line in plan.split("Initial Plan")[-1].splitlines()) == 1
