"""Plan shape: pushdown, pruning, no Python in feature plans, one exchange for windows."""

import contextlib
import io
from pricecast.plans import evaluation, features, panel, serving


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_feature_plan_has_no_python_and_partitioned_windows(spark, sf001):
    text = plan(features.feature_rows(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Window [" in text
    assert "SinglePartition" not in text


def test_region_filter_reaches_the_scan(spark, sf001):
    df = panel.load_panel(spark, sf001).where("Region = 'National'")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,National)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(panel.duplicate_report_rows(spark, sf001))
    assert "ReadSchema: struct<report_id:bigint>" in text


def test_naive_backtest_shuffles_once_on_region(spark, sf001):
    text = plan(evaluation.naive_backtest(spark, sf001))
    assert text.count("Exchange hashpartitioning(Region") == 1


def test_rejected_records_are_checked_once(spark, sf001):
    text = serving.rejected_record_details(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("SchemaOfVariant") == 1


def test_request_bodies_are_checked_without_rewriting_them(spark, sf001):
    text = serving.rejected_record_details(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "regexp_replace" not in text and "regexpreplace" not in text
