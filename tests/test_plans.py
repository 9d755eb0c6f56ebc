"""Physical plans: no Python in batch jobs, pruned scans, no whole-table single-task windows."""

from __future__ import annotations

import re

import pytest

from bazaar.plans import analysis, clean_orders, dashboard, quality, raw_lines
from folders import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        clean_orders.clean_orders,
        clean_orders.raw_category_revenue,
        analysis.eda_summary,
        analysis.describe_numeric,
        dashboard.dashboard_data,
        quality.rejected_value_counts,
        raw_lines.parse_mixed_dates,
    ],
)
def test_batch_jobs_run_without_python(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    text = plan_text(analysis.revenue_by_category(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) <= {"product_category:string", "net_amount:double"} for s in schemas)


def test_whole_table_positions_never_gather_rows(spark):
    """The only window runs over one count per partition, never over the rows."""
    text = plan_text(analysis.sort_orders(spark, data_dir("sf0.001")))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("sum(_rows" in line for line in windows)


def test_grouped_metrics_scan_the_orders_once(spark):
    text = plan_text(analysis.grouped_metrics_bundle(spark, data_dir("sf0.001")))
    assert text.count("FileScan") == 1
