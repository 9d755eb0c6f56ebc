"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from bazaar.plans import analysis, clean_orders, dashboard
from folders import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [clean_orders.clean_orders, analysis.describe_numeric, analysis.grouped_metrics_bundle, dashboard.order_value_histogram, analysis.sort_orders],
)
def test_same_rows_with_other_shuffle_partitions(spark, job):
    folder = data_dir("sf0.001")
    default = _rows(job(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = _rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert default == other
