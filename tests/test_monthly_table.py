"""A rerun replaces the monthly table, and one month reads one partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaar.plans.clean_orders import clean_orders
from bazaar.plans.monthly_table import clean_orders_by_month, read_by_month, write_by_month
from folders import data_dir


def test_reruns_replace_the_table(spark, tmp_path):
    path = f"{tmp_path}/orders"
    with pytest.raises(FileNotFoundError):
        read_by_month(spark, path)
    clean = clean_orders(spark, data_dir("sf0.001"))
    written = clean_orders_by_month(spark, data_dir("sf0.001"), path)
    assert written.schema.simpleString() == clean.schema.simpleString()
    rows = sorted(map(str, clean.collect()))
    assert sorted(map(str, written.collect())) == rows
    write_by_month(written, path)  # from the table itself, which stays readable
    again = read_by_month(spark, path)
    assert sorted(map(str, again.collect())) == rows

    month = again.agg({"order_month": "min"}).first()[0]
    one = again.where(f"order_month = '{month}'")
    assert "PartitionFilters: [isnotnull(order_month" in one._jdf.queryExecution().executedPlan().toString()
    assert {f"order_month={month}/" in r[0] for r in one.select(F.input_file_name()).distinct().collect()} == {True}
    write_by_month(one, path)
    assert read_by_month(spark, path).select("order_month").distinct().collect() == [(month,)]
