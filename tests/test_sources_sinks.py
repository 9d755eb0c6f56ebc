"""Round trips through the CSV and JSON writers and readers."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.operators.dedup import dedup_by_key
from bazaar.plans.analysis import summary_record, write_eda_outputs
from bazaar.plans.dashboard import write_dashboard_data
from bazaar.session import materialize, release
from bazaar.sources import sinks
from bazaar.sources.csv_files import read_clean_orders, read_raw_orders
from folders import data_dir


def test_clean_table_round_trip(spark):
    clean = spark.read.parquet(os.path.join(data_dir("sf0.001"), "tidy_orders.parquet"))
    # Made-up awkward names for the test: commas, quotes, padding and an empty string.
    odd = clean.limit(3).withColumn(
        "customer_name", F.element_at(F.array(F.lit('A, "B"'), F.lit("  padded "), F.lit("")), (F.monotonically_increasing_id() % 3 + 1).cast("int"))
    )
    table = clean.unionByName(odd.withColumn("order_id", F.concat(F.col("order_id"), F.lit("-x"))))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "clean")
    sinks.write_sorted_csv(table, path, ["order_date", "order_id"])
    back = read_clean_orders(spark, path)
    assert back.schema.simpleString() == table.schema.simpleString()
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_raw_csv_reader_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    header = ",".join(R.RAW_COLUMNS)
    # Made-up raw lines for the test: a repeated order id, a missing token and a quoted comma.
    lines = [header] + [",".join(["ORD1" if i < 2 else f"ORD{i}", "C1", '"Doe, J"', "NA"] + [""] * 15) for i in range(5)]
    with open(os.path.join(folder, "orders.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = read_raw_orders(spark, folder)
    rows = raw.orderBy("_seq").collect()
    assert [r.order_id for r in rows] == ["ORD1", "ORD1", "ORD2", "ORD3", "ORD4"]
    assert rows[0].customer_name == "Doe, J" and rows[0].gender is None
    kept = dedup_by_key(raw, "order_id").orderBy("_seq").collect()
    assert [r.order_id for r in kept] == ["ORD1", "ORD2", "ORD3", "ORD4"] and kept[0]._seq == rows[0]._seq


def test_eda_and_dashboard_writers(spark):
    out = tempfile.mkdtemp(prefix="eda-")
    paths = write_eda_outputs(spark, data_dir("sf0.001"), out)
    files = [f for f in os.listdir(paths["eda_summary"]) if f.endswith(".json")]
    record = json.loads(open(os.path.join(paths["eda_summary"], files[0]), encoding="utf-8").read())
    expected = summary_record(spark.read.parquet(os.path.join(data_dir("sf0.001"), "tidy_orders.parquet"))).first()
    assert record["row_count"] == expected.row_count and set(record) == set(expected.asDict())
    assert spark.read.option("header", True).csv(paths["correlation_matrix"]).count() == 64
    panels = spark.read.option("header", True).csv(write_dashboard_data(spark, data_dir("sf0.001"), out))
    assert {r.panel for r in panels.select("panel").distinct().collect()} == {
        "category_revenue", "monthly_trend", "payment_share", "order_value", "age_vs_value"}


def test_clean_outputs_reconcile(spark):
    out = tempfile.mkdtemp(prefix="clean-out-")
    from bazaar.plans.clean_orders import write_clean_outputs

    paths = write_clean_outputs(spark, data_dir("sf0.001"), out)
    clean = read_clean_orders(spark, paths["clean_orders"])
    audit = spark.read.option("header", True).option("inferSchema", True).csv(paths["cleaning_audit"]).first()
    assert audit.raw_rows == audit.exact_duplicates + audit.key_duplicates + audit.dropped_required + audit.clean_rows
    assert clean.count() == audit.clean_rows == clean.select("order_id").distinct().count()
    rows = clean.collect()
    keys = [(r.order_date, r.order_id) for r in rows]
    assert keys == sorted(keys)
    assert spark.read.option("header", True).csv(paths["data_quality_summary"]).count() == len(R.CLEAN_COLUMNS)


def test_ingest_outputs(spark):
    from bazaar.sources.csv_lines import write_ingest_outputs

    out = tempfile.mkdtemp(prefix="ingest-out-")
    paths = write_ingest_outputs(spark, data_dir("sf0.001"), out)
    rows = spark.read.parquet(paths["order_rows"])
    report = spark.read.option("header", True).option("inferSchema", True).csv(paths["load_report"])
    totals = report.agg(F.sum("parsed_rows").alias("p"), F.sum("quarantined_lines").alias("q")).first()
    assert rows.count() == totals.p and spark.read.parquet(paths["quarantine"]).count() == totals.q


def test_release_removes_only_intermediate_tables(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(3).write.parquet(given)
    own = spark.read.parquet(given)
    table = materialize(own, "released")
    (folder,) = {os.path.dirname(f.removeprefix("file://")) for f in table.inputFiles()}
    release(own, table, table)
    assert not os.path.exists(folder)
    assert own.count() == 3
