"""From CSV lines to the clean table and its summary, with made-up lines where sizes matter."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from bazaar.functions.dates import parse_mixed_date
from bazaar.operators.ranking import with_position
from bazaar.plans import analysis, clean_orders, from_csv, return_risk
from bazaar.sources.csv_lines import split_fields, write_ingest_outputs
from bazaar.sources.tables import tidy_orders
from folders import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fields_of_any_length(spark):
    long = "x" * 100_000
    quoted = '"' + "a,b\"\"" * 20_000 + '"'
    lines = [(f"1,{long},2",), (f"1,{quoted},2",), (f'1,2,"{long}',)]
    got = [r.f for r in spark.createDataFrame(lines, "line string").select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [["1", long, "2"], ["1", 'a,b"' * 20_000, "2"], ["1", "2", f'"{long}']]


def test_a_minute_has_sixty_seconds(spark):
    df = spark.createDataFrame([("2024-03-04 10:11:60",), ("2024-03-04 10:11:59",)], "d string")
    assert [r.t is None for r in df.select(parse_mixed_date("d").alias("t")).collect()] == [True, False]


def test_positions_when_all_rows_share_the_leading_value(spark):
    df = spark.range(5_000).select(F.lit("2024-03-10 02:30:00").cast("timestamp_ntz").alias("at"), F.format_string("%05d", F.col("id")).alias("key"))
    placed = with_position(df.repartition(7), [F.col("at"), F.col("key")])
    assert placed.where(F.col("position") != F.col("key").cast("int") + 1).count() == 0
    assert len(placed.inputFiles()) > 4  # written by as many tasks


def test_saved_model_scores_again(spark, tmp_path):
    orders = tidy_orders(spark, data_dir("sf0.001"))
    path = str(tmp_path / "model")
    first = _rows(return_risk.return_risk_model(spark, data_dir("sf0.001"), path))
    assert first and first == _rows(return_risk.score_with_saved_model(orders, path))


def test_from_files_to_summary(spark, tmp_path):
    source, ingested = data_dir("sf0.001"), str(tmp_path / "orders")
    write_ingest_outputs(spark, source, ingested)
    for name in ("value_aliases", "city_states"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), ingested)
    written = spark.read.parquet(from_csv.write_clean_orders_from_csv(spark, source, str(tmp_path / "clean")))
    assert _rows(written) == _rows(clean_orders.clean_orders(spark, ingested).select(*written.columns))
    record = from_csv.write_order_analysis(written, str(tmp_path / "report")).first()
    assert record.row_count == written.count()
    assert record == analysis.summary_record(written).first()
    files = sorted((tmp_path / "report" / "outliers").glob("part-*.parquet"))
    positions = [r.position for f in files for r in spark.read.parquet(str(f)).select("position").collect()]
    assert positions and positions == sorted(positions)
