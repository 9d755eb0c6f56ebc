"""The whole way from raw CSV order files to the clean table and its analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar import retail as R
from bazaar.plans import analysis, dashboard
from bazaar.plans.clean_orders import audit, quality_summary
from bazaar.plans.cleaning import clean_orders_table
from bazaar.session import materialize, scratch_path
from bazaar.sources import sinks
from bazaar.sources.csv_lines import as_raw_orders, parse_order_lines, quarantined_lines
from bazaar.sources.tables import city_states, order_csv_lines, value_aliases


def write_clean_orders_from_csv(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Clean all CSV files together and write the result with its reports; returns the clean table's path.

    ``out_dir`` gets clean_orders (Parquet, by order_date, then order_id),
    quarantine (lines with a wrong field count), quality_summary and cleaning_audit.
    """
    lines = order_csv_lines(spark, data_dir)
    raw = materialize(as_raw_orders(parse_order_lines(lines)), "csv-orders")
    clean = clean_orders_table(raw, value_aliases(spark, data_dir), city_states(spark, data_dir))
    path = f"{out_dir}/clean_orders"
    sinks.write_table(clean.select(*R.CLEAN_COLUMNS).orderBy("order_date", "order_id"), path)
    written = spark.read.parquet(path)
    sinks.write_table(quarantined_lines(lines), f"{out_dir}/quarantine")
    sinks.write_small_csv(quality_summary(raw, written), f"{out_dir}/quality_summary")
    sinks.write_small_csv(audit(raw, written), f"{out_dir}/cleaning_audit")
    return path


def clean_orders_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV file lines to one clean row per surviving order, read from the written table."""
    return spark.read.parquet(write_clean_orders_from_csv(spark, data_dir, scratch_path(spark, "clean-from-csv")))


def write_order_analysis(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the summary record, metric tables, outliers and dashboard series of a clean table; returns the record."""
    record = materialize(analysis.summary_record(orders), "summary-record")
    sinks.write_json_record(record, f"{out_dir}/summary")
    sinks.write_small_csv(analysis.describe(orders), f"{out_dir}/numeric_summary")
    sinks.write_small_csv(analysis.correlations(orders), f"{out_dir}/correlation_matrix")
    sinks.write_table(analysis.outliers(orders).orderBy("position"), f"{out_dir}/outliers")
    sinks.write_small_csv(analysis.M.grouped_metrics(orders), f"{out_dir}/grouped_metrics")
    sinks.write_small_csv(dashboard.panels(orders), f"{out_dir}/dashboard")
    return record


def order_analysis_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV file lines to the summary record of the clean table that they give."""
    out_dir = scratch_path(spark, "analysis-from-csv")
    return write_order_analysis(spark.read.parquet(write_clean_orders_from_csv(spark, data_dir, out_dir)), out_dir)
