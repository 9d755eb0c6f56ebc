"""Readers for the order tables, one Parquet folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; fails loudly when it is absent."""
    return spark.read.parquet(table_path(data_dir, name))


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order export: 19 string columns plus load bookkeeping."""
    return read_table(spark, data_dir, "order_rows")


def order_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_csv_lines")


def tidy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, one-row-per-order table the analysis jobs read."""
    return read_table(spark, data_dir, "tidy_orders")


def value_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_aliases")


def city_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_states")
