"""Read order exports that arrive as CSV files on storage.

``read_raw_orders`` reads headed CSV files with every column as text,
turns the missing-value tokens into null and adds ``_seq``, a load-order
key (file path, byte offset of the split, row within the split) that sorts
lines in file order; keep-first deduplication orders by it. Files are read
in parallel splits; quoted values that span lines need ``multi_line``,
which reads each file in one task. ``read_clean_orders`` reads a clean
order table written as CSV back with its types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions.text import null_if_missing

CLEAN_SCHEMA = (
    "order_id string, customer_id string, customer_name string, gender string, age bigint, city string, "
    "state string, customer_tier string, signup_date timestamp_ntz, order_date timestamp_ntz, product_name string, "
    "product_category string, quantity bigint, unit_price double, discount_pct double, payment_method string, "
    "channel string, rating double, returned bigint, gross_amount double, discount_amount double, "
    "net_amount double, age_group string, order_month string"
)


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
    )


def read_raw_orders(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Raw order lines from headed CSV files: 19 text columns plus ``_seq`` and ``source_file``.

    Columns are taken by header name, every value as text. All files read
    together must share one header; files whose column order differs are
    read line by line with ``bazaar.sources.csv_lines`` instead.
    """
    df = _reader(spark, multi_line).option("inferSchema", False).csv(path)
    seq = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.select(
        seq.alias("_seq"), *[null_if_missing(c).alias(c) for c in R.RAW_COLUMNS], F.col("_metadata.file_path").alias("source_file")
    )


def read_clean_orders(spark: SparkSession, path: str) -> DataFrame:
    """The clean order table from CSV, typed; fails when the path is missing."""
    return _reader(spark, False).schema(CLEAN_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
