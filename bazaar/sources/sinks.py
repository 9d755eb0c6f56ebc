"""Writers for clean tables and reports.

Row-level tables are written in parallel (one file per partition); only
aggregated reports, whose size does not grow with the data, are written as
a single file. CSV is written with doubled quotes and without trimming, so a
value reads back exactly as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _csv(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def write_sorted_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Range-partitioned sort, so part files read in name order are in row order."""
    _csv(df.orderBy(*order_by), path)


def write_small_csv(df: DataFrame, path: str) -> None:
    """A report of bounded size as one CSV file."""
    _csv(df.coalesce(1), path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """A one-row summary as a JSON record; null fields are kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
