"""Reading the corpus tables and small shared steps of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``name`` of ``data_dir``; any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def partitions_for(df: DataFrame) -> int:
    """The session's shuffle partition count, for explicit repartitioning."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
