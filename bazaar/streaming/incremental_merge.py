"""Incremental cleaning: merge newly arrived raw lines into the clean table.

Each micro-batch of raw lines is cleaned with the cleaning job (first line
per order id, standardisation, the imputation cascade over the batch's
lines, rounding and amounts). Orders already in the clean table are kept
as they are: new rows are found with an anti join on ``order_id`` and
appended. A batch's rows are written into their own ``batch=<id>`` folder
with overwrite, so a replayed batch cannot insert twice, and the anti join
skips the batch's own earlier attempt. An order whose first line was
unusable enters with the first later batch that brings a usable line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.cleaning import clean_orders_table
from bazaar.session import scratch_path
from bazaar.sources.tables import city_states, table_path, value_aliases
from bazaar.streaming.sources import raw_order_stream, written_before


def merge_batch(clean_new: DataFrame, existing: DataFrame | None) -> DataFrame:
    """New clean rows whose order id is not in the clean table yet."""
    return clean_new if existing is None else clean_new.join(existing.select("order_id"), "order_id", "left_anti")


def run_incremental_merge(
    spark: SparkSession, source: str, data_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    aliases, cities = value_aliases(spark, data_dir), city_states(spark, data_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_orders_table(batch, aliases, cities)
        new = merge_batch(cleaned, written_before(spark, table, batch_id))
        new.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    (
        raw_order_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch")


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``order_rows`` into an incrementally merged clean order table."""
    base = scratch_path(spark, "incremental-clean")
    run_incremental_merge(spark, table_path(data_dir, "order_rows"), data_dir, f"{base}/clean", f"{base}/checkpoint")
    return read_clean_table(spark, f"{base}/clean")
