"""Streaming keep-first: emit each order's first raw line exactly once.

Lines arrive in load-sequence order, so the first micro-batch that holds an
order id also holds its smallest ``_seq``. Each micro-batch keeps the first
line per id, drops ids that earlier batches wrote, and writes the rest into
its own ``batch=<id>`` folder. A replayed batch overwrites that folder, so a
stop at any point neither repeats nor loses an order. Lines without an
order id go to a quarantine table in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import sql as S
from bazaar.functions.text import is_missing
from bazaar.operators.dedup import dedup_by_key
from bazaar.session import scratch_path
from bazaar.sources.tables import table_path
from bazaar.streaming.sources import raw_order_stream, written_before


def first_lines(lines: DataFrame, written: DataFrame | None) -> DataFrame:
    """The first line of every non-missing order id that has not been written yet."""
    first = dedup_by_key(lines.where(~is_missing("order_id")), "order_id")
    return first if written is None else first.join(written.select("order_id"), "order_id", "left_anti").select(*lines.columns)


def run_keep_first(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Run (or resume) the keep-first stream until the source is drained.

    Progress lives under ``checkpoint``: running again after new files
    arrive, or after a stop at any point, continues where the last
    committed micro-batch ended.
    """

    def write(lines: DataFrame, batch: int) -> None:
        first_lines(lines, written_before(spark, output, batch)).write.mode("overwrite").parquet(f"{output}/batch={batch}")
        lines.where(is_missing("order_id")).write.mode("overwrite").parquet(f"{quarantine}/batch={batch}")

    (
        raw_order_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def stream_raw_orders_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``order_rows`` through the keep-first job; return the first-seen table."""
    base = scratch_path(spark, "keep-first")
    out, quarantine = f"{base}/first_lines", f"{base}/quarantine"
    run_keep_first(spark, table_path(data_dir, "order_rows"), out, quarantine, f"{base}/checkpoints")
    cols = spark.read.parquet(table_path(data_dir, "order_rows")).columns
    return spark.read.parquet(out).select(*[F.col(c) for c in cols])


# SQL twin (DuckDB): the final table the stream converges to.
STREAM_RAW_ORDERS_KEEP_FIRST_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq) AS _rn
  FROM order_rows WHERE NOT {S.is_missing('order_id')}) WHERE _rn = 1
"""
