"""Row positions in a total order without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. ``with_position`` range-partitions the rows by the whole sort
order, sorts each partition and writes the table once. Positions then follow
from the place inside the partition plus the rows of all partitions before,
of which only one count per partition travels. The range takes every sort
column into account, so rows that share the leading value, such as all
orders of one day, still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import materialize


def with_position(df: DataFrame, order: Sequence[Column], *, name: str = "position") -> DataFrame:
    """``df`` plus a 1-based bigint ``name`` column following ``order``.

    ``order`` must end with a unique column, so positions are repeatable.
    The result reads a table in position order under the checkpoint folder.
    """
    tasks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    # the id counts up from partition * 2**33
    placed = materialize(ranged.withColumn("_place", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    out = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")  # one row per task
    position = F.col("_offset") + F.col("_place") - F.shiftleft("_part", 33) + 1
    return out.select(*df.columns, position.cast("bigint").alias(name))
