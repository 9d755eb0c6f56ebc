"""Keep-first deduplication and duplicate counting.

"First" means smallest load sequence number, which the loader assigns in
arrival and file order; a distributed table has no other row order.

Both deduplications first find the smallest sequence number of every group
with a hash aggregate that combines map-side, so a group holding a large
share of all rows (say, every line without an order id) shrinks to one
(key, seq) pair per input partition before anything moves. The kept rows are
then picked by their unique sequence number, whatever the key distribution:

* Rows are many times larger than their numbers, so a large table stays where
  it lies. Each kept number becomes one bit of a bitmap, which every task gets.
  ``MOST_MARKS`` bounds the bitmaps at 32 MB.
* Small tables, and numbers that spread wider than that, are dealt out by
  sequence number and semi joined. This also spreads a small file over all cores.

Whole rows are compared by a SHA-256 digest of their values, so that grouping
them moves and holds 32 bytes a row, however long the texts are.

``spark.bazaar.dealtRows`` (default 1,000,000) says up to which range of
sequence numbers a table counts as small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bazaar.functions.text import null_if_missing
from bazaar.session import materialize

DEFAULT_DEALT_ROWS = 1_000_000
MOST_MARKS = 2**28


def _keep_first(df: DataFrame, groups: DataFrame, order_col: str) -> DataFrame:
    """Rows of ``df`` with the smallest number of their group; ``groups`` has ``order_col`` and the group of every row."""
    firsts = groups.groupBy(*[c for c in groups.columns if c != order_col]).agg(F.min(order_col).alias(order_col))
    if _can_be_marked(df, order_col):
        return _marked_rows(df, firsts, order_col)
    return df.join(firsts.select(order_col).hint("shuffle_hash"), order_col, "left_semi")


def _can_be_marked(df: DataFrame, order_col: str) -> bool:
    """True when the range of sequence numbers suits a bitmap."""
    if not isinstance(df.schema[order_col].dataType, IntegralType):
        return False
    low, high = df.agg(F.min(order_col), F.max(order_col)).first()
    dealt = int(df.sparkSession.conf.get("spark.bazaar.dealtRows", str(DEFAULT_DEALT_ROWS)))
    return low is not None and dealt <= high - low < MOST_MARKS


def _marked_rows(df: DataFrame, kept: DataFrame, order_col: str) -> DataFrame:
    """Rows of ``df`` whose sequence number is in ``kept``, found without moving them."""
    marks = kept.groupBy(F.bitmap_bucket_number(order_col).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(order_col)).alias("_marks")
    )
    marks = F.broadcast(materialize(marks, "kept-rows"))
    bit = F.bitmap_bit_position(order_col)
    byte = F.conv(F.hex(F.substring(F.col("_marks"), F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    rows = df.join(marks, (F.bitmap_bucket_number(order_col) == F.col("_bucket")) & marked, "left_semi")
    return rows.select(order_col, *[c for c in df.columns if c != order_col])


def _digests(df: DataFrame, columns: Sequence[str], *others: str) -> DataFrame:
    """``others`` and ``_digest``, which is equal for rows that are equal in every column of ``columns``.

    Each text goes in behind its length, so no two different rows give the same input.
    """
    # A projection of their own reads the values once, though each is used twice below.
    texts = [f"_text_{i}" for i in range(len(columns))]
    rows = df.select(*others, *[null_if_missing(c).alias(t) for c, t in zip(columns, texts)])
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), F.col(t)), F.lit("-")) for t in texts]
    return rows.select(*others, F.unhex(F.sha2(F.concat(*parts), 256)).alias("_digest"))


def dedup_exact(df: DataFrame, columns: Sequence[str], order_col: str = "_seq") -> DataFrame:
    """Drop rows equal to an earlier row in every column of ``columns``.

    Null and every missing token count as one and the same value; other
    text compares exactly. Rows keep all their columns unchanged.
    """
    return _keep_first(df, _digests(df, columns, order_col), order_col)


def dedup_by_key(df: DataFrame, key: str, order_col: str = "_seq") -> DataFrame:
    """Keep the first row of each raw ``key`` value; missing keys form one group."""
    return _keep_first(df, df.select(order_col, null_if_missing(key).alias("_key")), order_col)


def duplicate_counts(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row: total rows, exact duplicates, then key duplicates among the rest.

    Groups of equal rows are formed with a map-side combined aggregate; the
    second level only sees one row per group.
    """
    rows = _digests(df, columns, key).select(null_if_missing(key).alias("_key"), "_digest")
    groups = rows.groupBy("_key", "_digest").agg(F.count(F.lit(1)).alias("_rows"))
    k = F.col("_key")
    summary = groups.agg(
        F.sum("_rows").alias("total_rows"),
        F.count(F.lit(1)).alias("_groups"),
        (F.count_distinct(k) + F.max(F.when(k.isNull(), 1).otherwise(0))).alias("_keys"),
    )
    return summary.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("_groups")).cast("bigint").alias("exact_duplicates"),
        (F.col("_groups") - F.coalesce(F.col("_keys"), F.lit(0))).cast("bigint").alias("key_duplicates"),
        F.coalesce(F.col("_keys"), F.lit(0)).cast("bigint").alias("kept_rows"),
    )
