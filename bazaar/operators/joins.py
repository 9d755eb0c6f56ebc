"""Joins that stay safe when one side is small or one key is very hot.

* ``lookup_join`` broadcasts the small side only after counting that it
  really is small; otherwise it leaves the choice to Spark (a shuffle join).
* ``keyed_stats_join`` attaches per-key statistics to a large table whose
  key may be heavily skewed (one customer can hold a third of all rows).
  Null keys never match, so they skip the join entirely instead of piling
  into one shuffle partition; hot keys are joined map-side against a
  broadcast of their (few) statistics rows; only the long tail of ordinary
  keys goes through a shuffle join.

Thresholds come from the session so a cluster can tune them:
``spark.bazaar.broadcastRows`` (default 200,000 rows) and
``spark.bazaar.hotKeyRows`` (default 2,000,000 rows per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_HOT_KEY_ROWS = 2_000_000


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def broadcast_rows_limit(df: DataFrame) -> int:
    return _conf_int(df, "spark.bazaar.broadcastRows", DEFAULT_BROADCAST_ROWS)


def hot_key_rows(df: DataFrame) -> int:
    return _conf_int(df, "spark.bazaar.hotKeyRows", DEFAULT_HOT_KEY_ROWS)


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows (reads at most rows + 1)."""
    return df.limit(rows + 1).count() <= rows


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to hold at most ``max_rows``."""
    limit = broadcast_rows_limit(df) if max_rows is None else max_rows
    return F.broadcast(df) if has_at_most(df, limit) else df


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int | None = None) -> DataFrame:
    return big.join(small_side(small, max_rows), on, how)


def _with_null_columns(df: DataFrame, like: DataFrame, skip: str) -> DataFrame:
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields if f.name != skip]
    return df.select("*", *extra)


def keyed_stats_join(
    big: DataFrame,
    stats: DataFrame,
    key: str,
    rows_col: str,
    *,
    max_rows: int | None = None,
    hot_rows: int | None = None,
) -> DataFrame:
    """Left-join ``stats`` (one row per non-null ``key``) onto ``big``.

    ``rows_col`` in ``stats`` holds how many rows of ``big`` carry the key;
    it picks out the hot keys. The result has every row of ``big`` once,
    with the statistics columns (null where the key is null or unmatched).
    """
    limit = broadcast_rows_limit(big) if max_rows is None else max_rows
    hot_limit = hot_key_rows(big) if hot_rows is None else hot_rows
    if has_at_most(stats, limit):
        return big.join(F.broadcast(stats), key, "left")

    null_part = _with_null_columns(big.where(F.col(key).isNull()), stats, key)
    keyed = big.where(F.col(key).isNotNull())
    hot = stats.where(F.col(rows_col) > hot_limit)
    if not has_at_most(hot, limit):
        # Too many hot keys to broadcast: rely on adaptive skew-join splitting.
        return keyed.join(stats, key, "left").unionByName(null_part)

    marked = keyed.join(F.broadcast(hot.withColumn("_hot_key", F.lit(True))), key, "left")
    hot_part = marked.where(F.col("_hot_key")).drop("_hot_key")
    cold_stats = stats.where(F.col(rows_col) <= hot_limit)
    cold_part = marked.where(F.col("_hot_key").isNull()).select(*big.columns).join(cold_stats, key, "left")
    return hot_part.unionByName(cold_part).unionByName(null_part)
