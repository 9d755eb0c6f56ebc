"""Vocabulary lookups: map free-text labels to canonical ones.

A vocabulary table has rows (vocabulary, alias, canonical) with lower-case,
single-spaced aliases. Values are matched through their match key (white
space normalised, lower-cased); anything without an alias becomes null,
nothing is guessed. The alias table is broadcast once its size is checked,
so every lookup is a map-side hash join inside the same code-generated
stage as the rest of the row's cleaning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import match_key
from bazaar.operators.joins import broadcast_rows_limit, has_at_most


def canonicalize(
    df: DataFrame,
    aliases: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    *,
    broadcast: bool | None = None,
) -> DataFrame:
    """Replace each column by its canonical label (or null when unknown).

    ``columns`` lists columns whose vocabulary has the same name, or maps a
    column to the vocabulary to use.
    """
    pairs = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    if broadcast is None:
        broadcast = has_at_most(aliases, broadcast_rows_limit(df))
    # One lookup relation keyed by vocabulary and alias together: every
    # column joins the very same plan, so Spark broadcasts it once and reuses
    # the exchange (a literal filter per vocabulary would give eight plans).
    table = lookup_table(aliases, df, broadcast)
    for column, vocab_name in pairs.items():
        name = f"_vocabulary_{column}"
        cond = F.col(f"{name}.lookup_key") == lookup_key(F.lit(vocab_name), match_key(F.col(f"_rows.`{column}`")))
        out = [F.col(f"{name}.canonical").alias(c) if c == column else F.col(f"_rows.`{c}`") for c in df.columns]
        df = df.alias("_rows").join(table.alias(name), cond, "left").select(*out)
    return df


def lookup_key(vocab: Column, alias: Column) -> Column:
    """Vocabulary name and alias as one join key."""
    return F.concat(vocab, F.lit("\u0001"), alias)


def lookup_table(aliases: DataFrame, big: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """(lookup_key, canonical), one row per vocabulary and alias; broadcast when checked small."""
    table = aliases.select(lookup_key(F.col("vocabulary"), F.col("alias")).alias("lookup_key"), "canonical").distinct()
    if broadcast is None:
        broadcast = has_at_most(aliases, broadcast_rows_limit(big))
    return F.broadcast(table) if broadcast else table
