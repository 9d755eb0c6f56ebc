"""Removal of repeated and nearly repeated lines by a deletion-neighbourhood join.

Two lines are one edit apart when one word is inserted, deleted or replaced.
Such lines have a common variant: each line with at most one word taken out.
So every line emits the hashed keys of its variants, lines meet in equal keys,
the edit is verified on the words, and the earliest line stays.

Only lines that can have a neighbour need variants: one edit leaves either the
first or the second half of the shorter line as it was, so a line whose halves
stand nowhere else is finished. Lines that share a variant are not paired with
each other: taking out the same word makes all of them neighbours of their
earliest, and a line that equals the variant is a neighbour of all of them.
Everything is made of DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.session import materialize, release

#: Shorter lines must be equal: one edit in five words leaves them 80 % alike.
LEAST_WORDS_FOR_EDITS = 5


def _half_keys(words: Column) -> Column:
    """Keys of an unchanged half, as seen by partners of the same length and one word shorter."""
    n = F.size(words)

    def keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [
            F.xxhash64(F.lit(0), shorter, F.array_join(F.slice(words, 1, half), " ")),
            F.xxhash64(F.lit(1), shorter, F.array_join(F.slice(words, n - (shorter - half) + 1, shorter - half), " ")),
        ]

    return F.array(*keys(n), *keys(n - 1))


def _without(words: Column, gone: Column) -> Column:
    """The words joined again, without the ``gone``-th (from 1); 0 leaves all."""
    rest = F.concat(F.slice(words, 1, F.greatest(gone - 1, F.lit(0))), F.slice(words, gone + 1, F.size(words)))
    return F.array_join(F.when(gone == 0, words).otherwise(rest), " ")


def _near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Distinct lines (as their first ``place``) with an earlier distinct line one word edit away."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        F.struct("doc_id", "line_no").alias("place"), F.xxhash64("line").alias("h"), F.split("line", " ").alias("words")
    )
    halves = materialize(
        lines.where(F.size("words") >= LEAST_WORDS_FOR_EDITS).select("place", "h", F.explode(_half_keys(F.col("words"))).alias("half")), "line-halves"
    )
    shared = materialize(halves.groupBy("half").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low < high").select("half"), "shared-halves")
    candidates = halves.join(shared, "half", "left_semi").select("place").distinct().join(firsts.select("place"), "place", "left_semi")
    by_doc = candidates.groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("wanted"))
    near = materialize(
        docs.select("doc_id", F.split("text", "\n").alias("lines"))
        .join(by_doc, "doc_id")
        .select("doc_id", F.explode(F.transform("wanted", lambda i: F.struct(i.alias("line_no"), F.get("lines", i).alias("line")))).alias("l"))
        .select(F.struct("doc_id", "l.line_no").alias("place"), F.split("l.line", " ").alias("words")),
        "lines-with-neighbours",
    )
    release(halves, shared)
    variants = materialize(
        near.select("place", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("gone")).select(
            "place", "gone", F.xxhash64(_without(F.col("words"), F.col("gone"))).alias("key")
        ),
        "line-variants",
    )
    earliest = variants.groupBy("key", "gone").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    by_key = earliest.groupBy("key").agg(
        F.sum("n").alias("n"),
        F.min(F.when(F.col("gone") == 0, F.col("place"))).alias("whole"),
        F.min(F.when(F.col("gone") > 0, F.struct("place", "gone"))).alias("cut"),
    )
    met = materialize(earliest.withColumnRenamed("place", "same_cut").drop("n").join(by_key.where("n > 1"), "key"), "variant-heads")
    partner = F.when(
        F.col("gone") == 0, F.struct(F.col("cut.place").alias("place"), F.col("cut.gone").alias("gone"))
    ).otherwise(
        F.least(
            F.struct(F.col("same_cut").alias("place"), F.col("gone")),
            F.when(F.col("whole").isNotNull(), F.struct(F.col("whole").alias("place"), F.lit(0).alias("gone"))),
        )
    )
    pairs = (
        variants.join(met, ["key", "gone"])
        .select("place", "gone", partner.alias("p"))
        .where("p.place < place")
        .groupBy("place")
        .agg(F.min(F.struct("p.place", F.col("p.gone").alias("partner_gone"), "gone")).alias("m"))
        .select("place", F.col("m.gone").alias("gone"), F.col("m.place").alias("partner"), "m.partner_gone")
    )
    pairs = materialize(pairs, "line-pairs")
    release(variants, met)
    other = near.select(F.col("place").alias("partner"), F.col("words").alias("partner_words"))
    return (
        pairs.join(near, "place")
        .join(other, "partner")
        .where(_without(F.col("words"), F.col("gone")) == _without(F.col("partner_words"), F.col("partner_gone")))
        .select("place")
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (doc_id, line_no from 0) of lines that an earlier line equals or nearly equals.

    Lines end at a line feed; lines of nothing but ASCII white space are never repeats. Earlier means a
    smaller doc_id, then a smaller line_no.
    """
    docs = docs.select("doc_id", "text")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"\S"))
    places = materialize(
        lines.select(F.struct("doc_id", "line_no").alias("place"), F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g")), "line-places"
    )
    firsts = materialize(places.groupBy("h", "g").agg(F.min("place").alias("place")), "first-lines")
    exact = places.join(firsts.withColumnRenamed("place", "first"), ["h", "g"]).where("place > first").select("place")
    return exact.union(_near_repeats(docs, firsts)).select("place.*")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that stand earlier in the corpus, up to one word edit in at least five words.

    ``docs`` needs a unique doc_id: rows that share one would lose each other's lines.
    Keeps every column of ``docs``; ``text`` is rewritten and n_chars, if there
    is one, follows it. Adds n_lines and n_removed (replacing columns of that
    name). A null text stays null with no lines; a text whose lines all stand
    earlier becomes empty. Texts of rows without a doc_id stay as they are.
    """
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    held = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), F.split("text", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    out = held.join(removed, "doc_id", "left").select(
        "row",
        F.array_join(F.transform(F.when(F.col("lines").isNotNull(), kept), lambda i: F.get("lines", i)), "\n").alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
    columns = {c: F.col(f"row.`{c}`") for c in rest} | {"text": F.col("text")}
    if "n_chars" in rest:
        columns["n_chars"] = F.length("text").cast("long")
    return out.select(*[columns[c].alias(c) for c in docs.columns if c in columns], "n_lines", "n_removed")


def corpus_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated lines taken out, and how many those were."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
