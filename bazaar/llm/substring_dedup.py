"""Removal of long passages that also stand elsewhere, by equal windows of words.

Every document is compared with the whole corpus as reference. The
reference index is distributed: each window of ``window`` words belongs to the
block of its anchor, the n-gram with the smallest hash in the window, so equal
windows always meet in the same block and a document is compared only with
blocks that can hold a factor of it.

1. Each document is cut into phrases: runs of windows with the same anchor.
2. Anchors that stand once end the search for their windows. Where all phrases
   of an anchor are equal, the phrase as a whole is a match in the reference.
3. Where they differ, a factor begins or ends inside the phrase; such factor
   boundaries are checked window by window.
4. Matches that follow each other in the same reference document are joined
   greedily into factors; the words that factors cover are removed.

All matching rows are counted with map-side combining and joined on random
hashes, so a passage that a third of all documents share is no hot spot.
Two 64-bit hashes identify a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.llm.words import Runs, mix, split_words, text_chunks
from bazaar.session import materialize

WINDOW_WORDS = 35
ANCHOR_WORDS = 6

_POSITION_BITS = np.uint64(28)
_POSITION_MASK = np.uint64((1 << 28) - 1)

_PHRASES = "doc_id long, start int, windows int, anchor long, content long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _chunk_phrases(data, offsets, window: int, anchor_words: int):
    """Phrases of one chunk: document index, first window, windows, anchor hash, word runs and words."""
    words = split_words(data, offsets)
    n = len(words.hash)
    runs = Runs(words.hash)
    if n < window:
        return words, runs, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - anchor_words + 1)
    grams = runs.hash(at, at + anchor_words)
    # the smallest hash wins, the leftmost among equals
    best = _sliding_min((grams & ~_POSITION_MASK) | at.astype(np.uint64), window - anchor_words + 1) & _POSITION_MASK
    whole = np.flatnonzero(words.doc[: n - window + 1] == words.doc[window - 1 :])
    best = best[whole].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]])) if len(best) else np.zeros(0, np.int64)
    first = whole[new]
    last = whole[np.concatenate([new[1:], [len(whole)]]) - 1] if len(new) else first
    return words, runs, first, last, best[new], grams[best[new]]


def _phrase_batches(window: int, anchor_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, _, data, offsets in text_chunks(batch.column("text")):
                words, runs, first, last, anchor_at, anchor = _chunk_phrases(data, offsets, window, anchor_words)
                content = mix(runs.hash(first, last + window) + (anchor_at - first).astype(np.uint64))
                doc = words.doc[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row + doc].astype(np.int64)),
                        pa.array((first - words.first[doc]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                    ],
                    names=["doc_id", "start", "windows", "anchor", "content"],
                )

    return run


def _boundary_batches(window: int):
    """Every window of the listed phrases as a phrase of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            pieces = batch.column("pieces")
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                words = split_words(data, offsets)
                runs = Runs(words.hash)
                part = pieces.slice(row, stop - row)
                flat = part.flatten()
                doc = np.repeat(np.arange(stop - row), np.diff(part.offsets.to_numpy()))
                count = flat.field("windows").to_numpy().astype(np.int64)
                piece = np.repeat(np.arange(len(count)), count)
                within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
                start = flat.field("start").to_numpy().astype(np.int64)[piece] + within
                at = words.first[doc[piece]] + start
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row + doc[piece]].astype(np.int64)),
                        pa.array(start.astype(np.int32)),
                        pa.array(np.ones(len(piece), np.int32)),
                        pa.array(flat.field("anchor").to_numpy()[piece]),
                        pa.array(runs.hash(at, at + window).view(np.int64)),
                    ],
                    names=["doc_id", "start", "windows", "anchor", "content"],
                )

    return run


def repeated_phrases(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of windows that also start elsewhere: doc_id, start, windows, reference_doc_id.

    ``start`` is the first word of the first window, ``windows`` the number of
    windows one word apart. The reference is the smallest other document with
    the same words, or the document itself for repeats within it.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    phrases = materialize(docs.mapInArrow(_phrase_batches(window, anchor_words), _PHRASES), "phrases")
    shared_anchors = materialize(
        phrases.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") == F.col("high")).alias("all_equal")),
        "shared-anchors",
    )
    shared = materialize(phrases.join(shared_anchors, "anchor"), "shared-phrases")
    boundaries = (
        shared.where("not all_equal").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("pieces"))
    )
    matched = materialize(
        shared.where("all_equal")
        .select("doc_id", "start", "windows", "anchor", "content")
        .unionByName(docs.join(boundaries, "doc_id").mapInArrow(_boundary_batches(window), _PHRASES)),
        "candidate-phrases",
    )
    references = materialize(
        matched.groupBy("anchor", "content")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("low_doc"), F.max("doc_id").alias("high_doc"))
        .where("n > 1")
        .drop("n"),
        "reference-phrases",
    )
    return matched.join(references, ["anchor", "content"]).select(
        "doc_id",
        "start",
        "windows",
        F.when(F.col("low_doc") == F.col("doc_id"), F.col("high_doc")).otherwise(F.col("low_doc")).alias("reference_doc_id"),
    )


def greedy_factors(start: np.ndarray, windows: np.ndarray, reference: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join matches that continue in the same reference document: first word, words, reference."""
    order = np.argsort(start, kind="stable")
    start, windows, reference = start[order], windows[order], reference[order]
    opens = np.ones(len(start), bool)
    opens[1:] = (start[1:] != start[:-1] + windows[:-1]) | (reference[1:] != reference[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(start)) - 1
    return start[first], start[last] + windows[last] - 1 + window - start[first], reference[first]


_FACTOR = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("reference_doc_id", pa.int64())])


def _removal_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                kept_text, n_words, n_removed, factors = [], [], [], []
                for text, pieces in zip(part.column("text"), part.column("pieces")):
                    words = (text.as_py() or "").encode().split()
                    n_words.append(len(words))
                    if not pieces.is_valid:
                        factors.append([])
                        n_removed.append(0)
                        kept_text.append(b" ".join(words))
                        continue
                    found = pieces.values
                    starts, lengths, references = greedy_factors(
                        *(found.field(k).to_numpy() for k in ("start", "windows", "reference_doc_id")), window
                    )
                    keep, free = [], 0
                    for s, n in zip(starts.tolist(), lengths.tolist()):
                        if s > free:
                            keep += words[free:s]
                        free = max(free, s + n)
                    keep += words[free:]
                    n_removed.append(len(words) - len(keep))
                    kept_text.append(b" ".join(keep))
                    factors.append([{"start": s, "words": n, "reference_doc_id": r} for s, n, r in zip(starts.tolist(), lengths.tolist(), references.tolist())])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(n_words, pa.int64()),
                        pa.array(n_removed, pa.int64()),
                        pa.array([x.decode() for x in kept_text], pa.string()),
                        pa.array(factors, pa.list_(_FACTOR)),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text", "factors"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts elsewhere.

    ``docs`` needs a unique doc_id and text; other columns are not read. Words
    are runs without ASCII white space; a null or empty text has none, and texts
    shorter than a window stay whole. Windows are judged on the input, so of two
    equal passages both go. Rows without a doc_id are left out.

    Returns doc_id, n_words, n_removed, text (kept words joined by one space)
    and factors: the matched spans (start, words, reference_doc_id).
    """
    pieces = (
        repeated_phrases(docs, window, anchor_words)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "reference_doc_id")).alias("pieces"))
    )
    return (
        docs.where("doc_id is not null")
        .select("doc_id", "text")
        .join(pieces, "doc_id", "left")
        .mapInArrow(
            _removal_batches(window),
            "doc_id long, n_words long, n_removed long, text string, "
            "factors array<struct<start:int,words:int,reference_doc_id:long>>",
        )
    )


def corpus_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat elsewhere in long passages, and a digest of what is left."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
