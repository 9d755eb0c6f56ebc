"""Groups of spelling variants: each word points to the common word one letter away.

Two words within one inserted, deleted or replaced letter share the half that
the edit leaves alone, and the letters of their other halves, as a multiset,
differ in two places at most. The multiset is a binary vector (first e, second
e, ...), cut into a few parts: within a distance of k, all but k parts agree.
So each word gets one signature per choice of all but k parts, joined with the
untouched half. Words that share a signature are verified; no pair is missed.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.words import ASCII_LOWER, byte_class, mix, split_words, text_chunks
from bazaar.session import materialize, release

LATIN_LEAD = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8
_A_TO_Z = byte_class(bytes(range(97, 123)))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Distance of the letter vectors, and the number of parts they are cut into: for a replaced letter, and for one more or less.
REPLACED, MOVED = (2, 4), (1, 3)


def latin_words(data: np.ndarray, offsets: np.ndarray):
    """Runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, and the lower-cased bytes."""
    data = ASCII_LOWER[data]
    lead = data == LATIN_LEAD
    keep = _A_TO_Z[data] | lead
    keep[1:] |= lead[:-1]
    return split_words(np.where(keep, data, np.uint8(32)), offsets), data


def _count_batches(least_letters: int, most_held: int = 1 << 18):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([w.decode() for w in held], pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                words, data = latin_words(data, offsets)
                _, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                start, end = words.start[first], words.end[first]
                leads = np.append(0, np.cumsum(data == LATIN_LEAD))
                long = end - start - (leads[end] - leads[start]) >= least_letters
                raw = data.tobytes()
                for s, e, times in zip(start[long].tolist(), end[long].tolist(), n[long].tolist()):
                    held[raw[s:e]] += times
                if len(held) >= most_held:
                    yield flush()
        yield flush()

    return run


def _letter_parts(letters: np.ndarray, parts: int) -> np.ndarray:
    """Hash of each part of the letters' multiset, one row per word."""
    letters = np.sort(letters, axis=1).astype(np.uint64)
    at = np.arange(letters.shape[1])
    new = np.ones(letters.shape, bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    times = at - np.maximum.accumulate(np.where(new, at, 0), axis=1)  # how often the letter came before
    element = mix(letters * _STEP + times.astype(np.uint64))
    part = element % np.uint64(parts)
    return np.stack([np.where(part == p, mix(element), 0).sum(axis=1, dtype=np.uint64) for p in range(parts)], axis=1)


def _signatures(codes: np.ndarray) -> Iterator[np.ndarray]:
    """All signatures of words of one length, given their code points."""
    length = codes.shape[1]
    for kind, (shorter, (distance, parts)) in enumerate(((length, REPLACED), (length, MOVED), (length - 1, MOVED))):
        half = shorter // 2
        for side, (kept, rest) in enumerate(((codes[:, :half], codes[:, half:]), (codes[:, length - half :], codes[:, : length - half]))):
            power = np.cumprod(np.full(half, _STEP | np.uint64(1)), dtype=np.uint64)
            same = mix((kept.astype(np.uint64) * power).sum(axis=1, dtype=np.uint64))
            letters = _letter_parts(rest, parts)
            for k, chosen in enumerate(itertools.combinations(range(parts), parts - distance)):
                label = np.uint64((((shorter * 2 + min(kind, 1)) * 2 + side) * 8 + k) & (1 << 62) - 1)
                total = mix(same + mix(np.full(1, label)))
                for p in chosen:
                    total = mix(total + letters[:, p])
                yield total.astype(np.int64)


def _sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        length = np.array([len(w) for w in words], np.int64)
        for size in np.unique(length):
            at = np.flatnonzero(length == size)
            codes = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(len(at), size)
            rows = batch.take(pa.array(at))
            for signature in _signatures(codes):
                yield pa.RecordBatch.from_arrays([pa.array(signature), rows.column("word"), rows.column("n")], names=["signature", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words (word, n) one inserted, deleted or replaced letter apart: word, near, near_n."""
    signed = materialize(words.select("word", "n").mapInArrow(_sign_batches, "signature long, word string, n long"), "word-signatures")
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    close = signed.join(other, "signature").where("word < near and levenshtein(word, near, 1) = 1")
    pairs = materialize(close.select("word", "n", "near", "near_n").distinct(), "near-words")
    release(signed)
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with the last word that each chain of forms reaches, by pointer doubling.

    Counts at least double along a chain, so a handful of rounds is enough.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialize(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        release(links)
        if step.where("moved").isEmpty():
            return step.drop("moved")
        links = step


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """The words of all texts, each with the more frequent word it is a variant of.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), A-Z
    lower-cased, of ``least_letters`` letters and ``least_count`` places or more.

    Returns word, form (the most frequent word one letter away if it stands at
    least ``ratio`` times as often, ties to the smallest by code points; else
    null), root (where following the forms ends; the word itself without one),
    n (places), n_near (words one letter away) and form_n.

    Null and empty texts hold no word. Ids are not used, so repeated rows count
    each time, and columns other than text are ignored. ``ratio`` is above 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could run in circles")
    counted = docs.select("text").mapInArrow(_count_batches(least_letters), "word string, n long")
    words = materialize(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = F.col("best.near_n") >= F.col("n") * ratio
    known = materialize(
        words.join(near, "word", "left").select(
            "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(enough, F.col("best.near_n")).alias("form_n")
        ),
        "word-forms",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
