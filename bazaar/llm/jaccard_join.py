"""Exact similarity join of documents on word n-grams, size-aware.

A document's set holds its distinct n-grams. Two documents link when the
Jaccard similarity of their sets reaches the threshold. As in size-aware set
joins, small and large sets are treated differently:

* small sets list all their subsets of the size that two linked sets must
  share, so two small sets link only if they meet in such a subset;
* large sets scan inverted lists, and need to look only at the first n-grams in
  a global order (frequent ones last), since linked sets share one of those.

The boundary is where listing subsets begins to cost more than scanning lists,
by the number of documents of each size. Small sets close to the boundary are
in the inverted lists too, so no pair across it is lost.

A list is not expanded into all pairs. Its members are first compared with its
smallest member; documents linked that way form groups. After that, only members
of different groups are compared, and these meet only in the first keys that they
share with other groups. All comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.tables import read_corpus_table
from bazaar.llm.words import ASCII_LOWER, Runs, mix, split_words, text_chunks
from bazaar.session import materialize, release

NGRAM_WORDS = 5
THRESHOLD_PERCENT = 80

#: N-grams seen this often in stretches of text that hold them more than once are frequent and go last in the global order.
FREQUENT_DOCUMENTS = 16
#: Length of such a stretch. Only its n-grams are held together; words are split in smaller chunks.
SURVEY_BYTES = 1 << 22
#: As many frequent n-grams as every task can hold (8 MB), the most frequent ones; any choice gives the same links.
MOST_FREQUENT = 1 << 20
#: Assumed share of documents of like size in an inverted list, for the cost of scanning it.
LIST_SHARE = 0.001
#: Most subsets that one small set may list.
MOST_SUBSETS = 2_000


def least_overlap(a: int, b: int, percent: int = THRESHOLD_PERCENT) -> int:
    """Smallest intersection with which sets of sizes a and b reach the threshold."""
    return -(-percent * (a + b) // (100 + percent))


def _partner_sizes(n: int, percent: int) -> range:
    return range(-(-n * percent // 100), n * 100 // percent + 1)


def _subset_sizes(n: int, boundary: int, percent: int) -> list[int]:
    return sorted({least_overlap(n, b, percent) for b in _partner_sizes(n, percent) if b <= boundary} & set(range(1, n + 1)))


def choose_boundary(documents_by_size: dict[int, int], percent: int = THRESHOLD_PERCENT) -> int:
    """Largest set size up to which listing subsets is no dearer than scanning lists."""
    boundary = 0
    for n in range(1, 60):
        alike = sum(documents_by_size.get(b, 0) for b in _partner_sizes(n, percent))
        subsets = sum(comb(n, c) for c in _subset_sizes(n, n, percent))
        scanned = (n - -(-n * percent // 100) + 1) * (1 + LIST_SHARE * alike)
        if subsets > MOST_SUBSETS or subsets > scanned:
            break
        boundary = n
    return boundary


def _distinct_shingles(data, offsets, ngram: int, frequent: np.ndarray):
    """Distinct n-grams of each document in the global order: document index, hash; and the documents' set sizes."""
    words = split_words(ASCII_LOWER[data], offsets)
    runs = Runs(words.hash)
    n_words = np.diff(words.first)
    at = np.arange(max(0, len(words.hash) - ngram + 1))
    at = at[words.doc[at] == words.doc[at + ngram - 1]]
    short = np.flatnonzero((n_words > 0) & (n_words < ngram))
    hashes = np.concatenate([runs.hash(at, at + ngram), runs.hash(words.first[short], words.first[short + 1])])
    doc = np.concatenate([words.doc[at], short])
    rank = hashes >> np.uint64(1)
    if len(frequent):
        found = np.searchsorted(frequent, hashes)
        rank |= (frequent[np.minimum(found, len(frequent) - 1)] == hashes).astype(np.uint64) << np.uint64(63)
    order = np.argsort(rank)
    order = order[np.argsort(doc[order].astype(np.uint16 if len(offsets) <= 65536 else np.int64), kind="stable")]
    doc, hashes = doc[order], hashes[order]
    keep = np.ones(len(doc), bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    doc, hashes = doc[keep], hashes[keep]
    return doc, hashes, np.bincount(doc, minlength=len(offsets) - 1)


def _counted(hashes: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
    """Numbers of documents by n-gram, where there are several, and by set size."""
    values, counts = np.unique(np.concatenate(hashes), return_counts=True)
    values, counts = values[counts > 1], counts[counts > 1]
    size, documents = np.unique(np.concatenate(sizes), return_counts=True)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat([False, True], [len(values), len(size)])),
            pa.array(np.concatenate([values.view(np.int64), size.astype(np.int64)])),
            pa.array(np.concatenate([counts, documents]).astype(np.int64)),
        ],
        names=["is_size", "value", "n"],
    )


def _survey_batches(ngram: int):
    """Numbers of documents by set size, and by n-gram where several documents in a stretch of texts share it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for batch in batches:
            hashes, sizes, n_bytes = [], [], 0
            for _, _, data, offsets in text_chunks(batch.column("text")):
                _, found, size = _distinct_shingles(data, offsets, ngram, none)
                hashes.append(found)
                sizes.append(size)
                n_bytes += len(data)
                if n_bytes >= SURVEY_BYTES:
                    yield _counted(hashes, sizes)
                    hashes, sizes, n_bytes = [], [], 0
            if sizes:
                yield _counted(hashes, sizes)

    return run


@lru_cache(1024)
def _subset_table(n: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(n), size)), np.int64)


def _key_batches(ngram: int, frequent: np.ndarray, boundary: int, percent: int):
    """Per document its set size, two digests of the set, and the keys under which it can meet a linked document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                doc, hashes, sizes = _distinct_shingles(data, offsets, ngram, frequent)
                first = np.cumsum(sizes) - sizes
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(hashes, out=sums[0, 1:])
                np.cumsum(mix(hashes), out=sums[1, 1:])
                digests = sums[:, first + sizes] - sums[:, first]
                place = np.arange(len(doc)) - first[doc]
                n = sizes[doc]
                scanned = (n * 100 // percent > boundary) & (place < n - -(-n * percent // 100) + 1)
                keys, owner, places = [hashes[scanned]], [doc[scanned]], [place[scanned]]
                for d in np.flatnonzero((sizes > 0) & (sizes <= boundary)):
                    own = np.sort(hashes[first[d] : first[d] + sizes[d]])
                    for c in _subset_sizes(int(sizes[d]), boundary, percent):
                        subsets = mix(own)[_subset_table(len(own), c)].sum(axis=1, dtype=np.uint64)
                        keys.append(mix(subsets + mix(np.array([c], np.uint64))))
                        owner.append(np.full(len(subsets), d))
                        places.append(np.full(len(subsets), -1))
                owner = np.concatenate(owner)
                order = np.argsort(owner, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=stop - row))]).astype(np.int32)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(keys)[order].view(np.int64)), pa.array(np.concatenate(places)[order].astype(np.int32))],
                    names=["key", "place"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, stop - row),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pairs),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "keys"],
                )

    return run


def _set_batches(ngram: int):
    """The whole set of each document as sorted 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                _, hashes, sizes = _distinct_shingles(data, offsets, ngram, none)
                ends = np.cumsum(sizes)
                sets = [np.sort(hashes[e - n : e]).tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, stop - row), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return run


def _compare_batches(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _least_common_keys(percent: int) -> str:
    """SQL for the fewest keys that linked sets of sizes n and m have in common in inverted lists.

    Two sets share all common n-grams up to the end of the shorter list of
    keys, so the number of common keys bounds their intersection.
    """
    return f"ceil({percent} * (n + m) / {100 + percent}) - greatest(ceil({percent} * n / 100), ceil({percent} * m / 100)) + 1"


def _similar(pairs: DataFrame, docs: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets reach the threshold."""
    pairs = materialize(pairs, "candidate-pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = materialize(docs.join(ids, "doc_id", "left_semi").mapInArrow(_set_batches(ngram), "doc_id long, shingles binary"), "sets")
    similar = materialize(
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(_compare_batches(percent), "a long, b long"),
        "similar-pairs",
    )
    release(pairs, sets)
    return similar


def _shared_postings(keyed: DataFrame) -> DataFrame:
    """(key, place, doc_id) of every key that several documents have.

    These are the most rows that the join ever moves, many for each document,
    so they carry nothing that can be looked up by document afterwards.
    """
    postings = keyed.select("doc_id", F.explode("keys").alias("k")).select("k.key", "k.place", "doc_id")
    shared_keys = materialize(
        postings.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key"), "shared-keys"
    )
    # written, so that only rows with a shared key are dealt out by document
    shared = materialize(postings.join(shared_keys, "key"), "shared-postings")
    release(shared_keys)
    return shared


def similar_documents(docs: DataFrame, ngram: int = NGRAM_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents by links of at least ``percent`` Jaccard similarity on word n-grams.

    ``docs`` needs a unique doc_id and text; other columns are not read. A-Z is
    lower-cased, words are runs without ASCII white space. A text with fewer
    than ``ngram`` words has its whole word sequence as its only n-gram; an
    empty or null text has none and links with nothing. Rows without a doc_id
    are left out.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    counts = docs.select("text").mapInArrow(_survey_batches(ngram), "is_size boolean, value long, n long").groupBy("is_size", "value").agg(F.sum("n").alias("n"))
    survey = materialize(counts.where(F.col("is_size") & (F.col("value") < 80) | (F.col("n") >= FREQUENT_DOCUMENTS)), "set-survey")
    # both lists are bounded, whatever the number of documents
    by_size = {r.value: r.n for r in survey.where("is_size and value < 80").collect()}
    often = survey.where("not is_size").orderBy(F.desc("n"), "value").limit(MOST_FREQUENT).select("value")
    frequent = np.sort(often.toArrow()["value"].to_numpy().view(np.uint64))
    boundary = choose_boundary(by_size, percent)
    release(survey)

    keyed = materialize(
        docs.mapInArrow(
            _key_batches(ngram, frequent, boundary, percent),
            "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<struct<key:long,place:int>>",
        ),
        "set-keys",
    )
    # equal sets are one class; its smallest document stands for it from here on
    classes = materialize(
        keyed.where("n_shingles > 0").groupBy("n_shingles", "digest_a", "digest_b").agg(F.min("doc_id").alias("class_id")), "set-classes"
    )
    members = materialize(
        keyed.select("doc_id", "n_shingles", "digest_a", "digest_b")
        .join(classes, ["n_shingles", "digest_a", "digest_b"], "left")
        .select("doc_id", "n_shingles", "class_id"),
        "set-members",
    )
    shared = _shared_postings(keyed)
    release(keyed)
    lists = materialize(shared.join(classes.select(F.col("class_id").alias("doc_id"), F.col("n_shingles").alias("n")), "doc_id"), "inverted-lists")
    release(shared)

    head = F.min(F.struct(F.col("doc_id").alias("b"), F.col("n").alias("m"))).alias("head")
    heads = materialize(lists.groupBy("key").agg(head).select("key", "head.*"), "list-heads")
    to_head = lists.withColumnRenamed("doc_id", "a").join(heads, "key").where("a <> b")
    to_head = (
        to_head.where(f"100 * least(n, m) >= {percent} * greatest(n, m)")
        .groupBy("a", "b", "n", "m")
        .agg(F.count_if(F.col("place") >= 0).alias("common"), F.min("place").alias("low"))
        .where(f"low < 0 or common >= {_least_common_keys(percent)}")  # a common subset is enough
    )
    star = _similar(to_head.select("a", "b"), docs, ngram, percent)
    groups = materialize(connected_components(star), "head-groups")

    grouped = lists.join(groups, "doc_id", "left").select("key", "place", F.col("doc_id").alias("a"), "n", F.coalesce("component_id", "doc_id").alias("grp"))
    mixed = grouped.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("key")
    # All that documents of two groups share stands in these lists. Linked ones share several keys, so they also meet
    # in one that has as many of its document's keys from there on; keys further back need not be paired.
    onwards = Window.partitionBy("a").orderBy("place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    n_left = F.count_if(F.col("place") >= 0).over(onwards).alias("n_left")
    rest = materialize(grouped.join(mixed, "key", "left_semi").select("*", n_left), "mixed-lists")
    release(lists, heads, groups)
    other = rest.select("key", F.col("a").alias("b"), F.col("n").alias("m"), F.col("grp").alias("grp_b"), F.col("n_left").alias("n_left_b"))
    across = rest.join(other, "key").where(
        f"a < b and grp <> grp_b and 100 * least(n, m) >= {percent} * greatest(n, m)"
        f" and (place < 0 or least(n_left, n_left_b) >= {_least_common_keys(percent)})"
    )
    keys = materialize(rest.groupBy("a").agg(F.collect_list(F.when(F.col("place") >= 0, F.col("key"))).alias("keys_a")), "shared-keys")
    across = (
        across.groupBy("a", "b", "n", "m")
        .agg(F.min("place").alias("low"))
        .join(keys, "a")
        .join(keys.select(F.col("a").alias("b"), F.col("keys_a").alias("keys_b")), "b")
        .where(f"low < 0 or size(array_intersect(keys_a, keys_b)) >= {_least_common_keys(percent)}")
    )
    more = _similar(across.select("a", "b"), docs, ngram, percent)
    release(keys)
    found = connected_components(more.union(star)).withColumnRenamed("doc_id", "class_id")
    release(rest, classes, star, more)
    return members.join(found, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id"))


def one_document_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group of similar documents the smallest doc_id stays, and so do rows without a doc_id."""
    repeated = similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti")


def corpus_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its set size and its group of near-duplicates."""
    return similar_documents(read_corpus_table(spark, data_dir, "documents"))
