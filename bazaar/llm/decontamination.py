"""Documents that hold benchmark items, by TF-IDF retrieval.

Benchmark items become TF-IDF vectors over their own words, weighted by how
many documents of the whole corpus hold each word. A randomised singular value
decomposition, summed over the benchmark's partitions, gives their latent
space. A passage of a document is compared in that space with the items that it
shares some rare words with, and near ones are checked word by word: the longest common subsequence
must cover most of the item, or half of it if the answer stands there too. So
copies are found as well as paraphrases that keep the order of ideas.

An item's words become common when the item itself is, so every word keeps some
weight, and what surrounds an item in its passage does not count against it.

The benchmark is a stated query set. It is searched in blocks of bounded size.
The space of a block keeps most of every item's vector, so no item is lost in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.llm.words import byte_class, ranges, split_words, text_chunks
from bazaar.session import materialize

#: Digits, letters a-z (texts are in lower case), and every byte of a character beyond ASCII.
LETTERS_AND_DIGITS = byte_class(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
RANK = 256
#: A passage is three steps of this many words.
STEP_WORDS = 16
#: Least share of the weight of an item, or of the passage where that is lighter, that both have in common.
LEAST_OVERLAP = 0.15
#: Shares of an item's words in order that count as a leak, alone and with the answer.
LEAK_SHARE, LEAK_SHARE_WITH_ANSWER = 0.75, 0.5
ANSWER_WORDS = 4
#: Rare words of an item that a passage must hold before the two are compared.
LEAST_RARE_WORDS = 3
#: Share of every item's weight that the latent space keeps at least.
KEPT_WEIGHT = 0.9

_SCHEMA = "doc_id long, item_id long, start_word long, cosine double, common_share double, has_answer boolean"


@dataclass
class Items:
    """A block of benchmark items: ids, word hashes, and the sorted distinct words with a quick filter."""

    ids: np.ndarray
    words: list[np.ndarray]
    vocabulary: np.ndarray
    filter: np.ndarray

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the vocabulary, and their indexes there."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        index = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        hit = self.vocabulary[index] == hashes[at]
        return at[hit], index[hit]


def _text_words(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in text_chunks(pc.utf8_lower(texts)):
        words = split_words(data, offsets, LETTERS_AND_DIGITS)
        out += np.split(words.hash, words.first[1:-1])
    return out


def _read_block(rows: pa.Table) -> Items:
    words = _text_words(rows["text"])
    vocabulary = np.unique(np.concatenate(words))
    quick = np.zeros(1 << 20, bool)
    quick[vocabulary >> np.uint64(44)] = True
    return Items(rows["item_id"].to_numpy(), words, vocabulary, quick)


def _frequency_batches(items: Items):
    """Documents that hold each word of the vocabulary; word -1 counts the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros(len(items.vocabulary), np.int64), 0
        for batch in batches:
            documents += len(batch)
            for _, _, data, offsets in text_chunks(pc.utf8_lower(batch.column("text"))):
                words = split_words(data, offsets, LETTERS_AND_DIGITS)
                at, index = items.lookup(words.hash)
                once = np.unique(words.doc[at] * len(counts) + index)
                counts += np.bincount(once % len(counts), minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(counts[held], documents))], names=["word", "n"])

    return run


def _tf_idf(words: list[np.ndarray], items: Items, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF rows over the vocabulary; a row without a word of it is zero."""
    rows = np.zeros((len(words), len(idf)))
    for row, own in zip(rows, words):
        _, index = items.lookup(own)
        np.add.at(row, index, idf[index])
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def latent_basis(benchmark: DataFrame, items: Items, idf: np.ndarray, rank: int = RANK, power_steps: int = 1) -> np.ndarray:
    """Leading right singular vectors (words x rank) of the items' TF-IDF matrix A.

    Randomised range finder: every partition adds up A'(A G) over its own items
    for a common random G; the sums are as small as the vocabulary times the rank.
    The space gets as few dimensions as keep ``KEPT_WEIGHT`` of every item.
    """
    rank = min(rank, len(items.ids), len(idf))
    basis = np.random.default_rng(1).normal(size=(len(idf), rank))

    def sketch(current: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(current.shape)
            for batch in batches:
                a = _tf_idf(_text_words(batch.column("text")), items, idf)
                total += a.T @ (a @ current)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        return run

    for _ in range(power_steps + 1):
        parts = benchmark.select("text").coalesce(8).mapInArrow(sketch(basis), "part binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(p.part).reshape(basis.shape) for p in parts))[0]
    items_in_space = basis.T @ _tf_idf(items.words, items, idf).T
    turned, _, _ = np.linalg.svd(items_in_space, full_matrices=False)
    kept = np.cumsum((turned.T @ items_in_space) ** 2, axis=0).min(axis=1)
    return (basis @ turned)[:, : int(np.searchsorted(kept, KEPT_WEIGHT * kept[-1])) + 1]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _rare_words(items: Items, idf: np.ndarray) -> tuple[np.ndarray, ...]:
    """An inverted index from words to the items that they are rare words of.

    A passage with a share s of an item's n words holds at least k of its
    n - s * n + k rarest ones, so only those are indexed: first posting of each
    word, item and number of places per posting, and k for every item.
    """
    postings, needed = [], []
    for i, own in enumerate(items.words):
        index = np.searchsorted(items.vocabulary, own)
        least = -(-len(own) * LEAK_SHARE_WITH_ANSWER // 1)
        k = min(LEAST_RARE_WORDS, least)
        word, times = np.unique(index[np.argsort(-idf[index], kind="stable")][: int(len(own) - least + k)], return_counts=True)
        postings.append(np.stack([word, np.full(len(word), i), times]))
        needed.append(k)
    word, item, times = np.concatenate(postings, axis=1)
    order = np.argsort(word, kind="stable")
    return np.searchsorted(word[order], np.arange(len(idf) + 1)), item[order], times[order], np.array(needed, np.float32)


def _search_batches(items: Items, idf: np.ndarray, latent: np.ndarray, answer_words: int):
    """``latent``: words x items, each item's vector as the latent space keeps it."""
    other = float(np.mean(idf**2))
    words_of = [w.tolist() for w in items.words]
    length = np.array([np.linalg.norm(np.bincount(items.lookup(w)[1], minlength=len(idf)) * idf) for w in items.words])
    first_posting, posting_item, posting_times, needed = _rare_words(items, idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found: dict[tuple[int, int], tuple] = {}
            for row, _, data, offsets in text_chunks(pc.utf8_lower(batch.column("text")), 1 << 20):
                words = split_words(data, offsets, LETTERS_AND_DIGITS)
                at, index = items.lookup(words.hash)
                if not len(at):
                    continue
                steps = -(-np.diff(words.first) // STEP_WORDS)
                first_step = np.cumsum(steps) - steps
                doc_of_step = np.repeat(np.arange(len(steps)), steps)
                start_of = words.first[doc_of_step] + (np.arange(len(doc_of_step)) - first_step[doc_of_step]) * STEP_WORDS
                end_of = np.minimum(start_of + 3 * STEP_WORDS, words.first[doc_of_step + 1])  # a passage ends with its document
                # rare words of each item in each step, then in each passage
                hit, posting = ranges(first_posting[index], first_posting[index + 1] - first_posting[index])
                step_of = np.searchsorted(start_of, at[hit], "right") - 1
                rare = np.bincount(step_of * len(words_of) + posting_item[posting], posting_times[posting], len(start_of) * len(words_of)).astype(np.float32).reshape(-1, len(words_of))
                passage = rare.copy()
                for ahead in (1, 2):
                    same = doc_of_step[ahead:] == doc_of_step[:-ahead]
                    passage[:-ahead] += rare[ahead:] * same[:, None]
                step, item = np.nonzero(passage >= needed)
                # the weight that a passage and an item have in common; words outside the vocabulary weigh as much as a usual one inside
                weight = np.full(len(words.hash), other)
                weight[at] = idf[index] ** 2
                total = np.append(0, np.cumsum(weight))
                size = np.sqrt(np.maximum(total[end_of[step]] - total[start_of[step]], 1e-12))
                low = np.searchsorted(at, start_of[step])
                pair, word = ranges(low, np.searchsorted(at, end_of[step]) - low)
                near = np.bincount(pair, latent[index[word], item[pair]], len(step))
                lighter = np.minimum(size, length[item])
                alike = near * length[item] >= LEAST_OVERLAP * lighter * lighter
                for step, item, cosine in zip(step[alike].tolist(), item[alike].tolist(), (near / size)[alike].tolist()):
                    doc = int(doc_of_step[step])
                    own = words_of[item]
                    start = int(words.first[doc] + (step - first_step[doc]) * STEP_WORDS)
                    low = max(int(words.first[doc]), start - len(own))
                    here = words.hash[low : min(int(words.first[doc + 1]), start + 3 * STEP_WORDS + len(own))].tolist()
                    # no more words can stand in order than stand there at all
                    if sum(map(set(here).__contains__, own)) < LEAK_SHARE_WITH_ANSWER * len(own):
                        continue
                    share = common_subsequence(own, here) / len(own)
                    if share < LEAK_SHARE_WITH_ANSWER:
                        continue
                    answer = own[-answer_words:]
                    has_answer = any(here[i : i + len(answer)] == answer for i in range(len(here) - len(answer) + 1))
                    if share >= LEAK_SHARE or has_answer and share >= LEAK_SHARE_WITH_ANSWER:
                        key = (row + doc, item)
                        found[key] = max(found.get(key, (0.0,)), (share, cosine, start - int(words.first[doc]), has_answer))
            rows = [(ids[d], int(items.ids[i]), s, c, x, a) for (d, i), (x, c, s, a) in found.items()]
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "start_word", "cosine", "common_share", "has_answer"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, answer_words: int = ANSWER_WORDS) -> DataFrame:
    """Benchmark items that stand in documents, copied or paraphrased.

    ``docs``: doc_id, text; ``benchmark``: item_id, text, the last
    ``answer_words`` words being the answer. Null and wordless texts match
    nothing.

    Returns one row per document and item: doc_id, item_id, start_word of the
    best passage, cosine, common_share (of the item's words, in order) and has_answer.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    blocks = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    n = blocks.count()
    number = -(-n // (RANK * 3 // 4)) or 1
    blocks = blocks.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(number)))
    found = spark.createDataFrame([], _SCHEMA)
    for b in range(number):
        block = blocks.where(F.col("block") == b)
        rows = block.toArrow()
        if not len(rows) or not any(map(len, _text_words(rows["text"]))):
            continue
        items = _read_block(rows.filter(pa.array([len(w) > 0 for w in _text_words(rows["text"])])))
        counts = {r.word: r.n for r in texts.mapInArrow(_frequency_batches(items), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
        total = max(1, counts.pop(-1, 0))
        frequency = np.ones(len(items.vocabulary))
        for word, c in counts.items():
            frequency[word] = c
        idf = np.log1p(total / frequency)
        basis = latent_basis(block, items, idf)
        latent = (idf[:, None] * (basis @ (basis.T @ _tf_idf(items.words, items, idf).T))).astype(np.float32)
        found = found.union(texts.mapInArrow(_search_batches(items, idf, latent, answer_words), _SCHEMA))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = materialize(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus, with the document that holds it."""
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
