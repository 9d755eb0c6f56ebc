"""Toxicity scores from subword embeddings under a linear softmax.

A word is the bag of its character n-grams, so an unseen misspelling shares
most vectors with the words it was made from. The vectors of a passage are
averaged and a two-class softmax is put on top; both are trained jointly in
numpy. A document is as toxic as its most toxic passage, in training as in
scoring, so a few words in a long text count as much as in a short one.

The model is fitted on a bounded sample of labelled documents. For scoring it
shrinks to one number per n-gram bucket, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.llm.words import ASCII_LOWER, _BYTE_VALUES, Runs, _byte_powers, byte_class, ranges, split_words, text_chunks

#: Letters: a-z after lower-casing, and every byte of a character beyond ASCII.
LETTERS = byte_class(bytes([*range(97, 123), *range(128, 256)]))
NGRAM_BYTES = (3, 4, 5, 6)
BUCKETS = 1 << 20  # the upper 20 bits of a hash
#: An n-gram whose number of toxic documents is z standard deviations off the usual counts z^2 / (z^2 + SHRINKAGE).
#: So a few documents are enough where all are toxic, and single texts are not learned by heart.
SHRINKAGE = 30
PASSAGE_WORDS = 16
TRAINING_DOCUMENTS = 4_000
UPDATE_ROWS = 1 << 15
#: Bytes of text to train on, half of them toxic; a text longer than a sixteenth of this is not used for training.
TRAINING_BYTES = 64 << 20


@dataclass
class ToxicityModel:
    """Share of every n-gram bucket in the difference of the two class scores, and the bias."""

    weight: np.ndarray
    bias: float


def _word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of the given words, word by word, and how many each word has (one at least: the word itself)."""
    runs = Runs(_BYTE_VALUES[data], _byte_powers)
    length = end - start
    grams = [runs.hash(start, end) * np.uint64(3)]
    owner = [np.arange(len(start))]
    for n in NGRAM_BYTES:
        word, at = ranges(start, np.maximum(length - n + 1, 0))
        grams.append(runs.hash(at, at + n))
        owner.append(word)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(grams)[order] >> np.uint64(44)).astype(np.int32), np.bincount(owner, minlength=len(start))


def _passages(words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every passage, and the first passage of every document (one more entry than documents)."""
    count = -(-np.diff(words.first) // PASSAGE_WORDS)
    doc, within = ranges(np.zeros(len(count), np.int64), count)
    return words.first[doc] + within * PASSAGE_WORDS, np.concatenate([[0], np.cumsum(count)])


def _descend(value: np.ndarray, step: np.ndarray, seen: np.ndarray, rate: float) -> None:
    """One gradient step in place, scaled by the steps seen so far."""
    seen += step * step
    value -= rate * step / np.sqrt(seen)


def _nothing_learned() -> ToxicityModel:
    """Nothing is toxic."""
    return ToxicityModel(np.zeros(BUCKETS, np.float32), -700.0)


def train(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, dimensions: int = 8, rounds: int = 100, rate: float = 1.0, seed: int = 1) -> ToxicityModel:
    """Fit embeddings and softmax jointly by full-batch gradients; texts without a word are left out.

    ``weight`` gives each document's share in the loss.
    """
    word_ids, grams, sizes, firsts, bounds, kept = [], [], [], [], [0], []
    documents, toxic_documents = np.zeros((2, BUCKETS))  # that hold each n-gram
    n_words = n_passages = 0
    for row, stop, data, offsets in text_chunks(texts):
        data = ASCII_LOWER[data]
        words = split_words(data, offsets, LETTERS)
        values, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        g, n = _word_grams(data, words.start[first], words.end[first])
        passage, by_doc = _passages(words)
        doc, word = np.divmod(np.unique(words.doc * len(values) + inverse), max(1, len(values)))
        documents += np.bincount(g, np.repeat(np.bincount(word, minlength=len(values)), n), BUCKETS)
        toxic_documents += np.bincount(g, np.repeat(np.bincount(word, toxic[row + doc], len(values)), n), BUCKETS)
        word_ids.append((inverse + sum(map(len, sizes))).astype(np.int32))
        grams.append(g)
        sizes.append(n)
        firsts.append(passage + n_words)
        filled = np.diff(by_doc) > 0
        kept.append(row + np.flatnonzero(filled))
        bounds += (by_doc[1:][filled] + n_passages).tolist()
        n_words += len(words.hash)
        n_passages += len(passage)
    if not kept or not sum(map(len, kept)):
        return _nothing_learned()
    known = np.flatnonzero(documents)
    usual = toxic.mean()
    evidence = (toxic_documents[known] - usual * documents[known]) ** 2 / (usual * (1 - usual) * documents[known] + 1)
    trust = evidence / (evidence + SHRINKAGE)
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    held = []  # n-grams with a vector, by word
    for i, (g, n) in enumerate(zip(grams, sizes)):
        keep = place[g] >= 0
        held.append(np.bincount(np.repeat(np.arange(len(n)), n)[keep], minlength=len(n)))
        grams[i] = place[g[keep]]
    word_of, gram, size, held, first, rows = map(np.concatenate, (word_ids, grams, sizes, held, firsts, kept))
    start_of = np.cumsum(held) - held
    filled = np.flatnonzero(held)
    bounds = np.array(bounds)
    ends = np.append(first[1:], n_words)
    total = np.add.reduceat(size[word_of], first)

    rng = np.random.default_rng(seed)
    trust = trust.astype(np.float32)
    table = rng.standard_normal((len(known), dimensions), np.float32)
    table *= 0.01
    head = np.zeros((dimensions, 2))
    head[:, 1] = rng.normal(0, 0.1, dimensions)
    bias = np.zeros(2)
    target, share = toxic[rows].astype(float), weight[rows] / weight[rows].sum()
    speed = [np.full_like(table, 1e-8), np.full_like(head, 1e-8), np.full_like(bias, 1e-8)]
    for _ in range(rounds):
        by_word = np.zeros(len(size), np.float32)
        if len(filled):
            by_word[filled] = np.add.reduceat((trust * (table @ (head[:, 1] - head[:, 0]).astype(np.float32)))[gram], start_of[filled])
        margin = np.add.reduceat(by_word[word_of], first) / total
        # the most toxic passage of each document
        top = np.maximum.reduceat(margin, bounds[:-1])
        at = np.flatnonzero(margin == np.repeat(top, np.diff(bounds)))
        passage = at[np.searchsorted(at, bounds[:-1])]
        slope = share * (1 / (1 + np.exp(-(top + bias[1] - bias[0]))) - target)
        doc, w = ranges(first[passage], ends[passage] - first[passage])
        w = word_of[w]
        word, g = ranges(start_of[w], held[w])
        pull = trust * np.bincount(gram[g], (slope / total[passage])[doc][word], len(known)).astype(np.float32)
        toward = table.T @ pull
        apart = (head[:, 1] - head[:, 0]).astype(np.float32)
        for i in range(0, len(known), UPDATE_ROWS):  # in place, so that the table is never held twice
            _descend(table[i : i + UPDATE_ROWS], np.outer(pull[i : i + UPDATE_ROWS], apart), speed[0][i : i + UPDATE_ROWS], rate)
        _descend(head, np.stack([-toward, toward], 1), speed[1], rate)
        _descend(bias, np.array([-slope.sum(), slope.sum()]), speed[2], rate)
    out = np.zeros(BUCKETS, np.float32)
    out[known] = trust * (table @ (head[:, 1] - head[:, 0]).astype(np.float32))
    return ToxicityModel(out, float(bias[1] - bias[0]))


def _score_batches(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text"), 1 << 19):
                data = ASCII_LOWER[data]
                words = split_words(data, offsets, LETTERS)
                _, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
                margin = np.full(stop - row, -np.inf)
                if len(first):
                    gram, size = _word_grams(data, words.start[first], words.end[first])
                    by_word = np.add.reduceat(model.weight[gram].astype(np.float64), np.cumsum(size) - size)
                    passage, by_doc = _passages(words)
                    value = np.add.reduceat(by_word[inverse], passage) / np.add.reduceat(size[inverse], passage)
                    filled = np.diff(by_doc) > 0
                    margin[filled] = np.maximum.reduceat(value, by_doc[:-1][filled])
                score = np.where(np.isfinite(margin), 1 / (1 + np.exp(-np.clip(margin + model.bias, -700, 700))), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, stop - row), pa.array(score)], names=["doc_id", "score"])

    return run


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never used in training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _train_batches(counts: dict[int, int]):
    """Train on all rows of the task; returns the model as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [pa.Table.from_batches([b]) for b in batches]
        if not rows:
            return
        sample = pa.concat_tables(rows).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows.clear()
        toxic = sample["toxic"].to_numpy().astype(np.int64)
        weight = np.ones(len(toxic))
        for c in (0, 1):
            weight[toxic == c] = counts.get(c, 0) / max(1, (toxic == c).sum())
        model = train(sample["text"], toxic, weight)
        yield pa.RecordBatch.from_arrays([pa.array([model.weight.tobytes()], pa.binary()), pa.array([model.bias])], names=["weight", "bias"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, most_bytes: int = TRAINING_BYTES) -> ToxicityModel:
    """Train on at most ``most`` labelled documents and ``most_bytes`` of text, half of them toxic where there are enough.

    Held-out documents are not used. The choice follows a hash of doc_id and
    takes turns between the languages (column lang, if there is one), so that
    small ones are represented. Null labels and texts are not used. The loss
    weighs both classes by their true shares. One task trains; only the weights
    come back.
    """
    usable = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    counts = {r.toxic: r.n for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).cast("double")
    if "lang" in docs.columns:
        languages = docs.where("text is not null").groupBy("doc_id").agg(F.coalesce(F.min("lang"), F.lit("")).alias("lang"))
        usable = usable.join(languages, "doc_id")
        usable = usable.join(usable.groupBy("toxic", "lang").agg(F.count("*").alias("n")), ["toxic", "lang"])
        # of n evenly spread numbers the k-th smallest is about k / n: its turn is k in every language
        turn = turn * F.col("n")
    ranked = usable.select("doc_id", "toxic", turn.alias("turn"))
    chosen = [ranked.where(F.col("toxic") == c).orderBy("turn", "doc_id").limit(most // 2) for c in (1, 0)]
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes // 16)
    so_far = Window.partitionBy("toxic").orderBy("turn", "doc_id", "text")
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").withColumn("bytes", F.sum(F.octet_length("text")).over(so_far))
    sample = sample.where(F.col("bytes") <= most_bytes // 2).select("doc_id", "text", "toxic").repartition(1)
    model = sample.mapInArrow(_train_batches(counts), "weight binary, bias double").first()
    return ToxicityModel(np.frombuffer(model.weight, np.float32), model.bias) if model else _nothing_learned()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a text without letters, or a null one, scores 0."""
    return docs.select("doc_id", "text").mapInArrow(_score_batches(model), "doc_id long, score double")


def without_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; rows without a doc_id stay."""
    rejected = score_toxicity(docs.where("doc_id is not null"), fit_toxicity(docs, labels)).where("score >= 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
