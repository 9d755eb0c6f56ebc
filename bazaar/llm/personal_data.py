"""Personal data in texts, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Beyond them,
a term can disclose that protected data stands next to it. The corpus tells how
strongly: of all places of a term, the share that lies within a few words of an
entity, against the same share for any word. Terms above the disclosure
threshold become spans of their own and are generalised with the entities.

Counts cover the whole corpus and every term. However many terms disclose
something, they stay in a table, which is joined with the words of the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.session import materialize

KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"
#: Words on either side of an entity that count as near.
REACH = 3
#: Least number of places near an entity that a term is judged by.
LEAST_PLACES = 20
#: Least share of a term's places near an entity, and least information (bits) that the term gives about one.
DISCLOSURE_SHARE, DISCLOSURE_BITS = 0.5, 2.0
#: Disclosing terms are told from most other words by this many upper bits of a checksum.
FILTER_BITS = 20

_DIGIT = re.compile("[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only begin where a run of digits does, so long runs are read once
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind, then start; candidates that fail their check are dropped."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def _near_words(text: str, entities: list[tuple[str, int, int]]) -> set[tuple[int, int]]:
    """Spans of the words within reach of an entity and outside all entities."""
    near: set[tuple[int, int]] = set()
    for _, start, end in entities:
        left = text.rfind("\n", 0, start) + 1
        before = [m.span() for m in _WORD.finditer(text, max(left, start - 40 * REACH), start)]
        right = text.find("\n", end)
        after = _WORD.finditer(text, end, min(len(text) if right < 0 else right, end + 40 * REACH))
        near.update(before[-REACH:])
        near.update(m.span() for m, _ in zip(after, range(REACH)))
    return {(a, b) for a, b in near if not any(a < end and start < b for _, start, end in entities)}


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term stands near an entity, and anywhere; the term null counts entities and words."""
    for batch in batches:
        near: Counter = Counter()
        words: Counter = Counter()
        for text in batch.column("text").to_pylist():
            if text:
                words.update(_WORD.findall(text))
                if entities := find_entities(text):
                    near[None] += len(entities)
                    near.update(text[a:b].lower() for a, b in _near_words(text, entities))
        places: Counter = Counter({None: words.total()})
        for word, n in words.items():
            places[word.lower()] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(places), pa.string()), pa.array([near[t] for t in places], pa.int64()), pa.array(list(places.values()), pa.int64())],
            names=["term", "near", "n"],
        )


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms whose presence gives an entity away, in lower case: one column, term."""
    counts = docs.select("text").mapInArrow(_count_batches, "term string, near long, n long").groupBy("term").agg(F.sum("near").alias("near"), F.sum("n").alias("n"))
    counts = counts.withColumn("share", F.col("near") / F.greatest("near", "n"))
    judged = materialize(counts.where(f"term is null or near >= {LEAST_PLACES} and share >= {DISCLOSURE_SHARE}"), "term-counts")
    total = judged.where("term is null").first()
    usual = min(1.0, 2 * REACH * total.near / total.n) if total and total.n else 1.0
    return judged.where(F.col("term").isNotNull() & (F.col("share") >= usual * 2**DISCLOSURE_BITS)).select("term")


def _word_batches(marked: np.ndarray):
    """The distinct words of each text that may be disclosing terms, with the text's key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, terms = [], []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
                own = {w.lower() for w in set(_WORD.findall(text or ""))}
                own = [w for w in own if marked[crc32(w.encode()) >> 32 - FILTER_BITS]]
                keys += [key] * len(own)
                terms += own
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(terms, pa.string())], names=["text_key", "term"])

    return run


def _with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """doc_id and text of every row, and the array ``terms`` of the given terms in it, null without any."""
    rows = docs.select("doc_id", "text")
    # at most 2 ** FILTER_BITS numbers, however many terms there are
    slots = terms.select(F.shiftright(F.crc32(F.col("term").cast("binary")), 32 - FILTER_BITS).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    if not len(slots):
        return rows.withColumn("terms", F.lit(None).cast("array<string>"))
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[slots] = True
    # equal texts hold equal terms, so their hash serves as a key where doc_id is null or repeated
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    words = rows.select("text_key", "text").mapInArrow(_word_batches(marked), "text_key long, term string")
    held = materialize(words.join(terms, "term").groupBy("text_key").agg(F.collect_set("term").alias("terms")), "held-terms")
    return rows.join(held, "text_key", "left").select("doc_id", "text", "terms")


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sanitise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span generalised to its kind; overlapping spans become one."""
    out, free = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= free:
            out += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def _span_batches(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, terms in zip(batch.column("text"), batch.column("terms")):
                text, terms = text.as_py() or "", frozenset(terms.as_py() or ())
                base = find_entities(text)
                spans = base + ([(TERM_KIND, *m.span()) for m in _WORD.finditer(text) if m[0].lower() in terms] if terms else [])
                counts = Counter(kind for kind, _, _ in base)
                row = [*(counts[k] for k in KINDS), hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)]
                rows.append([*row, sanitise(text, spans)] if with_text else row)
            columns = list(zip(*rows)) or [()] * (6 + with_text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", *(["text"] if with_text else [])],
            )

    return run


def find_personal_data(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Spans of personal data and disclosing terms of every row of ``docs`` (doc_id, text).

    A null text counts as empty. Returns doc_id, n_email, n_ip, n_card, n_phone,
    base_sha256 (digest of the pattern spans), spans (all spans as
    kind:start:end, disclosing terms last) and, if asked for, the sanitised text.
    """
    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string" + ", text string" * with_text
    return _with_terms(docs, disclosing_terms(docs)).mapInArrow(_span_batches(with_text), schema)


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return find_personal_data(read_corpus_table(spark, data_dir, "documents"), with_text=False)
