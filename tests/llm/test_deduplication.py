"""Passage, line and document deduplication against brute force."""

from __future__ import annotations

from collections import Counter

from bazaar.llm.jaccard_join import _shared_postings, one_document_per_group, similar_documents
from bazaar.llm.line_dedup import remove_repeated_lines
from bazaar.llm.substring_dedup import remove_repeated_passages


def test_repeated_passages_go(docs, no_docs, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[doc].text == b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        assert (got[doc].n_words, got[doc].n_removed) == (len(w), len(gone))
    assert got[50].factors[0].reference_doc_id in (51, 52)
    assert remove_repeated_passages(no_docs).count() == 0


def test_groups_of_similar_documents(docs, no_docs, texts):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert got[34][1] == 33 and got[52][1] == 50
    assert similar_documents(no_docs).count() == 0


def test_repeated_and_nearly_repeated_lines_go(spark, docs, no_docs):
    rows = [
        (1, "a line that stands here first\nshort one\n\nshort one", 9),
        (2, "a line that stands here first\na line which stands here first\na line that stands first\nkept as it is new", 9),
        (3, "a very line that stands here first\na first line that stands here\nshort two", 9),
        (4, None, 9),
    ]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_removed int"))
    assert got.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {
        1: ("a line that stands here first\nshort one\n", 4, 1),
        2: ("kept as it is new", 4, 3),
        3: ("a first line that stands here\nshort two", 3, 1),
        4: (None, 0, 0),
    }
    assert remove_repeated_lines(docs).count() == docs.count()
    assert remove_repeated_lines(no_docs).count() == 0


def test_blank_lines_are_never_repeats(spark):
    text = "one\r\n\r\ntwo\r\n\t\n \n\t\nthree\r\n\r\n"
    kept = remove_repeated_lines(spark.createDataFrame([(1, text), (2, "\r\n\tfour\n\r")], "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in kept.collect()} == {1: (text, 0), 2: ("\r\n\tfour\n\r", 0)}


def test_documents_without_an_id_outlive_near_duplicates(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (None, "a text of its own"), (None, None), (3, None)]
    kept = one_document_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_postings_hold_shared_keys_and_nothing_known_by_document(spark):
    rows = [(1, 3, [(7, 0), (8, 1)]), (2, 3, [(8, 0), (9, 1)]), (3, 0, [])]
    keyed = spark.createDataFrame(rows, "doc_id long, n_shingles long, keys array<struct<key:long,place:int>>")
    postings = _shared_postings(keyed)
    assert postings.columns == ["key", "place", "doc_id"]
    assert sorted(map(tuple, postings.collect())) == [(8, 0, 2), (8, 1, 1)]
