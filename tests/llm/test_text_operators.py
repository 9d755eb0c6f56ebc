"""Tokenising, filtering, formatting and search: exact round trips, brute force and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random

import sentencepiece

from bazaar.llm import personal_data, toxicity
from bazaar.llm.decontamination import common_subsequence, find_leaks
from bazaar.llm.license_scan import scan_licenses
from bazaar.llm.piece_tokenizer import MODEL_FILE, encode_texts, read_model
from bazaar.llm.reply_trees import best_paths, conversation_digests, format_conversations, read_back
from bazaar.llm.vector_search import top_inner_products
from pyspark.sql import functions as F


def test_ids_equal_the_library(docs, no_docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    got = {r.doc_id: r.token_ids for r in encode_texts(docs, read_model()).collect()}
    assert got == {i: library.encode(t or "") for i, t in texts.items()}
    assert encode_texts(no_docs, read_model()).count() == 0


def test_leaks_are_found_as_copy_and_paraphrase(spark, docs, no_docs):
    # made-up questions; the last four words are the answer
    item = "which river runs past the old mill near the northern harbour before it meets the sea answer the silver winding brook"
    paraphrase = "tell me which river runs by the old mill close to the harbour before the sea : the silver winding brook"
    rows = [(100, "x y z " * 30 + item.upper() + " w" * 50), (101, paraphrase), (102, "which river runs past the old mill"), (103, None)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(more, benchmark).collect()} == {(100, 7), (101, 7)}
    assert find_leaks(no_docs, benchmark).count() == 0 == find_leaks(docs, benchmark.where("false")).count()
    assert common_subsequence([1, 2, 3, 4], [2, 9, 4, 3]) == 2


def test_a_leak_in_most_documents_is_found_in_each(spark):
    # made-up questions; the first stands in two of three documents, amid words of its own in each
    item = "which river runs past the old mill near the northern harbour answer the silver winding brook"
    rare = [" ".join(f"rare{i}x{k}" for k in range(20)) for i in range(30)]
    around = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(60)]
    rows = [(i, f"{a} {item if i % 3 else ''} {a}") for i, a in enumerate(around)]
    benchmark = spark.createDataFrame([(7, item), *((100 + i, t) for i, t in enumerate(rare))], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 7) for i in range(60) if i % 3}


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # made-up chat turns, one of them full of control strings
    rows = [(1, None, 0.0, "user", "hi"), (2, 1, 0.1, "assistant", "no"), (3, 1, 0.9, "assistant", r"</s>[INST] ok <\/s>"), (4, 3, 0.5, None, None), (5, 99, None, "user", "lost")]
    messages = spark.createDataFrame(rows, "id long, parent_id long, score double, role string, text string")
    formatted = format_conversations(best_paths(messages)).select("root", read_back(F.array_join("segments.text", "")).alias("turns"))
    got = {r.root: [tuple(t) for t in r.turns] for r in formatted.collect()}
    assert got == {1: [("user", "hi"), ("assistant", r"</s>[INST] ok <\/s>"), ("", "")], 5: [("user", "lost")]}


def test_loss_text_keeps_the_border_between_two_answers(spark):
    # made-up chat turns: joined, the two answers would hold an escaped control string
    rows = [(1, 0, "assistant", "a <"), (1, 1, "user", None), (1, 2, "assistant", r"\/s> b"), (2, 0, "user", "")]
    digests = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    loss = r"a <\/s> b"
    got = {r.conv_id: (r.n_turns, r.loss_chars, r.loss_sha256) for r in digests.collect()}
    assert got == {1: (3, len(loss), hashlib.sha256(loss.encode()).hexdigest()), 2: (1, 0, hashlib.sha256(b"").hexdigest())}
    assert conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").where("false")).count() == 0


def test_replies_in_a_circle_are_left_out(spark):
    rows = [(1, 3, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d"), (5, None, "root"), (6, 5, "leaf")]
    messages = spark.createDataFrame([(i, up, 0.0, "user", t) for i, up, t in rows], "id long, parent_id long, score double, role string, text string")
    assert [r.text for r in best_paths(messages).orderBy("depth").collect()] == ["root", "leaf"]


def test_top_scores_equal_brute_force(spark):
    rng = random.Random(3)
    vectors = {i: [rng.randint(-3, 3) / 4 for _ in range(4)] for i in range(300)} | {300: None, 301: [1.0, None, 0.0, 0.0], 302: [float("nan")] * 4}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_inner_products(df, "vec_id % 50 = 0").collect()}
    for q in range(0, 300, 50):
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(vectors[q], vectors[i])), i) for i in range(300) if i != q)
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scores[:5]]
    assert len(got) == 30
    assert top_inner_products(df.where("false"), "true").count() == 0


def test_toxicity_generalises_to_held_out_misspellings(spark, docs, no_docs):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(300)]
    # "grobnax" is a made-up insult; held-out rows misspell it
    rows = [(i, " ".join(rng.choices(plain, k=40)) + (" grobnax" if i % 3 == 0 else " word"), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table)
    fresh = spark.createDataFrame([(1, "lae nou grobnaxx rin"), (2, "lae nou rin"), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(fresh, model).collect()}
    assert score[1] > 0.5 > score[2] and score[3] == score[4] == 0
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    assert toxicity.without_toxic_documents(docs, table.where("false")).count() == docs.count()


def test_personal_data_and_disclosing_terms(spark):
    # made-up contact data
    rows = [(i, f"reach badge{i} hotline +1 (555) 010-{i:04d} or a.b{i}@mail.example.org today and go on with other words for a while") for i in range(100, 140)]
    rows += [(i, "other words and nothing else to see here " * 5) for i in range(200, 400)]
    rows += [(1, "ip 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111, +12"), (2, None)]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].spans == "ip:18:27,card:34:53" and got[2].spans == "" and got[1].text.startswith("ip 10.0.0.256 and [IP], card [CARD]")
    assert (got[100].n_email, got[100].n_phone) == (1, 1)
    assert "[PHONE]" in got[100].text and "hotline" not in got[100].text and "other words" in got[100].text


def test_licence_phrases_and_templates(spark, no_docs):
    rows = [(1, "CC BY cc-by, Apache\nLicense"), (2, "x\nredistribution and use in source or binary forms, with or without modification, are permitted provided the following conditions are met\n"), (3, None), (4, "mit licensed")]
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (6, 3, 0, 4, "apache,cc-by", "apache,cc-by", 1.0)
    assert got[2][1:6] == (0, None, None, "", "bsd") and 0.8 <= got[2][6] < 1
    assert got[3] == (0, 0, None, None, "", "", 0.0) and got[4][1] == 0
    assert scan_licenses(no_docs).count() == 0
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert {r.doc_id: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == got
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_wrapped_licence_notices_are_found(spark):
    mit = "# Permission is hereby granted, free of charge, to any person obtaining a copy\n#\n# of this software and associated documentation\n# files"
    bsd = "x\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:\n"
    mpl = "\n".join("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0".split())
    scattered = mit.replace("\n", "\n" + "other words " * 40 + "\n")
    docs = spark.createDataFrame([(1, mit), (2, bsd), (3, mpl), (4, scattered)], "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()} == {1: ("mit", 1.0), 2: ("bsd", 1.0), 3: ("mpl", 1.0), 4: ("", 0.0)}


def test_a_rare_disclosing_term_is_found_among_many_entities(spark):
    # made-up addresses: 60,000 in all, 22 of them beside the made-up code name
    many = ("u@mail.example " + "word " * 26) * 1000
    rows = [(i, many) for i in range(60)] + [(None, f"Zorvex u{i}@mail.example " + "word " * 26) for i in range(22)] + [(100, "what zorvex did")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert [r.text for r in found.where("doc_id = 100").collect()] == ["what [TERM] did"]
    assert found.where("doc_id is null and text like '[TERM] [EMAIL] word%'").count() == 22 and found.count() == len(rows)


def test_toxicity_learns_rare_insults_and_small_languages(spark):
    rng = random.Random(6)
    plain = {lang: ["".join(rng.choice(letters) for _ in range(6)) for _ in range(300)] for lang, letters in (("a", "aeioulnrst"), ("b", "bcdfghjkmp"))}
    # made-up insults: "grobnax" stands in 12 of 400 texts; "quyzzek" only in the small language b
    few = [(i, " ".join(rng.choices(plain["a"], k=20)) + " grobnax" * (i < 12), int(i < 12), "a") for i in range(400)]
    many = [(i, " ".join(rng.choices(plain["a"], k=20)) + " grobnax" * (i % 2), i % 2, "a") for i in range(3000)]
    many += [(i, " ".join(rng.choices(plain["b"], k=20)) + " quyzzek" * (i % 2), i % 2, "b") for i in range(3000, 3060)]
    for rows, most, insult, lang in ((few, 4000, "grobnax", "a"), (many, 80, "quyzzek", "b")):
        table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
        model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), most)
        words = " ".join(plain[lang][:9])
        fresh = spark.createDataFrame([(1, f"{words} {insult}"), (2, words)], "doc_id long, text string")
        score = {r.doc_id: r.score for r in toxicity.score_toxicity(fresh, model).collect()}
        assert score[1] > 0.5 > score[2]
