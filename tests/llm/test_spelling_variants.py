"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bazaar.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(lower)])
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, n, len(near[w]), words.get(form[w])
    return out


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    texts: list[str | None] = [None, "", " \n", "x" * 30_000 + " " + ("y" * 30_001 + " ") * 3 + ("y" * 30_000 + "z ") * 8]
    for letters in ("ab", "abcdé", "aàÿ×", "etaoin shrdlu".replace(" ", "")):
        words = ["".join(rng.choice(letters) for _ in range(rng.choice([4, 5, 5, 6, 7, 8, 9]))) for _ in range(60)]
        words += [w[:k] + rng.choice(letters) + w[k + rng.randint(0, 1) :] for w in words for k in (0, 2, len(w) - 1)]
        texts += [rng.choice([" ", ", ", "1", "’"]).join(w.title() if rng.random() < 0.1 else w for w in rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=700)) for _ in range(4)]
    table = spark.createDataFrame([(i % 5, t, "a clashing name", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    want = expected(texts)
    assert got == want and sum(v[0] is not None for v in want.values()) > 50
    assert spelling_variants(table.where("false")).count() == 0


def test_forms_cannot_run_in_circles(docs):
    with pytest.raises(ValueError):
        spelling_variants(docs, ratio=1)
