"""Main text of pages made by the tests, with and without telling names, and the wrappers behind it."""

from __future__ import annotations

import json
import random

from bazaar.llm.page_wrappers import Wrapper, extract_main_text, infer_wrappers, main_text, page_wrapper
from conftest import WORDS

SCHEMA = "page_id long, url string, html string, text int, host string"


def test_wrapper_of_aligned_pages():
    whole, _ = page_wrapper("<ul><li>a<li>b</ul><p>fixed</p><div>x</div>")
    for page in ("<ul><li>c</ul><p>fixed</p><h2>new</h2><div>y</div>", "<p>fixed</p><div>x</div><h2>new</h2><div>z</div>"):
        whole.align(page_wrapper(page)[0])
    assert whole.pattern() == 'ul((li("*"))+)? p("fixed") (h2("new")? div("*"))+'
    assert Wrapper.load(json.loads(json.dumps(whole.dump()))).pattern() == whole.pattern()


def test_messy_markup():
    page = """<!DOCTYPE html><title>no</title><script>var t="</p>"; a<b</script><style>p{}</style><!-- <p>no</p> --><NAV>no</NAV>
    <div class="cookieNotice">no</div><article class="post"><header><h1>A &amp;amp; B</h1></header><p title="a>b">one&nbsp;<b>t</b>wo<br>three
    <p><b>four<p>5 &lt; 6 < 7<span class="ad">no</span>!</p><div id="comments"><article>no</article></div><form>no</form><table><tr><td>x<td>y</table></article>
    <footer>no</footer><p>no"""
    assert main_text(page) == "A &amp; B\none two three\nfour\n5 < 6 < 7!\nx\ny"
    assert main_text("") == main_text("<p") == main_text("<script>never closed") == ""
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 4999) == "deep"


def test_texts_of_pages_without_telling_names(spark):
    rng = random.Random(9)
    articles = {i: [" ".join(rng.choices(WORDS, k=rng.randint(3, 40))) for _ in range(rng.randint(1, 9))] for i in range(60)}
    rows = []
    for i, blocks in articles.items():
        body = "".join(f"<p>{b}</p>" for b in blocks)
        links = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in rng.choices(WORDS, k=5))
        tag = "div class='sidebar-layout'" if i % 2 else "section"
        page = f"<body><div>Welcome to our site</div><ul>{links}</ul><{tag}><h2>{blocks[0]}</h2>{body}<div>All rights reserved</div></{tag.split()[0]}></body>"
        rows.append((i, f"https://Host{i % 2}.example/{i}", page, 1, "a clashing name"))
    rows += [(900, None, None, 1, ""), (901, "no url", "", 1, ""), (None, "http://copies.example", "<p>same", 1, ""), (None, "http://copies.example", "<p>same", 1, "")]
    rows += [(902, "http://long.example", "<p>" + "word " * 100_000, 1, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = extract_main_text(table).collect()
    texts = {r.page_id: r.text for r in got if r.page_id is not None}
    assert {i: texts[i] for i in articles} == {i: "\n".join([b[0], *b]) for i, b in articles.items()}
    assert texts[900] == texts[901] == "" and len(texts[902]) == 499_999
    assert [r.text for r in got if r.page_id is None] == ["same"] * 2 and all(r.n_chars == len(r.text) for r in got)
    assert infer_wrappers(table).count() == 5
    assert extract_main_text(table.where("false")).count() == 0
