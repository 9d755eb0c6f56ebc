"""Main text of web pages through wrappers learned for each host.

The pages of a host come from a few templates. A wrapper is the template as a
regular expression without alternatives: elements in order, some optional,
some groups repeated, and slots where the texts differ. It starts as the first
page's token stream. Every further page is aligned with it: an element that only
one side has becomes optional, one that comes again closes a repeated group, and
a text that differs becomes a slot. Wrappers align with each other just as well,
so tasks learn from their own pages and the results are merged host by host.

The wrapper tells template from content: a text that is the same on every page,
or a block made of links, belongs to the template. Names of elements and classes
(nav, aside, cookie-notice, comments) tell the rest.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.operators.joins import keyed_stats_join
from bazaar.session import materialize

#: A text is template text only if at least this many pages show it in the same place.
LEAST_PAGES = 5
#: Elements nested deeper belong to the one at this depth.
MOST_DEPTH = 60
#: Elements that a task's wrappers may hold before they are passed on.
MOST_HELD = 200_000
#: Partial wrappers of one host are merged in this many groups first.
MERGE_GROUPS = 64

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""", re.S)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr input link meta param source track".split())
#: Their content is no markup and no text of the page.
_RAW = frozenset("script style noscript template textarea title svg math iframe object select canvas audio video".split())
#: An element that ends an open one of the same kind.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS_ITEMS = frozenset("ul ol menu dl table".split())

_FURNITURE_TAGS = frozenset("nav aside footer form button menu dialog fieldset".split())
_FURNITURE_WORDS = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|adsense|adslot|sponsor(?:ed|s)?|promos?|promotions?|banners?|cookies?|consent|gdpr|notices?|alerts?"
    r"|popups?|modals?|overlays?|menus?|nav|navs|navbars?|navigation|breadcrumbs?|sidebars?|sidenav|widgets?|related|recommended|recommendations|teasers?"
    r"|shar(?:e|ing)|social|newsletters?|subscribe|subscriptions?|signup|login|search|comments?|commentlist|respond|repl(?:y|ies)|disqus|discussion"
    r"|footers?|masthead|topbar|toolbars?|pagination|pager|copyright|contentinfo|complementary|hidden)(?![a-z])"
)
_HEADER_WORDS = re.compile(r"(?<![a-z])headers?(?![a-z])")
_MAIN_WORDS = re.compile(r"^(?:article|main)\b|\.(?:main|articlebody)\b")


@lru_cache(1 << 16)
def _label(tag: str, attributes: str) -> str:
    """Element name with the words of its class, id, role and itemprop; words with digits are left out."""
    words = set()
    for name, *value in _ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role", "itemprop"):
            words |= {w for w in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", "".join(value)).lower().split() if not re.search(r"[\d/]", w)}
        elif name.lower() == "hidden":
            words.add("hidden")
    return ".".join([tag, *sorted(words)])


@lru_cache(1 << 16)
def _is_furniture(label: str, in_main: bool) -> bool:
    """Whether names alone say that an element is not part of the main text."""
    tag, _, words = label.partition(".")
    if tag in ("html", "body") or (_MAIN_WORDS.search(label) and not _FURNITURE_WORDS.search(words)):
        return False
    return tag in _FURNITURE_TAGS or bool(_FURNITURE_WORDS.search(words)) or (not in_main and (tag == "header" or bool(_HEADER_WORDS.search(words))))


def read_blocks(page: str) -> Iterator[tuple[str | None, str, float]]:
    """The page as balanced tokens: (label, "", 0) opens a block, (None, "", 0) closes one, ("#text", text, share in links) is text.

    Inline elements are part of the text around them; references are decoded and white space is one space.
    """
    open_tags: list[str] = []
    pieces: list[str] = []
    linked = at = 0
    in_link, muted = False, ""

    def text() -> Iterator[tuple[str | None, str, float]]:
        nonlocal linked, in_link, muted
        whole = "".join(pieces)
        words = " ".join(html.unescape(whole).split())
        if words:
            yield "#text", words, min(1.0, linked / len(whole))
        pieces.clear()
        linked, in_link, muted = 0, False, ""

    def close(count: int) -> Iterator[tuple[str | None, str, float]]:
        for _ in range(count):
            if len(open_tags) <= MOST_DEPTH:
                yield None, "", 0
            open_tags.pop()

    while True:
        found = _TAG.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        if piece and not muted:
            pieces.append(piece)
            linked += len(piece) * in_link
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue  # a comment or declaration
        tag, ending = found[2].lower(), bool(found[1])
        if tag in _RAW:
            if not ending and not found[3].endswith("/>"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not ending
            if ending and tag == muted:
                muted = ""
            elif not ending and not muted and tag != "img" and _is_furniture(_label(tag, found[3]), True):
                muted = tag
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        yield from text()
        if tag in _EMPTY:
            continue
        if ending:
            if tag in open_tags:
                yield from close(open_tags[::-1].index(tag) + 1)
            continue
        if open_tags and open_tags[-1] == "p":
            yield from close(1)
        for depth, other in enumerate(reversed(open_tags), 1) if tag in _ENDS else ():
            if other in _HOLDS_ITEMS:
                break
            if other in _ENDS[tag]:
                yield from close(depth)
                break
        open_tags.append(tag)
        if len(open_tags) <= MOST_DEPTH:
            yield _label(tag, found[3]), "", 0
    yield from text()
    yield from close(len(open_tags))


class Wrapper:
    """One element of a wrapper, with the groups of elements inside it in order."""

    __slots__ = ("pages", "optional", "text", "chars", "linked", "groups", "parts")

    def __init__(self, pages: int = 0):
        self.pages = pages
        self.optional = False
        self.text: str | None = None  # the text that all pages share; None: a slot, or no text
        self.chars = self.linked = 0
        self.groups: list[tuple[list[str], bool]] = []  # labels, and whether the group is repeated
        self.parts: dict[str, Wrapper] = {}

    def place(self, label: str) -> int:
        return next(i for i, (labels, _) in enumerate(self.groups) if label in labels)

    def repeat(self, first: int, end: int) -> None:
        """Close a repeated group over groups ``first`` to ``end`` (exclusive)."""
        span = self.groups[first:end]
        self.groups[first:end] = [([name for labels, _ in span for name in labels], True)]

    def append(self, label: str, part: Wrapper) -> None:
        """Add the next element of a page; one that was there before closes a repeated group."""
        if label in self.parts:
            self.repeat(self.place(label), len(self.groups))
            self.parts[label].align(part)
        else:
            self.parts[label] = part
            self.groups.append(([label], False))

    def align(self, other: Wrapper) -> None:
        """Take in another wrapper; each mismatch becomes an optional element, a repeated group or a slot."""
        if self.text != other.text:
            self.text = None
        now = 0
        for labels, repeated in other.groups:
            places = []
            for label in labels:
                if label not in self.parts:  # only the other has it
                    self.parts[label] = Wrapper()
                    self.parts[label].optional = self.pages > 0
                    self.parts[label].text = other.parts[label].text
                    self.groups.insert(now, ([label], False))
                    places.append(now)
                    now += 1
                    continue
                at = self.place(label)
                places.append(at)
                if at < now - 1 or (at == now - 1 and self.groups[at][1]):  # it came before: the order is free
                    self.repeat(at, now)
                    now = at + 1
                else:
                    now = max(now, at + 1)
            if repeated:
                first = min(self.place(label) for label in labels)
                end = max(self.place(label) for label in labels) + 1
                self.repeat(first, end)
                now = first + 1
        for label, part in self.parts.items():
            if label in other.parts:
                part.optional |= other.parts[label].optional
                part.align(other.parts[label])
            else:
                part.optional = True
        self.pages += other.pages
        self.chars += other.chars
        self.linked += other.linked

    def pattern(self) -> str:
        """The wrapper as a regular expression over elements; ``*`` in quotes is a text slot."""
        out = []
        for labels, repeated in self.groups:
            inside = []
            for label in labels:
                part = self.parts[label]
                name = json.dumps(part.text or "*", ensure_ascii=False) if label == "#text" else label + (f"({part.pattern()})" if part.groups else "")
                inside.append(name + "?" * part.optional)
            out.append(f"({' '.join(inside)})+" if repeated else inside[0])
        return " ".join(out)

    def dump(self) -> list:
        return [self.pages, self.optional, self.text, self.chars, self.linked, self.groups, {k: v.dump() for k, v in self.parts.items()}]

    @classmethod
    def load(cls, values: list) -> Wrapper:
        out = cls()
        out.pages, out.optional, out.text, out.chars, out.linked, groups, parts = values
        out.groups = [(labels, repeated) for labels, repeated in groups]
        out.parts = {k: cls.load(v) for k, v in parts.items()}
        return out


def page_wrapper(page: str) -> tuple[Wrapper, int]:
    """The wrapper of a single page, and its number of tokens."""
    path, size = [("", Wrapper(1))], 0
    for label, text, share in read_blocks(page):
        size += 1
        if label is None:
            ended, part = path.pop()
            path[-1][1].append(ended, part)
        elif label != "#text":
            path.append((label, Wrapper(1)))
        else:
            slot = Wrapper(1)
            # long texts are content: they are slots at once, so wrappers stay small
            slot.text = text if len(text) <= 200 else None
            slot.chars, slot.linked = len(text), int(share * len(text))
            path[-1][1].append(label, slot)
    root = path[0][1]
    open_parts = [root]
    while open_parts:
        part = open_parts.pop()
        part.pages = 1
        open_parts += part.parts.values()
    return root, size


def _wrap_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Wrapper] = {}
    size = 0

    def flush() -> pa.RecordBatch:
        rows = [json.dumps(w.dump()) for w in held.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(rows, pa.string())], names=["host", "wrapper"])

    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            wrapper, tokens = page_wrapper(page)
            if host in held:
                held[host].align(wrapper)
            else:
                held[host] = wrapper
            size += tokens
            if size > MOST_HELD:
                yield flush()
                held, size = {}, 0
    yield flush()


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    whole, *others = [Wrapper.load(json.loads(w)) for w in sorted(rows["wrapper"])]
    for other in others:
        whole.align(other)
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [json.dumps(whole.dump())]})


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*\w+://([^/?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (JSON, see ``Wrapper.load``) of all ``pages`` (url, html) with html."""
    parts = pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_wrap_batches, "host string, wrapper string")
    some = parts.withColumn("turn", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUPS))).groupBy("host", "turn").applyInPandas(_merge, "host string, wrapper string")
    return some.groupBy("host").applyInPandas(_merge, "host string, wrapper string")


def template_paths(wrapper: Wrapper) -> tuple[list[str], list[str]]:
    """Paths of template text, and of content that names alone would take for page furniture."""
    drop, keep = [], []
    slots = 0
    todo = [("", wrapper, False, False)]
    found = []
    total = 0
    while todo:
        path, part, repeated, in_main = todo.pop()
        own = part.parts.get("#text")
        if own:
            total += own.chars - own.linked
        for labels, again in part.groups:
            for label in labels:
                inner = part.parts[label]
                if label != "#text":
                    todo.append((f"{path}/{label}", inner, repeated or again, in_main or bool(_MAIN_WORDS.search(label))))
                    continue
                heading = re.search(r"/h1\b[^/]*$", path)
                fixed = inner.text is not None and inner.pages == wrapper.pages >= LEAST_PAGES and not (again or repeated or heading)
                slots += inner.text is None and not heading
                if fixed or (not in_main and 2 * inner.linked > inner.chars):
                    found.append((path, fixed))
    # where nothing differs between the pages, they are copies and tell nothing about the template
    drop = [path for path, fixed in found if slots or not fixed]

    def content(path: str, part: Wrapper) -> int:
        """Characters outside links, and on the way the named furniture that holds most of the host's text."""
        own = part.parts.get("#text")
        chars = (own.chars - own.linked if own else 0) + sum(content(f"{path}/{k}", v) for k, v in part.parts.items() if k != "#text")
        label = path.rpartition("/")[2]
        if 2 * chars > total and label.partition(".")[0] not in _FURNITURE_TAGS and _is_furniture(label, False):
            keep.append(path)
        return chars

    content("", wrapper)
    return drop, keep


def _path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = [Wrapper.load(json.loads(w)) for w in batch.column("wrapper").to_pylist()]
        drop, keep = zip(*map(template_paths, wrappers)) if wrappers else ((), ())
        paths = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array([w.pages for w in wrappers], pa.int64()), pa.array(drop, paths), pa.array(keep, paths)], names=["host", "pages", "dropped", "kept"]
        )


def main_text(page: str, drop: frozenset[str] = frozenset(), keep: frozenset[str] = frozenset()) -> str:
    """Text of the article, one line per block, given the template paths of the page's host."""
    path = [("", False, False)]
    inside, others = [], []
    for label, text, _ in read_blocks(page):
        where, off, in_main = path[-1]
        if label is None:
            path.pop()
        elif label != "#text":
            where = f"{where}/{label}"
            off = off or (where not in keep and _is_furniture(label, in_main))
            path.append((where, off, in_main or (not off and bool(_MAIN_WORDS.search(label)))))
        elif not off and where not in drop:
            (inside if in_main else others).append(text)
    return "\n".join(inside or others)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, tuple] = {}
        texts = []
        for host, page, drop, keep in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "dropped", "kept"))):
            paths = known.setdefault(host, (frozenset(drop or ()), frozenset(keep or ())))
            texts.append(main_text(page or "", *paths))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages``: page_id, url and html. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out. Where a page
    has an article or main element, only text in it counts.

    Returns page_id, url, text (blocks in page order, joined by line feeds) and
    n_chars. A null or empty page has an empty text. Pages without a URL share one
    wrapper. Rows with repeated or null ids are kept as they are. Other columns
    are ignored.
    """
    learned = materialize(infer_wrappers(pages).mapInArrow(_path_batches, "host string, pages long, dropped array<string>, kept array<string>"), "page-templates")
    known = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    texts = keyed_stats_join(known, learned, "host", "pages").select("page_id", "url", "html", "host", "dropped", "kept")
    return texts.mapInArrow(_text_batches, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def corpus_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page of the corpus."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
