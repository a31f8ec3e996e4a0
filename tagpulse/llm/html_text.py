"""Main text of web pages, from the container that the pages of a host agree on.

Each page scores its containers by all text in them, links and boilerplate
aside, and votes for the deepest one that still holds nearly all of the page's
text, named by its tags and classes without their numbers.  Articles, and what
has text of its own beside its containers, are taken whole, and lists, tables and
sections stay with what is around them.  Spark counts the votes by host.  Then every page is read
again and gives the text under its host's winning path, with what stands before
it in the same container, such as an introduction; a page that lacks the path
gives the text under its own best.

A page is read in one pass, in time that grows with its length however broken it is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import text
from tagpulse.llm.spark import lookup, map_batches

#: No tag reaches over a ``<`` outside quotes, so the search never reads a stretch more than a few times.
_TAG = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+|[^<>]*)>"
    r"|<[!?][^<>]*>",
    re.S | re.I,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol table tbody tr td th dl figure details".split())
#: Tags that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary hr address".split())
#: Containers that are parts of a text, not the place of one.
PARTS = frozenset("section ul ol table tbody tr td th dl figure details".split())
#: Share of a container's text from which one inside it can stand for it.
NEARLY_ALL = 0.95
BOILERPLATE_TAGS = frozenset("nav footer aside".split())
#: A class, id or role with one of these words marks menus, notices, adverts, sign-up forms and comments.
BOILERPLATE_WORDS = frozenset(
    "nav navigation menu navbar sidebar advert advertisement sponsored cookie cookies consent popup modal newsletter subscribe signup "
    "login comment comments reply replies respond breadcrumb breadcrumbs pagination toolbar".split()
)
#: These do so only if the name has no other word: ``share`` does, ``market-share`` does not.
BOILERPLATE_NAMES = BOILERPLATE_WORDS | frozenset(
    "header footer aside ad ads banner promo notice form search share sharing social related widget "
    "site page top bottom left right box bar links buttons".split()
)


class _Container:
    """All containers of a page that have the same path."""

    __slots__ = ("tag", "key", "parent", "marked", "article", "inside", "skip", "own", "whole", "linked")

    def __init__(self, tag: str, key: int, parent: _Container | None, marked: bool):
        self.tag, self.key, self.parent, self.marked = tag, key, parent, marked
        self.article = tag in ("article", "main") or (parent is not None and parent.article)
        self.inside: dict[str, _Container] = {}
        self.skip, self.own, self.whole, self.linked = False, 0, 0, 0


class Page:
    """The containers of a page, outer ones first, and its blocks of text in order."""

    def __init__(self, html: str):
        self.top = _Container("", 0, None, False)
        self.containers = [self.top]
        self.blocks: list[tuple[_Container, str]] = []
        self._read(html)
        self._weigh()
        # A form around most of a page is its container, not one to fill in.
        page = self.top.whole
        for c in self.containers[1:]:
            c.skip = c.parent.skip or c.marked or (c.tag == "form" and not (c.inside and 2 * c.whole > page))
        self._weigh()

    def _read(self, html: str) -> None:
        stack, opened = [self.top], Counter()
        parts, link, linked, at = [], False, 0, 0

        def end_block() -> None:
            if found := " ".join(unescape("".join(parts)).split()):
                self.blocks.append((stack[-1], found))
                stack[-1].own += max(0, len(found) - 2 * linked)
                stack[-1].linked += linked

        for m in _TAG.finditer(html):
            if m.start() > at:
                parts.append(html[at : m.start()])
                linked += link and m.start() - at
            at = m.end()
            tag = (m["tag"] or "").lower()
            if tag == "a":
                link = not m["close"]
            elif tag == "br":
                parts.append(" ")
            if tag not in BLOCKS:
                continue
            end_block()
            parts, link, linked = [], False, 0
            if tag not in CONTAINERS:
                continue
            if not m["close"]:
                stack.append(self._container(stack[-1], tag, m["rest"]))
                opened[tag] += 1
            elif opened[tag]:
                while True:
                    closed = stack.pop().tag
                    opened[closed] -= 1
                    if closed == tag:
                        break
        parts.append(html[at:])
        end_block()

    def _container(self, parent: _Container, tag: str, rest: str) -> _Container:
        names = " ".join("".join(x) for x in _NAME.findall(rest)).lower()
        name = tag + "." * bool(names) + re.sub(r"\d+", "0", names)
        if name not in parent.inside:
            key = int(np.uint64(xxhash.xxh64_intdigest(name, parent.key % 2**64)).view(np.int64)) or 1
            parent.inside[name] = _Container(tag, key, parent, _boilerplate(tag, names, parent.article))
            self.containers.append(parent.inside[name])
        return parent.inside[name]

    def _weigh(self) -> None:
        for c in self.containers:
            c.whole = 0
        for c in reversed(self.containers):
            c.whole = 0 if c.marked or c.skip else c.whole + c.own
            if c.parent:
                c.parent.whole += c.whole

    def best(self) -> _Container:
        """The deepest container with nearly all text outside links and boilerplate, without cutting an article."""
        best = self.top
        while best.whole and not best.own and best.tag != "article":
            deeper = max(best.inside.values(), key=lambda c: (c.whole, c.key))
            if deeper.tag in PARTS or deeper.whole < NEARLY_ALL * best.whole:
                break
            best = deeper
        return best

    def text(self, path: int | None) -> str:
        """The blocks under ``path`` outside boilerplate, in page order, one to a line.

        On a page with text right beside the container, what holds both is taken.
        """
        filled = {c for c, _ in self.blocks if not c.skip}
        held = set(filled)
        for c in reversed(self.containers):
            if c in held and c.parent:
                held.add(c.parent)
        chosen = next((c for c in self.containers if c.key == path and c in held), None) if path else None
        under = chosen = chosen or self.best()
        while under.parent:
            under = under.parent
            if under in filled and under.tag not in ("", "html", "body"):
                chosen = under
        taken = {chosen}
        if chosen.parent and chosen.tag != "article":
            for c in chosen.parent.inside.values():  # in page order
                if c is chosen:
                    break
                if c.whole and c.tag not in PARTS:
                    taken.add(c)
        for c in self.containers:
            if c.parent in taken:
                taken.add(c)
        return "\n".join(found for c, found in self.blocks if c in taken and not c.skip)


def _boilerplate(tag: str, names: str, in_article: bool) -> bool:
    if tag in ("html", "body", "article", "main", "form"):
        return False
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    words = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
    if any(w & BOILERPLATE_WORDS for w in words):
        return True
    part = in_article and tag in ("header", "section")
    return not part and any(w and w <= BOILERPLATE_NAMES for w in words)


def best_path(html: str) -> int:
    """A number for the path of the page's best container; 0 for the whole page and for one without text."""
    return Page(html).best().key


def main_text(html: str, path: int | None) -> str:
    """The text of a page under ``path``, or under its own best path if it lacks that."""
    return Page(html).text(path)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points) of each page.

    Null, empty and text-free pages have an empty text.  Pages without a host
    vote together.  Of paths with equally many votes one wins, the same in every run.
    Repeated rows and null ids give a row each.
    """
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"))
    rows = rows.withColumn("host", host_of(F.col("url")))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, int], int] = defaultdict(int)
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                if path := best_path(html.as_py() or ""):
                    votes[host, path] += 1
            yield pa.RecordBatch.from_pylist(
                [{"host": h, "path": p, "votes": n} for (h, p), n in votes.items()],
                pa.schema({"host": pa.string(), "path": pa.int64(), "votes": pa.int64()}),
            )

    votes = rows.select("host", "html").transform(map_batches, vote, "host string, path long, votes long")
    total = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = total.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "html"):
            found = [main_text(html or "", path) for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_pydict(
                {id_col: batch.column("id"), url_col: batch.column("url"), "text": pa.array(found, pa.string()), "n_chars": pa.array(map(len, found), pa.int64())}
            )

    kind = rows.schema["id"].dataType.simpleString()
    joined = rows.join(lookup(winners), "host", "left").select("id", "url", "html", "path")
    return joined.transform(map_batches, read, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
