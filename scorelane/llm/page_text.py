"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's tree is aligned with that of one reference page
of its host by simple tree matching, and the texts at every aligned node are compared over all
pages of the host. Texts that are the same nearly everywhere belong to the template; the others
are slots that hold the content. Nodes that name page furniture (menus, footers, forms and so on)
hold no content, unless the article itself stands in them.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.texts import per_row
from scorelane.operators.joins import bounded
from scorelane.session import cut_lineage
from scorelane.sources.tables import read_table

# A node's text is template if this share of at least so many different pages has it there.
CONSTANT_SHARE = 0.9
CONSTANT_PAGES = 5

# Markup, as comments, elements whose content is no markup, tags, and declarations. Unclosed comments and such elements
# reach to the end of the page. Inside an svg, a title or style may be empty and close itself.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|textarea|(?:style|title)(?![^>]*/>))(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>|<[!?/][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements whose content is left out from their start tag to their end tag; without an end tag, only the tag is.
_SKIPPED = {"noscript", "template", "select", "iframe", "svg", "object", "button"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "br"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A new element of these kinds ends an open one of the same kind.
_REPLACES = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_FURNITURE_TAGS = {"nav", "header", "footer", "aside", "menu", "dialog", "head"}
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
_COMMENT_NAMES = {"comment", "comments", "disqus"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A block with this many times the text outside it holds the article, whatever it is named.
WRAPPER_TIMES = 10

# The furniture names of a block, and whether it has other names too, as in "widget-content".
Block = tuple[frozenset[str], bool]


def _skipped(markups: list[re.Match]) -> dict[int, int]:
    """For each start tag of a skipped element that has an end tag, the places of both in ``markups``."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, markup in enumerate(markups):
        tag = (markup[3] or "").lower()
        if tag not in _SKIPPED:
            continue
        if not markup[2]:
            if tag != "svg" or not markup[4].endswith("/"):
                opened.setdefault(tag, []).append(i)
        elif opened.get(tag):
            ends[opened[tag].pop()] = i
    return ends


class Page:
    """A page's tree of blocks, with neighbours of the same kind as one node, and its texts in page order."""

    def __init__(self, html: str):
        self.kinds, self.parents, self.children = ["page"], [-1], [[]]
        # Forms and blocks with furniture names around each node, from outside; None in elements that are always furniture.
        self.blocks: list[tuple[Block, ...] | None] = [()]
        self.article = [False]
        self.texts: list[tuple[int, str]] = []
        stack, held, at = [("page", 0)], [], 0
        opened: Counter[str] = Counter()

        def close() -> None:
            text = " ".join(unescape("".join(held)).split())
            if text:
                self.texts.append((stack[-1][1], text))
            held.clear()

        markups = list(_MARKUP.finditer(html))
        ends, skipped_to = _skipped(markups), -1
        for i, markup in enumerate(markups):
            if i <= skipped_to:
                continue
            held.append(html[at : markup.start()])
            skipped_to = ends.get(i, i)
            at = markups[skipped_to].end()
            tag = (markup[3] or "").lower()
            if not tag or tag in _INLINE or tag in _SKIPPED or tag in ("style", "title"):
                continue
            close()
            if tag in _VOID:
                continue
            if markup[2]:
                while opened[tag]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            # The end tag of a head may be missing; no block stands in it.
            if tag in _REPLACES and stack[-1][0] == tag or stack[-1][0] == "head":
                opened[stack.pop()[0]] -= 1
            opened[tag] += 1
            stack.append((tag, self._node(stack[-1][1], tag, markup[4])))
        held.append(html[at:])
        close()
        wrapper = self._wrapper()
        self.furniture = [b is None or b != wrapper[: len(b)] for b in self.blocks]

    def _node(self, parent: int, tag: str, attributes: str) -> int:
        names = sorted(re.findall(r"[a-z]+", " ".join(_NAMES.findall(attributes)).lower())) if attributes else []
        kind = " ".join([tag, *names])
        for child in self.children[parent][-1:]:
            if self.kinds[child] == kind:
                return child
        self.kinds.append(kind)
        self.parents.append(parent)
        self.children.append([])
        self.children[parent].append(len(self.kinds) - 1)
        inside = self.article[parent] or tag in ("article", "main")
        self.blocks.append(self._around(self.blocks[parent], tag, names, inside))
        self.article.append(inside)
        return len(self.kinds) - 1

    @staticmethod
    def _around(blocks: tuple[Block, ...] | None, tag: str, names: list[str], inside: bool) -> tuple[Block, ...] | None:
        if tag in ("html", "body", "main"):
            return ()
        # A heading block inside an article is part of it.
        if blocks is None or tag == "article" or (tag == "header" and inside):
            return blocks
        if tag in _FURNITURE_TAGS:
            return None
        found = frozenset(_FURNITURE_NAMES.intersection(names))
        block = (found | {"form"}, False) if tag == "form" else (found, not found.issuperset(names))
        # Of equal blocks in each other, as unclosed elements leave them, one is enough.
        return (*blocks, block) if block[0] and blocks[-1:] != (block,) else blocks

    def _wrapper(self) -> tuple[Block, ...]:
        """The named blocks around the article; none if it stands outside of them.

        It is taken to stand in the blocks with the most text if that is more than outside, and
        there is nothing outside, or the first heading is in them too, or nearly all text is.
        """
        sizes: Counter[tuple[Block, ...]] = Counter()
        headings, title = 0, None
        for node, text in self.texts:
            blocks = self.blocks[node]
            if blocks is None:
                continue
            sizes[blocks] += len(text)
            if self.kinds[node].split(" ", 1)[0] in _HEADINGS:
                title = blocks if title is None else title
                headings += 0 if blocks else len(text)
        outside = sizes.pop((), 0)
        most = max(sizes, key=sizes.__getitem__, default=())
        if sizes[most] <= outside:
            return ()
        # Long comments do not make an article, nor does the text of a form or an advertisement below a heading.
        nearly_all = (sizes[most] > WRAPPER_TIMES * (outside - headings) and (title is None or all(other for _, other in most))
                      and not any(_COMMENT_NAMES & found for found, _ in most))
        return most if not outside or title and title == most[: len(title)] or nearly_all else ()

    def shape(self) -> tuple:
        return tuple(self.kinds), tuple(self.parents)

    def node_texts(self) -> dict[int, str]:
        found: dict[int, list[str]] = {}
        for node, text in self.texts:
            found.setdefault(node, []).append(text)
        return {node: " ".join(texts) for node, texts in found.items()}

    def main_text(self, template: set[int]) -> str:
        """Texts outside furniture and ``template``, of the article if the page marks one."""
        usable = [(n, t) for n, t in self.texts if not self.furniture[n]]
        if any(self.article[n] for n, _ in usable):
            usable = [(n, t) for n, t in usable if self.article[n]]
        varying = [t for n, t in usable if n not in template]
        return " ".join(varying or [t for _, t in usable])


class _Matching:
    """Sizes of the largest matchings of two trees, kept by the shapes of their subtrees."""

    def __init__(self):
        self.ids: dict[tuple, int] = {}
        self.kinds: list[str] = []
        self.children: list[tuple[int, ...]] = []
        self.nodes: list[int] = []
        self.found: dict[tuple[int, int], int] = {}

    def shapes(self, page: Page) -> list[int]:
        """The shape of every node's subtree; children come after their parents."""
        shapes = [0] * len(page.kinds)
        for node in range(len(page.kinds) - 1, -1, -1):
            below = tuple(shapes[c] for c in page.children[node])
            key = page.kinds[node], below
            if key not in self.ids:
                self.ids[key] = len(self.ids)
                self.kinds.append(page.kinds[node])
                self.children.append(below)
                self.nodes.append(1 + sum(self.nodes[c] for c in below))
            shapes[node] = self.ids[key]
        return shapes

    def _weight(self, x: int, y: int) -> int | None:
        """Matched nodes of two subtrees; None if they have not been compared yet."""
        if self.kinds[x] != self.kinds[y]:
            return 0
        if x == y:
            return self.nodes[x]
        return self.found.get((x, y)) if self.children[x] and self.children[y] else 1

    def compare(self, x: int, y: int) -> None:
        """Finds the weights of two subtrees and of all pairs below that they need."""
        todo = [(x, y)]
        while todo:
            x, y = todo[-1]
            if self._weight(x, y) is not None:
                todo.pop()
                continue
            start, end = self.ends(self.children[x], self.children[y])
            a, b = self.children[x][start : len(self.children[x]) - end], self.children[y][start : len(self.children[y]) - end]
            missing = [(p, q) for p in {*a} for q in {*b} if self._weight(p, q) is None]
            if missing:
                todo += missing
                continue
            same = self.children[x][:start] + self.children[x][len(self.children[x]) - end :]
            self.found[x, y] = 1 + sum(self.nodes[c] for c in same) + int(self._row(a, b)[-1])

    @staticmethod
    def ends(a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, int]:
        """How many equal subtrees both lists begin and end with; these are best matched with each other."""
        most = min(len(a), len(b))
        start = next((i for i in range(most) if a[i] != b[i]), most)
        end = next((i for i in range(most - start) if a[-1 - i] != b[-1 - i]), most - start)
        return start, end

    def _row(self, a: tuple[int, ...], b: tuple[int, ...]) -> np.ndarray:
        """Largest weight of matching all of ``a`` in order with the first 0, 1, ... of ``b``."""
        kinds, at = np.unique(np.array(b, np.int64), return_inverse=True)
        weights = {x: np.array([self._weight(x, int(y)) for y in kinds], np.int64)[at] for x in {*a}} if b else {}
        row = np.zeros(len(b) + 1, np.int64)
        for x in a if b else ():
            row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + weights[x]))
        return row

    def pairs(self, a: tuple[int, ...], b: tuple[int, ...]) -> list[tuple[int, int]]:
        """Places of a best matching in order. Halving ``a`` keeps only single rows of the table in memory."""
        if not a or not b:
            return []
        if len(a) == 1:
            weights = [self._weight(a[0], y) for y in b]
            best = max(weights)
            return [(0, weights.index(best))] if best else []
        half = len(a) // 2
        cut = int(np.argmax(self._row(a[:half], b) + self._row(a[half:][::-1], b[::-1])[::-1]))
        return self.pairs(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in self.pairs(a[half:], b[cut:])]


def align(a: Page, b: Page) -> dict[int, int]:
    """Nodes of ``a`` matched with nodes of ``b`` by simple tree matching: as many as possible, in order, below matched parents."""
    matching, matched = _Matching(), {}
    in_a, in_b = matching.shapes(a), matching.shapes(b)
    matching.compare(in_a[0], in_b[0])
    todo = [(0, 0)]
    while todo:
        i, j = todo.pop()
        matched[i] = j
        xs, ys = a.children[i], b.children[j]
        left, right = tuple(in_a[x] for x in xs), tuple(in_b[y] for y in ys)
        start, end = matching.ends(left, right)
        todo += zip(xs[:start], ys[:start])
        todo += zip(xs[len(xs) - end :], ys[len(ys) - end :])
        todo += [(xs[start + x], ys[start + y])
                 for x, y in matching.pairs(left[start : len(xs) - end], right[start : len(ys) - end])]
    return matched


def _aligned():
    """Pages aligned with references; an alignment serves all pages of the same shape."""
    references: dict[str, Page] = {}
    known: dict[tuple, dict[int, int]] = {}

    def each(page: Page, reference: str) -> dict[int, int]:
        if len(references) > 256:
            references.clear()
            known.clear()
        other = references.get(reference) or references.setdefault(reference, Page(reference))
        shapes = page.shape(), other.shape()
        if shapes not in known:
            known[shapes] = align(page, other)
        return known[shapes]

    return each


def _text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _node_hashes():
    aligned = _aligned()

    def each(html: str | None, reference: str | None) -> tuple[list[dict]]:
        page = Page(html or "")
        nodes = aligned(page, reference or "")
        return ([{"node": nodes[n], "text": _text_hash(t)}
                 for n, t in page.node_texts().items() if n in nodes and not page.furniture[n]],)

    return each


def _extract():
    aligned = _aligned()

    def each(html: str | None, reference: str | None, template: list[dict] | None) -> tuple[str]:
        page = Page(html or "")
        if not template:
            return (page.main_text(set()),)
        nodes = aligned(page, reference or "")
        constant = {t["node"]: t["text"] for t in template}
        return (page.main_text({n for n, t in page.node_texts().items()
                                if nodes.get(n) in constant and constant[nodes[n]] == _text_hash(t)}),)

    return each


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row for each host: its reference page, and the reference's nodes with constant texts and the hashes of these.

    Copies of a page count once.
    """
    own = pages.select(_host(url).alias("host"), F.col(f"`{html}`").alias("html")).where(F.col("html").isNotNull())
    own = own.withColumn("lot", F.xxhash64("html"))
    first = own.groupBy("host").agg(F.min("lot").alias("lot"), F.count("*").alias("pages"))
    chosen = own.join(bounded(first), ["host", "lot"]).groupBy("host").agg(
        F.min("html").alias("reference"), F.min("pages").alias("pages"))
    chosen = cut_lineage(chosen)
    hashes = per_row(_node_hashes, "nodes array<struct<node:int,text:long>>")
    texts = (own.join(bounded(chosen.where(F.col("pages") >= CONSTANT_PAGES).select("host", "reference")), "host")
             .select("host", "lot", F.explode(hashes(F.col("html"), F.col("reference"))["nodes"]).alias("n"))
             .select("host", "lot", "n.node", "n.text").distinct()
             .groupBy("host", "node", "text").agg(F.count("*").alias("pages")))
    nodes = texts.groupBy("host", "node").agg(
        F.max_by("text", "pages").alias("text"), F.max("pages").alias("same"), F.sum("pages").alias("pages"))
    template = (nodes.where((F.col("pages") >= CONSTANT_PAGES) & (F.col("same") >= CONSTANT_SHARE * F.col("pages")))
                .groupBy("host").agg(F.collect_list(F.struct("node", "text")).alias("template")))
    return chosen.select("host", "reference").join(template, "host", "left")


def main_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``row`` (all columns of ``pages``) and ``text``: its main text, with one space for white space and between blocks.

    Character references are decoded. A null page has an empty text. Pages without a host are taken
    to be of one host.
    """
    extract = per_row(_extract, "text string")
    keyed = pages.select(F.struct("*").alias("row"), _host(url).alias("host"))
    # Only hosts whose template has constant texts need their reference page again.
    known = bounded(wrappers(pages, url, html).where(F.col("template").isNotNull()))
    return keyed.join(known, "host", "left").select(
        "row", extract(F.col("row").getField(html), F.col("reference"), F.col("template"))["text"].alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_texts(read_table(spark, tables, "pages")).select(
        "row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
