"""The main text of web pages, with the help of a style tree for each site.

The pages of a host are laid over each other: elements on the same path of tags and classes
become one node of the site's tree.  A node is important if it differs from page to page; its
importance is the mean of two entropies, that of its texts and that of its layouts, the
sequences of elements in it, from 0 (the same everywhere) to 1 (new on each page).  Branches
that a site repeats are thus found whatever they are called.  They are removed from each page,
next to those that HTML itself or their class names mark as menus, headers, footers, sidebars,
notices, adverts, forms or comments, and to unmarked lists of links.  None of these marks
removes an element that holds the page's article.

Copies of a page count once, so a site that serves one article at many addresses doesn't
lose it.  Only counts are exchanged between tasks; pages are read where they lie.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfit.operators.skew import join_unique
from rankfit.session import DEFAULT_BROADCAST_MAX_ROWS, checkpointed

LEAST_IMPORTANCE = 0.15
# A site's node is judged once so many different pages have it.
LEAST_PAGES = 3

# Quotes only count behind an equals sign; nothing is read twice, so broken tags cost no time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*>", re.S
)
_ALL_BITS = (1 << 63) - 1
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea title iframe svg math".split())
_CLOSES_ITSELF = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
# Elements within a block of text; all others begin and end one.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_BOILERPLATE_TAGS = frozenset("head nav footer aside button select menu dialog object applet".split()) | _RAW
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup "
    "promo promotion sidebar sponsor sponsored complementary contentinfo".split()
)
# Names that articles use as well: next to other names they count only where links make up half of the text.
_LINK_NAMES = frozenset("login related respond search share sharing signup social subscribe toolbar widget".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_MAIN = frozenset(("article", "main"))
# Elements whose class names speak of the whole page, such as "has-sidebar".
_WHOLE_PAGE = frozenset(("html", "body", "main", "article"))


def _names(attributes: str) -> list[str]:
    found = _ATTRIBUTE.findall(attributes) if "=" in attributes else ()
    return [w for _, a, b, c in found for w in re.split(r"[^a-z]+", (a or b or c).lower()) if w]


class Page:
    """The elements of a page, numbered as they begin, and its blocks of text.

    Element 0 is the page itself.  ``blocks`` have the element around them and their pieces of
    text, each with the innermost element.  Text in elements that are boilerplate by their tag is
    left out.
    """

    def __init__(self, page: str):
        self.tags, self.parents, self.paths, self.marks, self.gone, self.article = [""], [0], [0], [0], [False], [0]
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self._stack, self._new_block = [0], True
        self._read(page)
        self.hidden = self._hidden()

    def _read(self, page: str) -> None:
        stack, at, last = self._stack, 0, page.rfind(">")
        while at <= last and (token := _TOKEN.search(page, at)):
            self._text(page[at : token.start()])
            at = token.end()
            if not token[2]:
                continue
            tag, closing = token[2].lower(), bool(token[1])
            if tag == "br":
                self._text(" ")
            self._new_block |= tag not in _INLINE
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] == tag), None)
                if depth is not None:
                    del stack[depth:]
                continue
            if tag not in _IN_HEAD:
                self._end_head()
            if tag in _VOID or token[3].endswith("/") and tag in _RAW:
                continue
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            for i in range(len(stack) - 1, 0, -1):
                if self.tags[stack[i]] in _CLOSES_ITSELF.get(tag, "").split():
                    del stack[i:]
                    break
                if self.tags[stack[i]] not in _INLINE:
                    break
            self._begin(tag, _names(token[3]))
        self._text(page[at:].partition("<!--")[0])

    def _begin(self, tag: str, names: list[str]) -> None:
        parent, number = self._stack[-1], len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.paths.append(xxhash.xxh64_intdigest(f"{self.paths[parent]}/{'.'.join([tag, *names])}") >> 1)
        # 2: boilerplate, 1: boilerplate if it holds links.
        named = tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(names) or bool(names) and _LINK_NAMES.issuperset(names)
        self.marks.append(0 if tag in _WHOLE_PAGE else 2 if named else int(not _LINK_NAMES.isdisjoint(names)))
        self.gone.append(self.gone[parent] or tag in _BOILERPLATE_TAGS or tag == "header" and not self.article[parent])
        self.article.append(number if tag in _MAIN else self.article[parent])
        self._stack.append(number)

    def _end_head(self) -> None:
        """A head without an end tag ends where content begins."""
        if self.tags[self._stack[-1]] == "head":
            self._stack.pop()

    def _text(self, piece: str) -> None:
        if piece and not piece.isspace():
            self._end_head()
        inner = self._stack[-1]
        if piece and not self.gone[inner]:
            if self._new_block:
                around = next(k for k in reversed(self._stack) if k == 0 or self.tags[k] not in _INLINE)
                self.blocks.append((around, []))
                self._new_block = False
            self.blocks[-1][1].append((inner, html.unescape(piece)))

    def within(self, chosen: Callable[[int], bool]) -> list[bool]:
        """For each element, whether it or one around it is chosen."""
        found = [chosen(0)]
        for k in range(1, len(self.tags)):
            found.append(found[self.parents[k]] or chosen(k))
        return found

    def _hidden(self) -> list[bool]:
        """The elements that are marked as boilerplate, or lists of links, and those in them.

        A mark does not count for elements around the page's largest article.  If there is none, or
        it would be hidden all the same, elements with most of the page's text stay.
        """
        n = len(self.tags)
        in_link = self.within(lambda k: self.tags[k] == "a")
        size, linked, links, articles = [0] * n, [0] * n, [int(tag == "a") for tag in self.tags], [0] * n
        for _, pieces in self.blocks:
            for k, text in pieces:
                length = len(text.strip())
                size[k] += length
                linked[k] += length * in_link[k]
                articles[self.article[k]] += length
        for k in range(n - 1, 0, -1):
            for sums in (size, linked, links):
                sums[self.parents[k]] += sums[k]
        articles[0] = 0
        article = max(range(n), key=articles.__getitem__)
        stays, around = set(), self.parents[article]
        while around:
            stays.add(around)
            around = self.parents[around]

        def marked(k: int) -> bool:
            if k in stays:
                return False
            menu = links[k] >= 3 and 5 * linked[k] >= 4 * size[k] and not self.article[k] and self.tags[k] not in _WHOLE_PAGE
            return self.marks[k] == 2 or self.marks[k] == 1 and 2 * linked[k] >= size[k] or k > 0 and menu

        hidden, inside = self.within(marked), self.within(lambda k: k == article)
        if article and any(inside[k] and not hidden[k] for _, pieces in self.blocks for k, _ in pieces):
            return hidden
        stays.update(k for k in range(n) if 2 * size[k] > size[0])
        return self.within(marked)

    def texts(self, removed: list[bool] | None = None) -> Iterator[tuple[int, str]]:
        """``(element, text)`` of each block in page order that is neither hidden nor removed."""
        for around, pieces in self.blocks:
            kept = (text for k, text in pieces if not self.hidden[k] and not (removed and removed[k]))
            text = " ".join("".join(kept).split())
            if text:
                yield around, text


def main_text(page: str | None, repeated: frozenset[int] = frozenset()) -> str:
    """The blocks that stay, one a line; those of ``article`` or ``main`` only, if they hold a third of the text.

    ``repeated`` has the paths of branches to remove.
    """
    read = Page(page or "")
    kept = list(read.texts(read.within(lambda k: read.paths[k] in repeated) if repeated else None))
    main = [text for k, text in kept if read.article[k]]
    return "\n".join(main if 3 * sum(map(len, main)) >= sum(len(text) for _, text in kept) else [text for _, text in kept])


def page_branches(page: str) -> tuple[int, dict[int, tuple[int, int]]]:
    """A hash of the page's text, and of the text and the layout of each path that has text."""
    read = Page(page)
    n = len(read.tags)
    text, layout, filled = [0] * n, [0] * n, [False] * n
    whole = xxhash.xxh64()
    for k, block in read.texts():
        raw = block.encode("utf-8", "replace")
        whole.update(raw)
        text[k] += xxhash.xxh64_intdigest(raw)
        filled[k] = True
    for k in range(n - 1, 0, -1):
        if filled[k]:
            parent = read.parents[k]
            text[parent] += text[k]
            layout[parent] = (31 * layout[parent] + read.paths[k]) & _ALL_BITS
            filled[parent] = True
    found: dict[int, tuple[int, int]] = {}
    for k in range(1, n):
        if filled[k]:
            before = found.get(read.paths[k], (0, 0))
            found[read.paths[k]] = (before[0] + text[k]) & _ALL_BITS, (31 * before[1] + layout[k]) & _ALL_BITS
    return whole.intdigest() & _ALL_BITS, found


def page_nodes(pages: DataFrame) -> DataFrame:
    """``(host, path, page, content, layout)``: each element path of each page of ``(host, html)``."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, page in zip(batch["host"], batch["html"]):
                key, found = page_branches(page)
                rows += [(site, path, key, *hashes) for path, hashes in found.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "page", "content", "layout"])

    return pages.where("host <> '' AND html IS NOT NULL").mapInPandas(nodes, "host string, path long, page long, content long, layout long")


def repeated_branches(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(host, repeated)``: for each site that has any, the paths of its unimportant branches."""
    values = F.explode(F.array(F.struct(F.lit(0).alias("kind"), "content"), F.struct(F.lit(1).alias("kind"), F.col("layout").alias("content")))).alias("value")
    counts = page_nodes(pages).distinct().select("host", "path", values).groupBy("host", "path", "value").count()
    n = F.sum("count")
    entropy = (F.log(n) - F.sum(F.col("count") * F.log("count")) / n) / F.log(F.greatest(n, F.lit(2)))
    judged = counts.groupBy("host", "path", "value.kind").agg(n.alias("pages"), entropy.alias("entropy"))
    nodes = judged.groupBy("host", "path").agg(F.min("pages").alias("pages"), F.avg("entropy").alias("importance"))
    low = nodes.where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    return low.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("repeated"))


def extract_main_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``; the text is empty if nothing is left.

    Character references are decoded and white space within a block is one space.  NULL pages
    count as empty.  Pages without a usable ``url`` belong to no site and are judged by their
    own marks only.  Repeated rows are each extracted.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    found = checkpointed(repeated_branches(rows.select("host", "html"), least_importance, least_pages))
    small = (found.agg(F.sum(F.size("repeated") + 10)).first()[0] or 0) <= DEFAULT_BROADCAST_MAX_ROWS
    rows = rows.join(F.broadcast(found), "host", "left") if small else join_unique(rows, found, "host")

    @F.pandas_udf("string")
    def extracted(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, frozenset(() if r is None else r)) for t, r in zip(texts, repeated)], dtype=object)

    return rows.select("page_id", "url", extracted("html", "repeated").alias("text"))
