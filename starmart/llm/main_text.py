"""Main text of web pages by scoring the document tree.

Each paragraph gives points for its length and its commas to the containers
around it. A container's points are discounted by the share of its text that is
links. From the best container the article is widened to the containers marked
as article or content around it, and all their blocks are kept. Navigation,
forms, notices, adverts and comments are left out before, unless one of them
turns out to wrap the page's article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.words import slices

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
          "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
PARAGRAPHS = {"p", "pre", "td", "blockquote", "li", "dd"}
DROPPED = {"head", "script", "style", "noscript", "template", "button", "select", "textarea", "iframe", "object",
           "svg", "canvas", "audio", "video"}
IN_HEAD = {"title", "script", "style", "noscript", "template", "object"} | EMPTY
ASIDES = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
# Words in class or id that mark a part as something other than the article, whatever words stand beside them.
ASIDE_NAMES = re.compile(
    r"\b(?:ads?|adsbygoogle|adverts?|advertisements?|advertising|alerts?|banner|breadcrumbs?|comments?|commentlist|consent|"
    r"cookies?|disqus|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|"
    r"repl(?:y|ies)|respond|shar(?:e|ing)|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar)\b")
# Of these, the ones that never name a wrapper of the article.
NEVER_AROUND = re.compile(r"\b(?:ads?|adsbygoogle|adverts?|advertisements?|comments?|commentlist|disqus|repl(?:y|ies)|respond)\b")
# An article's own header and a page builder's box of text are part of it.
PART_NAMES = re.compile(r"\b(?:header|widget)\b")
ARTICLE_NAMES = re.compile(r"\b(?:article|body|content|entry|main|post|story|text)\b")
# Names that tell the state of a layout, such as has-sidebar or comments-open.
STATES = re.compile(r"(?<![\w-])(?:has|no|with|without)[_-][\w-]+|[\w-]+[_-](?:closed|disabled|enabled|open)(?![\w-])", re.I)
HUMP = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")  # commentList
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# An element that ends open elements of these kinds when it starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"table", "td", "th", "ul", "ol", "dl", "body", "html", "article", "section", "div", "main", "blockquote"}


class Node:
    __slots__ = ("tag", "parts", "parent", "weight", "aside", "final", "points", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, weight: float, aside: bool = False, final: bool = False):
        self.tag, self.parent, self.weight, self.aside, self.final = tag, parent, weight, aside, final
        self.parts: list[Node | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0


def _upwards(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


class Tree(HTMLParser):
    """A tolerant tree of the elements that can hold article text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, 0)
        self.skipped: list[str] = []  # open elements from a dropped one on

    def handle_starttag(self, tag, attrs):
        if self.skipped == ["head"] and tag not in IN_HEAD:
            self.skipped.clear()  # </head> may be omitted
        if self.skipped:
            if tag not in EMPTY:
                self.skipped.append(tag)
            return
        if tag in EMPTY:
            if tag in ("br", "hr"):
                self.at.parts.append(" " if tag == "br" else Node(tag, self.at, 0))
            return
        closes = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        self._end(closes, SCOPES - closes)
        given = dict(attrs)
        names = STATES.sub(" ", f"{given.get('class') or ''} {given.get('id') or ''}")
        names = HUMP.sub(" ", names).replace("_", " ").lower()
        page = tag in ("main", "body", "html")
        other = not page and ASIDE_NAMES.search(names) is not None
        article = page or not other and (tag == "article" or ARTICLE_NAMES.search(names) is not None)
        if tag in DROPPED:
            self.skipped.append(tag)
            return
        aside = (tag in ASIDES and not (tag == "header" and self._in_article())
                 or (given.get("role") or "").lower() in ASIDE_ROLES or other
                 or "hidden" in given or INVISIBLE.search(given.get("style") or "") is not None
                 or not article and PART_NAMES.search(names) is not None)
        node = Node(tag, self.at, 25 if article and tag not in ("body", "html") else 0, aside,
                    other and NEVER_AROUND.search(names) is not None)
        self.at.parts.append(node)
        self.at = node

    def _in_article(self) -> bool:
        return any(n.tag == "article" for n in _upwards(self.at))

    def _end(self, tags: set[str], until: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in until:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_endtag(self, tag):
        if self.skipped:
            if tag in self.skipped:
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag):]
            return
        self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        if not self.skipped:
            self.at.parts.append(data)


def _measure(root: Node) -> list[Node]:
    """Fill in points and text lengths, which asides keep to themselves; return all nodes, parents first."""
    order = [root]
    for node in order:
        order += [p for p in node.parts if isinstance(p, Node)]
        node.points, node.length, node.linked = 0.0, 0, 0
    for node in reversed(order):
        own = [p for p in node.parts if isinstance(p, str)]
        node.length += sum(len(p.strip()) for p in own)
        if node.tag == "a":
            node.linked = node.length
        if node.aside or not node.parent:
            continue
        if node.length and (node.tag in PARAGRAPHS or node.tag == "div" and any(p.strip() for p in own)):
            commas = sum(p.count(",") for p in own)
            points = 1 + commas + min(node.length / 100, 3)
            node.parent.points += points
            if node.parent.parent and not node.parent.aside:
                node.parent.parent.points += points / 2
        node.parent.length += node.length
        node.parent.linked += node.linked
    return order


def _unmark_wrapper(order: list[Node]) -> bool:
    """Unmark the aside that wraps the page's article, if one does; return whether.

    It holds an article longer than all text outside asides, or most of the
    page's text, links not counted. An article elsewhere, however short, rules
    that out, and comments and adverts never count as a wrapper. Outer asides go
    first.
    """
    def text(node):
        return node.length - node.linked

    outside = text(order[0])
    asides = [n for n in order if n.aside and text(n) > outside and not any(a.final for a in _upwards(n))]
    if not asides:
        return False
    articles = [(n, next((a for a in _upwards(n) if a.aside), None)) for n in order
                if n.tag in ("article", "main") and text(n) and not n.aside]
    asides.sort(key=lambda n: (sum(a.aside for a in _upwards(n)), -text(n)))
    for node in asides:
        around = list(_upwards(node))
        if any(within is None and n not in around for n, within in articles):
            continue
        if text(node) > 3 * outside or any(within is node and text(n) > outside for n, within in articles):
            for n in around:
                n.aside = False
            return True
    return False


def _best(order: list[Node]) -> Node:
    """The container with the most points, discounted by its share of links."""
    best = order[0]
    hidden = set()
    for node in order:
        if node.aside or id(node.parent) in hidden:
            hidden.add(id(node))
            continue
        node.points = (node.points + node.weight) * (1 - node.linked / max(node.length, 1)) if node.length else 0.0
        if node.points > best.points and node.tag in BLOCKS - PARAGRAPHS | {"td"}:
            best = node
    return best


def _beside(inner: Node, enough: float) -> list[Node | str]:
    """The parts of the container around ``inner`` that belong to it: no runs or blocks of links."""
    kept, run = [], []

    def close():
        length = sum(len(p.strip()) if isinstance(p, str) else p.length for p in run)
        if length and sum(p.linked for p in run if isinstance(p, Node)) < length / 2:
            kept.extend(run)
        run.clear()

    for part in inner.parent.parts:
        if isinstance(part, str) or part.tag not in BLOCKS:
            run.append(part)
            continue
        close()
        if part is inner or part.tag in HEADINGS or part.length and part.linked < part.length / 2 and (
                part.weight or part.tag in PARAGRAPHS or part.points >= enough):
            kept.append(part)
    close()
    return kept


def _blocks(start: Node) -> list[str]:
    """The text of each block below ``start`` in page order, white space as one space."""
    out, text, stack = [], [], [start]

    def close():
        block = " ".join("".join(text).split())
        text.clear()
        if block:
            out.append(block)

    while stack:
        item = stack.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            text.append(item)
        elif item.aside:
            if item.tag in BLOCKS:
                close()
        else:
            if item.tag in BLOCKS:
                close()
                stack.append(None)
            stack += reversed(item.parts)
    close()
    return out


def main_text(html: str | None) -> str:
    """The article of a page as text (empty if it has none)."""
    if not html:
        return ""
    tree = Tree()
    tree.feed(html)
    tree.close()
    order = _measure(tree.root)
    if _unmark_wrapper(order):
        order = _measure(tree.root)
    best = _best(order)
    marked = [n for n in _upwards(best) if n.weight]
    top = marked[-1] if marked else best
    if top.parent is None:
        kept = [top]
    else:  # without a marked container, any paragraph beside the best one counts
        kept = _beside(top, max(10, best.points / 5) if marked else 1)
    article = Node("div", None, 0)
    article.parts = kept
    return " ".join(_blocks(article))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    The whole html is read. A null or empty page, or one without an article,
    gives an empty text. n_chars counts code points.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(h) for h in part.column("html").to_pylist()]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                       pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract(spark.read.parquet(f"{root}/pages.parquet"))
