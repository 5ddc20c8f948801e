"""Main text of web pages by composite text density.

The page is parsed to a tree. A node's density is its characters per tag, lowered by the share of its
text that sits in links. The subtree whose children have the largest sum of densities holds the article;
its ancestors' other parts are taken along if they are at least as dense as the thinnest node between
the subtree and the body. Names such as "sidebar" or <nav> are hints: what they mark is left out unless
it holds that subtree or most of the page's unlinked text. <article> and <main> are hints too.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentgrid.sources.tables import read_table

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
              "span strike strong sub sup time tt u var".split())
_NO_TEXT = set("script style head title iframe svg canvas".split())
# Tags, and words of class, id and role attributes, that mark parts other than the article.
_MARKED_TAGS = set("noscript template nav footer aside form button select textarea object dialog menu".split())
_MARKED_WORDS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo "
                    "related replies share sharing sidebar social sponsor sponsored subscribe widget".split())
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                      "nav ol p pre section table ul".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_ITEMS = set("li dt dd thead tbody tfoot tr td th caption figcaption".split())
_CLOSED_BY_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                   "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element with its text and children in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "marked", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, marked: bool = False):
        self.tag, self.parent, self.parts, self.dropped, self.marked = tag, parent, [], tag in _NO_TEXT, marked

    def path(self) -> list[Node]:
        """The element and those around it, up to the body."""
        found = [self]
        while found[-1].parent:
            found.append(found[-1].parent)
        return found

    def mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars


class TreeBuilder(HTMLParser):
    """Builds the tree leniently: unclosed and misplaced tags never fail."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)

    def _close(self, tags: set[str], within: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if self.at.tag == "head" and tag not in ("title", "style", "script", "noscript", "template", *_VOID):
            self.at = self.at.parent
        if tag in _ENDS_PARAGRAPH:
            self._close({"p"}, {"article", "td", "th", "li", "div", "section", "button"})
        elif tag in _CLOSED_BY_SAME:
            self._close(_CLOSED_BY_SAME[tag], {"ul", "ol", "dl", "table", "select"})
        marks = {word for name, value in attrs if name in ("class", "id", "role") and value
                 for word in re.split(r"[^a-z]+", value.lower())}
        inside = self.at.tag in ("article", "main")
        node = Node(tag, self.at, tag in _MARKED_TAGS or bool(marks & _MARKED_WORDS) and tag not in ("article", "main")
                    or tag == "header" and not inside or any(name == "hidden" for name, _ in attrs))
        self.at.parts.append(node)
        if tag not in _VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag not in _INLINE else _ENDS_PARAGRAPH)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _walk(root: Node) -> list[Node]:
    """The nodes that may hold article text, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [part for part in node.parts if isinstance(part, Node) and not part.dropped]
    return nodes


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        inner = [part for part in node.parts if isinstance(part, Node) and not part.dropped]
        node.chars = sum(len(part.strip()) for part in node.parts if isinstance(part, str)) + sum(n.chars for n in inner)
        node.tags = sum(n.tags + 1 for n in inner)
        linked = node.tag == "a"
        node.link_chars = node.chars if linked else sum(n.link_chars for n in inner)
        node.link_tags = node.tags + 1 if linked else sum(n.link_tags for n in inner)
    whole = max(1, nodes[0].chars)
    for node in nodes:
        if not node.chars:
            node.density = 0.0
            continue
        tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / plain * node.link_chars + nodes[0].link_chars / whole * node.chars + math.e)
        node.density = node.chars / tags * math.log(node.chars / links * tags / link_tags + 1) / math.log(base + 1)


def _densest(nodes: list[Node]) -> Node:
    """The node whose children have the largest sum of densities."""
    _measure(nodes)
    sums = {node: sum(n.density for n in node.parts if isinstance(n, Node) and not n.dropped) for node in nodes}
    return max(nodes, key=lambda node: (sums[node], node.chars))


def _drop_marked(root: Node) -> None:
    """Leave out marked elements, but for those that hold the densest subtree or most of the unlinked text.

    The latter go all the same if an article or a main heading lies beside them: long comments and footers of short articles.
    """
    nodes = _walk(root)
    around = set(_densest(nodes).path())
    # Articles and headings in each subtree and beside it, without those inside marked elements.
    inner, beside = dict.fromkeys(nodes, 0), {root: 0}
    for node in reversed(nodes[1:]):
        if not node.marked:
            inner[node.parent] += inner[node] + (node.tag in ("article", "main", "h1") and node.chars > 0)
    for node in nodes[1:]:
        own = 0 if node.marked else inner[node] + (node.tag in ("article", "main", "h1") and node.chars > 0)
        beside[node] = beside[node.parent] + inner[node.parent] - own
    for node in nodes:
        most = 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
        if node.marked:
            node.dropped = beside[node] > 0 or not (most or node in around)


def _drop_thin(root: Node) -> None:
    """Leave out thin parts beside the densest subtree, and thin blocks of links inside it."""
    best = _densest(_walk(root))
    path = best.path()
    threshold = min(node.density for node in path)
    for inner, outer in zip(path, path[1:]):
        for part in outer.parts:
            if isinstance(part, Node) and part is not inner and not part.dropped and part.density < threshold:
                flows = part.tag in ("p", "article", "main") or part.tag in _INLINE
                part.dropped = part.tag not in _HEADINGS and (not flows or part.mostly_links())
    if not best.mostly_links():
        for node in _walk(best)[1:]:
            block = node.tag not in _HEADINGS | _ITEMS | _INLINE | {"p"}
            node.dropped = block and node.density < threshold and node.mostly_links()


def _blocks(node: Node) -> str:
    """The subtree's text; block borders and line breaks become white space."""
    found, todo = [], [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            found.append(part)
        elif not part.dropped:
            gap = [] if part.tag in _INLINE or part.tag == "wbr" else [" "]
            todo += [*gap, *reversed(part.parts), *gap]
    return " ".join("".join(found).split())


def main_text(html: str | None) -> str:
    """The article's text with single spaces; empty if the page is null or holds no text."""
    builder = TreeBuilder()
    builder.feed(re.sub(r"<[a-zA-Z/!][^<>]*$", "", html or ""))  # a tag cut off by the end is no text
    builder.close()
    _drop_marked(builder.root)
    _drop_thin(builder.root)
    return _blocks(builder.root)


@F.pandas_udf(StringType())
def extract_text(html: pd.Series) -> pd.Series:
    """Main text of each page."""
    return html.map(main_text)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, base_dir, "pages")
    return pages.select("page_id", "url", extract_text(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
