"""Main-text extraction from HTML by composite text density.

Every element gets a density: its characters per tag, weighted down by the share
of characters and tags that sit inside links. The element whose children have
the greatest density sum lies in the article. On the path from it up to <body>,
the density of the innermost element that still holds all of the page's text is
the threshold: the body of the article is the topmost element below that one that
reaches it. Elements beside it, up to the innermost one with all text, are its headline,
standfirst and further sections, unless most of their text is links or they are the
site's header.
An <article> or <main> on the path bounds the article by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedlens.llm.tables import whole_text

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select option textarea"
    " iframe object svg canvas dialog menu".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Start tags that end an open <p>, and the elements that end an open one of their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main"
    " menu nav ol p pre section table ul".split()
)
ENDS_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
# Words of class, id or role names that mark page furniture and reader comments.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adbox|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|popup|promo|related|replies|respond|share|"
    r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo|alert)(?:$|[\s_-])",
    re.I,
)
# Elements whose names only describe the page, such as <body class="has-sidebar">.
NEVER_FURNITURE = frozenset("html body main article".split())
# Names of furniture that can be longer than the article and still is none of it.
LONG_FURNITURE = re.compile(
    r"(?:^|\s)(?:comments?|comment-?list|comments-(?:area|list|section)|disqus\w*|replies|respond|"
    r"(?:cookies?|consent)(?:-\w+)*)(?:$|\s)",
    re.I,
)


class Node:
    __slots__ = ("children", "furniture", "may_wrap", "parent", "tag")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False, may_wrap: bool = False):
        self.tag, self.parent, self.furniture = tag, parent, furniture
        self.may_wrap = may_wrap  # furniture unless it holds most of the page's text
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the element tree; unclosed and stray tags are mended the way browsers do for common cases."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)
        self.n_open: Counter[str] = Counter()  # so that a tag without an open partner needs no search

    def _close_to(self, tags: set[str] | frozenset[str], stop: set[str] | frozenset[str]) -> None:
        if not any(self.n_open[tag] for tag in tags):
            return
        node = self.open
        while node.parent is not None and node.tag not in stop:
            if node.tag in tags:
                while self.open is not node.parent:
                    self.n_open[self.open.tag] -= 1
                    self.open = self.open.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._close_to({"p"}, {"button", "td", "th", "table", "div", "article", "section", "li"})
        if tag in ENDS_SIBLING:
            self._close_to(*ENDS_SIBLING[tag])
        named = dict(attrs)
        names = " ".join(named.get(k) or "" for k in ("class", "id", "role"))
        hidden = "hidden" in named or named.get("aria-hidden") == "true"
        marked = tag not in NEVER_FURNITURE and bool(names.strip() and FURNITURE.search(names))
        certain = hidden or (tag in SKIPPED and tag != "form") or (marked and bool(LONG_FURNITURE.search(names)))
        may_wrap = not certain and (marked or tag == "form")
        node = Node(tag, self.open, certain or may_wrap, may_wrap)
        self.open.children.append(node)
        if tag not in VOID:
            self.open = node
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag does not close the block around it.
        self._close_to({tag}, ENDS_PARAGRAPH | {"td", "th", "li"} if tag in INLINE else frozenset())

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def _in_order(root: Node) -> list[Node]:
    """Elements outside page furniture, parents before children."""
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.furniture)
    return nodes


def keep_wrappers(root: Node) -> None:
    """Makes forms and marked elements that hold most of the page's text ordinary containers.

    On a page with an <article> or <main> outside them they hold no article.
    """
    if any(n.tag in ("article", "main") for n in _in_order(root)):
        return
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(c for c in node.children if isinstance(c, Node) and (c.may_wrap or not c.furniture))
    chars: dict[Node, int] = {}
    for node in reversed(nodes):
        chars[node] = sum(len(c.strip()) if isinstance(c, str) else chars.get(c, 0) for c in node.children)
    for node in nodes:
        if node.may_wrap and 2 * chars[node] > chars[root]:
            node.furniture = False


def main_element(root: Node) -> Node:
    """The subtree that holds the article, by composite text density; marks what is beside the article as furniture."""
    nodes = _in_order(root)
    body = next((n for n in nodes if n.tag == "body"), root)
    nodes = _in_order(body)
    chars, tags, link_chars, link_tags = ({} for _ in range(4))
    for node in reversed(nodes):
        inner = [c for c in node.children if isinstance(c, Node) and not c.furniture]
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        chars[node] = own + sum(chars[c] for c in inner)
        tags[node] = len(inner) + sum(tags[c] for c in inner)
        link_chars[node] = chars[node] if node.tag == "a" else sum(link_chars[c] for c in inner)
        link_tags[node] = tags[node] + 1 if node.tag == "a" else sum(link_tags[c] for c in inner)
    body_chars, body_links = max(1, chars[body]), link_chars[body]

    def density(node: Node) -> float:
        c, t = chars[node], max(1, tags[node])
        if not c:
            return 0.0
        linked, plain = max(1, link_chars[node]), max(1, c - link_chars[node])
        base = log(c * link_chars[node] / plain + body_links * c / body_chars + e)
        return c / t * max(0.0, log(max(1.0, c / linked * t / max(1, link_tags[node])))) / max(base, 1e-9)

    dense = {node: density(node) for node in nodes}
    total = {node: sum(dense[c] for c in node.children if isinstance(c, Node) and not c.furniture) for node in nodes}
    best = max(nodes, key=total.__getitem__)
    path = [best]
    while path[-1] is not body:
        path.append(path[-1].parent)
    marked = [n for n in path if n.tag == "article"] or [n for n in path if n.tag == "main"]
    if marked:
        return marked[-1]
    shell = next(i for i, n in enumerate(path) if chars[n] == chars[body])
    whole = path[shell]
    article = next((n for n in reversed(path[:shell]) if dense[n] >= dense[whole]), path[0])
    # A site header can hold the page's only headline.
    headlines = [n for n in nodes if n.tag == "h1" and chars[n]]
    beside = [whole] if article is whole else path[path.index(article) + 1 : shell + 1]
    for parent in beside:
        for c in parent.children:
            if not isinstance(c, Node) or c in path or c.furniture:
                continue
            site_header = c.tag == "header" and parent is body and not (len(headlines) == 1 and headlines[0] in _in_order(c))
            c.furniture = site_header or (c.tag not in INLINE and 2 * link_chars[c] > chars[c])
    return whole


def blocks_of(root: Node) -> list[str]:
    """Texts of the blocks below `root` in page order, white space made single; furniture is left out."""
    blocks: list[str] = []
    run: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(run).split())
        if text:
            blocks.append(text)
        run.clear()

    stack: list[Node | str | None] = [root]
    while stack:
        item = stack.pop()
        if item is None:
            end_block()
        elif isinstance(item, str):
            run.append(item)
        elif item.tag == "br":
            run.append(" ")
        elif not item.furniture:
            if item.tag not in INLINE:
                end_block()
                stack.append(None)
            stack.extend(reversed(item.children))
    end_block()
    return blocks


def extract_text(html: str) -> str:
    """Main text of a page: its blocks joined by blank lines; empty if it has none."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    keep_wrappers(builder.root)
    return "\n\n".join(blocks_of(main_element(builder.root)))


@F.arrow_udf(StringType())
def _main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([extract_text(html.as_py()) for html in batch], pa.string())


def main_text(html: Column) -> Column:
    """The article text of an HTML column; null and empty pages give an empty text."""
    return _main_text(whole_text(html))
