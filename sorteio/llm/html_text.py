"""The main text of web pages, found by scoring the page tree.

Each paragraph earns points for its length and its commas and passes them on to
the elements around it, less with distance. An element's score is then lowered
by the share of its text that stands in links. The best element is the article;
neighbours that score nearly as well, or that are paragraphs of running text,
belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_DROPPED = {"script", "style", "noscript", "template", "head", "nav", "aside", "footer", "form", "button", "select",
            "textarea", "input", "iframe", "object", "svg", "canvas", "dialog", "menu", "title"}
# What a head may hold; anything else begins the body.
_HEAD = {"title", "meta", "link", "script", "style", "base", "noscript", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var"}
# Elements that end an open element of the listed kinds when they begin.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_BOUNDARY = {"ul", "ol", "dl", "table", "body", "article", "section", "div", "main", "aside", "nav", "footer", "header"}
_COMMENT_WORDS = re.compile(r"(?:^|[^a-z])(?:comments?|comment-?list|disqus|replies|respond)(?:$|[^a-z])")
_ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banners?|sponsor\w*|promo\w*|cookies?|consent|"
    r"notices?|newsletter|subscribe|sidebar|side|widgets?|related|recommend\w*|share|sharing|social|breadcrumbs?|"
    r"menu|nav\w*|footer|masthead|popup|modal|pagination|pager|toolbar|skip)(?:$|[^a-z])")
# Names such as has-sidebar or comments-open tell the state of a page, not what an element is.
_STATE = re.compile(r"\b(?:has|have|no|with|without|is)[-_]\S+|\S+[-_](?:open|opened|closed|enabled|disabled|active|on|off)\b")
_ARTICLE_WORDS = re.compile(r"(?:^|[^a-z])(?:article|post|entry|story|content|main|body|text)(?:$|[^a-z])")
_SPACE = re.compile(r"\s+")


class _Node:
    """An element. ``aside`` is set if it is left out unless it turns out to wrap the page's text."""

    __slots__ = ("tag", "parent", "children", "score", "kept", "aside", "in_article", "chars", "link_chars")

    def __init__(self, tag: str, parent: _Node | None, kept: bool, score: float = 0.0, aside: bool = False):
        self.tag, self.parent, self.kept, self.score, self.aside = tag, parent, kept, score, aside
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.children: list[_Node | str] = []
        self.chars = self.link_chars = 0


class _Tree(HTMLParser):
    """Builds a tree from markup as found: unclosed, misnested or cut off."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None, True)
        self.open: Counter[str] = Counter()
        self.asides: list[_Node] = []
        self.marked: list[_Node] = []

    def _close(self, tags: set[str], stop: set[str]) -> None:
        if not any(self.open[t] for t in tags):
            return
        node, left = self.at, []
        while node.parent is not None and node.tag not in tags:
            if node.tag in stop:
                return
            left.append(node.tag)
            node = node.parent
        if node.parent is not None:
            self.open.subtract([*left, node.tag])
            self.at = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.tag == "head" and tag not in _HEAD:
            self._close({"head"}, set())
        if tag in _ENDS:
            self._close(_ENDS[tag], _BOUNDARY)
        elif tag not in _INLINE and tag not in _VOID:
            self._close({"p"}, _BOUNDARY)
        if tag in _VOID:
            self.at.children.append("\n" if tag in ("br", "hr") else "")
            return
        found = dict(attrs)
        names = _STATE.sub(" ", f"{found.get('class') or ''} {found.get('id') or ''} {found.get('role') or ''}".lower())
        article = tag in ("article", "main") or bool(_ARTICLE_WORDS.search(names))
        aside = tag == "form" or tag not in ("html", "body", "article", "main") and bool(_ASIDE_WORDS.search(names))
        kept = not (aside or tag in _DROPPED or "hidden" in found or found.get("aria-hidden") == "true"
                    or tag not in ("html", "body") and _COMMENT_WORDS.search(names)
                    or tag == "header" and not self.at.in_article)
        aside = aside and tag not in _DROPPED - {"form"} and not _COMMENT_WORDS.search(names)
        node = _Node(tag, self.at, kept, 25.0 if article else 0.0, aside)
        if aside:
            self.asides.append(node)
        elif kept and tag in ("article", "main", "h1"):
            self.marked.append(node)
        self.at.children.append(node)
        self.at = node
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in _BOUNDARY else _BOUNDARY - {tag})

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and not data.isspace():
            self._close({"head"}, set())
        self.at.children.append(data)

    def keep_wrappers(self) -> None:
        """Keep elements named like an aside, and forms, that hold an article and most of the page's text.

        On a page without a marked article or headline, a form with most of the text is enough.
        """
        around = set()
        for node in self.marked:
            while node is not None and id(node) not in around:
                around.add(id(node))
                node = node.parent
        wrappers = [n for n in self.asides if id(n) in around or not self.marked and n.tag == "form"]
        if not wrappers:
            return
        order = [self.root]
        for node in order:
            order += [c for c in node.children if isinstance(c, _Node) and (c.kept or c.aside)]
        for node in reversed(order):  # children come before their parents
            node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
            if node.parent is not None:
                node.parent.chars += node.chars
        for node in wrappers:
            node.kept = node.chars > self.root.chars / 2
        for node in order:
            node.chars = 0


def _blocks(top: _Node) -> list[tuple[_Node, str]]:
    """Each run of text that no block element interrupts, with the block it stands in, in page order.

    Counts the characters of text and of link text of every element on the way.
    """
    found: list[tuple[_Node, str]] = []
    run: list[str] = []

    def end(block: _Node) -> None:
        if text := _SPACE.sub(" ", "".join(run)).strip():
            found.append((block, text))
        run.clear()

    stack: list[tuple[_Node, _Node, bool, Iterator[_Node | str]]] = [(top, top, top.tag == "a", iter(top.children))]
    while stack:
        node, block, link, rest = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if node is block:
                end(block)
            if stack:
                stack[-1][0].chars += node.chars
                stack[-1][0].link_chars += node.link_chars
        elif isinstance(child, str):
            run.append(child)
            size = len(child.strip())
            node.chars += size
            node.link_chars += size * link
        elif child.kept:
            inline = child.tag in _INLINE
            if not inline:
                end(block)
            child.chars = child.link_chars = 0
            stack.append((child, block if inline else child, link or child.tag == "a", iter(child.children)))
    return found


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space.

    Menus, page headers and footers, sidebars, notices, adverts, forms, reader
    comments, scripts and styles do not count. Character references are decoded
    and white space within a block becomes one space. A null or empty page, or
    one without text, gives an empty text.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree.keep_wrappers()
    blocks = _blocks(tree.root)
    scored: dict[int, _Node] = {}
    for block, text in blocks:
        points = 1 + text.count(",") + min(len(text) // 100, 3)
        node, share = block.parent if block.tag in ("p", "pre", "blockquote", "h1", "h2", "h3") else block, 1.0
        for depth in range(4):
            if node is None:
                break
            node.score += points * share
            scored[id(node)] = node
            node, share = node.parent, 1 / (2 + depth)
    if not scored:
        return ""

    def worth(node: _Node) -> float:
        return node.score * (1 - node.link_chars / max(node.chars, 1))

    best = around = max(scored.values(), key=worth)
    while around is not None:  # a part of a marked article stands for the whole of it
        best = around if around.tag in ("article", "main") else best
        around = around.parent
    chosen = {id(best)}
    least = max(10.0, 0.2 * worth(best))
    for other in best.parent.children if best.parent else ():
        if isinstance(other, _Node) and other.kept:
            links = other.link_chars / max(other.chars, 1)
            if worth(other) >= least and links < 0.5 or other.tag == "p" and other.chars > 80 and links < 0.25:
                chosen.add(id(other))

    known = dict.fromkeys(chosen, True)

    def inside(node: _Node | None) -> bool:
        path = []
        while node is not None and id(node) not in known:
            path.append(id(node))
            node = node.parent
        found = node is not None and known[id(node)]
        known.update(dict.fromkeys(path, found))
        return found

    return " ".join(text for block, text in blocks if inside(block))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column("page_id"), "url": part.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64()),
            })


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are not read).

    ``n_chars`` counts code points. Repeated rows give repeated results.
    """
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))
