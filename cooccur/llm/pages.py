"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas, less the share of
its text that is inside links.  It passes them to the elements around it, a bit
less at each level.  The element with the most points holds the article; elements
beside it that earned enough points of their own belong to it as well, and so does
all else inside the same ``article`` element.

Menus, forms and the like are told by their tags and by words in their attributes.
Pages also have such elements around everything.  So one that holds most of the text
outside links is kept if it has the main heading, or is named a form, sidebar or
widget only.  Other notices, footers and comments may well be longer than the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text, and those that hold it only if they hold most of the page.
DROPPED = frozenset(
    "button datalist head iframe input noscript object script select style svg template textarea title".split()
)
DOUBTFUL = frozenset("aside dialog footer form menu nav".split())
WRAPPERS = frozenset(("form", "sidebar", "widget"))
#: Words in class, id or role that mark menus, adverts, notices and comments.
MARKS = re.compile(
    r"(?<![^\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|"
    r"footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|"
    r"promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?![^\s_-])",
    re.I,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
    "summary table tbody tfoot thead tr ul".split()
)
OTHER_BLOCKS = BLOCKS - {"p"}
#: Elements that end when another of the given kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
PASSED_ON = 0.8
SIBLING_SHARE = 0.2


class PageTree(HTMLParser):
    """Elements with their parents, and text blocks with the element that holds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [-1]
        self.tags = [""]
        self.doubtful = [False]  # looks like a menu, a form, an advert ...
        self.wraps = [False]  # what makes it doubtful is often said of elements around the article
        self.open: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # tag, element, block around it, dropped
        self.opened = Counter()
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.linked = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, which has no meaning in HTML, as browsers do."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][2], text, self.linked))
        self.parts.clear()
        self.linked = 0

    def leave(self, depth: int) -> None:
        left = [tag for tag, *_ in self.open[depth:]]
        if any(tag in BLOCKS for tag in left):
            self.end_block()
        self.opened.subtract(left)
        del self.open[depth:]

    def close_nearest(self, tags: Collection[str], within: Collection[str] = ()) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is met first."""
        if not any(self.opened[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return self.leave(depth)
            if self.open[depth][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            elif tag in ("br", "wbr"):
                self.parts.append(" " if tag == "br" else "")
            return
        if tag in BLOCKS:
            self.close_nearest(("p",), OTHER_BLOCKS)
            self.end_block()
        if tag in ENDED_BY:
            self.close_nearest(ENDED_BY[tag], ("ul", "ol", "dl", "table", "select"))
        if tag in ("td", "th"):
            self.parts.append(" ")
        _, parent, block, dropped = self.open[-1]
        element = len(self.parents)
        marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        self.parents.append(parent)
        self.tags.append(tag)
        self.doubtful.append(self.is_doubtful(tag, marks, attrs))
        found = {word.lower() for word in MARKS.findall(marks)} | {tag} & DOUBTFUL
        self.wraps.append(found <= WRAPPERS)
        self.open.append((tag, element, element if tag in BLOCKS else block, dropped or tag in DROPPED))
        self.opened[tag] += 1

    def is_doubtful(self, tag: str, marks: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header":  # a page's header, not an article's
            return not self.opened["article"] and not self.opened["main"]
        hidden = any(
            name == "hidden" or (name == "style" and "display:none" in (value or "").replace(" ", ""))
            for name, value in attrs
        )
        return tag in DOUBTFUL or hidden or bool(MARKS.search(marks))

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.close_nearest((tag,))

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.opened["a"]:
                self.linked += len(data)

    def left_out(self) -> list[bool]:
        """Whether each element is a doubtful one that holds no more than half of the text, or inside one."""
        text, headed = [0] * len(self.parents), [tag in ("h1", "main") for tag in self.tags]
        for holder, block, linked in self.blocks:
            text[holder] += max(0, len(block) - linked)
        for element in range(len(self.parents) - 1, 0, -1):  # children come after their parents
            text[self.parents[element]] += text[element]
            headed[self.parents[element]] |= headed[element]
        out = [False]
        for element in range(1, len(self.parents)):
            most = 2 * text[element] > text[0] and (headed[element] or self.wraps[element])
            out.append(out[self.parents[element]] or (self.doubtful[element] and not most))
        return out


def article_blocks(html: str) -> list[str]:
    """The text blocks of the article in page order, white space folded."""
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    parents, out = page.parents, page.left_out()
    blocks = [(holder, text, linked) for holder, text, linked in page.blocks if not out[holder]]
    if not blocks:
        return []
    points, passed = [0.0] * len(parents), [0.0] * len(parents)
    for holder, text, linked in blocks:
        earned = (1 + text.count(",") + len(text) / 100) * max(0.0, 1 - linked / len(text))
        points[holder] += earned * 0.1  # a paragraph is no container, but a bare block of text may be
        passed[parents[holder] if holder else 0] += earned
    for element in range(len(parents) - 1, -1, -1):
        points[element] += passed[element]
        if element:
            passed[parents[element]] += passed[element] * PASSED_ON
    best = max(range(len(points)), key=lambda k: (points[k], -k))
    article = best
    while article > 0 and page.tags[article] != "article":
        article = parents[article]
    top = article if article > 0 else best
    kept = []
    for element, parent in enumerate(parents):
        beside = article <= 0 < best and parent == parents[best] and points[element] >= SIBLING_SHARE * points[best]
        kept.append(element == top or beside or (element > 0 and kept[parent]))
    return [text for holder, text, _ in blocks if kept[holder]]


def main_text(html: str | None) -> str:
    return "\n\n".join(article_blocks(html or ""))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article of the whole ``html``, and its length ``n_chars``.

    Blocks are joined by an empty line.  A null or empty page, and one without an
    article, gives an empty text.  Columns of the same names are replaced; all
    others, and repeated rows, stay.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text)

    return pages.withColumn("text", extract(F.col("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )
