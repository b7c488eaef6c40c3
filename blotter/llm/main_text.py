"""Main text of web pages, by the best-scoring stretch of words and tags.

Every word scores for the page's content and every tag against it; how much
is learned from pages that mark their article. One pass over a page finds
the contiguous stretch with the highest sum. The part of the page that holds
this stretch is the main text, without the menus, notices and forms inside.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL)
#: Elements whose content is not text.
_RAW = frozenset("script style noscript template textarea iframe svg select title annotation annotation-xml".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr object math semantics mrow mi mn mo mtext mspace mstyle mfenced mfrac "
    "msqrt mroot msub msup msubsup munder mover munderover mtable mtr mtd".split())
#: Elements that hold one block of text; opening a new block closes an open paragraph.
_LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr ul ol dl table tbody thead".split())
_ARTICLE = frozenset(("article", "main"))
_FORMS = frozenset(("form",))
#: Elements that are never part of the main text.
_SIDE = frozenset("head nav header footer aside form button dialog menu".split())
#: Whole names in an element's class, id or role that say the same.
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar side footer header masthead cookie cookies consent notice notices disclaimer copyright comment "
    "comments respond replies disqus form search login newsletter subscribe signup share sharing social related popup modal "
    "complementary contentinfo navigation-menu main-nav main-menu site-nav site-menu top-nav nav-menu nav-bar side-bar "
    "left-sidebar right-sidebar site-header site-footer page-footer cookie-banner cookie-notice cookie-consent ad-banner "
    "ad-container related-posts related-articles related-links share-buttons social-links comment-list comment-form "
    "comments-area comments-section search-form login-form newsletter-signup".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: How many times the score of all other text a wrapper's own text must have to be the content after all.
_WRAPPER_SHARE = 10
_NAMED = re.compile(r"(?:^|[\s\"'])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)


def _apart(name: str, attributes: str) -> str:
    """Why an element lies beside the content: "tag", "hidden" or "named", or "" if it does not.

    Forms count as named: like elements with such names, some wrap a whole page.
    """
    if attributes and name not in ("body", "html", "article", "main") and _HIDDEN.search(attributes):
        return "hidden"
    if name in _SIDE:
        return "named" if name == "form" else "tag"
    if not attributes or name in ("body", "html", "article", "main") or name in _HEADINGS:
        return ""
    names = (part.lower().replace("_", "-") for value in _NAMED.findall(attributes) for part in value.strip("\"'").split())
    return "named" if any(part in _SIDE_WORDS for part in names) else ""


@dataclass
class Element:
    """An open element: its parent's number, why it lies beside the content, and whether it or one around it does."""

    name: str
    parent: int
    apart: str = ""
    side: bool = False


@dataclass
class Page:
    """A page's blocks of text in order, and the words and tags between them."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    #: Names of the tags met before each block, the last list being those after all blocks.
    tags: list[list[str]] = field(default_factory=lambda: [[]])

    def keep_around(self, element: int, names: frozenset | None = None) -> None:
        """Let an element and those around it be content unless hidden or told apart by their tag; only `names`, if given."""
        while element > 0:
            around = self.elements[element]
            if around.apart == "named" and (names is None or around.name in names):
                around.apart = ""
            element = around.parent

    def mark_sides(self) -> None:
        """Pass on to all elements whether one around them lies beside the content."""
        for element in self.elements[1:]:
            element.side = bool(element.apart) or self.elements[element.parent].side


def read_page(source: str) -> Page:
    """Split a page into blocks; unclosed and stray tags are tolerated."""
    page, open_, pieces, at = Page(), [0], [], 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append((open_[-1], text))
            page.tags.append([])

    while (tag := _TAG.search(source, at)) is not None:
        pieces.append(source[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _INLINE:
            if name == "br":
                pieces.append(" ")
            elif not tag[1]:
                page.tags[-1].append(name)
            continue
        if tag[1] and name in _RAW:
            continue
        if name in _RAW:
            closing = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(source, at)
            at = closing.start() if closing else len(source)
            page.tags[-1].append(name)
            continue
        end_block()
        page.tags[-1].append(name)
        names = [page.elements[k].name for k in open_]
        if tag[1]:
            if name in names:
                del open_[len(names) - 1 - names[::-1].index(name):]
            continue
        if names[-1] == "p" or names[-1] == name and name in ("li", "dt", "dd", "tr", "td", "th"):
            open_.pop()
        if name not in _VOID and not tag[3].endswith("/"):
            parent = open_[-1]
            # An article's own header holds its headline; only the page's lies beside the content.
            own = name == "header" and "article" in names
            page.elements.append(Element(name, parent, _apart("div" if own else name, tag[3])))
            open_.append(len(page.elements) - 1)
            if name in _ARTICLE:
                page.keep_around(parent, _FORMS)
    pieces.append(source[at:])
    end_block()
    page.mark_sides()
    return page


def _within(page: Page, element: int, names: frozenset) -> int:
    """The closest of the named elements around an element, itself included; 0 if there is none."""
    while element > 0 and page.elements[element].name not in names:
        element = page.elements[element].parent
    return max(element, 0)


def count_tags(source: str) -> list[tuple[str, int, int]]:
    """(tag or "", inside, outside) of a page that marks its article; "" stands for a word, none if it marks none."""
    page, counts = read_page(source), {}
    marked = [_within(page, element, _ARTICLE) > 0 and not page.elements[element].side for element, _ in page.blocks]
    if not any(marked):
        return []
    for (_, text), tags, inside in zip(page.blocks, page.tags, marked):
        for name, n in [("", text.count(" ") + 1), *((tag, 1) for tag in tags)]:
            counts.setdefault(name, [0, 0])[not inside] += n
    return [(name, *n) for name, n in counts.items()]


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Weight of a word (under "", positive) and of each tag (negative), from all pages that mark their article.

    A weight follows the share of words or tags found outside articles, so
    tags of menus cost more than those of paragraphs. At most one entry per
    tag name of the HTML standard is learned; any other tag costs as much
    as a tag never seen.
    """

    @F.arrow_udf("array<struct<tag:string,inside:long,outside:long>>")
    def counted(sources: pa.Array) -> pa.Array:
        return pa.array([[{"tag": t, "inside": i, "outside": o} for t, i, o in count_tags(s.as_py() or "")] for s in sources],
                        type=pa.list_(pa.struct([("tag", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())])))

    rows = pages.select(F.explode(counted(F.col(html_col))).alias("c")).where(F.col("c.tag").isin("", *KNOWN_TAGS)).groupBy(
        "c.tag").agg(F.sum("c.inside").alias("inside"), F.sum("c.outside").alias("outside")).collect()
    return {r.tag: _weight(r.tag, r.inside, r.outside) for r in rows}


#: Tag names whose weights are learned.
KNOWN_TAGS = tuple(sorted(_INLINE | _VOID | _LEAVES | _SIDE | _RAW | _ARTICLE | {
    "html", "body", "div", "section", "center", "address", "figure", "fieldset", "details", "summary", "tfoot"}))


def _weight(tag: str, inside: int, outside: int) -> float:
    away = (outside + 1) / (inside + outside + 2)
    return 1 - away if tag == "" else -4 * away


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum; the first and longest of equals."""
    best, best_sum, start, total = (0, 0), -np.inf, 0, 0.0
    for k, score in enumerate(scores):
        if total < 0:
            start, total = k, 0.0
        total += score
        if total > best_sum or total == best_sum and start == best[0]:
            best, best_sum = (start, k + 1), total
    return best


def main_text(source: str | None, weights: dict[str, float]) -> str:
    """The main text of one page, one line per block; empty if it has none."""
    page = read_page(source or "")
    word, unseen = weights.get("", 0.5), _weight("unseen", 0, 0)
    words = np.array([word * (text.count(" ") + 1) for _, text in page.blocks])
    costs = np.array([sum(weights.get(tag, unseen) for tag in tags) for tags in page.tags[:-1]])
    _keep_wrapper(page, words + costs)
    usable = [k for k, (element, _) in enumerate(page.blocks) if not page.elements[element].side]
    if not usable:
        return ""
    scores = np.where([page.elements[element].side for element, _ in page.blocks], -words, words) + costs
    start, end = best_stretch(scores)
    found = [k for k in usable if start <= k < end] or [max(usable, key=lambda k: scores[k])]
    return "\n".join(page.blocks[k][1] for k in _whole_text(page, found, usable))


def _keep_wrapper(page: Page, scores: np.ndarray) -> None:
    """Let an element named like surroundings be content if it holds nearly all text that scores as content."""
    totals: dict[int, float] = {}
    for (element, _), score in zip(page.blocks, scores):
        while element > 0 and not page.elements[element].apart:
            element = page.elements[element].parent
        totals[element] = totals.get(element, 0.0) + score
    outside = max(totals.pop(0, 0.0), 0.0)
    wrappers = {k: total for k, total in totals.items() if page.elements[k].apart == "named" and total > 0}
    if wrappers:
        best = max(wrappers, key=wrappers.get)
        if wrappers[best] > _WRAPPER_SHARE * outside:
            page.keep_around(best)
            page.mark_sides()


def _holds(page: Page, region: int, element: int) -> bool:
    while element > region:
        element = page.elements[element].parent
    return element == region


def _whole_text(page: Page, found: list[int], usable: list[int]) -> list[int]:
    """The blocks of the articles that hold the stretch, or else of the section around it.

    That section is the smallest around the whole stretch. Blocks before and
    after it, such as a headline or a last line in an element of its own,
    belong to it up to the first one with a link.
    """
    def inside(region: int) -> list[int]:
        return [k for k in usable if _holds(page, region, page.blocks[k][0])]

    elements = [page.blocks[k][0] for k in found]
    marked = {_within(page, element, frozenset(("article",))) or _within(page, element, _ARTICLE) for element in elements} - {0}
    if marked:
        return sorted({k for article in marked for k in inside(article)})
    region = elements[0]
    while not all(_holds(page, region, element) for element in elements):
        region = page.elements[region].parent
    while page.elements[region].name in _LEAVES:
        region = page.elements[region].parent
    chosen = inside(region)
    while region > 0:
        region = page.elements[region].parent
        around = inside(region)
        first, last = around.index(chosen[0]), around.index(chosen[-1])
        while first > 0 and "a" not in page.tags[around[first - 1]]:
            first -= 1
        while last + 1 < len(around) and "a" not in page.tags[around[last + 1]]:
            last += 1
        chosen = around[first:last + 1]
        if len(chosen) < len(around):
            break
    return chosen


def extracted_text(source: Column, weights: dict[str, float]) -> Column:
    """The main text of a column of pages; an empty text for null."""

    @F.arrow_udf("string")
    def of_pages(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py(), weights) for s in sources], type=pa.string())

    return of_pages(source)


def extract_page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every row of pages, with its number of characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return pages.select("page_id", "url", extracted_text(F.col("html"), learn_weights(pages)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
