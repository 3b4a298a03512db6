"""The main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive, tags negative, with
weights learned from pages whose article is marked as such. One linear scan finds
the contiguous run with the highest total. The element that holds this run is the
article; its text is returned without menus, adverts, forms and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import map_texts

MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)>|<[!?/][^>]*>""", re.S
)
NAMES = re.compile(r"""(?:\s|^)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that are never part of an article's text.
LEFT_OUT = frozenset("head nav header footer aside form button select dialog menu svg object canvas audio video".split())
#: Words of class names, ids and roles that mark the same.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer header masthead comment comments respond disqus notice notices cookie cookies "
    "consent gdpr newsletter subscribe subscription signup share sharing social related popup modal overlay widget "
    "complementary contentinfo search alert".split()
)
#: Words that may stand beside them in a name, as in "site-header" or "share-buttons". Any other
#: word makes the name one of content or layout: "section-header", "search-results", "has-banner".
BOX_NAMES = frozenset(
    "site page global top bottom left right box block wrapper wrap container inner outer area bar slot unit panel group row "
    "main primary secondary list item items link links button buttons icon icons form field input count widget module inline "
    "post posts article articles story stories media network networks info text message sticky fixed".split()
)
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
) | LEFT_OUT
#: An end tag of an inline element or paragraph closes nothing beyond these.
CONTAINERS = BLOCKS - frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
#: Start tags that end an open element of the same group.
ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
ARTICLES = frozenset(("article", "main"))
KNOWN = BLOCKS | VOID | frozenset("a abbr b cite code em font i label q s small span strong sub sup time u".split())

SAMPLE_PAGES = 5_000


@dataclass
class Element:
    name: str
    parent: int
    left_out: bool
    #: Left out together with any article inside.
    for_good: bool = False
    #: The closest element around the content that is left out by its names; 0 if there is none.
    section: int = 0


@dataclass
class Page:
    """A page as a sequence: kinds ('word' or a tag), amounts, and texts by block and element."""

    elements: list[Element]
    kinds: list[str]
    amounts: list[int]
    owners: list[int]
    texts: list[tuple[int, int, str]]


def marked_as_left_out(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is left out for what it is, and whether for its class names, id or role."""
    if name in LEFT_OUT:
        return True, False
    if not attributes or name in ("html", "body", *ARTICLES):
        return False, False
    names = (name for value in NAMES.findall(attributes) for name in value.split())
    return HIDDEN.search(attributes) is not None, any(map(is_boilerplate_name, names))


def is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in NAME_PART.findall(name)}
    return not words.isdisjoint(LEFT_OUT_NAMES) and words <= LEFT_OUT_NAMES | BOX_NAMES


def parse(page: str) -> Page:
    """Read a page in one pass; unclosed and misplaced tags are taken as browsers take them.

    Names also describe layout ("content-with-sidebar"), so an article or main
    element counts although an element around it is left out by its names. Not
    so if that element follows an article or is inside one: it holds comments or
    teasers, which are often articles too.
    """
    result = Page([Element("", -1, False)], [], [], [], [])
    open_ = [0]
    with_article: set[int] = set()
    block, at = 0, 0

    def text(end: int) -> None:
        if end > at:
            own = result.elements[open_[-1]]
            content = html.unescape(page[at:end])
            if not own.left_out:
                result.texts.append((block, open_[-1], content))
            if words := len(content.split()):
                result.kinds.append("left out" if own.left_out else "word")
                result.amounts.append(words)
                result.owners.append(open_[-1])

    def close(names: tuple[str, ...], past: frozenset[str]) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            name = result.elements[open_[depth]].name
            if name in names:
                del open_[depth:]
                return
            if name in past:
                return

    while match := MARKUP.search(page, at):
        text(match.start())
        at = match.end()
        if not match[2]:
            continue
        name, ending = match[2].lower(), bool(match[1])
        block += name in BLOCKS
        if name == "br" and not result.elements[open_[-1]].left_out:
            result.texts.append((block, open_[-1], " "))
        result.kinds.append(f"{'/' * ending}{name if name in KNOWN else 'other'}")
        result.amounts.append(1)
        result.owners.append(open_[-1])
        if ending:
            close((name,), frozenset() if name in CONTAINERS else CONTAINERS)
            continue
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in BLOCKS:
            close(("p",), CONTAINERS)
        if name in ENDS_OPEN:
            close(ENDS_OPEN[name], frozenset(("ul", "ol", "dl", "table")))
        if name not in VOID:
            around, new = result.elements[open_[-1]], len(result.elements)
            for_good, by_names = marked_as_left_out(name, match[3])
            for_good = for_good or around.for_good or (by_names and not with_article.isdisjoint(open_))
            left_out = for_good or by_names or (around.left_out and name not in ARTICLES)
            own = Element(name, open_[-1], left_out, for_good, new if by_names else around.section)
            if name == "article" and not left_out:
                with_article.add(own.section)
            result.elements.append(own)
            open_.append(new)
    text(len(page))
    return result


def ancestors(page: Page, element: int) -> list[int]:
    """An element and those around it, from the outermost."""
    path = []
    while element >= 0:
        path.append(element)
        element = page.elements[element].parent
    return path[::-1]


def count_kinds(pages: DataFrame, html_column: str) -> DataFrame:
    """(kind, inside, outside): words and tags within and outside of marked articles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for source in batch.column(0).to_pylist():
                page = parse(source)
                marked = [False] * len(page.elements)
                for i, element in enumerate(page.elements):
                    marked[i] = element.name in ARTICLES or (element.parent >= 0 and marked[element.parent])
                for kind, amount, owner in zip(page.kinds, page.amounts, page.owners, strict=True):
                    (inside if marked[owner] else outside)[kind] += amount
        kinds = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))],
            names=["kind", "inside", "outside"],
        )

    return pages.select(html_column).mapInArrow(run, "kind string, inside long, outside long")


def fit_weights(pages: DataFrame, html_column: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Weights of words and tags from about ``sample_pages`` pages with a marked article.

    A weight is the log ratio of a kind's frequency inside and outside of
    articles, kept positive for words and negative for tags.
    """
    labelled = pages.where(F.col(html_column).rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, sample_pages / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64(html_column), F.lit(1_000_003)) < share * 1_000_003)
    rows = count_kinds(sample, html_column).groupBy("kind").agg(F.sum("inside"), F.sum("outside")).collect()
    total_in, total_out = (sum(row[i] for row in rows) + 1 for i in (1, 2))
    ratio = {kind: float(np.log((a + 1) / total_in) - np.log((b + 1) / total_out)) for kind, a, b in rows}
    weights = {kind: min(value, -0.2) for kind, value in ratio.items()}
    return weights | {"word": max(ratio.get("word", 1.0), 0.5), "left out": -1.0}


def best_run(scores: list[float]) -> tuple[int, int] | None:
    """First and last place of the contiguous run with the highest positive sum."""
    best, found, total, start = 0.0, None, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i)
    return found


def main_text(source: str | None, weights: dict[str, float]) -> str:
    """The article's text: white space within a block is one space, blocks are two line breaks apart."""
    page = parse(source or "")
    run = best_run([weights.get(k, -1.0) * n for k, n in zip(page.kinds, page.amounts, strict=True)])
    if run is None:
        return ""
    inside = [ancestors(page, page.owners[i]) for i in range(run[0], run[1] + 1) if page.kinds[i] == "word"]
    shared = 0
    while all(len(path) > shared and path[shared] == inside[0][shared] for path in inside):
        shared += 1
    path = inside[0][:shared]
    holder = next((e for e in path if page.elements[e].name == "article"), None)
    holder = holder if holder is not None else next((e for e in path if page.elements[e].name == "main"), None)
    if holder is None:  # a paragraph or inline element is a part of the article, not its holder
        holder = next(e for e in reversed(path) if page.elements[e].name in CONTAINERS or e == 0)
    within = [False] * len(page.elements)
    for i, element in enumerate(page.elements):
        within[i] = i == holder or (element.parent >= 0 and within[element.parent])
    blocks: dict[int, list[str]] = {}
    for block, owner, content in page.texts:
        if within[owner]:
            blocks.setdefault(block, []).append(content)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(block for block in joined if block)


def extract_main_text(
    pages: DataFrame, weights: dict[str, float], html_column: str = "html", key_column: str = "page_id"
) -> DataFrame:
    """(key, text, n_chars) of every page; null pages and pages without an article have an empty text."""

    def run(chunks: Iterator[list[str | None]]) -> Iterable[dict[str, object]]:
        for sources in chunks:
            texts = [main_text(source, weights) for source in sources]
            yield {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    return map_texts(pages, html_column, "text string, n_chars long", run, key_column)
