"""Extract the main text of web pages by the distribution of text over lines.

Markup is stripped to one line of text per block.  The lengths of the lines are
summed over a sliding window: where the sums surge the main text begins, where
they dive it ends, and all text between is kept.  Lines count only if they can
be content; navigation, adverts, comments and the like never do.  If the text
surges within a marked article, the main text reaches to the ends of what is
marked, and text outside belongs to it only where that surges by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines that a window covers.
WINDOW = 3
# The share of the largest window sum at which text surges or dives.
SURGE = 0.2
# Text in a line with at least this share of link text is taken for a menu.
LINKED = 0.5

# Elements whose content is not markup: it ends at their own end tag only.
RAW = "script|style|textarea|title|noscript|template|iframe"
# A quotation begins after an equals sign only.
ATTRIBUTES = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+"""
# Every token ends at the end of the page at the latest, so a page is read once whatever it leaves open.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b{ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)|<(/?)([a-z][a-z0-9]*)({ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
# Elements that are part of a line; all others begin a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ASIDE = frozenset("nav header footer aside form menu dialog button select".split())
MAIN = frozenset(("article", "main"))
# Elements that hold the page's text whatever they are called.
FRAMES = MAIN | {"html", "body"}
# Elements that end a paragraph left open before them.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements whose end tag may be missing: each ends those listed that are open right before it.
CELLS = frozenset(("td", "th"))
ROWS = CELLS | {"tr"}
GROUPS = ROWS | {"thead", "tbody", "tfoot"}
ENDS_SIBLING = {
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
    "td": CELLS, "th": CELLS, "tr": ROWS, "thead": GROUPS, "tbody": GROUPS, "tfoot": GROUPS,
}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Words that name what is not content, and words that may stand beside them.  One other word, as in
# share-enabled or has-sidebar, makes the name tell something else.
NOT_CONTENT = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|widget|header|footer|comments?|cookies?|consent|notice|"
    r"popup|modal|newsletter|subscribe|share|sharing|social|related|search|login)"
)
BESIDE = (
    r"(?:site|page|main|global|top|bottom|left|right|inner|outer|box|bar|block|area|section|wrap|wrapper|container|content|list|items?|slot|unit|"
    r"links?|buttons?|form|panel|text|title|icons?|signup|articles?|stories|posts?|news|more|user|reader|\d+)"
)
ASIDE_NAME = re.compile(rf"(?:^|\s)(?:{BESIDE}[_-]+)*{NOT_CONTENT}(?:[_-]+(?:{BESIDE}|{NOT_CONTENT}))*(?=\s|$)", re.IGNORECASE)
COMMENTS = re.compile("comment", re.IGNORECASE)


def _aside_name(tag: str, attributes: str) -> str:
    """The name that says an element is not content; empty if none does."""
    found = [m[0] for names in NAMES.findall(attributes) if (m := ASIDE_NAME.search("".join(names)))] if tag not in FRAMES else []
    return " ".join(found)


def text_lines(html: str) -> list[tuple[str, bool, bool]]:
    """(text, can be content, is in a marked article) for every block of text, in page order.

    Elements are excluded by their tag or by their name.  A name does not count
    if the element holds the page's article, the marked one with the most text.
    Without an article, it does not count for the element with the most text if
    that is more than all text outside such elements; comments are left out of
    this unless there is nothing else.
    """
    blocks: list[tuple[str, bool, int, int]] = []  # text, is a menu, innermost exclusion, article
    parts: list[str] = []
    linked = 0
    opened: list[str] = []  # open blocks, and excluded elements within lines
    number: Counter[str] = Counter()  # of each tag in `opened`
    # Excluded elements by number, 0 for none: the one around each, whether its tag excludes it, and if it holds comments.
    outer, by_tag, comments = [0], [False], [False]
    hidden = articles = inside = 0
    begins: list[tuple[int, int]] = []  # where the exclusions in force begin in `opened`, and the articles open there
    around = [0]  # innermost exclusion around each outermost article
    in_link, at = False, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, linked >= LINKED * len(text), hidden, articles if inside else 0))
        parts.clear()
        linked = 0

    def end_last() -> str:
        nonlocal hidden, inside
        tag = opened.pop()
        number[tag] -= 1
        if begins and begins[-1][0] == len(opened):
            end_line()
            inside = begins.pop()[1]
            hidden = outer[hidden]
        return tag

    for token in TOKEN.finditer(html):
        text = html[at : token.start()]
        parts.append(text)
        linked += len(text) * in_link
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
        inline = tag in INLINE
        if not inline:
            end_line()
        if closing:
            if tag in MAIN and not by_tag[hidden]:
                inside = max(0, inside - 1)
            if inline:
                if opened and opened[-1] == tag:
                    end_last()
            elif number[tag]:
                while end_last() != tag:
                    pass
            continue
        if number["p"] and tag in ENDS_PARAGRAPH:
            while end_last() != "p":
                pass
        if tag in ENDS_SIBLING:
            while opened and (opened[-1] in ENDS_SIBLING[tag] or opened[-1] in INLINE):
                end_last()
        if tag in VOID:
            continue
        # Within an element excluded by its tag nothing can be content, so only its end is looked for.
        aside = tag in ASIDE
        name = "" if aside or by_tag[hidden] else _aside_name(tag, token[4])
        excluded = not by_tag[hidden] and (aside or name != "")
        if excluded:
            end_line()
            outer.append(hidden)
            by_tag.append(aside)
            comments.append(COMMENTS.search(name) is not None)
            hidden = len(outer) - 1
            begins.append((len(opened), inside))
        elif tag in MAIN and not by_tag[hidden]:
            if not inside:
                articles += 1
                around.append(hidden)
            inside += 1
        if excluded or not inline or (hidden and opened[-1] == tag):
            opened.append(tag)
            number[tag] += 1
    parts.append(html[at:])
    end_line()

    sizes: Counter[int] = Counter()
    for text, _, exclusion, article in blocks:
        if article and exclusion == around[article]:
            sizes[article] += len(text)
    void = {0}
    if sizes:
        exclusion = around[max(sizes, key=sizes.__getitem__)]
        while exclusion:
            void.add(exclusion)
            exclusion = outer[exclusion]
    else:
        outermost = list(range(len(outer)))
        for i in outermost:
            outermost[i] = outermost[outer[i]] or i
        for text, menu, exclusion, _ in blocks:
            if not by_tag[exclusion] and not by_tag[outermost[exclusion]] and not (menu and not exclusion):
                sizes[outermost[exclusion]] += len(text)
        plain = sizes.pop(0, 0)
        named = [i for i in sizes if not comments[i]] or list(sizes)
        largest = max(named, key=lambda i: (sizes[i], i), default=0)
        if largest and (sizes[largest] > plain if not comments[largest] else not plain):
            void.add(largest)
    shown = [True]
    for i in range(1, len(outer)):
        shown.append(i in void and shown[outer[i]])
    return [(text, shown[exclusion] and (article > 0 or not menu), article > 0) for text, menu, exclusion, article in blocks]


def _window_sums(lengths: list[int]) -> list[int]:
    return [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]


def main_text(html: str | None) -> str:
    """The main text of a page, one block per line; empty if there is none."""
    lines = text_lines(html or "")
    lengths = [len(text) if content else 0 for text, content, _ in lines]
    least = max(1, SURGE * max(_window_sums(lengths), default=0))
    marked = [n if article else 0 for n, (_, _, article) in zip(lengths, lines)]
    inside: list[int] = []
    if max(_window_sums(marked), default=0) >= least:
        inside = [i for i, n in enumerate(marked) if n]
        lengths_outside = [n - m for n, m in zip(lengths, marked)]
    else:
        lengths_outside = lengths
    dense = [i for i, total in enumerate(_window_sums(lengths_outside)) if total >= least]
    if not dense and not inside:
        return ""
    first = min(dense[:1] + inside[:1])
    end = max([i + WINDOW for i in dense[-1:]] + [i + 1 for i in inside[-1:]])
    return "\n".join(text for (text, _, _), n in zip(lines[first:end], lengths[first:end]) if n)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of `pages(page_id, url, html, ...)`.

    Character references are decoded and white space in a block becomes one
    space.  A null page counts as empty and gives an empty text.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(each, "page_id long, url string, text string")
