"""The one Python stage: parse captured HTML into cell and link arrays.

Spark has no HTML parser (`xpath` needs well-formed XML, and captured pages
are loose, truncated or upper-cased), so each page is parsed once with the
a compiled regular-expression tokenizer inside `mapInArrow`, in Arrow batches.  The
stage stands in for the browser the pages were captured with: it closes
implied end tags, decodes entities and keeps raw `href` attributes.  It
emits per page kind only the elements the catalogue reads (cells, labels,
links, info items); every rule on them (label matching, dates, URL keys,
priorities) is a Spark column expression in `lexcat.operators.extract`.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from html import escape, unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose start closes an open <p>.
BLOCK_TAGS = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)
# For a start tag: open elements it closes implicitly, and the elements that
# bound the search (an <li> never closes an <li> of an outer list).
IMPLIED_CLOSE = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    # -- attributes
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    # -- navigation
    def iter(self, tag: str | None = None) -> Iterator[Element]:
        """Descendants in document order (not the element itself)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            if tag is None or el.tag == tag:
                yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def first(self, tag: str) -> Element | None:
        return next(self.iter(tag), None)

    def element_siblings(self) -> list[Element]:
        if self.parent is None:
            return [self]
        return [c for c in self.parent.children if isinstance(c, Element)]

    # -- content
    def text(self) -> str:
        """Text content: every descendant text node, markup dropped."""
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def own_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))

    def inner_html(self) -> str:
        """Serialised content, as a browser's innerHTML gives it."""
        out: list[str] = []
        stack: list[tuple[Element | str, bool]] = [(c, False) for c in reversed(self.children)]
        while stack:
            node, ended = stack.pop()
            if isinstance(node, str):
                out.append(escape(node, quote=False))
            elif ended:
                out.append(f"</{node.tag}>")
            else:
                attrs = "".join(f' {k}="{escape(v, quote=True)}"' for k, v in node.attrs.items())
                out.append(f"<{node.tag}{attrs}>")
                if node.tag not in VOID_TAGS:
                    stack.append((node, True))
                    stack.extend((c, False) for c in reversed(node.children))
        return "".join(out)


class _TreeBuilder:
    """Builds the element tree from tokens, closing implied end tags."""

    def __init__(self) -> None:
        self.root = Element("#document", {}, None)
        self.stack: list[Element] = [self.root]
        # Elements of each tag in document order, for selector lookups.
        self.by_tag: dict[str, list[Element]] = {}

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def start(self, tag: str, attrs: dict[str, str], self_closing: bool = False) -> None:
        rule = IMPLIED_CLOSE.get(tag)
        if rule is not None:
            closes, bounds = rule
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in closes:
                    self._close_to(i)
                    break
                if t in bounds:
                    break
        if tag in BLOCK_TAGS:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    self._close_to(i)
                    break
                if t in ("div", "td", "th", "li", "table", "body"):
                    break
        parent = self.stack[-1]
        el = Element(tag, attrs, parent)
        parent.children.append(el)
        self.by_tag.setdefault(tag, []).append(el)
        if tag not in VOID_TAGS and not self_closing:
            self.stack.append(el)

    def end(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def text(self, data: str) -> None:
        if data:
            self.stack[-1].children.append(unescape(data) if "&" in data else data)


# Markup tokens: a start or end tag (group 1 '/', group 2 name, group 3
# attributes), a comment, a declaration or a processing instruction.  Each
# ends at the end of the page at the latest, so the page is read once.
_TOKEN = re.compile(
    r"<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<![^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z)",
    re.S,
)
_ATTR = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
# Elements whose content is raw text up to their end tag.
RAW_TEXT_TAGS = frozenset({"script", "style", "textarea", "title"})
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in RAW_TEXT_TAGS}


def _attrs(raw: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for name, value in _ATTR.findall(raw):
        key = name.lower()
        if key in out:
            continue  # the first of repeated attributes wins
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        out[key] = unescape(value) if "&" in value else value
    return out


def parse_html(html: str) -> Element:
    """Build an element tree from loose HTML; never raises on bad markup.

    One compiled regular expression finds the tags; text between them is
    entity-decoded; script, style, title and textarea content is raw text.
    """
    builder = _TreeBuilder()
    pos, n = 0, len(html)
    search = _TOKEN.search
    while pos < n:
        m = search(html, pos)
        if m is None:
            builder.text(html[pos:])
            break
        if m.start() > pos:
            builder.text(html[pos : m.start()])
        pos = m.end()
        name = m.group(2)
        if name is None or html[pos - 1] != ">":
            continue  # no element, or a tag that the page's end cut off
        tag = name.lower()
        if m.group(1):
            builder.end(tag)
            continue
        raw = m.group(3)
        builder.start(tag, _attrs(raw) if raw.strip() else {}, raw.rstrip().endswith("/"))
        if tag in RAW_TEXT_TAGS:
            close = _RAW_END[tag].search(html, pos)
            stop = close.start() if close else n
            content = html[pos:stop]
            if content:
                builder.stack[-1].children.append(
                    unescape(content) if tag in ("title", "textarea") and "&" in content else content
                )
            builder.end(tag)
            pos = close.end() if close else n
    builder.root.attrs = {"#index": builder.by_tag}
    return builder.root


# ------------------------------------------------------------------ matching

Pred = Callable[[Element], bool]


def tag_is(name: str, cls: str | None = None, id_: str | None = None) -> Pred:
    def pred(el: Element) -> bool:
        return (
            (name == "*" or el.tag == name)
            and (cls is None or el.has_class(cls))
            and (id_ is None or el.attrs.get("id") == id_)
        )

    setattr(pred, "tag", None if name == "*" else name)
    return pred


def nth_child(pred: Pred, n: int) -> Pred:
    def check(el: Element) -> bool:
        sibs = el.element_siblings()
        return pred(el) and len(sibs) >= n and sibs[n - 1] is el

    return check


def nth_of_type(pred: Pred, n: int) -> Pred:
    def check(el: Element) -> bool:
        same = [s for s in el.element_siblings() if s.tag == el.tag]
        return pred(el) and len(same) >= n and same[n - 1] is el

    return check


def matches(el: Element, chain: list[tuple[str, Pred]]) -> bool:
    """Right-to-left match of a selector chain of (combinator, predicate);
    the combinator joins a step to the step before it: ' ' or '>'."""
    comb, pred = chain[-1]
    if not pred(el):
        return False
    if len(chain) == 1:
        return True
    rest = chain[:-1]
    anc = el.parent
    if comb == ">":
        return anc is not None and anc.tag != "#document" and matches(anc, rest)
    while anc is not None and anc.tag != "#document":
        if matches(anc, rest):
            return True
        anc = anc.parent
    return False


def select(scope: Element, chain: list[tuple[str, Pred]]) -> list[Element]:
    """Descendants of `scope` matching the chain, in document order.

    From the document root, candidates come from the per-tag index built
    while parsing, so only elements of the last step's tag are tested.
    """
    tag = getattr(chain[-1][1], "tag", None)
    index = scope.attrs.get("#index") if scope.tag == "#document" else None
    if tag is not None and index is not None:
        return [el for el in index.get(tag, ()) if matches(el, chain)]
    return [el for el in scope.iter() if matches(el, chain)]


def d(pred: Pred) -> tuple[str, Pred]:
    """Descendant step."""
    return (" ", pred)


def c(pred: Pred) -> tuple[str, Pred]:
    """Child step."""
    return (">", pred)


def nfc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s)


def _href(a: Element | None) -> str | None:
    return None if a is None else a.attrs.get("href")


# ------------------------------------------------------------ page extractors

def extract_home(root: Element) -> dict:
    items = select(
        root,
        [
            d(tag_is("div", "list-diaphuong")),
            d(tag_is("div", "container")),
            d(nth_child(tag_is("tr"), 2)),
            d(tag_is("li")),
        ],
    )
    return {"region_links": [_href(li.first("a")) for li in items]}


def extract_law_list(root: Element) -> dict:
    totals = select(
        root,
        [
            d(tag_is("div", id_="grid_vanban")),
            d(tag_is("div", "box-container")),
            d(tag_is("div", id_="tabVB_lv1")),
            d(tag_is("div", "header")),
            d(tag_is("ul")),
            d(tag_is("li")),
            d(tag_is("a", "selected")),
            d(tag_is("b")),
        ],
    )
    items = select(root, [d(tag_is("ul", "listLaw")), c(tag_is("li"))])
    return {
        "total_text": totals[0].text() if totals else None,
        "item_links": [_href(li.first("a")) for li in items],
    }


def _info_items(root: Element) -> list[str]:
    return [li.text() for li in select(root, [d(tag_is("div", "vbInfo")), d(tag_is("ul")), d(tag_is("li"))])]


def extract_law_text(root: Element) -> dict:
    tabs = select(root, [d(tag_is("div", "header")), d(tag_is("ul")), d(tag_is("li")), d(tag_is("a"))])
    divs = root.attrs.get("#index", {}).get("div", [])
    so_div = next((el for el in divs if "Số:" in el.own_text()), None)
    return {
        "tabs": [{"text": a.text(), "inner": a.inner_html()} for a in tabs],
        "so_text": so_div.text() if so_div is not None else None,
        "info_items": _info_items(root),
    }


def extract_paragraphs(root: Element) -> dict:
    return {"paragraphs": [nfc(p.text()) for p in select(root, [d(tag_is("p"))])]}


def extract_law_props(root: Element) -> dict:
    tables = select(root, [d(tag_is("div", "vbProperties")), d(tag_is("table"))])
    cells: list[dict] = []
    title = None
    if tables:
        table = tables[0]
        title_el = next((el for el in table.iter() if el.has_class("title")), None)
        title = title_el.text() if title_el is not None else None
        for r, tr in enumerate(table.iter("tr")):
            for k, td in enumerate(tr.iter("td")):
                text = td.text()
                li = td.first("li")
                cells.append(
                    {
                        "row": r,
                        "col": k,
                        "is_label": "label" in td.attrs.get("class", ""),
                        "text": text,
                        "label": nfc(text),
                        "first_li": li.text() if li is not None else None,
                    }
                )
    links = select(
        root,
        [d(tag_is("*", id_="divShowDialogDownload")), d(tag_is("ul", "fileAttack")), d(tag_is("a", "show_hide"))],
    )
    return {
        "has_props": bool(tables),
        "title": title,
        "cells": cells,
        "info_items": _info_items(root),
        "attachments": [_href(a) for a in links],
    }


def _first_p_link(li: Element) -> str | None:
    for p in li.iter("p"):
        if p.parent is not None and p.parent.tag == "div":
            same = [s for s in p.element_siblings() if s.tag == "p"]
            if same and same[0] is p:
                return _href(p.first("a"))
    return None


def extract_law_relations(root: Element) -> dict:
    tables = select(root, [d(tag_is("div", "vbLienQuan")), d(tag_is("div", "content")), d(tag_is("table"))])
    rows: list[dict] = []
    if tables:
        for tr in tables[0].iter("tr"):
            tds = list(tr.iter("td"))
            links: list[str | None] = []
            has_link: list[bool] = []
            if len(tds) >= 2:
                for li in select(tds[1], [d(tag_is("ul", "listVB")), c(tag_is("li"))]):
                    href = _first_p_link(li)
                    links.append(href)
                    has_link.append(href is not None)
            rows.append({"n_td": len(tds), "type_text": tds[0].text() if tds else None, "links": links})
    return {"relation_rows": rows}


def extract_directive_list(root: Element) -> dict:
    tables = select(root, [d(tag_is("div", "document-content")), d(lambda el: el.tag == "table" and el.has_class("table") and el.has_class("search-result"))])
    result_rows: list[str | None] = []
    if tables:
        for tr in tables[0].iter("tr"):
            td = tr.first("td")
            result_rows.append(_href(td.first("a")) if td is not None else None)
    spans = select(root, [d(tag_is("tr", "grid-pager")), d(tag_is("th", "th-detail")), d(tag_is("span"))])
    pager_links = select(root, [d(tag_is("tr", "grid-pager")), d(tag_is("a"))])
    return {
        "has_results": bool(tables),
        "result_rows": result_rows,
        "pager_text": spans[0].text() if spans else None,
        "pager_links": [{"href": _href(a), "text": a.text()} for a in pager_links],
    }


def extract_directive_detail(root: Element) -> dict:
    tables = select(root, [d(tag_is("div", id_="ctrl_190596_91_Content")), d(tag_is("table"))])
    if not tables:
        tables = select(root, [d(tag_is("div", id_="block_detail")), d(nth_of_type(tag_is("table"), 2))])
    rows: list[dict] = []
    if tables:
        for tr in tables[0].iter("tr"):
            tds = list(tr.iter("td"))
            if len(tds) < 2:
                continue
            rows.append(
                {
                    "label": nfc(tds[0].text()),
                    "value": tds[1].text(),
                    "href": _href(tr.first("a")),
                }
            )
    return {"has_detail": bool(tables), "detail_rows": rows}


EXTRACTORS: dict[str, Callable[[Element], dict]] = {
    "home": extract_home,
    "law_list": extract_law_list,
    "law_text": extract_law_text,
    "law_props": extract_law_props,
    "law_relations": extract_law_relations,
    "directive_list": extract_directive_list,
    "directive_detail": extract_directive_detail,
    # The whole text of a page, for jobs that read more than its fields.
    "paragraphs": extract_paragraphs,
}

_S = T.StringType()
_STRS = T.ArrayType(_S)

PAGE_STRUCT = T.StructType(
    [
        T.StructField("region_links", _STRS),
        T.StructField("total_text", _S),
        T.StructField("item_links", _STRS),
        T.StructField(
            "tabs", T.ArrayType(T.StructType([T.StructField("text", _S), T.StructField("inner", _S)]))
        ),
        T.StructField("so_text", _S),
        T.StructField("paragraphs", _STRS),
        T.StructField("info_items", _STRS),
        T.StructField("has_props", T.BooleanType()),
        T.StructField("title", _S),
        T.StructField(
            "cells",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("row", T.IntegerType()),
                        T.StructField("col", T.IntegerType()),
                        T.StructField("is_label", T.BooleanType()),
                        T.StructField("text", _S),
                        T.StructField("label", _S),
                        T.StructField("first_li", _S),
                    ]
                )
            ),
        ),
        T.StructField("attachments", _STRS),
        T.StructField(
            "relation_rows",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("n_td", T.IntegerType()),
                        T.StructField("type_text", _S),
                        T.StructField("links", _STRS),
                    ]
                )
            ),
        ),
        T.StructField("has_results", T.BooleanType()),
        T.StructField("result_rows", _STRS),
        T.StructField("pager_text", _S),
        T.StructField(
            "pager_links", T.ArrayType(T.StructType([T.StructField("href", _S), T.StructField("text", _S)]))
        ),
        T.StructField("has_detail", T.BooleanType()),
        T.StructField(
            "detail_rows",
            T.ArrayType(
                T.StructType(
                    [T.StructField("label", _S), T.StructField("value", _S), T.StructField("href", _S)]
                )
            ),
        ),
    ]
)


def extract_page(kind: str | None, html: str | None) -> dict | None:
    """Parsed fields of one page; NULL for unusable pages or unknown kinds."""
    fn = EXTRACTORS.get(kind or "")
    if fn is None or html is None or not html.strip():
        return None
    return fn(parse_html(html))


# Pages held as Python objects at a time, so that memory does not follow the size of an Arrow batch.
PAGES_AT_ONCE = 64


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most PAGES_AT_ONCE."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_pages(pages: DataFrame, html_col: str = "html", kind_col: str = "kind") -> DataFrame:
    """Replace the html column by a `page` struct of parsed fields.

    Runs as one `mapInArrow` stage: rows stay in their partitions, Arrow
    batches cross into Python once, and the html never leaves the task.
    Pages that have a `page` already keep it.
    """
    if "page" in pages.columns:
        return pages.drop(html_col)
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + [T.StructField("page", PAGE_STRUCT)])
    arrow_type = _to_arrow(PAGE_STRUCT)
    keep_names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches):
            kinds = batch.column(kind_col).to_pylist()
            htmls = batch.column(html_col).to_pylist()
            parsed = [extract_page(k, h) for k, h in zip(kinds, htmls)]
            cols = [batch.column(n) for n in keep_names]
            cols.append(pa.array(parsed, type=arrow_type))
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + ["page"])

    return pages.mapInArrow(run, out_schema)


def _to_arrow(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _to_arrow(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_to_arrow(dt.elementType))
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    raise TypeError(dt)
