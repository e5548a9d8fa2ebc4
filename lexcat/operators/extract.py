"""Extraction jobs: documents, links, totals and edges from captured pages.

Each job starts from the latest usable capture of every (url, kind), parses
only those pages (`lexcat.functions.html.parse_pages`) and applies the
catalogue's rules as column expressions over the parsed arrays.  Every job
is a narrow map over pages plus, where a law's tabs meet, a join on url.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexcat.functions.dates import directive_date, law_date, parse_dmy
from lexcat.functions.html import parse_pages
from lexcat.functions.text import squish
from lexcat.functions.urls import (
    DIRECTIVE_SITE,
    LAW_SITE,
    directive_key,
    law_item_key,
    region_of,
    relation_target_key,
    resolve,
    resolve_against,
    url_path,
)
from lexcat.operators.captures import CAPTURE_COLS, latest_pages, usable
from lexcat.schemas import LAW_FIELDS, LAW_KINDS, PAGE_KINDS

# Property-table labels of a law, matched as substrings of the NFC label
# text, in the order they are tried: the first that matches claims the cell.
LAW_LABELS = [
    ("doc_code", "Số ký hiệu"),
    ("doc_type", "Loại văn bản"),
    ("issuer", "Cơ quan ban hành/ Chức danh / Người ký"),
    ("issued_date", "Ngày ban hành"),
    ("effective_date", "Ngày có hiệu lực"),
    ("scope", "Phạm vi"),
]
# Directive detail labels, matched exactly against the NFC label text.
DIRECTIVE_LABELS = {
    "doc_code": "Số ký hiệu",
    "issued_date": "Ngày ban hành",
    "effective_date": "Ngày có hiệu lực",
    "doc_type": "Loại văn bản",
    "issuer": "Cơ quan ban hành",
    "signer": "Người ký",
    "title": "Trích yếu",
    "download_url": "Tài liệu đính kèm",
}
# Text of the tab that leads to a law's properties, and the marker its
# markup may carry instead.
PROPERTIES_TAB_TEXT = "Thuộc tính"
PROPERTIES_TAB_MARKUP = "properties"
# The label that precedes a law's code in its full-text tab.
CODE_PREFIX = "Số: "
# Attachment formats by preference: 1 is best.
ATTACHMENT_PRIORITY = {"doc": 1, "docx": 1, "pdf": 2, "zip": 3, "rar": 4}
# Listing page sizes used to plan the pages of a listing.
PAGE_SIZE = {"central": 30, "local": 30, "directive": 50}


def parsed(captures: DataFrame, kinds: list[str]) -> DataFrame:
    """Latest usable captures of the given kinds, parsed (html dropped)."""
    return latest_parsed(captures, kinds)


def parse_captures(captures: DataFrame) -> DataFrame:
    """All usable captures, parsed once and without their html.

    Every function here takes them in place of captures.  Jobs that read the
    same pages many times keep this table, which is far smaller.
    """
    pages = parse_pages(captures.filter(F.col("kind").isin(PAGE_KINDS) & usable(F.col("html"))))
    return pages.withColumn("html", F.lit("parsed"))


def after_first_colon(c: Column) -> Column:
    """Text after the first ': ' (trimmed), or the whole text without one."""
    pos = F.instr(c, ": ")
    return F.when(pos > 0, F.btrim(c.substr(pos + 2, F.lit(1 << 30)), F.lit(" "))).otherwise(c)


# ------------------------------------------------------------------ listings

def region_directory(captures: DataFrame) -> DataFrame:
    """Regions linked from the newest usable home page, in directory order."""
    homes = captures.filter((F.col("kind") == "home") & usable(F.col("html")))
    newest = homes.agg(F.max_by(F.struct(*homes.columns), F.struct("fetched_at", "capture_id")).alias("_c"))
    page = parse_pages(newest.select("_c.*"))
    links = page.select("url", F.posexplode("page.region_links").alias("pos", "href"))
    resolved = links.filter(F.col("href") != "").withColumn("region_url", resolve(F.col("url"), F.col("href")))
    code = F.regexp_replace(url_path(F.col("region_url")), r"^/+|/+$", "")
    out = resolved.withColumn("region_code", code)
    return out.filter((F.col("region_code") != "") & (F.lower("region_code") != "tw")).select(
        "region_code", "region_url", F.col("pos").cast("int").alias("pos")
    )


def listing_totals(captures: DataFrame) -> DataFrame:
    """Total documents each latest listing page reports.

    Laws without a readable total give no row; directives give 0.
    """
    pages = parsed(captures, ["law_list", "directive_list"])
    law_digits = F.btrim(F.regexp_replace(squish(F.col("page.total_text")), "[.,]", ""), F.lit(" "))
    law_num = law_digits.try_cast("bigint")
    after_bar = F.btrim(F.substring_index(squish(F.col("page.pager_text")), "|", -1), F.lit(" "))
    dir_num = F.coalesce(after_bar.try_cast("bigint"), F.lit(0).cast("bigint"))
    total = F.when(F.col("kind") == "law_list", law_num).otherwise(dir_num)
    out = pages.select("url", "source", "region_code", "page_no", total.alias("total_docs"), "capture_id", "kind")
    return out.filter(F.col("total_docs").isNotNull()).drop("kind")


def law_listing_links(captures: DataFrame) -> DataFrame:
    """Law urls each latest law listing page links to, in page order."""
    return law_links(parsed(captures, ["law_list"]))


def law_links(pages: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """The links of parsed law listing pages, with the pages' columns `kept`."""
    links = pages.select(
        F.col("url").alias("list_url"), "source", "region_code", "page_no", *kept,
        F.posexplode("page.item_links").alias("pos", "href"),
    )
    return links.filter(F.col("href").isNotNull()).select(
        "list_url", "source", "region_code", "page_no", F.col("pos").cast("int").alias("pos"),
        resolve(F.col("list_url"), F.col("href")).alias("url"), *kept,
    )


def directive_listing_links(captures: DataFrame) -> DataFrame:
    """Directive detail urls each latest directive listing page links to.

    The header row and the two pager rows are not results.
    """
    pages = parsed(captures, ["directive_list"])
    rows = F.col("page.result_rows")
    body = F.slice(rows, 2, F.greatest(F.size(rows) - 3, F.lit(0)))
    links = pages.select(F.col("url").alias("list_url"), "page_no", F.posexplode(body).alias("pos", "href"))
    return links.filter(F.col("href").isNotNull()).select(
        "list_url", "page_no", F.col("pos").cast("int").alias("pos"),
        resolve_against(DIRECTIVE_SITE, F.col("href")).alias("url"),
    )


def pager_targets(captures: DataFrame) -> DataFrame:
    """Page numbers reachable from each latest directive listing's pager."""
    pages = parsed(captures, ["directive_list"])
    links = pages.select(F.col("url").alias("list_url"), "page_no", F.explode("page.pager_links").alias("a"))
    digits = F.regexp_extract(F.col("a.href"), r"Page\$([0-9]+)", 1)
    return links.filter(digits != "").select(
        "list_url", "page_no", squish(F.col("a.text")).alias("label"),
        digits.try_cast("int").alias("target_page"),
    )


def url_keys(captures: DataFrame) -> DataFrame:
    """Region and document key of every captured law and directive url."""
    family = F.when(F.col("kind").isin(LAW_KINDS), "law").when(F.col("kind") == "directive_detail", "directive")
    urls = captures.select("url", family.alias("family")).filter(F.col("family").isNotNull()).distinct()
    key = F.when(F.col("family") == "law", law_item_key(F.col("url"))).otherwise(directive_key(F.col("url")))
    return urls.select("url", "family", region_of(F.col("url")).alias("region_id"), key.alias("item_key"))


# ---------------------------------------------------------------- law pages

def _claim(label: Column) -> Column:
    """The field a property label claims: the first of LAW_LABELS it contains."""
    expr = F.lit(None).cast("string")
    for field, text in reversed(LAW_LABELS):
        expr = F.when(F.instr(label, text) > 0, F.lit(field)).otherwise(expr)
    return expr


def with_cells(df: DataFrame, page: str) -> DataFrame:
    """Add `_labels` (label cells with the field each claims) and `_cellmap`
    ((row, col) -> cell) for the property table of the parsed page in column
    `page`.  Both are computed once per page and then only looked up."""
    cells = F.transform(
        F.col(f"{page}.cells"),
        lambda x: F.struct(
            x["row"].alias("row"), x["col"].alias("col"), x["text"].alias("text"),
            x["first_li"].alias("first_li"),
            F.when(x["is_label"], _claim(squish(x["label"]))).alias("field"),
        ),
    )
    df = df.withColumn("_cells", F.coalesce(cells, F.array()))
    cellmap = F.map_from_entries(
        F.transform(
            F.col("_cells"),
            lambda x: F.struct(F.struct(x["row"].alias("r"), x["col"].alias("c")).alias("k"), x.alias("v")),
        )
    )
    return (
        df.withColumn("_labels", F.filter(F.col("_cells"), lambda x: x["field"].isNotNull()))
        .withColumn("_cellmap", cellmap)
        .drop("_cells")
    )


def _cell_value(field: str, offset: int, scope: bool = False) -> Column:
    """Text of the cell `offset` places after the last label claimed by
    `field` that has such a cell in its row; NULL when there is none."""

    def key(x: Column) -> Column:
        return F.struct(x["row"].alias("r"), (x["col"] + offset).alias("c"))

    found = F.filter(
        F.col("_labels"), lambda x: (x["field"] == field) & F.map_contains_key(F.col("_cellmap"), key(x))
    )
    last = F.try_element_at(found, F.lit(-1))
    cell = F.when(last.isNotNull(), F.try_element_at(F.col("_cellmap"), key(last)))
    if scope:
        return F.coalesce(squish(cell["first_li"]), squish(cell["text"]))
    return squish(cell["text"])


def status_of(info_items: Column) -> Column:
    """Status from an info box: its first item after the first ': '."""
    return F.when(F.size(info_items) > 0, after_first_colon(squish(F.try_element_at(info_items, F.lit(1)))))


def property_fields(page: Column) -> dict[str, Column]:
    """Law fields from a parsed properties tab; needs `with_cells` columns."""
    return {
        "doc_code": _cell_value("doc_code", 1),
        "title": squish(page["title"]),
        "doc_type": _cell_value("doc_type", 1),
        "issuer": _cell_value("issuer", 1),
        "status": status_of(page["info_items"]),
        "issued_date": law_date(_cell_value("issued_date", 1)),
        "effective_date": law_date(_cell_value("effective_date", 1)),
        "signer_title": _cell_value("issuer", 2),
        "signer": _cell_value("issuer", 3),
        "scope": _cell_value("scope", 1, scope=True),
    }


def fallback_fields(page: Column) -> dict[str, Column]:
    """Law fields from a parsed full-text tab: code, status, effective date.

    Without the code div nothing but the url's keys is known.
    """
    so = squish(page["so_text"])
    has_so = page["so_text"].isNotNull()
    at = F.instr(so, CODE_PREFIX)
    code = F.when(
        at > 0, F.concat(so.substr(F.lit(1), at - 1), so.substr(at + len(CODE_PREFIX), F.lit(1 << 30)))
    ).otherwise(so)
    info = page["info_items"]
    second = squish(F.try_element_at(info, F.lit(2)))
    eff = F.coalesce(F.date_format(parse_dmy(after_first_colon(second), "/"), "yyyy-MM-dd"), second)
    null = F.lit(None).cast("string")
    return {
        "doc_code": F.when(has_so, code),
        "title": null, "doc_type": null, "issuer": null,
        "status": F.when(has_so, status_of(info)),
        "issued_date": null,
        "effective_date": F.when(has_so & (F.size(info) >= 2), eff),
        "signer_title": null, "signer": null, "scope": null,
    }


def _info_row(url: Column, fields: dict[str, Column]) -> list[Column]:
    keys = {"region_id": region_of(url), "item_id": law_item_key(url), "url": url}
    return [(keys[f] if f in keys else fields[f]).alias(f) for f in LAW_FIELDS]


# Page kinds captured again and again (a listing page is polled on every
# run); their latest capture is chosen before parsing.
REPEATED_KINDS = ["home", "law_list", "directive_list"]


def latest_parsed(captures: DataFrame, kinds: list[str]) -> DataFrame:
    """The latest usable capture of every (url, kind) of the given kinds, parsed.

    Repeatedly polled kinds (listings, home) pick the latest capture first,
    with a top-1 window that Spark cuts map-side before the shuffle, so a url
    polled thousands of times sends one page per task and only winners are
    parsed.  Document pages are rarely captured twice but are large: they
    are parsed where they are read and only the small parsed structs are
    shuffled to choose the latest.
    """
    usable_pages = captures.filter(F.col("kind").isin(kinds) & usable(F.col("html")))
    if set(kinds) <= set(REPEATED_KINDS):
        w = Window.partitionBy("url", "kind").orderBy(F.col("fetched_at").desc(), F.col("capture_id").desc())
        winners = usable_pages.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
        return parse_pages(winners)
    pages = parse_pages(usable_pages)
    cols = ["capture_id", "fetched_at", "source", "region_code", "page_no", "page"]
    best = pages.groupBy("url", "kind").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "capture_id")).alias("_c")
    )
    return best.select("url", "kind", *[F.col(f"_c.{c}").alias(c) for c in cols])


def latest_pages_parsed(captures: DataFrame, *kinds: list[str]) -> DataFrame:
    """`latest_parsed` of each list of kinds in one table, which every function here takes in place of captures."""
    parts = [latest_parsed(captures, k).select("url", "kind", *CAPTURE_COLS, "page") for k in kinds]
    return reduce(DataFrame.unionByName, parts).withColumn("html", F.lit("parsed"))


def assemble_laws(captures: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """One row per law url (or other `keys`) with its latest parsed tabs: `text`, `props`, `rel`.

    Each tab is the latest usable capture of that kind, or NULL.  The three
    tabs of a law meet in one aggregation by url, after parsing.
    """
    pages = parse_pages(captures.filter(F.col("kind").isin(LAW_KINDS) & usable(F.col("html"))))
    order = F.struct("fetched_at", "capture_id")
    tab = F.struct("capture_id", "fetched_at", "page")

    def latest(kind: str) -> Column:
        return F.max_by(tab, F.when(F.col("kind") == kind, order)).alias(
            {"law_text": "text", "law_props": "props", "law_relations": "rel"}[kind]
        )

    return pages.groupBy(*keys).agg(latest("law_text"), latest("law_props"), latest("law_relations"))


def is_accepted(text: Column) -> Column:
    """A law is accepted when its full-text tab links to the properties tab."""
    return F.coalesce(
        F.exists(
            text["page"]["tabs"],
            lambda t: (F.instr(squish(t["text"]), PROPERTIES_TAB_TEXT) > 0)
            | (F.instr(t["inner"], PROPERTIES_TAB_MARKUP) > 0),
        ),
        F.lit(False),
    )


def with_law_info(laws: DataFrame) -> DataFrame:
    """Assembled laws with their info row fields, `accepted` and `has_row`.

    The info row comes from the property table when the properties tab has
    one, else from the full-text tab; a law with neither has no row.  Other
    columns stay.  Laws that have their info row already keep it.
    """
    if "has_row" in laws.columns:
        return laws
    others = [c for c in laws.columns if c not in ("url", "text", "props", "rel")]
    has_table = F.coalesce(F.col("props.page.has_props"), F.lit(False))
    staged = with_cells(laws, "props.page").withColumn("_has_table", has_table)
    props = property_fields(F.col("props.page"))
    fallback = fallback_fields(F.col("text.page"))
    fields = {f: F.when(F.col("_has_table"), props[f]).otherwise(fallback[f]) for f in props}
    return staged.select(
        "text", "props", "rel", *others,
        *_info_row(F.col("url"), fields),
        is_accepted(F.col("text")).alias("accepted"),
        (F.col("_has_table") | F.col("text").isNotNull()).alias("has_row"),
    )


def law_properties(captures: DataFrame) -> DataFrame:
    """Metadata fields of each law from its latest properties tab with a
    property table."""
    props = with_cells(latest_parsed(captures, ["law_props"]).filter(F.col("page.has_props")), "page")
    return props.select(*_info_row(F.col("url"), property_fields(F.col("page"))))


def law_status(captures: DataFrame) -> DataFrame:
    props = latest_parsed(captures, ["law_props"]).filter(F.size("page.info_items") > 0)
    return props.select("url", status_of(F.col("page.info_items")).alias("status"))


def law_fallback(captures: DataFrame) -> DataFrame:
    """Minimal fields of laws without a property table, from the full-text tab."""
    laws = assemble_laws(captures)
    no_table = ~F.coalesce(F.col("props.page.has_props"), F.lit(False))
    rows = laws.filter(no_table & F.col("text").isNotNull())
    return rows.select(*_info_row(F.col("url"), fallback_fields(F.col("text.page"))))


# The heading of an article: the word in any case, a space and the number with a full stop.
ARTICLE = r"(?iu)^Điều ([0-9]+)\."


def law_articles(captures: DataFrame) -> DataFrame:
    """The numbered articles of each law's latest full text, one row per article.

    An article reaches from the paragraph that opens it to the one before the
    next; repeated numbers stay separate.  Text before the first article gives no row.
    """
    pages = parse_pages(latest_pages(captures, ["law_text"]).withColumn("kind", F.lit("paragraphs")))
    texts = pages.select("url", F.transform("page.paragraphs", lambda p: squish(F.coalesce(p, F.lit("")))).alias("texts"))
    opened = F.filter(F.transform("texts", lambda p, i: F.when(p.rlike(ARTICLE), i)), lambda i: i.isNotNull())
    articles = texts.withColumn("opened", opened).select("url", "texts", "opened", F.posexplode("opened").alias("pos", "first"))
    end = F.coalesce(F.get("opened", F.col("pos") + 1), F.size("texts"))
    within = F.filter(F.slice("texts", F.col("first") + 1, end - F.col("first")), lambda p: p != "")
    return articles.select(
        "url", "pos", region_of(F.col("url")).alias("region_id"), law_item_key(F.col("url")).alias("item_id"),
        F.regexp_extract(F.get("texts", F.col("first")), ARTICLE, 1).alias("article_no"), F.array_join(within, "\n").alias("text"),
    )


# The page script that opens a file; its second argument is the file's path.
DOWNLOAD_CALL = "downloadfile("


def attachment_rows(laws: DataFrame, page: str = "page", kept: Sequence[str] = ()) -> DataFrame:
    """Attachment files (url, pos, download_url, priority) from parsed
    properties tabs in column `page`, with the columns `kept`."""
    links = laws.select("url", *kept, F.posexplode(F.col(f"{page}.attachments")).alias("pos", "href"))
    arguments = F.substring_index(F.col("href"), DOWNLOAD_CALL, -1)
    quoted = F.regexp_extract_all(arguments, F.lit("'([^']*)'"), 1)
    path = F.regexp_replace(F.get(quoted, F.lit(1)), r"(?U)^\s+|\s+$", "")
    ext = F.lower(F.substring_index(F.col("path"), ".", -1))
    prio = F.create_map(*[x for k, v in ATTACHMENT_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    out = (
        links.filter(F.col("href").contains(DOWNLOAD_CALL))
        .withColumn("path", path)
        .withColumn("priority", prio[ext])
        .filter(F.col("priority").isNotNull())
    )
    return out.select(
        "url", F.col("pos").cast("int").alias("pos"),
        resolve_against(LAW_SITE, F.col("path")).alias("download_url"),
        F.col("priority").cast("int").alias("priority"), *kept,
    )


def attachment_links(captures: DataFrame) -> DataFrame:
    """Downloadable files of each law, with their format priority."""
    return attachment_rows(latest_parsed(captures, ["law_props"]))


def best_attachment_tier(links: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """All links of each law's best available format, in page order; of each law and `kept`, if given.

    A law has a handful of links, so the per-url window is small and the
    url key is never hot.
    """
    w = Window.partitionBy("url", *kept)
    best = links.withColumn("_best", F.min("priority").over(w))
    return best.filter(F.col("priority") == F.col("_best")).select("url", "pos", "download_url", "priority", *kept)


def edge_rows(laws: DataFrame, page: str, code: Column, kept: Sequence[str] = ()) -> DataFrame:
    """Typed edges (url, pos, region_id, item_id, new_doc_code,
    relation_item_id, relation_type) from parsed relations tabs, with the columns `kept`."""
    two = F.filter(F.col(f"{page}.relation_rows"), lambda r: r["n_td"] == 2)
    flat = F.flatten(
        F.transform(two, lambda r: F.transform(r["links"], lambda h: F.struct(r["type_text"].alias("t"), h.alias("h"))))
    )
    edges = laws.select("url", *kept, code.alias("_code"), F.posexplode(flat).alias("pos", "e"))
    target = F.when(F.col("e.h").isNull(), F.lit("-")).otherwise(
        relation_target_key(resolve_against(LAW_SITE, F.col("e.h")))
    )
    return edges.select(
        "url", F.col("pos").cast("int").alias("pos"),
        region_of(F.col("url")).alias("region_id"),
        law_item_key(F.col("url")).alias("item_id"),
        new_doc_code(F.col("_code")).alias("new_doc_code"),
        target.alias("relation_item_id"),
        squish(F.col("e.t")).alias("relation_type"), *kept,
    )


def new_doc_code(doc_code: Column) -> Column:
    """The law's code with spaces as '_', '-' without a code."""
    return F.when(doc_code.isNull() | (doc_code == ""), F.lit("-")).otherwise(
        F.replace(doc_code, F.lit(" "), F.lit("_"))
    )


class LawDetails:
    """Laws assembled from their three tabs: acceptance, info, edges, files.

    Everything derives from one row per url (`assemble_laws`): the page
    parse, the choice of latest tabs and the meeting of the tabs happen once,
    and each output is a projection of that row.  Callers writing several
    outputs should persist `laws` first.
    """

    def __init__(self, captures: DataFrame, laws: DataFrame | None = None):
        self.laws = laws if laws is not None else assemble_laws(captures)

    def candidates(self) -> DataFrame:
        """Law urls with a usable full-text or properties tab."""
        return self.laws.filter(F.col("text").isNotNull() | F.col("props").isNotNull()).select("url")

    def accepted(self) -> DataFrame:
        return self.laws.filter(is_accepted(F.col("text"))).select("url")

    def rejected(self) -> DataFrame:
        return self.laws.filter(
            (F.col("text").isNotNull() | F.col("props").isNotNull()) & ~is_accepted(F.col("text"))
        ).select("url")

    def info(self) -> DataFrame:
        """Info rows of accepted laws."""
        return with_law_info(self.laws).filter("accepted AND has_row").select(*LAW_FIELDS)

    def relations(self) -> DataFrame:
        """Edges of every law with a relations tab; the code is that of the
        law's accepted info row, '-' when it has none."""
        rows = with_law_info(self.laws.filter(F.col("rel").isNotNull()))
        code = F.when(F.col("accepted") & F.col("has_row"), F.col("doc_code"))
        return edge_rows(rows, "rel.page", code)

    def downloads(self) -> DataFrame:
        """Best-tier attachment files of every law with a properties tab."""
        return best_attachment_tier(attachment_rows(self.laws.filter(F.col("props").isNotNull()), "props.page"))


# ---------------------------------------------------------------- directives

def directive_properties(captures: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Metadata fields of each directive from its latest detail page."""
    det = pages if pages is not None else latest_parsed(captures, ["directive_detail"])
    det = det.filter((F.col("kind") == "directive_detail") & F.col("page.has_detail"))
    rows = F.col("page.detail_rows")

    def last_row(label: str) -> Column:
        return F.try_element_at(F.filter(rows, lambda r: squish(r["label"]) == label), F.lit(-1))

    def value(field: str) -> Column:
        return squish(last_row(DIRECTIVE_LABELS[field])["value"])

    dl = last_row(DIRECTIVE_LABELS["download_url"])
    return det.select(
        directive_key(F.col("url")).alias("doc_id"),
        value("doc_code").alias("doc_code"),
        directive_date(value("issued_date")).alias("issued_date"),
        directive_date(value("effective_date")).alias("effective_date"),
        value("doc_type").alias("doc_type"),
        value("issuer").alias("issuer"),
        value("signer").alias("signer"),
        value("title").alias("title"),
        resolve(F.col("url"), dl["href"]).alias("download_url"),
        "url",
    )
