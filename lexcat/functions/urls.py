"""URL handling as Spark column expressions.

URLs are split with regular expressions rather than `parse_url`, which
returns NULL for the loose URLs captured pages contain (spaces, stray
characters) and compares query keys case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexcat.functions.text import utrim

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
_QUERY = r"^[^?#]*\?([^#]*)"

# Sites whose relative links the portals' pages use.
LAW_SITE = "https://vanban.example"
DIRECTIVE_SITE = "https://chidao.example"


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _PATH, 1)


def url_query(url: Column) -> Column:
    return F.regexp_extract(url, _QUERY, 1)


def resolve(base: Column, href: Column) -> Column:
    """Resolve an href against a base URL, as a browser's `href` property does.

    Absolute and scheme-relative links, root paths, query-only, fragment-only,
    empty and document-relative links are handled; dot segments are kept.
    """
    h = F.regexp_replace(href, r"^[\t\n\f\r ]+|[\t\n\f\r ]+$", "")
    origin = F.regexp_extract(base, _ORIGIN, 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    no_frag = F.regexp_extract(base, r"^([^#]*)", 1)
    no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    base_path = url_path(base)
    directory = F.when(
        F.instr(base_path, "/") > 0,
        F.concat(origin, F.regexp_extract(base_path, r"^(.*/)", 1)),
    ).otherwise(F.concat(origin, F.lit("/")))
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h.rlike(_SCHEME), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(origin, h))
        .when(h == "", no_frag)
        .when(h.startswith("?"), F.concat(no_query, h))
        .when(h.startswith("#"), F.concat(no_frag, h))
        .otherwise(F.concat(directory, h))
    )


def resolve_against(site: str, href: Column) -> Column:
    return resolve(F.lit(site), href)


def region_of(url: Column) -> Column:
    """First segment of the URL path; NULL when the path is empty."""
    stripped = F.regexp_replace(url_path(url), r"^/+|/+$", "")
    return F.when(stripped != "", F.substring_index(stripped, "/", 1))


def _decode(c: Column) -> Column:
    """Percent-decode with '+' as space; undecodable text keeps its form."""
    return F.coalesce(F.try_url_decode(c), F.regexp_replace(c, r"\+", " "))


def query_value(url: Column, name: str) -> Column:
    """First non-blank value of a query parameter, its name compared ignoring case.

    Values are percent-decoded and trimmed; NULL when there is none.
    """
    params = F.split(url_query(url), "&")
    named = F.filter(
        params,
        lambda p: (F.instr(p, "=") > 0)
        & (F.lower(_decode(F.substring_index(p, "=", 1))) == name.lower()),
    )
    values = F.transform(named, lambda p: utrim(_decode(p.substr(F.instr(p, "=") + 1, F.lit(1 << 30)))))
    return F.try_element_at(F.filter(values, lambda v: v != ""), F.lit(1))


def digits_after(url: Column, name: str) -> Column:
    """Digits following the first '?name=' or '&name=' (any case), else NULL."""
    found = F.regexp_extract(url, rf"(?i)[?&]{name}=([0-9]+)", 1)
    return F.when(found != "", found)


def law_item_key(url: Column) -> Column:
    """A law's item id: the itemid parameter, '' without one."""
    return F.coalesce(query_value(url, "itemid"), F.lit(""))


def relation_target_key(url: Column) -> Column:
    """A cited law's item id: itemid parameter, else digits after itemid=, else '-'."""
    return F.coalesce(query_value(url, "itemid"), digits_after(url, "itemid"), F.lit("-"))


def directive_key(url: Column) -> Column:
    """A directive's id: docid parameter, else digits after docid=, else '-'."""
    return F.coalesce(query_value(url, "docid"), digits_after(url, "docid"), F.lit("-"))
