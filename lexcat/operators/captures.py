"""Capture selection: the latest usable capture, quarantine, byte-identical repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexcat.schemas import PAGE_KINDS

CAPTURE_COLS = ["capture_id", "fetched_at", "source", "region_code", "page_no"]


def usable(html: Column) -> Column:
    """A capture is usable when its html is neither NULL nor only white space.

    `rlike` stops at the first non-space character, so large pages cost
    almost nothing to test.
    """
    return html.isNotNull() & html.rlike(r"(?U)\S")


def newest_captures(captures: DataFrame) -> DataFrame:
    """One row per (url, kind): the capture with the greatest (fetched_at, capture_id), without its html."""
    best = captures.groupBy("url", "kind").agg(
        F.max_by(F.struct(*CAPTURE_COLS), F.struct("fetched_at", "capture_id")).alias("_c")
    )
    return best.select("url", "kind", *[F.col(f"_c.{c}").alias(c) for c in CAPTURE_COLS])


def latest_capture_ids(captures: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """One row per (url, kind): the usable capture with the greatest
    (fetched_at, capture_id), without its html.

    The html column is only read for the usability test and never shuffled;
    the aggregation combines map-side, so a url polled thousands of times
    sends one row per task, not one per capture.
    """
    src = captures
    if kinds is not None:
        src = src.filter(F.col("kind").isin(kinds))
    return newest_captures(src.filter(usable(F.col("html"))))


def latest_pages(captures: DataFrame, kinds: list[str]) -> DataFrame:
    """Latest usable captures of the given kinds, with their html.

    The winning ids are joined back to the captures by capture_id; adaptive
    execution broadcasts the id table when it is small and shuffles both
    sides by the unique capture_id otherwise, so no key is hot.
    """
    ids = latest_capture_ids(captures, kinds).select("capture_id")
    pages = captures.filter(F.col("kind").isin(kinds))
    return pages.join(ids, "capture_id", "left_semi")


def quarantine_reason(kind: Column, html: Column) -> Column:
    return (
        F.when(html.isNull(), "html_null")
        .when(~html.rlike(r"(?U)\S"), "html_blank")
        .when(~kind.isin(PAGE_KINDS) | kind.isNull(), "kind_unknown")
    )


def quarantine_captures(captures: DataFrame) -> DataFrame:
    """Captures no extraction job can use, with the first reason that applies."""
    tagged = captures.select(
        "capture_id", "url", "kind", quarantine_reason(F.col("kind"), F.col("html")).alias("reason")
    )
    return tagged.filter(F.col("reason").isNotNull())


def duplicate_captures(captures: DataFrame) -> DataFrame:
    """Groups of captures repeating the same url, kind and html.

    Pages are grouped by a SHA-256 digest and the length of the html rather
    than by the html itself, so the shuffle carries 40 bytes per capture
    instead of whole pages.
    """
    keyed = captures.filter(F.col("html").isNotNull()).select(
        "url", "kind", "capture_id", "fetched_at",
        F.sha2(F.col("html"), 256).alias("_digest"), F.length("html").alias("_len"),
    )
    groups = keyed.groupBy("url", "kind", "_digest", "_len").agg(
        F.min_by("capture_id", F.struct("fetched_at", "capture_id")).alias("kept_capture_id"),
        F.count(F.lit(1)).alias("n_captures"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return groups.filter(F.col("n_captures") >= 2).select(
        "url", "kind", "kept_capture_id", "n_captures", "first_fetched", "last_fetched"
    )


def capture_size_quantiles(captures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of html length per kind.

    The quantile sketch has rank error n/accuracy, well inside 1% of n.
    """
    sized = captures.filter(F.col("html").isNotNull()).select("kind", F.length("html").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = sized.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "kind", "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# Result SQL of the capture jobs.
_USABLE = "html IS NOT NULL AND regexp_matches(html, '[^\\s\\x{0B}\\x{85}\\p{Z}]')"
LATEST_CAPTURES_SQL = f"""
SELECT url, kind, capture_id, fetched_at, source, region_code, page_no FROM page_captures
WHERE {_USABLE}
QUALIFY row_number() OVER (PARTITION BY url, kind ORDER BY fetched_at DESC, capture_id DESC) = 1
"""

QUARANTINE_CAPTURES_SQL = f"""
SELECT * FROM (
  SELECT capture_id, url, kind,
    CASE WHEN html IS NULL THEN 'html_null'
         WHEN NOT regexp_matches(html, '[^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]') THEN 'html_blank'
         WHEN kind IS NULL OR kind NOT IN ({', '.join(repr(k) for k in PAGE_KINDS)}) THEN 'kind_unknown' END AS reason
  FROM page_captures
) q WHERE reason IS NOT NULL
"""

DUPLICATE_CAPTURES_SQL = """
SELECT url, kind, first(capture_id ORDER BY fetched_at, capture_id) AS kept_capture_id, count(*) AS n_captures,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM page_captures WHERE html IS NOT NULL
GROUP BY url, kind, html HAVING count(*) >= 2
"""
