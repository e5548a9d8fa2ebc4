"""Listing plans and refresh frontiers.

A refresh reads only the newest listing pages, drops the documents already
stored (an anti join on url, placed before any page is parsed) and adds the
urls that failed before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexcat.functions.text import utrim
from lexcat.operators.captures import latest_capture_ids, usable
from lexcat.operators.extract import PAGE_SIZE

# A refresh looks at this many of the newest listing pages.
NEWEST_PAGES = 20
LAW_SOURCES = ["central", "local"]
SOURCES = ["central", "local", "directive"]
LINK_COLS = ["source", "region_code", "list_url", "page_no", "pos", "url"]


def all_listing_links(law_links: DataFrame, directive_links: DataFrame) -> DataFrame:
    """Law and directive listing links in one table (directives: source
    'directive', no region)."""
    d = directive_links.select(
        F.lit("directive").alias("source"), F.lit(None).cast("string").alias("region_code"),
        "list_url", "page_no", "pos", "url",
    )
    return law_links.select(*LINK_COLS).unionByName(d)


def newest_pages(links: DataFrame, n: int = NEWEST_PAGES) -> DataFrame:
    """Links found on the first `n` listing pages of every source and region."""
    return links.filter(F.col("page_no") <= n)


def newest_listing_captures(captures: DataFrame, n: int = NEWEST_PAGES) -> DataFrame:
    """Captures without listing pages beyond the first `n`.

    A listing url keeps its page number, so dropping later pages before the
    parse stage (which Catalyst cannot see through) is the same as dropping
    their links afterwards; the filter also reaches the parquet scan.
    """
    listing = F.col("kind").isin("law_list", "directive_list")
    return captures.filter(~listing | (F.col("page_no") <= n))


def new_urls(newest: DataFrame, laws: DataFrame, directives: DataFrame) -> DataFrame:
    """Listed links whose url is not stored yet (exact strings).

    `laws` is the consolidated law table (with `mode`), `directives` the
    consolidated directive table.  Repeated links stay repeated.
    """
    stored = laws.select(F.col("mode").alias("source"), "url").unionByName(
        directives.select(F.lit("directive").alias("source"), "url")
    ).filter(F.col("url").isNotNull())
    return newest.join(stored, ["source", "url"], "left_anti").select("source", "list_url", "page_no", "pos", "url")


def retry_frontier(new: DataFrame, failed_links: DataFrame) -> DataFrame:
    """Distinct (source, url) of new links and previously failed urls."""
    failed = failed_links.select("source", "url")
    both = new.select("source", "url").unionByName(failed)
    return both.filter(F.col("url").isNotNull() & (utrim(F.col("url")) != "")).distinct()


def refresh_stats(frontier: DataFrame, successes: DataFrame, spark) -> DataFrame:
    """Targets, successes and success percentage (one decimal, halves to
    even) per source; a source without targets reports NULL."""
    ok = frontier.join(successes.select("source", "url").distinct(), ["source", "url"], "left_semi")
    t = frontier.groupBy("source").agg(F.count(F.lit(1)).alias("targets"))
    s = ok.groupBy("source").agg(F.count(F.lit(1)).alias("successes"))
    sources = spark.createDataFrame([(x,) for x in SOURCES], "source string")
    out = sources.join(t, "source", "left").join(s, "source", "left").fillna(0, ["targets", "successes"])
    return out.select(
        "source", F.col("targets").cast("long"), F.col("successes").cast("long"),
        F.when(F.col("targets") > 0, share_in_tenths(F.col("successes"), F.col("targets")) / 10.0).alias("success_pct"),
    )


def share_in_tenths(part, whole):
    """round(1000 * part / whole) with exact halves to even, in integers, so
    no binary fraction can tip a true half either way."""
    n = part.cast("long") * 1000
    d = whole.cast("long")
    rest = F.pmod(n, d)
    q = ((n - rest) / d).cast("long")  # exact: n - rest is a multiple of d
    twice_rest = rest * 2
    up = (twice_rest > d) | ((twice_rest == d) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)).cast("double")


def _totals_of(captures: DataFrame, chosen: DataFrame, read_totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`chosen(capture_id, ...)` with `total_docs`; only the chosen pages are parsed.

    There is one chosen page per listing region, so they are broadcast.
    """
    pages = captures.join(F.broadcast(chosen.select("capture_id")), "capture_id", "left_semi")
    return chosen.join(read_totals(pages).select("capture_id", "total_docs"), "capture_id")


def first_page_totals(captures: DataFrame, read_totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per (source, region_code): the total reported by the latest usable
    capture among its listing urls with the smallest page number."""
    latest = latest_capture_ids(captures, ["law_list", "directive_list"])
    firsts = latest.groupBy("source", "region_code").agg(F.min("page_no").alias("_min_page"))
    cands = latest.join(
        firsts, (latest["source"].eqNullSafe(firsts["source"]))
        & (latest["region_code"].eqNullSafe(firsts["region_code"]))
        & (latest["page_no"] == firsts["_min_page"]),
        "left_semi",
    )
    chosen = cands.groupBy("source", "region_code").agg(
        F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id")
    )
    return _totals_of(captures, chosen, read_totals).select(
        "source", "region_code", "total_docs"
    )


def page_plan(first_totals: DataFrame) -> DataFrame:
    """One row per listing page to visit: 1..ceil(total / page size)."""
    size = F.when(F.col("source") == "directive", PAGE_SIZE["directive"]).otherwise(PAGE_SIZE["central"])
    pages = F.ceil(F.col("total_docs") / size).cast("int")
    planned = first_totals.filter(pages > 0).withColumn("_pages", pages)
    return planned.select(
        "source", "region_code", F.explode(F.sequence(F.lit(1), F.col("_pages"))).alias("page_no"), "total_docs"
    )


def listing_gaps(planned: DataFrame, captures: DataFrame) -> DataFrame:
    """Unbroken runs of planned listing pages (`page_plan`) that were never captured, per source and region."""
    kind = F.when(F.col("source") == "directive", "directive_list").otherwise("law_list")
    seen = captures.filter((F.col("kind") == kind) & usable(F.col("html"))).select("source", "region_code", "page_no").distinct()
    missing = planned.alias("p").join(
        seen.alias("s"),
        (F.col("p.source") == F.col("s.source")) & F.col("p.region_code").eqNullSafe(F.col("s.region_code")) & (F.col("p.page_no") == F.col("s.page_no")),
        "left_anti",
    )
    # Within a run, page numbers rise as fast as their places do.
    place = F.row_number().over(Window.partitionBy("source", "region_code").orderBy("page_no"))
    runs = missing.select("source", "region_code", "page_no", (F.col("page_no") - place).alias("run")).groupBy("source", "region_code", "run")
    return runs.agg(F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page")).drop("run")


def regional_law_count(
    directory: DataFrame, captures: DataFrame, read_totals: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Documents each directory region's listing reports, and the total."""
    regions = directory.select("region_code").distinct()
    latest = latest_capture_ids(captures, ["law_list"]).filter(F.col("region_code").isNotNull())
    keyed = latest.withColumn("_rc", F.lower("region_code"))
    smallest = keyed.groupBy("_rc").agg(F.min("page_no").alias("page_no"))
    cands = keyed.join(smallest, ["_rc", "page_no"], "left_semi")
    chosen = cands.groupBy("_rc").agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    per_region = (
        regions.withColumn("_rc", F.lower("region_code"))
        .join(_totals_of(captures, chosen, read_totals), "_rc")
        .select("region_code", "total_docs")
    )
    grand = per_region.agg(F.coalesce(F.sum("total_docs"), F.lit(0)).cast("long").alias("total_docs")).select(
        F.lit(None).cast("string").alias("region_code"), "total_docs"
    )
    return per_region.unionByName(grand)
