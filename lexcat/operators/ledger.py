"""The failed-url ledger: rebuilding it and reporting on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.functions import sqltext as _q
from lexcat.functions.text import utrim


def _recorded(failed_links: DataFrame) -> DataFrame:
    """Ledger records with a usable url (NULL and blank urls are never kept)."""
    return failed_links.filter(F.col("url").isNotNull() & (utrim(F.col("url")) != ""))


def accumulated_ledger(failed_links: DataFrame) -> DataFrame:
    """Every distinct (source, url) ever recorded."""
    return _recorded(failed_links).select("source", "url").distinct()


def replaced_ledger(failed_links: DataFrame) -> DataFrame:
    """Per source, the urls of its latest run that recorded a failure.

    A run with no failures leaves the ledger as the previous run left it.
    """
    rec = _recorded(failed_links)
    latest = rec.groupBy("source").agg(F.max("batch_seq").alias("batch_seq"))
    return rec.join(latest, ["source", "batch_seq"], "left_semi").select("source", "url").distinct()


def failure_ledger(failed_links: DataFrame) -> DataFrame:
    acc = accumulated_ledger(failed_links).withColumn("policy", F.lit("accumulate"))
    rep = replaced_ledger(failed_links).withColumn("policy", F.lit("replace"))
    return acc.unionByName(rep).select("policy", "source", "url")


def failure_report(failed_links: DataFrame, captures: DataFrame) -> DataFrame:
    """Per failed (source, url): records, first and last record, and whether a
    usable capture of the url arrived after the last record."""
    from lexcat.operators.captures import usable

    groups = _recorded(failed_links).groupBy("source", "url").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
    )
    newest = (
        captures.filter(usable(F.col("html")))
        .groupBy("url")
        .agg(F.max("fetched_at").alias("_newest"))
    )
    joined = groups.join(newest, "url", "left")
    return joined.select(
        "source", "url", "n_records", "first_recorded", "last_recorded",
        F.coalesce(F.col("_newest") > F.col("last_recorded"), F.lit(False)).alias("recovered"),
    )


_REC = f"SELECT * FROM failed_links WHERE url IS NOT NULL AND {_q.utrim('url')} <> ''"
FAILURE_LEDGER_SQL = f"""
WITH r AS ({_REC}), latest AS (SELECT source, max(batch_seq) AS b FROM r GROUP BY source)
SELECT DISTINCT 'accumulate' AS policy, source, url FROM r
UNION ALL
SELECT DISTINCT 'replace' AS policy, r.source, r.url FROM r JOIN latest l ON r.source = l.source AND r.batch_seq = l.b
"""

FAILURE_REPORT_SQL = f"""
WITH r AS ({_REC}),
g AS (SELECT source, url, count(*) AS n_records, min(recorded_at) AS first_recorded,
             max(recorded_at) AS last_recorded FROM r GROUP BY source, url),
c AS (SELECT url, max(fetched_at) AS m FROM page_captures
      WHERE html IS NOT NULL AND regexp_matches(html, '[^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]') GROUP BY url)
SELECT g.source, g.url, n_records, first_recorded, last_recorded, coalesce(c.m > g.last_recorded, false) AS recovered
FROM g LEFT JOIN c ON g.url = c.url
"""
