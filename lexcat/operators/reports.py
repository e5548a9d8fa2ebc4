"""Reports over the published catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.functions.dates import iso_date
from lexcat.functions import sqltext as _q
from lexcat.functions.text import is_missing, match_key, nfc, squish, utrim


def dangling_relations(info: DataFrame, relations: DataFrame) -> DataFrame:
    """Cited documents absent from the catalogue, with edge and citer counts."""
    known = info.select(F.col("item_id").alias("relation_item_id")).filter(F.col("relation_item_id").isNotNull())
    missing = relations.filter(F.col("relation_item_id").isNotNull()).join(known, "relation_item_id", "left_anti")
    return missing.groupBy("relation_item_id").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_distinct(F.struct("region_id", "item_id")).alias("n_citing"),
    )


def orphan_downloads(info: DataFrame, downloads: DataFrame) -> DataFrame:
    """Attachment links whose (region_id, item_id) is not in the catalogue."""
    keys = info.select("region_id", "item_id")
    cond = (downloads["region_id"] == keys["region_id"]) & (downloads["item_id"] == keys["item_id"])
    return downloads.join(keys, cond, "left_anti")


def code_title_conflicts(info: DataFrame) -> DataFrame:
    """Normalised codes used with two or more distinct normalised titles."""
    keyed = info.select(
        match_key(F.col("doc_code")).alias("code_key"),
        match_key(F.col("title")).alias("title_key"),
        "region_id",
    ).filter(F.col("code_key").isNotNull())
    groups = keyed.groupBy("code_key").agg(
        F.count_distinct("title_key").alias("n_titles"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("region_id")).alias("regions"),
    )
    return groups.filter(F.col("n_titles") >= 2)


def relation_type_counts(relations: DataFrame) -> DataFrame:
    return relations.groupBy(squish(F.col("relation_type")).alias("relation_type")).agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_distinct(F.struct("region_id", "item_id")).alias("n_laws"),
        F.count(F.when(F.col("relation_item_id").isNull(), 1)).alias("n_no_target"),
    )


def issuer_year_counts(info: DataFrame) -> DataFrame:
    return info.groupBy(
        squish(F.col("issuer")).alias("issuer"),
        F.year(iso_date(F.col("issued_date"))).alias("year"),
    ).agg(F.count(F.lit(1)).alias("docs"))


def effective_lag_stats(info: DataFrame) -> DataFrame:
    dated = info.select(
        utrim(F.col("doc_type")).alias("doc_type"),
        F.datediff(iso_date(F.col("effective_date")), iso_date(F.col("issued_date"))).alias("lag"),
    ).filter(F.col("lag").isNotNull())
    return dated.groupBy("doc_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag").cast("int").alias("min_days"),
        F.max("lag").cast("int").alias("max_days"),
        F.avg("lag").alias("avg_days"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("n_negative"),
    )


def file_extension(url):
    """Lower-cased text after the last '.', NULL when no '.' follows the last '/'."""
    last_segment = F.substring_index(url, "/", -1)
    return F.when(F.instr(last_segment, ".") > 0, F.lower(F.substring_index(url, ".", -1)))


def attachment_format_mix(downloads: DataFrame) -> DataFrame:
    return downloads.groupBy("region_id", file_extension(F.col("download_url")).alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("item_id").alias("laws"),
    )


def region_list(region_links: DataFrame) -> DataFrame:
    """Distinct local region codes (trimmed, lower-cased, not 'tw') with a url."""
    cleaned = region_links.select(
        F.lower(utrim(F.col("region_code"))).alias("region_code"),
        F.regexp_replace(utrim(F.col("region_url")), "/+$", "").alias("region_url"),
    ).filter((F.col("region_code") != "") & (F.col("region_code") != "tw"))
    return cleaned.groupBy("region_code").agg(
        F.min("region_url").alias("region_url"), F.count(F.lit(1)).alias("n_listed")
    )


def stale_documents(info: DataFrame, captures: DataFrame, days: int = 90) -> DataFrame:
    """Catalogue rows whose law pages were not captured within `days` of the
    newest capture."""
    from lexcat.operators.captures import usable
    from lexcat.schemas import LAW_KINDS

    newest = captures.agg(F.max("fetched_at").alias("_newest"))
    last = (
        captures.filter(F.col("kind").isin(LAW_KINDS) & usable(F.col("html")))
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_fetched"))
    )
    rows = info.select("region_id", "item_id", "url").join(last, "url", "left").crossJoin(F.broadcast(newest))
    cutoff = F.col("_newest") - F.expr(f"INTERVAL {days} DAYS")
    return rows.filter(F.col("last_fetched").isNull() | (F.col("last_fetched") < cutoff)).select(
        "region_id", "item_id", "url", "last_fetched"
    )


# Relation types and their opposites: an edge of one type is answered by one of the other.
OPPOSITE_TYPES = {
    "Văn bản thay thế": "Văn bản bị thay thế",
    "Văn bản sửa đổi bổ sung": "Văn bản bị sửa đổi bổ sung",
    "Văn bản hướng dẫn": "Văn bản được hướng dẫn",
    "Văn bản liên quan cùng nội dung": "Văn bản liên quan cùng nội dung",
}


def relation_reciprocity(edges: DataFrame, info: DataFrame) -> DataFrame:
    """Distinct edges without an edge of the opposite type in the other direction.

    `target_published` tells whether the cited law is in `info`.  Edges of
    other types or with a missing end are ignored.
    """
    pairs = {**OPPOSITE_TYPES, **{b: a for a, b in OPPOSITE_TYPES.items()}}
    # There are few spellings of a type: normalise each once.
    kinds = edges.select(F.col("relation_type").alias("_written")).distinct().withColumn("_type", nfc(squish(F.col("_written"))))
    opposite = F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])
    known = kinds.withColumn("_opposite", opposite[F.col("_type")]).filter("_opposite is not null")
    typed = (
        edges.filter(~is_missing(F.col("item_id")) & ~is_missing(F.col("relation_item_id")))
        .join(known, F.col("relation_type") == F.col("_written"))
        .select("item_id", "relation_item_id", F.col("_type").alias("relation_type"), F.col("_opposite").alias("missing_type"))
        .distinct()
    )
    answers = typed.select(
        F.col("relation_item_id").alias("item_id"), F.col("item_id").alias("relation_item_id"),
        F.col("missing_type").alias("relation_type"),
    )
    published = info.select(F.col("item_id").alias("relation_item_id"), F.lit(True).alias("_published")).distinct()
    return (
        typed.join(answers, ["item_id", "relation_item_id", "relation_type"], "left_anti")
        .join(published, "relation_item_id", "left")
        .select("item_id", "relation_item_id", "relation_type", "missing_type", F.coalesce("_published", F.lit(False)).alias("target_published"))
    )


def region_refresh_lag(captures: DataFrame, law_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per region, its newest listing capture, the newest batch that added a law, and the days between.

    A law is added by the first batch that holds it; later revisions add nothing.
    """
    from lexcat.operators.captures import usable

    listed = (
        captures.filter((F.col("kind") == "law_list") & usable(F.col("html")))
        .select(F.lower(utrim(F.col("region_code"))).alias("region_code"), "fetched_at")
        .groupBy("region_code").agg(F.max("fetched_at").alias("last_listed"))
    )
    added = (
        law_rows.select(F.lower(utrim(F.col("region_id"))).alias("region_code"), F.coalesce("item_id", F.lit("")).alias("item_id"), "batch_seq")
        .groupBy("region_code", "item_id").agg(F.min("batch_seq").alias("batch_seq"))
        .groupBy("region_code").agg(F.max("batch_seq").alias("last_added_batch"))
    )
    both = listed.join(added, "region_code", "full").filter(~is_missing(F.col("region_code")))
    started = batches.select(F.col("batch_seq").alias("last_added_batch"), "started_at")
    return both.join(started, "last_added_batch", "left").select(
        "region_code", "last_listed", "last_added_batch", F.datediff("last_listed", "started_at").alias("lag_days")
    )


# ------------------------------------------------------------------ result SQL

def _with_tables() -> str:
    from lexcat.plans.consolidate import COMBINE_DOWNLOADS_SQL, COMBINE_INFO_SQL, COMBINE_RELATIONS_SQL

    return (
        f"WITH info AS ({COMBINE_INFO_SQL}), rel AS ({COMBINE_RELATIONS_SQL}), dl AS ({COMBINE_DOWNLOADS_SQL})"
    )


_W = _with_tables()

DANGLING_RELATIONS_SQL = f"""{_W}
SELECT relation_item_id, count(*) AS n_edges, count(DISTINCT [region_id, item_id]) AS n_citing
FROM rel WHERE relation_item_id IS NOT NULL
  AND relation_item_id NOT IN (SELECT item_id FROM info WHERE item_id IS NOT NULL)
GROUP BY relation_item_id
"""

ORPHAN_DOWNLOADS_SQL = f"""{_W}
SELECT d.* FROM dl d
WHERE NOT EXISTS (SELECT 1 FROM info i WHERE i.region_id = d.region_id AND i.item_id = d.item_id)
"""

CODE_TITLE_CONFLICTS_SQL = f"""{_W},
k AS (SELECT {_q.match_key('doc_code')} AS code_key, {_q.match_key('title')} AS title_key, region_id FROM info)
SELECT code_key, count(DISTINCT title_key) AS n_titles, count(*) AS n_rows,
       list_sort(list_distinct(list(region_id) FILTER (WHERE region_id IS NOT NULL))) AS regions
FROM k WHERE code_key IS NOT NULL GROUP BY code_key HAVING count(DISTINCT title_key) >= 2
"""

RELATION_TYPE_COUNTS_SQL = f"""{_W}
SELECT {_q.squish('relation_type')} AS relation_type, count(*) AS n_edges,
       count(DISTINCT [region_id, item_id]) AS n_laws,
       count(*) FILTER (WHERE relation_item_id IS NULL) AS n_no_target
FROM rel GROUP BY 1
"""

ISSUER_YEAR_COUNTS_SQL = f"""{_W}
SELECT {_q.squish('issuer')} AS issuer, year({_q.iso_date('issued_date')})::INTEGER AS year, count(*) AS docs
FROM info GROUP BY 1, 2
"""

EFFECTIVE_LAG_STATS_SQL = f"""{_W},
d AS (SELECT {_q.utrim('doc_type')} AS doc_type,
             date_diff('day', {_q.iso_date('issued_date')}, {_q.iso_date('effective_date')}) AS lag FROM info)
SELECT doc_type, count(*) AS n, min(lag)::INTEGER AS min_days, max(lag)::INTEGER AS max_days,
       avg(lag) AS avg_days, count(*) FILTER (WHERE lag < 0) AS n_negative
FROM d WHERE lag IS NOT NULL GROUP BY doc_type
"""

ATTACHMENT_FORMAT_MIX_SQL = f"""{_W}
SELECT region_id,
       CASE WHEN strpos(regexp_extract(download_url, '[^/]*$'), '.') > 0
            THEN lower(regexp_extract(download_url, '[^.]*$')) END AS extension,
       count(*) AS files, count(DISTINCT item_id) AS laws
FROM dl GROUP BY 1, 2
"""

REGION_LIST_SQL = f"""
SELECT lower({_q.utrim('region_code')}) AS region_code,
       min(regexp_replace({_q.utrim('region_url')}, '/+$', '')) AS region_url, count(*) AS n_listed
FROM region_links
WHERE lower({_q.utrim('region_code')}) NOT IN ('', 'tw')
GROUP BY 1
"""

STALE_DOCUMENTS_SQL = f"""{_W},
last AS (SELECT url, max(fetched_at) AS lf FROM page_captures
         WHERE kind IN ('law_text', 'law_props', 'law_relations') AND html IS NOT NULL
           AND regexp_matches(html, '[^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]') GROUP BY url),
newest AS (SELECT max(fetched_at) AS m FROM page_captures)
SELECT i.region_id, i.item_id, i.url, last.lf AS last_fetched
FROM info i LEFT JOIN last ON i.url = last.url, newest
WHERE last.lf IS NULL OR last.lf < newest.m - INTERVAL 90 DAY
"""


# Attachment formats that can be edited (as opposed to scans and archives).
EDITABLE_FORMATS = ["doc", "docx"]


def attachment_coverage(info: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per region: published laws, laws with any attachment, laws with an
    editable one, and the editable share (NULL without laws).

    Attachments are reduced to one row per (region_id, item_id) before the
    join, so a law with many files never multiplies rows.
    """
    ext = file_extension(F.col("download_url"))
    per_law = downloads.groupBy("region_id", "item_id").agg(
        F.max(F.when(ext.isin(EDITABLE_FORMATS), 1).otherwise(0)).alias("_editable")
    )
    laws = info.select("region_id", "item_id").distinct()
    joined = laws.join(
        per_law,
        (laws["region_id"].eqNullSafe(per_law["region_id"])) & (laws["item_id"].eqNullSafe(per_law["item_id"])),
        "left",
    ).select(laws["region_id"], "_editable")
    out = joined.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("laws"),
        F.count("_editable").alias("with_files"),
        F.sum(F.coalesce(F.col("_editable"), F.lit(0))).cast("long").alias("with_editable"),
    )
    return out.withColumn("editable_share", F.round(F.try_divide(F.col("with_editable"), F.col("laws")), 4))


ATTACHMENT_COVERAGE_SQL = f"""{_W},
per_law AS (
  SELECT region_id, item_id,
         max(CASE WHEN strpos(regexp_extract(download_url, '[^/]*$'), '.') > 0
                   AND lower(regexp_extract(download_url, '[^.]*$')) IN ('doc', 'docx') THEN 1 ELSE 0 END) AS e
  FROM dl GROUP BY region_id, item_id
), laws AS (SELECT DISTINCT region_id, item_id FROM info)
SELECT l.region_id, count(*) AS laws, count(p.e) AS with_files, coalesce(sum(p.e), 0) AS with_editable,
       round(coalesce(sum(p.e), 0) / count(*), 4) AS editable_share
FROM laws l LEFT JOIN per_law p ON l.region_id IS NOT DISTINCT FROM p.region_id AND l.item_id IS NOT DISTINCT FROM p.item_id
GROUP BY l.region_id
"""
