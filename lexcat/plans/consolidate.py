"""Consolidate stored rows per mode, and combine the central and local tables.

Stored rows carry their write order as (batch_seq, row_seq); "last" always
means greatest in that order, never file or arrival order.  Rows of older
merged outputs (`merged_result.csv`) are left out: they repeat rows that the
chunk files and refresh deltas already hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.functions import sqltext as _q
from lexcat.functions.text import file_name, null_if_missing
from lexcat.operators.dedup import best_record, item_key, keep_last
from lexcat.operators.ids import serial_ids
from lexcat.schemas import DIRECTIVE_FIELDS, DOWNLOAD_FIELDS, LAW_FIELDS, RELATION_FIELDS, RELATION_KEY

MERGED_OUTPUT = "merged_result.csv"
ORDER = ["batch_seq", "row_seq"]
MODES = ["central", "local"]


def chunk_rows(stored: DataFrame, excluded: tuple[str, ...] = (MERGED_OUTPUT,)) -> DataFrame:
    """Rows as the chunk files hold them, without the excluded merged outputs."""
    return stored.filter(~file_name(F.col("chunk")).isin(list(excluded)))


def _nullify(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.withColumns({f: null_if_missing(F.col(f)) for f in fields})


def mode_rank(c: str = "mode"):
    """Central rows come before local rows when the two are combined."""
    return F.when(F.col(c) == "central", 0).otherwise(1)


def law_survivors(law_rows: DataFrame) -> DataFrame:
    """keep_last per (mode, item id), the stage a refresh must keep as state."""
    return keep_last(chunk_rows(law_rows), ["mode", item_key()], ORDER)


def consolidate_laws_ordered(law_rows: DataFrame) -> DataFrame:
    """One best record per law and mode, with the ordering columns kept."""
    best = best_record(law_survivors(law_rows), group=["mode"], order=ORDER)
    return _nullify(best.select("mode", *LAW_FIELDS, *ORDER), LAW_FIELDS)


def consolidate_laws(law_rows: DataFrame) -> DataFrame:
    return consolidate_laws_ordered(law_rows).select("mode", *LAW_FIELDS)


def last_relations(relation_rows: DataFrame) -> DataFrame:
    """Last edge per (mode, region, item, target, type), not numbered."""
    last = keep_last(chunk_rows(relation_rows), ["mode", *RELATION_KEY], ORDER)
    return last.select("mode", *RELATION_FIELDS, *ORDER)


def last_downloads(download_rows: DataFrame) -> DataFrame:
    """Last link per (mode, item, link), not numbered."""
    last = keep_last(chunk_rows(download_rows), ["mode", "item_id", "download_url"], ORDER)
    return last.select("mode", *DOWNLOAD_FIELDS, *ORDER)


def relation_edges(relation_rows: DataFrame) -> DataFrame:
    """The edges of both modes for reports that need no ids."""
    return _nullify(last_relations(relation_rows), RELATION_FIELDS).select(*RELATION_FIELDS)


def download_links(download_rows: DataFrame) -> DataFrame:
    """The attachment links of both modes, last per (region, item, link), for reports that need no ids."""
    links = _nullify(last_downloads(download_rows), DOWNLOAD_FIELDS).withColumn("_mode_rank", mode_rank())
    return keep_last(links, ["region_id", "item_id", "download_url"], ["_mode_rank", *ORDER]).select(*DOWNLOAD_FIELDS)


def consolidate_relations(relation_rows: DataFrame) -> DataFrame:
    """Last edge per (mode, region, item, target, type); ids 1..N per mode."""
    numbered = serial_ids(last_relations(relation_rows), ORDER, group=["mode"])
    return _nullify(numbered.select("mode", "id", *RELATION_FIELDS), RELATION_FIELDS)


def consolidate_downloads(download_rows: DataFrame) -> DataFrame:
    """Last link per (mode, item, link); ids 1..N per mode."""
    numbered = serial_ids(last_downloads(download_rows), ORDER, group=["mode"])
    return _nullify(numbered.select("mode", "id", *DOWNLOAD_FIELDS), DOWNLOAD_FIELDS)


def consolidate_directives(directive_rows: DataFrame) -> DataFrame:
    """Last row per exact doc_id; no completeness scoring."""
    last = keep_last(chunk_rows(directive_rows), ["doc_id"], ORDER)
    fields = [f for f in DIRECTIVE_FIELDS if f != "doc_id"]
    return _nullify(last.select(*DIRECTIVE_FIELDS), fields)


def combine_info(laws_ordered: DataFrame, order: Sequence[str] = ORDER) -> DataFrame:
    """Central then local rows; last per (region_id, item_id), so local wins.

    `laws_ordered` holds consolidated rows of both modes with the columns of
    `order`, which order rows within a mode.
    """
    ranked = laws_ordered.withColumn("_mode_rank", mode_rank())
    last = keep_last(ranked, ["region_id", "item_id"], ["_mode_rank", *order])
    return last.select(*LAW_FIELDS)


def combine_relations(relations: DataFrame) -> DataFrame:
    """Every edge of both modes, central first; ids continue across modes.

    The central count is one number, so the local ids are shifted by it
    instead of renumbering the whole table.
    """
    central = relations.filter(F.col("mode") == "central").agg(F.count(F.lit(1)).alias("_n_central"))
    shifted = relations.crossJoin(F.broadcast(central)).withColumn(
        "id", F.when(F.col("mode") == "central", F.col("id")).otherwise(F.col("id") + F.col("_n_central"))
    )
    return shifted.select("id", *RELATION_FIELDS)


def combine_downloads(downloads: DataFrame) -> DataFrame:
    """Last link per (region_id, item_id, download_url); survivors renumbered."""
    ranked = downloads.withColumn("_mode_rank", mode_rank())
    last = keep_last(ranked, ["region_id", "item_id", "download_url"], ["_mode_rank", "id"])
    numbered = serial_ids(
        last.withColumnRenamed("id", "_old_id").select("_mode_rank", "_old_id", *DOWNLOAD_FIELDS),
        ["_mode_rank", "_old_id"],
    )
    return numbered.select("id", *DOWNLOAD_FIELDS)


# ------------------------------------------------------------------ result SQL
# Plain-SQL statements of what the consolidation jobs return, over the input
# tables registered as views under their names.  Tests compare the jobs with them.


_LAW_COLS = _q.LAW_COLS
_NOT_MERGED = f"{_q.file_name('chunk')} <> 'merged_result.csv'"
_SCORE = " + ".join(
    f"(CASE WHEN {_q.missing(f)} THEN 0 ELSE 1 END)"
    for f in [
        "doc_code", "title", "doc_type", "issuer", "status", "issued_date", "effective_date",
        "signer_title", "signer", "scope", "item_id", "region_id", "url",
        "issued_date", "effective_date", "status", "issuer",
    ]
)

CHUNK_SCAN_SQL = f"""
SELECT row_seq, batch_seq, chunk, mode, {_LAW_COLS}
FROM law_rows WHERE {_NOT_MERGED}
"""

KEEP_LAST_SQL = f"""
SELECT row_seq, batch_seq, chunk, mode, {_LAW_COLS}
FROM law_rows WHERE {_NOT_MERGED}
QUALIFY row_number() OVER (PARTITION BY mode, coalesce(item_id, '') ORDER BY batch_seq DESC, row_seq DESC) = 1
"""


def best_record_sql(source: str) -> str:
    """Best-record SQL over any relation with the stored law row columns."""
    return f"""
WITH scored AS (
  SELECT *, {_q.match_key('doc_code')} AS code_key, {_q.match_key('title')} AS title_key,
         {_SCORE} AS score,
         length(coalesce(title, '-')) + length(coalesce(issuer, '-')) AS len_hint
  FROM ({source}) s
)
SELECT row_seq, batch_seq, chunk, mode, {_LAW_COLS} FROM scored
WHERE code_key IS NOT NULL AND title_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mode, code_key, title_key
                           ORDER BY score DESC, len_hint DESC, batch_seq DESC, row_seq DESC) = 1
UNION ALL
SELECT row_seq, batch_seq, chunk, mode, {_LAW_COLS} FROM scored
WHERE code_key IS NULL OR title_key IS NULL
"""


BEST_RECORD_SQL = best_record_sql(CHUNK_SCAN_SQL)

CONSOLIDATE_LAWS_ORDERED_SQL = f"""
SELECT mode, {_q.nullified(_q.LAW_FIELD_NAMES)}, batch_seq, row_seq
FROM ({best_record_sql(KEEP_LAST_SQL)}) b
"""

CONSOLIDATE_LAWS_SQL = f"SELECT mode, {_LAW_COLS} FROM ({CONSOLIDATE_LAWS_ORDERED_SQL}) c"

_REL = "region_id, item_id, new_doc_code, relation_item_id, relation_type"
CONSOLIDATE_RELATIONS_SQL = f"""
WITH last AS (
  SELECT * FROM relation_rows WHERE {_NOT_MERGED}
  QUALIFY row_number() OVER (PARTITION BY mode, region_id, item_id, relation_item_id, relation_type ORDER BY batch_seq DESC, row_seq DESC) = 1
)
SELECT mode, row_number() OVER (PARTITION BY mode ORDER BY batch_seq, row_seq) AS id,
       {_q.nullified(_REL.split(', '))}
FROM last
"""

_DL = "region_id, item_id, doc_code, download_url"
CONSOLIDATE_DOWNLOADS_SQL = f"""
WITH last AS (
  SELECT * FROM download_rows WHERE {_NOT_MERGED}
  QUALIFY row_number() OVER (PARTITION BY mode, item_id, download_url ORDER BY batch_seq DESC, row_seq DESC) = 1
)
SELECT mode, row_number() OVER (PARTITION BY mode ORDER BY batch_seq, row_seq) AS id,
       {_q.nullified(_DL.split(', '))}
FROM last
"""

CONSOLIDATE_DIRECTIVES_SQL = f"""
WITH last AS (
  SELECT * FROM directive_rows WHERE {_NOT_MERGED}
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch_seq DESC, row_seq DESC) = 1
)
SELECT doc_id, {_q.nullified(['doc_code', 'issued_date', 'effective_date', 'doc_type', 'issuer', 'signer', 'title', 'download_url', 'url'])}
FROM last
"""

COMBINE_INFO_SQL = f"""
SELECT {_LAW_COLS} FROM ({CONSOLIDATE_LAWS_ORDERED_SQL}) c
QUALIFY row_number() OVER (PARTITION BY region_id, item_id
          ORDER BY CASE WHEN mode = 'central' THEN 0 ELSE 1 END DESC, batch_seq DESC, row_seq DESC) = 1
"""

COMBINE_RELATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE WHEN mode = 'central' THEN 0 ELSE 1 END, id) AS id, {_REL}
FROM ({CONSOLIDATE_RELATIONS_SQL}) c
"""

COMBINE_DOWNLOADS_SQL = f"""
WITH ranked AS (
  SELECT *, CASE WHEN mode = 'central' THEN 0 ELSE 1 END AS mode_rank FROM ({CONSOLIDATE_DOWNLOADS_SQL}) c
), last AS (
  SELECT * FROM ranked
  QUALIFY row_number() OVER (PARTITION BY region_id, item_id, download_url ORDER BY mode_rank DESC, id DESC) = 1
)
SELECT row_number() OVER (ORDER BY mode_rank, id) AS id, {_DL} FROM last
"""

SERIAL_IDS_SQL = f"""
SELECT row_seq, row_number() OVER (ORDER BY batch_seq, row_seq) AS id
FROM relation_rows WHERE {_NOT_MERGED}
"""
