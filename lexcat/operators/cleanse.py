"""Per-row cleansing of stored law rows: dates, matching keys, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.functions import sqltext as _q
from lexcat.functions.dates import iso_date, normalized_law_date
from lexcat.operators.dedup import completeness, with_match_keys


def normalize_dates(law_rows: DataFrame) -> DataFrame:
    """ISO text for d/m/yyyy dates, other text trimmed, missing as NULL, plus
    the calendar dates of valid ISO text."""
    out = law_rows.select(
        "row_seq",
        normalized_law_date(F.col("issued_date")).alias("issued_date"),
        normalized_law_date(F.col("effective_date")).alias("effective_date"),
    )
    return out.withColumn("issued_on", iso_date(F.col("issued_date"))).withColumn(
        "effective_on", iso_date(F.col("effective_date"))
    )


def match_keys(law_rows: DataFrame) -> DataFrame:
    return with_match_keys(law_rows).select("row_seq", "code_key", "title_key", "matchable")


def completeness_score(law_rows: DataFrame) -> DataFrame:
    return completeness(law_rows).select("row_seq", "score", "len_hint")


# Result SQL of the cleansing jobs (see `lexcat.functions.sqltext`).

NORMALIZE_DATES_SQL = f"""
WITH t AS (
  SELECT row_seq,
    CASE WHEN {_q.missing('issued_date')} THEN NULL ELSE {_q.law_date(_q.utrim('issued_date'))} END AS issued_date,
    CASE WHEN {_q.missing('effective_date')} THEN NULL ELSE {_q.law_date(_q.utrim('effective_date'))} END AS effective_date
  FROM law_rows
)
SELECT row_seq, issued_date, effective_date,
       {_q.iso_date('issued_date')} AS issued_on, {_q.iso_date('effective_date')} AS effective_on
FROM t
"""

MATCH_KEYS_SQL = f"""
SELECT row_seq, {_q.match_key('doc_code')} AS code_key, {_q.match_key('title')} AS title_key,
       ({_q.match_key('doc_code')}) IS NOT NULL AND ({_q.match_key('title')}) IS NOT NULL AS matchable
FROM law_rows
"""

_SCORED = [
    "doc_code", "title", "doc_type", "issuer", "status", "issued_date", "effective_date",
    "signer_title", "signer", "scope", "item_id", "region_id", "url",
    "issued_date", "effective_date", "status", "issuer",
]
COMPLETENESS_SCORE_SQL = f"""
SELECT row_seq,
  ({' + '.join(f"(CASE WHEN {_q.missing(f)} THEN 0 ELSE 1 END)" for f in _SCORED)})::INTEGER AS score,
  (length(coalesce(title, '-')) + length(coalesce(issuer, '-')))::INTEGER AS len_hint
FROM law_rows
"""
