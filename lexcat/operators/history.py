"""Change history of stored law rows: field revisions and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.functions import sqltext as _q
from lexcat.functions.text import null_if_missing, utrim
from lexcat.operators.dedup import item_key
from lexcat.operators.sequence import previous_values
from lexcat.schemas import LAW_FIELDS

ORDER = ["batch_seq", "row_seq"]
# Rows of one law are split into sub-buckets of this many row numbers
# within a batch, so a law key shared by many rows still spreads over tasks.
ROW_BUCKET = 1 << 14


def _law_buckets():
    return [F.col("batch_seq"), F.floor(F.col("row_seq") / ROW_BUCKET)]


def revision_history(chunk_rows: DataFrame) -> DataFrame:
    """First row of each (mode, item id) and every later row that changed a field."""
    norm = chunk_rows.select(
        "mode", "row_seq", "batch_seq",
        item_key().alias("_key"),
        F.col("item_id"),
        *[null_if_missing(F.col(f)).alias(f"_v_{f}") for f in LAW_FIELDS],
    )
    fields = [f"_v_{f}" for f in LAW_FIELDS]
    with_prev = previous_values(norm, ["mode", "_key"], ORDER, _law_buckets(), fields)
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_v_{f}").eqNullSafe(F.col(f"prev__v_{f}")), F.lit(f)) for f in LAW_FIELDS]),
        lambda x: x.isNotNull(),
    )
    out = with_prev.withColumn(
        "changed_fields",
        F.when(F.col("is_first"), F.array().cast("array<string>")).otherwise(changed),
    )
    return out.filter(F.col("is_first") | (F.size("changed_fields") > 0)).select(
        "mode", "item_id", "row_seq", "batch_seq", "is_first", "changed_fields"
    )


def status_transitions(chunk_rows: DataFrame) -> DataFrame:
    """Count consecutive status changes per law; missing statuses are skipped."""
    status = utrim(F.col("status"))
    rows = chunk_rows.select(
        "mode", "row_seq", "batch_seq", item_key().alias("_key"),
        F.when(null_if_missing(F.col("status")).isNotNull(), status).alias("status"),
    ).filter(F.col("status").isNotNull())
    with_prev = previous_values(rows, ["mode", "_key"], ORDER, _law_buckets(), ["status"])
    moves = with_prev.filter(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
    return moves.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("mode", "_key")).alias("n_laws"),
    )



# Result SQL of the history jobs (see `lexcat.functions.sqltext`).
_T = f"""
  SELECT mode, item_id AS stored_item_id, coalesce(item_id, '') AS k, row_seq, batch_seq,
         {_q.nullified(LAW_FIELDS)}
  FROM law_rows WHERE {_q.file_name('chunk')} <> 'merged_result.csv'
"""
_LAGS = ", ".join(
    f"lag({f}) OVER (PARTITION BY mode, k ORDER BY batch_seq, row_seq) AS p_{f}" for f in LAW_FIELDS
)
_DIFFS = ", ".join(f"CASE WHEN {f} IS DISTINCT FROM p_{f} THEN '{f}' END" for f in LAW_FIELDS)
REVISION_HISTORY_SQL = f"""
WITH t AS ({_T}),
w AS (SELECT *, row_number() OVER (PARTITION BY mode, k ORDER BY batch_seq, row_seq) AS rn, {_LAGS} FROM t),
c AS (SELECT *, list_filter([{_DIFFS}], lambda x: x IS NOT NULL) AS diffs FROM w)
SELECT mode, stored_item_id AS item_id, row_seq, batch_seq, rn = 1 AS is_first,
       CASE WHEN rn = 1 THEN []::VARCHAR[] ELSE diffs END AS changed_fields
FROM c WHERE rn = 1 OR len(diffs) > 0
"""

STATUS_TRANSITIONS_SQL = f"""
WITH t AS (
  SELECT mode, coalesce(item_id, '') AS k, batch_seq, row_seq, {_q.utrim('status')} AS s
  FROM law_rows
  WHERE {_q.file_name('chunk')} <> 'merged_result.csv' AND NOT {_q.missing('status')}
), w AS (
  SELECT *, lag(s) OVER (PARTITION BY mode, k ORDER BY batch_seq, row_seq) AS p FROM t
)
SELECT p AS from_status, s AS to_status, count(*) AS n, count(DISTINCT [mode, k]) AS n_laws
FROM w WHERE p IS NOT NULL AND p <> s GROUP BY p, s
"""
