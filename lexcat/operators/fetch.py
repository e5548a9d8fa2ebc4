"""The retry policy applied to the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.operators.sequence import running_count

# A fetch succeeds only when it succeeds within this many attempts.
MAX_ATTEMPTS = 4
ORDER = ["attempted_at", "attempt_id"]


def attempt_outcomes(fetch_log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per fetch: each attempt 1 starts a fetch of its url; later
    attempts join the latest started one.

    Fetch numbers are running counts of attempt-1 rows; the polled listing url
    holds a large share of the log, so the count runs per hour bucket and the
    buckets are stitched with a per-bucket summary.
    """
    rows = fetch_log.select("url", "attempt", "outcome", *ORDER)
    numbered = running_count(
        rows, ["url"], ORDER, [F.date_trunc("hour", F.col("attempted_at"))],
        F.col("attempt") == 1, "fetch_no",
    )
    fetches = numbered.groupBy("url", "fetch_no").agg(
        F.min("attempted_at").alias("started_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("outcome") == "ok", F.col("attempt"))).alias("first_ok_attempt"),
    )
    return fetches.select(
        "url", "started_at", "attempts", F.col("first_ok_attempt").cast("int").alias("first_ok_attempt"),
        F.when(F.col("first_ok_attempt") <= max_attempts, "ok").otherwise("failed").alias("outcome"),
    )


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def fetch_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Daily fetch volumes, failures, first-try successes and retries (UTC days)."""
    return (
        outcomes.groupBy(utc_day(F.col("started_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count(F.when(F.col("outcome") == "ok", 1)).alias("ok"),
            F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
            F.count(F.when(F.col("first_ok_attempt") == 1, 1)).alias("first_try_ok"),
            F.sum(F.col("attempts") - 1).cast("long").alias("retries"),
        )
    )


ATTEMPT_OUTCOMES_SQL = """
WITH t AS (
  SELECT *, sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY url ORDER BY attempted_at, attempt_id ROWS UNBOUNDED PRECEDING) AS f
  FROM fetch_log
), g AS (
  SELECT url, f, min(attempted_at) AS started_at, count(*) AS attempts,
         min(CASE WHEN outcome = 'ok' THEN attempt END) AS first_ok
  FROM t GROUP BY url, f
)
SELECT url, started_at, attempts, first_ok::INTEGER AS first_ok_attempt,
       CASE WHEN first_ok <= 4 THEN 'ok' ELSE 'failed' END AS outcome
FROM g
"""

FETCH_DAILY_OUTCOMES_SQL = f"""
SELECT CAST(started_at AS DATE) AS day, count(*) AS fetches,
       count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE first_ok_attempt = 1) AS first_try_ok,
       sum(attempts - 1) AS retries
FROM ({ATTEMPT_OUTCOMES_SQL}) o GROUP BY 1
"""
