"""Streaming jobs: latest captures, fetch outcomes, failure ledger, refreshes."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat import schemas
from lexcat.functions.text import utrim
from lexcat.operators import fetch
from lexcat.operators.captures import CAPTURE_COLS, newest_captures, usable
from lexcat.operators.extract import parse_captures
from lexcat.session import checkpoint_dir
from lexcat.sources.tables import by_folder

# Micro-batches in which the files that wait for a stream are taken.  Each batch
# also reads and writes state, so their number must not grow with the backlog.
BATCHES = 4


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of `tables_dir` read as a stream, in at most BATCHES micro-batches of whole files.

    A table stored as a folder of files streams that folder; a table stored
    as one file streams the matching file of `tables_dir`.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    fs, p = _fs(spark, path)
    waiting = fs.getContentSummary(p).getFileCount() if fs.exists(p) else 0
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", max(1, -(-waiting // BATCHES)))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_home(spark: SparkSession, name: str, home: str | None = None) -> str:
    """Folder for a stream's checkpoint and outputs (new per run unless given)."""
    if home:
        return home.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_version(spark: SparkSession, base: str, below: int = 1 << 62) -> str | None:
    """The newest `v=<batch>` folder under `base` older than batch `below`."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return None
    versions = [
        int(s.getPath().getName()[2:])
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith("v=") and int(s.getPath().getName()[2:]) < below
    ]
    return f"{base}/v={max(versions)}" if versions else None


def write_version(df: DataFrame, base: str, batch_id: int) -> None:
    """Write a batch's table under its own id: a rerun of the batch
    overwrites the same folder, so replays never duplicate rows."""
    df.write.mode("overwrite").parquet(f"{base}/v={batch_id}")


def drain(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------ latest captures

def run_latest_captures(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """The newest usable capture per (url, kind) of streamed captures.

    The result is also the state, one row per (url, kind): each micro-batch
    merges its captures into the newest version older than itself, so late
    rows never win and a repeated batch writes the same version.  Spark's own
    state store is not used, as each of its tasks reports on every partition
    to the driver, which grows with the square of their number.
    """
    base = stream_home(spark, "latest_captures", home)
    out = f"{base}/captures"
    captures = read_stream(spark, tables_dir, "page_captures")
    schema = captures.select("url", "kind", *CAPTURE_COLS).schema

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.filter(usable(F.col("html"))).select(*schema.names)
        write_version(newest_captures(read_latest(spark, out, schema, batch_id).unionByName(arrived)), out, batch_id)

    drain(captures.writeStream.foreachBatch(per_batch), f"{base}/progress")
    return read_latest(spark, out, schema)


def read_latest(spark: SparkSession, base: str, schema, below: int = 1 << 62) -> DataFrame:
    path = latest_version(spark, base, below)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------------ fetch outcomes

def run_fetch_outcomes(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """The retry policy over a streamed fetch log.

    Each micro-batch appends its attempts to a log table under its batch id,
    then recomputes the fetches of the urls it touched from their whole log
    and replaces those urls' rows in a new result version.  Outcomes of a
    url depend only on its own attempts, so any split into micro-batches
    ends with the same rows as the batch job.
    """
    base = stream_home(spark, "fetch_outcomes", home)
    log_dir, out = f"{base}/log", f"{base}/result"
    schema = schemas.FETCH_LOG

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
        touched = batch.select("url").distinct()
        log = spark.read.schema(schema).parquet(log_dir).join(touched, "url", "left_semi")
        fresh = fetch.attempt_outcomes(log)
        prev = latest_version(spark, out, batch_id)
        if prev is not None:
            kept = spark.read.parquet(prev).join(touched, "url", "left_anti")
            fresh = kept.unionByName(fresh)
        write_version(fresh, out, batch_id)

    stream = read_stream(spark, tables_dir, "fetch_log")
    drain(stream.writeStream.foreachBatch(per_batch), f"{base}/checkpoint")
    empty = spark.createDataFrame([], "url string, started_at timestamp, attempts bigint, first_ok_attempt int, outcome string")
    path = latest_version(spark, out)
    return spark.read.parquet(path) if path else empty


# ------------------------------------------------------------ failure ledger

def run_failure_ledger(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """The accumulated ledger: distinct (source, url) ever recorded.

    Each micro-batch adds its entries to the newest version older than itself,
    so a repeated batch writes the same version.
    """
    base = stream_home(spark, "failure_ledger", home)
    out, schema = f"{base}/entries", "source string, url string"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        failed = batch.filter(F.col("url").isNotNull() & (utrim(F.col("url")) != "")).select("source", "url")
        write_version(read_latest(spark, out, schema, batch_id).unionByName(failed).distinct(), out, batch_id)

    drain(read_stream(spark, tables_dir, "failed_links").writeStream.foreachBatch(per_batch), f"{base}/progress")
    return read_latest(spark, out, schema)


# ------------------------------------------------------------ refreshes

# Hash buckets of the capture state; a micro-batch rewrites only the
# buckets its captures fall into.
STATE_BUCKETS = 64


def _bucket_versions(spark: SparkSession, base: str, below: int) -> dict[int, str]:
    """For every state bucket, the folder of its newest version older than
    batch `below` (layout `base/v=<batch>/bucket=<n>`)."""
    fs, p = _fs(spark, base)
    newest: dict[int, int] = {}
    if fs.exists(p):
        for v in fs.listStatus(p):
            name = v.getPath().getName()
            if not (v.isDirectory() and name.startswith("v=")) or int(name[2:]) >= below:
                continue
            for b in fs.listStatus(v.getPath()):
                bname = b.getPath().getName()
                if b.isDirectory() and bname.startswith("bucket="):
                    k = int(bname[7:])
                    newest[k] = max(newest.get(k, -1), int(name[2:]))
    return {k: f"{base}/v={v}/bucket={k}" for k, v in newest.items()}


def read_capture_state(spark: SparkSession, base: str, below: int = 1 << 62) -> DataFrame:
    schema = parse_captures(spark.createDataFrame([], schemas.PAGE_CAPTURES)).schema
    paths = list(_bucket_versions(spark, base, below).values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_capture_state(
    spark: SparkSession,
    tables_dir: str,
    base: str,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Stream the captures into a table of the latest usable capture per
    (url, kind), parsed and without its html, and return it.

    The table is split into STATE_BUCKETS hash buckets of (url, kind), each
    versioned by batch id: a micro-batch merges its captures into the newest
    versions of the buckets it touches and writes only those under its own
    batch id, reading nothing written at or after it, so a replayed batch
    rewrites the same folders.  A late capture with an older fetch time
    never replaces a newer one, and the state does not depend on micro-batch
    boundaries.  `after_batch(state, batch_id)` runs on each new state.
    """
    out = f"{base}/pages"
    schema = read_capture_state(spark, out, -1).schema
    cols = schema.fieldNames()
    bucket = F.pmod(F.xxhash64("url", "kind"), F.lit(STATE_BUCKETS))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Parsed once here: the rows are read for their buckets and again for the merge.
        fresh = parse_captures(batch).select(*cols).withColumn("bucket", bucket).checkpoint()
        # At most STATE_BUCKETS values: a bounded list.
        touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        previous = _bucket_versions(spark, out, batch_id)
        prev_paths = [previous[b] for b in touched if b in previous]
        rows = fresh
        if prev_paths:
            prev = spark.read.schema(schema).parquet(*prev_paths).withColumn("bucket", bucket)
            rows = prev.unionByName(fresh)
        latest = rows.groupBy("url", "kind").agg(
            F.max_by(F.struct(*cols, "bucket"), F.struct("fetched_at", "capture_id")).alias("_c")
        ).select("_c.*")
        by_folder(latest, ["bucket"]).write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/v={batch_id}")
        if after_batch is not None:
            after_batch(read_capture_state(spark, out, batch_id + 1), batch_id)

    stream = read_stream(spark, tables_dir, "page_captures")
    drain(stream.writeStream.foreachBatch(per_batch), f"{base}/checkpoint")
    return read_capture_state(spark, out)


def run_refresh(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    refresh: Callable[[DataFrame, int, str], None],
    result_schema,
    home: str | None = None,
) -> DataFrame:
    """Refresh after every micro-batch over the capture state so far.

    `refresh(state, batch_id, home)` writes that batch's delta under its
    batch id, and the catalogue and the ledger as version `batch_id` under
    `home/catalogue` and `home/failed_links`.  A stopped stream goes on when it
    is started again with the same `home`.
    A refresh reads only the latest usable capture of each (url, kind), so
    the version written after the last batch equals a refresh over the whole
    capture table.
    """
    base = stream_home(spark, name, home)
    run_capture_state(spark, tables_dir, base, lambda state, bid: refresh(state, bid, base))
    return read_latest(spark, f"{base}/catalogue", result_schema)
