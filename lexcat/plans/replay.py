"""Replay a series of refreshes, each building on the new laws and failed urls of those before.

What a refresh can read changes only when a page is captured again, so all
pages are parsed and assembled once, with the batches for which each version
was the newest.  The runs themselves, which depend on each other, then only
compare urls and keys and write what they found; the laws' other fields are
added at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lexcat.functions.text import null_if_missing
from lexcat.operators import extract as ex
from lexcat.operators import frontier as fr
from lexcat.operators.dedup import best_record, scored
from lexcat.operators.ids import serial_ids
from lexcat.plans import consolidate as cons
from lexcat.plans import refresh as rf
from lexcat.schemas import DOWNLOAD_FIELDS, LAW_FIELDS, LAW_KINDS, RELATION_FIELDS, TABLES
from lexcat.sources.tables import optional_table, path_exists, read_table, table_path, written_once

INTERVAL = ["since", "until"]
# What decides which stored row of a law survives.
KEYS = {
    "url": "string", "item_id": "string", "code_key": "string", "title_key": "string", "matchable": "boolean", "score": "int", "len_hint": "int",
}
RUN_ROWS = ", ".join(["batch_seq long", "source string", "accepted boolean", "has_row boolean", *(f"{c} {kind}" for c, kind in KEYS.items())])


def first_reader(fetched_at: str, calendar: list[Row]) -> Column:
    """The first refresh of `calendar` that can read a page: it began no later than the next refresh."""
    later = F.array(*[F.lit(b["started_at"]) for b in calendar[1:]])
    return F.get(F.array(*[F.lit(b["batch_seq"]) for b in calendar]), F.size(F.filter(later, lambda start: start <= F.col(fetched_at))))


def _until_next(rows: DataFrame) -> DataFrame:
    """`rows(url, since)` with `until`, the batch from which a newer version of the url is read (NULL: none)."""
    return rows.withColumn("until", F.lead("since").over(Window.partitionBy("url").orderBy("since")))


def read_by(rows: DataFrame, batch: int) -> DataFrame:
    """The versions that a batch reads."""
    return rows.filter((F.col("since") <= batch) & (F.col("until").isNull() | (F.col("until") > batch))).drop(*INTERVAL)


def listed_urls(pages: DataFrame) -> DataFrame:
    """(source, url, since, until): when the newest listing pages of laws linked to each url."""
    listings = pages.filter((F.col("kind") == "law_list") & (F.col("page_no") <= fr.NEWEST_PAGES))
    # A url polled all year has one version per batch, chosen before rows of a url meet.
    newest = listings.groupBy("url", "since").agg(
        F.max_by(F.struct("source", "region_code", "page_no", "page"), F.struct("fetched_at", "capture_id")).alias("_c")
    ).select("url", "since", "_c.*")
    return ex.law_links(_until_next(newest), INTERVAL).select("source", "url", *INTERVAL).distinct()


def law_versions(pages: DataFrame) -> DataFrame:
    """Every law url with its tabs and info row, for the batches from `since` until before `until`."""
    tabs = ex.assemble_laws(pages.filter(F.col("kind").isin(LAW_KINDS)), ["url", "since"])
    so_far = Window.partitionBy("url").orderBy("since")
    filled = tabs.select("url", "since", *[F.last(t, ignorenulls=True).over(so_far).alias(t) for t in ("text", "props", "rel")])
    return ex.with_law_info(_until_next(filled))


def _last_ledger(runs: DataFrame, first: DataFrame) -> DataFrame:
    """The failed (source, url) that the last run of each source with failures left, else those stored at first."""
    failed = runs.filter("NOT accepted")
    last = failed.groupBy("source").agg(F.max("batch_seq").alias("batch_seq"))
    return first.select("source", "url").join(last, "source", "left_anti").unionByName(
        failed.join(last, ["source", "batch_seq"], "left_semi").select("source", "url")
    )


def _all_rows(first: DataFrame, added: DataFrame, fields: list[str]) -> DataFrame:
    """Law rows stored at first, then those that runs `added` in url order, with `fields`."""
    place = ["row_seq", "batch_seq", "chunk", "mode"]
    stored = first.withColumn("row_seq", F.struct("row_seq", F.lit("").alias("url"))).select(*place, *fields)
    return stored.unionByName(added.filter("accepted AND has_row").select(
        F.struct(F.lit(0).cast("long").alias("row_seq"), "url").alias("row_seq"), "batch_seq",
        F.concat("source", F.lit(f"/{rf.DELTA_CHUNK}")).alias("chunk"), F.col("source").alias("mode"), *fields,
    ))


def stored_urls(first: DataFrame, runs: DataFrame) -> DataFrame:
    """(source, url) of the consolidated laws, from the keys of their rows."""
    kept = best_record(cons.law_survivors(_all_rows(first, runs, list(KEYS))), group=["mode"], order=cons.ORDER)
    return kept.select(F.col("mode").alias("source"), null_if_missing(F.col("url")).alias("url"))


def _read_in_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """The version of each accepted law that its run read, with `batch_seq` and `source`."""
    accepted = runs.filter("accepted").select("batch_seq", "source", "url")
    return versions.join(accepted, "url").filter("since <= batch_seq AND (until IS NULL OR until > batch_seq)")


def replay_refreshes(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The law catalogue of both modes after every refresh that `batches` lists.

    Starts from what the first batch stored.  Each later batch reads the pages
    fetched before the next one began.  Its result is written under its id, so
    that the next run reads files and no plan grows with their number; a replay
    that stopped goes on there when it is started again with the same
    `out_dir`.  At the end the deltas of laws, edges and attachments, the
    ledgers of failed urls and the success reports are written by batch.
    Returns the consolidated laws with the batch of each row.
    """
    base = out_dir.rstrip("/")
    # One row per run: a calendar.
    calendar = spark.read.parquet(table_path(tables_dir, "batches")).orderBy("batch_seq").collect()
    start = F.col("batch_seq") == (calendar[0]["batch_seq"] if calendar else None)
    laws, failed = [optional_table(spark, tables_dir, t).filter(start) for t in ("law_rows", "failed_links")]
    refreshes = calendar[1:]
    versions = None
    if refreshes:
        parsed = ex.parse_captures(read_table(spark, tables_dir, "page_captures").filter(F.col("source").isin(fr.LAW_SOURCES)))
        pages = written_once(parsed.withColumn("since", first_reader("fetched_at", refreshes)), f"{base}/pages")
        listed = written_once(listed_urls(pages), f"{base}/listed")
        versions = written_once(law_versions(pages), f"{base}/versions")
        # Every run compares these again.
        keys = written_once(scored(versions).select("accepted", "has_row", *INTERVAL, *KEYS), f"{base}/keys")
        first = written_once(scored(cons.law_survivors(laws)).select(*cons.ORDER, "chunk", "mode", *KEYS), f"{base}/first")
    for batch in refreshes:
        number = batch["batch_seq"]
        if path_exists(spark, f"{base}/runs/batch={number}/_SUCCESS"):
            continue
        runs = read_runs(spark, base).filter(F.col("batch_seq") < number)
        new = read_by(listed, number).join(stored_urls(first, runs), ["source", "url"], "left_anti")
        frontier = fr.retry_frontier(new, _last_ledger(runs, failed).filter(F.col("source").isin(fr.LAW_SOURCES)))
        found = frontier.join(read_by(keys, number), "url", "left")
        found.select(
            F.lit(number).cast("long").alias("batch_seq"), "source", F.coalesce("accepted", F.lit(False)).alias("accepted"),
            F.coalesce("has_row", F.lit(False)).alias("has_row"), *KEYS,
        ).write.mode("overwrite").parquet(f"{base}/runs/batch={number}")
    runs = read_runs(spark, base)
    if not refreshes:
        return cons.consolidate_laws_ordered(laws).select("mode", "batch_seq", *LAW_FIELDS)
    write_reports(spark, tables_dir, runs, versions, base)
    rows = _all_rows(laws, _read_in_runs(versions, runs), LAW_FIELDS)
    return cons.consolidate_laws_ordered(rows).select("mode", "batch_seq", *LAW_FIELDS)


def read_runs(spark: SparkSession, base: str) -> DataFrame:
    """What the runs so far found: one row per url they tried."""
    if not path_exists(spark, f"{base}/runs"):
        return spark.createDataFrame([], RUN_ROWS)
    return spark.read.schema(RUN_ROWS).option("recursiveFileLookup", True).parquet(f"{base}/runs")


def write_reports(spark: SparkSession, tables_dir: str, runs: DataFrame, versions: DataFrame, base: str) -> None:
    """The runs' deltas, ledgers and success reports, partitioned by batch."""

    def write_rows(rows: DataFrame, table: str, order: list[str]) -> None:
        last = rf.order_base(optional_table(spark, tables_dir, table)).select("_max_row")
        numbered = serial_ids(rows, ["batch_seq", "mode", *order], name="_n").crossJoin(F.broadcast(last))
        placed = numbered.withColumns({
            "row_seq": F.col("_max_row") + F.col("_n"), "id": F.col("_n"), "chunk": F.concat("mode", F.lit(f"/{rf.DELTA_CHUNK}")),
        })
        rf.write_delta(placed.select(*TABLES[table].fieldNames()), f"{base}/{table}_delta")

    read = _read_in_runs(versions, runs).withColumnRenamed("source", "mode")
    run = ["batch_seq", "mode"]
    write_rows(read.filter("has_row").select(*run, *LAW_FIELDS), "law_rows", ["url"])
    edges = ex.edge_rows(read.filter("rel IS NOT NULL"), "rel.page", F.when(F.col("has_row"), F.col("doc_code")), run)
    write_rows(edges.select(*run, "url", "pos", *RELATION_FIELDS), "relation_rows", ["url", "pos"])
    law = [c for c in DOWNLOAD_FIELDS if c != "download_url"]
    files = ex.best_attachment_tier(ex.attachment_rows(read.filter("props IS NOT NULL AND has_row"), "props.page", [*run, *law]), [*run, *law])
    write_rows(files.select(*run, "url", "pos", *DOWNLOAD_FIELDS), "download_rows", ["url", "pos"])
    # A run without failures leaves its source's ledger as it was, and writes none.
    rf.write_delta(runs.filter("NOT accepted").select("batch_seq", "source", "url"), f"{base}/failed_links", ["batch_seq", "source"])
    counts = runs.groupBy("batch_seq", "source").agg(F.count(F.lit(1)).alias("targets"), F.count_if("accepted").alias("successes"))
    share = fr.share_in_tenths(F.col("successes"), F.col("targets")) / 10.0
    rf.write_delta(counts.withColumn("success_pct", share), f"{base}/law_refresh_stats")
