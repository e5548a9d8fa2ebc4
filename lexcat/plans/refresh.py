"""Incremental refresh of the stored catalogue.

A refresh lists the newest listing pages, keeps the links whose url is not
stored yet, adds the urls that failed before, assembles those documents and
appends them as a delta batch; the catalogue is then consolidated over the
stored rows plus the delta, the delta counting as written last.

Known urls are removed with an anti join before any page is parsed, and
only the pages of frontier urls reach the Arrow stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat.operators import extract as ex
from lexcat.operators import frontier as fr
from lexcat.operators.ids import serial_ids
from lexcat.plans import consolidate as cons
from lexcat.schemas import DIRECTIVE_FIELDS, DOWNLOAD_FIELDS, LAW_FIELDS, LAW_ROWS, RELATION_FIELDS, TABLES
from lexcat.session import checkpoint_dir
from lexcat.sources.tables import by_folder, optional_table, path_exists, read_table

DELTA_CHUNK = "updated_result.csv"
FRONTIER_ORDER = ["_listed", "_page_no", "_pos", "_list_url", "url"]


@dataclass
class Inputs:
    captures: DataFrame
    law_rows: DataFrame
    directive_rows: DataFrame
    failed_links: DataFrame
    # Largest stored (batch_seq, row_seq) of laws and of directives, when the
    # stored rows given are a reduced state rather than everything stored.
    law_base: DataFrame | None = None
    directive_base: DataFrame | None = None
    relation_rows: DataFrame | None = None
    download_rows: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_seq: int | None = None) -> Inputs:
        """The stored tables; with `out_dir`, also what earlier refreshes wrote there.

        Deltas of earlier batches count as stored rows, and the last ledger
        takes the place of `failed_links`.  Nothing of `batch_seq` or a later
        batch is read, so that a repeated batch starts from the same state.
        """
        names = ["law_rows", "directive_rows", "relation_rows", "download_rows", "failed_links"]
        tables = {name: optional_table(spark, tables_dir, name) for name in names}
        if out_dir is not None:
            tables = with_earlier_runs(spark, tables, out_dir, batch_seq)
        return cls(captures=read_table(spark, tables_dir, "page_captures"), **tables)


def with_earlier_runs(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, batch_seq: int | None) -> dict[str, DataFrame]:
    """Stored `tables` with the deltas that refreshes before `batch_seq` wrote to `out_dir`.

    Each source's last ledger there takes the place of its `failed_links`.
    """
    found = {
        name: rows.unionByName(written_before(spark, f"{out_dir}/{name}_delta", name, batch_seq))
        for name, rows in tables.items() if name != "failed_links"
    }
    ledgers = written_before(spark, f"{out_dir}/failed_links", "failed_links", batch_seq)
    last = ledgers.groupBy("source").agg(F.max("batch_seq").alias("batch_seq"))
    kept = tables["failed_links"].join(last, "source", "left_anti")
    return found | {"failed_links": kept.unionByName(ledgers.join(last, ["source", "batch_seq"], "left_semi"))}


def written_before(spark: SparkSession, path: str, name: str, batch_seq: int | None) -> DataFrame:
    """Rows that earlier refreshes wrote to `path`, a table like `name` partitioned by batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLES[name])
    rows = spark.read.schema(TABLES[name]).parquet(path).select(*TABLES[name].fieldNames())
    return rows if batch_seq is None else rows.filter(F.col("batch_seq") < batch_seq)


def order_base(stored: DataFrame) -> DataFrame:
    """One row: the largest stored batch_seq (0 when none) and row_seq."""
    return stored.agg(
        F.coalesce(F.max("batch_seq"), F.lit(0)).alias("_max_batch"),
        F.coalesce(F.max("row_seq"), F.lit(-1)).alias("_max_row"),
    )


def next_batch(inp: Inputs) -> int:
    """The batch id after all stored ones, of laws and of directives."""
    return 1 + max(order_base(rows).first()["_max_batch"] for rows in (inp.law_rows, inp.directive_rows))


def ordered_frontier(new: DataFrame, failed_links: DataFrame, sources: list[str]) -> DataFrame:
    """The frontier of the given sources with a deterministic order: listed
    urls in listing order first, then failed urls that were not listed, by url."""
    new = new.filter(F.col("source").isin(sources))
    frontier = fr.retry_frontier(new, failed_links.filter(F.col("source").isin(sources)))
    first = new.groupBy("source", "url").agg(F.min(F.struct("page_no", "pos", "list_url")).alias("_first"))
    joined = frontier.join(first, ["source", "url"], "left")
    return joined.select(
        "source", "url",
        F.col("_first").isNull().cast("int").alias("_listed"),
        F.col("_first.page_no").alias("_page_no"), F.col("_first.pos").alias("_pos"),
        F.col("_first.list_url").alias("_list_url"),
    )


@dataclass
class LawRefresh:
    frontier: DataFrame
    delta: DataFrame
    catalogue: DataFrame
    failed: DataFrame
    accepted: DataFrame
    details: ex.LawDetails
    # One row with the delta's batch_seq.
    batch: DataFrame


def _listing(captures: DataFrame) -> DataFrame:
    newest = fr.newest_listing_captures(captures)
    return fr.all_listing_links(ex.law_listing_links(newest), ex.directive_listing_links(newest))


def law_refresh(inp: Inputs, modes: tuple[str, ...] = ("central", "local"), batch_seq: int | None = None) -> LawRefresh:
    """Refresh the law catalogue of the given modes from the newest pages and
    the ledger.  All modes share one listing parse, one assembly of the
    frontier laws and one consolidation (which groups by mode)."""
    checkpoint_dir(inp.captures.sparkSession)
    stored = cons.consolidate_laws(inp.law_rows)
    newest = fr.newest_pages(_listing(inp.captures))
    new = fr.new_urls(newest, stored, cons.consolidate_directives(inp.directive_rows))
    # The frontier is small and read by several branches: compute it once.
    frontier = ordered_frontier(new, inp.failed_links, list(modes)).checkpoint(eager=True)

    wanted = frontier.select("url").distinct()
    # Read by the info rows, edges, attachments and the ledger: parse the pages once.
    details = ex.LawDetails(None, ex.assemble_laws(inp.captures.join(wanted, "url", "left_semi")).checkpoint())
    accepted = details.accepted()
    rows = frontier.join(details.info(), "url").select(
        F.col("source").alias("mode"), *LAW_FIELDS
    )
    base = inp.law_base if inp.law_base is not None else order_base(inp.law_rows)
    # Delta rows continue the stored row numbering by url, modes one after another.
    numbered = serial_ids(rows.withColumn("_m", F.array_position(F.array(*[F.lit(m) for m in modes]), F.col("mode"))),
                          ["_m", "url"], name="_n")
    batch = F.col("_max_batch") + 1 if batch_seq is None else F.lit(batch_seq).cast("long")
    delta = numbered.crossJoin(F.broadcast(base)).select(
        (F.col("_max_row") + F.col("_n")).cast("long").alias("row_seq"),
        batch.cast("long").alias("batch_seq"),
        F.concat(F.col("mode"), F.lit(f"/{DELTA_CHUNK}")).alias("chunk"),
        "mode",
        *LAW_FIELDS,
    )
    mode_rows = inp.law_rows.filter(F.col("mode").isin(list(modes))).select(*LAW_ROWS.fieldNames())
    catalogue = cons.consolidate_laws_ordered(mode_rows.unionByName(delta))
    failed = frontier.select("source", "url").join(accepted, "url", "left_anti")
    return LawRefresh(
        frontier=frontier, delta=delta, catalogue=catalogue, failed=failed, accepted=accepted,
        details=details, batch=base.select(batch.alias("batch_seq")),
    )


@dataclass
class LinkRefresh:
    delta: DataFrame
    catalogue: DataFrame


# Stands for the delta's batch where rows are ordered: the delta counts as written last.
LAST_BATCH = (1 << 63) - 1


def _link_delta(laws: LawRefresh, rows: DataFrame, stored: DataFrame, fields: list[str]) -> DataFrame:
    """`rows(url, pos, ...)` of the accepted laws as a delta after the `stored` rows, per mode by url and place."""
    modes = laws.frontier.select(F.col("source").alias("mode"), "url").distinct()
    new = modes.join(laws.accepted, "url", "left_semi").join(rows, "url")
    numbered = serial_ids(new.select("mode", "url", "pos", *fields), ["mode", "url", "pos"])
    return numbered.crossJoin(F.broadcast(order_base(stored).select("_max_row"))).crossJoin(F.broadcast(laws.batch)).select(
        (F.col("_max_row") + F.col("id")).alias("row_seq"), "batch_seq",
        F.concat("mode", F.lit(f"/{DELTA_CHUNK}")).alias("chunk"), "mode", "id", *fields,
    )


def relation_refresh(inp: Inputs, laws: LawRefresh) -> LinkRefresh:
    """Add the edges of the laws that a refresh accepted; stored edges stay."""
    delta = _link_delta(laws, laws.details.relations(), inp.relation_rows, RELATION_FIELDS)
    written = inp.relation_rows.unionByName(delta.withColumn("batch_seq", F.lit(LAST_BATCH)))
    return LinkRefresh(delta, cons.consolidate_relations(written))


def attachment_refresh(inp: Inputs, laws: LawRefresh) -> LinkRefresh:
    """Add the best attachments of the laws that a refresh accepted; stored links stay."""
    links = laws.details.downloads().join(laws.details.info().select("url", "region_id", "item_id", "doc_code"), "url")
    delta = _link_delta(laws, links, inp.download_rows, DOWNLOAD_FIELDS)
    written = inp.download_rows.unionByName(delta.withColumn("batch_seq", F.lit(LAST_BATCH)))
    return LinkRefresh(delta, cons.consolidate_downloads(written))


@dataclass
class DirectiveRefresh:
    frontier: DataFrame
    delta: DataFrame
    catalogue: DataFrame
    failed: DataFrame
    extracted: DataFrame
    # One row with the delta's batch_seq.
    batch: DataFrame


def directive_refresh(inp: Inputs, batch_seq: int | None = None) -> DirectiveRefresh:
    checkpoint_dir(inp.captures.sparkSession)
    stored = cons.consolidate_directives(inp.directive_rows)
    newest = fr.newest_pages(_listing(inp.captures))
    new = fr.new_urls(newest, cons.consolidate_laws(inp.law_rows), stored)
    frontier = ordered_frontier(new, inp.failed_links, ["directive"]).checkpoint(eager=True)
    wanted = frontier.select("url")
    extracted = ex.directive_properties(inp.captures.join(wanted, "url", "left_semi"))
    rows = frontier.join(extracted, "url").select(*FRONTIER_ORDER, *[f for f in DIRECTIVE_FIELDS if f != "url"])
    base = inp.directive_base if inp.directive_base is not None else order_base(inp.directive_rows)
    numbered = serial_ids(rows, FRONTIER_ORDER, name="_n")
    batch = F.col("_max_batch") + 1 if batch_seq is None else F.lit(batch_seq).cast("long")
    delta = numbered.crossJoin(F.broadcast(base)).select(
        (F.col("_max_row") + F.col("_n")).cast("long").alias("row_seq"),
        batch.cast("long").alias("batch_seq"),
        F.concat(F.lit("directive/update_"), F.lpad(batch.cast("string"), 6, "0"), F.lit(".csv")).alias("chunk"),
        *DIRECTIVE_FIELDS,
    )
    catalogue = cons.consolidate_directives(inp.directive_rows.unionByName(delta))
    failed = frontier.select("url").join(extracted.select("url"), "url", "left_anti")
    return DirectiveRefresh(
        frontier=frontier, delta=delta, catalogue=catalogue, failed=failed, extracted=extracted,
        batch=base.select(batch.cast("long").alias("batch_seq")),
    )


# ---------------------------------------------------------------- write path

def write_delta(delta: DataFrame, path: str, partitions: Sequence[str] = ("batch_seq",)) -> None:
    """Append a refresh delta under its batch id.

    The write replaces only the batch partition it produces, so rerunning
    the same batch leaves the table unchanged; an empty delta writes no
    partition at all.
    """
    (
        by_folder(delta, partitions).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def replace_ledger(failed: DataFrame, previous: DataFrame) -> DataFrame:
    """This run's failures; the previous ledger when nothing failed.

    The emptiness test is an anti join against at most one row of the new
    failures, so the choice is made inside the plan, not on the driver.
    """
    now = failed.select("url").distinct()
    probe = now.limit(1).select(F.lit(1).alias("_any"))
    kept = previous.select("url").join(probe, how="left_anti")
    return now.unionByName(kept)


def refreshed_ledger(laws: LawRefresh, previous: DataFrame, modes: Sequence[str] = ("central", "local")) -> DataFrame:
    """The (source, url) ledger of the law modes after a refresh."""
    parts = [
        replace_ledger(laws.failed.filter(F.col("source") == m), previous.filter(F.col("source") == m)).select(F.lit(m).alias("source"), "url")
        for m in modes
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def write_ledger(failed: DataFrame, previous: DataFrame, source: str, batch: DataFrame, path: str) -> None:
    """Write a source's ledger after a run under the run's batch id."""
    urls = replace_ledger(failed, previous.filter(F.col("source") == source))
    rows = urls.withColumns({"source": F.lit(source), "recorded_at": F.current_timestamp()}).crossJoin(F.broadcast(batch))
    write_delta(rows, path, ["batch_seq", "source"])


def run_law_refresh(spark: SparkSession, tables_dir: str, out_dir: str, batch_seq: int | None = None) -> LawRefresh:
    """Refresh both law modes on top of all earlier refreshes written to `out_dir`.

    Writes the new info rows, edges and attachments under their batch id
    (rerunning a batch replaces them), each mode's ledger of failed urls under
    the same id, the refreshed tables, and the success report.
    """
    base = out_dir.rstrip("/")
    inp = Inputs.read(spark, tables_dir, base, batch_seq)
    r = law_refresh(inp, batch_seq=batch_seq)
    relations, attachments = relation_refresh(inp, r), attachment_refresh(inp, r)
    r.catalogue.select("mode", *LAW_FIELDS).write.mode("overwrite").partitionBy("mode").parquet(f"{base}/law_info")
    relations.catalogue.write.mode("overwrite").partitionBy("mode").parquet(f"{base}/law_relation")
    attachments.catalogue.write.mode("overwrite").partitionBy("mode").parquet(f"{base}/law_download")
    write_law_run(inp, r, relations.delta, attachments.delta, base)
    return r


def write_law_run(inp: Inputs, r: LawRefresh, relations: DataFrame, attachments: DataFrame, base: str) -> None:
    """Write a refresh's success report, ledgers and deltas below `base`, all under its batch id.

    The law delta comes last: it marks the batch as done.
    """
    successes = r.frontier.join(r.accepted, "url", "left_semi").select("source", "url")
    stats = fr.refresh_stats(r.frontier.select("source", "url"), successes, inp.captures.sparkSession).filter("source != 'directive'")
    write_delta(stats.crossJoin(F.broadcast(r.batch)), f"{base}/law_refresh_stats")
    ledger = refreshed_ledger(r, inp.failed_links).withColumn("recorded_at", F.current_timestamp())
    write_delta(ledger.crossJoin(F.broadcast(r.batch)), f"{base}/failed_links", ["batch_seq", "source"])
    write_delta(relations, f"{base}/relation_rows_delta")
    write_delta(attachments, f"{base}/download_rows_delta")
    write_delta(r.delta, f"{base}/law_rows_delta")


def run_directive_refresh(spark: SparkSession, tables_dir: str, out_dir: str, batch_seq: int | None = None) -> DirectiveRefresh:
    """Refresh the directives on top of all earlier refreshes written to `out_dir`."""
    base = out_dir.rstrip("/")
    inp = Inputs.read(spark, tables_dir, base, batch_seq)
    r = directive_refresh(inp, batch_seq=batch_seq)
    r.catalogue.write.mode("overwrite").parquet(f"{base}/directive_info")
    successes = r.extracted.select(F.lit("directive").alias("source"), "url")
    fr.refresh_stats(r.frontier.select("source", "url"), successes, spark).filter("source = 'directive'").write.mode(
        "overwrite").parquet(f"{base}/directive_refresh_stats")
    write_ledger(r.failed, inp.failed_links, "directive", r.batch, f"{base}/failed_links")
    write_delta(r.delta, f"{base}/directive_rows_delta")
    return r
