"""Full harvest: from captured listing and document pages to consolidated tables.

A harvest lists its targets from the listing pages, assembles each target
from its captured tabs, and consolidates: last row per item id in listing
order, then the best record per normalised (code, title).  Only the pages of
listed targets are parsed; the semi join that selects them runs before the
Arrow stage.

The write path (`run_*`) stores raw rows in chunks of ten listing pages,
partitioned so that a rerun overwrites exactly the partitions it produces,
then the consolidated tables and the failed-url ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat.operators import extract as ex
from lexcat.operators.dedup import best_record, item_key, keep_last
from lexcat.operators.ids import serial_ids
from lexcat.schemas import DIRECTIVE_FIELDS, DOWNLOAD_FIELDS, LAW_FIELDS, RELATION_FIELDS, RELATION_KEY
from lexcat.session import checkpoint_dir
from lexcat.sources.tables import by_folder, read_table

# Raw rows are written in chunks of this many listing pages.
PAGES_PER_CHUNK = 10
TARGET_ORDER = ["_region_pos", "_page_no", "_pos", "_list_url"]


def _ordered_targets(links: DataFrame, region_pos) -> DataFrame:
    return links.select(
        "url", "region_code",
        region_pos.alias("_region_pos"), F.col("page_no").alias("_page_no"),
        F.col("pos").alias("_pos"), F.col("list_url").alias("_list_url"),
    )


def central_targets(captures: DataFrame) -> DataFrame:
    links = ex.law_listing_links(captures).filter(F.col("source") == "central")
    return _ordered_targets(links, F.lit(0))


def local_targets(captures: DataFrame) -> DataFrame:
    """Listing links of every directory region, in directory order.

    A region listed twice is processed once, at its first position; listing
    pages match a region by code ignoring case.
    """
    directory = ex.region_directory(captures)
    regions = directory.groupBy(F.lower("region_code").alias("_rc")).agg(F.min("pos").alias("_region_pos"))
    links = ex.law_listing_links(captures).filter(F.col("source") == "local").withColumn(
        "_rc", F.lower("region_code")
    )
    joined = links.join(regions, "_rc")
    return _ordered_targets(joined, F.col("_region_pos"))


class LawHarvest:
    """One law harvest: targets in listing order, assembled and consolidated.

    Outputs are built on demand from one assembled row per target url, so a
    caller asking only for the catalogue pays for nothing else.
    """

    def __init__(self, captures: DataFrame, targets: DataFrame):
        # The listing targets are small and read by every output: parse the
        # listings once.
        checkpoint_dir(captures.sparkSession)
        self.targets = targets.checkpoint(eager=True)
        self.wanted = self.targets.select("url").distinct()
        # A harvest lists nearly every captured law, so the law pages are
        # parsed where they are read and only the small assembled rows meet
        # the targets; filtering the captures first would shuffle raw html.
        self.details = ex.LawDetails(captures)

    def persist(self) -> LawHarvest:
        self.details.laws = ex.with_law_info(self.details.laws).persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.details.laws.unpersist()

    def raw_info(self) -> DataFrame:
        """Info rows of accepted targets, one per listing occurrence."""
        return self.targets.join(self.details.info(), "url")

    def info(self) -> DataFrame:
        """keep_last on item id in listing order, then best_record."""
        last = keep_last(self.raw_info(), [item_key()], TARGET_ORDER)
        return best_record(last, group=[], order=TARGET_ORDER).select(*LAW_FIELDS, *TARGET_ORDER)

    def _first_seen(self) -> DataFrame:
        first = self.targets.groupBy("url").agg(F.min(F.struct(*TARGET_ORDER)).alias("_o"))
        return first.join(self.details.accepted(), "url", "left_semi")

    def relations(self) -> DataFrame:
        """Edges of accepted targets, last per edge key, ids 1..N."""
        edges = self.details.relations().join(self._first_seen(), "url")
        edges = keep_last(edges, RELATION_KEY, ["_o", "pos"]).select("_o", "pos", *RELATION_FIELDS)
        return serial_ids(edges, ["_o", "pos"]).select("id", *RELATION_FIELDS)

    def downloads(self) -> DataFrame:
        """Best-tier files of accepted targets, last per (item, link), ids 1..N."""
        codes = self.details.info().select("url", "doc_code")
        files = self.details.downloads().join(self._first_seen(), "url").join(codes, "url", "left").select(
            "_o", "pos", ex.region_of(F.col("url")).alias("region_id"),
            ex.law_item_key(F.col("url")).alias("item_id"), "doc_code", "download_url",
        )
        files = keep_last(files, ["item_id", "download_url"], ["_o", "pos"])
        return serial_ids(files.select("_o", "pos", *DOWNLOAD_FIELDS), ["_o", "pos"]).select("id", *DOWNLOAD_FIELDS)

    def failed(self) -> DataFrame:
        """Targets that were rejected or had no usable page to extract."""
        return self.wanted.join(self.details.accepted(), "url", "left_anti")


def central_law_harvest(captures: DataFrame) -> LawHarvest:
    central = captures.filter(F.col("source") == "central")
    return LawHarvest(central, central_targets(central))


def local_law_harvest(captures: DataFrame) -> LawHarvest:
    local = captures.filter(F.col("source") == "local")
    return LawHarvest(local, local_targets(local))


@dataclass
class DirectiveHarvest:
    raw_info: DataFrame
    info: DataFrame
    failed: DataFrame


def directive_harvest(captures: DataFrame) -> DirectiveHarvest:
    """Directive rows of every listed target, last per exact doc_id."""
    src = captures.filter(F.col("source") == "directive")
    links = ex.directive_listing_links(src)
    targets = _ordered_targets(links.withColumn("region_code", F.lit(None).cast("string")), F.lit(0))
    wanted = targets.select("url").distinct()
    rows = ex.directive_properties(src)
    raw = targets.join(rows, "url")
    last = keep_last(raw, ["doc_id"], TARGET_ORDER)
    failed = wanted.join(rows.select("url"), "url", "left_anti")
    return DirectiveHarvest(raw_info=raw, info=last.select(*DIRECTIVE_FIELDS, *TARGET_ORDER), failed=failed)


# ---------------------------------------------------------------- write path

def _chunk_col() -> F.Column:
    return F.floor((F.col("_page_no") - 1) / PAGES_PER_CHUNK).cast("int")


def write_raw_chunks(raw: DataFrame, path: str, fields: list[str]) -> None:
    """Raw rows partitioned by region and ten-page chunk.

    With dynamic partition overwrite a rerun replaces exactly the chunks it
    produces, so a harvest stopped midway and run again ends with the same
    files.
    """
    out = raw.select(
        F.coalesce(F.col("region_code"), F.lit("_")).alias("region"), _chunk_col().alias("chunk"),
        *TARGET_ORDER, *fields,
    )
    (
        by_folder(out, ["region", "chunk"]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("region", "chunk")
        .parquet(path)
    )


def run_law_harvest(spark: SparkSession, tables_dir: str, out_dir: str, mode: str) -> LawHarvest:
    """Harvest one mode ('central' or 'local') and write its tables."""
    captures = read_table(spark, tables_dir, "page_captures")
    h = (central_law_harvest(captures) if mode == "central" else local_law_harvest(captures)).persist()
    base = f"{out_dir.rstrip('/')}/{mode}"
    write_raw_chunks(h.raw_info(), f"{base}/raw_info", LAW_FIELDS)
    h.info().select(*LAW_FIELDS).write.mode("overwrite").parquet(f"{base}/law_info")
    h.relations().write.mode("overwrite").parquet(f"{base}/law_relation")
    h.downloads().write.mode("overwrite").parquet(f"{base}/law_download")
    h.failed().write.mode("overwrite").parquet(f"{base}/failed_urls")
    h.unpersist()
    return h


def run_directive_harvest(spark: SparkSession, tables_dir: str, out_dir: str) -> DirectiveHarvest:
    captures = read_table(spark, tables_dir, "page_captures").filter(F.col("source") == "directive")
    checkpoint_dir(spark)
    # Read by all three tables: parse the pages once.
    h = directive_harvest(ex.latest_pages_parsed(captures, ["directive_list"], ["directive_detail"]).checkpoint())
    base = f"{out_dir.rstrip('/')}/directive"
    write_raw_chunks(h.raw_info, f"{base}/raw_info", DIRECTIVE_FIELDS)
    h.info.select(*DIRECTIVE_FIELDS).write.mode("overwrite").parquet(f"{base}/directive_info")
    h.failed.write.mode("overwrite").parquet(f"{base}/failed_urls")
    return h
