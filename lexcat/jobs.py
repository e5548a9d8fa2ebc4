"""Catalogue jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(`<folder>/<table>.parquet`) and returns a DataFrame; nothing is collected.
The jobs compose the operators in `lexcat.operators` and the plans in
`lexcat.plans`; they are what a scheduler or notebook calls.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexcat.operators import captures as cap
from lexcat.operators import changes, cleanse, fetch, history, ledger, reports
from lexcat.functions.text import nfc, squish
from lexcat.operators import extract as ex
from lexcat.operators import graph, learn
from lexcat.operators import similarity as sim
from lexcat.operators import frontier as fr
from lexcat.operators.dedup import best_record as _best_record
from lexcat.operators.ids import serial_ids as _serial_ids
from lexcat.plans import consolidate as cons
from lexcat.plans import coverage as cov
from lexcat.plans import harvest as hv
from lexcat.plans import publish as pub
from lexcat.plans import refresh as rf
from lexcat.plans import replay, runs
from lexcat import schemas
from lexcat.schemas import DIRECTIVE_FIELDS, LAW_FIELDS
from lexcat.session import checkpoint_dir
from lexcat.sources.chunks import read_stored_chunks
from lexcat.sources.tables import optional_table, read_table, table_path, written_once
from lexcat.streaming import streams as st

LAW_ROW_COLS = ["row_seq", "batch_seq", "chunk", "mode", *LAW_FIELDS]


# ---------------------------------------------------------------- stored rows

def chunk_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored law rows as their chunk files hold them, older merged outputs left out."""
    return cons.chunk_rows(read_table(spark, tables_dir, "law_rows")).select(*LAW_ROW_COLS)


def keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stored row of each law per mode."""
    return cons.law_survivors(read_table(spark, tables_dir, "law_rows")).select(*LAW_ROW_COLS)


def best_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most complete stored row per mode and normalised (code, title)."""
    rows = cons.chunk_rows(read_table(spark, tables_dir, "law_rows"))
    return _best_record(rows, group=["mode"]).select(*LAW_ROW_COLS)


def serial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless ids for stored relation rows in stored order."""
    rows = cons.chunk_rows(read_table(spark, tables_dir, "relation_rows")).select("row_seq", "batch_seq")
    return _serial_ids(rows, ["batch_seq", "row_seq"]).select("row_seq", "id")


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored law dates as ISO text (d/m/yyyy converted) and as calendar dates."""
    return cleanse.normalize_dates(read_table(spark, tables_dir, "law_rows"))


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised code and title keys of stored law rows, and whether both exist."""
    return cleanse.match_keys(read_table(spark, tables_dir, "law_rows"))


def completeness_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness score (0..17) and length hint of every stored law row."""
    return cleanse.completeness_score(read_table(spark, tables_dir, "law_rows"))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First record of each stored law and every later record that changed a field."""
    return history.revision_history(cons.chunk_rows(read_table(spark, tables_dir, "law_rows")))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive validity-status changes of stored laws."""
    return history.status_transitions(cons.chunk_rows(read_table(spark, tables_dir, "law_rows")))


# ---------------------------------------------------------- consolidation

def _laws_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cons.consolidate_laws_ordered(optional_table(spark, tables_dir, "law_rows"))


def consolidate_laws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best record per law and mode from the stored rows."""
    return _laws_ordered(spark, tables_dir).select("mode", *LAW_FIELDS)


def consolidate_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cross-reference edges of each mode, last per edge, numbered afresh."""
    return cons.consolidate_relations(optional_table(spark, tables_dir, "relation_rows"))


def consolidate_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored attachment links of each mode, last per (item, link), numbered afresh."""
    return cons.consolidate_downloads(optional_table(spark, tables_dir, "download_rows"))


def consolidate_directives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored directive rows, last per directive id."""
    return cons.consolidate_directives(optional_table(spark, tables_dir, "directive_rows"))


def combine_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Central and local law tables combined; local rows replace central ones."""
    return cons.combine_info(_laws_ordered(spark, tables_dir))


def combine_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of both modes, central first, numbered afresh; nothing deduplicated."""
    return cons.combine_relations(consolidate_relations(spark, tables_dir))


def combine_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attachment links of both modes, last per (region, item, link), numbered afresh."""
    return cons.combine_downloads(consolidate_downloads(spark, tables_dir))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published edges without ids, for reports: numbering would sort and store the table first."""
    return cons.relation_edges(optional_table(spark, tables_dir, "relation_rows"))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published attachment links without ids, for reports."""
    return cons.download_links(optional_table(spark, tables_dir, "download_rows"))


# ------------------------------------------------------------ fetch and ledger

def attempt_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retry policy over the fetch log: one row per fetch and its outcome."""
    return fetch.attempt_outcomes(read_table(spark, tables_dir, "fetch_log"))


def fetch_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fetch volumes, failures, first-try successes and retries."""
    return fetch.fetch_daily_outcomes(attempt_outcomes(spark, tables_dir))


def failure_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failed-url ledger rebuilt under the accumulate and replace policies."""
    return ledger.failure_ledger(read_table(spark, tables_dir, "failed_links"))


def failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed url of the ledger, its records, and whether a later capture recovered it."""
    return ledger.failure_report(
        read_table(spark, tables_dir, "failed_links"), read_table(spark, tables_dir, "page_captures")
    )


def region_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored region directory cleaned to distinct local region codes and urls."""
    return reports.region_list(read_table(spark, tables_dir, "region_links"))


# ------------------------------------------------------------------ captures

def latest_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest usable capture of every url and page kind."""
    return cap.latest_capture_ids(read_table(spark, tables_dir, "page_captures"))


def quarantine_captures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captures no extraction job can use, with the reason; written to a table of their own in `out_dir`."""
    set_aside = cap.quarantine_captures(read_table(spark, tables_dir, "page_captures"))
    path = table_path(out_dir or _run_folder(spark, "quarantine"), "quarantined_captures")
    set_aside.write.mode("overwrite").parquet(path)
    return spark.read.schema(set_aside.schema).parquet(path)


def duplicate_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures repeating an earlier capture of the same url and kind byte for byte."""
    return cap.duplicate_captures(read_table(spark, tables_dir, "page_captures"))


def approx_capture_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate median, p90 and p99 page size per kind."""
    return cap.capture_size_quantiles(read_table(spark, tables_dir, "page_captures"))


# ------------------------------------------------------------------ reports

def dangling_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited documents missing from the published catalogue, with citation counts."""
    return reports.dangling_relations(combine_info(spark, tables_dir), _edges(spark, tables_dir))


def orphan_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published attachment links whose law is not in the published catalogue."""
    return reports.orphan_downloads(combine_info(spark, tables_dir), combine_downloads(spark, tables_dir))


def code_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document codes the published catalogue uses for several titles."""
    return reports.code_title_conflicts(combine_info(spark, tables_dir))


def relation_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published cross-reference edges per relation type."""
    return reports.relation_type_counts(_edges(spark, tables_dir))


def relation_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-references whose opposite edge is missing."""
    edges = _edges(spark, tables_dir).unionByName(
        spark.read.parquet(table_path(tables_dir, "relation_rereads")), allowMissingColumns=True
    )
    return reports.relation_reciprocity(edges, combine_info(spark, tables_dir))


def region_refresh_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a region's newest listing capture and the newest batch that added one of its laws."""
    batches = spark.read.parquet(table_path(tables_dir, "batches"))
    return reports.region_refresh_lag(_captures(spark, tables_dir), chunk_scan(spark, tables_dir), batches)


def issuer_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published laws per issuing body and year of issue."""
    return reports.issuer_year_counts(combine_info(spark, tables_dir))


def effective_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between issue and entry into force, per document type."""
    return reports.effective_lag_stats(combine_info(spark, tables_dir))


def attachment_format_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published attachment files per region and file format."""
    return reports.attachment_format_mix(_links(spark, tables_dir))


def stale_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published laws not captured within 90 days of the newest capture."""
    return reports.stale_documents(combine_info(spark, tables_dir), read_table(spark, tables_dir, "page_captures"))




# ---------------------------------------------------------------- extraction

def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_captures")


def region_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions linked from the newest home page, with codes and absolute urls."""
    return ex.region_directory(_captures(spark, tables_dir))


def listing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total documents each captured listing page reports."""
    return ex.listing_totals(_captures(spark, tables_dir))


def law_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Law urls each captured law listing page links to, in page order."""
    return ex.law_listing_links(_captures(spark, tables_dir))


def directive_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directive urls each captured directive listing page links to, in page order."""
    return ex.directive_listing_links(_captures(spark, tables_dir))


def pager_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing page numbers reachable from each directive listing's pager."""
    return ex.pager_targets(_captures(spark, tables_dir))


def url_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and document key of every captured law and directive url."""
    return ex.url_keys(_captures(spark, tables_dir))


def law_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Law metadata from each law's latest properties tab with a property table."""
    return ex.law_properties(_captures(spark, tables_dir))


def law_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity status from the info box of each law's latest properties tab."""
    return ex.law_status(_captures(spark, tables_dir))


def law_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal law fields from the full-text tab of laws without a property table."""
    return ex.law_fallback(_captures(spark, tables_dir))


def directive_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directive metadata from each directive's latest detail page."""
    return ex.directive_properties(_captures(spark, tables_dir))


def attachment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloadable files of each law with their format priority."""
    return ex.attachment_links(_captures(spark, tables_dir))


def best_attachment_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All files of each law's best available format."""
    return ex.best_attachment_tier(ex.attachment_links(_captures(spark, tables_dir)))


def relation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cross-references of each law from its related-documents tab."""
    return ex.LawDetails(_captures(spark, tables_dir)).relations()


def law_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Info rows of the laws whose captured tabs are accepted."""
    return ex.LawDetails(_captures(spark, tables_dir)).info()


def law_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered articles of every law's full text."""
    return ex.law_articles(_captures(spark, tables_dir))


# ------------------------------------------------------------------ frontier

def _listing_links(captures: DataFrame) -> DataFrame:
    return fr.all_listing_links(ex.law_listing_links(captures), ex.directive_listing_links(captures))


def _newest_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = fr.newest_listing_captures(_captures(spark, tables_dir))
    return fr.newest_pages(_listing_links(captures))


def newest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links on the newest 20 listing pages of every source and region."""
    return _newest_links(spark, tables_dir)


def new_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links on the newest listing pages whose url is not stored yet."""
    newest = _newest_links(spark, tables_dir)
    return fr.new_urls(newest, consolidate_laws(spark, tables_dir), consolidate_directives(spark, tables_dir))


def retry_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls a refresh must extract: new urls plus previously failed ones."""
    return fr.retry_frontier(new_urls(spark, tables_dir), read_table(spark, tables_dir, "failed_links"))


def refresh_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh targets, successes and success share per source."""
    captures = _captures(spark, tables_dir)
    checkpoint_dir(spark)
    # The frontier is small and read three times: compute it once.
    frontier = retry_frontier(spark, tables_dir).checkpoint(eager=True)
    targets = captures.join(frontier.select("url").distinct(), "url", "left_semi")
    laws = ex.LawDetails(None, ex.assemble_laws(targets)).accepted()
    accepted = laws.select(F.explode(F.array(*[F.lit(s) for s in fr.LAW_SOURCES])).alias("source"), "url")
    extracted = ex.directive_properties(targets).select(F.lit("directive").alias("source"), "url")
    return fr.refresh_stats(frontier, accepted.unionByName(extracted), spark)


def page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages to visit per source and region, from the reported totals."""
    captures = _captures(spark, tables_dir)
    return fr.page_plan(fr.first_page_totals(captures, ex.listing_totals))


def listing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of planned listing pages that no run has captured."""
    return fr.listing_gaps(page_plan(spark, tables_dir), _captures(spark, tables_dir))


def regional_law_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laws each directory region's listing reports, plus the grand total."""
    captures = _captures(spark, tables_dir)
    return fr.regional_law_count(ex.region_directory(captures), captures, ex.listing_totals)


# ---------------------------------------------------------------- publishing

def stored_catalogue(spark: SparkSession, tables_dir: str) -> pub.Catalogue:
    """The published catalogue from stored rows; missing tables read as empty."""
    return pub.from_stored(
        optional_table(spark, tables_dir, "law_rows"),
        optional_table(spark, tables_dir, "relation_rows"),
        optional_table(spark, tables_dir, "download_rows"),
        optional_table(spark, tables_dir, "directive_rows"),
    )


def publish_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published law_info table; with `out_dir`, all four tables are
    written there as CSV first."""
    catalogue = stored_catalogue(spark, tables_dir)
    if out_dir is not None:
        pub.write_catalogue(catalogue, out_dir)
    return pub.as_published(catalogue.law_info.select(*LAW_FIELDS))


def publish_chunks(spark: SparkSession, chunks_dir: str, out_dir: str) -> DataFrame:
    """The published law table from folders of CSV chunk files; all four tables are published in `out_dir`.

    `sources.chunks.read_stored_chunks` says where the files lie.
    """
    stored = [read_stored_chunks(spark, chunks_dir, t) for t in ("law_rows", "relation_rows", "download_rows", "directive_rows")]
    pub.publish(spark, pub.from_stored(*stored), out_dir)
    return pub.read_current(spark, out_dir, "law_info")


def publish_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each published table and whether it was produced."""
    return pub.publish_summary(
        {
            "law_info": combine_info(spark, tables_dir),
            "law_relation": _edges(spark, tables_dir),
            "law_download": _links(spark, tables_dir),
            "directive_info": consolidate_directives(spark, tables_dir),
        }
    )


# ------------------------------------------------------------ harvest, refresh

def central_law_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated central law catalogue built from captured central pages."""
    return hv.central_law_harvest(_captures(spark, tables_dir)).info().select(*LAW_FIELDS)


def local_law_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated local law catalogue built from the pages of every directory region."""
    return hv.local_law_harvest(_captures(spark, tables_dir)).info().select(*LAW_FIELDS)


def directive_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated directive table built from captured directive pages."""
    return hv.directive_harvest(_captures(spark, tables_dir)).info.select(*DIRECTIVE_FIELDS)


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def harvest_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published law table after a full harvest of laws and directives.

    All tables, ledgers and the published version are written to `out_dir`, by
    default a new folder beside the checkpoints.
    """
    out_dir = out_dir or _run_folder(spark, "harvest")
    runs.harvest_all(spark, tables_dir, out_dir)
    return pub.read_current(spark, out_dir, "law_info")


def law_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both modes' law catalogues refreshed from the newest pages and the failed ledger."""
    return rf.law_refresh(rf.Inputs.read(spark, tables_dir)).catalogue.select("mode", *LAW_FIELDS)


def relation_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cross-reference edges with those of every law that the refresh extracts."""
    inp = rf.Inputs.read(spark, tables_dir)
    return rf.relation_refresh(inp, rf.law_refresh(inp)).catalogue


def attachment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored attachment links with those of every law that the refresh extracts."""
    inp = rf.Inputs.read(spark, tables_dir)
    return rf.attachment_refresh(inp, rf.law_refresh(inp)).catalogue


def directive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directive table refreshed from the newest pages and the failed ledger."""
    return rf.directive_refresh(rf.Inputs.read(spark, tables_dir)).catalogue


def refresh_all(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_seq: int | None = None) -> DataFrame:
    """The published law table after refreshing laws and directives.

    All deltas, tables, ledgers, reports and the published version are written
    to `out_dir`, by default a new folder beside the checkpoints; refreshes in
    the same folder build on each other.
    """
    out_dir = out_dir or _run_folder(spark, "refresh")
    runs.refresh_all(spark, tables_dir, out_dir, batch_seq)
    return pub.read_current(spark, out_dir, "law_info")


def catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published laws and directives that a refresh adds, removes or changes, with the changed fields."""
    inp = rf.Inputs.read(spark, tables_dir)
    laws = changes.table_changes(
        pub.as_published(combine_info(spark, tables_dir)), pub.as_published(cons.combine_info(rf.law_refresh(inp).catalogue)), ["region_id", "item_id"]
    )
    directives = changes.table_changes(
        pub.as_published(consolidate_directives(spark, tables_dir)), pub.as_published(rf.directive_refresh(inp).catalogue), ["doc_id"]
    )
    found = ["change", "changed_fields"]
    return laws.select(F.lit("law_info").alias("table_name"), "region_id", F.col("item_id").alias("document_id"), *found).unionByName(
        directives.select(F.lit("directive_info").alias("table_name"), F.lit(None).cast("string").alias("region_id"), F.col("doc_id").alias("document_id"), *found)
    )


def law_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every published law with its cross-references and attachments; with `out_dir`, written there as JSON lines."""
    law = ["region_id", "item_id"]
    laws = changes.with_children(
        combine_info(spark, tables_dir), combine_relations(spark, tables_dir), law, "relations", ["relation_type", "relation_item_id"]
    )
    documents = changes.with_children(laws, combine_downloads(spark, tables_dir), law, "attachments", ["download_url"])
    if out_dir is not None:
        documents.write.mode("overwrite").option("ignoreNullFields", False).json(out_dir)
    return documents


def harvest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed, captured, accepted and stored laws per source and region."""
    return cov.harvest_coverage(_captures(spark, tables_dir), consolidate_laws(spark, tables_dir))


# ------------------------------------------------------------------- graph

def relation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of published laws and the documents they cite."""
    return graph.relation_components(combine_info(spark, tables_dir), _edges(spark, tables_dir))


def citation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of documents over the published cross-reference graph."""
    return graph.citation_rank(_edges(spark, tables_dir))


# The relation type that marks a law replaced by the document it cites.
REPLACED_BY = "Văn bản thay thế"


def replacement_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents currently in force in place of each replaced law."""
    rel = _edges(spark, tables_dir)
    kind = nfc(squish(F.col("relation_type")))
    edges = rel.filter(
        (kind == REPLACED_BY)
        & F.col("item_id").isNotNull() & (F.col("item_id") != "")
        & F.col("relation_item_id").isNotNull() & (F.col("relation_item_id") != "")
    ).select(F.col("item_id").alias("src"), F.col("relation_item_id").alias("dst"))
    return graph.replacement_chains(edges)


# ------------------------------------------------------- sketches, learning

def approx_distinct_citers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct citing laws per cited document."""
    return sim.approx_distinct_citers(_edges(spark, tables_dir))


def approx_top_cited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-cited documents and their edge counts."""
    return sim.top_cited(_edges(spark, tables_dir))


def near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of published laws with nearly identical titles."""
    return sim.near_duplicate_titles(combine_info(spark, tables_dir))


def doc_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted document type of every published law with a title."""
    return learn.doc_type_classifier(combine_info(spark, tables_dir))


def title_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic of every published law title, with the topic's telling words."""
    return learn.title_topic_clusters(combine_info(spark, tables_dir))


# ---------------------------------------------------------------- streaming

def streaming_latest_captures(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """latest_captures maintained by a stream over arriving captures."""
    return st.run_latest_captures(spark, tables_dir, home)


def streaming_fetch_outcomes(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """attempt_outcomes maintained by a stream over arriving fetch attempts."""
    return st.run_fetch_outcomes(spark, tables_dir, home)


def streaming_failure_ledger(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """The accumulated failed-url ledger maintained by a stream."""
    return st.run_failure_ledger(spark, tables_dir, home)


def _stream_inputs(spark: SparkSession, tables_dir: str, home: str) -> rf.Inputs:
    """Stored rows reduced to the keep-last stage, kept as a stream's state.

    keep_last is idempotent, so consolidating the survivors plus a delta
    equals consolidating everything stored plus that delta; the order base
    still comes from all stored rows.  The state is written on the first start
    and read again on later ones.
    """
    stored = rf.Inputs.read(spark, tables_dir)

    def kept(df: DataFrame, name: str) -> DataFrame:
        return written_once(df, f"{home}/start/{name}")

    return rf.Inputs(
        stored.captures,
        kept(cons.law_survivors(stored.law_rows).select(*stored.law_rows.columns), "law_rows"),
        kept(cons.keep_last(cons.chunk_rows(stored.directive_rows), ["doc_id"], cons.ORDER), "directive_rows"),
        kept(stored.failed_links, "failed_links"),
        law_base=kept(rf.order_base(stored.law_rows), "law_base"),
        directive_base=kept(rf.order_base(stored.directive_rows), "directive_base"),
    )


def streaming_law_refresh(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """law_refresh maintained by a stream over arriving captures.

    Starting it again with the same `home` goes on where it stopped.
    """
    home = st.stream_home(spark, "law_refresh", home)
    state = _stream_inputs(spark, tables_dir, home)

    def refresh(captures: DataFrame, batch_id: int, home: str) -> None:
        r = rf.law_refresh(replace(state, captures=captures))
        st.write_version(r.delta, f"{home}/delta", batch_id)
        st.write_version(rf.refreshed_ledger(r, state.failed_links), f"{home}/failed_links", batch_id)
        st.write_version(r.catalogue.select("mode", *LAW_FIELDS), f"{home}/catalogue", batch_id)

    schema = "mode string, " + ", ".join(f"{f} string" for f in LAW_FIELDS)
    return st.run_refresh(spark, tables_dir, "law_refresh", refresh, schema, home)


def streaming_directive_refresh(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """directive_refresh maintained by a stream over arriving captures.

    Starting it again with the same `home` goes on where it stopped.
    """
    home = st.stream_home(spark, "directive_refresh", home)
    state = _stream_inputs(spark, tables_dir, home)
    previous = state.failed_links.filter("source = 'directive'")

    def refresh(captures: DataFrame, batch_id: int, home: str) -> None:
        r = rf.directive_refresh(replace(state, captures=captures))
        st.write_version(r.delta, f"{home}/delta", batch_id)
        st.write_version(rf.replace_ledger(r.failed, previous).distinct(), f"{home}/failed_links", batch_id)
        st.write_version(r.catalogue, f"{home}/catalogue", batch_id)

    return st.run_refresh(spark, tables_dir, "directive_refresh", refresh, schemas.DIRECTIVE_INFO, home)


def refresh_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The law catalogue after replaying every refresh since the full harvest, each building on those before."""
    return replay.replay_refreshes(spark, tables_dir, out_dir or _run_folder(spark, "replay"))


def attachment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, how many published laws have (editable) attachments."""
    return reports.attachment_coverage(combine_info(spark, tables_dir), _links(spark, tables_dir))
