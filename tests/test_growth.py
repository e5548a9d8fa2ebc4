"""Work that must not grow faster than the tables: broadcasts, candidate pairs, micro-batches, memory."""

from __future__ import annotations

import glob
import itertools
from datetime import datetime

import pyarrow as pa
import pytest

from lexcat import schemas
from lexcat.functions import html
from lexcat.functions.text import match_key
from lexcat.llm import components, simhash
from lexcat.operators import dedup, graph
from lexcat.plans import consolidate, harvest, refresh, replay
from lexcat.streaming import streams as st


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def checkpointed(spark, monkeypatch) -> list[str]:
    """The plans of all tables that are checkpointed from now on."""
    seen, frame = [], type(spark.range(1))
    write = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, eager=True: (seen.append(plan(df)), write(df, eager))[1])
    return seen


def test_fingerprints_are_paired_without_a_broadcast(spark):
    prints = spark.range(50).selectExpr("id AS bits")
    assert "BroadcastHashJoin" not in plan(simhash.linked_pairs(prints, 4))
    docs = spark.createDataFrame([(i, f"a b c d {i % 3}") for i in range(9)], "doc_id long, text string")
    assert "BroadcastHashJoin" not in plan(simhash.near_duplicates(docs))


def test_components_are_joined_without_a_broadcast(spark, monkeypatch):
    seen = checkpointed(spark, monkeypatch)
    components.smallest_reachable(spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long"))
    assert len(seen) > 3 and not any("BroadcastHashJoin" in p for p in seen)


def test_a_backlog_of_files_is_taken_in_few_micro_batches(spark, scratch):
    spark.range(24).selectExpr("concat('u', id) AS url", "'central' AS source", "timestamp_seconds(id) AS recorded_at", "1L AS batch_seq").repartition(12).write.parquet(f"{scratch}/failed_links.parquet")
    sizes = []
    stream = st.read_stream(spark, scratch, "failed_links")
    st.drain(stream.writeStream.foreachBatch(lambda df, _: sizes.append(df.count())), f"{scratch}/checkpoint")
    assert sum(sizes) == 24 and 1 < len(sizes) <= st.BATCHES


def test_streams_go_on_without_a_state_store(spark, scratch):
    """Each task of Spark's state store reports on every partition, so what reaches the driver grows with their square."""
    def add(captures: list[tuple], failed: list[tuple]) -> None:
        rows = [(i, url, "law_text", "central", "TW", None, text, datetime(2024, 1, day)) for i, url, text, day in captures]
        spark.createDataFrame(rows, schemas.TABLES["page_captures"]).repartition(2).write.mode("append").parquet(f"{scratch}/page_captures.parquet")
        links = spark.createDataFrame(failed, "source string, url string").selectExpr("url", "source", "timestamp_seconds(0) AS recorded_at", "1L AS batch_seq")
        links.write.mode("append").parquet(f"{scratch}/failed_links.parquet")

    add([(1, "a", "x", 5), (2, "a", "y", 5), (3, "b", "x", 3), (4, "c", " ", 1)], [("central", "a"), (None, "a"), ("central", " ")])
    for _ in range(2):
        newest = st.run_latest_captures(spark, scratch, f"{scratch}/home/captures")
        ledger = st.run_failure_ledger(spark, scratch, f"{scratch}/home/ledger")
        assert {(r["url"], r["capture_id"]) for r in newest.collect()} == {("a", 2), ("b", 3)} and newest.count() == 2
        assert sorted(map(tuple, ledger.collect()), key=str) == [("central", "a"), (None, "a")]
    # A late capture of a, a newer one of b; entries of the ledger that are known already.
    add([(5, "a", "x", 4), (6, "b", "x", 4), (7, "c", "x", 1)], [("central", "a"), (None, "a"), ("local", "b")])
    newest = st.run_latest_captures(spark, scratch, f"{scratch}/home/captures")
    ledger = st.run_failure_ledger(spark, scratch, f"{scratch}/home/ledger")
    assert sorted((r["url"], r["capture_id"]) for r in newest.collect()) == [("a", 2), ("b", 6), ("c", 7)]
    assert sorted(map(tuple, ledger.collect()), key=str) == [("central", "a"), ("local", "b"), (None, "a")]
    assert not glob.glob(f"{scratch}/home/**/state", recursive=True)


def test_ranks_are_joined_without_a_broadcast(spark, monkeypatch):
    seen = checkpointed(spark, monkeypatch)
    graph.pagerank(spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string"), tol=0.1)
    assert len(seen) > 2 and not any("BroadcastHashJoin" in p for p in seen)


def test_pages_are_parsed_in_small_groups():
    batch = pa.record_batch({"id": list(range(150))})
    groups = list(html.in_groups(iter([batch, batch.slice(0, 0), batch.slice(0, 3)])))
    assert [g.num_rows for g in groups] == [64, 64, 22, 3]
    assert [i for g in groups for i in g.column(0).to_pylist()] == [*range(150), 0, 1, 2]


def test_rows_of_a_chunk_are_written_together(spark, scratch):
    rows = spark.range(400).selectExpr(
        "'r' AS region_code", "0 AS _region_pos", "cast(id % 30 AS int) + 1 AS _page_no", "cast(id AS int) AS _pos", "'list' AS _list_url", "concat('u', id) AS url"
    ).repartition(8)
    harvest.write_raw_chunks(rows, f"{scratch}/raw", ["url"])
    assert len(glob.glob(f"{scratch}/raw/region=r/chunk=*/*.parquet")) == 3
    assert spark.read.parquet(f"{scratch}/raw").select("url").distinct().count() == 400


def test_a_directive_harvest_parses_each_page_once(spark, scratch, monkeypatch):
    # Made-up captures: a listing without results and a detail page without fields.
    pages = [(1, "d", "directive_detail", "directive", None, None, "x", datetime(2024, 1, 1)), (2, "l", "directive_list", "directive", None, 1, "x", datetime(2024, 1, 1))]
    spark.createDataFrame(pages, schemas.PAGE_CAPTURES).write.parquet(f"{scratch}/page_captures.parquet")
    seen = checkpointed(spark, monkeypatch)
    made = harvest.run_directive_harvest(spark, scratch, f"{scratch}/out")
    assert any("MapInArrow" in p for p in seen)
    assert not any("MapInArrow" in plan(df) for df in (made.raw_info, made.info, made.failed))


def test_rows_of_a_batch_are_written_together(spark, scratch):
    refresh.write_delta(spark.range(200).selectExpr("id % 4 AS batch_seq", "id").repartition(8), f"{scratch}/delta")
    assert len(glob.glob(f"{scratch}/delta/batch_seq=*/*.parquet")) == 4


def test_a_replay_compares_keys_and_finds_the_consolidated_laws(spark):
    # Made-up laws: stored again, stored under a second url with fewer fields, without a title, and without a url.
    laws = [("1", "A", "T", "x", "u1"), ("1", "A", "T", None, "u2"), ("2", "a", " t", "x", "u3"), ("3", "B", None, None, "u4"), ("4", "C", "V", None, "-")]
    rows = spark.createDataFrame(
        [(i, 1, "central/chunk.csv", "central", "TW", item, code, title, None, issuer, *[None] * 6, url) for i, (item, code, title, issuer, url) in enumerate(laws)],
        schemas.LAW_ROWS,
    )
    found = replay.stored_urls(dedup.scored(consolidate.law_survivors(rows)), spark.createDataFrame([], replay.RUN_ROWS))
    expected = consolidate.consolidate_laws(rows).select("mode", "url")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, expected.collect())))
    assert not {"issuer", "signer", "scope"} & set(spark.createDataFrame([], replay.RUN_ROWS).columns)


def test_a_bucket_of_the_capture_state_is_written_by_one_task(spark, scratch):
    # Made-up home pages.
    pages = [(i, f"u{i}", "home", "central", None, None, "<p>x</p>", datetime(2024, 1, 1)) for i in range(300)]
    spark.createDataFrame(pages, schemas.PAGE_CAPTURES).coalesce(1).write.parquet(f"{scratch}/page_captures.parquet")
    # Small test tables would otherwise end in one task anyway.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        state = st.run_capture_state(spark, scratch, f"{scratch}/home")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert state.count() == 300
    folders = glob.glob(f"{scratch}/home/pages/v=0/bucket=*")
    assert len(folders) > 32 and all(len(glob.glob(f"{f}/*.parquet")) == 1 for f in folders)
