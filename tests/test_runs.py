"""Complete runs: publishing in one step, chunk folders, restarted streams and replayed refreshes.

All captures, rows and files are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lexcat import jobs, schemas
from lexcat.operators import frontier as fr
from lexcat.plans import publish as pub
from lexcat.plans import refresh as rf
from lexcat.plans import replay, runs
from lexcat.sources.chunks import read_stored_chunks
from lexcat.streaming import streams as st

from .test_extract import T0, TEXT_TAB, captures
from .test_harvest_refresh import SITE, central_captures, law_url, listing, props


def write_tables(spark, folder: str, pages=None, **tables) -> str:
    (pages or central_captures(spark)).write.parquet(f"{folder}/page_captures.parquet")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def items(df) -> list[str]:
    return sorted(r["item_id"] for r in df.collect())


def test_a_stopped_run_leaves_the_published_version_and_can_be_repeated(spark, scratch, monkeypatch):
    failed = [(law_url(9), "central", T0, 1)]
    tables, out = write_tables(spark, f"{scratch}/t", failed_links=failed), f"{scratch}/out"
    assert pub.read_current(spark, out, "law_info").count() == 0
    runs.refresh_all(spark, tables, out, batch_seq=5)
    before = pub.current_folder(spark, out)
    assert items(pub.read_current(spark, out, "law_info")) == ["2", "3"]
    assert {r["table_name"]: r["rows"] for r in spark.read.parquet(f"{before}/summary").collect()} == {
        "law_info": 2, "law_relation": 0, "law_download": 0, "directive_info": 0,
    }
    listed = captures(spark, [
        (90, f"{SITE}/TW/Pages/vanban.aspx?Page=1", "law_list", listing([4]), 2, "central"),
        (91, law_url(4), "law_text", TEXT_TAB, 2, "central"), (92, law_url(4), "law_props", props("04/QĐ", "Quyết định D"), 2, "central"),
    ])
    later = write_tables(spark, f"{scratch}/later", listed, failed_links=failed)
    write = pub.write_catalogue
    with monkeypatch.context() as stopping:
        def stop(catalogue, *args, **kwargs):
            catalogue.directive_info = spark.range(1).select(*[F.raise_error(F.lit("stopped")).cast("string").alias(c) for c in schemas.DIRECTIVE_FIELDS])
            return write(catalogue, *args, **kwargs)

        stopping.setattr(pub, "write_catalogue", stop)
        with pytest.raises(Exception, match="stopped"):
            runs.refresh_all(spark, later, out, batch_seq=6)
    assert pub.current_folder(spark, out) == before and items(pub.read_current(spark, out, "law_info")) == ["2", "3"]
    runs.refresh_all(spark, later, out, batch_seq=6)
    assert items(pub.read_current(spark, out, "law_info")) == ["2", "3", "4"]
    deltas = spark.read.parquet(f"{out}/law_rows_delta")
    assert sorted((r["batch_seq"], r["item_id"]) for r in deltas.collect()) == [(5, "1"), (5, "2"), (5, "3"), (6, "4")]
    ledger = spark.read.parquet(f"{out}/failed_links")
    assert {(r["batch_seq"], r["url"]) for r in ledger.collect()} == {(5, law_url(9)), (6, law_url(9))}


def test_harvest_ends_in_four_tables(spark, scratch):
    tables, out = write_tables(spark, f"{scratch}/t"), f"{scratch}/out"
    laws = jobs.harvest_all(spark, tables, out)
    assert items(laws) == ["2", "3"] and {r["signer_title"] for r in laws.collect()} == {"a"} and "-" in list(laws.first())
    for table in ("law_relation", "law_download", "directive_info"):
        assert pub.read_current(spark, out, table).count() == 0
    assert os.path.exists(f"{out}/central/failed_urls/_SUCCESS") and os.path.exists(f"{out}/local/failed_urls/_SUCCESS")


def test_stored_chunks_are_read_in_order_and_exactly(spark, scratch):
    files = {
        # The second file lists its columns in another order; its rows come later although its name sorts first.
        "1/local/chunk_b_0000.csv": 'item_id,title,url\n1,"Luật ""A"",\r\n dòng 2 ",u\n2, rìa ,u\n',
        "2/local/chunk_a b+c%_0000.csv": "﻿url,extra,title,item_id\nv,x,mới,2\nv,x,,3\n",
        "2/local/merged_result.csv": "item_id,title,url\n9,cũ,u\n",
        "2/local/empty.csv": "",
        "2/central/other.csv": "a;b\n1;2\n",
    }
    for name, text in files.items():
        path = f"{scratch}/law_rows/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with open(f"{scratch}/law_rows/2/central/noise.csv", "wb") as f:
        f.write(bytes(range(128, 256)) * 50)
    rows = read_stored_chunks(spark, scratch, "law_rows").orderBy("batch_seq", "row_seq").collect()
    assert [(r["batch_seq"], r["mode"], r["item_id"], r["title"], r["url"]) for r in rows] == [
        (1, "local", "1", 'Luật "A",\r\n dòng 2 ', "u"), (1, "local", "2", " rìa ", "u"), (2, "local", "2", "mới", "v"), (2, "local", "3", None, "v"),
    ]
    assert rows[2]["chunk"] == "local/chunk_a b+c%_0000.csv" and rows[0]["region_id"] is None
    laws = {r["item_id"]: r["title"] for r in jobs.publish_chunks(spark, scratch, f"{scratch}/out").collect()}
    assert laws == {"1": 'Luật "A",\r\n dòng 2 ', "2": "mới", "3": "-"}


def test_a_stopped_stream_goes_on_and_equals_the_batch_job(spark, scratch, monkeypatch):
    failed = [(law_url(9), "central", T0, 1), (law_url(2), "local", T0, 1)]
    pages = central_captures(spark).repartitionByRange(2, "capture_id")
    tables, home = write_tables(spark, f"{scratch}/t", pages, failed_links=failed), f"{scratch}/home"
    refresh, calls = rf.law_refresh, []

    def stop_at_second(inp, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return refresh(inp, **kwargs)

    with monkeypatch.context() as stopping:
        stopping.setattr(rf, "law_refresh", stop_at_second)
        with pytest.raises(Exception, match="stopped"):
            jobs.streaming_law_refresh(spark, tables, home)
    assert st.latest_version(spark, f"{home}/catalogue").endswith("v=0")
    catalogue = jobs.streaming_law_refresh(spark, tables, home)
    inp = rf.Inputs.read(spark, tables)
    batch = rf.law_refresh(inp)
    assert sorted(map(str, catalogue.collect())) == sorted(map(str, batch.catalogue.select(*catalogue.columns).collect()))
    ledger = st.read_latest(spark, f"{home}/failed_links", "source string, url string")
    assert sorted(ledger.collect()) == sorted(rf.refreshed_ledger(batch, inp.failed_links).collect())
    assert law_url(9) in {r["url"] for r in ledger.collect()}


def test_a_replay_equals_refreshes_one_by_one(spark, scratch):
    starts = [T0 + timedelta(minutes=7 * i) for i in range(4)]
    later = captures(spark, [
        # Law 1 leaves the newest pages after the second batch; law 9 can be read from the third on.
        (90, f"{SITE}/TW/Pages/vanban.aspx?Page=1", "law_list", listing([2, 5]), 15, "central"),
        (91, f"{SITE}/TW/Pages/vanban.aspx?Page=2", "law_list", listing([]), 15, "central"),
        (92, law_url(9), "law_text", TEXT_TAB, 15, "central"), (93, law_url(9), "law_props", props("09/QĐ", "Quyết định I"), 15, "central"),
        (94, law_url(2), "law_props", props("02/QĐ", "Quyết định B, sửa"), 15, "central"),
    ])
    stored = (0, 1, "central/chunk_tw_0000.csv", "central", "TW", "2", "02/QĐ", "Quyết định B", None, "UBND", None, None, None, None, None, None, law_url(2))
    tables = write_tables(
        spark, f"{scratch}/t", central_captures(spark).unionByName(later),
        law_rows=[stored, (1, 3, "central/updated_result.csv", "central", *stored[4:])], failed_links=[(law_url(9), "central", T0, 1)],
    )
    batches = [(i + 1, "refresh" if i else "harvest", start) for i, start in enumerate(starts)]
    spark.createDataFrame(batches, "batch_seq long, kind string, started_at timestamp").write.parquet(f"{tables}/batches.parquet")
    got = replay.replay_refreshes(spark, tables, f"{scratch}/out")

    pages = spark.read.parquet(f"{tables}/page_captures.parquet")
    laws, failed = [spark.read.schema(schemas.TABLES[t]).parquet(f"{tables}/{t}.parquet").filter("batch_seq = 1") for t in ("law_rows", "failed_links")]
    for number, end in ((2, starts[2]), (3, starts[3]), (4, None)):
        seen = pages if end is None else pages.filter(F.col("fetched_at") < F.lit(end))
        inp = rf.Inputs(seen, laws, spark.createDataFrame([], schemas.DIRECTIVE_ROWS), failed)
        r = rf.law_refresh(inp, batch_seq=number)
        laws = laws.unionByName(r.delta).checkpoint()
        failed = rf.refreshed_ledger(r, failed).select("url", "source", F.lit(None).cast("timestamp").alias("recorded_at"), F.lit(1).cast("long").alias("batch_seq")).checkpoint()
    expected = r.catalogue.select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert {"2", "3", "9"} <= set(items(got))
    deltas = spark.read.parquet(f"{scratch}/out/law_rows_delta").groupBy("batch_seq").count().collect()
    assert {r["batch_seq"]: r["count"] for r in deltas} == {r["batch_seq"]: r["count"] for r in laws.filter("batch_seq > 1").groupBy("batch_seq").count().collect()}
    again = replay.replay_refreshes(spark, tables, f"{scratch}/out")
    assert sorted(map(str, again.collect())) == sorted(map(str, got.collect()))


def test_refresh_stats_and_regional_counts_by_hand(spark):
    frontier = [("central", f"u{i}") for i in range(8)] + [("local", "u1"), ("local", "v")]
    successes = spark.createDataFrame([("central", "u1"), ("central", "u1"), ("local", "u1"), ("local", "other")], "source string, url string")
    got = fr.refresh_stats(spark.createDataFrame(frontier, "source string, url string"), successes, spark)
    assert sorted(map(tuple, got.collect())) == [("central", 8, 1, 12.5), ("directive", 0, 0, None), ("local", 2, 1, 50.0)]
    directory = spark.createDataFrame([("Hue",), ("hanoi",), ("hanoi",), ("vinh",)], "region_code string")
    pages = [(1, "hue/1", "hue", 1, 0), (2, "hue/1", "hue", 1, 1), (3, "hue/2", "hue", 2, 2), (4, "hanoi/3", "hanoi", 3, 0), (5, "other/1", "other", 1, 0)]
    listings = spark.createDataFrame(
        [(i, url, "law_list", "local", region, page, "x", T0 + timedelta(days=day)) for i, url, region, page, day in pages], schemas.PAGE_CAPTURES
    )
    totals = fr.regional_law_count(directory, listings, lambda chosen: chosen.select("capture_id", (F.col("capture_id") * 10).alias("total_docs")))
    assert sorted(map(tuple, totals.collect()), key=str) == [("Hue", 20), ("hanoi", 40), (None, 60)]


def test_quarantined_captures_are_written_to_their_own_table(spark, scratch):
    tables = write_tables(spark, f"{scratch}/t", captures(spark, [(1, "a", "home", " "), (2, "b", "odd", "x"), (3, "c", "home", "x")]))
    got = jobs.quarantine_captures(spark, tables, f"{scratch}/out")
    assert sorted((r["capture_id"], r["reason"]) for r in got.collect()) == [(1, "html_blank"), (2, "kind_unknown")]
    assert spark.read.parquet(f"{scratch}/out/quarantined_captures.parquet").count() == 2
