"""Write-then-read round trips of the sources and sinks, in fresh folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lexcat.plans import harvest as hv
from lexcat.plans import refresh as rf
from lexcat.sources.chunks import read_chunk_folder


def test_chunk_folder_groups_by_header(spark, scratch):
    folder = os.path.join(scratch, "info")
    os.makedirs(folder)
    # Made-up rows; the second file lists its columns in another order.
    with open(os.path.join(folder, "chunk_a_0000.csv"), "w", encoding="utf-8") as f:
        f.write('item_id,title\n1,"Luật A"\n2,"Quyết định, B"\n')
    with open(os.path.join(folder, "chunk_b_0000.csv"), "w", encoding="utf-8") as f:
        f.write("title,item_id,extra\nThông tư C,3,x\n")
    with open(os.path.join(folder, "merged_result.csv"), "w", encoding="utf-8") as f:
        f.write("item_id,title\n9,old\n")
    open(os.path.join(folder, "empty.csv"), "w").close()
    df = read_chunk_folder(spark, folder, ["item_id", "title"])
    got = sorted((r.item_id, r.title, r.chunk) for r in df.collect())
    assert got == [
        ("1", "Luật A", "chunk_a_0000.csv"),
        ("2", "Quyết định, B", "chunk_a_0000.csv"),
        ("3", "Thông tư C", "chunk_b_0000.csv"),
    ]
    pos = {r.item_id: r.file_pos for r in df.collect()}
    assert pos["1"] < pos["2"]


def test_refresh_writes_are_idempotent(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "refresh")
    first = rf.run_law_refresh(spark, tables, out, batch_seq=41)
    n = spark.read.parquet(os.path.join(out, "law_rows_delta")).count()
    rf.run_law_refresh(spark, tables, out, batch_seq=41)
    again = spark.read.parquet(os.path.join(out, "law_rows_delta"))
    assert again.count() == n == first.delta.count()
    assert {r.batch_seq for r in again.select("batch_seq").distinct().collect()} <= {41}


def test_harvest_rerun_gives_same_tables(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "harvest")
    hv.run_law_harvest(spark, tables, out, "central")
    info1 = sorted(spark.read.parquet(os.path.join(out, "central", "law_info")).collect())
    rel1 = sorted(spark.read.parquet(os.path.join(out, "central", "law_relation")).collect())
    hv.run_law_harvest(spark, tables, out, "central")
    assert sorted(spark.read.parquet(os.path.join(out, "central", "law_info")).collect()) == info1
    rel2 = spark.read.parquet(os.path.join(out, "central", "law_relation"))
    assert sorted(rel2.collect()) == rel1
    ids = sorted(r.id for r in rel2.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    raw = spark.read.parquet(os.path.join(out, "central", "raw_info"))
    assert raw.filter(F.col("chunk") < 0).count() == 0
