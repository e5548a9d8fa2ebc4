"""Operators on small made-up tables: ids, sequential windows, dedup rules."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexcat import schemas
from lexcat.operators import fetch
from lexcat.operators.dedup import best_record
from lexcat.operators.ids import serial_ids
from lexcat.operators.sequence import previous_values, running_count
from lexcat.plans import consolidate as cons


def law_row(row_seq, batch_seq=1, mode="local", **fields):
    base = {f: None for f in schemas.LAW_FIELDS}
    base.update(fields)
    return (row_seq, batch_seq, f"{mode}/chunk_x_0000.csv", mode, *[base[f] for f in schemas.LAW_FIELDS])


def laws(spark, rows):
    return spark.createDataFrame(rows, schemas.LAW_ROWS)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=300, unique=True))
def test_serial_ids_gapless_and_ordered(spark, values):
    shuffled = values[:]
    random.shuffle(shuffled)
    df = spark.createDataFrame([(v, v % 3) for v in shuffled], "k long, g long").repartition(7)
    got = {r.k: r.id for r in serial_ids(df, ["k"], buckets=4).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
    per_group = serial_ids(df, ["k"], group=["g"], buckets=3).collect()
    for g in range(3):
        ks = sorted(v for v in values if v % 3 == g)
        assert sorted((r.k, r.id) for r in per_group if r.g == g) == [(k, i + 1) for i, k in enumerate(ks)]


def test_sequential_windows_match_plain_windows(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(20)}", i, rnd.randrange(4) + 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, pos long, attempt int")
    bucket = [F.floor(F.col("pos") / 37)]
    prev = previous_values(df, ["key"], ["pos"], bucket, ["attempt"]).collect()
    runs = running_count(df, ["key"], ["pos"], bucket, F.col("attempt") == 1, "n").collect()
    by_key: dict[str, list] = {}
    for key, pos, attempt in rows:
        by_key.setdefault(key, []).append((pos, attempt))
    want_prev, want_run = {}, {}
    for key, items in by_key.items():
        items.sort()
        count = 0
        for i, (pos, attempt) in enumerate(items):
            want_prev[pos] = (items[i - 1][1] if i else None, i == 0)
            count += attempt == 1
            want_run[pos] = count
    assert {r.pos: (r.prev_attempt, r.is_first) for r in prev} == want_prev
    assert {r.pos: r.n for r in runs} == want_run


def test_keep_last_shares_missing_item_ids(spark):
    df = laws(spark, [
        law_row(1, 1, item_id=None, title="a"),
        law_row(2, 1, item_id="", title="b"),
        law_row(3, 2, item_id="7", title="c"),
        law_row(4, 1, item_id="7", title="late"),
    ])
    got = sorted((r.item_id, r.title) for r in cons.law_survivors(df).collect())
    assert got == [("", "b"), ("7", "c")]


def test_best_record_ties_and_unmatchable_rows(spark):
    df = laws(spark, [
        law_row(1, doc_code="01/QĐ", title="Quyết định A", issuer="UBND"),
        law_row(2, doc_code=" 01/qđ ", title="quyết  định a", issuer="UBND tỉnh"),  # longer issuer wins
        law_row(3, doc_code="02", title="X", issuer="B"),
        law_row(4, doc_code="02", title="x", issuer="B"),  # equal score and length: later wins
        law_row(5, doc_code="03", title=None),
        law_row(6, doc_code="03", title="-"),  # no title: both survive
    ])
    got = sorted(r.row_seq for r in best_record(df).collect())
    assert got == [2, 4, 5, 6]


def test_attempt_after_four_fails(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, "u", i + 1, "ok" if i == 4 else "error", t0 + dt.timedelta(minutes=i), None, None) for i in range(5)]
    rows.append((9, "v", 3, "ok", t0, None, None))  # no attempt 1: a fetch of its own
    out = {r.url: r for r in fetch.attempt_outcomes(spark.createDataFrame(rows, schemas.FETCH_LOG)).collect()}
    assert (out["u"].attempts, out["u"].first_ok_attempt, out["u"].outcome) == (5, 5, "failed")
    assert (out["v"].attempts, out["v"].first_ok_attempt, out["v"].outcome) == (1, 3, "ok")


def test_combine_relations_keeps_edges_of_both_modes(spark):
    rows = [
        (1, 1, "central/c.csv", "central", 5, "TW", "1", "a", "2", "Văn bản căn cứ"),
        (2, 1, "local/c.csv", "local", 5, "TW", "1", "a", "2", "Văn bản căn cứ"),
    ]
    rel = cons.combine_relations(cons.consolidate_relations(spark.createDataFrame(rows, schemas.RELATION_ROWS)))
    assert sorted(r.id for r in rel.collect()) == [1, 2]


def test_missing_tables_publish_as_empty(spark, tmp_path):
    from lexcat.jobs import publish_tables, publish_summary

    out = tmp_path / "published"
    df = publish_tables(spark, str(tmp_path / "no-tables"), out_dir=str(out))
    assert df.count() == 0
    assert sorted(p.name for p in out.iterdir()) == ["directive_info", "law_download", "law_info", "law_relation"]
    header = spark.read.option("header", True).csv(str(out / "law_info")).columns
    assert header == schemas.LAW_FIELDS
    summary = {r.table_name: (r.rows, r.produced) for r in publish_summary(spark, str(tmp_path / "no-tables")).collect()}
    assert summary == {t: (0, False) for t in ["law_info", "law_relation", "law_download", "directive_info"]}


def test_daily_outcomes_use_utc_days(spark):
    t = dt.datetime(2024, 1, 1, 23, 30)
    rows = [(1, "u", 1, "ok", t, None, None)]
    log = spark.createDataFrame(rows, schemas.FETCH_LOG)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        days = [r.day for r in fetch.fetch_daily_outcomes(fetch.attempt_outcomes(log)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert days == [dt.date(2024, 1, 1)]


def test_success_share_rounds_exact_halves_to_even(spark):
    from lexcat.operators.frontier import share_in_tenths

    cases = [(1, 8), (3, 8), (1, 3), (2, 3), (0, 5), (5, 5), (49, 400), (51, 400), (3, 2000), (1, 16)]
    df = spark.createDataFrame(cases, "s long, t long")
    got = [r.p for r in df.select((share_in_tenths(F.col("s"), F.col("t")) / 10).alias("p")).collect()]
    from decimal import ROUND_HALF_EVEN, Decimal

    want = [float((Decimal(100 * s) / Decimal(t)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)) for s, t in cases]
    assert got == want
