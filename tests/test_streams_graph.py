"""Streams end equal to their batch jobs; graph jobs match brute force."""

from __future__ import annotations

import os

import pytest

from lexcat import jobs
from lexcat.operators import graph

from .oracle import canonical

PAIRS = [
    ("streaming_latest_captures", "latest_captures"),
    ("streaming_fetch_outcomes", "attempt_outcomes"),
    ("streaming_directive_refresh", "directive_refresh"),
    ("streaming_law_refresh", "law_refresh"),
]


@pytest.mark.parametrize("stream,batch", PAIRS)
def test_stream_equals_batch(spark, data_dir, stream, batch):
    tables = os.path.join(data_dir, "sf0.001")
    assert canonical(getattr(jobs, stream)(spark, tables).collect()) == canonical(
        getattr(jobs, batch)(spark, tables).collect()
    )


def test_streamed_ledger_equals_accumulated(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    acc = [r[1:] for r in jobs.failure_ledger(spark, tables).collect() if r[0] == "accumulate"]
    assert canonical(jobs.streaming_failure_ledger(spark, tables).collect()) == canonical(acc)


def test_components_and_chains_brute_force(spark):
    # Made-up ids: two components, a replacement chain with a branch and a cycle.
    edges = [("1", "2"), ("2", "3"), ("3", "4"), ("2", "5"), ("7", "8"), ("8", "7"), ("9", "7"), ("10", "10")]
    df = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in ["1", "2", "3", "4", "5", "7", "8", "9", "10", "11"]], "item_id string")
    comp = {r.item_id: (r.component_id, r.size) for r in graph.connected_components(nodes, df).collect()}
    assert comp["4"] == ("1", 5) and comp["9"] == ("7", 3) and comp["11"] == ("11", 1) and comp["10"] == ("10", 1)
    chains = sorted((r.item_id, r.current_id, r.hops) for r in graph.replacement_chains(df).collect())
    assert chains == [("1", "4", 3), ("1", "5", 2), ("2", "4", 2), ("2", "5", 1), ("3", "4", 1)]


def test_pagerank_fixed_point(spark):
    import numpy as np

    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "d")]
    ranks = {r.item_id: r.rank for r in graph.pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    names = sorted(ranks)
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1 / n)
    for _ in range(500):
        contrib = np.zeros(n)
        for s, t in edges:
            contrib[idx[t]] += r[idx[s]] / out[idx[s]]
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    for name in names:
        assert abs(ranks[name] - r[idx[name]]) / r[idx[name]] < 1e-6


def test_streams_over_many_micro_batches(spark, data_dir, scratch):
    """Captures split into files in capture_id order (late rows included)
    arrive as several micro-batches; the drained streams equal the batch jobs."""
    from pyspark.sql import functions as F

    src = os.path.join(data_dir, "sf0.01")
    tables = os.path.join(scratch, "tables")
    for name in ["law_rows", "directive_rows", "failed_links", "fetch_log"]:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(tables, f"{name}.parquet"))
    caps = spark.read.parquet(os.path.join(src, "page_captures.parquet"))
    caps.repartitionByRange(5, "capture_id").sortWithinPartitions("capture_id").write.parquet(
        os.path.join(tables, "page_captures.parquet")
    )
    files = [f for f in os.listdir(os.path.join(tables, "page_captures.parquet")) if f.endswith(".parquet")]
    assert len(files) == 5
    assert caps.filter(F.col("html").isNotNull()).count() > 0
    for stream, batch in [("streaming_latest_captures", "latest_captures"), ("streaming_law_refresh", "law_refresh")]:
        assert canonical(getattr(jobs, stream)(spark, tables).collect()) == canonical(
            getattr(jobs, batch)(spark, tables).collect()
        )
