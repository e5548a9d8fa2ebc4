"""Properties of the plans: idempotent dedup, partition independence, and
physical plans without single-task windows or stray Python stages."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lexcat import jobs
from lexcat.operators.dedup import best_record
from lexcat.plans import consolidate as cons
from lexcat.sources.tables import read_table

from .oracle import canonical


def test_dedup_is_idempotent(spark, sf001):
    rows = cons.chunk_rows(read_table(spark, sf001, "law_rows"))
    once = cons.law_survivors(rows)
    assert canonical(cons.law_survivors(once).collect()) == canonical(once.collect())
    best = best_record(once)
    assert canonical(best_record(best).collect()) == canonical(best.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    rows = read_table(spark, sf001, "law_rows")
    a = cons.consolidate_laws(rows)
    b = cons.consolidate_laws(rows.repartition(13, F.rand(seed=5)))
    assert canonical(a.collect()) == canonical(b.collect())
    rel = read_table(spark, sf001, "relation_rows")
    ids_a = cons.consolidate_relations(rel)
    ids_b = cons.consolidate_relations(rel.repartition(7, "item_id"))
    assert canonical(ids_a.collect()) == canonical(ids_b.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_window_runs_in_one_partition(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for job in [jobs.consolidate_laws, jobs.combine_info, jobs.revision_history, jobs.attempt_outcomes,
                jobs.latest_captures, jobs.law_details, jobs.central_law_harvest]:
        plan = _plan(job(spark, tables))
        for line in plan.splitlines():
            assert not ("Window" in line and "SinglePartition" in line), (job.__name__, line)


def test_python_runs_only_in_the_parse_stage(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for job in [jobs.consolidate_laws, jobs.law_details, jobs.relation_edges, jobs.directive_properties,
                jobs.attempt_outcomes, jobs.combine_relations, jobs.local_law_harvest]:
        plan = _plan(job(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
