"""Rules of the catalogue on small made-up rows, with the expected rows written by hand."""

from __future__ import annotations

import time

from lexcat.functions.html import extract_page, parse_html
from lexcat.operators import ids
from lexcat.operators.graph import pagerank
from lexcat.plans import consolidate, publish
from lexcat.schemas import DIRECTIVE_FIELDS, DOWNLOAD_FIELDS, LAW_FIELDS, RELATION_FIELDS

EDGE = "row_seq long, batch_seq long, chunk string, mode string, id long, " + ", ".join(f"{f} string" for f in RELATION_FIELDS)


def test_an_edge_survives_a_new_code_of_its_law(spark):
    rows = [
        (1, 1, "central/chunk_tw_0001.csv", "central", 1, "TW", "7", "01_QD", "9", "replaces"),
        (2, 2, "central/updated_result.csv", "central", 1, "TW", "7", "02_QD", "9", "replaces"),
        (3, 2, "central/updated_result.csv", "central", 2, "TW", "7", "02_QD", "9", "amends"),
    ]
    stored = spark.createDataFrame(rows, EDGE)
    got = consolidate.consolidate_relations(stored).orderBy("id").collect()
    assert [(r["id"], r["new_doc_code"], r["relation_type"]) for r in got] == [(1, "02_QD", "replaces"), (2, "02_QD", "amends")]


def test_reports_do_not_number_rows(spark, sf0001, monkeypatch):
    from lexcat import jobs

    def refuse(*args, **kwargs):
        raise AssertionError("rows are numbered")

    monkeypatch.setattr(ids, "serial_ids", refuse)
    monkeypatch.setattr(consolidate, "serial_ids", refuse)
    for job in (jobs.relation_type_counts, jobs.attachment_format_mix, jobs.publish_summary, jobs.approx_top_cited):
        assert job(spark, sf0001).count() > 0


def test_unfinished_last_tag_gives_no_text():
    assert parse_html("<td>Director</td").text() == "Director"
    assert parse_html('<p>a<a href="x').text() == "a"
    assert parse_html("<p title='a > b' class=c>x</p>").text() == "x"


def test_deep_and_broken_pages_are_parsed_in_linear_time():
    deep = "<div class=header><ul><li><a>" + "<span>" * 3000 + "properties" + "</span>" * 3000 + "</a></ul></div>"
    assert "properties" in str(extract_page("law_text", deep)["tabs"])
    start = time.time()
    parse_html("<a " * 200_000)
    parse_html("<a href=\"x\" <!" * 50_000)
    assert time.time() - start < 20


def test_published_values_are_read_back_unchanged(spark, scratch):
    odd = ' pad "quoted", line\nbreak '
    tables = {
        "law_info": (LAW_FIELDS, ""), "law_relation": (RELATION_FIELDS, "id long, "),
        "law_download": (DOWNLOAD_FIELDS, "id long, "), "directive_info": (DIRECTIVE_FIELDS, ""),
    }
    frames = {}
    for name, (fields, first) in tables.items():
        row = (*([1] if first else []), odd, None, *["x"] * (len(fields) - 2))
        frames[name] = spark.createDataFrame([row], first + ", ".join(f"{f} string" for f in fields))
    paths = publish.write_catalogue(publish.Catalogue(**frames), scratch)
    for name, df in frames.items():
        got = publish.read_published(spark, paths[name], df.schema).collect()
        assert [tuple(r) for r in got] == [tuple("-" if v is None else v for v in r) for r in df.collect()]


def test_ranks_reach_the_fixed_point(spark):
    import numpy as np

    edges = [(i, j) for i in range(40) for j in (i * 7 % 40, i * i % 37) if i != j and i % 9]
    edges = sorted(set(edges))
    nodes = sorted({n for e in edges for n in e})
    at = {n: i for i, n in enumerate(nodes)}
    move = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        move[at[b], at[a]] = 1 / sum(e[0] == a for e in edges)
    move[:, move.sum(axis=0) == 0] = 1 / len(nodes)
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * move, np.full(len(nodes), 0.15 / len(nodes)))
    got = pagerank(spark.createDataFrame([(str(a), str(b)) for a, b in edges], "src string, dst string")).collect()
    assert len(got) == len(nodes)
    assert all(abs(r["rank"] / want[at[int(r["item_id"])]] - 1) < 1e-6 for r in got)
