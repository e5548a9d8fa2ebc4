"""Harvest and refresh semantics on small made-up captures and stored rows."""

from __future__ import annotations

from lexcat import schemas
from lexcat.plans import harvest as hv
from lexcat.plans import refresh as rf

from lexcat.operators import reports

from .test_extract import T0, TEXT_TAB, captures, props_tab

SITE = "https://vanban.example"


def law_url(item: int) -> str:
    return f"{SITE}/TW/Pages/vbpq-toanvan.aspx?ItemID={item}"


def listing(items: list[int]) -> str:
    lis = "".join(f'<li><p><a href="/TW/Pages/vbpq-toanvan.aspx?ItemID={i}">x</a></p></li>' for i in items)
    return (
        '<html><div id="grid_vanban"><div class="box-container"><div id="tabVB_lv1"><div class="header">'
        '<ul><li><a class="selected" href="#">VB <b>60</b></a></li></ul></div>'
        f'<ul class="listLaw">{lis}</ul></div></div></div></html>'
    )


def props(code: str, title: str, issuer: str | None = None) -> str:
    rows = f'<tr><td class="label">Số ký hiệu</td><td>{code}</td></tr>'
    if issuer:
        rows += f'<tr><td class="label">Cơ quan ban hành/ Chức danh / Người ký</td><td>{issuer}</td><td>a</td><td>b</td></tr>'
    return props_tab(rows).replace("Quyết định thử", title)


def central_captures(spark):
    rows = [
        (1, f"{SITE}/TW/Pages/vanban.aspx?Page=1", "law_list", listing([1, 2]), 0, "central"),
        (2, f"{SITE}/TW/Pages/vanban.aspx?Page=2", "law_list", listing([3, 1]), 0, "central"),
    ]
    cid = 10
    # Made-up laws: 1 and 3 share a code and title (3 is more complete).
    for item, (code, title, issuer) in {
        1: ("01/QĐ", "Quyết định A", None),
        2: ("02/QĐ", "Quyết định B", "UBND"),
        3: (" 01/qđ ", "quyết định  a", "UBND"),
    }.items():
        rows.append((cid, law_url(item), "law_text", TEXT_TAB, 1, "central"))
        rows.append((cid + 1, law_url(item), "law_props", props(code, title, issuer), 1, "central"))
        cid += 2
    return captures(spark, rows)


def test_central_harvest_keeps_best_record(spark):
    h = hv.central_law_harvest(central_captures(spark))
    info = sorted((r.item_id, r.doc_code) for r in h.info().collect())
    # Item 1 is listed twice (one row after keep_last); 1 and 3 share a
    # normalised code and title and 3 is more complete.
    assert info == [("2", "02/QĐ"), ("3", "01/qđ")]
    assert h.failed().count() == 0


def test_refresh_adds_newly_listed_law(spark):
    caps = central_captures(spark)
    stored = spark.createDataFrame(
        [(0, 1, "central/chunk_tw_0000.csv", "central", "TW", "2", "02/QĐ", "Quyết định B", None, "UBND",
          None, None, None, None, None, None, law_url(2))],
        schemas.LAW_ROWS,
    )
    empty_dir = spark.createDataFrame([], schemas.DIRECTIVE_ROWS)
    failed = spark.createDataFrame([(law_url(9), "central", T0, 1)], schemas.FAILED_LINKS)
    r = rf.law_refresh(rf.Inputs(caps, stored, empty_dir, failed), modes=("central",))
    frontier = sorted(x.url for x in r.frontier.collect())
    assert frontier == sorted([law_url(1), law_url(3), law_url(9)])
    delta = r.delta.collect()
    assert {d.batch_seq for d in delta} == {2}
    assert sorted(d.row_seq for d in delta) == [1, 2]
    items = sorted(x.item_id for x in r.catalogue.collect())
    assert items == ["2", "3"]
    assert [x.url for x in r.failed.collect()] == [law_url(9)]


def test_refreshes_build_on_each_other(spark, scratch):
    tables, later, out = f"{scratch}/first", f"{scratch}/later", f"{scratch}/out"
    caps = central_captures(spark)
    failed = spark.createDataFrame([(law_url(9), "central", T0, 1)], schemas.FAILED_LINKS)
    caps.write.parquet(f"{tables}/page_captures.parquet")
    failed.write.parquet(f"{tables}/failed_links.parquet")
    # By the second refresh, the newest pages list law 2 only, and law 9 can be read.
    listed = captures(spark, [
        (90, f"{SITE}/TW/Pages/vanban.aspx?Page=1", "law_list", listing([2]), 2, "central"),
        (91, law_url(9), "law_text", TEXT_TAB, 2, "central"),
        (92, law_url(9), "law_props", props("09/QĐ", "Quyết định I"), 2, "central"),
    ])
    listed.write.parquet(f"{later}/page_captures.parquet")

    rf.run_law_refresh(spark, tables, out)
    assert [r.url for r in spark.read.parquet(f"{out}/failed_links").collect()] == [law_url(9)]
    for _ in range(2):  # the second time repeats the same batch
        rf.run_law_refresh(spark, later, out, batch_seq=2)
        deltas = spark.read.parquet(f"{out}/law_rows_delta").collect()
        assert sorted((r.batch_seq, r.item_id) for r in deltas) == [(1, "1"), (1, "2"), (1, "3"), (2, "9")]
        assert sorted(r.item_id for r in spark.read.parquet(f"{out}/law_info").collect()) == ["2", "3", "9"]


def test_attachments_and_edges_of_refreshed_laws_follow_the_stored_ones(spark):
    """Stored links stay, those of newly read laws come after them."""
    stored = spark.createDataFrame(
        [(5, 7, "central/chunk_tw_0000.csv", "central", 3, "TW", "2", "02/QĐ", "https://x.example/a.doc")], schemas.DOWNLOAD_ROWS
    )
    file = '<ul class="fileAttack"><li><a href="javascript:downloadfile(\'a.pdf\',\'/files/a.pdf\');">a</a></li></ul>'
    caps = captures(spark, [
        (1, law_url(1), "law_text", TEXT_TAB, 1, "central"),
        (2, law_url(1), "law_props", props("01/QĐ", "Quyết định A").replace("</html>", f"{file}</html>"), 1, "central"),
    ])
    failed = spark.createDataFrame([(law_url(1), "central", T0, 1)], schemas.FAILED_LINKS)
    inp = rf.Inputs(
        caps, spark.createDataFrame([], schemas.LAW_ROWS), spark.createDataFrame([], schemas.DIRECTIVE_ROWS), failed,
        relation_rows=spark.createDataFrame([], schemas.RELATION_ROWS), download_rows=stored,
    )
    laws = rf.law_refresh(inp)
    assert rf.relation_refresh(inp, laws).catalogue.count() == 0
    links = rf.attachment_refresh(inp, laws).catalogue.orderBy("id").collect()
    assert (links[0].id, links[0].item_id, links[0].download_url) == (1, "2", "https://x.example/a.doc")
    assert all(r.item_id == "1" and r.download_url.endswith("/files/a.pdf") for r in links[1:])


def test_relation_reciprocity(spark):
    replaced, replaces = "Văn bản thay thế", "Văn bản bị thay thế"
    edges = spark.createDataFrame(
        [("1", "2", replaced), ("2", "1", f" {replaces} "), ("1", "3", replaced), ("1", "-", replaced), ("3", "4", "khác")],
        "item_id string, relation_item_id string, relation_type string",
    )
    info = spark.createDataFrame([("3",)], "item_id string")
    assert [tuple(r) for r in reports.relation_reciprocity(edges, info).collect()] == [("1", "3", replaced, replaces, True)]
