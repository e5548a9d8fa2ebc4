"""Extraction rules over small hand-written pages.

All pages, codes, titles and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from lexcat import schemas
from lexcat.operators import extract as ex
from lexcat.operators import frontier as fr

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
LAW = "https://vanban.example/hanoi/Pages/vbpq-toanvan.aspx?ItemID=12&itemx=3"

TEXT_TAB = (
    '<html><body><div class="header"><ul><li><a href="#t">Toàn văn</a></li>'
    '<li><a href="#p">Thuộc tính</a></li><li><a href="#r">VB liên quan</a></li></ul></div>'
    '<div class="vbSo">Số: 12/2021/QĐ-UBND</div>'
    '<div class="vbInfo"><ul><li>Hiệu lực: Còn hiệu lực</li><li>Ngày có hiệu lực: 5/3/2021</li></ul></div>'
    "</body></html>"
)


def props_tab(rows: str, extra: str = "") -> str:
    return (
        '<html><body><div class="vbInfo"><ul><li>Hiệu lực: Hết hiệu lực</li></ul></div>'
        f'<div class="vbProperties"><table><tbody><tr><td class="title">Quyết định thử</td></tr>{rows}'
        f"</tbody></table></div>{extra}</body></html>"
    )


def captures(spark, rows):
    """rows: (capture_id, url, kind, html[, fetched_at offset minutes, source])."""
    out = []
    for r in rows:
        cid, url, kind, html = r[:4]
        minutes = r[4] if len(r) > 4 else 0
        source = r[5] if len(r) > 5 else ("directive" if kind.startswith("directive") else "local")
        page_no = 1 if kind.endswith("_list") else None
        region = "hanoi" if source == "local" else None
        out.append((cid, url, kind, source, region, page_no, html, T0 + dt.timedelta(minutes=minutes)))
    return spark.createDataFrame(out, schemas.PAGE_CAPTURES)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def test_law_properties_labels_dates_and_cells(spark):
    decomposed = unicodedata.normalize("NFD", "Số ký hiệu")
    rows = (
        f'<tr><td class="label">{decomposed}</td><td> 12/2021/QĐ-UBND </td>'
        '<td class="label">Ngày ban hành</td><td>5/3/2021</td></tr>'
        '<tr><td class="label">Loại văn bản</td><td>Quyết định</td>'
        '<td class="label">Ngày có hiệu lực</td><td>31/02/2021</td></tr>'
        '<tr><td class="label">Phạm vi</td><td><ul><li>Tỉnh A</li><li>Tỉnh B</li></ul></td></tr>'
        '<tr><td class="label">Cơ quan ban hành/ Chức danh / Người ký</td><td>UBND</td><td>Chủ tịch</td><td>Ông A</td></tr>'
        '<tr><td class="label">Cơ quan ban hành/ Chức danh / Người ký</td><td>HĐND</td></tr>'
    )
    df = captures(spark, [(1, LAW, "law_props", props_tab(rows))])
    r = one(ex.law_properties(df))
    assert r["region_id"] == "hanoi" and r["item_id"] == "12"
    assert r["doc_code"] == "12/2021/QĐ-UBND"
    assert r["issued_date"] == "2021-03-05"
    assert r["effective_date"] == "31/02/2021"
    assert r["doc_type"] == "Quyết định"
    assert r["scope"] == "Tỉnh A"
    # The later issuer label overwrites the issuer; its missing cells leave
    # the signer fields of the earlier label in place.
    assert (r["issuer"], r["signer_title"], r["signer"]) == ("HĐND", "Chủ tịch", "Ông A")
    assert r["status"] == "Hết hiệu lực"
    assert r["title"] == "Quyết định thử"


def test_law_details_acceptance_and_fallback(spark):
    no_table = "<html><body><div class='vbInfo'><ul><li>x</li></ul></div></body></html>"
    markup_tab = TEXT_TAB.replace("Thuộc tính", '<span class="properties">TT</span>')
    rejected_tab = TEXT_TAB.replace("Thuộc tính", "Khác")
    url2 = LAW.replace("ItemID=12", "ItemID=13")
    url3 = LAW.replace("ItemID=12", "ItemID=14")
    df = captures(
        spark,
        [
            (1, LAW, "law_text", TEXT_TAB),
            (2, LAW, "law_props", no_table),
            (3, url2, "law_text", markup_tab),
            (4, url3, "law_text", rejected_tab),
        ],
    )
    details = ex.LawDetails(df)
    info = {r["url"]: r.asDict() for r in details.info().collect()}
    assert set(info) == {LAW, url2}
    r = info[LAW]
    assert r["doc_code"] == "12/2021/QĐ-UBND"
    assert r["status"] == "Còn hiệu lực"
    assert r["effective_date"] == "2021-03-05"
    assert r["title"] is None
    assert [x.url for x in details.rejected().collect()] == [url3]


def test_fallback_without_code_div_keeps_only_keys(spark):
    page = TEXT_TAB.replace('<div class="vbSo">Số: 12/2021/QĐ-UBND</div>', "")
    r = one(ex.law_fallback(captures(spark, [(1, LAW, "law_text", page)])))
    assert (r["region_id"], r["item_id"], r["url"]) == ("hanoi", "12", LAW)
    assert r["doc_code"] is None and r["status"] is None and r["effective_date"] is None


def test_fallback_effective_date_keeps_label_when_unparsable(spark):
    page = TEXT_TAB.replace("Ngày có hiệu lực: 5/3/2021", "Ngày có hiệu lực: Đang cập nhật")
    r = one(ex.law_fallback(captures(spark, [(1, LAW, "law_text", page)])))
    assert r["effective_date"] == "Ngày có hiệu lực: Đang cập nhật"


def test_relation_edges(spark):
    rel = (
        '<html><body><div class="vbLienQuan"><div class="content"><table><tbody>'
        "<tr><td>Nội dung đang cập nhật.</td></tr>"
        "<tr><td> Văn bản  căn cứ </td><td><ul class='listVB'>"
        "<li><div><p><a href='/TW/Pages/vbpq-toanvan.aspx?ItemID=95001'>A</a></p><p>x</p></div></li>"
        "<li><div><p>không có liên kết</p></div></li>"
        "<li><div><p><a href='/x.aspx?ItemID=&amp;foo=1&amp;itemid=77'>B</a></p></div></li>"
        "</ul></td></tr></tbody></table></div></div></body></html>"
    )
    df = captures(spark, [(1, LAW, "law_text", TEXT_TAB), (2, LAW, "law_relations", rel)])
    edges = sorted(ex.LawDetails(df).relations().collect(), key=lambda r: r.pos)
    assert [(e.pos, e.relation_item_id, e.relation_type) for e in edges] == [
        (0, "95001", "Văn bản căn cứ"), (1, "-", "Văn bản căn cứ"), (2, "77", "Văn bản căn cứ"),
    ]
    assert {e.new_doc_code for e in edges} == {"12/2021/QĐ-UBND"}
    assert {(e.region_id, e.item_id) for e in edges} == {("hanoi", "12")}


def test_attachment_tiers(spark):
    links = "".join(
        f"<li><a class='show_hide' href=\"javascript:downloadfile('f{i}','/tep/{name}')\">t</a></li>"
        for i, name in enumerate(["a.pdf", "b.DOCX", "c.doc", "d.txt", "e.pdf?v=1"])
    )
    extra = f'<div id="divShowDialogDownload"><ul class="fileAttack">{links}</ul></div>'
    df = captures(spark, [(1, LAW, "law_props", props_tab("", extra))])
    links_df = ex.attachment_links(df)
    got = sorted((r.pos, r.download_url, r.priority) for r in links_df.collect())
    assert got == [
        (0, "https://vanban.example/tep/a.pdf", 2),
        (1, "https://vanban.example/tep/b.DOCX", 1),
        (2, "https://vanban.example/tep/c.doc", 1),
    ]
    best = sorted(r.download_url for r in ex.best_attachment_tier(links_df).collect())
    assert best == ["https://vanban.example/tep/b.DOCX", "https://vanban.example/tep/c.doc"]


def test_directive_properties(spark):
    url = "https://chidao.example/he-thong-van-ban?classid=2&DocID=3000000052"
    page = (
        '<html><body><div id="ctrl_190596_91_Content"><table>'
        "<tr><td>Số ký hiệu</td><td>1/CT</td></tr>"
        "<tr><td>Số ký hiệu</td><td>2/CT</td></tr>"
        "<tr><td>Ngày ban hành</td><td>14-09-2021</td></tr>"
        "<tr><td>Ngày có hiệu lực</td><td>31-02-2021</td></tr>"
        "<tr><td>Trích yếu </td><td>Chỉ thị thử</td></tr>"
        "<tr><td>Tài liệu đính kèm</td><td><a href='/tailieu/x.pdf'>Tải về</a></td></tr>"
        "<tr><td>Ghi chú</td></tr></table></div></body></html>"
    )
    r = one(ex.directive_properties(captures(spark, [(1, url, "directive_detail", page)])))
    assert r["doc_id"] == "3000000052"
    assert r["doc_code"] == "2/CT"
    assert r["issued_date"] == "2021-09-14"
    assert r["effective_date"] is None
    assert r["title"] == "Chỉ thị thử"
    assert r["download_url"] == "https://chidao.example/tailieu/x.pdf"


def test_directive_second_table_fallback_and_missing_table(spark):
    u1 = "https://chidao.example/x?docid=1"
    u2 = "https://chidao.example/x?mode=detail&id=5&docid="
    page = (
        '<html><body><div id="block_detail"><table><tr><td>Số ký hiệu</td><td>wrong</td></tr></table>'
        "<table><tr><td>Số ký hiệu</td><td>9/CT</td></tr></table></div></body></html>"
    )
    df = captures(spark, [(1, u1, "directive_detail", page), (2, u2, "directive_detail", "<html><p>x</p></html>")])
    r = one(ex.directive_properties(df))
    assert (r["url"], r["doc_code"], r["doc_id"]) == (u1, "9/CT", "1")


def test_listing_links_and_totals(spark):
    law_list = (
        '<html><body><div id="grid_vanban"><div class="box-container"><div id="tabVB_lv1"><div class="header">'
        '<ul><li><a class="selected" href="#">Văn bản <b>12.345</b></a></li></ul></div>'
        '<ul class="listLaw"><li><p><a href="/hanoi/Pages/a.aspx?ItemID=1">A</a></p></li>'
        "<li><p>no link</p></li>"
        '<li><p><a href="https://vanban.example/hanoi/Pages/a.aspx?ItemID=2">B</a></p></li></ul>'
        "</div></div></div></body></html>"
    )
    list_url = "https://vanban.example/hanoi/Pages/vanban.aspx?Page=1"
    dir_rows = "".join(f"<tr><td><a href='/d?docid={i}'>{i}</a></td></tr>" for i in range(5))
    dir_list = (
        '<html><body><div class="document-content"><table class="table search-result">'
        f"<tr class='hdr'><th>h</th></tr>{dir_rows}"
        "<tr class='grid-pager'><th class='th-detail'><span>1 - 50 | 46955</span>"
        "<a href=\"javascript:__doPostBack('grid','Page$2')\">2</a></th></tr><tr><td></td></tr>"
        "</table></div></body></html>"
    )
    dir_url = "https://chidao.example/he-thong-van-ban?page=1"
    df = captures(spark, [(1, list_url, "law_list", law_list), (2, dir_url, "directive_list", dir_list)])
    links = sorted((r.pos, r.url) for r in ex.law_listing_links(df).collect())
    assert links == [
        (0, "https://vanban.example/hanoi/Pages/a.aspx?ItemID=1"),
        (2, "https://vanban.example/hanoi/Pages/a.aspx?ItemID=2"),
    ]
    dlinks = sorted((r.pos, r.url) for r in ex.directive_listing_links(df).collect())
    assert dlinks == [(i, f"https://chidao.example/d?docid={i}") for i in range(5)]
    totals = {r.url: r.total_docs for r in ex.listing_totals(df).collect()}
    assert totals == {list_url: 12345, dir_url: 46955}
    pager = [(r.label, r.target_page) for r in ex.pager_targets(df).collect()]
    assert pager == [("2", 2)]


def test_short_result_table_gives_no_links(spark):
    page = (
        '<html><div class="document-content"><table class="table search-result">'
        "<tr><th>h</th></tr><tr><td><a href='/d?docid=1'>1</a></td></tr><tr></tr></table></div></html>"
    )
    df = captures(spark, [(1, "https://chidao.example/l", "directive_list", page)])
    assert ex.directive_listing_links(df).count() == 0
    assert one(ex.listing_totals(df))["total_docs"] == 0


def test_latest_capture_ignores_late_and_blank_rows(spark):
    old = props_tab('<tr><td class="label">Loại văn bản</td><td>Cũ</td></tr>')
    new = props_tab('<tr><td class="label">Loại văn bản</td><td>Mới</td></tr>')
    df = captures(
        spark,
        [
            (5, LAW, "law_props", new, 10),
            (9, LAW, "law_props", old, 1),  # arrives later, fetched earlier
            (11, LAW, "law_props", "    ", 30),  # blank page
        ],
    )
    assert one(ex.law_properties(df))["doc_type"] == "Mới"


def test_region_directory(spark):
    home = (
        '<html><div class="list-diaphuong"><div class="container"><table><tr><td>x</td></tr><tr><td><ul>'
        '<li><a href="/TW">TW</a></li><li><a href="/hanoi/">Hà Nội</a></li><li>none</li><li><a href="">empty</a></li>'
        '<li><a href="https://vanban.example/">root</a></li><li><a href="/Hue">Huế</a></li>'
        "</ul></td></tr></table></div></div></html>"
    )
    df = captures(spark, [(1, "https://vanban.example/TW/Pages/home.aspx", "home", home)])
    got = sorted((r.pos, r.region_code, r.region_url) for r in ex.region_directory(df).collect())
    assert got == [(1, "hanoi", "https://vanban.example/hanoi/"), (5, "Hue", "https://vanban.example/Hue")]


@pytest.mark.parametrize(
    "url,family,region,key",
    [
        ("https://vanban.example/hanoi/Pages/x.aspx?ItemID=12&itemx=3", "law_text", "hanoi", "12"),
        ("https://vanban.example/a/b.aspx?ItemID=&itemId=5", "law_props", "a", "5"),
        ("https://vanban.example/a/b.aspx?Keyword=&ItemID=%20120%20", "law_text", "a", "120"),
        ("https://vanban.example/a/b.aspx?x=1", "law_text", "a", ""),
        ("https://vanban.example", "law_text", None, ""),
        ("https://chidao.example/v?mode=detail&id=7&docid=", "directive_detail", "v", "-"),
        ("https://chidao.example/v?DocID=42&x=1", "directive_detail", "v", "42"),
        ("https://chidao.example/v bad?docid=x&DOCID=9", "directive_detail", "v bad", "x"),
    ],
)
def test_url_keys(spark, url, family, region, key):
    html = "<html></html>"
    r = one(ex.url_keys(captures(spark, [(1, url, family, html)])))
    assert (r["region_id"], r["item_key"]) == (region, key)


def test_page_plan(spark):
    totals = spark.createDataFrame(
        [("local", "a", 0), ("local", "b", 30), ("local", "c", 31), ("directive", None, 51)],
        "source string, region_code string, total_docs bigint",
    )
    got = {}
    for r in fr.page_plan(totals).collect():
        got[(r.source, r.region_code)] = got.get((r.source, r.region_code), 0) + 1
    assert got == {("local", "b"): 1, ("local", "c"): 2, ("directive", None): 2}
