"""Version comparison, nested documents, articles and listing gaps on made-up rows."""

from __future__ import annotations

import json

from lexcat.operators import changes
from lexcat.operators import extract as ex
from lexcat.operators import frontier as fr

from .test_extract import captures


def test_table_changes(spark):
    schema = "id string, title string, note string"
    before = spark.createDataFrame([("1", "a", None), ("2", "b", "x"), ("3", "c", "y"), ("4", "d", None)], schema)
    after = spark.createDataFrame([("1", "a", None), ("2", "b ", None), ("4", "D", None), ("5", None, None)], schema)
    got = {r["id"]: (r["change"], r["changed_fields"]) for r in changes.table_changes(before, after, ["id"]).collect()}
    assert got == {"2": ("changed", ["title", "note"]), "3": ("removed", []), "4": ("changed", ["title"]), "5": ("added", [])}


def test_children_are_nested_in_id_order(spark, scratch):
    laws = spark.createDataFrame([("a", "1", "x"), ("a", "2", "y"), (None, "1", "z")], "region_id string, item_id string, title string")
    edges = spark.createDataFrame(
        [(3, "a", "1", "t3", "c"), (1, "a", "1", "t1", "d"), (2, "a", "1", None, "e"), (4, None, "1", "t", "f"), (5, "b", "9", "t", "g")],
        "id long, region_id string, item_id string, kind string, target string",
    )
    nested = changes.with_children(laws, edges, ["region_id", "item_id"], "edges", ["kind", "target"])
    nested = changes.with_children(nested, edges, ["region_id", "item_id"], "targets", ["target"])
    nested.write.json(f"{scratch}/json")
    got = {r["title"]: r for r in (json.loads(line["value"]) for line in spark.read.text(f"{scratch}/json").collect())}
    assert [e.get("kind") for e in got["x"]["edges"]] == ["t1", None, "t3"] and got["x"]["targets"] == ["d", "e", "c"]
    assert got["y"]["edges"] == got["z"]["edges"] == got["y"]["targets"] == []


def test_law_articles(spark):
    page = (
        "<p>Căn cứ</p><P>Điều 1. Phạm&nbsp;vi\n <b>áp</b> dụng</P><p> </p><div><p>1. Khoản</div><p>ĐIỀU 2.</p>"
        "<p>Điều 2. Lặp lại</p><p>Theo Điều 3. thì</p><p>Điều khoản</p><p>Điều 10.Cuối"
    )
    rows = [(1, "https://vanban.example/hanoi/x.aspx?ItemID=5", "law_text", "<p>Điều 9. Cũ"), (2, "https://vanban.example/hanoi/x.aspx?ItemID=5", "law_text", page, 5),
            (3, "https://vanban.example/hanoi/x.aspx?ItemID=6", "law_text", "<p>Không có điều</p>"), (4, "https://vanban.example/hanoi/x.aspx?ItemID=7", "law_text", "<div>")]
    got = [tuple(r) for r in ex.law_articles(captures(spark, rows)).orderBy("pos").collect()]
    url = "https://vanban.example/hanoi/x.aspx?ItemID=5"
    assert got == [
        (url, 0, "hanoi", "5", "1", "Điều 1. Phạm vi áp dụng\n1. Khoản"), (url, 1, "hanoi", "5", "2", "ĐIỀU 2."),
        (url, 2, "hanoi", "5", "2", "Điều 2. Lặp lại\nTheo Điều 3. thì\nĐiều khoản"), (url, 3, "hanoi", "5", "10", "Điều 10.Cuối"),
    ]


def test_listing_gaps(spark):
    planned = [("central", "TW", p) for p in range(1, 8)] + [("directive", None, p) for p in range(1, 4)] + [("local", "hue", 1)]
    seen = captures(spark, [(i, f"u{i}", "law_list", "x", 0, "central") for i in range(2)]).drop("page_no", "region_code").crossJoin(
        spark.createDataFrame([("TW", 3), ("TW", 4), ("TW", 7), ("TW", 99)], "region_code string, page_no int")
    ).unionByName(captures(spark, [(9, "d", "directive_list", "x"), (10, "e", "law_list", " ")]))
    gaps = fr.listing_gaps(spark.createDataFrame(planned, "source string, region_code string, page_no int"), seen)
    assert sorted(map(tuple, gaps.collect()), key=str) == [("central", "TW", 1, 2), ("central", "TW", 5, 6), ("directive", None, 2, 3), ("local", "hue", 1, 1)]
