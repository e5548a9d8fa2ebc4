"""Explicit schemas of the input tables and of the catalogue tables.

Every identifier and field is text: stored rows came from CSV chunks, and
keys compare as exact strings.  Ordering columns (`batch_seq`, `row_seq`)
replace the file position that used to decide which row was "last".
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 13 fields of a law record, in published column order.
LAW_FIELDS = [
    "region_id", "item_id", "doc_code", "title", "doc_type", "issuer", "status",
    "issued_date", "effective_date", "signer_title", "signer", "scope", "url",
]
# The 10 fields of a directive record, in published column order.
DIRECTIVE_FIELDS = [
    "doc_id", "doc_code", "issued_date", "effective_date", "doc_type", "issuer",
    "signer", "title", "download_url", "url",
]
RELATION_FIELDS = ["region_id", "item_id", "new_doc_code", "relation_item_id", "relation_type"]
# An edge keeps its identity when its law's code changes.
RELATION_KEY = ["region_id", "item_id", "relation_item_id", "relation_type"]
DOWNLOAD_FIELDS = ["region_id", "item_id", "doc_code", "download_url"]

PAGE_KINDS = [
    "home", "law_list", "law_text", "law_props", "law_relations",
    "directive_list", "directive_detail",
]
LAW_KINDS = ["law_text", "law_props", "law_relations"]

PAGE_CAPTURES = _struct(
    ("capture_id", L), ("url", S), ("kind", S), ("source", S), ("region_code", S),
    ("page_no", I), ("html", S), ("fetched_at", TS),
)
FETCH_LOG = _struct(
    ("attempt_id", L), ("url", S), ("attempt", I), ("outcome", S),
    ("attempted_at", TS), ("message", S), ("capture_id", L),
)
LAW_ROWS = _struct(
    ("row_seq", L), ("batch_seq", L), ("chunk", S), ("mode", S),
    *[(f, S) for f in LAW_FIELDS],
)
RELATION_ROWS = _struct(
    ("row_seq", L), ("batch_seq", L), ("chunk", S), ("mode", S), ("id", L),
    *[(f, S) for f in RELATION_FIELDS],
)
DOWNLOAD_ROWS = _struct(
    ("row_seq", L), ("batch_seq", L), ("chunk", S), ("mode", S), ("id", L),
    *[(f, S) for f in DOWNLOAD_FIELDS],
)
DIRECTIVE_ROWS = _struct(
    ("row_seq", L), ("batch_seq", L), ("chunk", S),
    *[(f, S) for f in DIRECTIVE_FIELDS],
)
FAILED_LINKS = _struct(("url", S), ("source", S), ("recorded_at", TS), ("batch_seq", L))
REGION_LINKS = _struct(("region_code", S), ("region_url", S))

TABLES: dict[str, T.StructType] = {
    "page_captures": PAGE_CAPTURES,
    "fetch_log": FETCH_LOG,
    "law_rows": LAW_ROWS,
    "relation_rows": RELATION_ROWS,
    "download_rows": DOWNLOAD_ROWS,
    "directive_rows": DIRECTIVE_ROWS,
    "failed_links": FAILED_LINKS,
    "region_links": REGION_LINKS,
}

LAW_INFO = _struct(*[(f, S) for f in LAW_FIELDS])
LAW_RELATION = _struct(("id", L), *[(f, S) for f in RELATION_FIELDS])
LAW_DOWNLOAD = _struct(("id", L), *[(f, S) for f in DOWNLOAD_FIELDS])
DIRECTIVE_INFO = _struct(*[(f, S) for f in DIRECTIVE_FIELDS])
FAILED_URLS = _struct(("url", S))
