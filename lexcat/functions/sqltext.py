"""SQL text fragments for the result SQL kept beside each query.

The result SQL states what a query returns in plain SQL over the input
tables (registered as views under their names); the tests run it in DuckDB
and compare it with the Spark job.  These helpers spell the text rules of
`lexcat.functions.text` in that dialect.
"""

from __future__ import annotations

# Unicode white space: ASCII spaces, vertical tab, NEL and separators.
WS = r"[\s\x{0B}\x{85}\p{Z}]"


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def squish(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'), ' ')"


def missing(x: str) -> str:
    return f"({x} IS NULL OR lower({utrim(x)}) IN ('', '-', 'none'))"


def null_if_missing(x: str) -> str:
    return f"CASE WHEN {missing(x)} THEN NULL ELSE {x} END"


def match_key(x: str) -> str:
    k = f"lower({squish(x)})"
    return f"CASE WHEN {k} IN ('', '-', 'none') THEN NULL ELSE {k} END"


def file_name(x: str) -> str:
    return f"regexp_extract({x}, '[^/]*$')"


def iso_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%d')::DATE END"


def law_date(x: str) -> str:
    parsed = f"try_strptime({x}, '%d/%m/%Y')"
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {parsed} IS NOT NULL "
        f"THEN strftime({parsed}, '%Y-%m-%d') ELSE {x} END"
    )


LAW_COLS = (
    "region_id, item_id, doc_code, title, doc_type, issuer, status, issued_date, "
    "effective_date, signer_title, signer, scope, url"
)
LAW_FIELD_NAMES = [c.strip() for c in LAW_COLS.split(",")]


def nullified(fields: list[str], alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return ", ".join(f"{null_if_missing(p + f)} AS {f}" for f in fields)
