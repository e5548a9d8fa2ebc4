"""Find secrets in whole texts: passwords, keys and tokens.

An Aho-Corasick automaton finds the keywords of all rules in one pass over a
text; a rule's regular expression is tried only at a hit, anchored there.
Token formats that carry a checksum are kept only if it is right.  Long
hexadecimal strings have no keyword and are found by their length alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Prefixes of tokens whose last six characters are the base-62 CRC-32 of the thirty before.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum(payload: str) -> str:
    """The six base-62 digits of the payload's CRC-32."""
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ("akia",)), ("checked", CHECKED_PREFIXES)):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return checksum(match[1]) == match[2]


RULES = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by the order of KINDS.

    Matches of one kind do not overlap: the leftmost wins, also over a later
    one when it is then found too short or has a wrong checksum.
    """
    # Lower-casing bytes touches ASCII letters only, so positions stay the same.
    lowered = text.encode("utf-8", "replace").lower().decode()
    ends = dict.fromkeys(RULES, 0)
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    for last, (kind, length) in _keywords().iter(lowered):
        start = last - length + 1
        if start >= ends[kind] and (match := RULES[kind].match(text, start)):
            ends[kind] = match.end()
            if _accepted(kind, match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of `docs(doc_id, text, ...)`.

    `spans` holds structs (kind, start, end), empty if there is no secret.  A
    null text counts as empty; other columns are ignored; an empty table gives
    an empty result.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, f"doc_id long, spans {SPANS}")


def redacted(text: str | None, mark: str = "[REDACTED]") -> str | None:
    """The text with every secret replaced by `mark`; overlapping secrets share one mark."""
    if not text:
        return text
    out, end = [], 0
    for _, start, stop in secret_spans(text):
        if start >= end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the secrets in `text` replaced by a mark; rows and columns stay.

    `n_chars`, if there is such a column, follows the new text.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(redacted, na_action="ignore")

    out = docs.withColumn("text", redact(F.col("text").cast("string")))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("text").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType))
        out = out.withColumn("n_chars", F.coalesce(changed, "n_chars"))
    return out
