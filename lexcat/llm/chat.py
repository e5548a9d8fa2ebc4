"""Format conversations as training text with a loss mask.

Every turn is written between control strings.  Control strings that occur in a
turn's own text are escaped by a backslash after their first character, one
more if there are backslashes already, so that reading gives the text back.

A batch of turns is assembled by columns: from the lengths of all segments
follow their offsets in the output, from these the place of every byte, and all
headers, texts and ends are copied at once into one buffer, which is then the
data of the output column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
# What follows the first character of the control strings that common chat templates use.
CONTROL = {"<": (r"\|im_start\|>", r"\|im_end\|>", r"\|endoftext\|>", "s>", "/s>"), r"\[": (r"INST\]", r"/INST\]")}
ESCAPE = [rf"({first})(\\*(?:{'|'.join(rest)}))" for first, rest in CONTROL.items()]
UNESCAPE = [re.compile(rf"({first})\\(\\*(?:{'|'.join(rest)}))") for first, rest in CONTROL.items()]
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
TRAINED_ROLE = "assistant"
# A conversation whose texts are longer than this many bytes is written in several parts.
PART_BYTES = 16 << 20


def escape(texts: pa.Array) -> pa.Array:
    for pattern in ESCAPE:
        texts = pc.replace_substring_regex(texts, pattern, r"\1\\\2")
    return texts


def unescape(text: str) -> str:
    for pattern in UNESCAPE:
        text = pattern.sub(r"\1\2", text)
    return text


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles stand on a line of their own, so their line breaks are escaped as well."""
    return pc.replace_substring(pc.replace_substring(escape(roles), "\\", "\\\\"), "\n", "\\n")


def unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation, or a part of one, was made from."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The data of a string column and the offsets of its values."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def assemble(segments: list[pa.Array]) -> tuple[pa.Buffer, np.ndarray]:
    """One buffer with the rows' segments one after another, and the byte offset of each row."""
    parts = [_bytes(s) for s in segments]
    lengths = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]) if len(ends) else 0)
    out = np.frombuffer(buffer, np.uint8)
    for i, (data, offsets) in enumerate(parts):
        source = data[offsets[0] : offsets[-1]]
        shift = np.repeat(starts[:, i] - (offsets[:-1] - offsets[0]), lengths[:, i])
        out[np.arange(len(source)) + shift] = source
    return buffer, np.append(starts[:, 0], ends[-1, -1])


def format_batch(turns: pa.Table) -> pa.RecordBatch:
    """Format whole parts: `turns(conv_id, part, role, text)`, sorted, each part complete."""
    turns = turns.combine_chunks()
    conv, part, role, text = (turns.column(c).chunk(0) for c in ("conv_id", "part", "role", "text"))
    n = len(conv)
    written_role, written = escape_role(role), escape(text)
    fixed = [pa.array([s] * n, pa.string()) for s in (OPEN, AFTER_ROLE, CLOSE)]
    segments = [fixed[0], written_role, fixed[1], written, fixed[2]]
    buffer, offsets = assemble(segments)
    characters = np.stack([pc.utf8_length(s).to_numpy() for s in segments], axis=1).astype(np.int64)
    keys = np.stack([conv.to_numpy(zero_copy_only=False), part.to_numpy()])
    first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    last = np.append(first[1:], n)
    total = np.append(0, np.cumsum(characters.sum(axis=1)))
    text_start = total[:-1] + characters[:, :3].sum(axis=1)
    trained = np.flatnonzero(pc.equal(role, TRAINED_ROLE).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, trained, side="right") - 1
    begins = text_start[trained] - total[first[owner]]
    spans = pa.StructArray.from_arrays(
        [pa.array(begins), pa.array(begins + characters[trained, 3])], ["start", "end"]
    )
    edges = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            conv.take(pa.array(first)), part.take(pa.array(first)), pa.array(last - first),
            pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets[np.append(first, n)].astype(np.int32)), buffer),
            pa.ListArray.from_arrays(pa.array(edges), spans),
        ],
        ["conv_id", "part", "n_turns", "formatted", "loss"],
    )


def _complete_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted turns so that no part is torn, and number the parts of long conversations.

    A part ends with the turn that takes the conversation's texts past a multiple of PART_BYTES.
    """
    waiting, current, seen = None, None, 0
    for batch in batches:
        sizes = pc.binary_length(batch.column(2)).to_numpy()
        parts = np.zeros(batch.num_rows, np.int32)
        for i, conv_id in enumerate(batch.column(0).to_pylist()):
            if conv_id != current:
                current, seen = conv_id, 0
            parts[i] = seen // PART_BYTES
            seen += int(sizes[i])
        table = pa.table([batch.column(0), pa.array(parts), batch.column(1), batch.column(2)], ["conv_id", "part", "role", "text"])
        table = pa.concat_tables([waiting, table]) if waiting is not None else table
        if not table.num_rows:
            continue
        conv, part = table.column("conv_id").to_numpy(), table.column("part").to_numpy()
        whole = int(np.flatnonzero((conv != conv[-1]) | (part != part[-1]))[-1]) + 1 if (conv[0], part[0]) != (conv[-1], part[-1]) else 0
        if whole:
            yield table.slice(0, whole)
        waiting = table.slice(whole)
    if waiting is not None and waiting.num_rows:
        yield waiting


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format `turns(conv_id, turn, role, text, ...)`, one row per conversation.

    Returns conv_id, part, n_turns, formatted and loss, the spans (start, end)
    of `formatted` in code points on which a model is trained: the texts of the
    assistant's turns.  Conversations of more than 16 MB of text have several
    parts, numbered from 0, whose texts follow one another; all others have
    part 0 only.  Turns are sorted by their number, those with the same one by
    role and text; null turns come first, null roles and texts count as empty,
    and rows without a conv_id are left out.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_parts(batches):
            yield format_batch(table)

    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        each, "conv_id long, part int, n_turns long, formatted string, loss array<struct<start:long,end:long>>"
    )
