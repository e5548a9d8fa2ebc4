"""Encode texts with a sentencepiece model and say which bytes each piece stands for.

The text is normalised here, by the longest prefix that the model's compiled
character map knows at each place, and every normalised byte keeps the place it
came from.  The library then cuts the normalised text into pieces, whose places
lead back to spans of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Field numbers of the public sentencepiece_model.proto.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
SPACE_AS_SUFFIX = 24
UNKNOWN, USER_DEFINED, BYTE = 2, 4, 6
SPACE_MARK = "▁".encode()
# Characters whose pieces a task holds at once; one longer text is held alone.
GROUP_CHARS = 1_000_000


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of an encoded protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


def text_field(field: int, data: bytes) -> bytes:
    return bytes([field << 3 | 2, len(data)]) + data


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, then their replacements."""

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data, "<u4", size // 4, 4).tolist() if data else []
        self.replacements = data[4 + size :]

    def _child(self, node: int, byte: int) -> int | None:
        """The node that `byte` leads to."""
        unit = self.units[node]
        child = node ^ (unit >> 10 << ((unit & 512) >> 6)) ^ byte
        return child if child < len(self.units) and self.units[child] & 0x800000FF == byte else None

    def _value(self, node: int) -> int | None:
        """Where the replacement of the string that ends at `node` begins."""
        unit = self.units[node]
        return self.units[node ^ (unit >> 10 << ((unit & 512) >> 6))] & 0x7FFFFFFF if unit >> 8 & 1 else None

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest known string that begins at `at`."""
        node, found = 0, None
        for end in range(at, len(data)):
            node = self._child(node, data[end])
            if node is None:
                break
            value = self._value(node)
            if value is not None:
                found = end + 1, value
        return found and (found[0], self.replacements[found[1] : self.replacements.index(0, found[1])])

    def starts(self) -> bytes:
        """An expression for the first one or two bytes of all known strings."""
        parts = []
        for first in range(256 if self.units else 0):
            node = self._child(0, first)
            if node is not None:
                follow = b"" if self._value(node) is not None else b"".join(
                    re.escape(bytes([b])) for b in range(1, 256) if self._child(node, b) is not None
                )
                parts.append(re.escape(bytes([first])) + (b"[" + follow + b"]" if follow else b""))
        return b"|".join(parts)


class PieceEncoder:
    """A model's normalisation and pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = file.read()
        spec, suffix, lengths, own = {DUMMY_PREFIX: 1, REMOVE_EXTRA_SPACES: 1, ESCAPE_SPACES: 1}, 0, [], []
        for field, value in message_fields(model):
            if field == PIECES:
                piece = dict(message_fields(value))
                kind, text = piece.get(PIECE_TYPE, 1), piece.get(PIECE_TEXT, b"")
                lengths.append(1 if kind == BYTE else -1 if kind == UNKNOWN else len(text))
                own += [text] if kind == USER_DEFINED else []
            elif field == TRAINER:
                suffix = dict(message_fields(value)).get(SPACE_AS_SUFFIX, 0)
            elif field == NORMALIZER:
                spec |= dict(message_fields(value))
        self.spec, self.suffix, self.lengths = spec, suffix, np.array(lengths, np.int64)
        self.map = CharacterMap(spec.get(CHARACTER_MAP, b""))
        # Symbols that the model's owner defined stay as they are.
        symbols = b"|".join(re.escape(text) for text in sorted(own, key=len, reverse=True))
        self.symbol = re.compile(symbols) if own else None
        known = b"|".join(filter(None, [symbols, self.map.starts()]))
        self.known = re.compile(known, re.DOTALL) if known else None
        self.original = SentencePieceProcessor(model_proto=model)
        # The same pieces for texts that are normalised already: a later value of a field takes its place.
        plain = text_field(CHARACTER_MAP, b"") + bytes([DUMMY_PREFIX << 3, 0, REMOVE_EXTRA_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])
        self.cutter = SentencePieceProcessor(model_proto=model + text_field(NORMALIZER, plain))

    def _changes(self, data: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Start, end and replacement of every string that the model changes or keeps whole, in order."""
        at = 0
        while self.known and (hit := self.known.search(data, at)):
            start = hit.start()
            symbol = self.symbol and self.symbol.match(data, start)
            found = (symbol.end(), symbol[0]) if symbol else self.map.longest(data, start)
            if found:
                yield start, found[0], found[1]
                at = found[0]
            else:
                at = start + 1
                while at < len(data) and data[at] & 0xC0 == 0x80:
                    at += 1

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the original byte it stands for."""
        data = text.encode()
        if not data:
            return b"", np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)
        # A character's bytes all stand for its first.
        first = np.maximum.accumulate(np.where(raw & 0xC0 != 0x80, np.arange(len(raw)), 0))
        texts, origins, leading, at = [], [], [], 0
        for start, end, new in [*self._changes(data), (len(data), len(data), b"")]:
            texts += [data[at:start], new]
            origins += [first[at:start], np.full(len(new), start)]
            spaces = len(new) - len(new.lstrip(b" "))
            leading += [np.ones(start - at, bool), np.arange(len(new)) < spaces]
            at = end
        changed, origin = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([*origins, [len(data)]])
        mark = SPACE_MARK if self.spec[ESCAPE_SPACES] else b" "
        if self.spec[REMOVE_EXTRA_SPACES]:
            space = changed == 32
            keep = ~(space & np.concatenate([[True], space[:-1]]) & np.concatenate(leading))
            changed, origin = changed[keep], origin[np.append(keep, True)]
            if not len(changed):
                return b"", origin
        origin = np.repeat(origin, np.where(np.append(changed, 0) == 32, len(mark), 1))
        result = changed.tobytes().replace(b" ", mark)
        if self.spec[DUMMY_PREFIX] and not self.suffix:
            result, origin = mark + result, np.append(np.full(len(mark), origin[0]), origin)
        if self.spec[REMOVE_EXTRA_SPACES]:
            end = len(result)
            while result.endswith(mark, 0, end):
                end -= len(mark)
            result, origin = result[:end], origin[: end + 1]
        if self.spec[DUMMY_PREFIX] and self.suffix:
            result, origin = result + mark, np.append(origin, np.full(len(mark), origin[-1]))
        return result, origin

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, first bytes and end bytes of the pieces of every text."""
        normalized = [self.normalize(text) for text in texts]
        cut = self.cutter.encode([data.decode() for data, _ in normalized], return_type="numpy", num_threads=1)
        for (data, origin), ids in zip(normalized, cut):
            ids = ids.astype(np.int32)
            size = self.lengths[ids]
            ends = self._known_ends(data) if (size < 0).any() else np.cumsum(size)
            bounds = origin[np.concatenate([[0], ends]).astype(np.int64)].astype(np.int32)
            yield ids, bounds[:-1], bounds[1:]

    def decode(self, ids: np.ndarray) -> str:
        return self.original.decode(ids.tolist())

    def _known_ends(self, data: bytes) -> np.ndarray:
        """Where pieces end in a normalised text with unknown ones, whose length their id does not tell."""
        text = data.decode()
        places = np.cumsum([0, *(len(c.encode()) for c in text)])
        return places[[end for _, end in self.cutter.encode(text, return_type="offset_mapping")["offsets"]]]


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One per Python worker."""
    return PieceEncoder(path)


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of consecutive rows with at most GROUP_CHARS characters, or one longer text."""
    start, size, texts = 0, 0, []
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if texts and size + len(text) > GROUP_CHARS:
            yield start, texts
            start, size, texts = i, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield start, texts


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays))


def encode_pieces(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """Piece ids of every text of `docs(doc_id, text)`, equal to the library's, and where they stand.

    `model_path` is a sentencepiece model that every executor can read.  Piece i
    stands for the UTF-8 bytes from starts[i] up to ends[i] of the text, both
    from 0; of a character that is cut into single bytes, the last piece has the
    span and the others are empty at its start.  Begin and end ids are left out.
    A null text is an empty one and has no pieces; repeated rows stay repeated;
    other columns are dropped.  Returns doc_id, ids, starts and ends, and if
    asked for, `decoded`: the text that the library makes of the ids.
    """
    names = ["doc_id", "ids", "starts", "ends"] + ["decoded"] * decoded

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for start, texts in _groups(batch.column(1)):
                ids, starts, ends = zip(*encoder.encode(texts))
                columns = [batch.column(0).slice(start, len(texts)), _lists(ids), _lists(starts), _lists(ends)]
                if decoded:
                    columns.append(pa.array([encoder.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = dict(docs.dtypes)["doc_id"]
    fields = f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * decoded
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, fields)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """`encoded(ids, ...)` with `decoded`, the text that the library makes of the ids; no ids or null give ''.

    All other columns stay, one of that name excepted.
    """
    rows = encoded.drop("decoded")
    at = rows.columns.index("ids")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            texts = [encoder.decode(np.array(ids.as_py() or [], np.int32)) for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(each, f"{fields}, decoded string")
