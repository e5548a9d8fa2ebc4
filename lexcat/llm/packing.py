"""Pack tokenised documents into training sequences of a fixed length.

Tokenising and packing are separate steps: `token_pieces` turns texts into
pieces of at most one sequence, `pack` gives every piece a place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from string import punctuation as PUNCTUATION

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

# Characters of the different words whose ids a task keeps at once.
CACHED_CHARS = 6_000_000
# Characters of the texts whose new words are looked for together, and new words that are encoded in one call.
GROUP_CHARS, JOINED_WORDS = 1_000_000, 128
# Any character but white space, Latin letters, digits, punctuation and currency signs. Without one, nothing in a text
# combines with its neighbours, so that letter case and marks can be dealt with before words are looked up.
UNCOMMON = re.compile("[^\t\n\r -~\xa0-\u012f\u0131-\u024f\u1e00-\u1eff\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")
MARKS = re.compile(f"[{re.escape(''.join(c for c in map(chr, range(0x20C0)) if not c.isalnum() and not c.isspace()))}]+")
COMMON = "".join(c for c in map(chr, range(0x20C0)) if not c.isspace() and not UNCOMMON.match(c))
# Bins that a packing task keeps open.
OPEN_BINS = 1024


class WordIds:
    """Token ids of texts, as little-endian 32-bit integers, with a cache by word.

    For tokenizers whose tokens never cross a space or line break, nor go from
    a letter or digit to punctuation, and that drop white space: a text then has
    the ids of its words, one after another, and a word those of its parts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        special = [t for t in self.tokenizer.get_added_tokens_decoder().items() if t[1].special]
        self.break_id, self.break_text = (special[-1][0], special[-1][1].content) if special else (None, "")
        self.special = tuple(t.content for _, t in special)
        normalizer = self.tokenizer.normalizer
        self.simple = None  # for texts that need no normalizing any more
        if normalizer is not None and normalizer.normalize_str(COMMON) == COMMON.lower():
            self.simple = Tokenizer.from_file(path)
            self.simple.normalizer = normalizers.Sequence([])
        self.known, self.held = {"": b""}, 0

    def _encode_words(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Ids of words without special tokens; many are encoded in one call, with a special token after each."""
        if self.break_id is None:
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(words, add_special_tokens=False)]
        found = []
        for at in range(0, len(words), JOINED_WORDS):
            joined = self.break_text.join([*words[at : at + JOINED_WORDS], ""])
            ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            data, ends = ids.tobytes(), (np.flatnonzero(ids == self.break_id) * 4).tolist()
            found += [data[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)]
        return found

    def _learn(self, words: set[str]) -> None:
        whole, parts = {w for w in words if any(s in w for s in self.special)}, {}
        for word in words - whole:
            if (core := word.rstrip(PUNCTUATION)) != word and core[-1:].lower().isalnum():
                parts[word] = core, word[len(core) :]
        needed = {part for pair in parts.values() for part in pair}.union(words.difference(parts, whole)).difference(self.known)
        new = list(needed)
        self.known.update(zip(new, self._encode_words(new, self.tokenizer)))
        for word in whole:
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        for word, (core, tail) in parts.items():
            self.known[word] = self.known[core] + self.known[tail]
        self.held += sum(map(len, needed)) + sum(map(len, parts)) + sum(map(len, whole))

    def _learn_simple(self, words: set[str]) -> None:
        new = list(words)
        self.known.update(zip(new, self._encode_words(new, self.simple)))
        self.held += sum(map(len, new))

    def _simplified(self, text: str) -> str | None:
        """The text in lower case and with marks apart from the word before: the same ids, but fewer different words. None if that may not hold."""
        if self.simple is None or UNCOMMON.search(text):
            return None
        lowered = text.lower()
        if any(s in text or s in lowered for s in self.special):
            return None
        return MARKS.sub(r" \g<0>", lowered)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            simple = self._simplified(text)
            group.append((simple is not None, (text if simple is None else simple).replace("\n", " ").split(" ")))
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[tuple[bool, list[str]]]) -> Iterator[bytes]:
        if self.held > CACHED_CHARS:
            self.known, self.held = {"": b""}, 0
        for simple, learn in ((True, self._learn_simple), (False, self._learn)):
            learn(set().union(*(words for kind, words in texts if kind == simple)).difference(self.known))
        for _, words in texts:
            yield b"".join(map(self.known.__getitem__, words))


@cache
def word_ids(path: str) -> WordIds:
    """One per Python worker, so that its next tasks know the words already."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut the tokens of every document into pieces of at most `length`.

    `tokenizer_path` is a tokenizer file that every executor can read, of the
    kind that `WordIds` describes.  A document is its token ids followed by
    `end_id`, so an empty or null text is one piece of one token.  Returns
    doc_id, piece (from 0), start (tokens before it in its document), length
    and ids (32-bit little-endian integers).  Repeated rows give repeated pieces.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            # A slice at a time: the ids of a batch of long texts would need several times its memory.
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    ids += end
                    for start in range(0, len(ids) // 4, length):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start // length, start, len(piece) // 4, piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id long, piece int, start long, length long, ids binary"
    )


class OpenBins:
    """Bounded-space best fit: at most `most` open bins, found by their free space.

    `free` is a bitset: bit f is set while some open bin has f tokens free.
    The best bin for n tokens is the lowest set bit from n up, and the fullest
    bin is the lowest set bit of all; that one closes when a bin too many is open.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free, self.count = 0, 0
        self.bins: dict[int, list[list]] = {}

    def _take(self, space: int) -> list:
        held = self.bins[space]
        items = held.pop()
        if not held:
            del self.bins[space]
            self.free ^= 1 << space
        self.count -= 1
        return items

    def add(self, item: object, length: int) -> list | None:
        """Place an item; returns the items of the bin that this closed, if any."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            items = self._take(space)
        else:
            space, items = self.size, []
        items.append(item)
        space -= length
        if space == 0:
            return items
        self.bins.setdefault(space, []).append(items)
        self.free |= 1 << space
        self.count += 1
        return self._take((self.free & -self.free).bit_length() - 1) if self.count > self.most else None

    def drain(self) -> Iterator[list]:
        """Close the bins that are left, fullest first."""
        while self.free:
            yield self._take((self.free & -self.free).bit_length() - 1)


def pack(pieces: DataFrame, size: int = 4096, open_bins: int = OPEN_BINS) -> DataFrame:
    """Give every row of `pieces(length, ...)` a place in a sequence of at most `size` tokens.

    Adds sequence_id (unique, not consecutive) and offset (from 0 and without
    gaps in each sequence); all other columns are kept.  Lengths lie between 1
    and `size`.  Rows are dealt out by a hash of their columns into tasks whose
    number follows the data's size, and each task packs its rows as they come,
    in sorted order, so that a repeated task packs them alike.  What its open
    bins hold at the end is packed once more, longest first, so that a task
    leaves few half-empty sequences.
    """
    columns = pieces.columns
    at = columns.index("length")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        open_now, done, names, types = OpenBins(size, open_bins), [], None, None

        def close(items: list) -> None:
            nonlocal number
            offset = 0
            for item in items:
                done.append((*item, number, offset))
                offset += item[at]
            number += 1

        def placed() -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, t in zip(zip(*done), types)]
            done.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            names, types = [*batch.schema.names, "sequence_id", "offset"], [*batch.schema.types, pa.int64(), pa.int64()]
            for item in zip(*(c.to_pylist() for c in batch.columns)):
                closed = open_now.add(item, item[at])
                if closed:
                    close(closed)
            if done:
                yield placed()
        left = sorted((item for items in open_now.drain() for item in items), key=lambda item: -item[at])
        last = OpenBins(size, len(left))
        for item in left:
            closed = last.add(item, item[at])
            if closed:
                close(closed)
        for items in last.drain():
            close(items)
        if done:
            yield placed()

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.repartition(*columns).sortWithinPartitions(*columns).mapInArrow(each, f"{fields}, sequence_id long, offset long")
