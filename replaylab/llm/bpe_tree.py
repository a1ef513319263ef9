"""Byte-level BPE encoding and decoding as a tree of joined parts.

A text is halved until its parts are short, each part is encoded by itself,
and neighbours are joined. Near a cut both sides may hold tokens that the
whole text would not have, so a join encodes a window around the cut anew.
The window grows until it begins and ends at places where the split pattern
starts a new match whatever stands around them. Tokens never cross the start
of a match, so all tokens outside the window are final.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.arrow_text import texts_of
from replaylab.llm.pieces import SPLIT_PATTERN

LEAF_CHARS = 8_192
FIRST_WINDOW = 64
BATCH_TEXTS = 500
# A match always starts at a blank between two other signs, and where a run of
# letters, numbers or other signs ends and another such run begins; only after
# an apostrophe it may not, because of short forms like 's.
SURE_START = regex.compile(
    r"(?<=\S) (?=\S)|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")
# The longest short form has three signs, so the last two may still change.
OPEN_END = 2


class TreeCodec:
    """Encodes and decodes with the ranks in a ``.tiktoken`` file."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.leaf = leaf_chars
        self.encode_part = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.encode_part(text[start:end])
        cut = (start + end) // 2
        return self._join(text, start, cut, end, self._encode(text, start, cut), self._encode(text, cut, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        first, last = self._sure_before(text, start, cut), self._sure_after(text, cut, end)
        keep = self._tokens_of(reversed(left), len(text[first:cut].encode()))
        drop = self._tokens_of(right, len(text[cut:last].encode()))
        del left[len(left) - keep:]
        left += self.encode_part(text[first:last])
        left += right[drop:]
        return left

    def _sure_before(self, text: str, start: int, cut: int) -> int:
        """The last sure start of a match left of the cut, or the start of the part."""
        size = FIRST_WINDOW
        while True:
            low = max(start, cut - size)
            # One sign more on either side, for the pattern to look at.
            found = [x.start() for x in SURE_START.finditer(text, max(start, low - 1), cut) if x.start() < cut - OPEN_END]
            if found or low == start:
                return found[-1] if found else start
            size *= 4

    def _sure_after(self, text: str, cut: int, end: int) -> int:
        """The first sure start of a match right of the cut, or the end of the part."""
        found = SURE_START.search(text, cut, end)
        while found and found.start() <= cut:
            found = SURE_START.search(text, found.start() + 1, end)
        return found.start() if found else end

    def _tokens_of(self, ids, n_bytes: int) -> int:
        """How many of the first ids make up ``n_bytes`` bytes."""
        count = 0
        for token in ids:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.tokens[token])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def code_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes every text and decodes it again.

    Returns the columns of ``docs`` but ``text``, then ``ids`` (token ids)
    and ``decoded`` (the bytes that they stand for). A null or empty text has
    no ids and no bytes. Columns of ``docs`` with these names are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "ids", "decoded")]
    rows = docs.select(*others, F.lit(None).cast("array<int>").alias("ids"), F.lit(None).cast("binary").alias("decoded"), "text")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                ids = [codec.encode(x.as_py()) for x in texts_of(part.columns[-1])]
                decoded = pa.array([codec.decode(x) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-3], pa.array(ids, pa.list_(pa.int32())), decoded], [*others, "ids", "decoded"])

    return rows.mapInArrow(code, rows.drop("text").schema)
