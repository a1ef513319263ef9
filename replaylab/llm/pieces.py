"""Splitting texts into the pre-tokens of a byte-level BPE vocabulary, a whole batch at a time.

A pre-token (piece) is one match of ``SPLIT_PATTERN``. The split is computed
on an array of code points instead of with a regular expression, and each
piece gets a 64-bit key, so that work per piece (such as tokenizing it) is
done once per distinct piece rather than once per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 500_000
LONG_SPAN = 256

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
_FACTOR = 0x9E3779B97F4A7C15
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\p{L})")


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        chars = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for found in regex.finditer(pattern, chars):
                classes[first + found.start(): first + found.end()] = kind
    return classes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def piece_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Start of every piece in ``chars``, the joined non-empty texts that begin at ``text_starts``."""
    n = len(chars)
    kind = char_classes()[chars]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    before = np.empty(n, np.uint8)
    before[0] = 255
    before[1:] = kind[:-1]
    before[text_starts] = 255
    changed = kind != before
    after_blank = np.zeros(n, bool)
    after_blank[1:] = chars[:-1] == 32
    after_blank[text_starts] = False
    # A run of letters, numbers or other signs takes one blank before it along.
    starts = changed & ~after_blank
    # A run of white space gives its last character away unless it ends the text.
    space = kind == SPACE
    starts |= space & changed
    starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:n]
    quotes = np.flatnonzero((chars == 39) & starts)
    if len(quotes):
        padded = np.concatenate([chars, np.zeros(2, np.uint32)])
        a, b = padded[quotes + 1], padded[quotes + 2]
        inside = ~first[quotes + 1]
        one = inside & np.isin(a, [ord(c) for c in "stmd"])
        two = np.zeros(len(quotes), bool)
        for word in ("re", "ve", "ll"):
            two |= (a == ord(word[0])) & (b == ord(word[1]))
        two &= inside & ~first[np.minimum(quotes + 2, n)]
        starts[quotes[one | two] + 1] = False
        ends = np.concatenate([quotes[one] + 2, quotes[two] + 3])
        ends = ends[ends < n]
        # What follows a short form starts anew, but for a blank that already does.
        starts[ends] = True
    return np.flatnonzero(starts)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_FACTOR, -1, 1 << 64)
    with np.errstate(over="ignore"):
        return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, x, np.uint64))])
                     for x in (_FACTOR, inverse))


def scatter_bits(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (an invertible mix)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=True)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


def span_keys(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for each span of ``symbols``; equal spans have equal keys."""
    size = 1 << max(16, int(len(symbols)).bit_length())
    power, inverse = _powers(size)
    with np.errstate(over="ignore"):
        table = scatter_bits(np.arange(1, 257, dtype=np.uint64))
        mixed = table[symbols] if symbols.dtype == np.uint8 else scatter_bits(symbols.astype(np.uint64) + np.uint64(1))
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(mixed * power[:len(symbols)], out=sums[1:])
        keys = (sums[ends] - sums[starts]) * inverse[starts]
        keys = scatter_bits(keys + (ends - starts).astype(np.uint64) * np.uint64(_FACTOR))
    # Sums modulo a power of two are the same for some long, regular spans, so long spans are hashed one by one.
    for i in np.flatnonzero(ends - starts >= LONG_SPAN):
        keys[i] = int.from_bytes(blake2b(symbols[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return keys


def text_slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The non-empty texts with their row numbers, in slices of about ``limit`` characters.

    A longer text is cut at blanks between words, where a piece always
    starts, so the pieces of its parts are the pieces of the text.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = len(text)
            if end - at > limit and (cut := _SAFE_CUT.search(text, at + limit)):
                end = cut.start()
            if parts and size + end - at > limit:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(text[at:end])
            size += end - at
            at = end
    if parts:
        yield np.array(rows), parts


class PieceValues:
    """A list of numbers for each piece, worked out once per distinct piece.

    ``compute`` gets new distinct pieces and returns one list of numbers for
    each. Past ``limit`` distinct pieces the store starts afresh, which
    bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], list[Sequence[int]]], limit: int = 2_000_000):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.flat, self.offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each piece, the place of its values in the store, which gets what it lacks."""
        codes, found = pd.factorize(span_keys(chars, starts, ends))
        if len(self.keys) + len(found) > self.limit:
            self._clear()
        slot = np.searchsorted(self.keys, found)
        places = np.full(len(found), -1, np.int64)
        if len(self.keys):
            near = np.minimum(slot, len(self.keys) - 1)
            known = self.keys[near] == found
            places[known] = self.at[near[known]]
        new = np.flatnonzero(places < 0)
        if len(new):
            sample = np.empty(len(found), np.int64)
            sample[codes] = np.arange(len(codes))
            raw, points = chars.tobytes(), sample[new]
            pieces = [raw[4 * a:4 * b].decode("utf-32-le") for a, b in zip(starts[points].tolist(), ends[points].tolist())]
            values = self.compute(pieces)
            places[new] = len(self.offsets) - 1 + np.arange(len(new))
            sizes = np.fromiter(map(len, values), np.int64, len(values))
            self.flat = np.concatenate([self.flat, np.fromiter((x for v in values for x in v), np.uint32, sizes.sum())])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
            order = np.argsort(found[new])
            self.keys = np.insert(self.keys, slot[new[order]], found[new[order]])
            self.at = np.insert(self.at, slot[new[order]], places[new[order]])
        return places[codes]

    def of_texts(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per slice of the texts: row numbers, how many values each has, and all values in order."""
        for rows, parts in text_slices(texts):
            chars = code_points("".join(parts))
            text_starts = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
            starts = piece_starts(chars, text_starts[:-1])
            places = self._places(chars, starts, np.append(starts[1:], len(chars)))
            first = self.offsets[places]
            sizes = self.offsets[places + 1] - first
            total = np.concatenate([[0], np.cumsum(sizes)])
            flat = self.flat[np.repeat(first - total[:-1], sizes) + np.arange(total[-1])]
            yield rows, np.diff(total[np.searchsorted(starts, text_starts)]), flat
