"""Finding and removing test items that leaked into training texts.

Items and texts are compared word by word (lower-cased A-Z; digits, letters
and everything beyond ASCII make up words). All items together form one
suffix automaton over words. Reading a text through it gives, at every word,
the length of the longest run of words ending there that some item contains.
A window is ``WINDOW_WORDS`` consecutive words of an item, or the whole item
if it is shorter; the words of a text inside any window are hit.

The automaton only has to read runs of words that occur in some item and are
as long as the shortest window. All other words are passed over as arrays.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.arrow_text import alphanumeric_bytes, byte_slices, words
from replaylab.sources.sinks import cut_lineage

WINDOW_WORDS = 10
BLOCK_WORDS = 1_000_000
MAX_COVERAGE = 0.8


@dataclass(eq=False)
class ItemBlock:
    """Some test items: their ids, where the words of each end, and the keys of all words."""

    numbers: list[int | None]
    ends: np.ndarray
    keys: np.ndarray

    @lru_cache(maxsize=1)
    def automaton(self, window: int) -> ItemAutomaton:
        """Built once in every process that reads texts, however many tasks it runs."""
        return ItemAutomaton(self, window)


class ItemAutomaton:
    """Suffix automaton of several sequences of words, with the items of each window.

    Words are numbered by their place in ``words``. Nearly every state has one
    next word, which is kept in flat arrays; ``more`` has the others.
    """

    def __init__(self, block: ItemBlock, window: int = WINDOW_WORDS):
        self.window = window
        self.words = np.unique(block.keys)
        self.next_word, self.next_state, self.more = array("i", [-1]), array("i", [-1]), {}
        self.link, self.length = array("i", [-1]), array("i", [0])
        numbered = np.searchsorted(self.words, block.keys).astype(np.int32)
        starts = np.concatenate([[0], block.ends[:-1]]).astype(np.int64)
        spans = [(first, end) for first, end in zip(starts.tolist(), block.ends.tolist()) if end > first]
        for first, end in spans:
            last = 0
            for word in numbered[first:end].tolist():
                last = self._extend(last, word)
        # Items by the state of their windows; short items also by their length.
        self.short: dict[int, list[tuple[int, int | None]]] = {}
        states, owners = array("i"), array("i")
        for item, (first, end) in enumerate(zip(starts.tolist(), block.ends.tolist())):
            state = 0
            for place, word in enumerate(numbered[first:end].tolist()):
                state = self._step(state, word)
                if place + 1 >= window:
                    states.append(self._of_window(state))
                    owners.append(item)
            if 0 < end - first < window:
                self.short.setdefault(state, []).append((end - first, block.numbers[item]))
        pairs = np.unique(np.frombuffer(states, np.int32).astype(np.int64) << 32 | np.frombuffer(owners, np.int32)) if states else np.empty(0, np.int64)
        self.numbers, self.owners = block.numbers, (pairs & 0xFFFFFFFF).astype(np.int32)
        self.owned_from = array("i", np.searchsorted(pairs >> 32, np.arange(len(self.link) + 1)).astype(np.int32).tobytes())
        self.shortest = min([window, *(end - first for first, end in spans)])

    def _step(self, state: int, word: int) -> int:
        """The state after ``word``, or -1."""
        if self.next_word[state] == word:
            return self.next_state[state]
        others = self.more.get(state)
        return others.get(word, -1) if others else -1

    def _set_step(self, state: int, word: int, to: int) -> None:
        if self.next_word[state] in (-1, word):
            self.next_word[state], self.next_state[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _add_state(self, length: int, link: int, like: int | None = None) -> int:
        """A new state, with the next words of the state ``like`` if one is given."""
        state = len(self.link)
        self.length.append(length)
        self.link.append(link)
        self.next_word.append(-1 if like is None else self.next_word[like])
        self.next_state.append(-1 if like is None else self.next_state[like])
        if like in self.more:
            self.more[state] = dict(self.more[like])
        return state

    def _extend(self, last: int, word: int) -> int:
        """Add a word to the sequence that ends in state ``last``; returns the new last state."""
        length = self.length
        known = self._step(last, word)
        if known >= 0:
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        state = self._add_state(length[last] + 1, 0)
        at = last
        while at >= 0 and (known := self._step(at, word)) < 0:
            self._set_step(at, word, state)
            at = self.link[at]
        if at >= 0:
            self.link[state] = known if length[known] == length[at] + 1 else self._split(at, word, known)
        return state

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter strings of state ``known`` that are reached from ``at`` a state of their own."""
        part = self._add_state(self.length[at] + 1, self.link[known], like=known)
        self.link[known] = part
        while at >= 0 and self._step(at, word) == known:
            self._set_step(at, word, part)
            at = self.link[at]
        return part

    def _of_window(self, state: int) -> int:
        """The state that holds the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _items_of(self, state: int) -> set[int | None]:
        return {self.numbers[x] for x in self.owners[self.owned_from[state]:self.owned_from[state + 1]].tolist()}

    def read(self, run: Sequence[int]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Hit spans (first word, end) of a run of words, and the items whose windows occur in it."""
        spans: list[tuple[int, int]] = []
        found: set[int | None] = set()
        state = matched = 0
        for place, word in enumerate(run):
            while (after := self._step(state, word)) < 0 and state:
                state = self.link[state]
                matched = self.length[state]
            state = max(after, 0)
            matched = matched + 1 if state else 0
            longest = 0
            if matched >= self.window:
                longest = matched
                found |= self._items_of(self._of_window(state))
            if self.short:
                at = state
                while at > 0:
                    for length, number in self.short.get(at, ()):
                        if length <= matched:
                            longest = max(longest, length)
                            found.add(number)
                    at = self.link[at]
            if longest:
                first = place + 1 - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, place + 1))
        return spans, found


def _split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = []
        for _, data, offsets in byte_slices(batch.column(1)):
            _, _, found, firsts = words(data, offsets, alphanumeric_bytes())
            keys += [found[a:b].tobytes() for a, b in zip(firsts, firsts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary())], ["item_id", "keys"])


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[ItemBlock]:
    """The items in blocks of about ``block_words`` words; tasks split the texts, and one block at a time comes here."""
    numbers, keys, size = [], [], 0
    split = items.select(F.col("item_id").cast("bigint"), "text").mapInArrow(_split_items, "item_id bigint, keys binary")

    def block() -> ItemBlock:
        return ItemBlock(numbers, np.cumsum([len(x) for x in keys], dtype=np.int64), np.concatenate([np.empty(0, np.uint64), *keys]))

    for number, found in split.where(F.length("keys") > 0).toLocalIterator():
        own = np.frombuffer(found, np.uint64)
        if keys and size + len(own) > block_words:
            yield block()
            numbers, keys, size = [], [], 0
        numbers.append(number)
        keys.append(own)
        size += len(own)
    yield block()


HIT_COLUMNS = ["n_words", "hit_spans", "items"]
HIT_TYPES = [pa.int64(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int64())]


def _merge(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    return merged


def _mark_block(docs: DataFrame, block: ItemBlock, window: int,
                finish: Callable[[dict[str, pa.Array]], None] | None = None) -> DataFrame:
    """Adds the hits of one block of items to those that the rows already carry; ``finish`` may then change the columns."""
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = sent.value.automaton(window)
        for batch in batches:
            names = batch.schema.names
            counts = np.zeros(batch.num_rows, np.int64)
            spans, items = (batch.column(names.index(c)).to_pylist() for c in HIT_COLUMNS[1:])
            for row, data, offsets in byte_slices(batch.column(names.index("text"))):
                _, _, keys, firsts = words(data, offsets, alphanumeric_bytes())
                counts[row:row + len(firsts) - 1] = np.diff(firsts)
                for place, run, text in _known_runs(keys, firsts, automaton):
                    hit, found = automaton.read(run)
                    if hit:
                        at = place - int(firsts[text])
                        spans[row + text] = _merge([*spans[row + text], *([a + at, b + at] for a, b in hit)])
                        items[row + text] = sorted({*items[row + text], *(x for x in found if x is not None)})
            columns = dict(zip(names, batch.columns)) | {
                name: pa.array(x, kind) for name, x, kind in zip(HIT_COLUMNS, (counts, spans, items), HIT_TYPES)}
            if finish:
                finish(columns)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(mark, docs.schema)


def _known_runs(keys: np.ndarray, firsts: np.ndarray, automaton: ItemAutomaton) -> Iterator[tuple[int, list[int], int]]:
    """Runs of words within one text that all occur in items and may hold a window: place, numbers of the words, text."""
    if not len(keys) or not len(automaton.words):
        return
    near = np.minimum(np.searchsorted(automaton.words, keys), len(automaton.words) - 1)
    known = automaton.words[near] == keys
    begin, stop = known.copy(), known.copy()
    begin[1:] &= ~known[:-1]
    cuts = firsts[:-1][firsts[:-1] < len(keys)]
    begin[cuts] = known[cuts]
    stop[:-1] &= ~known[1:] | begin[1:]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(stop) + 1
    long = ends - starts >= automaton.shortest
    starts, ends = starts[long], ends[long]
    texts = np.searchsorted(firsts, starts, "right") - 1
    for start, end, text in zip(starts.tolist(), ends.tolist(), texts.tolist()):
        yield start, near[start:end].tolist(), text


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where windows of test items occur in the whole texts of ``docs``.

    Adds ``n_words``, ``hit_spans`` (merged [first word, end) pairs, words
    counted from 0) and ``items`` (sorted ids of the items with occurring
    windows; a null ``item_id`` hits words but is not listed). Columns of
    ``docs`` with these names are replaced. A text that is null or empty has
    no words, an item without words no window.

    The items reach the tasks in blocks of a bounded number of words; every
    block is held against all texts.
    """
    return _find(docs, items, window, block_words)


def _find(docs: DataFrame, items: DataFrame, window: int, block_words: int,
          finish: Callable[[dict[str, pa.Array]], None] | None = None) -> DataFrame:
    """``find_leaks``; ``finish`` may change the columns in the pass of the last block."""
    marked = docs.drop(*HIT_COLUMNS).withColumns({
        "n_words": F.lit(None).cast("bigint"), "hit_spans": F.array().cast("array<array<bigint>>"),
        "items": F.array().cast("array<bigint>")})
    blocks = item_blocks(items, block_words)
    block = next(blocks)
    while (following := next(blocks, None)) is not None:
        marked = cut_lineage(docs.sparkSession, _mark_block(marked, block, window), "leaks")
        block = following
    return _mark_block(marked, block, window, finish)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without the passages of test items.

    Hit spans are cut out of ``text``, each leaving one line end behind. A
    text of which more than ``max_coverage`` of the words are hit is removed
    whole. Texts without hits stay as they are, null texts too.
    """
    def cut(columns: dict[str, pa.Array]) -> None:
        texts = columns["text"].to_pylist()
        for row, spans in enumerate(columns["hit_spans"].to_pylist()):
            if spans:
                texts[row] = _without(texts[row], spans)
        columns["text"] = pa.array(texts, columns["text"].type)

    marked = _find(docs.drop(*HIT_COLUMNS), items, window, BLOCK_WORDS, cut)
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, x: total + x[1] - x[0])
    kept = marked.where((F.size("hit_spans") == 0) | (hit <= F.lit(max_coverage) * F.col("n_words")))
    return kept.select(*[c for c in docs.columns if c not in HIT_COLUMNS])


def _without(text: str, spans: list[list[int]]) -> str:
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    starts, ends, _, _ = words(data, np.array([0, len(data)]), alphanumeric_bytes())
    parts, at = [], 0
    for first, end in spans:
        parts.append(raw[at:starts[first]])
        at = ends[end - 1]
    return b"\n".join([*parts, raw[at:]]).decode()
