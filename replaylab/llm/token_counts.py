"""Counting unigram tokens without tokenizing every word of every text.

A unigram segmentation splits a pre-token into the tokens with the highest
sum of scores. Distinct pre-tokens go into a trie, and the forward scores of
a prefix are worked out once for all pre-tokens that share it. The trie is
walked depth first, in sorted order, so only the current path is in memory.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.llm.pieces import PieceValues


def rank_scores(ranks_path: str) -> dict[bytes, float]:
    """Log-probabilities for a ranked vocabulary, by Zipf's law: the n-th token has a share of 1/n."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


def unigram_counts(words: list[bytes], scores: Mapping[bytes, float]) -> list[int]:
    """Tokens in the best segmentation of each word; among equal scores the fewest.

    Every single byte needs a score.
    """
    # The longest token that ends in given three bytes tells how far back to look.
    reach: dict[bytes, int] = {}
    for token in scores:
        if len(token) > 2 and len(token) > reach.get(token[-3:], 2):
            reach[token[-3:]] = len(token)
    order = sorted(range(len(words)), key=words.__getitem__)
    counts = [0] * len(words)
    best, tokens, before = [0.0], [0], b""
    get = scores.get
    for i in order:
        word = words[i]
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, fewest = -math.inf, 0
            for start in range(max(0, end - reach.get(word[end - 3:end], 2)) if end > 2 else 0, end):
                score = get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and tokens[start] + 1 < fewest:
                        top, fewest = score, tokens[start] + 1
            best.append(top)
            tokens.append(fewest)
        counts[i] = tokens[-1]
        before = word
    return counts


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_pieces`` (pre-tokens) and ``n_tokens`` (unigram tokens) of every whole text.

    A null or empty text has none. Other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = rank_scores(ranks_path)
        store = PieceValues(lambda pieces: [(n,) for n in unigram_counts([x.encode() for x in pieces], scores)])
        for batch in batches:
            pieces, tokens = np.zeros((2, batch.num_rows), np.int64)
            for rows, sizes, flat in store.of_texts(batch.column(1).to_pylist()):
                np.add.at(pieces, rows, sizes)
                np.add.at(tokens, rows, np.add.reduceat(flat.astype(np.int64), np.cumsum(sizes) - sizes))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces), pa.array(tokens)],
                                             ["doc_id", "n_pieces", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n_pieces bigint, n_tokens bigint")
