"""Token-id files: whole texts as token ids in compressed byte or bit planes.

A token table is a Parquet table with one row per chunk. A chunk holds the
ids of a run of whole documents. Its ids are cut into blocks of ``BLOCK_IDS``
ids; each block is transposed into planes (all lowest bytes, then the next
bytes, and so on, or the same by bits) and every plane is compressed with
zstandard by itself, since high planes are nearly constant. The columns
beside the payload are the chunk's index: its documents with their lengths,
the sizes of its planes, and where it starts within its shard. Spark writes
the table, so a retried task leaves no half-written chunk behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.llm.pieces import PieceValues

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
JOINED_PIECES = 64

CHUNK_SCHEMA = """shard int, chunk int, shard_start bigint, n_ids bigint, doc_ids array<bigint>,
    doc_tokens array<bigint>, kind string, plane_bytes array<int>, payload binary"""


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The planes of one block of ids, lowest first."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if kind == "byte":
        return [octets[:, i].tobytes() for i in range(4)]
    bits = np.unpackbits(octets, axis=1, bitorder="little")
    return [np.packbits(bits[:, i]).tobytes() for i in range(32)]


def from_planes(planes: list[bytes], n_ids: int, kind: str) -> np.ndarray:
    if kind == "byte":
        octets = np.stack([np.frombuffer(x, np.uint8) for x in planes], axis=1)
    else:
        bits = np.stack([np.unpackbits(np.frombuffer(x, np.uint8), count=n_ids) for x in planes], axis=1)
        octets = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").reshape(-1)


def pack_ids(ids: np.ndarray, kind: str = "byte", level: int = 3) -> tuple[bytes, list[int]]:
    """Compressed planes of all blocks, one after another, and their sizes."""
    press = zstandard.ZstdCompressor(level=level)
    planes = [press.compress(x) for at in range(0, len(ids), BLOCK_IDS) for x in to_planes(ids[at:at + BLOCK_IDS], kind)]
    return b"".join(planes), [len(x) for x in planes]


def unpack_ids(payload: bytes, sizes: list[int], n_ids: int, kind: str = "byte") -> np.ndarray:
    open_up, width, at, blocks = zstandard.ZstdDecompressor(), 4 if kind == "byte" else 32, 0, []
    for block in range(0, len(sizes), width):
        planes = []
        for size in sizes[block:block + width]:
            planes.append(open_up.decompress(payload[at:at + size]))
            at += size
        blocks.append(from_planes(planes, min(BLOCK_IDS, n_ids - block // width * BLOCK_IDS), kind))
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint32)


def piece_tokenizer(path: str):
    """A function that encodes pre-tokens with the byte-level BPE tokenizer stored at ``path``.

    Pre-tokens that begin with a blank are encoded in joined groups, which
    the tokenizer splits at the same places, and told apart by their bytes.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # A byte-level token has one character for each of its bytes.
    lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, number in tokenizer.get_vocab().items():
        lengths[number] = len(token)

    def encode(pieces: list[str]) -> list[list[int]]:
        led = [i for i, x in enumerate(pieces) if len(x) > 1 and x[0] == " " and not x[1].isspace()]
        apart = sorted(set(range(len(pieces))).difference(led))
        values: list[list[int]] = [[]] * len(pieces)
        for i, x in zip(apart, tokenizer.encode_batch_fast([pieces[i] for i in apart], add_special_tokens=False)):
            values[i] = x.ids
        groups = [led[at:at + JOINED_PIECES] for at in range(0, len(led), JOINED_PIECES)]
        joined = tokenizer.encode_batch_fast(["".join(pieces[i] for i in g) for g in groups], add_special_tokens=False)
        for group, x in zip(groups, joined):
            ids = x.ids
            ends = np.cumsum([len(pieces[i].encode()) for i in group])
            cuts = np.searchsorted(np.cumsum(lengths[ids]), ends) + 1
            at = 0
            for i, cut in zip(group, cuts.tolist()):
                values[i] = ids[at:cut]
                at = cut
        return values

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, kind: str = "byte") -> None:
    """Encode every text and write the token table in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. A
    null or empty text has the end id alone. Each shard covers a range of
    ``doc_id``; a null ``doc_id`` comes first.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = PieceValues(piece_tokenizer(tokenizer_path))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [[] for _ in range(batch.num_rows)]
            for rows, sizes, flat in store.of_texts(batch.column(1).to_pylist()):
                raw, cuts = flat.astype("<u4").tobytes(), np.concatenate([[0], np.cumsum(sizes)]).tolist()
                for row, a, b in zip(rows.tolist(), cuts, cuts[1:]):
                    ids[row].append(raw[4 * a:4 * b])
            low = [-np.inf if x is None else x for x in batch.column(0).to_pylist()]
            shard = np.searchsorted(np.array(bounds), np.array(low, float), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), batch.column(0), pa.array([b"".join([*x, end]) for x in ids], pa.binary())],
                ["shard", "doc_id", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, start, held, size = None, 0, 0, [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x[1] for x in held), "<u4")
            payload, sizes = pack_ids(ids, kind)
            row = {"shard": shard, "chunk": chunk, "shard_start": start, "n_ids": len(ids),
                   "doc_ids": [x[0] for x in held], "doc_tokens": [len(x[1]) // 4 for x in held],
                   "kind": kind, "plane_bytes": sizes, "payload": payload}
            return pa.RecordBatch.from_pylist([row], CHUNK_ARROW)

        for batch in batches:
            for place, doc, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and (place != shard or size + len(ids) // 4 > CHUNK_IDS):
                    yield closed()
                    chunk, start, held, size = chunk + 1, start + size, [], 0
                if place != shard:
                    shard, chunk, start = place, 0, 0
                held.append((doc, ids))
                size += len(ids) // 4
        if held:
            yield closed()

    encoded = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "shard int, doc_id bigint, ids binary")
    (encoded.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("shard", "doc_id")
     .mapInArrow(pack, CHUNK_SCHEMA).write.parquet(path))


CHUNK_ARROW = pa.schema([
    ("shard", pa.int32()), ("chunk", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("kind", pa.string()),
    ("plane_bytes", pa.list_(pa.int32())), ("payload", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table back: one row per document.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers).
    """
    chunks = spark.read.parquet(path)
    # One number for each shard; the number of shards is fixed when the table is written.
    totals = dict(chunks.groupBy("shard").agg(F.sum("n_ids")).collect())
    starts, before = {}, 0
    for shard in sorted(totals):
        starts[shard] = before
        before += totals[shard]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack_ids(chunk["payload"], chunk["plane_bytes"], chunk["n_ids"], chunk["kind"])
                sizes = np.array(chunk["doc_tokens"], np.int64)
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                raw = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts[chunk["shard"]] + chunk["shard_start"] + cuts[:-1]),
                     pa.array(sizes), pa.array([raw[4 * a:4 * b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return chunks.mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
