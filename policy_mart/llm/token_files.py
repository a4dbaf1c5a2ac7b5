"""Documents as token ids in compact binary shards, with Elias-Fano encoded boundaries.

A shard holds the ids of many documents one after another, and where each document ends. The ends
are a rising sequence: their low bits are stored as they are, their high parts as gaps in a bit
string, about two bits a document. Counts of the set bits before each block let ``end_of`` find one
document's offset without decoding the rest or keeping a table of 64-bit numbers.

Shards are rows of a Parquet table, because that is what Spark writes to any store as a whole or not
at all. Their bytes are independent of it: a header of five 64-bit numbers (documents, ids, low bits
per end, bytes of the high part, bytes of an id), then the low bits, the high part, and the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policy_mart.llm.pieces import encoded, read_tokenizer

SHARD_IDS = 2_000_000
SHARDS = "part int, before bigint, n_ids bigint, doc_ids array<bigint>, shard binary"
_HEADER, _BLOCK = 5, 512


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value, lowest first, as packed bytes."""
    return np.packbits((values[:, None] >> np.arange(width)) & 1, bitorder="little") if width else np.zeros(0, np.uint8)


class Boundaries:
    """A rising sequence of document ends in Elias-Fano form."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.width, self.low, self.high = count, width, low, high
        size = _BLOCK // 8
        padded = np.pad(high, (0, -len(high) % size)).reshape(-1, size)
        self.before = np.append(0, np.cumsum(np.bitwise_count(padded).sum(1, dtype=np.uint32), dtype=np.uint32))

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        count = len(ends)
        width = max(0, int(ends[-1]) // count).bit_length() - 1 if count else 0
        width = max(0, width)
        marks = np.zeros((int(ends[-1]) >> width) + count if count else 0, bool)
        marks[(ends >> width) + np.arange(count)] = True
        return cls(count, width, _bits(ends, width), np.packbits(marks, bitorder="little"))

    def end_of(self, document: int) -> int:
        """Where the ids of one document end."""
        block = int(np.searchsorted(self.before, document, "right")) - 1
        size = _BLOCK // 8
        ones = np.flatnonzero(np.unpackbits(self.high[block * size : (block + 1) * size], bitorder="little"))
        position = block * _BLOCK + int(ones[document - int(self.before[block])])
        first = document * self.width
        bits = np.unpackbits(self.low[first // 8 : (first + self.width + 7) // 8], bitorder="little")[first % 8 : first % 8 + self.width]
        return (position - document << self.width) + int((bits.astype(np.int64) << np.arange(self.width)).sum())

    def ends(self) -> np.ndarray:
        """Where each document's ids end."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        low = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width).astype(np.int64)
        return (high << self.width) + (low << np.arange(self.width)).sum(1)


def write_shard(documents: list[bytes], dtype: np.dtype) -> bytes:
    """A shard of documents given as little-endian ids of type ``dtype``."""
    ends = np.cumsum([len(ids) // dtype.itemsize for ids in documents], dtype=np.int64)
    edges = Boundaries.of(ends)
    header = np.array([len(documents), ends[-1] if len(ends) else 0, edges.width, len(edges.high), dtype.itemsize], "<i8")
    return b"".join([header.tobytes(), edges.low.tobytes(), edges.high.tobytes(), *documents])


def read_shard(shard: bytes) -> tuple[Boundaries, np.ndarray]:
    """The boundaries and the ids of a shard; neither is copied."""
    count, total, width, high, size = np.frombuffer(shard, "<i8", _HEADER).tolist()
    at, low = 8 * _HEADER, (count * width + 7) // 8
    edges = Boundaries(count, width, np.frombuffer(shard, np.uint8, low, at), np.frombuffer(shard, np.uint8, high, at + low))
    return edges, np.frombuffer(shard, f"<u{size}", total, at + low + high)


def _shards(definition, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, ids, documents, held = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            values = [[part], [before], [held], [ids], [write_shard(documents, dtype)]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(value, kind) for value, kind in zip(values, types)], ["part", "before", "n_ids", "doc_ids", "shard"])

        for batch in batches:
            for doc_id, (tokens, dtype) in zip(batch.column("doc_id").to_pylist(), encoded(definition.value, batch.column("text").to_pylist())):
                ids.append(doc_id)
                documents.append(tokens + np.array(end_id, dtype).tobytes())
                held += len(documents[-1]) // dtype.itemsize
                if held >= SHARD_IDS:
                    yield shard()
                    before, ids, documents, held = before + held, [], [], 0
        if documents:
            yield shard()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Writes the token ids of all documents, in ascending order of ``doc_id``, to a new folder.

    ``end_id`` follows each document; null texts have that id only. Null ids come first, and rows
    that share an id follow each other by text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_shards(definition, end_id), SHARDS).write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, doc_ids, shard in zip(batch.column("first").to_pylist(), batch.column("doc_ids"), batch.column("shard")):
            edges, ids = read_shard(shard.as_buffer())
            ends = edges.ends()
            starts = np.append(0, ends[:-1])[: len(ends)]
            sums = [zlib.crc32(ids[begin:end].astype("<u4")) for begin, end in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(first + starts), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in all shards), ``n_tokens`` and ``ids_crc32`` per document in the files."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # A shard knows the ids before it in its part. What all earlier parts hold is one row for each writing
    # task, so it can always be sent to the shards, which stay where they are.
    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("held"))
    earlier = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    placed = shards.join(F.broadcast(totals.select("part", earlier.alias("earlier"))), "part").select(
        (F.col("earlier") + F.col("before")).alias("first"), "doc_ids", "shard"
    )
    return placed.mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
