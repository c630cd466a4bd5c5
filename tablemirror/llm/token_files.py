"""Token-id files: documents' ids compressed with a static range asymmetric numeral system.

A token file is a table of *segments* in document order. Each segment holds about four million
ids of whole documents: one frequency table shared by its blocks, and blocks that decode
independently of each other. A block interleaves ``LANES`` coders over one stream of 32-bit
words; every ``CHECK_STEPS`` steps it records the lanes' states and the stream's position, from
which a reader can start, and it carries a checksum. Documents' ids and lengths are plain
columns, so an index query reads no payload.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemirror.llm.word_ids import word_ids

LANES = 2048
CHECK_STEPS = 256
BLOCK_IDS = 1 << 20
SEGMENT_IDS = 1 << 22
SCALE_BITS = 18
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
BITS = np.uint64(SCALE_BITS)

SEGMENTS = "part int, seq int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, frequencies binary, blocks array<binary>"
DOCUMENTS = "part int, seq int, doc_id bigint, segment_offset bigint, ids binary"


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Counts of all 16-bit ids, scaled to add up to 2**SCALE_BITS with no used id at zero."""
    counts = np.bincount(ids, minlength=1 << 16)
    used = counts > 0
    spare = (1 << SCALE_BITS) - int(used.sum())
    scaled = np.where(used, 1 + counts * spare // max(1, len(ids)), 0)
    scaled[counts.argmax()] += (1 << SCALE_BITS) - scaled.sum()
    return scaled.astype(np.uint64)


def starts(freq: np.ndarray) -> np.ndarray:
    return np.cumsum(freq) - freq


def encode_block(ids: np.ndarray, freq: np.ndarray, start: np.ndarray) -> bytes:
    """Encode ids backwards, id i in lane i % LANES, so that a reader goes forwards."""
    steps = -(-len(ids) // LANES)
    f, c = freq[ids], start[ids]
    limit = f << np.uint64(63 - SCALE_BITS)
    state = np.full(LANES, LOW)
    chunks: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    written = 0
    for s in range(steps - 1, -1, -1):
        at = slice(s * LANES, min(len(ids), (s + 1) * LANES))
        x = state[: at.stop - at.start]
        full = np.flatnonzero(x >= limit[at])
        high = x[full]
        chunks.append(high.astype("<u4"))
        written += len(full)
        x[full] = high >> WORD
        quotient = x // f[at]
        x += quotient * ((np.uint64(1) << BITS) - f[at]) + c[at]
        if s % CHECK_STEPS == 0:
            marks.append((written, state.copy()))
    words = b"".join(chunk.tobytes() for chunk in reversed(chunks))
    index = b"".join(struct.pack("<I", written - w) + x.astype("<u8").tobytes() for w, x in reversed(marks))
    body = struct.pack("<II", len(ids), len(marks)) + index + words
    return struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes, freq: np.ndarray, start: np.ndarray, symbols: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids between two checkpoints (by default all). ``symbols`` maps a slot to its id."""
    if struct.unpack_from("<I", block)[0] != zlib.crc32(memoryview(block)[4:]):
        raise ValueError("damaged block in a token file")
    n, marks = struct.unpack_from("<II", block, 4)
    size = 4 + 8 * LANES
    stream = np.frombuffer(block, "<u4", offset=12 + marks * size)
    begin, end = first * CHECK_STEPS * LANES, min(n, (marks if last is None else last) * CHECK_STEPS * LANES)
    out = np.empty(max(0, end - begin), np.uint16)
    if not len(out):
        return out
    position = struct.unpack_from("<I", block, 12 + first * size)[0]
    state = np.frombuffer(block, "<u8", LANES, 16 + first * size).copy()
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for at in range(0, len(out), LANES):
        x = state[: min(LANES, len(out) - at)]
        slot = x & mask
        symbol = symbols[slot]
        out[at : at + LANES] = symbol
        x >>= BITS
        x *= freq[symbol]
        x += slot - start[symbol]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | stream[position : position + len(low)]
        position += len(low)
    return out


def encode_segment(ids: np.ndarray) -> tuple[bytes, list[bytes]]:
    """The shared frequency table and the blocks of one segment."""
    freq = frequencies(ids)
    start = starts(freq)
    blocks = [encode_block(ids[i : i + BLOCK_IDS], freq, start) for i in range(0, len(ids), BLOCK_IDS)]
    return zlib.compress(freq.astype("<u4").tobytes(), 1), blocks


def decode_segment(table: bytes, blocks: list[bytes]) -> np.ndarray:
    freq = np.frombuffer(zlib.decompress(table), "<u4").astype(np.uint64)
    start, symbols = starts(freq), np.repeat(np.arange(1 << 16, dtype=np.uint16), freq.astype(np.int64))
    return np.concatenate([decode_block(b, freq, start, symbols) for b in blocks])


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 1) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their ids to ``path`` in ascending doc_id order.

    Every document ends with ``end_id``; a null or empty text has that id alone. Other columns
    are ignored, repeated doc_ids are kept side by side, and no documents give an empty table.
    One range exchange puts the documents in order; each task then writes its own segments.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u2").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_ids(shared.value), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held, seq = 0, 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u2")
            table, blocks = encode_segment(ids)
            row = {"part": part, "seq": seq, "doc_ids": doc_ids, "lengths": [len(t) // 2 for t in texts], "n_ids": len(ids), "frequencies": table, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 2
                if held >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, texts, held, seq = [], [], 0, seq + 1
        if texts:
            yield segment()

    integers = pa.list_(pa.int64())
    schema = pa.schema({"part": pa.int32(), "seq": pa.int32(), "doc_ids": integers, "lengths": integers, "n_ids": pa.int64(), "frequencies": pa.binary(), "blocks": pa.list_(pa.binary())})
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def segment_starts(segments: DataFrame) -> DataFrame:
    """For each segment, the number of ids before it: first within its part, then over parts, of
    which there is one row per writing task."""
    segments = segments.select("part", "seq", "n_ids")
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    return segments.select("part", "seq", F.coalesce(inside, F.lit(0)).alias("inside")).join(parts, "part").select("part", "seq", (F.col("inside") + F.col("part_start")).alias("segment_start"))


def decode_documents(segments: DataFrame) -> DataFrame:
    """Per document of the given segments, its ids as unsigned 32-bit little-endian integers and
    where they start in their segment (named by ``part`` and ``seq``)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, seq, doc_ids, lengths, table, blocks = (batch[c][row].as_py() for c in columns)
                ids = decode_segment(table, blocks).astype("<u4")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                n = len(lengths)
                texts = pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([seq] * n, pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(begins, pa.int64()), texts],
                    ["part", "seq", "doc_id", "segment_offset", "ids"],
                )

    columns = ["part", "seq", "doc_ids", "lengths", "frequencies", "blocks"]
    return segments.select(columns).mapInArrow(documents, DOCUMENTS)


def with_starts(documents: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each. Reduce the ids to what is
    needed first: this join moves every column of ``documents``."""
    joined = documents.join(segment_starts(segments), ["part", "seq"])
    return joined.withColumn("start", F.col("segment_start") + F.col("segment_offset")).drop("part", "seq", "segment_start", "segment_offset")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a token file: doc_id, ids and start."""
    segments = read_segments(spark, path)
    return with_starts(decode_documents(segments), segments)
