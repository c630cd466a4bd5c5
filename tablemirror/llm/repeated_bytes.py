"""Remove every byte covered by a long string that also starts anywhere else in the corpus.

Every window of ``WINDOW`` bytes is represented by one *anchor*: the string of ``SEED`` bytes in it
with the smallest hash. Equal windows have equal anchors, so a window whose anchor occurs once is
unique. Neighbouring windows mostly share an anchor, so there are few; only stretches of text
around repeated anchors matter. If all stretches around an anchor are the same, as inside copies, their
digests settle it. Of the others, the text of each different one is read again from one of its places and
sent once, to one task per anchor, which compares their windows. The windows of
anchors with very many stretches, as around a passage that much of the corpus quotes, are counted
over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.scratch import stored
from tablemirror.llm.shingles import mixed, powers

WINDOW = 400
SEED = 100
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bits of each table that every task gets (16 MB), whatever the input: of repeated anchors, and of places to read again.
TABLE_LOG2 = 27
#: Stretches that a task gathers before it compares them, and the most of one anchor that go to one task.
STRETCHES = 4096
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes."""
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[data] * up[: len(data)])])
    return mixed((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, and the first and last start of the windows that it represents. Of equal
    hashes the leftmost in a window counts."""
    seeds = rolling(data, SEED)
    least = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    width, span = 1, WINDOW - SEED + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return seeds[at[first]], first, np.append(first[1:], len(at)) - 1


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
        yield doc_id, np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def place_bins(doc_id: int | None, starts: np.ndarray) -> np.ndarray:
    """Where the table of places has the stretches of a document that begin at ``starts``."""
    return (mixed(mixed(starts.astype(np.uint64)) + np.uint64((doc_id or 0) % (1 << 64))) >> np.uint64(64 - TABLE_LOG2)).astype(np.int64)


def bit_table(bins: DataFrame, log2: int = TABLE_LOG2) -> np.ndarray:
    """A table of 2**log2 bits in which those of ``bins`` (bin) are set."""
    table = np.zeros((1 << log2) // 8, np.uint8)
    parts = bins.groupBy(F.expr("bitmap_bucket_number(bin + 1)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bin + 1))").alias("bits"))
    for row in parts.toLocalIterator():
        table[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def is_set(table: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return (table[bins >> 3] >> (bins & 7).astype(np.uint8) & 1).astype(bool)


def digest_of(text: bytes) -> bytes:
    return blake2b(text, digest_size=12).digest()


def anchor_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(data)[0] >> np.uint64(64 - TABLE_LOG2) for _, data in texts_of(batch) if len(data) >= WINDOW]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found) if found else [], pa.int64())], ["bin"])


def repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch the first and last of its windows that occur again. Stretches come in order of their anchor."""

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        hashes = [rolling(np.frombuffer(text, np.uint8), WINDOW) for _, _, text, _ in rows]
        owner = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
        every = np.concatenate(hashes)
        _, same, count = np.unique(every, return_inverse=True, return_counts=True)
        again = (count[same] > 1) | np.array([copies > 1 for *_, copies in rows])[owner]
        place = np.arange(len(every)) - np.searchsorted(owner, owner)
        owner, place = owner[again], place[again]
        which, first = np.unique(owner, return_index=True)
        last = np.append(first[1:], len(owner))[: len(which)] - 1
        return pa.RecordBatch.from_arrays([pa.array([rows[i][1] for i in which], pa.binary()), pa.array(place[first], pa.int64()), pa.array(place[last], pa.int64())], ["stretch", "first", "last"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "stretch", "text", "copies")), strict=True):
            if len(held) >= STRETCHES and row[0] != held[-1][0]:
                yield compared(held)
                held = []
            held.append(row)
    if held:
        yield compared(held)


def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of each stretch."""
    for batch in (taken.slice(i, 1000) for taken in batches for i in range(0, taken.num_rows, 1000)):
        hashes = [rolling(np.frombuffer(text.as_buffer(), np.uint8), WINDOW) for text in batch["text"]]
        if hashes:
            lengths = [len(h) for h in hashes]
            owner = pa.array(np.repeat(np.arange(len(hashes)), lengths))
            place = np.concatenate([np.arange(n) for n in lengths])
            yield pa.RecordBatch.from_arrays([*(batch[c].take(owner) for c in ("anchor", "stretch", "copies")), pa.array(place, pa.int64()), pa.array(np.concatenate(hashes).view(np.int64))], ["anchor", "stretch", "copies", "place", "window"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the bytes within each text's spans, which may overlap."""
    for batch in batches:
        rows = []
        for (doc_id, data), spans in zip(texts_of(batch), batch["spans"].to_pylist(), strict=True):
            depth = np.zeros(len(data) + 1, np.int64)
            for span in spans or []:
                depth[span["start"]] += 1
                depth[span["end"]] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            kept = data[~gone].tobytes()
            rows.append((doc_id, len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), kept, sha256(kept).hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        kinds = [pa.int64()] * 4 + [pa.binary(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), the bytes ``kept`` and
    their SHA-256.

    Texts count as UTF-8 bytes, null as empty. A byte goes if a string of ``WINDOW`` bytes over it
    starts anywhere else too, in the same document included; matches end at a document's borders and
    are judged on the input. Spans may cut characters. doc_id must identify rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bins = texts.mapInArrow(anchor_bins, "bin bigint").groupBy("bin").count().where("count > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(bit_table(bins))

    def around_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Per batch each document's id and bytes, and hash, begin and last window of its repeated anchors."""
        for batch in batches:
            found = []
            for doc_id, data in texts_of(batch):
                if len(data) >= WINDOW:
                    anchor, first, last = anchors(data)
                    some = is_set(repeated.value, (anchor >> np.uint64(64 - TABLE_LOG2)).astype(np.int64))
                    found.append((doc_id, data, anchor[some].view(np.int64), first[some], last[some]))
            yield found

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in around_repeated(batches):
            rows = [
                (doc_id, a, b - a, anchor, place, digest_of(data[a : b + WINDOW].tobytes()))
                for doc_id, data, *several in found
                for anchor, a, b, place in zip(*(x.tolist() for x in (*several, place_bins(doc_id, several[1]))), strict=True)
            ]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["doc_id", "start", "last", "anchor", "place", "stretch"])

    found = stored(texts.mapInArrow(stretches, "doc_id bigint, start bigint, last bigint, anchor bigint, place bigint, stretch binary"), "stretches")
    known = found.groupBy("stretch").agg(F.first("anchor").alias("anchor"), F.first("last").alias("last"), F.min("place").alias("place"), F.count("*").alias("copies"))
    known = stored(known, "distinct-stretches")
    mixed_anchors = stored(known.groupBy("anchor").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high"), F.count("*").alias("stretches")).where("low < high").select("anchor", "stretches"), "mixed-anchors")
    settled = known.where("copies > 1").join(mixed_anchors, "anchor", "left_anti").select("stretch", F.lit(0).cast("long").alias("first"), "last")

    different = stored(known.join(mixed_anchors, "anchor").select("anchor", "stretch", "copies", "stretches", "place"), "different-stretches")
    wanted = docs.sparkSession.sparkContext.broadcast(bit_table(different.select(F.col("place").alias("bin"))))

    def wanted_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in around_repeated(batches):
            rows = []
            for doc_id, data, _, first, last in found:
                some = is_set(wanted.value, place_bins(doc_id, first))
                rows += [data[a : b + WINDOW].tobytes() for a, b in zip(first[some].tolist(), last[some].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(map(digest_of, rows), pa.binary()), pa.array(rows, pa.binary())], ["stretch", "text"])

    # places that share a bit, and repeated rows, may give a text more than once
    shown = different.join(texts.mapInArrow(wanted_texts, "stretch binary, text binary"), "stretch").groupBy("stretch").agg(*[F.first(c).alias(c) for c in ("anchor", "text", "copies", "stretches")])
    shown = stored(shown, "different-texts")
    crowded = shown.where(F.col("stretches") > STRETCHES)
    every = crowded.mapInArrow(window_hashes, "anchor bigint, stretch binary, copies bigint, place bigint, window bigint")
    repeats = stored(every.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "window"), "repeated-windows")
    spread = every.join(repeats, ["anchor", "window"]).groupBy("stretch").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    again = shown.where(F.col("stretches") <= STRETCHES).select("anchor", "stretch", "text", "copies").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated_windows, "stretch binary, first bigint, last bigint")
    again = again.unionByName(spread).unionByName(settled)
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + WINDOW).alias("end"))
    spans = found.select("doc_id", "start", "stretch").join(again, "stretch").groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, RESULT)
