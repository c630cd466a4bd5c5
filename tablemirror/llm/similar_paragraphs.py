"""Remove paragraphs that nearly repeat elsewhere, by MinHash banding.

Whole paragraphs (lines) come first. What is left is then cut at ends of sentences too, so that a
passage pasted into other text is found by its inner parts. Parts of enough words get a MinHash signature of their five-word shingles; those
that agree in any band are compared by exact Jaccard similarity, and of each connected group of
similar parts only the first in the corpus stays.

Most parts share no band with any other, so bands are counted first, as short hashes. Only parts that share
one are stored and compared. What texts lose is sent to them; if that is too much for every task to hold,
the texts that lose a part are shuffled, and no others.

Families of near copies are not compared pair by pair: a first pass compares each part with the smallest
of its bucket, a second compares the members of a bucket that are still apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.components import components
from tablemirror.llm.hash_filter import HashFilter
from tablemirror.llm.scratch import stored
from tablemirror.llm.shingles import mixed, shingle_sets
from tablemirror.llm.similar_documents import SKETCH, possible, sketch_of

PARAGRAPH = re.compile(r"[^\n]+\n*")
SENTENCE = re.compile(r"[^\n]+?(?:[.!?]+(?=\s)|(?=\n)|\Z)\s*")
#: Words of the shortest parts that are compared; so none of them is blank.
WORDS = 7
SIZE = 5
SEEDS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64)
KEPT = "doc_id bigint, text string, n_parts bigint, n_removed bigint"
#: Documents signed at once.
SLICE = 1000
#: Groups in which bands are counted, by their first bits; the 32 bits that follow tell them apart there.
GROUPS_LOG2 = 10
#: Members of a bucket that one task compares with as many others.
BLOCK = 1000
#: Documents that lose parts whose places are broadcast (about 70 bytes each); the texts of more are shuffled.
BROADCAST_LOSERS = 500_000


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` values that find a pair of this similarity with at least this probability."""
    return min(len(SEEDS) // rows, int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows))))


def parts_of(text: str, unit: re.Pattern) -> list[tuple[int, int]]:
    """Where the parts of a text that are long enough to compare begin and end."""
    return [m.span() for m in unit.finditer(text) if len(m[0].split()) >= WORDS]


def short_bands(bands: np.ndarray) -> np.ndarray:
    """The bits of bands that are counted. Few different ones agree in them."""
    return bands >> np.uint64(32 - GROUPS_LOG2)


def repeated_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the short bands that occur again. Rows come in order of their group."""

    def repeated(group: int, held: list[bytes]) -> pa.RecordBatch:
        found, count = np.unique(np.frombuffer(b"".join(held), np.uint32), return_counts=True)
        again = found[count > 1].astype(np.uint64) + np.uint64(group << 32)
        return pa.RecordBatch.from_arrays([pa.array(mixed(again).view(np.int64))], ["hash"])

    group, held = 0, []
    for batch in batches:
        for other, bands in zip(batch["group"].to_pylist(), batch["bands"].to_pylist(), strict=True):
            if other != group:
                yield repeated(group, held)
                group, held = other, []
            held.append(bands)
    yield repeated(group, held)


def similar_parts(parts: DataFrame, similarity: float) -> DataFrame:
    """Groups (node, component) of the similar ones among parts that share a band. ``parts`` has
    part (a hash of its shingles), bands and text."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], SIZE))
            sketches = np.array([sketch_of(s) for s in sets], np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays([batch["part"], batch["text"], pa.array(map(len, sets), pa.int64()), *map(pa.array, sketches.T)], ["part", "text", "n", *SKETCH])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["left"], SIZE), shingle_sets(batch["right"], SIZE), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = (known.select(F.col("part").alias(k), F.col("text").alias(t)) for k, t in (("a", "left"), ("b", "right")))
        return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compared, "a bigint, b bigint"), "part-links")

    parts = stored(parts.groupBy("part").agg(F.first("bands").alias("bands"), F.first("text").alias("text")), "different-parts")
    banded = parts.select("part", F.explode("bands").alias("band"))
    first = stored(banded.groupBy("band").agg(F.min("part").alias("b"), F.max("part").alias("high")).where("b < high").select("band", "b"), "bucket-heads")
    buckets = stored(banded.join(first, "band").select("band", "part", "b").distinct(), "buckets")
    known = parts.select("part", "text").join(buckets.select("part").distinct(), "part", "left_semi")
    known = stored(known.mapInArrow(sketched, "part bigint, text string, n bigint, " + ", ".join(f"{c} bigint" for c in SKETCH)), "bucket-parts")
    near = verified(buckets.where("part <> b").select(F.col("part").alias("a"), "b").distinct())

    found = components(near)
    places = stored(buckets.join(found, F.col("part") == F.col("node"), "left").select("band", "part", F.coalesce("component", "part").alias("component")), "bucket-places")
    parted = places.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")).where("low < high").select("band", "blocks")
    members = places.join(parted, "band").join(known.drop("text"), "part").withColumn("own", F.expr("pmod(xxhash64(part), blocks)"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = members.select("band", F.col("own").alias("row"), every.alias("column"), F.col("part").alias("a"), "component", "n", *SKETCH)
    right = members.select("band", every.alias("row"), F.col("own").alias("column"), F.col("part").alias("b"), *[F.col(c).alias(f"other_{c}") for c in ("component", "n", *SKETCH)])
    apart = left.join(right, ["band", "row", "column"]).where(f"component < other_component AND {possible(int(100 * similarity))}")
    return components(near.unionByName(verified(apart.select("a", "b").distinct())))


def without_repeats(texts: DataFrame, unit: re.Pattern, similarity: float, bands: int, rows: int) -> DataFrame:
    """``texts`` (doc_id, text, n_parts, n_removed) without the repeated parts, which are added to the counts."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Per slice the doc_id, place and text of all parts, and the hashes of their shingles and bands."""
        for batch in (taken.slice(i, SLICE) for taken in batches for i in range(0, taken.num_rows, SLICE)):
            ids, places, texts = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for place, (a, b) in enumerate(parts_of(text or "", unit)):
                    ids.append(doc_id)
                    places.append(place)
                    texts.append(text[a:b])
            sets = list(shingle_sets(pa.array(texts, pa.string()), SIZE))
            flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            begins = np.cumsum([0, *map(len, sets)])[:-1].astype(np.int64)
            keys = np.zeros((len(sets), bands), np.uint64)
            whole = np.add.reduceat(mixed(flat), begins) if sets else flat
            for i in range(bands * rows if sets else 0):
                keys[:, i // rows] = mixed(keys[:, i // rows] + np.minimum.reduceat(mixed(flat ^ SEEDS[i]), begins) + np.uint64(i // rows))
            yield pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(texts, pa.string()), whole, keys

    def grouped_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per batch and group the short bands, none more than twice."""
        for batch in batches:
            found, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *(short_bands(keys).ravel() for *_, keys in signed(iter([batch])))]), return_counts=True)
            found = np.repeat(found, np.minimum(count, 2))
            groups, first = np.unique(found >> np.uint64(32), return_index=True)
            packed = [part.astype(np.uint32).tobytes() for part in np.split(found, first[1:])][: len(groups)]
            yield pa.RecordBatch.from_arrays([pa.array(groups.astype(np.int32)), pa.array(packed, pa.binary())], ["group", "bands"])

    def sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts that share a band with another."""
        for ids, places, texts, whole, keys in signed(batches):
            some = repeated.value.may_hold(mixed(short_bands(keys))).any(axis=1)
            found = pa.ListArray.from_arrays(pa.array(np.arange(some.sum() + 1) * bands, pa.int32()), pa.array(keys[some].ravel().view(np.int64)))
            ids, places, texts = (column.filter(pa.array(some)) for column in (ids, places, texts))
            yield pa.RecordBatch.from_arrays([ids, places, pa.array(whole[some].view(np.int64)), found, texts], ["doc_id", "place", "part", "bands", "text"])

    def losing(some: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Pick the documents that may lose parts, or those that lose none."""

        def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = losers.value.may_hold(batch["hash"].to_numpy().view(np.uint64))
                yield batch.filter(pa.array(found == some)).select(["doc_id", "text", "n_parts", "n_removed"])

        return picked

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places, n_parts, n_removed in zip(*(batch[c].to_pylist() for c in ("text", "places", "n_parts", "n_removed")), strict=True):
                spans, at, kept = parts_of(text or "", unit), 0, []
                for a, b in (spans[i] for i in sorted(places or [])):
                    kept.append(text[at:a])
                    at = b
                out.append((None if text is None else "".join([*kept, text[at:]]), n_parts + len(spans), n_removed + len(places or [])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([r[0] for r in out], pa.string()), pa.array([r[1] for r in out], pa.int64()), pa.array([r[2] for r in out], pa.int64())], ["doc_id", "text", "n_parts", "n_removed"])

    spark = texts.sparkSession
    grouped = texts.select("doc_id", "text").mapInArrow(grouped_bands, "group int, bands binary")
    grouped = grouped.repartition("group").sortWithinPartitions("group").mapInArrow(repeated_bands, "hash bigint")
    repeated = spark.sparkContext.broadcast(HashFilter(stored(grouped, "repeated-bands")))
    parts = stored(texts.select("doc_id", "text").mapInArrow(sharing, "doc_id bigint, place int, part bigint, bands array<bigint>, text string"), "text-parts")
    groups = similar_parts(parts, similarity)
    placed = parts.select("doc_id", "place", "part").join(groups, F.col("part") == F.col("node"), "left").select("doc_id", "place", F.coalesce("component", "part").alias("component"))
    stays = stored(placed.groupBy("component").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("members")).where("members > 1"), "first-parts")
    gone = placed.join(stays, "component").where(F.struct("doc_id", "place") != F.col("first")).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    gone = stored(gone, "repeated-parts")
    if gone.count() <= BROADCAST_LOSERS:
        every = texts.join(F.broadcast(gone), "doc_id", "left")
    else:
        losers = spark.sparkContext.broadcast(HashFilter(gone.select(F.xxhash64("doc_id").alias("hash"))))
        hashed = texts.withColumn("hash", F.xxhash64("doc_id"))
        lose, stay = (hashed.mapInArrow(losing(some), KEPT) for some in (True, False))
        every = lose.join(gone, "doc_id", "left").unionByName(stay.withColumn("places", F.lit(None).cast("array<int>")))
    return every.select("doc_id", "text", "places", "n_parts", "n_removed").mapInArrow(without, KEPT)


def remove_similar_paragraphs(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95, rows: int = 4) -> DataFrame:
    """Per document: doc_id, its text without the repeated parts, n_parts compared and n_removed. Both
    count paragraphs, and sentences of the paragraphs that stay.

    Null texts stay null; shorter parts stay. ``recall`` is the chance that a pair just at the
    threshold shares a band and is compared. doc_id must identify rows.
    """
    none = F.lit(0).cast("long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", none.alias("n_parts"), none.alias("n_removed"))
    bands = bands_for(similarity, recall, rows)
    texts = stored(without_repeats(texts, PARAGRAPH, similarity, bands, rows), "texts-without-paragraphs")
    return without_repeats(texts, SENTENCE, similarity, bands, rows)
