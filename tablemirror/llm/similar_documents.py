"""Documents linked by Jaccard similarity of their word shingles, by a grouped prefix join.

All shingles are ordered from rare to frequent. Two sets that are similar enough then share one
of their first few shingles, their *prefixes*, and are of similar size. Documents are first
collapsed by identical sets, then by identical prefix and size; groups that share a prefix shingle are
compared, and only the members of pairs that pass the filters are fetched and verified exactly.

Only what connects documents matters, so families of near copies are not compared pair by pair:
a first pass compares each document with its likeliest hub, then with the other hubs of its prefix shingles
that it is still apart from; a second pass compares only groups that are not connected by then.
Each set has a small *sketch*, from which most pairs that only share a frequent phrase are ruled out
before any set is fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.llm.components import components
from tablemirror.llm.scratch import small_batches, stored
from tablemirror.llm.shingles import shingle_sets
from tablemirror.llm.worker_cache import release

#: Shingles are counted in this many bins (a power of two), over all documents.
BINS_LOG2 = 20
CHUNK = 1 << 12
#: Bins with more shingles than this share of the mean, and this many more, hold frequent ones.
FREQUENT_TIMES, FREQUENT_ROWS = 16, 100_000
#: Sets sent on at once when they are compared.
SETS_AT_ONCE = 256
#: A set's sketch: 64 bits in each column, where a bit tells whether an odd number of shingles fall on it.
SKETCH = [f"sketch{i}" for i in range(8)]
#: Bits of the sketch for pairs that the short one leaves; a power of two.
LONG_SKETCH = 1 << 14
#: Ids of documents to fetch that are broadcast (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def bin_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BINS_LOG2)).astype(np.int64)


def shingle_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How frequent the shingles of each bin are, as a logarithmic level. Every task counts its
    documents; counts travel in chunks and are summed as they stream by."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        counts = np.zeros(1 << BINS_LOG2, np.int64)
        for batch in batches:
            held, n = [], 0
            for shingles in shingle_sets(batch["text"], size):
                held.append(bin_of(shingles))
                n += len(shingles)
                if n > 1 << 20:
                    counts += np.bincount(np.concatenate(held), minlength=len(counts))
                    held, n = [], 0
            if held:
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
        yield from rows({i: part for i, part in enumerate(counts.reshape(-1, CHUNK))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"], strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from rows(sums)

    def rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    total = np.zeros((1 << BINS_LOG2) // CHUNK * CHUNK, np.int64).reshape(-1, CHUNK)
    with small_batches(docs.sparkSession):
        chunks = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    for row in chunks:
        total[row.chunk] = np.frombuffer(row.counts, np.int64)
    return np.minimum(255, 4 * np.log2(total.ravel() + 1)).astype(np.uint8)


def frequent_level(levels: np.ndarray) -> float:
    """The level above which a bin may hold a shingle that is too frequent for one task."""
    counts = 2.0 ** (levels / 4) - 1
    return 4 * np.log2(FREQUENT_TIMES * counts.mean() + FREQUENT_ROWS)


def prefix_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles to look at so that any similar set shares one: all but the least overlap, plus one."""
    return n - -(-n * percent // 100) + 1


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    bits = np.bincount((shingles >> np.uint64(24) & np.uint64(64 * len(SKETCH) - 1)).astype(np.int64), minlength=64 * len(SKETCH)) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def possible(percent: int) -> str:
    """Condition on two rows (n and sketch; the other's names begin with ``other_``) that every pair similar
    enough meets: sizes are close, and no more sketch bits differ than shingles may. A shingle
    that only one set has changes one bit, so there are never more different bits than such shingles."""
    different = " + ".join(f"bit_count({c} ^ other_{c})" for c in SKETCH)
    return f"100 * least(n, other_n) >= {percent} * greatest(n, other_n) AND {100 + percent} * ({different}) <= {100 - percent} * (n + other_n)"


def summaries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, digests of the set and of its prefix with the size, the prefix, how many of
    its first shingles are rare, and the sketch."""
    counted = shingle_levels(docs, size)
    levels, limit = docs.sparkSession.sparkContext.broadcast(counted), frequent_level(counted)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for shingles in shingle_sets(batch["text"], size):
                n = len(shingles)
                level = levels.value[bin_of(shingles)]
                order = np.argsort(level, kind="stable")[: prefix_length(n, percent) if n else 0]
                prefix, rare = shingles[order], int(np.count_nonzero(level[order] <= limit))
                digest = blake2b(shingles.tobytes(), digest_size=16).digest()
                group = int.from_bytes(blake2b(prefix.tobytes() + n.to_bytes(8), digest_size=8).digest(), signed=True)
                out.append((n, digest, group, rare, (prefix & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), sketch_of(shingles)))
            n, digest, group, rare, prefix, sketch = zip(*out, strict=True) if out else ((), (), (), (), (), np.zeros((0, len(SKETCH)), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(group, pa.int64()), pa.array(rare, pa.int32()), pa.array(prefix, pa.list_(pa.int32())), *map(pa.array, np.array(sketch).T)],
                ["doc_id", "n_shingles", "digest", "group", "rare", "prefix", *SKETCH],
            )

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id bigint, n_shingles bigint, digest binary, group bigint, rare int, prefix array<int>, " + ", ".join(f"{c} bigint" for c in SKETCH))


def compared(pairs: DataFrame, docs: DataFrame, size: int, encode: Callable[[np.ndarray], bytes], keep: Callable[[bytes, bytes], bool]) -> DataFrame:
    """Those pairs (a, b) of doc_ids that ``keep`` approves, given what ``encode`` makes of both shingle sets."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, start = batch["doc_id"].cast(pa.int64()), [], 0
            for end, shingles in enumerate(shingle_sets(batch["text"], size), start=1):
                found.append(encode(shingles))
                if len(found) == SETS_AT_ONCE or end == len(ids):
                    yield pa.RecordBatch.from_arrays([ids[start:end], pa.array(found, pa.binary())], ["doc_id", "code"])
                    found, start = [], end

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [keep(a.as_buffer(), b.as_buffer()) for a, b in zip(batch["left"], batch["right"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = F.broadcast(wanted) if 2 * pairs.count() <= BROADCAST_IDS else wanted
    coded = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(codes, "doc_id bigint, code binary").repartition("doc_id")
    # both sides of the pairs read one shuffle of the codes
    left, right = (coded.select(F.col("doc_id").alias(k), F.col("code").alias(c)) for k, c in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint")


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of doc_ids whose shingle sets are similar enough, compared exactly."""

    def similar(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        union = np.sort(np.concatenate([x, y]))
        both = int(np.count_nonzero(union[1:] == union[:-1]))
        return 100 * both >= percent * (len(x) + len(y) - both)

    return compared(pairs, docs, size, np.ndarray.tobytes, similar)


def still_possible(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs without those that a sketch of ``LONG_SKETCH`` bits rules out, which also tells texts of tens of
    thousands of words apart. It works like the short one (see :func:`possible`)."""

    def encode(shingles: np.ndarray) -> bytes:
        places = (shingles >> np.uint64(20) & np.uint64(LONG_SKETCH - 1)).astype(np.int64)
        return len(shingles).to_bytes(8, "little") + np.packbits((np.bincount(places, minlength=LONG_SKETCH) & 1).astype(np.uint8)).tobytes()

    def possible(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        different = int(np.bitwise_count(x[1:] ^ y[1:]).sum())
        return (100 + percent) * different <= (100 - percent) * int(x[0] + y[0])

    return compared(pairs, docs, size, encode, possible)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents link if their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. Null texts and texts without words have no shingles and no links. doc_id must
    identify rows; rows that repeat one are returned as often, in one component.
    """
    rows = stored(summaries(docs, size, percent), "shingle-summaries")
    full = rows.where("n_shingles > 0")
    sets = stored(full.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("group").alias("group"), F.first("rare").alias("rare"), F.first("prefix").alias("prefix"), *[F.first(c).alias(c) for c in SKETCH]), "shingle-classes")
    copies = full.join(sets.select("digest", F.col("id").alias("b")), "digest").select(F.col("doc_id").alias("a"), "b")

    members = sets.select("id", "group", "n", *SKETCH)
    # one posting per group and prefix shingle; the group's smallest member stands for it
    groups = sets.groupBy("group").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("rare").alias("rare"), F.first("prefix").alias("prefix"))
    places = groups.select("id", F.col("n").cast("int").alias("n"), "rare", F.posexplode("prefix").alias("place", "shingle"))
    places = places.select("id", "n", "shingle", (F.col("place") < F.col("rare")).alias("is_rare"))
    hub, hub_n, others = F.min("id"), F.min_by("n", "id"), F.count(F.lit(1))
    # most prefix shingles occur once; a window sees that after one shuffle. Frequent ones are counted first, and joined back
    window = Window.partitionBy("shingle")
    rare = places.where("is_rare").drop("is_rare").select("*", hub.over(window).alias("hub"), hub_n.over(window).alias("hub_n"), others.over(window).alias("groups")).where("groups > 1")
    frequent = places.where("NOT is_rare").drop("is_rare")
    shared = frequent.groupBy("shingle").agg(hub.alias("hub"), hub_n.alias("hub_n"), others.alias("groups")).where("groups > 1")
    postings = stored(rare.unionByName(frequent.join(shared, "shingle")), "postings")
    sizes_fit = f"100 * least(n, hub_n) >= {percent} * greatest(n, hub_n)"

    members = stored(members.join(groups.select("group", F.col("id").alias("hub")), "group").select("id", "hub", "n", *SKETCH), "members")
    hubs = members.select(F.col("id").alias("a"), F.col("hub").alias("b"), F.lit(1 << 32).alias("shared"))
    hubs = hubs.unionByName(postings.where(sizes_fit).select(F.col("id").alias("a"), F.col("hub").alias("b"), F.lit(1).cast("long").alias("shared")))
    of_a, of_b = (members.select(F.col("id").alias(k), *[F.col(c).alias(p + c) for c in ("n", *SKETCH)]) for k, p in (("a", ""), ("b", "other_")))
    hubs = hubs.where("a <> b").groupBy("a", "b").agg(F.sum("shared").alias("shared")).join(of_a, "a").join(of_b, "b").where(possible(percent)).select("a", "b", "shared")
    hubs = stored(hubs, "hubs")
    # the likeliest hub of each document connects most families; only documents still apart from another hub are compared with it
    likeliest = hubs.groupBy("a").agg(F.max(F.struct("shared", (-F.col("b")).alias("b"))).alias("best")).select("a", (-F.col("best.b")).alias("b"))
    first = stored(verified(likeliest, docs, size, percent), "links")
    found = components(first)
    a_side, b_side = (found.select(F.col("node").alias(k), F.col("component").alias(f"{k}_component")) for k in ("a", "b"))
    left_over = hubs.join(a_side, "a", "left").join(b_side, "b", "left").where(F.coalesce("a_component", "a") != F.coalesce("b_component", "b"))
    left_over = left_over.select("a", "b").join(likeliest, ["a", "b"], "left_anti")
    first = stored(first.unionByName(verified(still_possible(left_over, docs, size, percent), docs, size, percent)), "links")

    found = components(first)
    place = members.join(found, members.id == found.node, "left").select("id", "hub", "n", F.coalesce("component", "id").alias("component"), *SKETCH)
    place = stored(place, "places")
    # members of all groups that share a shingle, or a group, and are not yet connected
    listed = postings.select(F.col("id").alias("hub"), F.col("shingle").cast("long").alias("shingle")).join(place, "hub").drop("hub")
    parted = place.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("hub")
    alone = place.join(parted, "hub").select((-F.col("hub") - (1 << 32)).alias("shingle"), "id", "n", "component", *SKETCH)
    listed = stored(listed.unionByName(alone), "postings-by-place")
    other = listed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "component", *SKETCH)])
    apart = listed.join(other, "shingle").where(f"component < other_component AND {possible(percent)}").select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
    second = verified(still_possible(apart, docs, size, percent), docs, size, percent)

    found = components(copies.unionByName(first).unionByName(second))
    return rows.join(found, rows.doc_id == found.node, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
