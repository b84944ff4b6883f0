"""Near-duplicate documents, by MinHash bands checked with odd sketches.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The work goes in these steps:

1. Each text gives its shingle set, MinHash values in bands, and an odd
   sketch: MinHash samples folded into a parity bitmap, in which the XOR of two
   bitmaps counts the samples that differ. Texts with the same set are one
   class from here on, so copies cost nothing more.
2. Within each band bucket, every class is paired with the bucket's first.
   Pairs whose sketches come near the threshold are compared on full sets.
3. Buckets whose classes are still in several components are compared in blocks of
   bounded size, by sketch and then on full sets, all within a task. A block
   passes over pairs that are connected already, so it gives fewer links than it has members.
4. Only in buckets of several blocks that are still not one component do blocks meet,
   and only if one of them holds classes outside the bucket's largest component.

So a large bucket neither lands in one task nor gives a row for each of its pairs,
and no pair goes unexamined.

Full sets decide every link. A pair at the threshold of 0.85 is missed with a
probability below one in a million (no shared band in 25).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import components
from marketlake.llm.joins import splittable_join
from marketlake.llm.text import Words, mixed, range_hashes, small_batches
from marketlake.session import workspace

BANDS, ROWS = 25, 5
SAMPLES, BITS = 1024, 2048
#: How far a sketch's estimate may lie below the true similarity: over five deviations.
MARGIN = 0.06
BLOCK = 1024

_draw = np.random.Generator(np.random.PCG64(7))
_FACTORS = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_HIGHEST = np.uint64(2**64 - 1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; A-Z count as a-z.

    A text of fewer words than a shingle has them all as its only shingle; one
    without words has none.
    """
    found = Words(column, lower=True)
    hashes = found.hashes()
    for first, end in zip(found.bounds[:-1], found.bounds[1:]):
        starts = np.arange(first, max(end - words + 1, first + (end > first)))
        yield np.unique(range_hashes(hashes, starts, np.minimum(starts + words, end)))


def band_values(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of MinHash values; equal in a band when all its values are."""
    least = np.full(BANDS * ROWS, _HIGHEST)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048, None] * _FACTORS + _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    value = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        value = mixed(value ^ row)
    return value.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> bytes:
    """The parity bitmap of the set's MinHash samples, then which samples it has.

    One hash deals the shingles into bins; the least of each bin is its sample.
    Each sample flips one bit.
    """
    values = mixed(shingles ^ np.uint64(0x5DEECE66D))
    bins = (values % np.uint64(SAMPLES)).astype(np.int64)
    least = np.full(SAMPLES, _HIGHEST)
    np.minimum.at(least, bins, values)
    filled = np.zeros(SAMPLES, bool)
    filled[bins] = True
    at = mixed(least[filled] + np.flatnonzero(filled).astype(np.uint64)) % np.uint64(BITS)
    parity = np.bincount(at.astype(np.int64), minlength=BITS) & 1
    return np.packbits(np.concatenate([parity.astype(bool), filled])).tobytes()


def similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches, row by row (rows of 64-bit parts)."""
    cut = BITS // 64
    odd = np.bitwise_count(a[..., :cut] ^ b[..., :cut]).sum(-1, dtype=np.int64)
    differ = -BITS / 2 * np.log1p(-2 * np.minimum(odd, BITS // 2 - 1) / BITS)
    counts = [np.bitwise_count(x[..., cut:]).sum(-1, dtype=np.int64) for x in (a, b)]
    either = np.bitwise_count(a[..., cut:] | b[..., cut:]).sum(-1, dtype=np.int64)
    return (counts[0] + counts[1] - differ) / 2 / np.maximum(either, 1)


def sign(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per document: its set's size, a hash of the set (NULL if empty), bands and sketch."""
    kind = docs.schema[key].dataType.simpleString()

    def signed(batches):
        for batch in small_batches(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), words))
            bounds = np.cumsum([0, *map(len, sets)])
            joined = np.concatenate(sets)
            whole = range_hashes(joined, bounds[:-1], bounds[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("node"),
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([int(h) if len(s) else None for h, s in zip(whole, sets)], pa.int64()),
                pa.array([band_values(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([odd_sketch(s) if len(s) else None for s in sets], pa.binary()),
            ], names=["node", "n_shingles", "shingles", "bands", "sketch"])

    return docs.select(F.col(key).alias("node"), F.col(text).alias("text")).mapInArrow(
        signed, f"node {kind}, n_shingles bigint, shingles bigint, bands array<bigint>, sketch binary")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: int = 80, words: int = 5) -> DataFrame:
    """Groups documents whose shingle sets are similar, directly or through others.

    Returns one row per row of ``docs``: ``key``, ``n_shingles``,
    ``component_id`` (the least key of the group, its own if it has no other
    member) and ``kept`` (whether it is that least one). ``threshold`` is the least similarity
    that links, in whole hundredths. Other columns are ignored. A missing or
    wordless text is linked with nothing; a NULL key keeps its row, with no
    group and ``kept`` true. Rows that repeat a key are judged alike.
    """
    workspace(docs.sparkSession)
    signed = sign(docs, key, text, words).checkpoint()
    classes = (signed.where("shingles IS NOT NULL AND node IS NOT NULL").groupBy("shingles")
               .agg(F.min("node").alias("first")))
    firsts = (signed.join(classes.select(F.col("first").alias("node"), "shingles"),
                          ["node", "shingles"], "left_semi")
              .dropDuplicates(["node", "shingles"]))
    buckets = firsts.select("node", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("members"))
    placed = splittable_join(buckets, heads.where("members > 1"), ["bucket"]).checkpoint()

    compared = placed.select("node").distinct()
    sketches = firsts.join(compared, "node", "left_semi").select("node", "bands", "sketch")
    sets = _sets_of(docs, compared, key, text, words).checkpoint()

    stars = placed.where("node > head").select("head", "node").distinct()
    links = _confirmed(_near(stars, sketches, threshold), sets, threshold)
    found = (compared.join(components(links, "low", "high"), "node", "left")
             .select("node", F.coalesce("component", "node").alias("component")).checkpoint())
    held = sketches.join(sets, "node")
    # Pairs with a bucket's first member have been compared.
    others = placed.where("node > head").select("bucket", "node")
    for deal in (_own_blocks, _meeting_blocks):
        dealt = deal(others, found)
        if dealt is not None:
            found = _merged(found, _linked(dealt.join(held, "node"), threshold))

    grouped = classes.join(found, classes["first"] == found["node"], "left").select(
        "shingles", F.coalesce("component", "first").alias("component"))
    return signed.join(grouped, "shingles", "left").select(
        F.col("node").alias(key), "n_shingles",
        F.coalesce("component", "node").alias("component_id"),
        F.coalesce(F.col("node") == F.coalesce("component", "node"), F.lit(True)).alias("kept"))


def _sets_of(docs, wanted, key, text, words) -> DataFrame:
    """The full shingle sets of the wanted documents."""
    kind = docs.schema[key].dataType.simpleString()

    def listed(batches):
        for batch in small_batches(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "set"])

    return (docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
            .join(wanted, "node", "left_semi").mapInArrow(listed, f"node {kind}, set array<bigint>")
            .dropDuplicates(["node"]))


def _near(pairs: DataFrame, sketches: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose sketches put them near or above the threshold."""
    least = threshold / 100 - MARGIN

    def near(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64)
                    .reshape(len(batch), -1) for c in ("a", "b"))
            yield batch.select(["low", "high"]).filter(pa.array(similarities(a, b) >= least))

    kind = sketches.schema["node"].dataType.simpleString()
    return (pairs.select(F.col("head").alias("low"), F.col("node").alias("high"))
            .join(sketches.select(F.col("node").alias("low"), F.col("sketch").alias("a")), "low")
            .join(sketches.select(F.col("node").alias("high"), F.col("sketch").alias("b")), "high")
            .select("low", "high", "a", "b").mapInArrow(near, f"low {kind}, high {kind}"))


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs that reach the threshold on their full sets."""
    both = (pairs.join(sets.select(F.col("node").alias("low"), F.col("set").alias("a")), "low")
            .join(sets.select(F.col("node").alias("high"), F.col("set").alias("b")), "high"))
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(100 * shared >= threshold * (F.size("a") + F.size("b") - shared)).select("low", "high")


def _merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components after links between some of them."""
    whole = components(links, "low", "high").select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return (found.join(whole, "component", "left")
            .select("node", F.coalesce("whole", "component").alias("component")).checkpoint())


def _still_apart(others: DataFrame, found: DataFrame) -> DataFrame:
    """Members, with their components, of the buckets that hold several components."""
    members = others.join(found, "node")
    apart = members.groupBy("bucket").agg(
        F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("members"))
    return splittable_join(members, apart.where("a < b").select("bucket", "members"), ["bucket"])


def _block_of(count: str) -> Column:
    """A block of about ``BLOCK`` for a node, by its hash, if ``count`` are dealt."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(count) / BLOCK)).cast("int")


def _own_blocks(others: DataFrame, found: DataFrame) -> DataFrame:
    """Deals the members of buckets in several components into blocks that are each compared by themselves."""
    return (_still_apart(others, found).withColumn("own", _block_of("members"))
            .select("bucket", "node", "component", "own", F.col("own").alias("i"), F.col("own").alias("j")))


def _meeting_blocks(others: DataFrame, found: DataFrame) -> DataFrame | None:
    """Deals members into pairs of blocks, for buckets of several blocks; None if there are no such buckets.

    Members of a bucket's largest component meet only those outside it: each is copied once per
    block of the latter, which are few once most of a bucket is connected.
    """
    large = others.groupBy("bucket").count().where(f"count > {BLOCK}").select("bucket").checkpoint()
    if large.isEmpty():
        return None
    members = _still_apart(splittable_join(others, large, ["bucket"], "left_semi"), found)
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("size"), F.first("members").alias("members"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("largest"))
    placed = (splittable_join(members, largest, ["bucket"])
              .withColumn("inside", F.col("component") == F.col("largest.component"))
              .withColumn("most", F.col("largest.size")).withColumn("few", F.col("members") - F.col("most"))
              .withColumn("blocks", F.ceil(F.col("most") / BLOCK).cast("int"))
              .withColumn("all", F.col("blocks") + F.ceil(F.col("few") / BLOCK).cast("int"))
              .withColumn("own", F.when(F.col("inside"), _block_of("most")).otherwise(F.col("blocks") + _block_of("few"))))
    first = F.when(F.col("inside"), F.col("blocks")).otherwise(0)
    return (placed.withColumn("other", F.explode(F.sequence(first, F.col("all") - 1)))
            .select("bucket", "node", "component", "own",
                    F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _linked(dealt: DataFrame, threshold: int) -> DataFrame:
    """Links between components, found by comparing the members of each pair of blocks.

    A pair is compared by sketch, then on its full sets, unless its components are connected by then.
    """
    least = threshold / 100 - MARGIN
    kind = dealt.schema["component"].dataType.simpleString()

    def compare(rows: list[pa.Table]):
        table = pa.concat_tables(rows).combine_chunks()
        component, own = (table.column(c).to_numpy() for c in ("component", "own"))
        i, j, bucket = (table.column(c)[0].as_py() for c in ("i", "j", "bucket"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(table), -1)
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        band = int(np.flatnonzero(bands[0] == bucket)[0])
        lists = table.column("set").combine_chunks()
        shingles, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        group = np.unique(component, return_inverse=True)[1]
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        low, high = [], []
        for at in left:
            to = right[(group[right] != group[at]) & ((right > at) | (i != j))]
            to = to[similarities(sketch[at], sketch[to]) >= least]
            # A pair that shares an earlier band is compared there.
            to = to[~(bands[to, :band] == bands[at, :band]).any(axis=1)]
            own_set = shingles[ends[at]:ends[at + 1]]
            for other in to:
                if group[other] == group[at]:
                    continue
                size = len(own_set) + ends[other + 1] - ends[other]
                shared = len(np.intersect1d(own_set, shingles[ends[other]:ends[other + 1]], assume_unique=True))
                if 100 * shared >= threshold * (size - shared):
                    low.append(component[at])
                    high.append(component[other])
                    group[group == group[other]] = group[at]
        if low:
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], names=["low", "high"])

    def groups(batches):
        held, current = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "i", "j")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end > start:
                    key = tuple(keys[start])
                    if held and key != current:
                        yield from compare(held)
                        held = []
                    current = key
                    held.append(pa.Table.from_batches([batch.slice(start, end - start)]))
        if held:
            yield from compare(held)

    columns = ["bucket", "i", "j", "own", "component", "bands", "sketch", "set"]
    return (dealt.select(*columns).repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(groups, f"low {kind}, high {kind}"))
