"""Near-duplicate classes by consistent weighted sampling of TF-IDF shingles.

A text's shingles are its runs of five words. Each weighs more the more often the text
repeats it, and less the more texts hold it (inverse document frequency). Improved consistent weighted
sampling draws shingles so that two texts draw the same one as often as their
weighted Jaccard similarity says. Texts that agree in all draws of a band share a
bucket; pairs from buckets are verified by their exact weighted similarity and joined
into classes.

Buckets of large groups of copies are not expanded into pairs. All members are
compared with the most central one first, as what can be linked at all mostly links
to it. Where that left several classes in a bucket, its members are compared across
classes: each with each other class if few are outside the largest, else with those
that share one of their rarest shingles, which misses no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, map_stream, utf8, written
from danbi.llm.components import merge_components

SHINGLE = 5
BANDS, BAND_DRAWS = 20, 4
# Shingles that share a slot are counted together. That matters to those that fewer than about one
# in 20,000 texts hold, which then weigh alike.
SLOT_BITS = 23
SLOTS, PART_SLOTS = 1 << SLOT_BITS, 1 << 18
EXACT, CODES_PER_DOUBLING = 1 << 15, 1900  # counts below the first are kept as they are
# Pairs per member that a bucket may give at once.
PAIRS_PER_MEMBER = 16
TOTAL_CLASS = 1.03  # total weights of one class differ by less than this factor

POOL_BITS = 16
random = np.random.default_rng(11)
# Draws of the sampling's variables; a hash of shingle and draw picks one.
R = random.gamma(2, 1, 1 << POOL_BITS)
LN_C = np.log(random.gamma(2, 1, 1 << POOL_BITS))
BETA = random.random(1 << POOL_BITS)
# Draws take the logarithms of weights in steps, so that each draw's value can be looked up.
LEVEL_STEP = 0.05
LEVELS = np.arange(0, 5, LEVEL_STEP)
FACTORS = random.integers(0, 2**62, BANDS * BAND_DRAWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def draw_values() -> np.ndarray:
    """What a draw compares shingles by, for each level of weight and place in the pool."""
    return np.concatenate([(LN_C - R * (np.floor(ln_w / R + BETA) - BETA) - R).astype(np.float32) for ln_w in LEVELS])


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles and how often each occurs; a shorter text is one shingle."""
    words = text.lower().split()
    # Spark starts all Python workers with the same hash seed.
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(SHINGLE, len(words))
    found = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for i in range(size):
        found = (found ^ found >> np.uint64(31)) * MIX + codes[i:i + len(found)]
    return np.unique((found ^ found >> np.uint64(29)) * MIX, return_counts=True)


def slots(hashes: np.ndarray) -> np.ndarray:
    """The slot of each shingle in the table of counts."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def count_codes(counts: np.ndarray) -> np.ndarray:
    """Counts in two bytes each, large ones on a logarithmic scale."""
    large = EXACT + np.rint(CODES_PER_DOUBLING * np.log2(np.maximum(counts, EXACT) / EXACT))
    return np.where(counts < EXACT, counts, large).astype(np.uint16)


class Weights:
    """TF-IDF weights of shingles, from the coded number of texts that hold those of each slot."""

    def __init__(self, codes: np.ndarray, texts: int):
        self.codes = codes
        code = np.arange(1 << 16)
        held = np.where(code < EXACT, np.maximum(code, 1), EXACT * 2.0 ** ((code - EXACT) / CODES_PER_DOUBLING))
        # Smoothed: what all texts hold weighs 1 and not 0, so that copies of a single text are alike.
        self.idf = 1 + np.log((1 + texts) / (1 + np.minimum(held, texts)))

    def weigh(self, hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
        return (1 + np.log(times)) * self.idf[self.codes[slots(hashes)]]

    def sketch(self, text: bytes) -> list[int]:
        """A hash per band of the text's draws; none for a text without words."""
        hashes, times = shingles(text)
        if not len(hashes):
            return []
        level = np.clip(np.rint((np.log(self.weigh(hashes, times)) - LEVELS[0]) / LEVEL_STEP), 0, len(LEVELS) - 1).astype(np.int64)
        best, drawn, steps = np.full(len(FACTORS), np.inf), np.zeros(len(FACTORS), np.uint64), np.zeros(len(FACTORS))
        rows = np.arange(len(FACTORS))
        for at in range(0, len(hashes), 4096):  # some shingles at a time, to bound memory
            part, part_level = hashes[at:at + 4096], level[at:at + 4096]
            pick = (part * FACTORS[:, None] >> np.uint64(64 - POOL_BITS)).view(np.int64)
            ln_a = draw_values().take(pick + (part_level << POOL_BITS))
            first = ln_a.argmin(axis=1)
            better = ln_a[rows, first] < best
            p = pick[rows, first]
            best = np.where(better, ln_a[rows, first], best)
            drawn = np.where(better, part[first], drawn)
            steps = np.where(better, np.floor(LEVELS[part_level[first]] / R[p] + BETA[p]), steps)
        draws = (drawn + steps.astype(np.int64).view(np.uint64) * MIX).reshape(BANDS, BAND_DRAWS)
        bands = np.arange(1, BANDS + 1, dtype=np.uint64)
        for i in range(BAND_DRAWS):
            bands = (bands ^ bands >> np.uint64(32)) * MIX + draws[:, i]
        return bands.view(np.int64).tolist()

    def similarity(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
        """Weighted Jaccard similarity of two texts' shingles."""
        _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
        w_a, w_b = self.weigh(*a), self.weigh(*b)
        both = np.minimum(w_a[in_a], w_b[in_b]).sum()
        return float(both / max(w_a.sum() + w_b.sum() - both, 1e-12))


def shingle_weights(texts: DataFrame) -> Weights:
    """Weights from the number of ``texts`` (id, text) that hold each shingle.

    Texts are counted per slot of a table of fixed size, and a shingle's slot follows from its hash.
    """
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            held = np.sort(np.concatenate([slots(shingles(t.as_py())[0]) for t in batch.column(1)]))
            parts = np.split(held % PART_SLOTS, np.searchsorted(held, np.arange(PART_SLOTS, SLOTS, PART_SLOTS)))
            # Steps from one slot to the next are small numbers, which compress well.
            steps = [np.diff(part, prepend=0).astype(np.uint32).tobytes() for part in parts]
            return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(steps, pa.binary()), pa.array([batch.num_rows] + [0] * (len(parts) - 1))],
                                              ["part", "steps", "texts"])

        return apply

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = {}, 0
        for batch in batches:
            for part, steps, some in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held, times = np.unique(np.cumsum(np.frombuffer(steps, np.uint32), dtype=np.int64), return_counts=True)
                counts.setdefault(part, np.zeros(PART_SLOTS, np.int64))[held] += times
                texts += some
        for i, (part, held) in enumerate(counts.items()):
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([count_codes(held).tobytes()], pa.binary()), pa.array([0 if i else texts])], ["part", "codes", "texts"])

    dealt = map_batches(texts, make, "part long, steps binary, texts long").repartition(SLOTS // PART_SLOTS, "part")
    codes, total = np.zeros(SLOTS, np.uint16), 0
    for row in map_stream(dealt, add, "part long, codes binary, texts long").collect():
        codes[row.part * PART_SLOTS:(row.part + 1) * PART_SLOTS] = np.frombuffer(row.codes, np.uint16)
        total += row.texts
    return Weights(codes, total)


def similar_pairs(pairs: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose ``texts`` (node, text) have a weighted similarity of ``least`` or more."""
    def make():
        known = lru_cache(maxsize=256)(shingles)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            similar = [weights.value.similarity(known(a.as_py()), known(b.as_py())) >= least for a, b in zip(batch.column(1), batch.column(2), strict=True)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(similar)], ["pair", "similar"])

        return apply

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select(F.struct("a", "b").alias("pair"), "text_a", "text_b")
    return written(map_batches(both, make, "pair struct<a: long, b: long>, similar boolean").where("similar").select("pair.a", "pair.b"), "similar-pairs")


def remaining_pairs(members: DataFrame, labels: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """The pairs between components that the first comparisons left open in the buckets.

    A bucket with few members outside its largest component gives all pairs between
    components. The members of all others are searched by their rarest shingles.
    """
    placed = written(members.join(labels, "node"), "bucket-members")
    sizes = placed.groupBy("bucket", "comp").agg(F.count("*").alias("n"))
    buckets = written(sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "comp")).alias("largest"), F.count("*").alias("comps"))
                      .where("comps > 1").withColumn("small", (F.col("n") - F.col("largest.n")) <= PAIRS_PER_MEMBER)
                      .select("bucket", "small", F.col("largest.comp").alias("largest")), "buckets")
    open_members = placed.join(buckets, "bucket")
    others = open_members.where("small AND comp <> largest").select("bucket", F.col("node").alias("a"), F.col("comp").alias("comp_a"))
    full = (open_members.where("small").join(others, "bucket").where("comp <> comp_a AND (comp = largest OR node > a)").select("a", F.col("node").alias("b")))
    crowded = written(open_members.where("NOT small").select("node", "comp").distinct(), "crowded")
    if crowded.head(1):
        full = full.union(pairs_by_rare_shingles(crowded, texts, weights, least))
    return written(full.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")


def pairs_by_rare_shingles(nodes: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """Every pair of ``nodes`` (node, comp) of two components that can be similar, and few others.

    With all shingles in one order, rarest first, two similar texts share a shingle
    that both hold before the rest of either weighs less than what they must have in
    common. That weight depends on both texts' total weights, so texts meet by shingle
    and by the classes of their totals. Copies of one text that differ too much from
    it have shingles of their own first, and so don't meet each other.
    """
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [shingles(t.as_py()) for t in batch.column(1)]
            weighed = [weights.value.weigh(*f) for f in found]
            counts = [len(w) for w in weighed]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), counts)), pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                 pa.array(np.concatenate(weighed)), pa.array(np.repeat([w.sum() for w in weighed], counts))], ["node", "shingle", "weight", "total"])

        return apply

    held = written(map_batches(texts.join(nodes.select("node"), "node").select("node", "text"), make, "node long, shingle long, weight double, total double"), "shingles")
    # Shingles of one text come first in it and meet nothing; its total holds their weight.
    ordered = held.join(held.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shingle")
    onward = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    least -= 1e-6  # sums of weights are rounded
    common, step = least / (1 + least), float(np.log(TOTAL_CLASS))

    def total_class(total: Column) -> Column:
        return F.floor(F.log(total) / step)

    first = ordered.withColumn("rest", F.sum("weight").over(onward)).withColumn("most", F.col("rest") / common - F.col("total")) \
        .where(F.col("most") >= least * F.col("total") / TOTAL_CLASS)
    own, lowest, highest = total_class(F.col("total")), total_class(least * F.col("total")), total_class(F.col("most"))
    met = first.where(lowest <= highest).select("node", "shingle", "rest", "total", own.alias("own"), F.explode(F.sequence(lowest, highest)).alias("other")) \
        .select("node", "rest", "total", "own", F.struct("shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("place"))
    met = written(met.join(nodes, "node"), "rare-shingles")
    largest = met.groupBy("place", "comp").agg(F.count("*").alias("n")).groupBy("place").agg(F.max(F.struct("n", "comp")).alias("largest"), F.count("*").alias("comps")) \
        .where("comps > 1").select("place", F.col("largest.comp").alias("largest"))
    met = written(met.join(largest, "place"), "rare-shingles")
    others = met.where("comp <> largest").select("place", *(F.col(c).alias(f"{c}_a") for c in ("node", "comp", "rest", "total", "own")))
    return met.join(others, "place").where("comp <> comp_a AND (comp = largest OR node > node_a) AND (own <> own_a OR place.low = place.high)") \
        .where(F.least("rest", "rest_a") >= common * (F.col("total") + F.col("total_a"))).select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` and ``class_size`` of every document.

    ``class_id`` is the smallest id of the documents that are copies of each other,
    directly or through others. Equal texts are copies, empty ones too; other texts are if their
    weighted similarity is ``least`` or more, but for pairs that meet in no band (about 3 in
    100,000 at a similarity of 0.8, fewer above). A null text is a copy of nothing.
    Repeated rows are copies of each other.
    """
    rows = docs.select(F.col(key).alias("id"), utf8(text).alias("text"), F.when(F.col(text).isNotNull(), F.sha2(F.col(text), 256)).alias("digest"))
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(rows.select("id", "text")))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            bands = [weights.value.sketch(t.as_py()) for t in batch.column(1)]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bands, pa.list_(pa.int64()))], ["row", "bands"])

        return apply

    keyed = rows.select(F.struct("id", "digest").alias("row"), "text")
    sketched = written(map_batches(keyed, make, f"row {keyed.schema['row'].dataType.simpleString()}, bands array<long>").select("row.*", "bands"), "sketches")
    nodes = written(sketched.where("digest IS NOT NULL").groupBy("digest").agg(F.first("bands").alias("bands"), F.min("id").alias("id"))
                    .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(shared, "bucket")
    # The text that copies were made from shares more draws with them than they do with each other.
    central = members.groupBy("node").agg(F.sum("n").alias("central"))
    members = written(members.drop("n").join(central, "node"), "bucket-members")
    chosen = written(members.select("node").distinct().join(nodes.select("node", "id", "digest"), "node"), "candidates")
    named = chosen.select("node", F.col("id").alias("of"), F.col("digest").alias("as"))
    texts = written(named.join(rows, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("as"))).select("node", "text").dropDuplicates(["node"]), "candidate-texts")
    labels = chosen.select("node", F.col("node").alias("comp"))

    pivots = members.groupBy("bucket").agg(F.max(F.struct("central", "node")).alias("p")).select("bucket", F.col("p.node").alias("a"))
    members = written(members.join(pivots, "bucket").where("node <> a"), "bucket-members")
    links = similar_pairs(members.select("a", F.col("node").alias("b")).distinct(), texts, weights, least)
    labels = merge_components(labels, links)
    pairs = remaining_pairs(members.select("node", "bucket"), labels, texts, weights, least)
    labels = merge_components(labels, similar_pairs(pairs, texts, weights, least))

    classes = nodes.select("digest", "node").join(labels, "node", "left").select("digest", F.coalesce("comp", "node").alias("comp"))
    grouped = written(sketched.select("id", "digest").join(classes, "digest", "left"), "classes")
    named = grouped.where("comp IS NOT NULL").groupBy("comp").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return grouped.join(named, "comp", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size"))
