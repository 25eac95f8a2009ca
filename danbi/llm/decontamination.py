"""Benchmark decontamination with a broadcast hash set of word n-grams.

Windows of consecutive benchmark words are hashed into sorted arrays, which
every task gets. A document's words are scanned window by window; hash hits are
verified word by word. Only words of the benchmark can be part of a hit, so a
window is hashed only where enough of them stand in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, utf8, written

# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
# Benchmark words that one broadcast set holds; a larger benchmark is scanned in several passes.
SET_WORDS = 2_000_000


# Stands between texts; no UTF-8 text holds this byte.
END = b" \xff "


def benchmark_words(data: bytes) -> list[bytes]:
    return data.translate(WORD_BYTES).split()


class WindowSet:
    """The word windows of benchmark items, and where they occur in other texts."""

    def __init__(self, items: list[tuple[str, bytes]], length: int):
        self.ids: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in benchmark_words(text)]
            size = min(length, len(words))
            for at in range(len(words) - size + 1) if words else ():
                self.windows.setdefault(size, {}).setdefault(tuple(words[at:at + size]), set()).add(item)
        self.ids[END.strip()] = len(self.ids)  # the last id marks where a text ends
        random = np.random.default_rng(7)
        self.codes = random.integers(1, 2**63, len(self.ids) + 1, dtype=np.uint64)
        self.factors = random.integers(0, 2**62, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.hashes = {size: np.unique(self.hash(np.array(list(found), np.int64))) for size, found in self.windows.items()}

    def hash(self, windows: np.ndarray) -> np.ndarray:
        return (self.codes[windows] * self.factors[:windows.shape[1]]).sum(axis=1, dtype=np.uint64)

    def scan(self, texts: list[bytes]) -> tuple[list[int], dict[int, tuple[np.ndarray, set[str]]]]:
        """Word counts of the texts; for those with hits, which words are hit and the items they belong to."""
        words = benchmark_words(END.join([*texts, b""]))
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        ends = np.flatnonzero(ids == len(self.ids) - 1)
        starts = np.concatenate([[0], ends[:-1] + 1])
        outside = np.concatenate([[0], np.cumsum((ids < 0) | (ids == len(self.ids) - 1), dtype=np.int64)])
        found: dict[int, tuple[np.ndarray, set[str]]] = {}
        for size, hashes in self.hashes.items():
            at = np.flatnonzero(outside[size:] == outside[:-size])
            for part in range(0, len(at), 100_000):
                first = at[part:part + 100_000]
                windows = ids[first[:, None] + np.arange(size)]
                likely = np.isin(self.hash(windows), hashes)
                first, windows = first[likely], windows[likely]
                owners = np.searchsorted(ends, first)
                for doc, start, window in zip(owners.tolist(), (first - starts[owners]).tolist(), map(tuple, windows.tolist()), strict=True):
                    if items := self.windows[size].get(window):
                        if doc not in found:
                            found[doc] = np.zeros(ends[doc] - starts[doc], bool), set()
                        found[doc][0][start:start + size] = True
                        found[doc][1].update(items)
        return (ends - starts).tolist(), found


def find_overlaps(docs: DataFrame, benchmark: DataFrame, length: int = 10, key: str = "doc_id", text: str = "text",
                  item: str = "item_id") -> DataFrame:
    """``key``, ``n_words``, ``hits`` and ``items`` of every document.

    ``hits`` are the [start, end) word ranges that lie in an occurrence of
    ``length`` consecutive words of a benchmark item (of all its words, if it has
    fewer), ``items`` the ids of these items as text, sorted. Null and empty texts
    have no words. An empty benchmark hits nothing, and repeated rows are judged alike.
    The benchmark is read in sets of at most ``SET_WORDS`` words (or one longer item). One set is scanned
    within the tasks that read the documents. Of several, each is scanned in a pass of its own that writes
    the documents with hits, so that driver and tasks hold one set at a time however large the benchmark is.
    """
    texts = docs.select(F.col(key).alias("id"), utf8(text).alias("text"))
    sets = benchmark_sets(benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), utf8(text)))
    first, second = next(sets), next(sets, None)
    if second is None:
        return scanned(texts, first, length)[0].select(F.col("id").alias(key), "n_words", "hits", "items")

    # Rows of equal id and text have equal hits; ids alone may be null or repeated.
    texts = texts.withColumn("id", F.struct("id", F.sha2("text", 256).alias("digest")))
    passes = []
    for items in chain([first, second], sets):
        found, shared = scanned(texts, items, length)
        passes.append(written(found.where(F.size("hits") > 0).dropDuplicates(["id"]), "overlaps"))
        shared.unpersist()
    hits = reduce(DataFrame.union, passes).groupBy("id").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    counted = scanned(texts, [], length)[0].select("id", "n_words")
    return counted.join(hits, "id", "left").select(
        F.col("id.id").alias(key), "n_words", F.coalesce(joined_ranges("hits"), F.array()).alias("hits"), F.coalesce("items", F.array()).alias("items"))


def scanned(texts: DataFrame, items: list[tuple[str, bytes]], length: int) -> tuple[DataFrame, Broadcast]:
    """``id``, ``n_words``, ``hits`` and ``items`` of ``texts`` (id, text) for one set of benchmark items, and the set's broadcast."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def make():
        windows = WindowSet(shared.value, length)

        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, hits, names = [], [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for part in range(0, batch.num_rows, 512):  # some texts at a time, to bound memory
                sizes, found = windows.scan(batch.column(1).slice(part, 512).to_pylist())
                counts += sizes
                for doc, (hit, owners) in found.items():
                    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
                    hits[part + doc], names[part + doc] = edges.reshape(-1, 2).tolist(), sorted(owners)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.list_(pa.int32()))), pa.array(names, pa.list_(pa.string()))],
                ["id", "n_words", "hits", "items"])

        return apply

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, hits array<array<int>>, items array<string>"
    return map_batches(texts, make, schema), shared


def joined_ranges(ranges: str) -> Column:
    """The [start, end) ranges in order, with those that touch or overlap made one."""
    def add(done: Column, r: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.array(last[0], F.greatest(last[1], r[1]))))
        return F.when(F.size(done) == 0, F.array(r)).when(r[0] > last[1], F.concat(done, F.array(r))).otherwise(longer)

    return F.aggregate(F.array_sort(ranges), F.array().cast("array<array<int>>"), add)


def benchmark_sets(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in lists of a bounded number of words; an empty list if it has none."""
    items, words, sent = [], 0, False
    for item, text in benchmark.toLocalIterator():
        count = len(benchmark_words(bytes(text)))
        if items and words + count > SET_WORDS:
            yield items
            items, words, sent = [], 0, True
        items.append((item, bytes(text)))
        words += count
    if items or not sent:
        yield items


def overlap_report(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Counts of hit words and items per document, with a digest of the item ids."""
    found = find_overlaps(docs, benchmark, length)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, r: total + r[1] - r[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def cut_ranges(data: bytes, ranges: list[list[int]]) -> bytes:
    """``data`` without the words in ``ranges``, nor what stands between words of one range."""
    spread = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(spread, prepend=False, append=False)).reshape(-1, 2)
    kept, at = [], 0
    for start, end in ranges:
        kept.append(data[at:edges[start][0]])
        at = edges[end - 1][1]
    return b"".join([*kept, data[at:]])
