"""Fingerprints of documents that tell how much two versions have in common.

A text's paragraphs are cut into sentences, which are hashed, and each hash is added to three
cells of a small table, an invertible Bloom lookup sketch. Subtracting the sketches of two
versions cancels what both hold. A cell left with a single hash gives that hash away;
taking it out of its other cells frees further ones, until all differences are known. If some
stay entangled, the two texts are sketched again with more cells.
"""

from __future__ import annotations

import re
from base64 import b64encode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from danbi.llm.common import map_batches, utf8

# A paragraph ends with its line, a sentence with its mark.
SENTENCE_END = re.compile(rb"(?<=[.!?])[ \t]+|[\r\n]+")
WIDTH = 8  # cells per hash function in a fingerprint
GROWTH = 4  # of the width, when a difference doesn't come apart
CELLS = 1 << 20  # held at once

MIX = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(32)) * MIX
    return keys ^ keys >> np.uint64(29)


class Hashes(NamedTuple):
    """Sentence hashes of some texts, ordered by text; ``starts`` has each text's first and the end."""

    keys: np.ndarray
    starts: np.ndarray

    def of(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of some ``texts`` and the place of each one's text among them."""
        sizes = self.starts[texts + 1] - self.starts[texts]
        owner = np.repeat(np.arange(len(texts)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.keys[self.starts[texts][owner] + within], owner


def sentence_hashes(texts: list[bytes]) -> Hashes:
    """A hash per sentence; one that a text repeats gets another hash each time."""
    found = [[xxhash.xxh3_64_intdigest(s) for s in SENTENCE_END.split(text) if s] for text in texts]
    sizes = np.array([len(f) for f in found], np.int64)
    keys = np.fromiter((key for f in found for key in f), np.uint64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.lexsort((keys, owner))
    keys = keys[order]
    place = np.arange(len(keys))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    times = place - np.maximum.accumulate(np.where(new, place, 0))
    return Hashes(mixed(keys + times.astype(np.uint64) * PLACES[0]), np.concatenate([[0], np.cumsum(sizes)]))


class Sketch:
    """Per text and cell: how many hashes it got, their sum and the sum of their check values."""

    def __init__(self, texts: int, width: int):
        self.width = width
        self.counts = np.zeros(texts * 3 * width, np.int64)
        self.sums = np.zeros(texts * 3 * width, np.uint64)
        self.checks = np.zeros(texts * 3 * width, np.uint64)

    def add(self, keys: np.ndarray, owner: np.ndarray, times: np.ndarray | int = 1) -> None:
        times = np.broadcast_to(np.asarray(times, np.int64), keys.shape)
        signs = times.view(np.uint64) if times.flags.c_contiguous else times.astype(np.uint64)
        for i, factor in enumerate(PLACES):
            cell = owner * (3 * self.width) + i * self.width + ((mixed(keys * factor) >> np.uint64(33)) * np.uint64(self.width) >> np.uint64(31)).astype(np.int64)
            np.add.at(self.counts, cell, times)
            np.add.at(self.sums, cell, keys * signs)
            np.add.at(self.checks, cell, mixed(keys) * signs)

    def subtract(self, other: Sketch) -> None:
        self.counts -= other.counts
        self.sums -= other.sums
        self.checks -= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out every hash that can be told, in ``(keys, owner, times)``; 1 or -1 times tells the side that has it."""
        counts, sums, checks = (a.reshape(-1, 3, self.width) for a in (self.counts, self.sums, self.checks))
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        idle = i = 0
        while idle < 3:
            # In one third of the cells a hash stands once only.
            owner, cell = np.nonzero(np.abs(counts[:, i]) == 1)
            times = counts[owner, i, cell]
            keys = sums[owner, i, cell] * times.view(np.uint64)
            single = mixed(keys) * times.view(np.uint64) == checks[owner, i, cell]
            keys, owner, times = keys[single], owner[single], times[single]
            self.add(keys, owner, -times)
            found.append((keys, owner, times))
            idle, i = 0 if len(keys) else idle + 1, (i + 1) % 3
        return tuple(map(np.concatenate, zip(*found)))

    def tangled(self) -> np.ndarray:
        """The texts with hashes that ``peel`` left."""
        return np.flatnonzero((self.counts != 0).reshape(-1, 3 * self.width).any(axis=1) | (self.sums != 0).reshape(-1, 3 * self.width).any(axis=1))

    def fingerprints(self) -> list[str]:
        cells = np.rec.fromarrays([self.counts.astype("<u4"), self.sums.astype("<u8"), (self.checks >> np.uint64(32)).astype("<u4")])
        return [b64encode(text.tobytes()).decode() for text in cells.reshape(-1, 3 * self.width)]


def sketch(hashes: Hashes, texts: np.ndarray, width: int = WIDTH) -> Sketch:
    made = Sketch(len(texts), width)
    made.add(*hashes.of(texts))
    return made


def differences(a: Hashes, b: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes that only one of two versions has, for every pair of texts: ``(keys, text, side)``, 1 for ``a`` and -1 for ``b``."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    left, width = np.arange(len(a.starts) - 1), WIDTH
    while len(left):
        tangled = []
        step = max(1, CELLS // (3 * width))
        for at in range(0, len(left), step):
            texts = left[at:at + step]
            cells = sketch(a, texts, width)
            cells.subtract(sketch(b, texts, width))
            keys, owner, side = cells.peel()
            again = cells.tangled()
            told = ~np.isin(owner, again)
            found.append((keys[told], texts[owner[told]], side[told]))
            tangled.append(texts[again])
        left, width = np.concatenate(tangled), width * GROWTH
    return tuple(map(np.concatenate, zip(*found)))


def likeness(a: Hashes, b: Hashes) -> np.ndarray:
    """Share of sentences that both versions have among those of either; 1 if neither has any."""
    both = np.diff(a.starts) + np.diff(b.starts)
    apart = np.bincount(differences(a, b)[1], minlength=len(both))
    return np.where(both, (both - apart) / np.maximum(both + apart, 1), 1.0)


def compare_versions(docs: DataFrame, versions: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint``, and for each column ``v`` of ``versions`` ``fingerprint_v`` and ``near_v``.

    ``near_v`` is the share of sentences, repeated ones each counted, that the text and its version
    have in common, from 0 to 1. Texts with the same sentences have the same fingerprint, in whatever order.
    A null text is an empty one; two empty texts are alike. Repeated rows are compared each by itself, and an
    empty table gives no rows.
    """
    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            every = np.arange(batch.num_rows)
            own, *others = (sentence_hashes(column.to_pylist()) for column in batch.columns[1:])
            columns = [batch.column(0), pa.array(sketch(own, every).fingerprints())]
            for other in others:
                columns += [pa.array(sketch(other, every).fingerprints()), pa.array(likeness(own, other))]
            return pa.RecordBatch.from_arrays(columns, names)

        return apply

    names = [key, "fingerprint", *(f"{kind}_{v}" for v in versions for kind in ("fingerprint", "near"))]
    rows = docs.select(key, *(utf8(c).alias(f"text_{i}") for i, c in enumerate([text, *versions])))
    kinds = [rows.schema[key].dataType.simpleString(), "string", *["string", "double"] * len(versions)]
    return map_batches(rows, make, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
