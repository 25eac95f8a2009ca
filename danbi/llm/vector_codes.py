"""Compression of vectors by product quantisation over integer components.

Vectors are scaled and rounded down to integers, and cut into parts. Each part has a
codebook, and a vector's code names the nearest entry for each part. Distances come from
tables instead of arithmetic on every row: for each dimension, the squared difference of
every distinct integer to all entries is worked out once, and a part's distances are sums
of table rows that the components' places in that dictionary pick.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, map_stream, written

LARGEST = 2**26  # of an integer component, so that sums of squares stay exact
ROWS = 4096  # rows whose distances are held at once


def matrix(vectors: pa.Array) -> np.ndarray:
    """A row per vector; all must have one length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(np.unique(lengths)) > 1:
        raise ValueError("vectors of different lengths can't share codebooks")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


class Codebooks:
    """``entries`` (entry, dimension) hold the codebooks of all parts side by side."""

    def __init__(self, entries: np.ndarray, parts: int):
        if entries.shape[1] % parts:
            raise ValueError(f"vectors of {entries.shape[1]} components can't be cut into {parts} equal parts")
        self.entries, self.parts = entries, parts

    def assign(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row and part, the nearest entry (the first of equally near ones) and its squared distance."""
        size = values.shape[1] // self.parts
        codes = np.zeros((len(values), self.parts), np.uint8)
        errors = np.zeros((len(values), self.parts), np.int64)
        dictionaries = [np.unique(column, return_inverse=True) for column in values.T]
        tables = [(known[:, None] - self.entries[:, d]) ** 2 for d, (known, _) in enumerate(dictionaries)]
        for at in range(0, len(values), ROWS):
            rows = slice(at, at + ROWS)
            for part in range(self.parts):
                distances = sum(tables[d][dictionaries[d][1][rows]] for d in range(part * size, (part + 1) * size))
                codes[rows, part] = distances.argmin(axis=1)
                errors[rows, part] = distances.min(axis=1)
        return codes, errors

    def digest(self) -> str:
        """SHA-256 of the components, part by part and entry by entry."""
        ordered = self.entries.reshape(len(self.entries), self.parts, self.entries.shape[1] // self.parts).transpose(1, 0, 2)
        return hashlib.sha256(",".join(map(str, ordered.ravel().tolist())).encode()).hexdigest()


def integer_vectors(vectors: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """``row`` (id, label) and ``v``, the components as integers, of the vectors that can be used."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x * F.lit(float(scale))) < LARGEST))  # NaN is greater than any number
    rows = vectors.where(F.coalesce(usable, F.lit(False)) & (F.size(vector) > 0)).select(
        F.struct(F.col(key).alias("id"), F.col(label).alias("label")).alias("row"), F.col(vector).cast("array<double>").alias("v"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = np.floor(batch.column(1).flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int32)
            offsets = batch.column(1).offsets
            return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets.to_numpy() - offsets[0].as_py()), pa.array(found))], ["row", "v"])

        return apply

    return written(map_batches(rows, make, f"row {rows.schema['row'].dataType.simpleString()}, v array<int>"), "integer-vectors")


def refine(values: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books.entries), np.zeros_like(books.entries)
        size = total.shape[1] // books.parts
        for batch in batches:
            found = matrix(batch.column(0)).astype(np.int64)
            codes = np.repeat(books.assign(found)[0], size, axis=1)
            for d in range(total.shape[1]):
                np.add.at(total[:, d], codes[:, d], found[:, d])
                count[:, d] += np.bincount(codes[:, d], minlength=len(count))
        entry, d = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(d), pa.array(total[entry, d]), pa.array(count[entry, d])], ["entry", "d", "total", "n"])

    # One row per entry and dimension, however many vectors there are.
    found = map_stream(values.select("v"), sums, "entry long, d long, total long, n long") \
        .groupBy("entry", "d").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    entries = books.entries.copy()
    entries[found["entry"], found["d"]] = found["total"].to_numpy() // found["n"].to_numpy()
    return Codebooks(entries, books.parts)


def compress_vectors(vectors: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """``key``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    ``code`` has two hex digits per part, ``error`` is the squared distance to the entries it names,
    ``label_error`` the sum of errors over the vectors with the same label (nulls are one label). The
    codebooks start from the ``entries`` (256 at most) vectors of the smallest ids, null last and repeated ids by
    components, and are refined in ``rounds``.

    Left out are null and empty vectors and those with a component that is null, not finite or beyond
    2**26 when scaled. Repeated rows count and are returned as often as they occur. An empty table gives no
    rows. Vectors of different lengths, or of one that ``parts`` doesn't divide, are an error.
    """
    values = integer_vectors(vectors, key, label, vector, scale)
    first = [r.v for r in values.orderBy(F.asc_nulls_last("row.id"), "v").limit(entries).collect()]
    books = Codebooks(np.array(first, np.int64) if first else np.zeros((0, parts), np.int64), parts)
    for _ in range(rounds if first else 0):
        books = refine(values, books)

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            codes, errors = books.assign(matrix(batch.column(1)).astype(np.int64))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes().hex() for c in codes]), pa.array(errors.sum(axis=1))], ["row", "code", "error"])

        return apply

    coded = written(map_batches(values, make, f"row {values.schema['row'].dataType.simpleString()}, code string, error long").select("row.*", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(key), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
