"""Vector codes against plain arithmetic on every pair of part and entry."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from danbi.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> list[tuple]:
    kept = sorted((i is None, i or 0, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][2]) // parts

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    books = [[v[p * size:(p + 1) * size] for _, _, v, _ in kept[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, _, v, _ in kept:
                part = v[p * size:(p + 1) * size]
                members[nearest(book, part)[1]].append(part)
            books[p] = [[sum(x) // len(own) for x in zip(*own)] if own else entry for own, entry in zip(members, book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = []
    for unnamed, i, v, label in kept:
        best = [nearest(book, v[p * size:(p + 1) * size]) for p, book in enumerate(books)]
        found.append((None if unnamed else i, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label))
    return [(i, code, error, sum(e for _, _, e, other in found if other == label), digest) for i, code, error, label in found]


@pytest.mark.parametrize(("count", "entries"), [(300, 16), (5, 64)])
def test_codes_equal_plain_arithmetic(spark, count, entries):
    pick = random.Random(count)
    rows = [(i, [pick.gauss(0, 0.1) for _ in range(8)], pick.choice([0, 1, None])) for i in range(count)]
    rows += rows[:3] + [(1000, None, 1), (1001, [0.1] * 7 + [None], 1), (1002, [math.nan] * 8, 1), (1003, [-math.inf] * 8, 1), (1004, [], 0), (None, [0.5] * 8, 0)]
    rows = [(i, spark_floats(v), label) for i, v, label in rows]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS v", "3 AS code", "4 AS d")
    found = [tuple(r) for r in compress_vectors(vectors, parts=4, entries=entries).collect()]
    assert sorted(found, key=str) == sorted(plain_codes(rows, 4, entries, 2), key=str)


def spark_floats(vector):
    """The components as 32-bit floats hold them."""
    import numpy as np
    return vector and [None if x is None else float(np.float32(x)) for x in vector]


def test_no_vectors(spark):
    assert compress_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA)).collect() == []


def test_vectors_that_do_not_fit_the_parts_are_an_error(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 6, 1)], SCHEMA), parts=4)
