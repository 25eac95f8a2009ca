"""Quality rules: text statistics, and outliers among texts of the same language and source.

A text whose statistics lie far from its group's, by Mahalanobis distance, is
rejected. Location and covariance of a group come from the three quarters of it
that lie closest together (minimum covariance determinant), so that junk does
not stretch the yardstick: keep the rows nearest to a first estimate,
estimate again from them, and repeat. Of two starts, medians and means, the one that ends
with the smaller determinant counts. Every step is an aggregation over all rows.

The fewer rows a group has, the more it borrows from its language's estimate, and that one from
the estimate of all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danbi.llm.common import map_batches, utf8, written
from danbi.session import ship_package

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = bytes(range(0x41, 0x5B))
MARKS = b"!?.,;:"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines")
# Transformed statistics, each with the least spread that counts as normal.
FEATURES = {
    "ln(word_chars / n_words)": 0.15,
    "sqrt(n_symbols / n_words)": 0.10,
    "sqrt(n_upper / word_chars)": 0.08,
    "sqrt(n_marks / n_words)": 0.12,
    "sqrt(n_dup_lines / n_lines)": 0.20,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
KEPT_SHARE = 0.75
STEPS = 3
BORROWED = 200  # rows that a group's wider group counts for in its estimate
WIDE = 3.0  # spread, in units of the least one, that is assumed where there are no rows


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """For each text, the words in five-word windows that occur at least twice in it."""
    sizes = np.array([len(words) for words in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    hashed = np.fromiter((hash(w) for words in texts for w in words), np.int64, len(owner)).view(np.uint64)
    if len(owner) < WINDOW:
        return np.zeros(len(texts), np.int64)
    count = len(owner) - WINDOW + 1
    window = owner[:count].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(WINDOW):
        window = (window ^ window >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashed[i:i + count]
    at = np.flatnonzero(owner[:count] == owner[WINDOW - 1:])
    order = at[np.argsort(window[at])]
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(len(owner) + 1, np.int64)
    repeated = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    twice[repeated] += 1
    np.subtract.at(twice, repeated + WINDOW, 1)
    return np.bincount(owner[np.cumsum(twice[:-1]) > 0], minlength=len(texts))


def statistics(texts: list[bytes]) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    words = [t.split() for t in texts]
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    without = [[len(t) - len(t.translate(None, chars)) for t in texts] for chars in (SYMBOLS, UPPER, MARKS)]
    return [np.array(c, np.int64) for c in (
        [len(w) for w in words], [len(t.translate(None, SPACE + CONTINUATION)) for t in texts], without[0],
        [len(rows) - len(set(rows)) for rows in lines], repeated_words(words), without[1], without[2], [len(rows) for rows in lines])]


def text_statistics(docs: DataFrame, keys: dict[str, str], text: str = "text") -> DataFrame:
    """The statistics of every whole text beside the columns ``keys`` (new name to column)."""
    rows = docs.select(F.struct(*(F.col(c).alias(n) for n, c in keys.items())).alias("keys"), utf8(text).alias("text"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            parts = [statistics(batch.column(1).slice(at, 512).to_pylist()) for at in range(0, batch.num_rows, 512)]
            arrays = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*parts, strict=True)]
            return pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["keys", *COUNTS])

        return apply

    schema = f"keys {rows.schema['keys'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    return map_batches(rows, make, schema).select("keys.*", *COUNTS)


def chi_square(z: float) -> float:
    """The squared distance that normal data exceed as rarely as a standard normal value exceeds ``z``."""
    d = len(FEATURES)
    return d * (1 - 2 / (9 * d) + z * (2 / (9 * d)) ** 0.5) ** 3


def squared_distance() -> Column:
    """Mahalanobis distance of ``x`` from ``center`` under the flat matrix ``inverse``."""
    size = range(len(FEATURES))
    off = [F.col("x")[i] - F.col("center")[i] for i in size]
    return sum((F.col("inverse")[i * len(size) + j] * off[i] * off[j] for i in size for j in size), F.lit(0.0))


def covariance(n: float, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    center = np.array(sums) / n
    return center, np.array(products).reshape(len(center), -1) / n - np.outer(center, center)


def map_cells(cells: DataFrame, solve: Callable[..., tuple], schema: str) -> DataFrame:
    """A result for each row of a small table, from its values."""
    ship_package(cells.sparkSession)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([solve(*row) for row in part.itertuples(index=False)], columns=[f.split()[0] for f in schema.split(", ")])

    return cells.mapInPandas(run, schema)


def moments(rows: DataFrame, *cell: str) -> DataFrame:
    """Count, sums and sums of products of ``x`` per cell."""
    size = range(len(FEATURES))
    return rows.groupBy(*cell).agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in size)).alias("sums"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in size for j in size)).alias("products"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """``center``, ``spread`` (a flat covariance) and row count ``n`` per ``cell`` of ``rows`` (cell, x), by concentration steps."""
    size = range(len(FEATURES))
    least = np.diag(np.square(list(FEATURES.values())))
    plain = np.linalg.inv(least).ravel().tolist()

    def solve(cell: str, start: str, n: int, sums: list, products: list) -> tuple:
        center, spread = covariance(n, sums, products)
        return cell, start, center.tolist(), np.linalg.inv(spread + least).ravel().tolist(), np.linalg.slogdet(spread + least)[1]

    # Estimates are written, so their size is known: the rows then needn't move to the few cells.
    model = "cell string, start string, center array<double>, inverse array<double>, size double"
    middle = F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in size))
    whole = written(moments(rows, "cell").join(rows.groupBy("cell").agg(middle.alias("middle")), "cell"), "quality-cells")
    means = map_cells(whole.select("cell", F.lit("mean"), "n", "sums", "products"), solve, model)
    medians = whole.select("cell", F.lit("median"), "middle", F.lit(plain).cast("array<double>"), F.lit(0.0))
    models = written(means.union(medians), "quality-models")
    for _ in range(STEPS):
        far = written(rows.join(models, "cell").select("cell", "start", "x", squared_distance().alias("far")), "quality-step")
        limit = written(far.groupBy("cell", "start").agg(F.percentile_approx("far", KEPT_SHARE, 1000).alias("limit")), "quality-limits")
        near = moments(far.join(limit, ["cell", "start"]).where("far <= limit"), "cell", "start")
        models = written(map_cells(near, solve, model), "quality-models")
    tightest = models.groupBy("cell").agg(F.min(F.struct("size", "start", "center", "inverse")).alias("m")).select("cell", "m.center", "m.inverse")
    models = written(tightest, "quality-models")
    # The nearest rows understate the spread; scale it so that the median distance is that of normal data.
    scale = rows.join(models, "cell").groupBy("cell").agg(F.greatest(
        F.percentile_approx(squared_distance(), 0.5, 1000) / chi_square(0.0), F.lit(1.0)).alias("scale"))

    def widen(cell: str, center: list, inverse: list, scale: float, n: int) -> tuple:
        return cell, center, (np.linalg.inv(np.array(inverse).reshape(len(center), -1)) * scale).ravel().tolist(), n

    estimates = models.join(scale, "cell").join(whole.select("cell", "n"), "cell")
    return written(map_cells(estimates, widen, "cell string, center array<double>, spread array<double>, n long"), "quality-estimates")


def shrink(own: tuple, wider: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Center and covariance of a group (center, covariance, n) that counts ``BORROWED`` more rows of the wider group's kind."""
    share = own[2] / (own[2] + BORROWED)
    center = share * own[0] + (1 - share) * wider[0]
    apart = own[0] - wider[0]
    return center, share * own[1] + (1 - share) * wider[1] + share * (1 - share) * np.outer(apart, apart)


def judging_models(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """``center`` and ``inverse`` covariance by which to judge each group; ``groups`` names it and the wider ones around it, in order."""
    first, *_ = names = groups.columns
    for i, name in enumerate(names):
        groups = groups.join(estimates.toDF(name, f"center_{i}", f"spread_{i}", f"n_{i}"), name)

    def solve(cell: str, *values: list | int) -> tuple:
        levels = [(np.array(center), np.array(spread).reshape(len(center), -1), n) for center, spread, n in zip(*[iter(values)] * 3, strict=True)]
        model = levels[-1][0], np.diag(np.square(WIDE * np.array(list(FEATURES.values()))))
        for own in reversed(levels):
            model = shrink(own, model)
        return cell, model[0].tolist(), np.linalg.inv(model[1]).ravel().tolist()

    flat = groups.select(first, *(f"{c}_{i}" for i in range(len(names)) for c in ("center", "spread", "n")))
    return written(map_cells(flat, solve, f"{first} string, center array<double>, inverse array<double>"), "quality-models")


def judge_quality(docs: DataFrame, z: float = 4.0, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``key``, the text's statistics, ``base_failed``, ``distance`` and ``kept`` of every document.

    A text fails the base rules with fewer than 10 words or with over a fifth of its
    words in repeated five-word windows. Of the others, those farther from the estimate for
    their language and source than ``z`` standard deviations of normal data are rejected.
    An estimate borrows from the language's, and that from the whole table's, as if they were
    ``BORROWED`` rows; where there are hardly any rows, only texts far beyond usual are
    rejected. Null is a language and a source of its own; a null text has no words. Repeated rows
    count and are returned as often as they occur; an empty table gives no rows.
    """
    stats = text_statistics(docs, {"id": key, "lang": lang, "source": source}, text)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    named = {"by_source": F.to_json(F.array(F.lit("source"), F.col("lang").cast("string"), F.col("source").cast("string")), {"ignoreNullFields": "false"}),
             "by_lang": F.to_json(F.array(F.lit("lang"), F.col("lang").cast("string")), {"ignoreNullFields": "false"}), "by_all": F.lit("all")}
    stats = written(stats.withColumn("base_failed", failed).withColumns(named), "quality-statistics")
    x = F.array(*(F.expr(f) for f in FEATURES)).alias("x")
    usable = stats.where(~F.col("base_failed"))
    estimates = robust_estimates(usable.select(F.explode(F.array(*named)).alias("cell"), x))
    models = judging_models(usable.select(*named).distinct(), estimates)
    judged = usable.select("id", *COUNTS, "base_failed", x, "by_source").join(models, "by_source").select(
        "id", *COUNTS, "base_failed", F.sqrt(squared_distance()).alias("distance"))
    rejected = stats.where("base_failed").select("id", *COUNTS, "base_failed", F.lit(None).cast("double").alias("distance"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square(z) ** 0.5)
    return judged.unionByName(rejected).select(F.col("id").alias(key), *COUNTS, "base_failed", "distance", kept.alias("kept"))
