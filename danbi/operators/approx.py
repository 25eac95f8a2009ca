"""Approximate figures for catalogues and brand lists too large to count exactly.

The distinct product-name count uses HyperLogLog++ (``approx_count_distinct``):
a fixed-size sketch per task, merged in one small final step, instead of a
shuffle of every distinct name.

The brand ranking needs no total per brand. A table of fixed size, in which every
brand shares each of a few cells with others, bounds what a brand can have sold: no more than
the least of its cells. Only the few brands that can reach the tenth place by that bound are summed.

Percentiles and product counts of any selection come from a stored summary with a
quantile and a distinct-count sketch per combination of filter values; sketches of the chosen
combinations merge into the answer.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from danbi.operators.reports import DIMENSIONS

# Relative standard deviation of the HyperLogLog++ estimate.
NAME_COUNT_RSD = 0.01

# Size of the table that bounds the brands' sales, whatever their number.
LINES, CELLS = 3, 4096
ROUNDING = 1e-9  # relative error of floating-point sums

PERCENTILES = (25, 50, 75, 95)
QUANTILE_ENTRIES = 800  # rank error of about 0.4%
NAME_BITS = 14  # relative standard deviation of about 0.8%


def approx_merge_summary(sales: DataFrame, rsd: float = NAME_COUNT_RSD) -> DataFrame:
    return sales.agg(F.count(F.lit(1)).alias("row_count"),
                     F.approx_count_distinct("product_name", rsd).cast("double").alias("product_names_est"))


def brand_cells() -> list[Column]:
    """The cell of a row's brand in each line of the table."""
    return [F.pmod(F.xxhash64(F.lit(line), F.col("brand")), F.lit(CELLS)).cast("int") for line in range(LINES)]


def brand_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("brand").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sales_est"))


def approx_top_brands(selected: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` brands with the highest sales, smallest first, from sums in floating point.

    The sales are read three times: for the table of cells, for the sums of brands
    seen in its fullest cells, whose ``n``-th largest is the least that counts, and for the sums of the
    brands that can have sold as much. Returns don't loosen the bound, as it counts gains only.
    """
    sales = selected.where(F.col("brand").isNotNull()).select("brand", F.col("amount").cast("double").alias("amount"))
    placed = sales.select("brand", F.greatest("amount", F.lit(0.0)).alias("gain"), F.posexplode(F.array(*brand_cells())).alias("line", "cell"))
    cells = placed.groupBy("line", "cell").agg(F.sum("gain").alias("gain"), F.max_by("brand", "gain").alias("brand")).collect()
    gains = [[0.0] * CELLS for _ in range(LINES)]
    for cell in cells:
        gains[cell.line][cell.cell] = cell.gain
    fullest = sorted((c for c in cells if c.line == 0), key=lambda c: -c.gain)[:8 * n]
    known = brand_sales(sales.where(F.col("brand").isin(*(c.brand for c in fullest)))).orderBy(F.desc("sales_est")).limit(n).collect()
    least = known[-1].sales_est - ROUNDING * abs(known[-1].sales_est) if len(known) == n else float("-inf")
    reaches = [F.get(F.lit([gain >= least for gain in line]), cell) for line, cell in zip(gains, brand_cells())]
    picked = brand_sales(sales.where(reduce(and_, reaches))).orderBy(F.desc("sales_est"), F.asc("brand")).limit(n)
    return picked.orderBy(F.asc("sales_est"), F.desc("brand"))


def summarise_selections(sales: DataFrame) -> DataFrame:
    """Row count and sketches of amounts and product names for each combination of category, region and status."""
    return sales.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("row_count"), F.count("amount").alias("amount_count"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), QUANTILE_ENTRIES).alias("amounts"),
        F.hll_sketch_agg("product_name", NAME_BITS).alias("names"))


def selection_figures(summary: DataFrame, *by: str) -> DataFrame:
    """Row count, percentiles of the amounts and number of product names of the summarised rows, in all or ``by`` columns.

    Filter the summary by category, region and status as the sales rows would be to get a selection's figures.
    """
    merged = summary.groupBy(*by).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), F.sum("amount_count").alias("_amounts"),
        F.kll_merge_agg_double(F.when(F.col("amount_count") > 0, F.col("amounts")), QUANTILE_ENTRIES).alias("_sketch"), F.hll_union_agg("names").alias("_names"))
    percentiles = (F.when(F.col("_amounts") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(p / 100))).alias(f"p{p}") for p in PERCENTILES)
    names = F.coalesce(F.hll_sketch_estimate("_names"), F.lit(0)).cast("double")
    return merged.select(*by, "row_count", *percentiles, names.alias("product_names_est"))
