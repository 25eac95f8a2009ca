"""KPIs and grouped reports over a selection of sales rows.

Every aggregate is a partial + final hash aggregate, so each shuffle carries
one row per group and task, not order rows. Sums of won are exact decimals;
means and shares are computed from those sums as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from danbi.functions.formats import format_millions, format_percent, format_won
from danbi.schema import SUM_MONEY
from danbi.session import checkpoint_root

PRODUCT_KEYS = ["product_name", "category", "brand", "supplier"]
DIMENSIONS = ["category", "region", "status"]


def total(col: str = "amount") -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_MONEY)


def _ratio_pct(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))


def sales_kpis(selected: DataFrame) -> DataFrame:
    """One row, also for an empty selection: total, row count, mean and quantity."""
    return selected.agg(
        total("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("order_count"),
        F.when(F.count("amount") > 0, F.sum("amount").cast("double") / F.count("amount")).alias("mean_amount"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
    )


def sales_by(selected: DataFrame, *keys: str) -> DataFrame:
    """Paid amount per observed group of non-null keys."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return selected.where(cond).groupBy(*keys).agg(total("amount").alias("sales"))


def sales_by_category(selected: DataFrame) -> DataFrame:
    """Largest first; equal sales by category name."""
    return sales_by(selected, "category").orderBy(F.desc("sales"), "category")


def sales_by_region(selected: DataFrame) -> DataFrame:
    """In region order (code point); '서울' and '서울 ' are different regions."""
    return sales_by(selected, "region").orderBy("region")


def monthly_sales(selected: DataFrame) -> DataFrame:
    """In month order, unreadable dates under NaT (sorted last); gaps not filled."""
    return sales_by(selected, "month").orderBy("month")


def sales_by_status_category(selected: DataFrame) -> DataFrame:
    """Observed (status, category) pairs only, in key order."""
    return sales_by(selected, "status", "category").orderBy("status", "category")


def region_share(selected: DataFrame) -> DataFrame:
    """Each region's percentage of the selected paid amount (one-row total, broadcast)."""
    regions = sales_by(selected, "region")
    whole = regions.agg(F.sum("sales").alias("_whole"))
    return (regions.crossJoin(F.broadcast(whole))
            .select("region", "sales", _ratio_pct(F.col("sales"), F.col("_whole")).alias("share_pct"))
            .orderBy("region"))


def top_brands(selected: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` brands with the largest sales, listed smallest first.

    Ties at the cut go to the brand earlier in code-point order; the output
    order is the reverse of the pick order. The pick is a top-k, not a sort.
    """
    brands = sales_by(selected, "brand")
    picked = brands.orderBy(F.desc("sales"), F.asc("brand")).limit(n)
    return picked.orderBy(F.asc("sales"), F.desc("brand"))


def product_sales(selected: DataFrame) -> DataFrame:
    """Per (name, category, brand, supplier) with all four non-null: sales,
    count of non-null quantity and their sum; largest sales first."""
    cond = F.lit(True)
    for k in PRODUCT_KEYS:
        cond = cond & F.col(k).isNotNull()
    return (selected.where(cond).groupBy(*PRODUCT_KEYS)
            .agg(total("amount").alias("sales"),
                 F.count("quantity").alias("order_count"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"))
            .orderBy(F.desc("sales"), *PRODUCT_KEYS))


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Consecutive 1-based positions over a total order, without a one-task window.

    The rows are range-partitioned and sorted by ``order``; after the sort,
    ``monotonically_increasing_id`` holds the partition number in its upper
    bits and the row's position inside the partition in its lower 33 bits. The
    numbered rows are checkpointed (written once to the session's checkpoint
    folder), so the per-partition sizes and the rows they offset come from the
    same partitions however adaptive execution would re-plan two separate
    computations; a table with one row per partition then turns positions
    into global ones without a second shuffle of the rows.
    """
    checkpoint_root(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.select("*", F.shiftright("_id", 33).alias("_part"),
                               (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("_local"))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # The numbered rows are in order and stay so: the few offsets come to them.
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(name, (F.col("_local") + F.col("_offset") + 1).cast("int"))
            .drop("_id", "_part", "_local", "_offset"))


def product_rank(products: DataFrame) -> DataFrame:
    """Rank product groups by sales, ties apart by the group key ascending."""
    order = [F.desc("sales")] + [F.asc(k) for k in PRODUCT_KEYS]
    ranked = rank_rows(products, order)
    return ranked.select("rank", *PRODUCT_KEYS, "sales", "order_count", "total_quantity")


def product_share(products: DataFrame) -> DataFrame:
    """Share of each group in the sales of all product groups (not the KPI total).

    The groups are written once, in order, and their total is taken from there.
    """
    checkpoint_root(products.sparkSession)
    return _with_share(products.orderBy(F.desc("sales"), *PRODUCT_KEYS).checkpoint(eager=True))


def _with_share(products: DataFrame) -> DataFrame:
    whole = products.agg(F.sum("sales").alias("_whole"))
    return (products.crossJoin(F.broadcast(whole))
            .withColumn("share_pct", _ratio_pct(F.col("sales"), F.col("_whole")))
            .drop("_whole"))


def product_report(products: DataFrame) -> DataFrame:
    """Ranked product table with won text and share text, for display."""
    ranked = rank_rows(products, [F.desc("sales")] + [F.asc(k) for k in PRODUCT_KEYS])
    return _with_share(ranked).select(
        "rank", *PRODUCT_KEYS,
        format_won("sales").alias("sales_text"),
        "order_count", "total_quantity",
        format_percent("share_pct").alias("share_text"),
    )


def brand_chart(selected: DataFrame, n: int = 10) -> DataFrame:
    brands = top_brands(selected, n)
    return brands.select("brand", "sales", format_millions("sales").alias("sales_label"))


def merge_summary(sales: DataFrame) -> DataFrame:
    """Merged rows and distinct non-null product names, before any filter."""
    return sales.agg(F.count(F.lit(1)).alias("row_count"),
                     F.countDistinct("product_name").alias("product_names"))


def filter_options(sales: DataFrame) -> DataFrame:
    """Selectable values of each dimension, from all merged rows; no cascade."""
    long = sales.select(*DIMENSIONS).unpivot([], DIMENSIONS, "dimension", "value")
    return long.where(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")
