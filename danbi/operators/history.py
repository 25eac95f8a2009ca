"""Reports over the order history: returning customers, stock cover, and how a month's sales came to be known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from danbi.functions.dates import order_month, parse_order_date, trim_white_space, utc_time
from danbi.operators.corrections import once
from danbi.operators.reports import total

# Delivery statuses whose goods come back into stock: cancelled and returned.
BACK_IN_STOCK = ("취소", "반품")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, how many of its customers order again in each later month, and for how much."""
    dated = once(orders.where(F.col("customer_id").isNotNull())).select("customer_id", "amount", F.trunc(parse_order_date("order_date"), "month").alias("month"))
    active = dated.where("month IS NOT NULL").groupBy("customer_id", "month").agg(total("amount").alias("sales"))
    # At most one row per customer and month comes to this window.
    active = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "first").cast("int")
    counted = active.groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), total("sales").alias("sales"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "customers", (100 * F.col("customers") / F.col("cohort_size")).alias("retention_pct"), "sales")


def stock_cover(orders: DataFrame, products: DataFrame, date: str, days: int = 90) -> DataFrame:
    """Days that each product's stock lasts at its sales in the ``days`` up to ``date``, soonest empty first."""
    latest = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max(F.struct("updated_at", (-F.col("stock")).alias("less"))).alias("_v"))
    stock = latest.select("product_id", (-F.col("_v.less")).alias("stock"))
    day, last = F.to_date(parse_order_date("order_date")), F.to_date(F.lit(date))
    counts = F.coalesce(~trim_white_space("status").isin(*BACK_IN_STOCK), F.lit(True))
    recent = orders.where(F.col("product_id").isNotNull() & counts & day.between(F.date_sub(last, days - 1), last))
    sold = once(recent).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    covered = stock.join(sold, "product_id", "left").select("product_id", "stock", F.coalesce("sold", F.lit(0)).cast("long").alias("units_sold"))
    left = F.when(F.col("units_sold") > 0, F.col("stock").cast("double") * days / F.col("units_sold"))
    return covered.withColumn("days_left", left).orderBy(F.asc_nulls_last("days_left"), "product_id")


def monthly_sales_history(selected: DataFrame) -> DataFrame:
    """What each month of loading added to each month's sales, and the share known by then."""
    added = selected.groupBy("month", order_month(utc_time("loaded_at")).alias("load_month")).agg(total("amount").alias("added_sales"))
    so_far = Window.partitionBy("month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    known = added.withColumns({"known_sales": F.sum("added_sales").over(so_far).cast("decimal(38,2)"),
                               "_all": F.sum("added_sales").over(Window.partitionBy("month"))})
    share = F.when(F.col("_all") != 0, 100 * F.col("known_sales").cast("double") / F.col("_all").cast("double"))
    return known.select("month", "load_month", "added_sales", "known_sales", share.alias("known_pct"))
