"""Dashboard aggregates kept up to date while order rows are loaded.

Order rows arrive as a file stream; the product master is a fixed table
joined to every micro-batch (stream-static left join, broadcast when small).
The aggregations carry no watermark on purpose: an order back-dated by
months must still update its month, and the state is one row per month,
category or the single KPI row, so it stays small without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danbi.operators import reports
from danbi.schema import SUM_MONEY
from danbi.operators.sales import filter_sales, prepare_sales
from danbi.streaming.sink import changelog_writer, read_changelog


def order_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                 files_per_batch: int = 1) -> DataFrame:
    """Order rows of the Parquet files arriving in ``source_dir``, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(aggregate: DataFrame, sink_dir: str, keys: list[str]) -> DataFrame:
    spark = aggregate.sparkSession
    query = (aggregate.writeStream.outputMode("update")
             .option("checkpointLocation", f"{sink_dir}/_checkpoint")
             .foreachBatch(changelog_writer(sink_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_changelog(spark, sink_dir, aggregate.schema, keys)


def _selected(orders: DataFrame, products: DataFrame, categories, regions, statuses) -> DataFrame:
    return filter_sales(prepare_sales(orders, products), categories, regions, statuses)


def _kpi_parts(selected: DataFrame) -> DataFrame:
    return selected.agg(
        F.sum("amount").alias("amount_sum"),
        F.count(F.lit(1)).alias("order_count"),
        F.count("amount").alias("amount_count"),
        F.sum("quantity").alias("quantity_sum"),
    )


def streaming_sales_kpis(orders: DataFrame, products: DataFrame, sink_dir: str,
                         categories=None, regions=None, statuses=None) -> DataFrame:
    """Run the KPI stream over everything available; return the current KPI row."""
    parts = _run(_kpi_parts(_selected(orders, products, categories, regions, statuses)), sink_dir, [])
    return parts.select(
        F.coalesce(F.col("amount_sum"), F.lit(0)).cast(SUM_MONEY).alias("total_amount"),
        F.col("order_count").cast("long").alias("order_count"),
        F.when(F.col("amount_count") > 0, F.col("amount_sum").cast("double") / F.col("amount_count"))
        .alias("mean_amount"),
        F.coalesce(F.col("quantity_sum"), F.lit(0)).cast("long").alias("total_quantity"),
    )


def streaming_monthly_sales(orders: DataFrame, products: DataFrame, sink_dir: str,
                            categories=None, regions=None, statuses=None) -> DataFrame:
    """Paid amount per month; late rows update the month they belong to."""
    monthly = reports.sales_by(_selected(orders, products, categories, regions, statuses), "month")
    return _run(monthly, sink_dir, ["month"]).orderBy("month")


def streaming_category_sales(orders: DataFrame, products: DataFrame, sink_dir: str,
                             categories=None, regions=None, statuses=None) -> DataFrame:
    """Paid amount per category, largest first."""
    by_category = reports.sales_by(_selected(orders, products, categories, regions, statuses), "category")
    return _run(by_category, sink_dir, ["category"]).orderBy(F.desc("sales"), "category")


def streaming_product_report(orders: DataFrame, products: DataFrame, sink_dir: str,
                             categories=None, regions=None, statuses=None) -> DataFrame:
    """Keep product-group sums up to date; return the ranked, formatted product report.

    The stream keeps one state row per (name, category, brand, supplier);
    ranking and shares are computed from the current groups when read.
    """
    selected = _selected(orders, products, categories, regions, statuses)
    cond = F.lit(True)
    for k in reports.PRODUCT_KEYS:
        cond = cond & F.col(k).isNotNull()
    groups = (selected.where(cond).groupBy(*reports.PRODUCT_KEYS)
              .agg(F.sum("amount").alias("amount_sum"),
                   F.count("quantity").alias("order_count"),
                   F.sum("quantity").alias("quantity_sum")))
    current = _run(groups, sink_dir, reports.PRODUCT_KEYS)
    product_groups = current.select(
        *reports.PRODUCT_KEYS,
        F.coalesce(F.col("amount_sum"), F.lit(0)).cast(SUM_MONEY).alias("sales"),
        F.col("order_count").cast("long").alias("order_count"),
        F.coalesce(F.col("quantity_sum"), F.lit(0)).cast("long").alias("total_quantity"))
    return reports.product_report(product_groups)
