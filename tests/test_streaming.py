"""Streaming jobs end equal to the batch jobs, including rows that arrive late."""

from __future__ import annotations

from pyspark.sql import functions as F

from danbi.plans import sales
from danbi.session import run_folder
from danbi.sources.tables import read_table
from danbi.streaming import sales as sales_streams


def _stage(df, order_col: str, folder: str, pieces: int = 4) -> str:
    """Write ``df`` as ``pieces`` files in arrival order, one after another."""
    ranked = df.repartitionByRange(pieces, order_col).withColumn("_piece", F.spark_partition_id()).cache()
    for piece in range(pieces):
        ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(f"{folder}/piece-{piece}")
    ranked.unpersist()
    return folder


def test_streaming_sales_equal_batch(spark, sf001):
    orders = read_table(spark, sf001, "order_lines")
    products = read_table(spark, sf001, "product_master")
    source = _stage(orders, "loaded_at", run_folder(spark, "test-order-stream"))
    stream = sales_streams.order_stream(spark, f"{source}/*", orders.schema)
    kpis = sales_streams.streaming_sales_kpis(stream, products, run_folder(spark, "test-kpi-sink"))
    assert kpis.collect() == sales.sales_kpis(spark, sf001).collect()

    stream = sales_streams.order_stream(spark, f"{source}/*", orders.schema)
    monthly = sales_streams.streaming_monthly_sales(stream, products, run_folder(spark, "test-month-sink"))
    assert monthly.collect() == sales.monthly_sales(spark, sf001).collect()

    stream = sales_streams.order_stream(spark, f"{source}/*", orders.schema)
    by_category = sales_streams.streaming_category_sales(stream, products, run_folder(spark, "test-cat-sink"))
    assert by_category.collect() == sales.sales_by_category(spark, sf001).collect()

    stream = sales_streams.order_stream(spark, f"{source}/*", orders.schema)
    report = sales_streams.streaming_product_report(stream, products, run_folder(spark, "test-report-sink"))
    assert report.collect() == sales.product_report(spark, sf001).collect()


def test_month_of_a_late_row_is_updated(spark, sf001):
    orders = read_table(spark, sf001, "order_lines")
    products = read_table(spark, sf001, "product_master")
    folder = run_folder(spark, "test-late-stream")
    early = orders.where("order_date >= '2024-06'")
    late = orders.where("order_date < '2024-06' or order_date is null")
    early.coalesce(1).write.parquet(f"{folder}/piece-0")
    late.coalesce(1).write.parquet(f"{folder}/piece-1")
    stream = sales_streams.order_stream(spark, f"{folder}/*", orders.schema)
    monthly = sales_streams.streaming_monthly_sales(stream, products, run_folder(spark, "test-late-sink"))
    assert monthly.collect() == sales.monthly_sales(spark, sf001).collect()
