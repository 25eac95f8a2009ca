"""Jobs when the product master is too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from danbi.operators.sales import enrich_orders
from danbi.plans import sales
from danbi.sources.tables import read_table
from danbi.streaming import sales as streams


@pytest.fixture
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_kpis_read_only_the_columns_they_need(spark, sf001, no_broadcast):
    plan = sales.sales_kpis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = next(s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "amount" in s)
    assert set(re.findall(r"(\w+):", read)) == {"product_id", "quantity", "amount", "region", "status"}
    assert plan.count("FileScan parquet") == 2


def test_monthly_stream_equals_the_batch(spark, sf001, no_broadcast, tmp_path):
    orders = read_table(spark, sf001, "order_lines")
    orders.repartition(2).write.parquet(f"{tmp_path}/source")
    stream = streams.order_stream(spark, f"{tmp_path}/source", orders.schema)
    got = streams.streaming_monthly_sales(stream, read_table(spark, sf001, "product_master"), f"{tmp_path}/sink")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, sales.monthly_sales(spark, sf001).collect()))


def test_written_sales_have_about_a_file_per_month(spark, sf001, tmp_path):
    table = sales.prepare_sales_table(spark, sf001, f"{tmp_path}/sales")
    files = table.select(F.input_file_name().alias("file"), "month").distinct()
    assert files.count() <= 2 * files.select("month").distinct().count()


def test_rows_without_a_code_are_merged_in_several_tasks(spark, no_broadcast):
    none = F.when(F.col("id") < 0, F.lit("SKU-1")).alias("product_id")  # null in every row, which the planner can't tell
    orders = spark.range(200).select(none, F.col("id").cast("decimal(18,2)").alias("amount"))
    products = spark.range(3).select(none, F.col("id").alias("stock"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = enrich_orders(orders, products).select("amount", "stock", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((int(r.amount), r.stock) for r in merged) == [(a, s) for a in range(200) for s in range(3)]
    assert len({r.task for r in merged}) > 1


def test_merged_rows_without_a_code_are_written_where_they_are_made(spark, tmp_path):
    day = F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 90).cast("int")), "yyyy-MM-dd")
    code = F.when(F.col("id") % 2 == 0, "SKU-1").alias("product_id")
    text = F.lit("made").cast("string")
    orders = spark.range(400).select(code, "id", day.alias("order_date"), F.lit(1).alias("quantity"), F.lit(1).cast("decimal(18,2)").alias("amount"),
                                     text.alias("region"), text.alias("status"), F.col("id").alias("order_id"))
    products = spark.range(6).select(code, F.col("id").alias("stock"), *(text.alias(c) for c in ("product_name", "category", "brand", "supplier")))
    orders.write.parquet(f"{tmp_path}/tables/order_lines.parquet")
    products.write.parquet(f"{tmp_path}/tables/product_master.parquet")
    table = sales.prepare_sales_table(spark, f"{tmp_path}/tables", f"{tmp_path}/sales")
    assert sorted((r.order_id, r.stock) for r in table.collect()) == [(o, p) for o in range(400) for p in range(6) if o % 2 == p % 2]
    files = table.groupBy(F.input_file_name()).agg(F.count_distinct(F.col("product_id").isNull()).alias("kinds"))
    assert {r.kinds for r in files.collect()} == {1}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
