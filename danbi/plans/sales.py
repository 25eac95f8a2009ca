"""Sales dashboard jobs: the merged table, the selection and every report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danbi.functions.dates import order_month, parse_order_date
from danbi.functions.regions import short_region
from danbi.functions.formats import format_count, format_millions, format_percent, format_won
from danbi.operators import approx, history, reports
from danbi.operators.conform import conform_orders, conform_products
from danbi.operators.sales import (
    enrich_orders,
    filter_sales,
    has_sales,
    prepare_sales,
    prepare_sales_by_month,
    sales_detail,
    sample_sales,
)
from danbi.session import run_folder
from danbi.sources.tables import read_table, write_by_month


def sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged sales rows of the folder's order table and product master."""
    return prepare_sales(read_table(spark, tables_dir, "order_lines"),
                         read_table(spark, tables_dir, "product_master"))


def selected_rows(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return filter_sales(sales_rows(spark, tables_dir), categories, regions, statuses)


def conform_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_orders(read_table(spark, tables_dir, "order_lines"))


def conform_products_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_products(read_table(spark, tables_dir, "product_master"))


def enrich_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_orders(read_table(spark, tables_dir, "order_lines"),
                         read_table(spark, tables_dir, "product_master"))


def filter_sales_table(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                       statuses=None) -> DataFrame:
    return selected_rows(spark, tables_dir, categories, regions, statuses)


def has_sales_table(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                    statuses=None) -> DataFrame:
    return has_sales(selected_rows(spark, tables_dir, categories, regions, statuses))


def sales_detail_table(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    selected = selected_rows(spark, tables_dir)
    return sales_detail(selected) if columns is None else sales_detail(selected, columns)


def sampled_sales_detail(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                         seed: int | None = 17) -> DataFrame:
    return sample_sales(sales_detail(selected_rows(spark, tables_dir)), fraction, seed)


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merge_summary(sales_rows(spark, tables_dir))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_options(sales_rows(spark, tables_dir))


def sales_kpis(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.sales_kpis(selected_rows(spark, tables_dir, categories, regions, statuses))


def sales_by_category(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                      statuses=None) -> DataFrame:
    return reports.sales_by_category(selected_rows(spark, tables_dir, categories, regions, statuses))


def sales_by_region(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                    statuses=None) -> DataFrame:
    return reports.sales_by_region(selected_rows(spark, tables_dir, categories, regions, statuses))


def region_share(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.region_share(selected_rows(spark, tables_dir, categories, regions, statuses))


def monthly_sales(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.monthly_sales(selected_rows(spark, tables_dir, categories, regions, statuses))


def sales_by_status_category(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                             statuses=None) -> DataFrame:
    return reports.sales_by_status_category(selected_rows(spark, tables_dir, categories, regions, statuses))


def product_sales(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.product_sales(selected_rows(spark, tables_dir, categories, regions, statuses))


def product_rank(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.product_rank(product_sales(spark, tables_dir, categories, regions, statuses))


def product_share(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.product_share(product_sales(spark, tables_dir, categories, regions, statuses))


def product_report(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                   statuses=None) -> DataFrame:
    return reports.product_report(product_sales(spark, tables_dir, categories, regions, statuses))


def top_brands(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.top_brands(selected_rows(spark, tables_dir, categories, regions, statuses))


def brand_chart(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    return reports.brand_chart(selected_rows(spark, tables_dir, categories, regions, statuses))


def format_won_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region sales with their won text, as the cards and tables show them."""
    regions = sales_by_region(spark, tables_dir)
    return regions.select("region", "sales", format_won("sales").alias("sales_text"))


def format_millions_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category sales with their million-won chart label."""
    categories = sales_by_category(spark, tables_dir)
    return categories.select("category", "sales", format_millions("sales").alias("sales_label"))


def format_percent_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region shares written as percentages with one decimal."""
    shares = region_share(spark, tables_dir)
    return shares.select("region", format_percent("share_pct").alias("share_text"))


def format_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and total quantity with their units, as the KPI cards show them."""
    kpis = sales_kpis(spark, tables_dir)
    return kpis.select(format_count("order_count", "건").alias("orders_text"),
                       format_count("total_quantity", "EA").alias("quantity_text"))


def kpi_cards(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None) -> DataFrame:
    """The four KPI card texts."""
    kpis = sales_kpis(spark, tables_dir, categories, regions, statuses)
    return kpis.select(
        format_won("total_amount").alias("total_text"),
        format_count("order_count", "건").alias("orders_text"),
        format_won("mean_amount").alias("mean_text"),
        format_count("total_quantity", "EA").alias("quantity_text"),
    )


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order-date text (null included) with its parsed timestamp."""
    dates = read_table(spark, tables_dir, "order_lines").select("order_date").distinct()
    return dates.select("order_date", parse_order_date("order_date").alias("order_ts"))


def order_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order-date text (null included) with its month label."""
    dates = read_table(spark, tables_dir, "order_lines").select("order_date").distinct()
    return dates.select("order_date", order_month(parse_order_date("order_date")).alias("month"))


def prepare_sales_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged sales table (partitioned by month) and return it read back.

    Both inputs are checked for their required columns before the join. The
    written table cuts the lineage for everything that reads it later, and a
    month filter prunes whole folders.
    """
    out = out_dir or run_folder(spark, "sales_table")
    coded, uncoded = prepare_sales_by_month(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "product_master"))
    write_by_month(coded, uncoded, out)
    return spark.read.schema(coded.schema).parquet(out).select(*coded.columns)


def approx_merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_merge_summary(sales_rows(spark, tables_dir))


def approx_top_brands(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                      statuses=None) -> DataFrame:
    return approx.approx_top_brands(selected_rows(spark, tables_dir, categories, regions, statuses))


def normalized_region_sales(spark: SparkSession, tables_dir: str, categories=None, regions=None,
                            statuses=None) -> DataFrame:
    """Paid amount and rows per short region name, blanks, official names and addresses folded."""
    selected = selected_rows(spark, tables_dir, categories, regions, statuses)
    folded = selected.select(short_region("region").alias("region"), "amount")
    return (folded.where(F.col("region").isNotNull()).groupBy("region")
            .agg(reports.total("amount").alias("sales"), F.count(F.lit(1)).alias("row_count"))
            .orderBy("region"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_retention(read_table(spark, tables_dir, "order_lines"))


def stock_cover(spark: SparkSession, tables_dir: str, date: str | None = None, days: int = 90) -> DataFrame:
    """Stock cover on ``date`` (yyyy-MM-dd; today when omitted)."""
    orders, products = (read_table(spark, tables_dir, name) for name in ("order_lines", "product_master"))
    return history.stock_cover(orders, products, date or datetime.now(timezone.utc).strftime("%Y-%m-%d"), days)


def monthly_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.monthly_sales_history(selected_rows(spark, tables_dir))
