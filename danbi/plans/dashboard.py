"""The whole dashboard from one selection: every report written as its own table.

One aggregation over the merged rows computes, with ``GROUPING SETS``, every
group any part of the dashboard shows: the product-name count and the three
option lists over all rows, and the category, region, month, brand,
status-by-category and product groups of the selected rows. Partial
aggregation in each task reduces the rows to these groups before the one
shuffle, and the written result is small; the merge summary, filter options,
KPIs and all six reports are read from it, so the order rows are scanned and
shuffled once however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from danbi.operators import approx, reports
from danbi.operators.joins import null_safe_join
from danbi.operators.sales import filter_sales, prepare_sales, selection
from danbi.plans.sales import sales_rows
from danbi.plans.workbooks import ORDERS, PRODUCTS, ingest_order_workbooks, ingest_product_workbooks, progress
from danbi.schema import SUM_MONEY
from danbi.session import run_folder

GROUP_COLUMNS = ["selected", "category", "region", "status", "month", "brand", "product_name", "supplier"]

# Grouping sets of the dashboard, by name. Sets over all rows feed the merge
# summary and the option lists; sets with ``selected`` feed the reports.
GROUPING_SETS = {
    "names": ["product_name"],
    "option_category": ["category"],
    "option_region": ["region"],
    "option_status": ["status"],
    "category": ["selected", "category"],
    "region": ["selected", "region"],
    "month": ["selected", "month"],
    "brand": ["selected", "brand"],
    "status_category": ["selected", "status", "category"],
    "product": ["selected", "product_name", "category", "brand", "supplier"],
}

# Long form of the report groups: report name and up to four keys.
REPORT_KEYS = {
    "category": ["category"],
    "region": ["region"],
    "month": ["month"],
    "brand_top10": ["brand"],
    "status_category": ["status", "category"],
    "product": ["product_name", "category", "brand", "supplier"],
}


# Reports of the selection summary, with what each groups by beside category, region and status.
SUMMARY_REPORTS = {"total": [], "month": ["month"], "brand": ["brand"], "product": ["product_name", "brand", "supplier"]}
SUMMARY_KEYS = ["category", "region", "status", "month", "product_name", "brand", "supplier"]


class EmptySelection(RuntimeError):
    """The selection holds no sales row, so the reports are not computed."""


class NoWorkbooks(RuntimeError):
    """No upload of a kind that the dashboard needs was accepted."""


def _grouping_id(columns: list[str]) -> int:
    """Spark's grouping_id() of a set: a 1 bit for every grouping column left out."""
    n = len(GROUP_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(GROUP_COLUMNS) if c not in columns)


def dashboard_groups(sales: DataFrame, categories=None, regions=None, statuses=None) -> DataFrame:
    """Every dashboard group, tagged by ``grouping_set``, with partial sums and counts.

    ``amount`` and ``quantity`` are sums (null when the group has no value);
    ``rows``, ``amount_count`` and ``quantity_count`` count rows and non-null
    values. Re-summing any of them over groups gives the report totals.
    """
    flagged = sales.select(*[c for c in GROUP_COLUMNS if c != "selected"], "amount", "quantity",
                           selection(categories, regions, statuses).alias("selected"))
    sets = [[F.col(c) for c in cols] for cols in GROUPING_SETS.values()]
    grouped = flagged.groupingSets(sets, *[F.col(c) for c in GROUP_COLUMNS]).agg(
        F.sum("amount").alias("amount"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("rows"),
        F.count("amount").alias("amount_count"),
        F.count("quantity").alias("quantity_count"),
        F.grouping_id().alias("_gid"),
    )
    names = F.lit(None).cast("string")
    for name, cols in GROUPING_SETS.items():
        names = F.when(F.col("_gid") == _grouping_id(cols), F.lit(name)).otherwise(names)
    return grouped.withColumn("grouping_set", names).drop("_gid")


def _part(groups: DataFrame, name: str) -> DataFrame:
    part = groups.where(F.col("grouping_set") == name)
    return part.where(F.col("selected")) if "selected" in GROUPING_SETS[name] else part


def groups_summary(groups: DataFrame) -> DataFrame:
    """Merged rows and distinct non-null product names."""
    rows = _part(groups, "option_category").agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"))
    names = (_part(groups, "names").where(F.col("product_name").isNotNull())
             .agg(F.count(F.lit(1)).alias("product_names")))
    return rows.crossJoin(names)


def groups_options(groups: DataFrame) -> DataFrame:
    parts = [_part(groups, f"option_{d}").where(F.col(d).isNotNull())
             .select(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in reports.DIMENSIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("dimension", "value")


def groups_kpis(groups: DataFrame) -> DataFrame:
    """KPIs of the selection; every selected row has a category, so the category groups hold them all."""
    part = _part(groups, "category")
    return part.agg(
        reports.total("amount").alias("total_amount"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("order_count"),
        F.when(F.sum("amount_count") > 0, F.sum("amount").cast("double") / F.sum("amount_count")).alias("mean_amount"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
    )


def groups_products(groups: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for k in reports.PRODUCT_KEYS:
        cond = cond & F.col(k).isNotNull()
    return _part(groups, "product").where(cond).select(
        *reports.PRODUCT_KEYS,
        F.coalesce(F.col("amount"), F.lit(0)).cast(SUM_MONEY).alias("sales"),
        F.col("quantity_count").alias("order_count"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
    )


def _long(df: DataFrame, report: str) -> DataFrame:
    keys = REPORT_KEYS[report]
    cols = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (4 - len(keys))
    return df.select(F.lit(report).alias("report"),
                     *[c.alias(f"key{i + 1}") for i, c in enumerate(cols)],
                     F.col("sales").cast(SUM_MONEY).alias("sales"))


def sales_dashboard(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None,
                    out_dir: str | None = None) -> DataFrame:
    """The dashboard of the folder's order table and product master (see ``write_dashboard``)."""
    return write_dashboard(sales_rows(spark, tables_dir), out_dir or run_folder(spark, "sales_dashboard"),
                           categories, regions, statuses)


def write_dashboard(sales: DataFrame, out: str, categories=None, regions=None, statuses=None) -> DataFrame:
    """Write summary, options, KPIs, each report and the product report; return all groups.

    Raises ``EmptySelection`` when the selection holds no row.
    """
    spark = sales.sparkSession
    groups_all = dashboard_groups(sales, categories, regions, statuses)
    groups_all.write.parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")

    groups_summary(groups).write.parquet(f"{out}/merge_summary")
    groups_options(groups).write.parquet(f"{out}/filter_options")
    if _part(groups, "category").isEmpty():
        raise EmptySelection("선택한 조건에 해당하는 데이터가 없습니다. (no sales row matches the selection)")

    groups_kpis(groups).write.parquet(f"{out}/kpis")
    tables = {
        "category": reports.sales_by_category(_part(groups, "category")),
        "region": reports.region_share(_part(groups, "region")),
        "month": reports.monthly_sales(_part(groups, "month")),
        "brand_top10": reports.top_brands(_part(groups, "brand")),
        "status_category": reports.sales_by_status_category(_part(groups, "status_category")),
        "product": groups_products(groups),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}")
    products = spark.read.parquet(f"{out}/product")
    reports.product_report(products).write.parquet(f"{out}/product_report")

    parts = [_long(spark.read.parquet(f"{out}/{name}"), name) for name in REPORT_KEYS]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def latest_product_rows(products: DataFrame) -> DataFrame:
    """Per product code (null as one), the ingested rows of the latest workbook that lists it.

    A code that this workbook lists several times keeps all those rows.
    """
    latest = products.groupBy(F.col("product_id").alias("_pid")).agg(
        F.max(F.struct("updated_at", "upload_id")).alias("_latest"))
    return (null_safe_join(products, latest, "product_id", "_pid", "inner")
            .where(F.struct("updated_at", "upload_id").eqNullSafe(F.col("_latest")))
            .select(*products.columns))


def workbook_dashboard(spark: SparkSession, tables_dir: str, categories=None, regions=None, statuses=None,
                       out_dir: str | None = None) -> DataFrame:
    """The whole dashboard from the uploaded order and product workbooks.

    Rejected uploads are listed in each ingestion's quarantine. A later product
    workbook replaces what earlier ones said about a product. Raises
    ``NoWorkbooks`` unless uploads of both kinds were accepted.
    """
    out = out_dir or run_folder(spark, "workbook_dashboard")
    orders = ingest_order_workbooks(spark, tables_dir, f"{out}/{ORDERS}")
    products = ingest_product_workbooks(spark, tables_dir, f"{out}/{PRODUCTS}")
    for kind in (ORDERS, PRODUCTS):
        if progress(spark, f"{out}/{kind}").where("outcome = 'accepted'").isEmpty():
            raise NoWorkbooks(f"no {kind} workbook was accepted; {out}/{kind}/quarantine lists the reasons")
    sales = prepare_sales(orders.drop("upload_id"), latest_product_rows(products).drop("upload_id", "sheet_row"))
    return write_dashboard(sales, f"{out}/dashboard", categories, regions, statuses)


def selection_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write sums and counts per filter value, from which any selection's reports add up.

    ``report`` names the grouping; rows of the brand and product groupings
    have no null key, and keys outside a grouping are null.
    """
    out = out_dir or run_folder(spark, "selection_summary")
    rows = filter_sales(sales_rows(spark, tables_dir)).select(*SUMMARY_KEYS, "amount", "quantity")
    filters = ["category", "region", "status"]
    sets = [[F.col(c) for c in filters + keys] for keys in SUMMARY_REPORTS.values()]
    grouped = rows.groupingSets(sets, *map(F.col, SUMMARY_KEYS)).agg(
        reports.total("amount").alias("sales"), F.count(F.lit(1)).alias("row_count"),
        F.count("amount").alias("amount_count"), F.count("quantity").alias("quantity_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        *(F.grouping(c).alias(f"_no_{c}") for c in ("month", "brand", "product_name")))
    report = (F.when(F.col("_no_month") == 0, "month").when(F.col("_no_product_name") == 0, "product")
              .when(F.col("_no_brand") == 0, "brand").otherwise("total"))
    named = grouped.withColumn("report", report)
    whole = F.lit(True)
    for name in ("brand", "product"):
        for key in SUMMARY_REPORTS[name]:
            whole = whole & ((F.col("report") != name) | F.col(key).isNotNull())
    summary = named.where(whole).select("report", *SUMMARY_KEYS, "sales", "row_count", "amount_count",
                                        "quantity_count", "total_quantity")
    summary.write.parquet(out)
    return spark.read.schema(summary.schema).parquet(out)


def selection_percentiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percentiles of the paid amount and product counts for the default selection and each filter value in it.

    The summary is written first; these figures, and those of any other selection, come from it alone.
    """
    out = out_dir or run_folder(spark, "selection_sketches")
    approx.summarise_selections(filter_sales(sales_rows(spark, tables_dir))).write.parquet(out)
    summary = spark.read.parquet(out)
    filters = [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in reports.DIMENSIONS]
    whole = F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))
    return approx.selection_figures(summary.select("*", F.inline(F.array(whole, *filters))), "dimension", "value")
