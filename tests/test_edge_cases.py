"""Null, repeat and ordering semantics on small hand-built tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from danbi.operators import reports
from danbi.operators.conform import MissingColumns, conform_orders, conform_products
from danbi.operators.sales import enrich_orders, filter_sales, has_sales, prepare_sales
from danbi.plans.dashboard import EmptySelection, dashboard_groups, groups_kpis, groups_products, groups_summary

PRODUCTS = [
    ("P1", "Tea", "Food", "A", "X"),
    ("P2", "Mug", "Home", None, "X"),
    ("P3", "Pen", "Office", "B", "Y"),
    ("P3", "Pen", "Office", "C", "Y"),
    (None, "Misc", "Home", "D", "Y"),
]
ORDERS = [
    (1, "P1", "2024-01-05", 2, 1000, "Seoul", "done"),
    (2, "P1", "bad", None, 500, "Seoul", "done"),
    (3, "P2", "2024-02-01", 1, 300, "Busan", "done"),
    (4, "P3", "2024-02-02", 1, 200, "Busan", "sent"),
    (5, "P9", "2024-02-03", 1, 900, "Seoul", "done"),
    (6, None, "2024-04-01", 3, None, "Seoul", "sent"),
    (7, "P1", "2024-04-02", 1, 700, None, "done"),
]


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame(PRODUCTS, "product_id string, product_name string, category string, "
                                               "brand string, supplier string")
    orders = spark.createDataFrame(
        [(o, None, p, d, q, None if a is None else Decimal(a), r, s) for o, p, d, q, a, r, s in ORDERS],
        "order_id long, customer_id long, product_id string, order_date string, quantity long, "
        "amount decimal(18,2), region string, status string")
    return orders, products


@pytest.fixture(scope="module")
def selected(tables):
    return filter_sales(prepare_sales(*tables))


def test_merge_summary_counts_rows_and_names(tables):
    summary = reports.merge_summary(prepare_sales(*tables)).first()
    assert (summary.row_count, summary.product_names) == (8, 4)


def test_kpis_of_default_selection(selected):
    k = reports.sales_kpis(selected).first()
    assert (k.total_amount, k.order_count, k.mean_amount, k.total_quantity) == (Decimal("2200.00"), 6, 440.0, 8)


def test_dashboard_groups_agree_with_row_reports(tables):
    sales = prepare_sales(*tables)
    groups = dashboard_groups(sales)
    assert groups_kpis(groups).first() == reports.sales_kpis(filter_sales(sales)).first()
    assert groups_summary(groups).first() == reports.merge_summary(sales).first()
    assert sorted(groups_products(groups).collect()) == sorted(reports.product_sales(filter_sales(sales)).collect())


def test_months_keep_nat_last(selected):
    got = [(r.month, r.sales) for r in reports.monthly_sales(selected).collect()]
    assert got == [("2024-01", Decimal("1000.00")), ("2024-02", Decimal("700.00")),
                   ("2024-04", Decimal("0.00")), ("NaT", Decimal("500.00"))]


def test_product_report_shares_of_product_total(selected):
    got = [(r.rank, r.product_name, r.brand, r.order_count, r.share_text)
           for r in reports.product_report(reports.product_sales(selected)).collect()]
    assert got == [(1, "Tea", "A", 1, "78.9%"), (2, "Pen", "B", 1, "10.5%"), (3, "Pen", "C", 1, "10.5%"),
                   (4, "Misc", "D", 1, "0.0%")]


def test_empty_selection_selects_nothing(tables, selected):
    sales = prepare_sales(*tables)
    assert filter_sales(sales, categories=[]).count() == 0
    assert has_sales(filter_sales(sales, categories=[])).first().has_rows is False
    assert has_sales(selected).first().has_rows is True
    k = reports.sales_kpis(filter_sales(sales, categories=[])).first()
    assert (k.total_amount, k.order_count, k.mean_amount, k.total_quantity) == (Decimal("0.00"), 0, None, 0)


def test_dashboard_stops_on_empty_selection(spark, sf001):
    from danbi.plans.dashboard import sales_dashboard
    with pytest.raises(EmptySelection):
        sales_dashboard(spark, sf001, categories=["no such category"])


def test_key_types_must_agree(spark, tables):
    orders, products = tables
    with pytest.raises(TypeError):
        enrich_orders(orders.withColumn("product_id", orders.order_id), products)


def test_shared_columns_get_suffixes(tables):
    orders, products = tables
    merged = enrich_orders(orders, products.withColumn("region", products.brand))
    assert "region_x" in merged.columns and "region_y" in merged.columns


def test_missing_columns_are_named(spark, tables):
    orders, products = tables
    with pytest.raises(MissingColumns, match="amount, status"):
        conform_orders(orders.drop("amount", "status"))
    with pytest.raises(MissingColumns, match="supplier"):
        conform_products(products.drop("supplier"))
    with pytest.raises(MissingColumns):
        prepare_sales(orders.drop("region"), products)


def test_korean_headers_are_accepted(spark, tables):
    orders, products = tables
    korean = orders.withColumnsRenamed({"product_id": "상품ID", "order_date": "주문날짜", "region": "지역",
                                        "amount": "결제금액(원)", "quantity": "주문수량(EA)", "status": "배송상태"})
    assert conform_orders(korean).count() == len(ORDERS)


def test_top_brands_tie_at_the_cut(spark):
    rows = [(f"B{i:02d}", "c", "r", "s", Decimal(100)) for i in range(11)] + [("Z", "c", "r", "s", Decimal(500))]
    df = spark.createDataFrame(rows, "brand string, category string, region string, status string, "
                                     "amount decimal(18,2)")
    got = [r.brand for r in reports.top_brands(df).collect()]
    assert got == ["B08", "B07", "B06", "B05", "B04", "B03", "B02", "B01", "B00", "Z"]


def test_rank_is_global_across_partitions(spark):
    import random
    rng = random.Random(5)
    rows = [(f"n{i % 37}", f"c{i % 5}", f"b{i % 3}", f"s{i}", Decimal(rng.randint(0, 50)), i, i) for i in range(500)]
    df = spark.createDataFrame(rows, "product_name string, category string, brand string, supplier string, "
                                     "sales decimal(38,2), order_count long, total_quantity long").repartition(7)
    got = [(r.rank, r.supplier) for r in reports.product_rank(df).collect()]
    want = sorted(rows, key=lambda r: (-r[4], r[0], r[1], r[2], r[3]))
    assert got == [(i + 1, r[3]) for i, r in enumerate(want)]


def test_date_forms(spark):
    from danbi.functions.dates import order_month, parse_order_date
    texts = [" 2024-01-05 ", "20240105", "2024/01/05", "2024.01.05", "2024-01-05T10:11:12", "2024-01-05 10:11:12",
             "2024-02-30", "미정", "", None, "0000-00-00", "13/45/2024", "2024-01-05 10:11"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = {r.d: (r.ts, r.m) for r in df.select("d", parse_order_date("d").alias("ts"),
                                                order_month(parse_order_date("d")).alias("m")).collect()}
    assert got[" 2024-01-05 "][1] == got["20240105"][1] == "2024-01"
    assert str(got["2024-01-05T10:11:12"][0]) == "2024-01-05 10:11:12"
    spaced = [f"{c}2024-01-05{c}" for c in "\t\n\r\u00a0\u3000"]
    df = spark.createDataFrame([(t,) for t in spaced], "d string")
    assert {str(r.ts) for r in df.select(parse_order_date("d").alias("ts")).collect()} == {"2024-01-05 00:00:00"}
    for bad in ("2024-02-30", "미정", "", None, "0000-00-00", "13/45/2024", "2024-01-05 10:11"):
        assert got[bad] == (None, "NaT")


def test_shuffle_join_path_matches_broadcast(spark, sf001):
    from danbi.sources.tables import read_table
    orders = read_table(spark, sf001, "order_lines")
    products = read_table(spark, sf001, "product_master")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich_orders(orders, products)
        plan = shuffled._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        shuffled_rows = shuffled.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    broadcast_rows = enrich_orders(orders, products).collect()
    want = sorted(map(tuple, broadcast_rows), key=repr)
    assert sorted(map(tuple, shuffled_rows), key=repr) == want


def test_rank_keeps_every_row_of_a_tiny_input(spark):
    from danbi.operators.reports import rank_rows
    # Fewer rows than shuffle partitions: adaptive execution coalesces partitions.
    df = spark.createDataFrame([(i, 100 - i) for i in range(6)], "a long, b long")
    for _ in range(3):
        ranked = rank_rows(df, [F.asc("b")])
        assert sorted((r.a, r["rank"]) for r in ranked.collect()) == [(i, 6 - i) for i in range(6)]
