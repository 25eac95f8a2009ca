"""Approximate and sampled queries against exact answers, and the shape of key plans."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from danbi.operators.approx import approx_top_brands, selection_figures, summarise_selections
from danbi.operators.sales import filter_sales
from danbi.plans import dashboard, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_merge_summary_within_five_percent(spark, sf001):
    exact = sales.merge_summary(spark, sf001).first()
    approx = sales.approx_merge_summary(spark, sf001).first()
    assert approx.row_count == exact.row_count
    assert abs(approx.product_names_est - exact.product_names) <= 0.05 * exact.product_names


def test_approx_top_brands_bounds(spark, sf001):
    exact = {r.brand: float(r.sales) for r in
             sales.reports.sales_by(sales.selected_rows(spark, sf001), "brand").collect()}
    got = {r.brand: r.sales_est for r in sales.approx_top_brands(spark, sf001).collect()}
    assert len(got) == min(10, len(exact))
    s10 = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    for brand, est in got.items():
        assert abs(est - exact[brand]) <= 0.01 * abs(exact[brand])
        assert exact[brand] >= 0.99 * s10
    for brand, value in exact.items():
        if value > 1.01 * s10:
            assert brand in got


@pytest.mark.parametrize("kind", ["steep", "flat", "returns", "few"])
def test_top_brands_of_many(spark, kind):
    pick = random.Random(kind)
    brands = 7 if kind == "few" else 20_000
    sold = {f"brand {i}": [1e6 / (i + 1) if kind == "steep" else -5.0 if kind == "few" else 100.0 + i % 3] for i in range(brands)}
    if kind == "returns":  # what sells most comes back
        for i in range(50):
            sold[f"brand {i}"] += [1e7 + i, -1e7]
    rows = [(brand, amount) for brand, amounts in sold.items() for amount in amounts] + [(None, 1e9), ("brand 0", None)]
    pick.shuffle(rows)
    found = approx_top_brands(spark.createDataFrame(rows, "brand string, amount double")).collect()
    exact = {brand: sum(amounts) for brand, amounts in sold.items()}
    wanted = sorted(exact, key=lambda b: (-exact[b], b))[:10]
    assert [r.brand for r in found] == wanted[::-1]
    assert all(math.isclose(r.sales_est, exact[r.brand], rel_tol=1e-6) for r in found)


def check_figures(row, selected):
    amounts = sorted(float(r.amount) for r in selected.select("amount").collect() if r.amount is not None)
    assert row.row_count == selected.count()
    for p in (25, 50, 75, 95):
        value = row[f"p{p}"]
        assert (value is None) == (not amounts)
        if amounts:
            assert sum(a < value for a in amounts) <= (p + 1) / 100 * len(amounts)
            assert sum(a > value for a in amounts) <= (101 - p) / 100 * len(amounts)
    names = selected.select("product_name").dropna().distinct().count()
    assert abs(row.product_names_est - names) <= 0.05 * names


def test_figures_of_selections_from_the_stored_summary(spark, sf001):
    rows = sales.sales_rows(spark, sf001).cache()
    found = {(r.dimension, r.value): r for r in dashboard.selection_percentiles(spark, sf001).collect()}
    values = {(c, r[0]) for c in ("category", "region", "status") for r in filter_sales(rows).select(c).distinct().collect()}
    assert set(found) == values | {("all", None)}
    check_figures(found["all", None], filter_sales(rows))
    check_figures(found["region", "서울"], filter_sales(rows, regions=["서울"]))
    check_figures(found["category", "식품"], filter_sales(rows, categories=["식품"]))
    chosen = {"categories": ["식품", "뷰티"], "regions": ["부산", "서울"], "statuses": ["반품"]}
    summary = summarise_selections(filter_sales(rows))
    check_figures(selection_figures(filter_sales(summary, **chosen)).first(), filter_sales(rows, **chosen))
    rows.unpersist()


def test_figures_without_amounts(spark):
    rows = spark.createDataFrame([("a", "b", "c", None, None)], "category string, region string, status string, amount double, product_name string")
    row = selection_figures(summarise_selections(rows)).first()
    assert tuple(row) == (1, None, None, None, None, 0.0)
    assert tuple(selection_figures(summarise_selections(rows.where(F.lit(False)))).first()) == (0, None, None, None, None, 0.0)


def test_sample_is_a_sub_multiset_of_the_right_size(spark, sf001):
    full = sales.sales_detail_table(spark, sf001)
    sample = sales.sampled_sales_detail(spark, sf001, fraction=0.05)
    n, total = sample.count(), full.count()
    assert abs(n - total * 0.05) <= 5 * math.sqrt(total * 0.05)
    big, small = Counter(map(tuple, full.collect())), Counter(map(tuple, sample.collect()))
    assert not small - big


def test_filters_reach_the_scan_and_products_are_broadcast(spark, sf001):
    df = sales.sales_by_category(spark, sf001, categories=["식품"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    optimized = df._jdf.queryExecution().sparkPlan().toString()
    pushed = [set(p.split(", ")) for p in re.findall(r"PushedFilters: \[([^\]]*)\]", optimized)]
    assert {"IsNotNull(category)", "EqualTo(category,식품)"} in pushed
    assert {"IsNotNull(region)", "IsNotNull(status)"} in pushed


def test_top_brands_is_a_top_k_not_a_full_sort(spark, sf001):
    plan = sales.top_brands(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_no_python_udf_in_sales_reports(spark, sf001):
    for df in (sales.product_report(spark, sf001), sales.kpi_cards(spark, sf001), sales.monthly_sales(spark, sf001)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan
