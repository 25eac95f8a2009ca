"""Tables written by the dashboard and panel jobs equal the single-report jobs."""

from __future__ import annotations

import pytest

from danbi.plans import dashboard, sales
from danbi.session import run_folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dashboard_tables(spark, sf001):
    out = run_folder(spark, "test-dashboard-tables")
    dashboard.sales_dashboard(spark, sf001, out_dir=out)

    def read(name):
        return spark.read.parquet(f"{out}/{name}")

    assert _rows(read("merge_summary")) == _rows(sales.merge_summary(spark, sf001))
    assert _rows(read("filter_options")) == _rows(sales.filter_options(spark, sf001))
    assert _rows(read("kpis")) == _rows(sales.sales_kpis(spark, sf001))
    assert _rows(read("category")) == _rows(sales.sales_by_category(spark, sf001))
    assert _rows(read("region")) == _rows(sales.region_share(spark, sf001))
    assert _rows(read("month")) == _rows(sales.monthly_sales(spark, sf001))
    assert _rows(read("brand_top10")) == _rows(sales.top_brands(spark, sf001))
    assert _rows(read("status_category")) == _rows(sales.sales_by_status_category(spark, sf001))
    assert _rows(read("product")) == _rows(sales.product_sales(spark, sf001))
    assert _rows(read("product_report")) == _rows(sales.product_report(spark, sf001))


def test_dashboard_with_a_selection(spark, sf001):
    picks = {"categories": ["식품", "뷰티"], "regions": ["서울", "부산 "]}
    out = run_folder(spark, "test-dashboard-selection")
    dashboard.sales_dashboard(spark, sf001, out_dir=out, **picks)
    assert _rows(spark.read.parquet(f"{out}/kpis")) == _rows(sales.sales_kpis(spark, sf001, **picks))
    assert _rows(spark.read.parquet(f"{out}/product_report")) == _rows(sales.product_report(spark, sf001, **picks))
    # The summary and options always come from all merged rows.
    assert _rows(spark.read.parquet(f"{out}/filter_options")) == _rows(sales.filter_options(spark, sf001))


def test_write_jobs_never_replace_an_existing_path(spark, tiny):
    out = run_folder(spark, "test-no-overwrite")
    first = sales.prepare_sales_table(spark, tiny, out_dir=out).count()
    with pytest.raises(Exception, match="(?i)already exists"):
        sales.prepare_sales_table(spark, tiny, out_dir=out)
    assert spark.read.parquet(out).count() == first
