"""The dashboard built from uploaded workbooks. All workbook contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from danbi.plans import dashboard
from danbi.session import run_folder
from tests.xlsx_fixtures import ORDER_HEADER, build_xlsx, table

START = dt.datetime(2024, 1, 1, 9)
PRODUCT_HEADER = ["상품ID", "상품명", "카테고리", "브랜드", "단가(원)", "공급사", "재고수량(EA)"]
ORDERS = build_xlsx(table(ORDER_HEADER, [
    [1, 7, "A", "2024-01-05", 1, 100, "서울", "배송완료"],
    [2, 7, "B", "2024-02-05", 1, 20, "부산", "배송중"],
    [3, 7, "unknown", "2024-02-05", 1, 5, "부산", "배송중"],
]))
OLD_PRODUCTS = build_xlsx(table(PRODUCT_HEADER, [["A", "차", "옛날", "old", 1, "X", 1], ["B", "컵", "생활", "b", 1, "X", 1]]))
# Lists A twice, so its order counts twice.
NEW_PRODUCTS = build_xlsx(table(PRODUCT_HEADER, [["A", "차", "식품", "a", 1, "X", 1], ["A", "녹차", "식품", "a", 1, "X", 1]]))


def uploaded(spark, *books) -> str:
    """A tables folder with these (kind, bytes) as uploads, one an hour."""
    rows = [(i, f"{i}.xlsx", kind, START + dt.timedelta(hours=i), data) for i, (kind, data) in enumerate(books)]
    folder = run_folder(spark, "made-up-uploads")
    spark.createDataFrame(rows, "upload_id long, file_name string, kind string, uploaded_at timestamp, content binary") \
        .write.parquet(f"{folder}/workbook_uploads.parquet")
    return folder


def test_later_product_workbooks_replace_earlier_ones(spark):
    tables = uploaded(spark, ("products", OLD_PRODUCTS), ("orders", ORDERS), ("products", NEW_PRODUCTS), ("orders", ORDERS))
    rows = dashboard.workbook_dashboard(spark, tables).collect()
    sales = {(r.report, r.key1): r.sales for r in rows}
    assert {k: v for k, v in sales.items() if k[0] in ("category", "region", "month")} == {
        ("category", "식품"): Decimal(200), ("category", "생활"): Decimal(20), ("region", "서울"): Decimal(200),
        ("region", "부산"): Decimal(20), ("month", "2024-01"): Decimal(200), ("month", "2024-02"): Decimal(20)}
    assert sales["product", "녹차"] == 100


def test_both_kinds_are_needed(spark):
    with pytest.raises(dashboard.NoWorkbooks, match="products"):
        dashboard.workbook_dashboard(spark, uploaded(spark, ("orders", ORDERS), ("products", ORDERS[:99])))
