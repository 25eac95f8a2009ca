"""Workbook decoding and ingestion, checked as exact round trips of workbooks built here."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from danbi.sources.workbooks import decode_workbooks
from danbi.sources.xlsx import UnreadableWorkbook, plain_number, read_first_sheet, serial_to_text
from tests.xlsx_fixtures import ORDER_HEADER, build_xlsx, table

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)

# Order workbook A: shared strings, a date-styled and a datetime-styled cell,
# a text amount with separators, an empty cell and an empty row.
BOOK_A = build_xlsx(table(ORDER_HEADER, [
    [101, 7, "SKU-1", "2024-01-05", 2, 1000, "서울", "배송완료"],
    [102, 8, "SKU-2", ("date", 45292), 1, "1,500", "부산 ", None],
    [],
    [103, None, "SKU-3", ("datetime", 45292.5), 2.5, 99.95, "서울", "취소"],
]))
# Order workbook B: inline strings, 1904 dates, aliases, headers in another
# order with a leading blank, an extra column, first sheet stored as sheet2.
BOOK_B = build_xlsx(table([" 상품ID", "주문ID", "주문날짜", "주문수량(EA)", "결제금액(원)", "지역", "배송상태", "비고"], [
    ["SKU-9", 201, ("date", 43830), 3, 300, "경기", "배송중", "메모"],
    [None, None, None, None, None, None, None, "메모만"],
]), shared=False, date1904=True, first_sheet_part="sheet2.xml", extra_sheet=True)
# Lacks 배송상태 and 결제금액(원).
BOOK_MISSING = build_xlsx(table(["주문ID", "상품ID", "주문일자", "주문수량(EA)", "배송지역"], [[1, "SKU", "2024-01-01", 1, "서울"]]))
BOOK_PRODUCTS = build_xlsx(table(["상품ID", "상품명", "카테고리", "브랜드", "단가(원)", "공급사", "재고수량(EA)"], [
    ["SKU-1", "차 ", "식품", "A", 1200.5, "X", 10],
    [12345, "컵", "생활용품", "B", "1,000", None, 2.5],
]))
CSV_AS_XLS = "주문ID,상품ID\n1,SKU\n".encode("utf-8")  # made-up CSV bytes under an .xls name
TRUNCATED = BOOK_A[: len(BOOK_A) // 2]


def _uploads(spark):
    rows = [
        (1, "a.xlsx", "orders", T0, BOOK_A),
        (2, "b.xlsx", "orders", T0 + dt.timedelta(hours=1), BOOK_B),
        (3, "missing.xlsx", "orders", T0 + dt.timedelta(hours=2), BOOK_MISSING),
        (4, "fake.xls", "orders", T0 + dt.timedelta(hours=3), CSV_AS_XLS),
        (5, "cut.xlsx", "orders", T0 + dt.timedelta(hours=4), TRUNCATED),
        (6, "a-again.xlsx", "orders", T0 + dt.timedelta(hours=5), BOOK_A),
        (7, "p.xlsx", "products", T0 + dt.timedelta(hours=6), BOOK_PRODUCTS),
        (8, "p-again.xlsx", "products", T0 + dt.timedelta(hours=7), BOOK_PRODUCTS),
    ]
    return spark.createDataFrame(rows, "upload_id long, file_name string, kind string, uploaded_at timestamp, content binary")


EXPECTED_ORDERS = {
    (1, 2): (101, 7, "SKU-1", "2024-01-05", 2, Decimal("1000.00"), "서울", "배송완료", "a.xlsx"),
    (1, 3): (102, 8, "SKU-2", "2024-01-01 00:00:00", 1, Decimal("1500.00"), "부산 ", None, "a.xlsx"),
    (1, 5): (103, None, "SKU-3", "2024-01-01 12:00:00", None, Decimal("99.95"), "서울", "취소", "a.xlsx"),
    (2, 2): (201, None, "SKU-9", "2024-01-01 00:00:00", 3, Decimal("300.00"), "경기", "배송중", "b.xlsx"),
    (2, 3): (None, None, None, None, None, None, None, None, "b.xlsx"),
}


def _order_map(df):
    return {(r.upload_id, r.sheet_row): (r.order_id, r.customer_id, r.product_id, r.order_date, r.quantity,
                                         r.amount, r.region, r.status, r.source_file) for r in df.collect()}


def test_cell_helpers():
    assert plain_number("113800") == "113800"
    assert plain_number("1.5E-3") == "0.0015"
    assert plain_number("3.10") == "3.1"
    assert serial_to_text(45292, False) == "2024-01-01 00:00:00"
    assert serial_to_text(45292.5, False) == "2024-01-01 12:00:00"
    assert serial_to_text(43830, True) == "2024-01-01 00:00:00"
    with pytest.raises(UnreadableWorkbook):
        read_first_sheet(CSV_AS_XLS)
    with pytest.raises(UnreadableWorkbook):
        read_first_sheet(TRUNCATED)


def test_decode_first_sheet_cells(spark):
    cells = decode_workbooks(_uploads(spark).where("upload_id = 2"))
    got = {(r.sheet_row, r.col): (r.header, r.value) for r in cells.collect()}
    assert got[(2, 1)] == (" 상품ID", "SKU-9")
    assert got[(2, 3)] == ("주문날짜", "2024-01-01 00:00:00")
    assert got[(3, 8)] == ("비고", "메모만")
    assert (3, 1) not in got
    assert all(row > 1 for row, _ in got)


def test_each_file_is_decoded_by_one_task_holding_no_other(spark):
    from danbi.sources.workbooks import decode_cells

    cells = decode_cells(_uploads(spark), files_per_task=1).withColumn("_task", F.spark_partition_id())
    per_task = cells.groupBy("_task").agg(F.countDistinct("upload_id").alias("files")).collect()
    per_file = cells.groupBy("upload_id").agg(F.countDistinct("_task").alias("tasks")).collect()
    assert all(r.files == 1 for r in per_task)
    assert all(r.tasks == 1 for r in per_file)
