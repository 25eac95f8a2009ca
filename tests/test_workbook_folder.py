"""Folders of workbooks read as a data source, against the decoder of stored uploads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from danbi.session import run_folder
from danbi.sources.workbook_folder import read_workbook_folder, register_workbook_source
from danbi.sources.workbooks import decode_workbooks, read_workbook_files
from tests.xlsx_fixtures import ORDER_HEADER, build_xlsx, table


@pytest.fixture
def folder(spark) -> str:
    """Invented workbooks in a folder whose name needs quoting in a URI."""
    made = run_folder(spark, "test 주문 100%")
    local = made.removeprefix("file:")
    os.makedirs(f"{local}/older.xlsx")
    orders = [[101 + i, 7, f"SKU-{i}", "2024-01-05", 2, 1000, "서울", None] for i in range(3)]
    files = {f"주문 {i}.xlsx": build_xlsx(table(ORDER_HEADER, orders[:i])) for i in range(4)}
    files |= {"cut.xlsx": files["주문 3.xlsx"][:200], "empty.xlsx": b"", "_half-written.xlsx": files["주문 3.xlsx"], "notes.txt": b"made-up text"}
    for name, data in files.items():
        with open(f"{local}/{name}", "wb") as file:
            file.write(data)
    return made


def test_same_cells_as_decoded_uploads(spark, folder):
    expected = decode_workbooks(read_workbook_files(spark, folder), files_per_task=None)
    cells = read_workbook_folder(spark, folder)
    assert cells.dtypes == expected.dtypes
    assert sorted(cells.collect(), key=repr) == sorted(expected.collect(), key=repr)
    assert {r.file_name for r in cells.collect()} == {f"주문 {i}.xlsx" for i in (1, 2, 3)}


def test_one_partition_for_each_file_and_no_shuffle(spark, folder):
    cells = read_workbook_folder(spark, folder)
    assert cells.rdd.getNumPartitions() == 6
    assert read_workbook_folder(spark, folder, files_per_task=4).rdd.getNumPartitions() == 2
    assert "Exchange" not in cells._jdf.queryExecution().executedPlan().toString()


def test_states_of_unreadable_files(spark, folder):
    register_workbook_source(spark)
    states = spark.read.format("workbook").load(folder).where("sheet_row = 0")
    assert {r.file_name for r in states.where("kind = 'unreadable'").collect()} == {"cut.xlsx", "empty.xlsx"}
    assert states.where(F.length("content_hash") == 64).count() == 6


def test_folder_without_workbooks(spark, folder):
    assert read_workbook_folder(spark, folder, pattern="*.xlsm").collect() == []
    with pytest.raises(Exception, match="(?i)no such|not exist|not found|filesPerTask|cannot"):
        read_workbook_folder(spark, f"{folder}/absent").collect()
