"""Workbooks that are valid but unusual, or broken in one cell."""

from __future__ import annotations

import io
import re
import zipfile

import pytest

from danbi.sources.xlsx import UnreadableWorkbook, read_first_sheet
from tests.xlsx_fixtures import build_xlsx, table


def edited(data: bytes, change) -> bytes:
    """The workbook with its sheet's XML changed."""
    source, target = zipfile.ZipFile(io.BytesIO(data)), io.BytesIO()
    with zipfile.ZipFile(target, "w") as archive:
        for name in source.namelist():
            content = source.read(name)
            archive.writestr(name, change(content.decode()) if "worksheets/" in name else content)
    return target.getvalue()


@pytest.fixture
def workbook() -> bytes:
    return build_xlsx(table(["상품ID", "단가(원)"], [["SKU-1", 1000], ["SKU-2", 2000]]))


def test_cells_without_references_are_counted(workbook):
    plain = edited(workbook, lambda xml: re.sub(r'(<(?:\w+:)?(?:row|c)\b[^>]*?) r="[^"]*"', r"\1", xml))
    assert plain != workbook
    assert read_first_sheet(plain) == read_first_sheet(workbook)


def test_a_number_beyond_any_spreadsheet_stays_text(workbook):
    cells = read_first_sheet(edited(workbook, lambda xml: xml.replace(">1000<", ">1E5000<")))
    assert "1E5000" in {value for _, _, value, _ in cells}


def test_any_fault_in_a_file_makes_it_unreadable(workbook):
    with pytest.raises(UnreadableWorkbook):
        read_first_sheet(edited(workbook, lambda xml: re.sub(r'<((?:\w+:)?row)\b[^>]*', r'<\1 r="x"', xml)))
