"""Builds small .xlsx workbooks for tests: shared or inline strings, date
styles, the 1904 date system and a first sheet stored under another part name.
All workbook contents here are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

DATE_STYLE = 1        # built-in format 14 (short date)
DATETIME_STYLE = 2    # custom format 164 "yyyy-mm-dd hh:mm"
PLAIN_STYLE = 0


def _col_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def build_xlsx(rows, *, shared: bool = True, date1904: bool = False, first_sheet_part: str = "sheet1.xml",
               extra_sheet: bool = False) -> bytes:
    """``rows``: {row_number: {col_number: value}}; a value is str, int, float,
    ("date", serial) or ("datetime", serial)."""
    strings: list[str] = []

    def sst(text: str) -> int:
        if text not in strings:
            strings.append(text)
        return strings.index(text)

    sheet_rows = []
    for r in sorted(rows):
        cells = []
        for c in sorted(rows[r]):
            ref = f"{_col_letters(c)}{r}"
            v = rows[r][c]
            if isinstance(v, tuple):
                style = DATE_STYLE if v[0] == "date" else DATETIME_STYLE
                cells.append(f'<c r="{ref}" s="{style}"><v>{v[1]}</v></c>')
            elif isinstance(v, str):
                if shared:
                    cells.append(f'<c r="{ref}" t="s"><v>{sst(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    other = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>'
    sheets = '<sheet name="Sheet1" sheetId="1" r:id="rId1"/>' + ('<sheet name="Other" sheetId="2" r:id="rId4"/>' if extra_sheet else "")
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    workbook = (f'<?xml version="1.0" encoding="UTF-8"?><workbook {ns} '
                f'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">{pr}<sheets>{sheets}</sheets></workbook>')
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    other_part = "sheet1.xml" if first_sheet_part != "sheet1.xml" else "sheet9.xml"
    rels = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/{first_sheet_part}"/>'
            f'<Relationship Id="rId2" Type="{rel}/styles" Target="styles.xml"/>'
            + (f'<Relationship Id="rId3" Type="{rel}/sharedStrings" Target="sharedStrings.xml"/>' if shared else "")
            + (f'<Relationship Id="rId4" Type="{rel}/worksheet" Target="worksheets/{other_part}"/>' if extra_sheet else "")
            + "</Relationships>")
    styles = (f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {ns}><numFmts count="1">'
              '<numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/></numFmts><cellXfs count="3">'
              '<xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="164" applyNumberFormat="1"/>'
              '</cellXfs></styleSheet>')
    sst_xml = (f'<?xml version="1.0" encoding="UTF-8"?><sst {ns} count="{len(strings)}" uniqueCount="{len(strings)}">'
               + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr(f"xl/worksheets/{first_sheet_part}", sheet)
        if extra_sheet:
            z.writestr(f"xl/worksheets/{other_part}", other)
        if shared:
            z.writestr("xl/sharedStrings.xml", sst_xml)
    return buffer.getvalue()


ORDER_HEADER = ["주문ID", "고객ID", "상품ID", "주문일자", "주문수량(EA)", "결제금액(원)", "배송지역", "배송상태"]


def table(header, data_rows, start_row: int = 2):
    """Rows dict from a header list and data rows (None leaves a cell empty)."""
    rows = {1: {i + 1: h for i, h in enumerate(header) if h is not None}}
    for offset, values in enumerate(data_rows):
        cells = {i + 1: v for i, v in enumerate(values) if v is not None}
        if cells:
            rows[start_row + offset] = cells
    return rows
