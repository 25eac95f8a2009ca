"""Cell reader for the first sheet of an Office Open XML workbook (.xlsx).

A small per-file helper run inside Spark tasks: the workbook is a zip of XML
parts, so it is read with ``zipfile`` and ``xml.etree`` only. It returns the
non-empty cells of the first sheet in the workbook's sheet list, with text as
written (shared or inline strings), numbers as plain decimal text and
date-styled numbers as ``yyyy-MM-dd HH:mm:ss`` under the workbook's 1900 or
1904 date system.
"""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30,
# plus the East Asian date formats 27-36 and 50-58).
BUILTIN_DATE_FORMATS = frozenset(list(range(14, 23)) + list(range(27, 37)) + [45, 46, 47] + list(range(50, 59)))

CELL_TEXT = "text"
CELL_NUMBER = "number"
CELL_DATE = "date"
CELL_BOOL = "bool"
CELL_ERROR = "error"

_REF = re.compile(r"([A-Za-z]+)(\d+)")
_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


class UnreadableWorkbook(Exception):
    """The bytes are not a readable spreadsheet or hold no first sheet."""


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem) -> str:
    """Text of a string item: a plain <t> or rich-text runs, phonetic runs left out."""
    parts = []
    for child in elem:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            for t in child.iter(_q("t")):
                parts.append(t.text or "")
    return "".join(parts)


def _is_date_format(code: str) -> bool:
    stripped = _QUOTED.sub("", code).lower()
    return any(ch in stripped for ch in "ymdhs") and "general" not in stripped


def plain_number(text: str) -> str:
    """Plain decimal text without exponent or trailing zeros; integers have no point."""
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return text
    if not value.is_finite() or abs(value.adjusted()) > 308:  # beyond what a spreadsheet can hold
        return text
    if value == value.to_integral_value():
        return str(int(value))
    return format(value.normalize(), "f")


def serial_to_text(serial: float, date1904: bool) -> str | None:
    """A date serial as yyyy-MM-dd HH:mm:ss, rounded to the nearest second."""
    if serial < 0:
        return None
    if date1904:
        base = datetime(1904, 1, 1)
    elif serial < 60:
        # The 1900 system counts a 29 February 1900 that never was.
        base = datetime(1899, 12, 31)
    else:
        base = datetime(1899, 12, 30)
    try:
        moment = base + timedelta(seconds=round(serial * 86400))
    except OverflowError:
        return None
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _resolve(target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = []
    for piece in ("xl/" + target).split("/"):
        if piece == "..":
            if parts:
                parts.pop()
        elif piece and piece != ".":
            parts.append(piece)
    return "/".join(parts)


def read_first_sheet(data: bytes):
    """Non-empty cells ``(row, col, value, kind)`` of the first sheet.

    Raises ``UnreadableWorkbook`` when the bytes are not a readable workbook,
    whatever is wrong with them: one file never stops the others.
    """
    try:
        return _first_sheet_cells(data)
    except UnreadableWorkbook:
        raise
    except Exception as exc:
        raise UnreadableWorkbook(type(exc).__name__) from exc


def _first_sheet_cells(data: bytes):
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        workbook = ET.fromstring(archive.read("xl/workbook.xml"))
        rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    except Exception as exc:
        raise UnreadableWorkbook(type(exc).__name__) from exc

    pr = workbook.find(_q("workbookPr"))
    date1904 = pr is not None and pr.get("date1904", "").lower() in ("1", "true")
    sheets = workbook.find(_q("sheets"))
    first = None if sheets is None else sheets.find(_q("sheet"))
    if first is None:
        raise UnreadableWorkbook("no sheet")
    rid = first.get(f"{{{REL_NS}}}id")
    targets = {r.get("Id"): (r.get("Type", ""), r.get("Target", "")) for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    if rid not in targets:
        raise UnreadableWorkbook("first sheet not found")
    sheet_path = _resolve(targets[rid][1])
    shared_path = next((_resolve(t) for kind, t in targets.values() if kind.endswith("/sharedStrings")), None)
    styles_path = next((_resolve(t) for kind, t in targets.values() if kind.endswith("/styles")), None)

    try:
        shared = []
        if shared_path and shared_path in archive.namelist():
            root = ET.fromstring(archive.read(shared_path))
            shared = [_text_of(si) for si in root.iter(_q("si"))]
        date_styles = set()
        if styles_path and styles_path in archive.namelist():
            root = ET.fromstring(archive.read(styles_path))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(_q("numFmt"))}
            xfs = root.find(_q("cellXfs"))
            for index, xf in enumerate([] if xfs is None else xfs.findall(_q("xf"))):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
                    date_styles.add(index)
        sheet_xml = archive.read(sheet_path)
    except Exception as exc:
        raise UnreadableWorkbook(type(exc).__name__) from exc

    cells = []
    try:
        row_number = col = 0
        for event, elem in ET.iterparse(io.BytesIO(sheet_xml), events=("start", "end")):
            if elem.tag == _q("row"):
                # References are optional: a row or cell without one follows the last.
                if event == "start":
                    row_number, col = int(elem.get("r") or row_number + 1), 0
                else:
                    elem.clear()
                continue
            if elem.tag != _q("c") or event == "start":
                continue
            match = _REF.fullmatch(elem.get("r") or "")
            if match:
                col, row_number = _column_number(match.group(1)), int(match.group(2))
            else:
                col += 1
            cell = _cell_value(elem, shared, date_styles, date1904)
            if cell is not None:
                cells.append((row_number, col, cell[0], cell[1]))
    except ET.ParseError as exc:
        raise UnreadableWorkbook("ParseError") from exc
    return cells


def _cell_value(elem, shared, date_styles, date1904):
    kind = elem.get("t", "n")
    v = elem.find(_q("v"))
    raw = None if v is None else v.text
    if kind == "inlineStr":
        inline = elem.find(_q("is"))
        text = None if inline is None else _text_of(inline)
        return (text, CELL_TEXT) if text else None
    if raw is None or raw == "":
        return None
    if kind == "s":
        try:
            text = shared[int(raw)]
        except (ValueError, IndexError):
            return None
        return (text, CELL_TEXT) if text else None
    if kind in ("str", "d"):
        return (raw, CELL_TEXT)
    if kind == "b":
        return ("TRUE" if raw.strip() in ("1", "true") else "FALSE", CELL_BOOL)
    if kind == "e":
        return (raw, CELL_ERROR)
    style = int(elem.get("s", "0"))
    if style in date_styles:
        try:
            text = serial_to_text(float(raw), date1904)
        except ValueError:
            text = None
        if text is not None:
            return (text, CELL_DATE)
    return (plain_number(raw), CELL_NUMBER)
