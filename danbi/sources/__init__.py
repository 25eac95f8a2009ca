"""Scans: Parquet tables, stored forecast documents and uploaded workbooks."""
from danbi.sources.tables import read_table
from danbi.sources.workbook_folder import read_workbook_folder, register_workbook_source
from danbi.sources.workbooks import decode_workbooks, read_workbook_files

__all__ = [ "read_table", "read_workbook_files", "read_workbook_folder", "register_workbook_source"]
