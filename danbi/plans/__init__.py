"""Jobs over a tables folder: each takes a session and the folder and returns a DataFrame.

The folder holds one Parquet table per name (``order_lines``,
``product_master``, ``workbook_uploads``, ``forecast_docs``, ``places``).
Jobs that write tables put them under the session's checkpoint folder, in a
new folder per run, or under a caller's ``out_dir``. They never overwrite: a
write into a path that already exists fails instead of replacing it.
"""
