"""Uploaded workbooks decoded into header-labelled cells on the executors.

Spark has no spreadsheet source, so the bytes column of the upload table is
decoded by ``mapInArrow``: each Arrow batch carries whole files (a workbook
cannot be split), and each file is decoded in exactly one task. The output is
long: one row per non-empty cell, plus one status row per file, so that
header checks, typing and pivoting stay in Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danbi.operators.joins import null_safe_join
from danbi.operators.reports import rank_rows
from danbi.session import ship_package
from danbi.sources.xlsx import UnreadableWorkbook, read_first_sheet

# Cell rows carry sheet_row >= 1; the status row of a file carries
# sheet_row 0, kind 'readable' or 'unreadable' (value holds the cause) and
# the SHA-256 of the bytes, so the bytes are read once for both.
STATUS_ROW = 0
READABLE = "readable"
UNREADABLE = "unreadable"

CELL_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("header", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("content_hash", T.StringType()),
])


def decoded(name: str | None, content: bytes | None, **ids):
    """Status and cell rows of one file as an Arrow batch whose first columns hold ``ids``, the file's own names."""
    import hashlib

    import pyarrow as pa

    data = content or b""
    digest = hashlib.sha256(data).hexdigest()
    try:
        cells = read_first_sheet(data)
    except UnreadableWorkbook as exc:
        rows = [(STATUS_ROW, 0, None, str(exc), UNREADABLE, digest)]
    else:
        headers = {col: value for row, col, value, _ in cells if row == 1}
        rows = [(STATUS_ROW, 0, None, None, READABLE, digest)]
        rows += [(row, col, headers.get(col), value, kind, None) for row, col, value, kind in cells]
    columns = {field: pa.array([value] * len(rows), pa.string() if isinstance(value, str) else pa.int64()) for field, value in ids.items()}
    columns["file_name"] = pa.array([name] * len(rows), pa.string())
    types = {"sheet_row": pa.int32(), "col": pa.int32(), "header": pa.string(), "value": pa.string(), "kind": pa.string(), "content_hash": pa.string()}
    for (field, of_type), values in zip(types.items(), zip(*rows)):
        columns[field] = pa.array(values, of_type)
    return pa.RecordBatch.from_pydict(columns)


def _decode_batches(batches):
    for batch in batches:
        for upload in batch.to_pylist():
            yield decoded(upload["file_name"], upload["content"], upload_id=upload["upload_id"])


def decode_cells(uploads: DataFrame, files_per_task: int | None = None) -> DataFrame:
    """Status and cell rows of every upload (columns ``upload_id``, ``file_name``, ``content``).

    ``files_per_task`` spreads the files over ``ceil(n / files_per_task)``
    partitions by ``upload_id``: about that many in each, or exactly one if it
    is 1. By default the input partitioning is kept. Each file is decoded inside one task and its cells are emitted as
    one Arrow batch; ``spark.sql.execution.arrow.maxBytesPerBatch`` bounds the
    bytes of files handed to the Python worker at once.
    """
    ship_package(uploads.sparkSession)
    files = uploads.select("upload_id", "file_name", "content")
    if files_per_task == 1:
        # Numbered ids, without the bytes, name each file's own partition.
        ids = rank_rows(files.select("upload_id").distinct(), [F.asc("upload_id")], "_place")
        numbered = null_safe_join(files, ids.withColumnRenamed("upload_id", "_id"), "upload_id", "_id", "inner")
        files = numbered.repartitionById(max(1, ids.count()), F.col("_place") - 1).select(*files.columns)
    elif files_per_task:
        files = files.repartition(max(1, math.ceil(files.count() / files_per_task)), "upload_id")
    return files.mapInArrow(_decode_batches, CELL_SCHEMA)


def decode_workbooks(uploads: DataFrame, files_per_task: int | None = 1) -> DataFrame:
    """One row per non-empty cell below the header row of each readable upload."""
    cells = decode_cells(uploads, files_per_task)
    return cells.where(F.col("sheet_row") > 1).select(
        "upload_id", "file_name", "sheet_row", "col", "header", "value")


def read_workbook_files(spark, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Workbook files of a folder as an upload table: upload_id, file_name, uploaded_at, content.

    ``binaryFile`` lists and reads the files on the executors; the upload id
    is a 64-bit hash of the path, and the file's modification time stands in
    for the upload time. The result feeds ``decode_workbooks`` or the
    ingestion jobs like the stored upload table does.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select(
        F.xxhash64("path").alias("upload_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        "content",
    )
