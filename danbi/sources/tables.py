"""Parquet tables of a tables folder, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILE_LIMIT = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of ``<tables_dir>/<name>.parquet``; Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_by_month(moved: DataFrame, placed: DataFrame, path: str) -> None:
    """Write both tables' rows into one folder per month.

    Rows of ``moved`` meet by month in files of a sensible size, whatever the number of tasks before. Those
    of ``placed`` are written where they are. A task keeps a file open for each of its months, so nothing
    is sorted unless it has more than ``OPEN_FILES``.
    """
    conf = moved.sparkSession.conf
    before = conf.get(FILE_LIMIT)
    conf.set(FILE_LIMIT, OPEN_FILES)
    try:
        moved.hint("rebalance", "month").unionByName(placed).write.partitionBy("month").parquet(path)
    finally:
        conf.set(FILE_LIMIT, before)
