"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from danbi.session import run_folder, ship_package


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so the loss
    of an executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply a function to the Arrow batches of ``df``; ``make`` builds it once per task."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            if batch.num_rows:
                yield apply(batch)

    return df.mapInArrow(run, schema)


def map_stream(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to each partition's stream of Arrow batches, for work that goes on from one batch to the next."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def utf8(column: str | Column) -> Column:
    """The UTF-8 bytes of a text column, empty for null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def fold(column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def share(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``; all of them if there are fewer.

    The choice depends on the key alone, so a rerun picks the same rows. The
    row limit is held because the hash spreads distinct keys evenly.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("share"), F.col(key)), F.lit(1_000_000)) < int(1e6 * rows / total))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
