"""An append-only changelog sink for streaming aggregations.

Each micro-batch of an ``update``-mode aggregation writes the groups it
changed to a new folder, then records the folder in a log; reading takes the
latest recorded version of every key. A replayed micro-batch (after a stop)
writes a fresh folder, and the reader's pick by (epoch, write time) keeps
exactly one version, so results never count a group twice and nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


LOG_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


def changelog_writer(sink_dir: str):
    """A ``foreachBatch`` function appending each batch's changed groups."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        folder = f"e{epoch}-{uuid.uuid4().hex}"
        batch.withColumn("_folder", F.lit(folder)).write.parquet(f"{sink_dir}/changes/{folder}")
        log = spark.createDataFrame([(int(epoch), folder)], "epoch long, folder string")
        log.select("epoch", "folder", F.current_timestamp().alias("written_at")).write.mode("append").parquet(
            f"{sink_dir}/_log")

    return write


def read_changelog(spark: SparkSession, sink_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest version of every key (the whole row when ``keys`` is empty)."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{sink_dir}/_log")
    stored = T.StructType(list(schema.fields) + [T.StructField("_folder", T.StringType())])
    changes = (spark.read.schema(stored).option("recursiveFileLookup", "true")
               .parquet(f"{sink_dir}/changes"))
    recorded = changes.join(log.withColumnRenamed("folder", "_folder"), "_folder")
    version = F.struct(F.col("epoch"), F.col("written_at"), F.col("_folder"))
    if keys:
        latest = recorded.groupBy(*keys).agg(F.max(version).alias("_latest"))
        picked = recorded.join(latest, keys).where(version == F.col("_latest"))
    else:
        top = recorded.agg(F.max(version).alias("_latest"))
        picked = recorded.crossJoin(top).where(version == F.col("_latest"))
    return picked.select(*schema.names)
