"""The latest usable forecast per place and day, kept up to date as fetches arrive.

The aggregation has no watermark, so a fetch stored days after its day still
updates that day. Its state is one small row per place and day; the sink
writes only the (place, day) groups each micro-batch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from danbi.operators.forecast import usable
from danbi.sources.forecasts import parse_forecast_docs
from danbi.streaming.sink import changelog_writer, read_changelog


def forecast_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                    files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def streaming_latest_forecasts(docs: DataFrame, sink_dir: str) -> DataFrame:
    """Run the stream over everything available; return the latest usable fetch per place and day."""
    parsed = parse_forecast_docs(docs)
    pick = F.struct(F.col("fetched_at"), F.col("doc_id"))
    latest = (parsed.groupBy("place_id", "forecast_date")
              .agg(F.count(F.lit(1)).alias("fetch_count"),
                   F.max(F.when(usable(parsed), pick)).alias("best")))
    query = (latest.writeStream.outputMode("update")
             .option("checkpointLocation", f"{sink_dir}/_checkpoint")
             .foreachBatch(changelog_writer(sink_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    current = read_changelog(docs.sparkSession, sink_dir, latest.schema, ["place_id", "forecast_date"])
    return current.where(F.col("best").isNotNull()).select(
        "place_id", "forecast_date", F.col("best.doc_id").alias("doc_id"),
        F.col("best.fetched_at").alias("fetched_at"), "fetch_count")
