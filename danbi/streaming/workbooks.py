"""Order-workbook ingestion as uploads arrive, with the batch job's result.

Each micro-batch of the upload stream is ingested by the batch job's own
attempt logic, which skips uploads already recorded as done; so a replayed
micro-batch, a restart, or a duplicate arriving in another batch than its
original, before or after it, all end with the rows of one uninterrupted batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from danbi.plans.workbooks import ORDERS, ingest_batch, ingested_rows


def upload_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                  files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def stream_workbook_ingest(uploads: DataFrame, out_dir: str, kind: str = ORDERS) -> DataFrame:
    """Ingest every available upload micro-batch; return the ingested rows."""

    def ingest(batch: DataFrame, epoch: int) -> None:
        ingest_batch(batch.sparkSession, batch, out_dir, kind)

    query = (uploads.writeStream
             .option("checkpointLocation", f"{out_dir}/_stream_checkpoint")
             .foreachBatch(ingest)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return ingested_rows(uploads.sparkSession, out_dir, kind)
