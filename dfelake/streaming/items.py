"""Keep the item table current as files land, with Structured Streaming.

Each micro-batch of landed files is flattened exactly as the batch job does
(one parse, persisted for the batch) and written with dynamic partition
overwrite under ``data_emissao=<day>/stream_batch=<id>``. A micro-batch that
is retried after a failure rewrites only its own partitions, so a restart
neither loses nor repeats a file; the checkpoint keeps the source progress.
Late files simply land in their own (old) day partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dfelake import spec
from dfelake.operators import document_views as V
from dfelake.operators import documents as D

LINEAGE = ["path", "item_pos", "model"]


def _write_batch(table_path: str, reject_path: str, run_date: dt.date):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = D.classify_documents(D.scan_xml_files(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            items = D.flatten_documents(classified, lineage=True)
            ordered = [name for name, _ in spec.ITEM_COLUMNS] + LINEAGE + [spec.PARTITION_COLUMN]
            (
                items.select(*ordered)
                .hint("rebalance", spec.PARTITION_COLUMN)
                .withColumn("stream_batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(spec.PARTITION_COLUMN, "stream_batch")
                .parquet(table_path)
            )
            (
                V.reject_log(classified, run_date)
                .withColumn("stream_batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("run_date", "stream_batch")
                .parquet(reject_path)
            )
        finally:
            classified.unpersist()

    return write


def start_item_stream(
    files: DataFrame,
    table_path: str,
    reject_path: str,
    checkpoint_path: str,
    run_date: dt.date,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start flattening a stream of binary-file rows into the item table."""
    writer = files.writeStream.foreachBatch(_write_batch(table_path, reject_path, run_date)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def landed_file_stream(spark, landing_path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed XML files under a folder, as a stream of binary-file rows."""
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_path)
    )
    return files.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )
