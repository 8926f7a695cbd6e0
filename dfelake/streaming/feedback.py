"""Keep the consolidated errors current as feedback arrives.

A streaming aggregation counts, per error, the feedback that found both the
cause and the fix useful. No watermark is set: late rows are never dropped,
and the state holds one counter per catalogue error, a bounded size. Each
micro-batch overwrites the complete counts table, so a retried batch writes
the same table again; the checkpoint keeps the counts across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dfelake.operators.feedback import fully_useful


def start_consolidation(
    feedback: DataFrame, counts_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    counts = (
        feedback.filter(F.col("id_error").isNotNull())
        .groupBy("id_error")
        .agg(F.count_if(fully_useful()).alias("positives"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def consolidated_from_counts(counts: DataFrame, threshold: int = 10) -> DataFrame:
    return counts.filter(F.col("positives") >= threshold).select("id_error", "positives")
