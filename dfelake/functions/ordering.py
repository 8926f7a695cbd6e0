"""Consecutive row positions (1, 2, 3, ...) in a total order, without a
single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the
rows are range-partitioned on the full sort order (the partitioner samples
the whole key, so one hot value of the first column is still split by the
next ones), sorted inside each partition, and numbered there; each
partition's count gives the offset of the next. Only the per-partition
count table, one row per partition, is ordered globally.

The range boundaries come from a sample, so two runs of the same shuffle may
cut the rows differently. The numbered rows are therefore written once, and
both the counts and the result are read from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dfelake.session import run_folder

# monotonically_increasing_id() puts the partition index above bit 33 and
# the row's index inside its partition below.
_ROW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows that are equal in every ``order`` column take consecutive
    positions in any order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright(F.col("_id"), _ROW_BITS),
            "_local": F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    path = run_folder(df.sparkSession, "positions")
    tagged.drop("_id").write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.drop("_id").schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_part", "_local", "_offset"
    )
