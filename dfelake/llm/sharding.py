"""Shards that all hold the same mixture of sources.

Each source is shuffled by a seeded hash and its rows are ranked. A row's
rank divided by the size of its source is a fraction between 0 and 1; in
the order of these fractions every stretch of rows holds the sources in
proportion, so the order is simply cut into equal parts.

Ranks come from bucket counts plus the row's place inside its bucket, so a
source of any size is ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dfelake.llm.common import saved


def _ranked(rows: DataFrame, within: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's 0-based place by (bucket, order) among the rows with equal ``within``.

    ``bucket`` has a fixed number of values, so the window over bucket
    counts stays small.
    """
    keys = [*within, bucket]
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return placed.join(offsets, keys).withColumn(name, F.col("_offset") + F.col("_place") - 1).drop("_offset", "_place")


def interleaved_shards(
    docs: DataFrame, shards: int, seed: int = 17, carry: Sequence[str] = (), buckets: int = 4096
) -> DataFrame:
    """Deal the documents into ``shards`` parts whose row counts differ by one at most.

    Returns ``doc_id``, ``source``, the ``carry`` columns, ``shard``
    (0-based) and ``slot`` (the row's 0-based place in its shard). A NULL
    source counts as a source of its own and comes back as NULL. Rows that
    are equal in every returned column take neighbouring places in any
    order. An empty table gives no rows.
    """
    names = ["doc_id", *carry]
    rows = docs.select(*names, F.col("source").cast("string").alias("_source"))
    rows = rows.select(*names, "_source", F.xxhash64(F.lit(seed), *names).alias("_shuffle"))
    # A NULL never equals a NULL in a join, so missing sources get a name that no other has.
    rows = rows.withColumn("_stratum", F.coalesce(F.concat(F.lit("="), "_source"), F.lit("")))
    rows = saved(rows.withColumn("_bucket", F.pmod(F.shiftright("_shuffle", 40), F.lit(buckets))), "seeded")

    sizes = rows.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    ranked = _ranked(rows, ["_stratum"], "_bucket", ["_shuffle", *names], "_rank")
    fraction = (F.col("_rank") + 0.5) / F.col("_size")
    ranked = ranked.join(sizes, "_stratum").withColumn("_fraction", fraction)
    ranked = ranked.withColumns({"_slice": F.floor(F.col("_fraction") * buckets), "_all": F.lit(0)})
    ranked = saved(ranked.drop("_bucket"), "fractions")

    order = ["_fraction", "_stratum", "_shuffle", *names]
    total = ranked.groupBy("_all").agg(F.count(F.lit(1)).alias("_total"))
    placed = _ranked(ranked, ["_all"], "_slice", order, "_at").join(F.broadcast(total), "_all")
    placed = placed.withColumn("shard", F.expr(f"(_at * {shards}) div _total").cast("int"))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return placed.select(
        "doc_id", F.col("_source").alias("source"), *carry, "shard", (F.col("_at") - first).cast("long").alias("slot")
    )
