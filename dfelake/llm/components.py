"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dfelake.llm.common import growing, saved


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def _hooked(pairs: DataFrame) -> DataFrame:
    """Link every ``v`` of a node ``u``, and ``u`` itself, to the smallest of them all."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    moved = pairs.join(growing(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has two long columns ``u`` and ``v``. Returns ``node`` and
    ``root``, one row per node of a link between different nodes.

    Each round first hooks a node's larger neighbours to its smallest one,
    then the smaller ones, until the links are stars around the roots. The
    number of rounds grows with the logarithm of the longest chain. A node
    with very many links is pre-aggregated for the minimum, and the join
    that hands the minimum back may be split.
    """
    links = saved(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v"), "links")
    before = _state(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        upward = links.select(F.col("v").alias("u"), F.col("u").alias("v"))
        large = upward.join(growing(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = saved(_hooked(large), "links")
        after = _state(links)
        if after == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select(F.col("v"), F.col("v")).distinct()
            )
        before = after
