"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dfelake.session import run_folder

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the written copy, so a lost executor costs no
    recomputation and every reader sees the same rows.
    """
    path = f"{run_folder(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def growing(df: DataFrame) -> DataFrame:
    """``df`` for a join with another table that grows with the corpus.

    Numbers take many times the room in memory that they take in files, so
    Spark would send tables to the driver and to every task that do not fit
    there. Such a table is always joined by a shuffle.
    """
    return df.hint("merge")


def whole_text(name: str = "text") -> Column:
    """The text column with NULL as the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def key_filter(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """A bitmap of ``2**bits`` slots with a slot set for each value of the long column ``key``.

    The result has at most ``2**bits / 32768`` rows of 4 KiB, whatever the
    number of keys, so it may be broadcast.
    """
    slot = F.pmod(F.col(key), F.lit(1 << bits)) + 1
    return (
        keys.select(F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot).alias("_bit"))
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )


def with_filter(df: DataFrame, key: str, bitmap: DataFrame, bits: int, name: str) -> DataFrame:
    """Add the boolean ``name``: false only if ``key`` is surely not among the bitmap's keys."""
    slot = F.pmod(F.col(key), F.lit(1 << bits)) + 1
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bitmap", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, (at % 8).cast("int")) == 1
    return (
        df.withColumn("_bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(bitmap), "_bucket", "left")
        .withColumn(name, F.coalesce(hit, F.lit(False)))
        .drop("_bucket", "_bitmap")
    )
