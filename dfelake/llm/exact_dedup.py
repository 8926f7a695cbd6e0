"""Exact copies, found by progressive refinement.

Texts can only be equal if their lengths are, then if the hashes of their
first characters are, and only then is the whole text hashed. Each step
leaves fewer documents for the next. Between the steps travels a bitmap of
fixed size, never the texts, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dfelake.llm.common import ascii_lower, key_filter, saved, whole_text, with_filter


def exact_copies(
    docs: DataFrame, carry: Sequence[str] = (), prefix_chars: int = 200, filter_bits: int = 25
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, the ``carry`` columns,
    ``keep_id`` (largest doc_id of the group), ``group_size`` (rows) and
    ``kept``. NULL texts equal the empty text. Rows that repeat a doc_id
    with the same text all count, and are all kept or all dropped. A group
    without any doc_id has a NULL ``keep_id`` and is kept. An empty table
    gives no rows.
    """
    text = whole_text()
    rows = docs.select("doc_id", *carry, text.alias("_text"), F.octet_length(text).cast("long").alias("_length"))

    lengths = docs.groupBy(F.octet_length(text).cast("long").alias("_length")).count().where("count > 1")
    rows = with_filter(rows, "_length", key_filter(lengths, "_length", filter_bits), filter_bits, "_same_length")

    start = ascii_lower(F.substring("_text", 1, prefix_chars))
    rows = rows.withColumn("_start", F.when(F.col("_same_length"), F.xxhash64("_length", start)))
    starts = rows.where("_start IS NOT NULL").groupBy("_start").count().where("count > 1")
    rows = with_filter(rows, "_start", key_filter(starts, "_start", filter_bits), filter_bits, "_same_start")

    digest = F.when(F.col("_same_start"), F.sha2(ascii_lower(F.col("_text")), 256))
    hashed = saved(rows.select("doc_id", *carry, digest.alias("_digest")), "digests")

    alone = hashed.where("_digest IS NULL").select(
        "doc_id", *carry, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    shared = hashed.where("_digest IS NOT NULL")
    groups = shared.groupBy("_digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = shared.join(groups, "_digest").select("doc_id", *carry, "keep_id", "group_size")
    return alone.unionByName(grouped).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
