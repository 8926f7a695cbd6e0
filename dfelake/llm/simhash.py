"""Near copies by SimHash, looked up with multi-index hashing.

A fingerprint of 64 bits is cut into two segments of 32. Two fingerprints
that differ in at most three bits differ in at most one bit of some
segment. So each fingerprint looks up, for both segments, its own value
and all values one bit away in a table of segment values, and the complete
distance is computed for what the table holds there.
"""

from __future__ import annotations

import sys

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import growing, saved
from dfelake.llm.components import components

MAX_BITS = 3
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number; 0 if it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Shingles of ``words`` words count as often as they occur; a shorter
    text is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        tokens, words = [b" ".join(tokens)], 1
    total = len(tokens) - words + 1
    ones = np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, _SHINGLES_AT_ONCE):
        part = tokens[start : start + min(_SHINGLES_AT_ONCE, total - start) + words - 1]
        shingles = zip(*(part[i:] for i in range(words)), strict=False)
        hashes = np.array([digest(join(s), seed) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, words: int) -> Column:
    """The fingerprint (long) of a text column."""

    # Plain Python functions get rows a hundred at a time, where Arrow batches would hold thousands of whole texts.
    @F.udf("long", useArrow=False)
    def simhash(text: str | None) -> int:
        return fingerprint(text, words)

    return simhash(text.cast("string"))


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""
    return docs.select("doc_id", fingerprint_of(F.col("text"), words).alias("fingerprint"))


def _differ(a: str, b: str) -> str:
    return f"bit_count({a} ^ {b})"


def _ball(value: str, width: int) -> str:
    """SQL for ``value`` and all values with one of its zero bits set.

    Of two values one bit apart, one has a zero there, so one of the two
    lookups finds the pair.
    """
    flips = f"transform(sequence(0, {width - 1}), i -> {value} | shiftleft(1L, i))"
    return f"array_distinct(concat(array({value}), {flips}))"


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = 64) -> DataFrame:
    """Pairs ``u``, ``v`` of the distinct long values in ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    ``max_bits`` is 3 at most. Where more than ``crowd`` fingerprints share
    a segment, their other segment is cut in two and looked up in the same
    way; 48 bits then agree within the balls, which leaves few candidates.
    """
    if not 0 < max_bits <= MAX_BITS:
        raise ValueError("two segments find up to three differing bits")
    prints = prints.select("fingerprint").distinct()
    low, high = "fingerprint & 4294967295L", "shiftrightunsigned(fingerprint, 32)"
    halves = f"stack(2, 0, {low}, {high}, 1, {high}, {low}) AS (part, value, rest)"
    halves = saved(prints.select("fingerprint", F.expr(halves)), "segments")
    counts = halves.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    listed = halves.join(growing(counts.where(F.col("n") <= crowd)), ["part", "value"])
    table = listed.groupBy("part", "value").agg(F.collect_list("fingerprint").alias("found"))
    crowded = counts.where(F.col("n") > crowd).select("part", "value", F.lit(None).cast("array<long>").alias("found"))
    probes = halves.select("part", "fingerprint", "rest", F.expr(f"explode({_ball('value', 32)}) AS value"))
    met = probes.join(growing(table.union(crowded)), ["part", "value"])
    near = f"filter(found, f -> f != fingerprint AND {_differ('f', 'fingerprint')} <= {max_bits})"
    pairs = met.where("found IS NOT NULL").select(F.col("fingerprint").alias("u"), F.expr(f"explode({near}) AS v"))

    quarters = "stack(2, 0, rest & 65535L, 1, shiftright(rest, 16)) AS (quarter, key)"
    asked = met.where("found IS NULL").select("part", "value", "fingerprint", F.expr(quarters))
    # Either side may hold the zero bit here, so the whole ball is looked up.
    around = "explode(concat(array(key), transform(sequence(0, 15), i -> key ^ shiftleft(1L, i)))) AS key"
    asked = asked.select("part", "value", "quarter", "fingerprint", F.expr(around))
    held = halves.join(growing(crowded.drop("found")), ["part", "value"]).select("part", "value", "fingerprint", F.expr(quarters))
    held = held.groupBy("part", "value", "quarter", "key").agg(F.collect_list("fingerprint").alias("found"))
    dense = asked.join(growing(held), ["part", "value", "quarter", "key"])
    pairs = pairs.union(dense.select(F.col("fingerprint").alias("u"), F.expr(f"explode({near}) AS v")))
    return pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def near_copies(docs: DataFrame, words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of ``max_bits`` bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long),
    ``group`` (smallest fingerprint of the group) and ``component_id``
    (smallest doc_id of the group). Texts without words, NULL and empty
    ones included, have fingerprint 0 and are linked like any other. A
    group without any doc_id has a NULL ``component_id``. An empty table
    gives no rows.
    """
    rows = saved(fingerprints(docs, words), "fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(rows, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = firsts.join(growing(roots), "fingerprint", "left").withColumn("group", F.coalesce("root", "fingerprint"))
    groups = saved(groups.select("fingerprint", "group", "first_id"), "groups")
    ids = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(growing(ids), "group")
    return rows.join(growing(groups), "fingerprint").select("doc_id", "fingerprint", "group", "component_id")


ship_by_value(sys.modules[__name__])
