"""Remove lines that repeat an earlier line, or differ from one by a single character.

Equal lines are found by hash. For near-equal lines the deletion
neighbourhood is used: two lines are one edit apart if deleting one
character from one or both of them gives the same string. A line of n
characters has n such variants, too many to emit for every line, so a
first pass cuts each line into pieces. One edit touches one piece, so only
lines that agree in all other pieces with some other line emit variants,
and only for the piece in question.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import key_filter, saved, whole_text, with_filter

PIECES = 4
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ROWS_AT_ONCE = 1 << 17
_VARIANTS = "line long, key long, role int"
#: What a row of the variant table stands for.
_CHANGED, _SHORTER, _LONGER = 0, 1, 2


def _pieces(line: str, chars: str) -> Column:
    """For the line as the shorter and as the longer of two: hashes of all of it but one piece.

    ``line`` is UTF-32, where any character is found at once. ``base`` is the
    length of the shorter line. The pieces end at the same distance from the
    start and from the end in both lines. Written out, as Spark compiles this but
    not functions over arrays.
    """
    rests = []
    for longer in (0, 1):
        base = f"({chars} - {longer})"
        for piece in range(PIECES):
            left = f"substring({line}, 1, 4 * int({base} * {piece} div {PIECES}))"
            right = f"substring({line}, 4 * (int({base} * {piece + 1} div {PIECES}) + {longer}) + 1)"
            rests.append(f"struct({base} AS base, {piece} AS piece, xxhash64({base}, {piece}, {left}, {right}) AS rest)")
    return F.expr(f"array({', '.join(rests)})")


def _emit_variants(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashed deletion variants of each line for one piece; arithmetic is modulo 2**64."""
    parts: list[tuple[int, np.ndarray, int]] = []
    waiting = 0
    for frame in frames:
        for line, text, base, piece in frame[["line", "text", "base", "piece"]].itertuples(index=False):
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
            powers = np.full(len(codes), _BASE, dtype=np.uint64)
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum((codes + np.uint64(1)) * np.multiply.accumulate(powers), out=sums[1:])
            longer = len(codes) > base
            at = np.arange(base * piece // PIECES, min(base * (piece + 1) // PIECES + longer, len(codes)))
            keys = sums[at] + (sums[-1] - sums[at + 1]) * np.uint64(_INVERSE)
            if not longer:
                keys = keys * np.uint64(31) + at.astype(np.uint64)
            parts.append((line, keys, _LONGER if longer else _CHANGED))
            if not longer:
                parts.append((line, sums[-1:], _SHORTER))
            waiting += len(keys)
            if waiting > _ROWS_AT_ONCE:
                yield _table(parts)
                parts, waiting = [], 0
    if parts:
        yield _table(parts)


def _table(parts: list[tuple[int, np.ndarray, int]]) -> pd.DataFrame:
    sizes = [len(keys) for _, keys, _ in parts]
    return pd.DataFrame(
        {
            "line": np.repeat([line for line, _, _ in parts], sizes),
            "key": np.concatenate([keys for _, keys, _ in parts]).view(np.int64),
            "role": np.repeat([role for _, _, role in parts], sizes),
        }
    )


def _near(first: DataFrame, lines: DataFrame, texts: DataFrame, min_chars: int, filter_bits: int) -> DataFrame:
    """Hashes of the distinct lines that differ by one edit from an earlier distinct line."""
    sharing = lines.where(F.col("chars") >= min_chars).select("line", F.explode("pieces").alias("p")).select("line", "p.*")
    sharing = sharing.distinct()
    shared = sharing.groupBy("rest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rest")
    sharing = saved(sharing.join(shared, "rest").select("line", "base", "piece"), "sharing")
    wanted = with_filter(texts, "line", key_filter(sharing, "line", filter_bits), filter_bits, "wanted").where("wanted")
    wanted = saved(wanted.groupBy("line").agg(F.first("text").alias("text")).join(first, "line"), "candidates")

    variants = sharing.join(wanted, "line").select("line", "text", "base", "piece")
    variants = variants.mapInPandas(_emit_variants, _VARIANTS).distinct()
    variants = saved(variants.join(wanted.select("line", "first"), "line"), "variants")
    best = [
        F.min(F.when(F.col("role") == role, F.struct("first", "line"))).alias(f"best{role}")
        for role in (_CHANGED, _SHORTER, _LONGER)
    ]
    met = variants.groupBy("key").agg(*best, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Lines changed at one place meet each other; a longer line meets only the shorter one.
    partner = F.when(F.col("role") == _CHANGED, F.col("best0")).when(F.col("role") == _SHORTER, F.col("best2"))
    pairs = variants.join(met, "key").withColumn("other", partner.otherwise(F.col("best1")))
    pairs = pairs.where(F.col("other.first") < F.col("first")).select("line", F.col("other.line").alias("earlier"))
    known = wanted.select("line", "text")
    pairs = pairs.distinct().join(known, "line")
    pairs = pairs.join(known.select(F.col("line").alias("earlier"), F.col("text").alias("earlier_text")), "earlier")
    return pairs.where("levenshtein(text, earlier_text, 1) >= 0").select("line").distinct()


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, filter_bits: int = 25) -> DataFrame:
    """Drop every line that equals an earlier one or is one inserted, deleted or changed character away from it.

    Lines end at a line feed. Earlier means a smaller doc_id (rows without
    one come last, ordered by a hash of their text), then a smaller line
    number. Lines that hold only white space stay. Lines of fewer than
    ``min_chars`` characters are only compared for equality.

    Returns the columns of ``docs`` with the remaining lines in ``text``,
    and ``removed_lines`` (long). A text all of whose lines go is empty; a
    NULL text stays NULL. Rows that repeat a doc_id and its text keep the
    same lines. An empty table gives no rows.
    """
    text = whole_text()
    keyed = docs.withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_hash": F.xxhash64("doc_id", text)}
    )
    split = keyed.select("doc_id", "_id", "_hash", F.posexplode(F.split(text, "\n")).alias("line_no", "text"))
    split = split.withColumn("line", F.xxhash64("text"))
    order = F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "_hash", "line_no")
    lines = split.where(F.ltrim("text", F.lit(" \t\r")) != "")
    lines = lines.withColumns({"chars": F.char_length("text"), "wide": F.encode("text", "UTF-32")}).select(
        "_id", "_hash", order.alias("place"), "line", "chars",
        F.when(F.col("chars") >= min_chars, _pieces("wide", "chars")).alias("pieces"),
    )
    lines = saved(lines, "lines")
    first = saved(lines.groupBy("line").agg(F.min("place").alias("first")), "first")
    near = _near(first, lines, split.select("line", "text"), min_chars, filter_bits)
    judged = first.join(near.withColumn("near", F.lit(True)), "line", "left")
    judged = lines.select("_id", "_hash", "place", "line").join(judged, "line")
    gone = judged.where("near OR place != first").groupBy("_id", "_hash")
    gone = gone.agg(F.sort_array(F.collect_set("place.line_no")).alias("_gone"))
    return _cut(keyed.join(gone, ["_id", "_hash"], "left")).drop("_id", "_hash", "_gone")


def _cut(docs: DataFrame) -> DataFrame:
    """Cut the lines numbered in ``_gone`` out of the text."""

    # Plain Python functions get rows a hundred at a time, where Arrow batches would hold thousands of whole texts.
    @F.udf("string", useArrow=False)
    def remaining(text: str | None, gone: list[int] | None) -> str | None:
        drop = set(gone or ())
        return text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)

    # Only texts that lose a line travel to Python.
    losing = F.when(F.col("_gone").isNotNull(), F.col("text"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(remaining(losing, "_gone"))
    return docs.withColumns({"removed_lines": F.coalesce(F.size("_gone"), F.lit(0)).cast("long"), "text": text})


ship_by_value(sys.modules[__name__])
