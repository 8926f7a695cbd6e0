"""Choose documents that resemble a target text collection.

Every document gets an importance weight from hashed word features. The
tokenizers library splits the lower-cased text into words with their
offsets, windows of offset pairs give the runs of consecutive words, and each run
falls into a bucket by its CRC-32. Buckets that are more common in the
target than in the documents have a positive gain. A document's weight is
the sum of its features' gains. Adding noise that depends only on doc_id and
seed (the Gumbel top-k trick) turns the highest scores into a draw without
replacement in proportion to exp(weight / 1000).
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from dfelake.functions.ordering import global_position
from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import saved, whole_text

#: Everything in ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts are split in parts of about so many characters, which bounds a worker's memory.
PART_CHARS = 1 << 16


def word_offsets(text: str, splitter: pre_tokenizers.PreTokenizer, part_chars: int = PART_CHARS) -> Iterator[list]:
    """Offset pairs of the words of ``text``, part by part; parts end behind a separator."""
    start, separator = 0, re.compile(SEPARATORS)
    while start < len(text):
        cut = separator.search(text, start + part_chars)
        end = cut.end() if cut else len(text)
        yield [(start + a, start + b) for _, (a, b) in splitter.pre_tokenize_str(text[start:end])]
        start = end


def feature_buckets(text: str, longest: int, buckets: int, part_chars: int = PART_CHARS) -> tuple[np.ndarray, int]:
    """Bucket of every run of 1 to ``longest`` words, and the number of words."""
    text = text.encode("utf-8", "replace").lower().decode()
    splitter = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
    found, n_words, before = [np.empty(0, np.uint32)], 0, []
    for offsets in word_offsets(text, splitter, part_chars):
        n_words += len(offsets)
        run = before + offsets
        for width in range(1, longest + 1):
            # Only windows whose last word is new in this part.
            first = max(0, len(before) - width + 1)
            windows = zip(*(run[first + i :] for i in range(width)))
            features = (" ".join([text[a:b] for a, b in window]).encode() for window in windows)
            found.append(np.fromiter((crc32(f) % buckets for f in features), np.uint32))
        before = run[len(run) - longest + 1 :] if len(run) >= longest else run
    return np.concatenate(found), n_words


def text_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Replace ``text`` by ``features`` (binary, one unsigned 32-bit bucket per feature) and ``n_words``."""

    @F.pandas_udf("features binary, n_words long")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = [feature_buckets(text, longest, buckets) for text in texts]
        return pd.DataFrame({"features": [found.tobytes() for found, _ in rows], "n_words": [n for _, n in rows]})

    return texts.withColumn("found", features(whole_text())).select("*", "found.*").drop("text", "found")


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket: ``buckets`` numbers, however many rows there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column("features"):
                total += np.bincount(np.frombuffer(found.as_buffer(), np.uint32), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    counted = features.select("features").mapInArrow(count, "bucket long, n long")
    found = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and source, with one added to every bucket."""
    t_all, s_all = float(target.sum() + len(target)), float(source.sum() + len(source))
    pairs = zip(target.tolist(), source.tolist(), strict=True)
    gains = [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for t, s in pairs]
    return np.array(gains, np.int64)


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, most like ``target`` first.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``;
    other columns are ignored, whatever their names. Returns one row per
    document with ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3, ... for the drawn documents by descending score, then
    ascending doc_id, NULL for all others.

    A NULL or empty text has no features and weight 0. Rows that repeat a
    doc_id and its text score alike and rank side by side; a row without a
    doc_id gets the noise of an empty id and ranks last of equal scores.
    Without target texts only the documents' own common words count against
    them. An empty table gives no rows.
    """
    source = saved(text_features(docs.select("doc_id", "text"), longest, buckets), "features")
    wanted = histogram(text_features(target.select("text"), longest, buckets), buckets)
    gains = bucket_gains(wanted, histogram(source, buckets))
    n_eligible = source.where(F.col("n_words") >= least_words).count()

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(found, np.uint32)].sum()) for found in features], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = source.select(
        "doc_id",
        F.floor(F.octet_length("features") / 4).alias("n_features"),
        (F.col("n_words") >= least_words).alias("eligible"),
        weight("features").alias("weight"),
    ).withColumn("score", F.col("weight") + noise)
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = global_position(scored, order, "place")
    drawn = F.col("eligible") & (F.col("place") <= percent * n_eligible // 100)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank"))


ship_by_value(sys.modules[__name__])
