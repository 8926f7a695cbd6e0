"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and in each window of ``window``
neighbouring hashes the smallest is chosen, the rightmost on ties. Two
texts that share a passage of ``gram + window - 1`` characters therefore
share a chosen hash; the positions say where.
"""

from __future__ import annotations

import functools
import sys
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dfelake.functions.shipping import ship_by_value

GRAM, WINDOW = 24, 100
_BASE = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(text: str, gram: int) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` characters, as uint64; a shorter text is one run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(0, dtype=np.uint64)
    # The hash of a run of n + m characters follows from those of its first n and last m.
    power, size, whole, done = _BASE, 1, codes, None
    length = 0
    left = min(gram, len(codes))
    while left:
        if left & 1:
            if done is None:
                done, length = whole, size
            else:
                ahead = whole[length:]
                done = done[: len(ahead)] * power + ahead
                length += size
        left >>= 1
        if left:
            whole = whole[:-size] * power + whole[size:]
            power, size = power * power, size * 2
    mixed = done ^ (done >> np.uint64(29))
    return (mixed * _BASE) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes of a text and their positions, in text order."""
    with np.errstate(over="ignore"):
        hashes = gram_hashes(text, gram)
    count = len(hashes)
    if not count:
        return hashes, hashes
    window = min(window, count)
    # Hash above, reversed position below: the minimum is the smallest hash, the rightmost on ties.
    keys = (hashes << np.uint64(32)) | (_LOW - np.arange(count, dtype=np.uint64))
    padded = np.full(-(-count // window) * window, ~np.uint64(0))
    padded[:count] = keys
    blocks = padded.reshape(-1, window)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = np.minimum(to_end[: count - window + 1], from_start[window - 1 : count])
    chosen = chosen[np.concatenate(([True], chosen[1:] != chosen[:-1]))]
    return chosen >> np.uint64(32), _LOW - (chosen & _LOW)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of the distinct chosen hashes; 1 for two texts without any."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """``hash@position`` in hexadecimal, separated by spaces."""
    return " ".join(f"{h:08x}@{p:x}" for h, p in zip(hashes.tolist(), positions.tolist(), strict=True))


def document_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``hashes`` (array of long) and ``positions`` (array of long) of every row.

    NULL and empty texts have empty arrays; texts shorter than ``gram``
    have one hash. Equal texts have equal fingerprints.
    """

    @F.pandas_udf("struct<hashes: array<long>, positions: array<long>>")
    def chosen(texts: pd.Series) -> pd.DataFrame:
        found = [winnow(t or "", gram, window) for t in texts]
        return pd.DataFrame({"hashes": [h.astype(np.int64) for h, _ in found], "positions": [p.astype(np.int64) for _, p in found]})

    return docs.select("doc_id", chosen(F.col("text").cast("string")).alias("_f")).select("doc_id", "_f.*")


def fingerprint_texts(
    df: DataFrame,
    fingerprints: dict[str, str],
    near: dict[str, tuple[str, str]],
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Add fingerprints of text columns and how alike they are.

    ``fingerprints`` maps new string columns to text columns, ``near`` maps
    new double columns to pairs of text columns. NULL counts as the empty
    text, whose fingerprint is the empty string.
    """
    columns = sorted({*fingerprints.values(), *(c for pair in near.values() for c in pair)})
    names = [*fingerprints, *near]
    kinds = ["string"] * len(fingerprints) + ["double"] * len(near)

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in zip(names, kinds, strict=True)))
    def described(texts: pd.DataFrame) -> pd.DataFrame:
        # A text often stands in neighbouring rows too.
        chosen = functools.lru_cache(maxsize=8)(lambda text: winnow(text, gram, window))
        rows = []
        for row in texts.itertuples(index=False, name=None):
            found = {c: chosen(t or "") for c, t in zip(columns, row, strict=True)}
            rows.append(
                [as_text(*found[c]) for c in fingerprints.values()]
                + [likeness(found[a][0], found[b][0]) for a, b in near.values()]
            )
        return pd.DataFrame(rows, columns=names)

    packed = F.struct(*(F.col(c).cast("string").alias(c) for c in columns))
    return df.withColumn("_found", described(packed)).select("*", "_found.*").drop("_found")


ship_by_value(sys.modules[__name__])
