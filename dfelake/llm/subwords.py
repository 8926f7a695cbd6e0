"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A text is cut into the pieces of a vocabulary so that the sum of their
scores is highest. For ordinary documents the SentencePiece library finds
this cut. A giant document is split into chunks, and a max-plus scan joins
them: each chunk yields a matrix with the best score from every way of
entering it to every way of leaving it, where a way is how far the last
piece before the border reaches across. The matrices are combined, which
gives the best score before each chunk. With it every chunk finds the entry
that each of its exits leads back to, the way over all borders follows from
the text's end, and then each chunk is cut by itself. Of equally good cuts
the library's is taken, whatever the size of the chunks.

The vocabulary's pieces are ordered by how common they are. Their scores
follow Zipf's law, the logarithm of the rank, in sixteenths, so that sums
are exact and every route to the result gives the same total.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import saved

SPACE = "▁"
_NORMAL, _BYTE, _UNIGRAM = 1, 6, 1
_UNKNOWN_PENALTY = 10.0


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """The model file with Zipf scores, for segmentation by the highest total score."""
    content = spark.read.format("binaryFile").load(path).select("content").first().content
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(bytes(content))
    model.trainer_spec.model_type = _UNIGRAM
    pieces = [piece for piece in model.pieces if piece.type == _NORMAL]
    for rank, piece in enumerate(pieces, start=3):
        piece.score = -round(16 * math.log(rank)) / 16
    return model.SerializeToString()


#: What a Python worker has loaded, by vocabulary.
_loaded: dict = {}


def _processor(vocabulary: bytes) -> sentencepiece.SentencePieceProcessor:
    if ("library", vocabulary) not in _loaded:
        _loaded["library", vocabulary] = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return _loaded["library", vocabulary]


def _pieces(vocabulary: bytes) -> tuple:
    """Piece -> (id, score), byte -> id, longest piece, and the score of an unknown character."""
    if ("pieces", vocabulary) not in _loaded:
        _loaded["pieces", vocabulary] = _read_pieces(vocabulary)
    return _loaded["pieces", vocabulary]


def _read_pieces(vocabulary: bytes) -> tuple:
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(vocabulary)
    known = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == _NORMAL}
    octets = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
    return known, octets, max(map(len, known)), min(s for _, s in known.values()) - _UNKNOWN_PENALTY


def _steps(text: str, at: int, pieces: tuple) -> Iterator[tuple[int, float]]:
    """Length and score of every piece that starts at ``at``; an unknown character is a piece of length 1."""
    known, _, longest, unknown = pieces
    single = False
    for length in range(1, min(longest, len(text) - at) + 1):
        if found := known.get(text[at : at + length]):
            single |= length == 1
            yield length, found[1]
    if not single:
        yield 1, unknown


def transfer_matrix(text: str, size: int, vocabulary: bytes) -> np.ndarray:
    """Best scores over a chunk: from each reach of the piece before it to each reach of its own last piece.

    ``text`` is the chunk's ``size`` characters plus those that its last
    piece may reach into.
    """
    pieces = _pieces(vocabulary)
    longest = pieces[2]
    best = np.full((size + longest, longest), -np.inf)
    best[np.arange(longest), np.arange(longest)] = 0.0
    for at in range(size):
        row = best[at]
        for length, score in _steps(text, at, pieces):
            np.maximum(best[at + length], row + score, out=best[at + length])
    return best[size:].T


def entry_scores(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """For each chunk the best score of the text before it, by how far that reaches into the chunk."""
    forward = [np.full(len(matrices[0]), -np.inf)]
    forward[0][0] = 0.0
    for matrix in matrices[:-1]:
        forward.append((forward[-1][:, None] + matrix).max(axis=0))
    return forward


def entries(text: str, size: int, before: np.ndarray, vocabulary: bytes) -> np.ndarray:
    """The entry that each exit of a chunk leads back to; of equal scores the piece that starts first wins."""
    pieces = _pieces(vocabulary)
    longest = pieces[2]
    best = np.full(size + longest, -np.inf)
    best[: len(before)] = before
    # Places that the text before the chunk reaches are entries, unless a piece within the chunk does better.
    entry = np.arange(size + longest)
    for at in range(size):
        if best[at] == -np.inf:
            continue
        for length, score in _steps(text, at, pieces):
            if best[at] + score > best[at + length]:
                best[at + length], entry[at + length] = best[at] + score, entry[at]
    return entry[size:]


def border_reaches(exits: list[np.ndarray]) -> list[int]:
    """How far the best cut reaches across each border, found from the text's end to its start."""
    found = [0]
    for entry in reversed(exits):
        found.append(int(entry[found[-1]]))
    return found[::-1]


def cut_chunk(text: str, start: int, end: int, vocabulary: bytes) -> list[int]:
    """Piece ids of the best cut from ``start`` to ``end``."""
    pieces = _pieces(vocabulary)
    known, octets, _, _ = pieces
    best, came = [-math.inf] * (end + 1), [start] * (end + 1)
    best[start] = 0.0
    for at in range(start, end):
        if best[at] == -math.inf:
            continue
        for length, score in _steps(text, at, pieces):
            if at + length <= end and best[at] + score > best[at + length]:
                best[at + length], came[at + length] = best[at] + score, at
    ids: list[int] = []
    at = end
    while at > start:
        piece = text[came[at] : at]
        found = known.get(piece)
        ids += [found[0]] if found else [octets[b] for b in reversed(piece.encode("utf-8", "replace"))]
        at = came[at]
    return ids[::-1]


def _giants(docs: DataFrame, vocabulary: bytes, chunk_chars: int) -> DataFrame:
    """``_key`` and ``ids`` of the distinct giant texts."""
    reach = _pieces(vocabulary)[2]
    # The library puts a space before the text and writes spaces as a letter of their own.
    written = F.concat(F.lit(SPACE), F.translate("text", " ", SPACE))
    texts = docs.groupBy("_key").agg(F.first("text").alias("text")).select("_key", written.alias("text"))

    @F.pandas_udf("array<struct<size: int, text: string>>")
    def chunked(texts: pd.Series) -> pd.Series:
        parts = [[(min(chunk_chars, len(t) - i), t[i : i + chunk_chars + reach]) for i in range(0, len(t), chunk_chars)] for t in texts]
        return pd.Series(parts, dtype=object)

    chunks = texts.select("_key", F.posexplode(chunked("text")).alias("chunk", "part")).select("_key", "chunk", "part.*")
    chunks = saved(chunks.repartition("_key", "chunk"), "chunks")

    @F.pandas_udf("binary")
    def matrix(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        found = [transfer_matrix(t, n, vocabulary).tobytes() for t, n in zip(texts, sizes, strict=True)]
        return pd.Series(found, dtype=object)

    def forward(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        scores = entry_scores([np.frombuffer(m).reshape(reach, reach) for m in frame["matrix"]])
        return frame[["_key", "chunk"]].assign(before=[s.tobytes() for s in scores])

    @F.pandas_udf("binary")
    def exits(texts: pd.Series, sizes: pd.Series, before: pd.Series) -> pd.Series:
        rows = zip(texts, sizes, before, strict=True)
        return pd.Series([entries(t, n, np.frombuffer(b), vocabulary).tobytes() for t, n, b in rows], dtype=object)

    def borders(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        found = border_reaches([np.frombuffer(e, np.int64) for e in frame["exits"]])
        return frame[["_key", "chunk"]].assign(enters=found[:-1], leaves=found[1:])

    @F.pandas_udf("array<int>")
    def cut(texts: pd.Series, sizes: pd.Series, enters: pd.Series, leaves: pd.Series) -> pd.Series:
        rows = zip(texts, sizes, enters, leaves, strict=True)
        return pd.Series([cut_chunk(t, a, n + b, vocabulary) for t, n, a, b in rows], dtype=object)

    scored = chunks.select("_key", "chunk", matrix("text", "size").alias("matrix"))
    before = scored.groupBy("_key").applyInPandas(forward, "_key string, chunk int, before binary")
    led = chunks.join(before, ["_key", "chunk"]).select("_key", "chunk", exits("text", "size", "before").alias("exits"))
    ways = led.groupBy("_key").applyInPandas(borders, "_key string, chunk int, enters int, leaves int")
    parts = chunks.join(ways, ["_key", "chunk"]).select("_key", "chunk", cut("text", "size", "enters", "leaves").alias("ids"))
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return parts.groupBy("_key").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def encoded(docs: DataFrame, vocabulary: bytes, chunk_chars: int = 1 << 16) -> DataFrame:
    """Add ``ids`` (array of int), the piece ids of the whole text.

    Texts of more than ``chunk_chars`` characters are encoded in chunks.
    Equal texts have equal ids. A NULL or empty text has no ids. An empty
    table gives no rows.
    """

    # Plain Python functions get rows a hundred at a time, where Arrow batches would hold thousands of whole texts.
    @F.udf("array<int>", useArrow=False)
    def encode(text: str | None) -> list[int]:
        return _processor(vocabulary).encode(text or "")

    docs = docs.drop("ids").withColumn("text", F.col("text").cast("string"))
    giant = F.coalesce(F.char_length("text") > chunk_chars, F.lit(False))
    ordinary = docs.where(~giant).withColumn("ids", encode("text"))
    giants = docs.where(giant).withColumn("_key", F.sha2("text", 256))
    found = _giants(giants.select("_key", "text"), vocabulary, chunk_chars)
    return ordinary.unionByName(giants.join(found, "_key").drop("_key"))


def decoded(docs: DataFrame, vocabulary: bytes, name: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for. It equals the encoded text unless that holds the vocabulary's space letter."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        library, ends = _processor(vocabulary), ids.offsets.to_numpy()
        values = ids.values.to_numpy(zero_copy_only=False)
        return pa.array((library.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])), pa.string())

    return docs.withColumn(name, decode("ids"))


ship_by_value(sys.modules[__name__])
