"""Pack tokenised documents into as few training sequences of fixed length as possible.

Documents longer than a sequence are cut; nothing else is. Which pieces share
a sequence depends only on their lengths, so the packing is worked out on the
number of pieces of each length, which never has more entries than a sequence has
tokens:

1. Dominance reduction after Martello and Toth: a set of up to three pieces
   that fills a sequence at least as well as any other set around its longest
   piece is fixed for good, as often as such sets exist.
2. What is left is packed best fit, longest first.

Spark then numbers the pieces of each length and gives every piece the place
that the layout holds for its number.
"""

from __future__ import annotations

import struct
import sys
from collections import Counter
from functools import lru_cache
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import saved, whole_text

#: Words whose ids a worker remembers, and punctuation that often follows a word.
KNOWN_WORDS, MARKS = 1 << 17, ".,;:!?)%"

# ------------------------------------------------------------ tokens


#: Byte-level models write each byte as a letter: visible Latin-1 characters as they are, the others from U+0100 up.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: chr(0x100 + i) for i, byte in enumerate(_HIDDEN)}


def _binary(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts word by word, as little-endian unsigned 32-bit numbers, and remembers the ids of common words.

    For tokenizers that read a text in lower case, drop white space, and
    give runs of letters and runs of punctuation tokens of their own; others
    raise ValueError.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.word = lru_cache(KNOWN_WORDS)(self.new_word)
        trial = "One  moRe.\nÉTÉ, (two)!!"
        if self.encoded(trial) != self.text(trial):
            raise ValueError("the tokenizer does not take texts apart at words")

    def encoded(self, text: str) -> bytes:
        return _binary(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def new_word(self, word: str) -> bytes:
        bare = word.rstrip(MARKS)
        lowered = bare.lower() if bare.isascii() else normalize("NFC", bare).lower()
        # Greek words with a capital sigma, which has two lower-case forms, are left to the tokenizer.
        if not (bare.isalpha() and lowered.isalpha()) or "\u03a3" in bare:
            return self.encoded(word)
        if bare != word:
            return self.word(lowered) + self.word(word[len(bare) :])
        # All that is left to do before the tokenizer's model is to write bytes as letters.
        written = lowered if lowered.isascii() else lowered.encode().decode("latin-1").translate(BYTE_LETTERS)
        return _binary([token.id for token in self.model.tokenize(written)])

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.word, text.replace("\n", " ").split(" ")))


#: What a Python worker has loaded, by tokenizer file.
_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode each document, end it with ``end_id`` and cut it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit
    numbers). Other columns of ``docs`` are ignored. A NULL or empty text
    gives one piece that holds only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    # Plain Python functions get rows a hundred at a time, where Arrow batches would hold thousands of whole texts.
    @F.udf("binary", useArrow=False)
    def encode(text: str) -> bytes:
        if tokenizer_json not in _encoders:
            _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
        return _encoders[tokenizer_json].text(text) + end

    width = 4 * capacity
    starts = F.sequence(F.lit(0), F.octet_length("ids") - 1, F.lit(width))
    encoded = docs.select("doc_id", encode(whole_text()).alias("ids"))
    # Cut before exploding, so that no piece carries the whole document along.
    cut = encoded.select("doc_id", F.transform(starts, lambda at: F.substring("ids", at + 1, F.lit(width))).alias("ids"))
    return cut.select("doc_id", F.posexplode("ids").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


# ------------------------------------------------------------ layout


class Run(NamedTuple):
    """Pieces number ``first`` and up of one length: ``each`` of them side by side at ``offset`` of consecutive sequences."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def dominating_set(left: list[int], longest: int, capacity: int) -> list[int] | None:
    """Lengths to put with a ``longest`` piece such that no other choice can lead to fewer sequences, if that is certain.

    ``left`` holds the number of pieces of each length.
    """
    room = capacity - longest
    rest = left.copy()
    rest[longest] -= 1
    smallest, size = [], 1
    while len(smallest) < 3 and size <= room:
        smallest += [size] * min(rest[size], 3 - len(smallest))
        size += 1
    fitting = sum(sum(smallest[: k + 1]) <= room for k in range(len(smallest)))
    if not fitting:
        return []
    single = next(s for s in range(room, 0, -1) if rest[s])
    if single == room or fitting == 1:
        return [single]
    if fitting > 2:
        return None
    pairs = (a + b for a in range(1, room) if rest[a] for b in [_largest(rest, room - a, a)] if b)
    if single >= max(pairs):
        return [single]
    second = _largest(rest, room - single, single)
    if not second:
        return None
    # Any better pair would have both pieces between the second and the single one.
    between = [s for s in range(second + 1, room + 1) for _ in range(min(rest[s], 2))][:2]
    return [single, second] if len(between) < 2 or sum(between) > room else None


def _largest(rest: list[int], most: int, besides: int) -> int:
    """The largest length up to ``most`` that is left when one piece of length ``besides`` is taken; 0 if none."""
    return next((s for s in range(most, 0, -1) if rest[s] > (s == besides)), 0)


def fixed_sets(left: list[int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take all dominating sets out of ``left``: how often each is used, and its lengths with their numbers."""
    fixed, before = [], -1
    while before != len(fixed):
        before = len(fixed)
        for longest in range(capacity, 0, -1):
            while left[longest] and (others := dominating_set(left, longest, capacity)) is not None:
                chosen = Counter([longest, *others])
                times = min(left[size] // n for size, n in chosen.items())
                for size, n in chosen.items():
                    left[size] -= times * n
                fixed.append((times, list(chosen.items())))
    return fixed


def best_fit(left: list[int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack ``left`` longest first, each piece where it leaves the least room; sequences filled alike are one entry."""
    opened: list[list] = [[] for _ in range(capacity + 1)]
    for size in range(capacity, 0, -1):
        n = left[size]
        while n:
            room = next((r for r in range(size, capacity + 1) if opened[r]), None)
            times, held = opened[room].pop() if room else (n, [])
            room = room or capacity
            each = min(room // size, n)
            used = min(times, n // each)
            if used < times and held:
                opened[room].append((times - used, held))
            opened[room - each * size].append((used, [*held, (size, each)]))
            n -= used * each
    return [entry for entries in opened for entry in entries]


def layout(counts: dict[int, int], capacity: int) -> list[Run]:
    """A place for each of ``counts[length]`` pieces of every length."""
    left = [counts.get(size, 0) for size in range(capacity + 1)]
    runs, taken, sequence = [], Counter(), 0
    for times, held in fixed_sets(left, capacity) + best_fit(left, capacity):
        offset = 0
        for size, each in held:
            runs.append(Run(size, taken[size], each, sequence, offset))
            taken[size] += times * each
            offset += each * size
        sequence += times
    return runs


# ------------------------------------------------------------ placing


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long): where each piece lies, without gaps from the start of its sequence.

    ``pieces`` needs ``length``, from 1 to ``capacity``; any other length
    raises ValueError. All its columns are returned, whatever their names;
    earlier columns named like the two new ones are replaced. Equal rows get
    places of their own. An empty table gives no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("int").alias("length"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("at"),
    )
    rows = saved(rows, "pieces")
    counts = rows.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most ``capacity`` rows.
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if wrong := [n for n in by_length if n is None or not 1 <= n <= capacity]:
        raise ValueError(f"lengths must be from 1 to {capacity}, found {wrong[:5]}")
    runs = sorted(layout(by_length, capacity))
    table = np.array(runs, np.int64).reshape(-1, len(Run._fields))
    lengths = table[:, 0]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), np.int64)
        for size in length.unique():
            low, high = np.searchsorted(lengths, [size, size + 1])
            of_size = (length == size).to_numpy()
            at[of_size] = low + np.searchsorted(table[low:high, 1], number[of_size], side="right") - 1
        _, first, each, sequence, offset = table[at].T
        turn, slot = np.divmod(number.to_numpy() - first, each)
        return pd.DataFrame({"sequence_id": sequence + turn, "offset": offset + slot * length.to_numpy()})

    # Pieces of one length are numbered part by part, so that a common length is spread over tasks.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part", "length").orderBy("at")) - 1
    numbered = rows.withColumn("inside", inside).join(before, ["part", "length"])
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("inside")))
    return placed.select("row.*", "place.*")


ship_by_value(sys.modules[__name__])
