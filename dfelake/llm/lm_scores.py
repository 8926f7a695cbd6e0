"""Log probabilities of whole documents under a language model of the corpus.

Texts are lower-cased (A-Z) and split at white space; words are cut into
subwords of a given vocabulary. An attention model reads all subwords and
predicts the class of each next one; those that begin a word have classes
of their own. A word of the training documents is as likely as the class it
begins with and its count among the words of that class. Any other word is
spelled: each of its subwords counts, and that it ends after the last.
Beside it stands a base score from word counts alone, which gives every
unknown word the same probability.

All training documents are learned from, to their end. Tasks count which
class follows which, then train on their own share of the texts; the model
is the mean of theirs. No text leaves the tasks.

Word counts cover all training documents too. The most frequent words, a fixed
number, are looked up in a broadcast table; all others are counted and
looked up by joins.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.attention import PARTS, log_probs, new_model, trained
from dfelake.llm.common import saved
from dfelake.llm.subwords import _processor

#: Stands for the end of a text among the words; no word is empty.
END = ""
_ROWS = "row long, word long, n int, doc_id long, n_tokens long, hot_known long, hot_score double, score double"
_DOCS_AT_ONCE = 256


def _words(text: str | None) -> list[str]:
    """Lower-cased words and the end of the text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return [word.decode("utf-8", "surrogatepass") for word in words] + [END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, the end of each text included."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(_words(text))
                if len(counts) > 500_000:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    parts = texts.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _cut(words: list[str], vocabulary: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subwords of the words, one after another, and how many each word has.

    A subword that begins a word stands as its id, any other as its id plus
    the size of the vocabulary. The end of a text is id 2.
    """
    processor = _processor(vocabulary)
    cut = processor.encode(words, num_threads=1)
    # A word that the vocabulary's normalization drops counts as one unknown subword.
    cut = [(ids or [0]) if word else [2] for ids, word in zip(cut, words, strict=True)]
    sizes = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
    found = np.fromiter((i for ids in cut for i in ids), dtype=np.int64, count=int(sizes.sum()))
    found += processor.get_piece_size()
    found[np.cumsum(sizes) - sizes] -= processor.get_piece_size()
    return found, sizes


def subword_counts(counts: DataFrame, vocabulary: bytes, size: int) -> np.ndarray:
    """How often each of ``size`` subwords occurs, and how many words seen once begin with it, as two rows."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, size))
        for frame in frames:
            ids, sizes = _cut(frame["word"].tolist(), vocabulary)
            n = frame["n"].to_numpy()
            sums[0] += np.bincount(ids, weights=np.repeat(n, sizes), minlength=size)
            sums[1] += np.bincount(ids[np.cumsum(sizes) - sizes], weights=n == 1, minlength=size)
        found = np.flatnonzero(sums[0])
        yield pd.DataFrame({"id": found, "n": sums[0, found].astype(np.int64), "once": sums[1, found].astype(np.int64)})

    parts = counts.mapInPandas(count, "id int, n long, once long").groupBy("id")
    found = parts.agg(F.sum("n").alias("n"), F.sum("once").alias("once")).toArrow().to_pandas()
    sums = np.zeros((2, size))
    sums[:, found["id"].to_numpy(dtype=np.int64)] = found[["n", "once"]].to_numpy(dtype=np.float64).T
    return sums


def classes_of(counts: np.ndarray, classes: int) -> np.ndarray:
    """The class of each subword.

    The most frequent subwords have a class each; the others are dealt by
    rank to a quarter of the classes, of about equal weight.
    """
    rank = np.argsort(-counts, kind="stable")
    shared = max(1, classes // 4)
    alone = classes - shared
    found = np.empty(len(counts), dtype=np.int32)
    found[rank[:alone]] = np.arange(alone)
    weight = np.cumsum(counts[rank[alone:]] + 1)
    found[rank[alone:]] = alone + np.minimum((weight - 1) * shared // weight[-1], shared - 1).astype(np.int32)
    return found


def _sequences(frames: Iterator[pd.DataFrame], kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes of some texts, one after another, and the texts' lengths."""
    for frame in frames:
        for start in range(0, len(frame), _DOCS_AT_ONCE):
            texts = frame["classes"].iloc[start : start + _DOCS_AT_ONCE].tolist()
            yield np.frombuffer(b"".join(texts), dtype=kind).astype(np.int64), np.array([len(t) for t in texts]) // kind.itemsize


def learned_model(texts: DataFrame, class_of: np.ndarray, classes: int, vocabulary: bytes) -> dict[str, np.ndarray]:
    """An attention model trained on every place of ``texts``. Only sums of a fixed size reach the driver."""
    context, kind = texts.sparkSession.sparkContext, np.min_scalar_type(classes - 1)
    held = context.broadcast(class_of)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _DOCS_AT_ONCE):
                words = [_words(text) for text in frame["text"].iloc[start : start + _DOCS_AT_ONCE]]
                codes, distinct = pd.factorize(np.array([w for text in words for w in text], dtype=object))
                ids, sizes = _cut(distinct.tolist(), vocabulary)
                cuts = np.split(held.value[ids].astype(kind), np.cumsum(sizes)[:-1])
                cuts, at = [part.tobytes() for part in cuts], np.cumsum([0] + [len(text) for text in words])
                codes = codes.tolist()
                yield pd.DataFrame({"classes": [b"".join([cuts[c] for c in codes[a:b]]) for a, b in zip(at, at[1:])]})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(classes * classes, dtype=np.int64)
        for after, _ in _sequences(frames, kind):
            # Each text ends with the class that stands before the next.
            sums += np.bincount(np.roll(after, 1) * classes + after, minlength=len(sums))
        yield pd.DataFrame({"place": np.flatnonzero(sums), "n": sums[sums > 0]})

    sequences = saved(texts.select(F.col("text").cast("string").alias("text")).mapInPandas(cut, "classes binary"), "sequences")
    found = sequences.mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    pairs = np.zeros(classes * classes)
    pairs[found["place"].to_numpy(dtype=np.int64)] = found["n"]
    model = new_model(pairs.reshape(classes, classes))
    begun = context.broadcast(model)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, places = trained(begun.value, _sequences(frames, kind))
        if places:
            values = np.concatenate([model[name].ravel() for name in PARTS]).astype(np.float64)
            yield pd.DataFrame({"place": np.arange(len(values)), "value": values * places, "n": places})

    means = sequences.mapInPandas(learn, "place int, value double, n long").groupBy("place")
    means = means.agg((F.sum("value") / F.sum("n")).alias("value")).toArrow().to_pandas().sort_values("place")
    if means.empty:
        return model
    parts = np.split(means["value"].to_numpy(dtype=np.float32), np.cumsum([model[name].size for name in PARTS])[:-1])
    return {name: part.reshape(model[name].shape) for name, part in zip(PARTS, parts, strict=True)}


def document_scores(
    docs: DataFrame,
    training: Column,
    vocabulary: bytes,
    classes: int = 192,
    hot_words: int = 200_000,
) -> DataFrame:
    """Log10 probability of every document, under the model and under word counts alone.

    Rows for which ``training`` holds are learned from; NULL is false.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known``
    (tokens among the training tokens), ``train_tokens``, ``base_score``
    (add-one word counts) and ``score`` (model), one row per input row.
    NULL and empty texts consist of the end alone. An empty table gives no
    rows.
    """
    learned = docs.where(F.coalesce(training, F.lit(False)))
    counts = saved(word_counts(learned), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, distinct = int(total[0]), int(total[1])
    hot = counts.orderBy(F.desc("n"), "word").limit(hot_words).toArrow().to_pandas()
    known = dict(zip(hot["word"].tolist(), hot["n"].tolist(), strict=True))

    size, first = _processor(vocabulary).get_piece_size(), classes * 2 // 3
    sums = subword_counts(counts, vocabulary, 2 * size)
    class_of = np.concatenate((classes_of(sums[0, :size], first), first + classes_of(sums[0, size:], classes - first)))
    share = np.log((sums[0] + 1) / np.bincount(class_of, weights=sums[0] + 1)[class_of])
    # The words that begin with a class share its probability by count; new ones get as much as those seen once.
    once = np.bincount(class_of[:size], weights=sums[1, :size]) + 1
    room = np.log(np.bincount(class_of[:size], weights=sums[0, :size]) + once)
    new = np.log(once)
    model = learned_model(learned, class_of, classes, vocabulary)
    held = docs.sparkSession.sparkContext.broadcast((known, class_of, share, room, new, model))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _DOCS_AT_ONCE):
                yield from _score(frame.iloc[start : start + _DOCS_AT_ONCE])

    def _score(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        known, class_of, share, room, new, model = held.value
        texts = [_words(text) for text in frame["text"]]
        lengths = np.array([len(words) for words in texts])
        codes, distinct_words = pd.factorize(np.array([w for words in texts for w in words], dtype=object))
        distinct_words = distinct_words.tolist()
        doc = np.repeat(np.arange(len(texts)), lengths)

        seen = np.array([known.get(w, 0) for w in distinct_words], dtype=np.float64)[codes]
        hot_score = np.bincount(doc, weights=np.log10(seen + 1), minlength=len(texts))
        hot_known = np.bincount(doc, weights=seen > 0, minlength=len(texts)).astype(np.int64)

        ids, sizes = _cut(distinct_words, vocabulary)
        per_word = sizes[codes]
        starts = np.cumsum(per_word) - per_word
        moved = np.repeat((np.cumsum(sizes) - sizes)[codes] - starts, per_word)
        ids = ids[moved + np.arange(len(moved))]
        per_doc = np.bincount(doc, weights=per_word, minlength=len(texts)).astype(np.int64)
        after = class_of[ids]
        before = np.empty_like(after)
        before[1:] = after[:-1]
        before[np.cumsum(per_doc) - per_doc] = class_of[2]
        logs, begun = (part.astype(np.float64) for part in log_probs(model, before, after, per_doc, first))
        # That a word begins here is given; a spelled word before it has to end.
        begins = logs[starts] - begun[starts]
        ends = np.append(begun[starts[1:]], 0.0)
        ends[np.cumsum(lengths) - 1] = 0.0
        logs[starts] = 0.0
        spelled = (new[after[starts]] + np.add.reduceat(logs + share[ids], starts) + ends) / math.log(10)
        whole = np.where(seen > 0, np.log10(np.maximum(seen, 1)), spelled)
        scores = np.bincount(doc, weights=(begins - room[after[starts]]) / math.log(10) + whole, minlength=len(texts))
        yield pd.DataFrame(
            {
                "row": frame["row"].to_numpy(), "word": None, "n": None, "doc_id": frame["doc_id"].astype("Int64"),
                "n_tokens": lengths, "hot_known": hot_known, "hot_score": hot_score, "score": scores,
            }
        )
        # Words outside the broadcast table are looked up by a join.
        rare = np.flatnonzero(seen == 0)
        pairs, at, n = np.unique(doc[rare] * len(distinct_words) + codes[rare], return_inverse=True, return_counts=True)
        hashes = np.array([0 if w in known else _hashed(w) for w in distinct_words], dtype=np.int64)
        yield pd.DataFrame(
            {
                "row": frame["row"].to_numpy()[pairs // len(distinct_words)], "word": hashes[pairs % len(distinct_words)],
                "n": n, "doc_id": None, "n_tokens": None, "hot_known": None, "hot_score": None,
                "score": np.bincount(at, weights=spelled[rare], minlength=len(pairs)),
            }
        )

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    found = saved(rows.mapInPandas(score, _ROWS), "scored")
    cold = counts.join(F.broadcast(docs.sparkSession.createDataFrame(hot[["word"]], "word string")), "word", "left_anti")
    cold = cold.select(F.xxhash64("word").alias("word"), F.col("n").alias("seen"))
    rare = found.where("word IS NOT NULL").select("row", "word", "n", "score").join(cold, "word").groupBy("row")
    rare = rare.agg(
        F.sum(F.col("n") * F.log10(F.col("seen") + 1)).alias("rare_score"),
        F.sum("n").alias("rare_known"),
        # Counted words are not spelled.
        F.sum(F.col("n") * F.log10("seen") - F.col("score")).alias("counted"),
    )
    base = F.col("hot_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * math.log10(tokens + distinct + 1)
    return found.where("word IS NULL").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("hot_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("counted", F.lit(0.0))).alias("score"),
    )


def _hashed(word: str) -> int:
    """The hash that Spark's xxhash64 gives."""
    value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 42)
    return value - (1 << 64) if value >> 63 else value


ship_by_value(sys.modules[__name__])
