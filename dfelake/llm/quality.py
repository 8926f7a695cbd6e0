"""Filter documents by how well a language model of trusted text predicts them.

The model is an n-gram model over words with interpolated modified
Kneser-Ney smoothing. Its counts come from documents labelled as good, and
are joined in Spark to give each n-gram's probability and each context's
back-off weight. Text that reads like none of the trusted text is
perplexing. A text that repeats a few words need not be, so the variety of
its words is judged beside it. Both are limited at quantiles of the trusted
documents of the same language.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import saved, whole_text

#: Stands before a document's first word. No word holds white space.
START = " "
_TURN = 21
_BLOCK = 200
#: Limits of so many languages are broadcast.
FEW_LANGUAGES = 10_000


def _key(words: list[Column]) -> Column:
    """One long for an n-gram: the words' hashes, each turned by its place, combined by XOR."""
    turned = []
    for place, word in enumerate(reversed(words)):
        hashed, by = F.xxhash64(word), _TURN * place
        turned.append(hashed if not by else F.shiftleft(hashed, by).bitwiseOR(F.shiftrightunsigned(hashed, 64 - by)))
    return reduce(Column.bitwiseXOR, turned)


def _turned(hashes: np.ndarray, place: int) -> np.ndarray:
    by = np.uint64(_TURN * place)
    return (hashes << by) | (hashes >> (np.uint64(64) - by)) if place else hashes


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    seen = [F.sum((F.col("count") == n).cast("long")) for n in (1, 2, 3, 4)]
    n1, n2, n3, n4 = (value or 0 for value in counts.agg(*seen).first())
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(value, 0.05), place + 0.95) for place, value in enumerate(found)]


def kneser_ney(texts: DataFrame, order: int) -> list[tuple[DataFrame, DataFrame]]:
    """For each order from 1: n-gram keys with their share, and context keys with their back-off weight.

    Below the highest order an n-gram counts the different words seen
    before it.
    """
    words = F.concat(F.array_repeat(F.lit(START), order - 1), F.expr("filter(split(text, '[ \\t-\\r]+'), w -> w != '')"))
    spans = texts.select(words.alias("w")).where(F.size("w") >= order)
    spans = spans.select("w", F.explode(F.sequence(F.lit(1), F.size("w") - order + 1)).alias("i"))
    names = [f"w{i}" for i in range(order)]
    spans = spans.select(*(F.element_at("w", F.col("i") + i).alias(name) for i, name in enumerate(names)))
    counts = saved(spans.groupBy(*names).count(), f"grams{order}")
    levels = []
    for n in range(order, 0, -1):
        own = names[order - n :]
        once, twice, more = _discounts(counts)
        context = own[:-1]
        kinds = {"n1": F.col("count") == 1, "n2": F.col("count") == 2, "n3": F.col("count") > 2}
        sums = [F.sum(kind.cast("long")).alias(name) for name, kind in kinds.items()]
        contexts = counts.groupBy(*context).agg(F.sum("count").alias("total"), *sums)
        weight = (F.col("n1") * once + F.col("n2") * twice + F.col("n3") * more) / F.col("total")
        taken = F.when(F.col("count") == 1, once).when(F.col("count") == 2, twice).otherwise(more)
        joined = counts.join(contexts, context) if context else counts.join(F.broadcast(contexts))
        share = ((F.col("count") - taken) / F.col("total")).cast("float").alias("value")
        context_key = _key([F.col(c) for c in context]) if context else F.lit(0).cast("long")
        levels.append(
            (
                joined.select(_key([F.col(c) for c in own]).alias("key"), share),
                contexts.select(context_key.alias("key"), weight.cast("float").alias("value")),
            )
        )
        if n > 1:
            counts = saved(counts.groupBy(*own[1:]).count(), f"grams{n - 1}")
    return levels[::-1]


def _table(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values as arrays, sorted by key."""
    found = df.toArrow().to_pandas()
    keys = found["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["value"].to_numpy(dtype=np.float32)[order]


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    known, values = table
    if not len(known):
        return np.full(len(keys), missing, dtype=np.float32)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], np.float32(missing))


def log10_probs(model: dict, words: list[str]) -> np.ndarray:
    """Log probability of each word after the words before it."""
    levels, known = model["levels"], model["words"]
    order = len(levels)
    ids = np.array([known[START]] * (order - 1) + [known.get(w, 0) for w in words], dtype=np.int64).view(np.uint64)
    last = ids[order - 1 :]
    # Words that the trusted text lacks share what its single words leave over.
    (shares, backoff), unseen = levels[0], len(known) + 1
    left = backoff[1][0] if len(backoff[1]) else 1.0
    found = _find(shares, last, 0.0) + left / unseen
    context, grams = np.zeros_like(last), last
    for n in range(1, order):
        before = ids[order - 1 - n : len(ids) - n]
        context = context ^ _turned(before, n - 1)
        grams = grams ^ _turned(before, n)
        shares, backoff = levels[n]
        found = _find(backoff, context, 1.0) * found + _find(shares, grams, 0.0)
    return np.log10(found)


def trusted_ids(labels: DataFrame, held_out: bool) -> DataFrame:
    """Ids of documents labelled as good and not toxic: one half for training, the other held out."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0")
    return good.where(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == int(held_out)).select("doc_id").distinct()


def trusted_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of at most ``most`` trusted training documents, chosen by a hash of their id."""
    chosen = docs.select("doc_id").join(trusted_ids(labels, held_out=False), "doc_id")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # The ids are few by construction; the texts are dealt out for the counting.
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(whole_text().alias("text"))
    return saved(texts.repartition(16), "trusted")


def train(texts: DataFrame, order: int) -> dict:
    """The model's tables. Their size is bounded by ``order`` times the words of ``texts``."""
    levels = [tuple(_table(df) for df in level) for level in kneser_ney(texts, order)]
    words = texts.select(F.explode(F.split("text", "[ \\t-\\r]+")).alias("word")).where("word != ''").distinct()
    words = words.union(texts.sparkSession.createDataFrame([(START,)], "word string"))
    known = words.select("word", F.xxhash64("word").alias("key")).toArrow().to_pandas()
    return {"levels": levels, "words": dict(zip(known["word"].tolist(), known["key"].tolist(), strict=True))}


def with_word_scores(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``words``, ``distinct_words`` (long) and ``log10_prob`` (double, of the whole text).

    Distinct words are counted anew every 200 words, so long texts are not taken for repetitive.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    # Plain Python functions get rows a hundred at a time, where Arrow batches would hold thousands of whole texts.
    @F.udf("struct<words: long, distinct_words: long, log10_prob: double>", useArrow=False)
    def scored(text: str | None) -> tuple[int, int, float]:
        words = [w for w in (text or "").translate(_SPACES).split(" ") if w]
        log10_prob = float(log10_probs(held.value, words).sum(dtype=np.float64)) if words else 0.0
        distinct = sum(len(set(words[i : i + _BLOCK])) for i in range(0, len(words), _BLOCK))
        return len(words), distinct, log10_prob

    return docs.withColumn("_scored", scored(F.col("text").cast("string"))).select("*", "_scored.*").drop("_scored")


def _perplexity(usual: Column, prior_words: int) -> Column:
    """Log10 perplexity, drawn towards ``usual`` as if by ``prior_words`` more words of it, which steadies short texts."""
    return (-F.col("log10_prob") + usual * prior_words) / (F.col("words") + prior_words)


def _variety(prior_words: int) -> Column:
    """Share of distinct words, as if with ``prior_words`` more, all distinct, which spares short texts."""
    return (F.col("distinct_words") + prior_words) / (F.col("words") + prior_words)


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    most_trusted: int = 2000,
    quantile: float = 0.998,
    margin: float = 0.1,
    variety_margin: float = 0.05,
    prior_words: int = 20,
    min_language: int = 20,
) -> DataFrame:
    """Judge every document by its perplexity under a model of trusted text, and by the variety of its words.

    ``labels`` (doc_id, quality, toxic) names trusted documents. At most
    ``most_trusted`` of one half train the model. The other half sets the
    limits: for each language with ``min_language`` of them, the ``quantile`` of their log10 perplexity plus
    ``margin``, and as low a quantile of their variety less
    ``variety_margin``. Other languages, NULL included, share their limits.

    Returns the columns of ``docs`` plus ``words``, ``perplexity``,
    ``limit`` (both log10), ``variety``, ``least_variety`` and ``kept``. A document without words, NULL and
    empty texts included, has the usual perplexity and is kept. Without
    trusted documents nothing is rejected. An empty table gives no rows.
    """
    model = train(trusted_sample(docs, labels, most_trusted), order)
    added = ("words", "perplexity", "limit", "variety", "least_variety", "kept")
    own = [c for c in docs.columns if c not in added]
    held = docs.join(trusted_ids(labels, held_out=True), "doc_id", "left_semi").select("lang", "text")
    held = with_word_scores(held, model).select("lang", "words", "distinct_words", "log10_prob")
    # Filtered after it is written: below the join the filter would score all documents once more.
    held = saved(held, "held_out").where("words > 0")

    plain = _perplexity(F.lit(0.0), 0)
    every = held.agg(F.percentile_approx(plain, 0.5).alias("usual")).first().usual
    if every is None:
        every, above, below = 0.0, float("inf"), float("-inf")
    else:
        above = F.percentile_approx(_perplexity(F.lit(every), prior_words), quantile)
        above, below = held.agg(above, F.percentile_approx(_variety(prior_words), 1 - quantile)).first()
    usual = held.groupBy("lang").agg(F.percentile_approx(plain, 0.5).alias("usual"), F.count(F.lit(1)).alias("n"))
    usual = usual.where((F.col("n") >= min_language) & F.col("lang").isNotNull())
    limits = held.join(usual, "lang").groupBy("lang", "usual")
    limits = limits.agg(
        F.percentile_approx(_perplexity(F.col("usual"), prior_words), quantile).alias("limit"),
        F.percentile_approx(_variety(prior_words), 1 - quantile).alias("least_variety"),
    )
    limits = saved(limits, "limits")
    if limits.count() <= FEW_LANGUAGES:
        limits = F.broadcast(limits)

    scored = with_word_scores(docs.select(*own), model).join(limits, "lang", "left")
    usual, limit = F.coalesce("usual", F.lit(every)), F.coalesce("limit", F.lit(above)) + margin
    least = F.coalesce("least_variety", F.lit(below)) - variety_margin
    scored = scored.withColumns(
        {"perplexity": _perplexity(usual, prior_words), "limit": limit, "variety": _variety(prior_words), "least_variety": least}
    )
    kept = (F.col("perplexity") <= F.col("limit")) & (F.col("variety") >= F.col("least_variety"))
    return scored.select(*own, *added[:-1], kept.alias("kept"))


_SPACES = {ord(c): " " for c in "\t\n\v\f\r"}
ship_by_value(sys.modules[__name__])
