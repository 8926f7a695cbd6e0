"""Mix a corpus to target domain weights, with soft domain membership.

A naive Bayes classifier learned from labelled documents gives every
document a probability for each domain. Document rates (how often a
document is used) are then fitted by least squares, so that the expected
tokens of each domain meet the target, with rates kept above a bound by
projection after every gradient step.

Everything runs as DataFrame expressions. Between the rounds only one
number per domain reaches the driver: a document's rate follows from its
probabilities and the steps so far.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dfelake.llm.common import saved, whole_text

_SPACES = "\t\n\v\f\r"


def _words(text: Column) -> Column:
    return F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " ")


def labelled_sample(docs: DataFrame, labels: DataFrame, domain: str, most: int) -> DataFrame:
    """Text and domain of at most ``most`` documents labelled as good, chosen by a hash of their id.

    The chosen ids are few by construction, so they are broadcast to fetch the texts.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    chosen = docs.select("doc_id").join(good, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(
        whole_text().alias("text"), F.col(domain).alias("domain")
    )


def word_weights(sample: DataFrame, domains: list[str], features: int) -> tuple[DataFrame, list[float]]:
    """Log probabilities of the ``features`` most frequent words in each domain, and the domains' log priors."""
    counts = [F.sum((F.col("domain") == name).cast("long")).alias(f"c{i}") for i, name in enumerate(domains)]
    known = sample.where(F.col("domain").isin(domains))
    first = known.agg(*counts).first()
    documents = [value or 0 for value in first]
    priors = [math.log((n + 1) / (sum(documents) + len(domains))) for n in documents]
    words = known.select("domain", F.explode(_words(F.col("text"))).alias("word")).where("word != ''")
    words = words.groupBy("word").agg(*counts, F.count(F.lit(1)).alias("n"))
    words = saved(words.orderBy(F.desc("n"), "word").limit(features), "features")
    totals = words.agg(*(F.sum(f"c{i}") for i in range(len(domains)))).first()
    weights = [
        F.log((F.col(f"c{i}") + 1) / F.lit(float((total or 0) + features))).alias(f"w{i}") for i, total in enumerate(totals)
    ]
    return words.select("word", *weights), priors


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("_hash"), F.octet_length(text).alias("_bytes")]


def domain_posteriors(docs: DataFrame, weights: DataFrame, priors: list[float], evidence: int) -> DataFrame:
    """Domain probabilities ``p0``, ``p1``, ... of every distinct text, its tokens and its number of rows.

    Neighbouring words are not independent, so a text speaks with the
    weight of at most ``evidence`` words, which keeps mixed texts mixed.
    """
    # The keys come first: beside the explode they would be worked out anew for every word.
    texts = docs.select(whole_text().alias("_text")).select("_text", *_text_key(F.col("_text")))
    words = texts.select("_hash", "_bytes", F.posexplode(_words(F.col("_text"))).alias("_at", "word"))
    sums = [F.sum(f"w{i}").alias(f"s{i}") for i in range(len(priors))]
    scored = (
        words.join(F.broadcast(weights), "word", "left")
        .groupBy("_hash", "_bytes")
        .agg(
            *sums,
            F.count("w0").alias("known"),
            F.sum((F.col("_at") == 0).cast("long")).alias("rows"),
            F.sum((F.col("word") != "").cast("long")).alias("tokens"),
        )
    )
    # Rows with the same text were summed together; means make their number cancel out.
    weight = F.least(F.col("known") / F.col("rows"), F.lit(float(evidence))) / F.greatest("known", F.lit(1))
    scores = [F.coalesce(F.col(f"s{i}") * weight, F.lit(0.0)) + prior for i, prior in enumerate(priors)]
    scored = scored.select("*", *(score.alias(f"l{i}") for i, score in enumerate(scores)))
    top = F.greatest(*(F.col(f"l{i}") for i in range(len(priors)))) if len(priors) > 1 else F.col("l0")
    shares = [F.exp(F.col(f"l{i}") - top) for i in range(len(priors))]
    whole = reduce(Column.__add__, shares)
    return scored.select(
        "_hash", "_bytes", "rows", (F.col("tokens") / F.col("rows")).alias("tokens"),
        *((share / whole).alias(f"p{i}") for i, share in enumerate(shares)),
    )


def _rate(steps: list[list[float]], least_rate: float) -> Column:
    """A document's rate after the given steps: one multiplier per domain and step."""
    rate = F.lit(1.0)
    for step in steps:
        moved = reduce(Column.__add__, (F.col(f"p{i}") * by for i, by in enumerate(step)))
        rate = F.greatest(F.lit(least_rate), rate + moved)
    return rate


def fit_rates(
    posteriors: DataFrame, shares: list[float], least_rate: float, tolerance: float = 1e-3, rounds: int = 40
) -> Column:
    """The rate of a row of ``posteriors`` at which expected domain tokens meet ``shares`` of their total.

    Minimises the squared misses, each divided by the domain's tokens. In
    that measure a step of one never overshoots, as the probabilities of a
    document add up to one. The rounds end when the domains' tokens hardly move. The total is the smallest at which no domain
    needs fewer tokens than there are.
    """
    steps: list[list[float]] = []
    wanted = have = before = None
    for _ in range(rounds):
        weight = F.col("tokens") * F.col("rows") * _rate(steps, least_rate)
        now = posteriors.agg(*(F.sum(weight * F.col(f"p{i}")) for i in range(len(shares)))).first()
        now = [value or 0.0 for value in now]
        if wanted is None:
            have = [max(value, 1e-9) for value in now]
            total = max((h / s for h, s in zip(have, shares, strict=True) if s > 0), default=0.0)
            wanted = [total * share for share in shares]
        misses = [w - n for w, n in zip(wanted, now, strict=True)]
        moved = misses if before is None else [n - b for n, b in zip(now, before, strict=True)]
        if max(map(abs, moved)) <= tolerance * sum(wanted):
            break
        before = now
        steps.append([miss / h for miss, h in zip(misses, have, strict=True)])
    return _rate(steps, least_rate)


def mixed_to_targets(
    docs: DataFrame,
    labels: DataFrame,
    targets: dict[str, float],
    domain: str = "lang",
    least_rate: float = 0.0,
    most_labelled: int = 4000,
    features: int = 2000,
    evidence: int = 25,
    seed: int = 29,
) -> DataFrame:
    """Give every document a rate and a whole number of copies that mix the corpus to ``targets``.

    ``targets`` maps domains to positive weights. ``labels`` (doc_id,
    quality) names the documents that the classifier learns from, at most
    ``most_labelled`` of them; their domain is in the column ``domain``.
    With ``least_rate=1`` no document is dropped, smaller domains are
    repeated instead.

    Returns the columns of ``docs`` plus ``domain_shares`` (map),
    ``tokens`` (words), ``rate`` and ``copies`` (the rate rounded up or
    down by a seeded hash of the id). NULL and empty texts, and texts
    without a known word, get the shares of the labelled documents. Rows
    with equal texts get equal rates. An empty table gives no rows.
    """
    names = sorted(targets)
    weight = sum(targets.values())
    weights, priors = word_weights(labelled_sample(docs, labels, domain, most_labelled), names, features)
    posteriors = saved(domain_posteriors(docs, weights, priors, evidence), "posteriors")
    rate = fit_rates(posteriors, [targets[name] / weight for name in names], least_rate)
    pairs = [part for i, name in enumerate(names) for part in (F.lit(name), F.col(f"p{i}"))]
    rates = posteriors.select(
        "_hash", "_bytes", F.create_map(*pairs).alias("domain_shares"), F.col("tokens").cast("long"), rate.alias("rate")
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    own = [c for c in docs.columns if c not in ("domain_shares", "tokens", "rate", "copies")]
    keyed = docs.select(*own, *_text_key(whole_text()))
    return keyed.join(rates, ["_hash", "_bytes"]).select(
        *own, "domain_shares", "tokens", "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies")
    )
