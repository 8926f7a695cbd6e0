"""Importance resampling against plain Python, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tokenizers import Regex, pre_tokenizers

from dfelake.llm.resampling import SEPARATORS, feature_buckets, resampled, word_offsets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall((text or "").encode().lower().decode())
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs, targets, percent, longest, buckets, least_words):
    held = {doc_id: plain_features(text, longest) for doc_id, text in docs}
    source = Counter(crc32(f.encode()) % buckets for features, _ in held.values() for f in features)
    wanted = Counter(crc32(f.encode()) % buckets for text in targets for f in plain_features(text, longest)[0])
    s_all, t_all = source.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(buckets)]
    rows = {}
    for doc_id, (features, _) in held.items():
        weight = sum(gain[crc32(f.encode()) % buckets] for f in features)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    eligible = sorted((d for d in rows if held[d][1] >= least_words), key=lambda d: (-rows[d][2], d))
    rank = {d: i for i, d in enumerate(eligible[: percent * len(eligible) // 100], start=1)}
    return {d: (*row, rank.get(d)) for d, row in rows.items()}


def test_draw_equals_plain_python(spark):
    rng = random.Random(5)
    words = ["Ka", "lo-mi", "né", "PU", "ra7", "É", "so\n", "x\x00y", "漢字"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "Ka " * 30_000), *((500 + i, docs[3][1]) for i in range(20))]
    targets = ["ka né né ra7", None, "zz " * 9]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_features int, place string")
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    for longest, least in ((1, 20), (3, 5)):
        found = resampled(frame, target, 10, longest=longest, buckets=97, least_words=least).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == plain_draw(docs, targets, 10, longest, 97, least)


def test_long_texts_are_split_in_parts_without_losing_runs():
    rng = random.Random(6)
    text = " ".join(rng.choices(["a", "bb", "ccc,", "d" * 40], k=500))
    splitter = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
    offsets = [pair for part in word_offsets(text, splitter, 30) for pair in part]
    assert [text[a:b] for a, b in offsets] == WORD.findall(text)
    for longest in (1, 2, 4):
        found, n_words = feature_buckets(text, longest, 1000, part_chars=30)
        features, expected = plain_features(text, longest)
        assert n_words == expected and Counter(found.tolist()) == Counter(crc32(f.encode()) % 1000 for f in features)


def test_draw_favours_texts_like_the_target(spark):
    docs = [(i, " ".join([("near" if i % 10 == 0 else "far") + str(j % 7) for j in range(30)])) for i in range(400)]
    target = spark.createDataFrame([("near1 near2 near3 near4 near5 near6 near0 " * 20,)], "text string")
    found = resampled(spark.createDataFrame(docs, "doc_id long, text string"), target, 10).where("rank IS NOT NULL").collect()
    assert len(found) == 40 and all(r.doc_id % 10 == 0 for r in found)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    found = resampled(docs, target, 100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert resampled(docs.limit(0), target, 10).count() == 0
