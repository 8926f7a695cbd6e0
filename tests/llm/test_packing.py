"""Best-fit packing against exhaustive search and direct encoding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dfelake.llm.packing import best_fit, fixed_sets, layout, packed, token_pieces


def fewest(lengths, capacity):
    """Fewest sequences, by trying every assignment."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = rooms.copy()
            rest.remove(room)
            place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(1)
    for _ in range(600):
        capacity = rng.choice([10, 13, 20, 30])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2), (capacity // 4, capacity)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(0, 8))]
        left = [lengths.count(size) for size in range(capacity + 1)]
        fixed = sum(times for times, _ in fixed_sets(left, capacity))
        rest = [size for size in range(capacity + 1) for _ in range(left[size])]
        assert fixed + fewest(rest, capacity) == fewest(lengths, capacity)
        assert sum(times for times, _ in best_fit(left, capacity)) <= fewest(rest, capacity) + 1


def test_layout_fills_sequences_when_short_pieces_abound():
    rng = random.Random(2)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1.2)) + 2) for _ in range(50_000))
    sequences = sum(times for times, _ in best_fit([counts[size] for size in range(2049)], 2048))
    assert sequences <= -(-sum(size * n for size, n in counts.items()) // 2048) * 1.001
    assert len(layout({size: n * 1_000_000 for size, n in counts.items()}, 2048)) < 20_000


def check_places(rows, capacity):
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def test_every_piece_gets_a_place_and_keeps_its_columns(spark):
    rng = random.Random(3)
    lengths = [rng.choice([7, 7, 7, 12, 30, 31, rng.randint(1, 64)]) for _ in range(3000)]
    rows = [(i, n, f"p{i}", i % 3) for i, n in enumerate(lengths)] + [(None, 7, None, None)] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, length long, part string, sequence_id long")
    found = packed(pieces.repartition(5), 64).collect()
    assert Counter((r.doc_id, r.length, r.part) for r in found) == Counter(row[:3] for row in rows)
    # Many lengths here leave gaps that no other length fills.
    assert check_places(found, 64) <= sum(row[1] for row in rows) / 64 * 1.05
    assert packed(pieces.limit(0), 64).count() == 0
    with pytest.raises(ValueError, match="from 1 to 20"):
        packed(pieces, 20)


def test_pieces_hold_the_tokenizers_ids(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    texts = ["Plain words, and it's  fine.\n\nYES", None, "", " ", "é ́x café a\tb\x1cc", "word " * 5000, "漢字" * 300, "<|endoftext|> 12 34"]
    texts += ["ΟΔΟΣ İstanbul Ünïcode, ǅ ﬁ ß. STRASSE\u00adn ñ ½ x² ª"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for r in token_pieces(docs, content, 100).orderBy("doc_id", "piece").collect():
        assert r.start == 100 * r.piece == sum(len(ids) for ids in found[r.doc_id])
        found[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
        assert r.length == len(found[r.doc_id][-1])
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sum(found[doc_id], []) == expected and all(len(ids) == 100 for ids in found[doc_id][:-1])
    assert zlib.crc32(np.array([0], "<u4").tobytes()) == 558161692


def test_whole_texts_reach_python_in_small_batches(spark):
    """An Arrow batch holds up to 10,000 whole texts, whatever their length; plain functions get a hundred."""
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = token_pieces(docs, "{}", 100)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
