"""Corpus operators against plain-Python versions, on small made-up texts with odd rows."""

import hashlib
import io
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dfelake.llm import attention, subwords, warc, winnowing
from dfelake.llm.exact_dedup import exact_copies
from dfelake.llm.line_dedup import without_repeated_lines
from dfelake.llm.lm_scores import document_scores
from dfelake.llm.mixing import mixed_to_targets
from dfelake.llm.quality import with_quality, with_word_scores
from dfelake.llm.sharding import interleaved_shards
from dfelake.llm.simhash import fingerprint, fingerprints, near_copies, near_links

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    """Random made-up texts with copies, a long text, empty and NULL texts, and an extra column named like an output."""
    random.seed(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "so", "ti", "vu", "wé")]
    rows = []
    for i in range(120):
        lang = ("en", "de")[i % 3 == 0]
        text = "\n".join(" ".join(lang + random.choice(words) for _ in range(12)) for _ in range(random.randint(1, 5)))
        rows.append((i, text, lang, None if i % 11 == 0 else f"s{i % 4 // 2}", len(text), "x"))
    rows += [(200 + i, rows[5][1].encode().upper().decode() if i % 2 else rows[5][1], "en", "s0", 1, "x") for i in range(30)]
    rows += [(300, "", "en", "s1", 0, "x"), (301, None, None, None, None, None), (302, "a", "en", "s1", 1, "x")]
    rows += [(303, "lorem ipsum " * 9000, "en", "s1", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA).cache()


def collected(df, *names):
    return {r[0]: r[1:] for r in df.select("doc_id", *names).collect()}


def lowered(text):
    return (text or "").encode().lower().decode()


def test_exact_copies(docs):
    groups = defaultdict(list)
    for doc_id, text in docs.select("doc_id", "text").collect():
        groups[lowered(text)].append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert collected(exact_copies(docs), "keep_id", "group_size", "kept") == expected


def test_shards_are_even_gapless_and_mixed(docs):
    rows = interleaved_shards(docs, 4).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    sizes = [len(part) for part in by_shard.values()]
    assert len(rows) == docs.count() and max(sizes) - min(sizes) <= 1
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    for source in ("s0", "s1", None):
        held = [sum(r.source == source for r in part) for part in by_shard.values()]
        assert max(held) - min(held) <= 2


def test_near_links_equal_brute_force_also_in_crowded_segments(spark):
    random.seed(5)
    values = {random.getrandbits(63) for _ in range(40)}
    for value in list(values)[:10]:
        values |= {value ^ sum(1 << b for b in random.sample(range(63), random.randint(1, 5))) for _ in range(60)}
    values = sorted(values)
    expected = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 3}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for crowd in (3, 1000):
        assert {tuple(r) for r in near_links(prints, 3, crowd).collect()} == expected


def test_near_copies_group_and_name_by_smallest_id(docs):
    found = collected(near_copies(docs, 3), "fingerprint", "component_id")
    assert len(found) == docs.count()
    assert {found[i][1] for i in [5, *range(200, 230)]} == {5}
    assert found[300] == found[301] == (0, 300)
    assert fingerprint("one two", 3) == fingerprint("ONE\ttwo ", 3) != 0


def test_tables_of_fingerprints_are_never_broadcast(docs):
    for found in (near_copies(docs, 3), near_links(docs.select(F.xxhash64("text").alias("fingerprint")))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lines_one_edit_apart_go_and_the_earliest_stays(spark):
    first = "the first line of a made-up text"
    rows = [
        (2, "something else in this line\n" + first.replace("first", "fist")),
        (1, f"{first}\n\nshort\n{first}"),
        (3, f"{first}x\nshort\nshorts\n{first.replace('made', 'mdae')}"),
        (4, first),
        (5, None),
        (6, ""),
    ]
    found = collected(without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")), "text", "removed_lines")
    assert found == {
        1: (f"{first}\n\nshort", 1),
        2: ("something else in this line", 1),
        3: (f"shorts\n{first.replace('made', 'mdae')}", 2),
        4: ("", 1),
        5: (None, 0),
        6: ("", 0),
    }


def test_near_lines_equal_brute_force(spark):
    """Made-up lines with one or two edits anywhere, in letters of one to four bytes."""
    random.seed(11)
    lines = ["".join(random.choice("abé漢😀 ") for _ in range(random.randint(20, 26))).replace("  ", "ab") for _ in range(25)]
    for line in list(lines):
        for _ in range(4):
            edited = list(line)
            for _ in range(random.randint(1, 2)):
                at = random.randrange(len(edited))
                edited[at : at + random.randint(0, 1)] = random.choice(["", "x", "é", "😀"])
            lines.append("".join(edited))
    random.shuffle(lines)

    def near(a, b):
        a, b = sorted((a, b), key=len)
        same = next((i for i, c in enumerate(a) if c != b[i]), len(a))
        return a == b or len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]

    expected = {
        i: int(any(near(line, other) and min(len(line), len(other)) >= 20 or line == other for other in lines[:i]))
        for i, line in enumerate(lines)
    }
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id: r.removed_lines for r in found.collect()} == expected
    assert 20 < sum(expected.values()) < 100


def test_mixing_meets_the_targets(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    some = docs.where("doc_id < 120")
    found = mixed_to_targets(some, labels, {"en": 1.0, "de": 1.0}).collect()
    tokens = defaultdict(float)
    for r in found:
        tokens[r.lang] += r.rate * r.tokens
    assert tokens["de"] == pytest.approx(tokens["en"], rel=0.02)
    every = mixed_to_targets(docs, labels, {"en": 1.0, "de": 1.0}, least_rate=1.0).collect()
    assert len(every) == docs.count() and min(r.copies for r in every) >= 1


def test_quality_rejects_text_unlike_the_trusted(spark, docs):
    junk = [(900 + i, " ".join(f"{i}#{j}%%" for j in range(80)), "en", "s0", 1, "x") for i in range(5)]
    both = docs.unionByName(spark.createDataFrame(junk, SCHEMA))
    labels = docs.where("doc_id < 120").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    kept = collected(with_quality(both, labels), "kept")
    assert not any(kept[900 + i][0] for i in range(5))
    assert sum(kept[i][0] for i in range(120)) >= 118 and kept[300][0] and kept[301][0]


def test_quality_rejects_repeated_words_but_keeps_short_texts(spark, docs):
    word = docs.where("doc_id = 1").first().text.split()[0]
    more = [(900, f"{word} " * 400, "en", "s0", 1, "x"), (901, word, "en", "s0", 1, "x"), (902, f"{word} {word}", "en", "s0", 1, "x")]
    # Made-up trusted texts in which the word is common but seldom repeated at once.
    rng = random.Random(4)
    others = [w for w in docs.where("doc_id = 2").first().text.split() if w != word]
    texts = [" ".join(w for _ in range(30) for w in (word, rng.choice(others), rng.choice(others))) for _ in range(150)]
    more += [(1000 + i, text + f" {word} {word}" * (i % 2), "en", "s0", 1, "x") for i, text in enumerate(texts)]
    both = spark.createDataFrame(more, SCHEMA)
    labels = both.where("doc_id >= 1000").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    kept = collected(with_quality(both, labels), "kept")
    assert kept[901][0] and kept[902][0] and sum(kept[1000 + i][0] for i in range(150)) >= 148
    assert not kept[900][0]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return subwords.read_vocabulary(spark, f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def test_chunked_encoding_equals_the_library_and_decodes(docs, vocabulary):
    found = subwords.decoded(subwords.encoded(docs, vocabulary, chunk_chars=100), vocabulary)
    whole = subwords._processor(vocabulary)
    for r in found.select("text", "ids", "decoded").collect():
        assert r.decoded == (r.text or "") and list(r.ids) == whole.encode(r.text or "")


def test_chunks_settle_ties_like_the_library(spark, data_root, vocabulary):
    texts = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    whole = subwords._processor(vocabulary)
    for r in subwords.encoded(texts, vocabulary, chunk_chars=150).collect():
        assert list(r.ids) == whole.encode(r.text or "")


def test_language_model_beats_word_counts_on_held_out_text(docs, vocabulary):
    found = document_scores(docs, F.col("doc_id") % 5 != 0, vocabulary, classes=64, hot_words=20).collect()
    assert len(found) == docs.count()
    held = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 120]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.doc_id: r.n_tokens for r in found}[301] == 1


def test_language_model_reads_words_to_their_end(spark, docs, vocabulary):
    unseen = spark.createDataFrame([(900, "qa"), (901, "qa" + "字漢" * 40), (902, "qa" + "漢字" * 20)], "doc_id long, text string")
    cut = subwords._processor(vocabulary).encode([r.text for r in unseen.collect()])
    assert len({ids[0] for ids in cut}) == 1
    both = docs.select("doc_id", "text").union(unseen)
    found = collected(document_scores(both, F.col("doc_id") < 900, vocabulary, classes=64), "score")
    assert found[900][0] > found[902][0] > found[901][0]


def test_language_model_learns_from_the_end_of_long_texts(spark, vocabulary):
    late = "one two " * 10_500 + "three four " * 2000
    rows = [(1, late), (2, "three four " * 50), (3, "four four three three " * 25)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = collected(document_scores(texts, F.col("doc_id") == 1, vocabulary, classes=64), "score", "base_score")
    assert found[2][1] == pytest.approx(found[3][1])
    assert found[2][0] > found[3][0] + 50


def test_training_lowers_the_loss():
    # Made-up classes, in which the last one alone does not tell the next.
    text = np.tile(np.array([1, 2, 3, 1, 3, 2, 2, 3]), 10_000)
    before, lengths = np.roll(text, 1), np.full(800, 100)
    model = attention.new_model(np.bincount(before * 4 + text, minlength=16).reshape(4, 4).astype(float))
    learned, places = attention.trained(model, [(text, lengths)])
    assert places == len(text)
    start, end = (attention.log_probs(m, before, text, lengths, 2)[0].mean() for m in (model, learned))
    assert end > start + 0.1


def test_attention_slopes_equal_differences():
    random = np.random.default_rng(1)
    model = {name: part.astype(np.float64) for name, part in attention.new_model(random.integers(0, 9, (5, 5)).astype(float)).items()}
    ids, after = random.integers(0, 5, (2, 3, attention.WIDTH))
    scored = np.ones(ids.shape, dtype=bool)
    ends = np.full(3, attention.WIDTH)

    def loss() -> float:
        weights, gathered = attention._attend(model, ids)
        likely = attention._exp_logits(model, ids[scored], gathered[scored])
        return -np.log(likely[np.arange(ends.sum()), after[scored]] / likely.sum(axis=1)).mean()

    for name, slope in zip(attention.PARTS, attention._gradients(model, ids, after, scored), strict=True):
        place = (2, 1)
        held = model[name][place]
        model[name][place] = held + 1e-5
        up = loss()
        model[name][place] = held - 1e-5
        down = loss()
        model[name][place] = held
        assert slope[place] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-7)


def test_every_place_is_scored_once():
    lengths = np.array([1, 5, attention.WIDTH, attention.WIDTH + 1, 100])
    at, scored = attention.windows(lengths)
    assert sorted(at[scored]) == list(range(lengths.sum()))


def test_winnowing_equals_brute_force_and_keeps_its_guarantee():
    random.seed(1)
    text = "".join(random.choice("abé 𝄞") for _ in range(900)) + "a" * 300
    with np.errstate(over="ignore"):
        hashes = winnowing.gram_hashes(text, 7).tolist()
    assert len(set(hashes[-200:])) == 1 and len(hashes) == len(text) - 6
    chosen = {max(range(i, i + 10), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - 9)}
    found, positions = winnowing.winnow(text, 7, 10)
    assert positions.tolist() == sorted(chosen) and found.tolist() == [hashes[p] for p in sorted(chosen)]
    assert len(winnowing.winnow("", 7, 10)[0]) == 0 and len(winnowing.winnow("ab", 7, 10)[0]) == 1


def test_archives_round_trip_in_small_splits(spark):
    # Made-up pages; one holds bytes that look like the start of a record.
    pages = [(i, f"http://x/{i}", "<p>" + hashlib.md5(str(i % 20).encode()).hexdigest() * 40) for i in range(60)]
    pages += [(100, None, None), (101, "u", ""), (102, "u", "WARC/1.1\r\n\r\n" + "é" * 3000)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {int(r.record_id): r for r in warc.read_archives(spark, archives, split_bytes=500).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[page_id]
        first = min(i for i, _, h in pages if (h or "") == (html or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.refers_to == (None if first == page_id else str(first))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload


def test_damaged_records_are_reported_and_blocks_read_once(spark, tmp_path):
    """Some bytes of an archive are deliberately overwritten."""
    pages = [(i, f"http://x/{i}", f"{i} " + hashlib.sha256(str(i).encode()).hexdigest() * 9 + str(random.random())) for i in range(300)]
    written = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()
    path = max(written, key=lambda r: r.bytes).archive
    with open(path.removeprefix("file:"), "rb") as file:
        content = bytearray(file.read())

    class Counted(io.BytesIO):
        taken = 0

        def read(self, *size):
            found = super().read(*size)
            self.taken += len(found)
            return found

    source = Counted(content)
    whole = list(warc.records_in_range(source, 0, len(content)))
    assert source.taken <= 2 * len(content) and all(text is not None for _, _, text in whole)
    # The end of a record holds its checksum.
    content[whole[3][0] - 6] ^= 255
    damaged = tmp_path / "damaged.warc.gz"
    damaged.write_bytes(content)
    archives = spark.createDataFrame([(f"file://{damaged}", len(content))], "archive string, bytes long")
    found = {r.offset: r for r in warc.read_archives(spark, archives, split_bytes=5000).collect()}
    assert sorted(found) == [offset for offset, _, _ in whole]
    assert [r.offset for r in found.values() if r.damaged] == [whole[2][0]]
    assert found[whole[2][0]].payload is None and found[whole[2][0]].payload_bytes == len(whole[2][2])


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).limit(0)
    assert exact_copies(none).count() == interleaved_shards(none, 3).count() == near_copies(none, 3).count() == 0
    assert without_repeated_lines(none).count() == subwords.encoded(none, vocabulary).count() == 0
    assert mixed_to_targets(none, labels, {"en": 1.0}).count() == with_quality(none, labels).count() == 0
    assert document_scores(none, F.lit(True), vocabulary).count() == 0
    assert warc.read_archives(docs.sparkSession, warc.write_archives(none.selectExpr("doc_id page_id", "text url", "text html"))).count() == 0


def test_whole_texts_reach_python_in_small_batches(docs, vocabulary):
    """An Arrow batch holds up to 10,000 whole texts, whatever their length; plain functions get a hundred."""
    scored = with_word_scores(docs, {"levels": [], "words": {}})
    for found in (scored, fingerprints(docs, 3), subwords.encoded(docs, vocabulary)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan, plan
