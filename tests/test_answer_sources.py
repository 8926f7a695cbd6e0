"""Served answers and similar errors against plain Python, on made-up rows."""

import datetime as dt
import os
import random
import re

import pytest

from dfelake import session
from dfelake.operators import served, similar
from dfelake.plans import answers


def test_similar_errors_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    texts = ["Rejeição: " + " ".join(rng.choices(words, weights=range(1, 31), k=rng.randint(0, 6))) for _ in range(300)]
    texts += [None, "", "CÓDIGO código-Código!", "código"]
    rows = [(i, text) for i, text in enumerate(texts)]
    schema = "id_error long, description string"
    found = similar.similar_errors(
        spark.createDataFrame(rows[::3], schema), spark.createDataFrame(rows[1::2], schema), session.run_folder(spark, "tests-similar")
    )
    held = {i: set(re.findall(r"[^\W_]+", (text or "").lower())) for i, text in rows}
    expected = set()
    for i, _ in rows[::3]:
        near = [(-len(held[i] & held[j]) / len(held[i] | held[j]), j) for j, _ in rows[1::2] if held[i] & held[j]]
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(near)[:3], start=1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_similar_curated_errors_on_the_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    last = {}
    for r in sorted(answers.curated(spark, folder).collect(), key=lambda r: r.line_no):
        last[r.id_error] = r
    held = lambda text: set(re.findall(r"[^\W_]+", (text or "").lower()))
    curated = {i: held(r.description) for i, r in last.items() if i is not None and r.causa_raiz is not None and r.correcao is not None}
    expected = set()
    for r in answers.unanswered_errors(spark, folder).collect():
        own = held(r.description)
        near = sorted((-len(own & other) / len(own | other), i) for i, other in curated.items() if own & other)[:3]
        expected |= {(r.id_error, rank, i, -s) for rank, (s, i) in enumerate(near, start=1)}
    assert expected and {tuple(r) for r in answers.similar_curated_errors(spark, folder).collect()} == expected


def test_feedback_meets_the_answer_served_at_the_time(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    moment = lambda: start + dt.timedelta(hours=6 * rng.randint(0, 24))
    history = [(rng.randint(1, 3), moment(), f"v{rng.randint(1, 2)}", rng.choice(["A", "B", None]), rng.choice(["X", None])) for _ in range(60)]
    feedback = [(rng.choice([1, 1, 1, 2, 4, None]), rng.choice([moment(), moment(), None]), n) for n in range(400)]
    found = served.with_served_answer(
        spark.createDataFrame(feedback, "id_error long, data_feedback timestamp_ntz, n int"),
        spark.createDataFrame(history, "id_error long, data_execucao timestamp_ntz, versao string, origem string, confianca string"),
    )
    first = lambda value: (value is not None, value or "")
    for r in found.collect():
        known = [h for h in history if h[0] == r.id_error and r.data_feedback and h[1] <= r.data_feedback]
        latest = max(((h[1], h[2]) for h in known), default=None)
        best = min(([h[3], h[4]] for h in known if (h[1], h[2]) == latest), key=lambda a: tuple(map(first, a)), default=None)
        assert (r.answer and list(r.answer)) == best
    assert found.count() == len(feedback)
