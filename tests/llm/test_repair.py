"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from dfelake.llm.repair import compressed, conversation_digests, leaves, precedes, repaired, stretch_matrices

SCHEMA = "conv_id long, turn long, role string, text string, pos string, part string"
WHITE = " \t\n\x0b\f\r"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def first_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(WHITE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        faults.append(fault)
        seen.add((role, text))
    return faults


def searched(turns):
    """Gaps, fault counts, cost, edits and digest by uniform-cost search."""
    faults, done = first_faults(turns), {}
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, edits, i, state, lines = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done[i, state] = cost, edits, lines
        due = DUE[state]
        heapq.heappush(heap, (cost + 3, edits + "I", i, due, (*lines, f"{NAMES[due]}:")))
        if i == len(turns):
            continue
        _, role, text = turns[i]
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state, lines))
        if faults[i] in ("", "truncated"):
            cost += 3 * (faults[i] == "truncated")
            heapq.heappush(heap, (cost + 3, edits + "R", i + 1, due, (*lines, f"{NAMES[due]}:{text}")))
            if role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[state] and role:
                heapq.heappush(heap, (cost, edits + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
    cost, edits, lines = min(done[len(turns), end] for end in ("", "a") if (len(turns), end) in done)
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def judged(turns):
    repair = repaired(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {
        r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, nothing))
        for r in repair.conversations.collect()
    }


def test_repair_equals_a_plain_search(spark):
    rng = random.Random(7)
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No!", "And then", " \n", "", None, "Why? ", "ü."]
    rows = [(None, 1, "user", "Who?", "x", "x"), (None, 1, "user", "Who?", "x", "x")]
    for conv_id in range(150):
        for turn in range(rng.randint(1, 9)):
            number = rng.choice([turn, turn, 2 * turn, None])
            rows.append((conv_id, number, rng.choice(roles[: rng.randint(2, 5)]), rng.choice(texts), "x", "x"))
    conversations = {}
    for conv_id, turn, role, text, *_ in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    order = lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode())
    expected = {conv_id: searched(sorted(turns, key=order)) for conv_id, turns in conversations.items()}
    assert judged(spark.createDataFrame(rows, SCHEMA)) == expected


def test_a_long_conversation_is_repaired_in_stretches(spark):
    rng = random.Random(8)
    turns = [(i // 2 + i // 500, rng.choice(["user", "assistant", "assistant"]), rng.choice(["a.", f"{i}.", f"{i}", ""])) for i in range(4000)]
    rows = [(1, *turn, "x", "x") for turn in turns] + [(2, 0, "user", "Alone.", "x", "x")]
    found = judged(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert found[1] == searched(sorted(turns))
    assert found[2][5:7] == (3, "KI")


def test_frequent_pairs_become_rules_that_spell_the_same_text():
    texts = ["efef", "efefefefeh", "ae", "a" * 37, "p"]
    short, rules = compressed(texts)

    def spelled(text):
        return "".join(spelled(rules[c]) if c in rules else c for c in text)

    assert [spelled(text) for text in short] == texts and sum(map(len, short)) < 20
    assert stretch_matrices(["ei" * 500])["ei" * 500][0, 3][0] == 0


def test_ropes_compare_like_their_text():
    rng = random.Random(9)
    ropes = ["".join(rng.choice("DK") for _ in range(rng.randint(1, 3))) for _ in range(30)]
    ropes += [(rng.choice(ropes), rng.choice(ropes)) for _ in range(30)]
    ropes += [(rng.choice(ropes), rng.choice(ropes)) for _ in range(60)]
    text = {id(rope): "".join(leaves(rope)) for rope in ropes}
    assert all(precedes(a, b) == (text[id(a)] < text[id(b)]) for a in ropes for b in ropes)


def test_no_turns(spark):
    assert judged(spark.createDataFrame([], SCHEMA)) == {}


@pytest.mark.parametrize(("role", "text", "edits"), [("user", "Hi.", "KI"), ("assistant", "Hi.", "IK"), ("user", "", "D"), ("system", "Hi.", "D")])
def test_single_turns(spark, role, text, edits):
    assert judged(spark.createDataFrame([(1, 5, role, text, "x", "x")], SCHEMA))[1][6] == edits
