"""Find structural faults in conversations and repair them with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns may be kept (K), given the role that is
due (R), deleted (D), and empty turns may be inserted (I). An edit that leaves
a truncated turn in place costs more; blank and repeated turns must go.

The cheapest edits are a shortest path through four states (before the first
turn, after a system, user or assistant turn). What a stretch of turns does to
the states is a min-plus matrix of costs, each with the edits that reach it. The turns
of a conversation are written as one symbol each. Re-Pair replaces frequent
pairs of symbols by rules, for all conversations of a batch at once, and the matrix
of a rule is the product of those of its two halves. Patterns that many
conversations share are thus worked out once. Edits are kept as ropes: pairs
that refer to the ropes of the halves instead of copying them.
"""

from __future__ import annotations

import hashlib
import sys
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import saved

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: One symbol per turn: the first letter of its role, then its first fault.
ROLES, FAULTS = "sua?", ("none", "blank", "duplicate", "truncated")
SYMBOLS = "abcdefghijklmnop"
#: Blank and repeated turns must go whatever their role, so the edits don't tell them apart.
_GONE = "b"
_FOR_EDITS = str.maketrans({c: _GONE for i, c in enumerate(SYMBOLS) if FAULTS[i % 4] in ("blank", "duplicate")})

#: States: before the first turn, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "?": {}}

#: What one pass of Re-Pair replaces at most, and where the symbols of its rules start.
PAIRS_A_PASS, FIRST_RULE = 64, 0x10000

_WHITE = " \t\n\x0b\f\r"
#: Positions hold the partition above this bit.
_ROW_BITS = 33

# ------------------------------------------------------------ ropes and matrices

#: A string, or a pair of ropes.
Rope = str | tuple
#: From state and to state -> cost and edits; ways that don't exist are left out.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def leaves(rope: Rope) -> Iterator[str]:
    """The strings of a rope from left to right."""
    todo = [rope]
    while todo:
        top = todo.pop()
        if isinstance(top, tuple):
            todo += reversed(top)
        else:
            yield top


def precedes(one: Rope, other: Rope) -> bool:
    """Whether ``one`` sorts before ``other``; parts that both refer to are skipped unread."""
    left, right = [one], [other]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += reversed(x) if isinstance(x, tuple) else [x]
            right += reversed(y) if isinstance(y, tuple) else [y]
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] if x[n:] else []
        right += [y[n:]] if y[n:] else []
    return bool(right)


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest way through ``left``, then ``right``; of equally cheap edits those that sort first.

    Edits of equal cost over the same turns are never the start of one
    another, as each further letter costs something. So the order of two ropes
    stays as it is when both are continued.
    """
    best: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for (entry, end), (more, further) in right.items():
            if entry != middle:
                continue
            found, total = best.get((start, end)), cost + more
            if found is None or total < found[0] or total == found[0] and precedes((edits, further), found[1]):
                best[start, end] = total, (edits, further)
    return best


def insertions() -> Matrix:
    """Up to two empty turns; a third would only repeat the first."""
    ways: Matrix = {(state, state): (0, "") for state in _NEXT}
    for state, due in _NEXT.items():
        ways.setdefault((state, due), (INSERT, "I"))
        ways.setdefault((state, _NEXT[due]), (2 * INSERT, "II"))
    return ways


def turn_matrix(symbol: str) -> Matrix:
    """Insertions before a turn, then what can be done with the turn itself."""
    role, fault = divmod(SYMBOLS.index(symbol), 4)
    ways: Matrix = {(state, state): (DELETE, "D") for state in _NEXT}
    if symbol != _GONE:
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        ways |= {(state, due): (REROLE + extra, "R") for state, due in _NEXT.items()}
        ways |= {(state, due): (extra, "K") for state, due in _KEPT[ROLES[role]].items()}
    return product(insertions(), ways)


# ------------------------------------------------------------ grammar


def compressed(texts: list[str]) -> tuple[list[str], dict[str, str]]:
    """Re-Pair: ``texts`` written with rules, and the pair of symbols that each rule stands for, in order of creation."""
    rules: dict[str, str] = {}
    whole = "\n".join(texts)
    while len(rules) < 1_000_000 - PAIRS_A_PASS:
        pairs = Counter(a + b for a, b in zip(whole, whole[1:]) if a != "\n" != b)
        frequent = [pair for pair, n in pairs.most_common(PAIRS_A_PASS) if n > 1]
        if not frequent:
            break
        for pair in frequent:
            rule = chr(FIRST_RULE + len(rules))
            shorter = whole.replace(pair, rule)
            if len(shorter) < len(whole):
                whole, rules[rule] = shorter, pair
    return whole.split("\n"), rules


def stretch_matrices(texts: list[str]) -> dict[str, Matrix]:
    """The matrix of every text of symbols."""
    distinct = sorted({text.translate(_FOR_EDITS) for text in texts})
    short, rules = compressed(distinct)
    known = {symbol: turn_matrix(symbol) for symbol in SYMBOLS}
    for rule, (left, right) in rules.items():
        known[rule] = product(known[left], known[right])
    found = {text: reduce(product, (known[c] for c in written)) for text, written in zip(distinct, short, strict=True)}
    return {text: found[text.translate(_FOR_EDITS)] for text in texts}


def cheapest(matrices: list[Matrix]) -> tuple[int, list[str]]:
    """Cost and edits over consecutive stretches, one text of edits for each; closing insertions belong to the last."""
    last = reduce(product, matrices, {(START, START): (0, "")})
    ends = product(last, insertions())
    found = [ends[START, end] for end in (START, ASSISTANT) if (START, end) in ends]
    lowest = min(cost for cost, _ in found)
    edits = reduce(lambda a, b: b if precedes(b, a) else a, (rope for cost, rope in found if cost == lowest))
    # Before the first stretch and after the last one there is one leaf each.
    _, *parts, closing = leaves(edits)
    return lowest, [*parts[:-1], parts[-1] + closing]


def turn_steps(symbols: str, edits: str, state: int) -> tuple[list[str], int]:
    """What becomes of each turn, and the state behind the last.

    A letter per remaining turn: K as it was, u or a with a new role, U or A
    inserted (user or assistant). Closing insertions go to the last turn.
    """
    steps, step, turns = [], "", iter(symbols)
    for edit in edits:
        if edit == "I":
            state = _NEXT[state]
            step += "U" if state == USER else "A"
            continue
        role = ROLES[SYMBOLS.index(next(turns)) // 4]
        if edit == "K":
            state, step = _KEPT[role][state], step + "K"
        elif edit == "R":
            state = _NEXT[state]
            step += "u" if state == USER else "a"
        steps.append(step)
        step = ""
    steps[-1] += step
    return steps, state


# ------------------------------------------------------------ conversations


class Repair(NamedTuple):
    #: ``conv_id``, ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``.
    conversations: DataFrame
    #: ``conv_id``, ``place`` (sorts the turns of a conversation), ``role``, ``text``.
    turns: DataFrame


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns in order, split by ranges, so that a long conversation lies in several partitions."""
    known = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    ranged = known.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ranged.withColumn("pos", F.monotonically_increasing_id()), "turns")


def _stretches(ordered: DataFrame) -> DataFrame:
    """The turns of each conversation within one range, as a text of symbols."""
    text_key = [F.octet_length("text").alias("size"), F.xxhash64("text").alias("key"), F.hash("text").alias("check")]
    # The earliest of equal turns. Joining by position spreads turns that are repeated very often.
    first = ordered.groupBy("conv_id", "role", *text_key).agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    seen = F.rtrim("text", F.lit(_WHITE))
    role, ending = F.left("role", F.lit(1)), F.right(seen, F.lit(1))
    marked = ordered.select(
        "conv_id",
        "turn",
        "pos",
        F.when(role.isin(*"sua"), F.instr(F.lit("sua"), role) - 1).otherwise(3).alias("role"),
        (seen == "").alias("blank"),
        (~ending.isin(*".!?")).alias("open"),
    ).join(first, "pos", "left")
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(F.col("open"), 3).otherwise(0)
    symbol = F.substring(F.lit(SYMBOLS), (F.col("role") * 4 + fault + 1).cast("int"), F.lit(1))
    in_order = F.array_sort(F.collect_list(F.struct("pos", symbol.alias("symbol"))))
    return marked.groupBy("conv_id", F.shiftright("pos", _ROW_BITS).alias("part")).agg(
        F.array_join(F.transform(in_order, lambda x: x["symbol"]), "").alias("symbols"),
        F.min("pos").alias("pos"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).cast("long").alias("n_turns"),
    )


def _ways(symbols: pd.Series) -> pd.Series:
    """The matrix of each stretch as a list of its entries."""
    found = stretch_matrices(symbols.tolist())
    plain = {
        text: [{"start": a, "end": b, "cost": cost, "edits": "".join(leaves(edits))} for (a, b), (cost, edits) in ways.items()]
        for text, ways in found.items()
    }
    return pd.Series([plain[text] for text in symbols], dtype=object)


def _chosen(stretches: pd.Series) -> pd.DataFrame:
    """The cheapest edits of whole conversations from the ways through their stretches."""
    rows = []
    for parts in stretches:
        matrices = [{(w["start"], w["end"]): (w["cost"], w["edits"]) for w in part["ways"]} for part in parts]
        cost, edits = cheapest(matrices)
        states = [START]
        for part, done in zip(parts, edits, strict=True):
            states.append(turn_steps(part["symbols"], done, states[-1])[1])
        roles = "".join(ROLES[SYMBOLS.index(c) // 4] for part in parts for c in part["symbols"])
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
        rows.append((cost, edits, states[:-1], illegal))
    return pd.DataFrame(rows, columns=["cost", "edits", "states", "illegal"])


def _steps(symbols: pd.Series, edits: pd.Series, states: pd.Series) -> pd.Series:
    """What becomes of each turn of each stretch."""
    return pd.Series([turn_steps(*row)[0] for row in zip(symbols, edits, states, strict=True)], dtype=object)


def repaired(turns: DataFrame) -> Repair:
    """Judge and repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by ``turn``, NULL first; turns of equal number by role,
    then text, so copies are neighbours. A
    NULL role or text counts as empty, rows without a conv_id as one
    conversation. Other columns are ignored, whatever their names. Very long
    conversations are worked on in stretches; only their edits, a few bytes a
    turn, meet in one task. An empty table gives no rows.

    ``gaps`` are turn numbers missing between the lowest and the highest,
    ``illegal`` neighbouring turns whose roles may not follow each other.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault. ``audit`` holds the letters of the cheapest edits in order; of
    several the one that sorts first.
    """
    ways = F.pandas_udf(_ways, "array<struct<start: int, end: int, cost: long, edits: string>>")
    choice = F.pandas_udf(_chosen, "cost long, edits array<string>, states array<int>, illegal long")
    ordered = _ordered(turns)
    stretches = saved(_stretches(ordered), "stretches").withColumn("ways", ways("symbols"))
    parts = F.array_sort(F.collect_list(F.struct("part", "pos", "symbols", "low", "high", "n_turns", "ways")))
    whole = stretches.groupBy("conv_id").agg(parts.alias("parts"))
    kept = F.transform("parts", lambda x: F.struct(*(x[c].alias(c) for c in ("pos", "symbols", "low", "high", "n_turns"))))
    chosen = saved(whole.select("conv_id", kept.alias("parts"), choice("parts").alias("found")).select("*", "found.*"), "edits")

    symbols = F.array_join("parts.symbols", "")
    counts = {
        name: F.char_length(F.regexp_replace(symbols, f"[^{SYMBOLS[i::4]}]", "")).cast("long").alias(name)
        for i, name in enumerate(FAULTS)
        if i
    }
    # A turn number that two stretches share is counted in both.
    shared = F.expr("aggregate(sequence(1, size(parts)), 0L, (n, i) -> n + if(i > 1 AND parts[i - 1].low <= parts[greatest(i, 2) - 2].high, 1L, 0L))")
    distinct = F.aggregate("parts.n_turns", F.lit(0).cast("long"), lambda a, b: a + b) - shared
    gaps = F.coalesce(F.array_max("parts.high") - F.array_min("parts.low") + 1 - distinct, F.lit(0).cast("long"))
    conversations = chosen.select(
        "conv_id", gaps.alias("gaps"), *counts.values(), "illegal", "cost", F.array_join("edits", "").alias("audit")
    )

    steps = F.pandas_udf(_steps, "array<string>")
    each = chosen.select(F.explode(F.arrays_zip("parts", "edits", "states")).alias("x"))
    each = each.select("x.parts.pos", steps("x.parts.symbols", "x.edits", "x.states").alias("steps"))
    done = each.select("pos", F.posexplode("steps").alias("i", "step")).where("step != ''")
    left = ordered.join(done.select((F.col("pos") + F.col("i")).alias("pos"), "step"), "pos")
    left = left.select("*", F.posexplode(F.split("step", "")).alias("i", "done"))
    user, assistant, own = F.lower("done") == "u", F.lower("done") == "a", F.col("done").isin("K", "u", "a")
    repaired_turns = left.select(
        "conv_id",
        F.struct("pos", "i").alias("place"),
        F.when(user, "user").when(assistant, "assistant").otherwise(F.col("role")).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )
    return Repair(conversations, repaired_turns)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its ``role:text`` lines in order of ``place``, joined by line feeds.

    The lines pass through the hash one after another; no task holds a whole conversation.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if running is not None and conv_id == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        ids.append(current)
                        hashes.append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256()
                running.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("conv_id").type), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, schema)


ship_by_value(sys.modules[__name__])
