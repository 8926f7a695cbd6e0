"""Feedback, tiers and reply parsing on rows built here (all texts made up)."""

import datetime as dt

from dfelake.operators import answers as A
from dfelake.operators import feedback as FB

FB_SCHEMA = (
    "id_feedback string, id_error long, inconsistencia string, causa_raiz_gerada string, correcao_gerada string, "
    "flag_causa_raiz_util boolean, flag_correcao_util boolean, sugestao_causa_raiz string, sugestao_correcao string, "
    "usuario string, data_feedback timestamp_ntz"
)
T0 = dt.datetime(2026, 1, 1, 8, 0, 0)


def fb(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {"id_feedback": f"f{i}", "id_error": 1, "inconsistencia": "e", "causa_raiz_gerada": "c",
                "correcao_gerada": "x", "flag_causa_raiz_util": True, "flag_correcao_util": True,
                "sugestao_causa_raiz": None, "sugestao_correcao": None, "usuario": "u", "data_feedback": T0}
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, FB_SCHEMA)


def test_actionable_rules(spark):
    df = fb(spark, [
        {"flag_causa_raiz_util": False, "sugestao_causa_raiz": ""},
        {"flag_causa_raiz_util": None, "sugestao_causa_raiz": "x"},
        {"flag_causa_raiz_util": False, "sugestao_causa_raiz": " "},
        {"flag_correcao_util": False, "sugestao_correcao": "fix"},
    ])
    assert sorted(r["id_feedback"] for r in FB.actionable_feedback(df).collect()) == ["f2", "f3"]


def test_threshold_and_the_two_consolidation_rules(spark):
    nine = [{"id_error": 1}] * 9
    ten = [{"id_error": 2}] * 10
    split = [{"id_error": 3, "causa_raiz_gerada": "a"}] * 6 + [{"id_error": 3, "causa_raiz_gerada": "b"}] * 6
    df = fb(spark, nine + ten + split)
    assert sorted(r["id_error"] for r in FB.consolidated_errors(df).collect()) == [2, 3]
    assert sorted(r["id_error"] for r in FB.consolidated_answers(df).collect()) == [2]


def test_first_tier_wins_whole(spark):
    catalog = spark.createDataFrame([(1, "d1", 10), (2, "d2", 20), (3, "d3", 30), (4, "d4", 40)],
                                    "id_error long, description string, id_regra long")
    consolidated = spark.createDataFrame([(1, "d1", "cons", "fix", 12, 12)],
                                         "id_error long, description string, causa_raiz string, correcao string, positives long, total long")
    last = spark.createDataFrame(
        [("REFINADO_FEEDBACK", 1, 1, "ref", "ref"), ("REFINADO_FEEDBACK", 2, 1, None, "only fix"),
         ("MAPEADO", 1, 5, "map", "map"), ("MAPEADO", 2, 5, "map", "map"), ("MAPEADO", 3, 5, "map3", None)],
        "tier string, id_error long, line_no long, causa_raiz string, correcao string")
    tiers = A.answer_tiers(consolidated, last)
    got = {r["id_error"]: (r["causa_raiz"], r["correcao"], r["origem"], r["confianca"])
           for r in A.resolve_answers(catalog, tiers).collect()}
    assert got == {1: ("cons", "fix", "CONSOLIDADO", "MUITO_ALTA"), 2: (None, "only fix", "REFINADO_FEEDBACK", "ALTA"),
                   3: ("map3", None, "MAPEADO", "ALTA")}
    assert [r["id_error"] for r in A.unanswered_errors(catalog, tiers).collect()] == [4]


def test_last_row_of_a_tier_wins(spark):
    snap = spark.createDataFrame([(1, 7, "newest"), (2, 7, "oldest")], "line_no long, id_error long, causa_raiz string") \
        .selectExpr("line_no", "id_error", "causa_raiz", "'x' AS correcao")
    empty = snap.limit(0)
    got = A.last_answer_per_error(empty, snap).collect()
    assert [(r["tier"], r["causa_raiz"]) for r in got] == [("REFINADO_FEEDBACK", "oldest")]


def parse(spark, replies):
    df = spark.createDataFrame([(i, 1, r, f) for i, (r, f) in enumerate(replies)],
                               "reply_id long, id_error long, reply string, failure string")
    return [(r["causa_raiz"], r["correcao"], r["confianca"], r["origem"]) for r in A.parse_generation_reply(df).orderBy("reply_id").collect()]


def test_generation_reply_parsing(spark):
    got = parse(spark, [
        ("CAUSA_RAIZ: a CORRECAO: b CONFIANCA: ALTA pois", None),
        ("sem marcadores", None),
        ("CAUSA_RAIZ: a\nCORRECAO: b\nCONFIANCA:", None),
        ("CAUSA_RAIZ: a CONFIANCA: [ALTA]", None),
        (None, "timeout"),
        ("causa_raiz: lower", None),
        ("CAUSA_RAIZ: x CAUSA_RAIZ: y CORRECAO: z", None),
    ])
    assert got == [
        ("a", "b", "ALTA", "INFERIDO"),
        ("", "", "BAIXA", "INFERIDO"),
        ("ERRO_GERACAO", "ERRO_GERACAO", "ERRO", "ERRO"),
        ("a CONFIANCA: [ALTA]", "", "[ALTA]", "INFERIDO"),
        ("ERRO_GERACAO", "ERRO_GERACAO", "ERRO", "ERRO"),
        ("", "", "BAIXA", "INFERIDO"),
        ("x", "z", "BAIXA", "INFERIDO"),
    ]


def test_refinement_replaces_only_rejected_fields(spark):
    feedback = fb(spark, [
        {"flag_causa_raiz_util": True, "flag_correcao_util": False, "sugestao_correcao": "s"},
        {"flag_causa_raiz_util": None, "flag_correcao_util": False, "sugestao_correcao": "s"},
        {"flag_causa_raiz_util": False, "sugestao_causa_raiz": "s"},
    ])
    replies = spark.createDataFrame(
        [(1, "f0", "CAUSA_RAIZ_REFINADA: nova causa\nCORRECAO_REFINADA: nova correcao", None, T0),
         (2, "f1", "CORRECAO_REFINADA: nova correcao", None, T0),
         (3, "f2", None, "boom", T0),
         (4, "missing", "CORRECAO_REFINADA: z", None, T0)],
        "reply_id long, id_feedback string, reply string, failure string, replied_at timestamp_ntz")
    got = {r["reply_id"]: (r["causa_raiz"], r["correcao"], r["origem"])
           for r in A.parse_refinement_reply(replies, feedback).collect()}
    assert got == {1: ("c", "nova correcao", "REFINADO_FEEDBACK"), 2: ("c", "nova correcao", "REFINADO_FEEDBACK"),
                   3: ("c", "x", "ERRO_REFINAMENTO")}


def test_recency_ranks_are_consecutive(spark):
    rows = [{"data_feedback": T0 + dt.timedelta(minutes=i % 7), "id_feedback": f"k{i:03d}"} for i in range(200)]
    rows.append({"data_feedback": None, "id_feedback": "k999"})
    ranked = FB.feedback_recency(fb(spark, rows)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 202))
    keys = [(r["data_feedback"], r["id_feedback"]) for r in ranked]
    expected = sorted(keys[:-1], key=lambda k: (-k[0].timestamp(), k[1]))
    assert keys[:-1] == expected and ranked[-1]["id_feedback"] == "k999"


def test_positions_survive_a_hot_first_key(spark):
    # A third of the rows share one timestamp; positions stay consecutive and ordered.
    rows = [{"data_feedback": T0, "id_feedback": f"h{i:04d}"} for i in range(300)]
    rows += [{"data_feedback": T0 + dt.timedelta(seconds=i + 1), "id_feedback": f"c{i:04d}"} for i in range(600)]
    ranked = FB.feedback_recency(fb(spark, rows)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 901))
    keys = [(r["data_feedback"], r["id_feedback"]) for r in ranked]
    assert keys == sorted(keys, key=lambda k: (-k[0].timestamp(), k[1]))
