"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_near_copies_leave_one_document_of_each_group(spark):
    text = {n: " ".join(f"{n}{i}" for i in range(60)) for n in "abcd"}
    rows = [
        (1, text["a"]), (2, text["a"]), (2, text["b"]), (3, text["b"]), (4, text["c"]),
        (None, text["c"]), (None, text["d"]), (None, text["d"]), (5, None), (6, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    # Id 2 stands for two texts, of which only one is a copy of an earlier document's.
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, text["a"]), (2, text["b"]), (4, text["c"]), (None, text["d"]), (5, None)], key=str
    )


def test_kept_near_copies_are_never_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (None, "e")], "doc_id long, text string")
    plan = corpus_pipeline.drop_near_copies(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
