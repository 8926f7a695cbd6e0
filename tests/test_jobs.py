"""Jobs that write: round trips, reruns, incremental and streaming runs."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dfelake import session
from dfelake.operators import answers as A
from dfelake.operators import documents as D
from dfelake.operators import feedback as FB
from dfelake.operators import history as H
from dfelake.plans import documents as P
from dfelake.plans import flatten as J
from dfelake.sources import snapshots as S
from dfelake.streaming import feedback as FS
from dfelake.streaming import items as IS
from helpers import spark_rows

ANSWER_SCHEMA = S.ANSWER_SCHEMA


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def scratch(spark, name):
    return session.run_folder(spark, f"tests-{name}")


def test_answer_file_round_trip_keeps_text_exactly(spark):
    # Made-up answers with line breaks, quotes, separators, NULL and empty text.
    t = dt.datetime(2026, 3, 14, 9, 30, 5)
    rows = [
        (1, "desc, with comma", 7, 'cause "quoted"\nsecond line', "fix; step 1\r\nstep 2", t.date(), t, "v1", "MAPEADO", "ALTA", "h"),
        (2, None, None, "", None, t.date(), t, "v1", "INFERIDO", "[ALTA]", None),
        (3, "  padded  ", 9, "N/A", " ", t.date(), t, "v1", "ERRO", "ERRO", ""),
    ]
    df = spark.createDataFrame(rows, ANSWER_SCHEMA)
    root = scratch(spark, "answers")
    S.write_answer_file(df, root, t.date())
    S.write_answer_file(df, root, t.date())
    back = S.read_answer_file(spark, root, t.date())
    assert spark_rows(back) == spark_rows(df)
    assert len([f for f in os.listdir(S.answer_file(root, t.date())) if f.endswith(".csv")]) == 1


def test_history_loads_each_version_once(spark, small):
    history = spark.read.parquet(f"{small}/answer_history.parquet")
    table = scratch(spark, "history") + "/h"
    first = S.append_history(spark, history, table)
    second = S.append_history(spark, history, table)
    loaded = S.read_history(spark, table).select(*A.ANSWER_COLUMNS)
    assert first == loaded.count() == H.loaded_runs(history).count()
    assert second == 0
    assert spark_rows(loaded) == spark_rows(H.loaded_runs(history))


def test_current_answers_do_not_depend_on_merge_order(spark, small):
    history = spark.read.parquet(f"{small}/answer_history.parquet")
    versions = sorted(r[0] for r in history.select("versao").distinct().collect())
    forward = None
    for v in versions:
        forward = H.merge_current(forward, history.filter(F.col("versao") == v))
    backward = None
    for v in reversed(versions):
        backward = H.merge_current(backward, history.filter(F.col("versao") == v))
    assert spark_rows(forward) == spark_rows(backward) == spark_rows(H.latest_answers(history))


def test_rebuilding_the_table_replaces_its_content(spark, small):
    files = P.landed_files(spark, small)
    root = scratch(spark, "table")
    first = J.build_item_table(spark, files, f"{root}/items", f"{root}/rej", dt.date(2026, 1, 1))
    J.build_item_table(spark, files, f"{root}/items", f"{root}/rej", dt.date(2026, 1, 1))
    table = J.partition_counts(J.read_items(spark, f"{root}/items"))
    assert spark_rows(table) == spark_rows(first.partitions)
    name = "items_" + uuid.uuid4().hex[:8]
    registered = J.register_items_table(spark, name, f"{root}/items")
    again = J.register_items_table(spark, name, f"{root}/items")
    assert spark_rows(registered) == spark_rows(again) == spark_rows(first.partitions.drop("documents"))
    assert len(spark.table(name).columns) == 143


def test_incremental_runs_equal_one_build(spark, small):
    expected = spark_rows(P.build_item_table(spark, small))
    assert spark_rows(P.incremental_item_refresh(spark, small)) == expected


def test_month_refresh_leaves_other_months(spark, small):
    files = P.landed_files(spark, small)
    root = scratch(spark, "month")
    run = J.build_item_table(spark, files, f"{root}/items", f"{root}/rej", dt.date(2026, 1, 1))
    months = sorted({r[0][:7] for r in run.partitions.collect() if r[0] != "data_invalida"})
    J.refresh_month_partitions(spark, files.filter(F.col("path").contains("/2")), f"{root}/items", months[0])
    after = J.partition_counts(J.read_items(spark, f"{root}/items"))
    def keep(rows):
        return {r for r in rows if not r[0].startswith(months[0])}

    assert keep(spark_rows(after)) == keep(spark_rows(run.partitions))


def test_item_stream_equals_the_batch_build(spark, small):
    files = P.landed_files(spark, small)
    root = scratch(spark, "stream")
    landing = f"{root}/landing"
    halves = files.randomSplit([0.5, 0.5], seed=7)
    for half in halves:
        half.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        IS.start_item_stream(stream, f"{root}/items", f"{root}/rej", f"{root}/ckpt", dt.date(2026, 1, 1)).awaitTermination()
    streamed = J.partition_counts(J.read_items(spark, f"{root}/items"))
    assert spark_rows(streamed) == spark_rows(P.build_item_table(spark, small))


def test_feedback_stream_equals_the_batch_count(spark, small):
    feedback = spark.read.parquet(f"{small}/answer_feedback.parquet")
    root = scratch(spark, "fbstream")
    for half in feedback.randomSplit([0.5, 0.5], seed=3):
        half.write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema(feedback.schema).parquet(f"{root}/landing")
        FS.start_consolidation(stream, f"{root}/counts", f"{root}/ckpt").awaitTermination()
    got = FS.consolidated_from_counts(spark.read.parquet(f"{root}/counts"))
    assert spark_rows(got) == spark_rows(FB.consolidated_errors(feedback))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_flatten_laws_on_the_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    files = P.landed_files(spark, folder)
    classified = J.classify_files(files)
    xml_files = D.scan_xml_files(files).count()
    counts = classified.groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    assert sum(r["count"] for r in counts) == xml_files
    per_doc = D.accepted(classified).select(F.greatest(F.lit(1), F.coalesce(F.size("items"), F.lit(0))).alias("n"))
    expected_rows = per_doc.agg(F.sum("n")).first()[0]
    items = D.flatten_documents(classified)
    assert items.count() == expected_rows
    respread = D.flatten_documents(J.classify_files(files.repartition(5)))
    assert spark_rows(respread.select("path", "item_pos", "produto_valor_total", "data_emissao")) == spark_rows(
        items.select("path", "item_pos", "produto_valor_total", "data_emissao"))


def test_second_cycle_serves_the_first_cycles_refinements(spark, small):
    from dfelake.plans import explain as X

    def model():
        # Made-up model: fixed, well-formed replies.
        def reply(prompt):
            if "CAUSA_RAIZ_REFINADA:" in prompt:
                return "CAUSA_RAIZ_REFINADA: causa nova\nCORRECAO_REFINADA: correcao nova"
            return "CAUSA_RAIZ: inferida\nCORRECAO: inferida\nCONFIANCA: MEDIA"
        return reply

    root = scratch(spark, "cycle")
    def read(name):
        return spark.read.parquet(f"{small}/{name}.parquet")

    first = X.ExplainInputs(read("error_catalog"), read("knowledge_base"), read("refined_snapshots"), read("answer_feedback"))
    X.answer_cycle(spark, first, model, dt.datetime(2026, 1, 1, 2, 0, 0), f"{root}/run1", 2)
    served_later = S.read_snapshot_folder(spark, f"{root}/run1/refined")
    second = X.ExplainInputs(first.catalog, first.knowledge, served_later, first.feedback)
    out = X.answer_cycle(spark, second, model, dt.datetime(2026, 1, 2, 2, 0, 0), f"{root}/run2", 2)
    refined_ids = {r["id_error"] for r in served_later.collect() if r["id_error"] is not None}
    answers = {r["id_error"]: r for r in out["answers"].collect()}
    consolidated = {r["id_error"] for r in FB.consolidated_answers(first.feedback).collect()}
    expected = refined_ids & set(answers) - consolidated
    assert expected
    assert all(answers[i]["origem"] == "REFINADO_FEEDBACK" for i in expected)
    assert {answers[i]["causa_raiz"] for i in expected} <= {"causa nova"} | {
        r["causa_raiz"] for r in served_later.collect()}
    history = S.read_history(spark, f"{root}/run1/history")
    assert history.select("versao").distinct().count() == 1


def test_dated_reads_prune_partitions_and_table_is_described(spark, small):
    files = P.landed_files(spark, small)
    root = scratch(spark, "prune")
    run = J.build_item_table(spark, files, f"{root}/items", f"{root}/rej", dt.date(2026, 1, 1), keep_parsed=False)
    day = run.partitions.orderBy("data_emissao").first()["data_emissao"]
    read = J.read_items(spark, f"{root}/items").filter(F.col("data_emissao") == day)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(data_emissao" in plan and day in plan
    assert read.count() == run.partitions.filter(F.col("data_emissao") == day).first()["item_rows"]
    name = "described_" + uuid.uuid4().hex[:8]
    J.register_items_table(spark, name, f"{root}/items")
    comments = {c.name: c.description for c in spark.catalog.listColumns(name)}
    assert comments["ide_nfref"] and "data_emissao" in comments
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["data_emissao"]


def test_stream_over_a_landing_folder(spark):
    # Made-up documents written as loose files.
    landing = scratch(spark, "loose") + "/landing"
    os.makedirs(landing)
    body = ('<nfeProc><NFe><infNFe Id="NFe{k}"><ide><mod>55</mod><dhEmi>2025-03-0{d}T10:00:00</dhEmi></ide>'
            '<det nItem="1"><prod><vProd>1.00</vProd></prod></det></infNFe></NFe></nfeProc>')
    for i in range(1, 4):
        key = f"{i:020d}55{i:022d}"
        with open(os.path.join(landing, f"{key}.xml"), "w") as fh:
            fh.write(body.format(k=key, d=i))
    with open(os.path.join(landing, "cut.xml"), "w") as fh:
        fh.write("<nfeProc><NFe>")
    root = scratch(spark, "loose-out")
    stream = IS.landed_file_stream(spark, landing, max_files_per_trigger=2)
    IS.start_item_stream(stream, f"{root}/items", f"{root}/rej", f"{root}/ckpt", dt.date(2026, 1, 1)).awaitTermination()
    counts = {r["data_emissao"]: r["item_rows"] for r in J.partition_counts(J.read_items(spark, f"{root}/items")).collect()}
    assert counts == {"2025-03-01": 1, "2025-03-02": 1, "2025-03-03": 1}
    assert [r["reason"] for r in spark.read.parquet(f"{root}/rej").collect()] == ["malformed"]


def test_positions_are_consecutive_in_many_rows(spark):
    from dfelake.functions.ordering import global_position

    rows = spark.range(200_000, numPartitions=3).selectExpr("xxhash64(id) AS key", "repeat('x', 40) AS note")
    found = global_position(rows, [F.col("key")]).select("pos")
    assert (found.distinct().count(), found.agg(F.min("pos"), F.max("pos")).first()) == (200_000, (1, 200_000))


def test_a_stopped_refresh_loses_and_doubles_nothing(spark, small, tmp_path):
    files = P.landed_files(spark, small)
    some = files.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 0)
    others = files.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 1)
    table, state = f"{tmp_path}/items", f"{tmp_path}/state"
    stopped = J.stage_run(spark, some, state)
    J.write_run(spark, some, table, state, stopped)
    # Stopped here, and the next run is given other files.
    J.incremental_item_refresh(spark, others, table, state)
    found = J.incremental_item_refresh(spark, files, table, state)
    assert spark_rows(found) == spark_rows(P.build_item_table(spark, small))
