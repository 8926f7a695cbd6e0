"""Values at the edges: line breaks in keys, documents without an Id, clocks, added history columns."""

import datetime as dt

from pyspark.sql import functions as F

from dfelake.operators import acquire, answers, history, reports
from dfelake.sources import snapshots


def test_a_trailing_line_break_is_not_part_of_a_valid_key(spark):
    rows = [(1, "a.csv", "1" * 44), (2, "a.csv", "1" * 44 + "\n"), (3, "a.csv", '"ab"\n')]
    requests = spark.createDataFrame(rows, "line_no long, list_file string, chave_acesso string")
    found = {r.line_no: r.access_key for r in acquire.malformed_access_keys(requests).collect()}
    assert found == {2: "1" * 44 + "\n", 3: 'ab"\n'}


def test_a_document_without_an_id_links_nothing(spark):
    headers = spark.createDataFrame([("a", "N/A"), ("b", "NFe1"), ("c", "NFe2")], "path string, chave_acesso string")
    refs = spark.createDataFrame([("a", "1"), ("b", "N/A"), ("c", "1")], "path string, ide_nfref string")
    assert [tuple(r) for r in reports.reference_links(refs, headers).collect()] == [("2", "1")]


def test_every_issuer_has_its_exact_number_of_customers(spark):
    pairs = spark.range(15 * 3000).select(
        (F.col("id") % 3000).cast("string").alias("emisor_cnpj"), F.col("id").cast("string").alias("cliente_cnpj_cpf")
    )
    assert reports.approx_distinct_customers(pairs).where("customers != 15").isEmpty()


def test_the_run_time_is_stored_as_read_from_the_clock(spark):
    clock = dt.datetime(2026, 3, 14, 23, 30, 5)
    row = answers.stamp_run(spark.range(1), clock).selectExpr("string(data_execucao)", "string(data_geracao)", "versao").first()
    assert tuple(row) == ("2026-03-14 23:30:05", "2026-03-14", "v20260314_233005")


def test_history_takes_added_columns(spark, tmp_path):
    clock = dt.datetime(2026, 3, 14, 9, 0)
    values = {c: F.lit(None).cast("string") for c in answers.ANSWER_COLUMNS} | {"id_error": F.lit(1).cast("long")}
    run = answers.stamp_run(spark.range(1).select(*(v.alias(c) for c, v in values.items())), clock)
    later = answers.stamp_run(run, clock + dt.timedelta(days=1)).withColumn("modelo", F.lit("m1"))
    for rows in (run, later, later):
        snapshots.append_history(spark, rows, f"{tmp_path}/history")
    stored = snapshots.read_history(spark, f"{tmp_path}/history")
    assert sorted(r.modelo or "" for r in stored.collect()) == ["", "m1"]
    assert history.latest_answers(stored).count() == 1


def test_no_refined_snapshot_yet_gives_no_rows(spark, tmp_path):
    found = snapshots.read_snapshot_folder(spark, str(tmp_path))
    assert found.isEmpty() and answers.scan_latest_snapshot(found).isEmpty()
