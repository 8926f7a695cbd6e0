"""Jobs that keep the item table current: stops at every step, late deliveries, changed slices.

All documents here are made up for the tests.
"""

import datetime as dt
import io
import re
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from dfelake import session, steps
from dfelake.operators import acquire as Q
from dfelake.operators import documents as D
from dfelake.plans import deliveries, flatten, ingest
from helpers import spark_rows

FILES = "path string, modification_time timestamp_ntz, length long, content binary"


def invoice(key, day, items=1, value="5.00"):
    dets = "".join(f'<det nItem="{i}"><prod><vProd>{value}</vProd></prod></det>' for i in range(1, items + 1))
    mark = f' Id="{key}"' if key else ""
    return (
        f"<nfeProc><NFe><infNFe{mark}><ide><mod>55</mod><dhEmi>2025-03-{day:02d}T10:00:00</dhEmi></ide>{dets}"
        f"<total><ICMSTot><vNF>{value}</vNF></ICMSTot></total></infNFe></NFe></nfeProc>"
    ).encode()


class Stopped(Exception):
    """Stands for a job that is killed."""


def stop_before(monkeypatch, step):
    """Let the job reach its ``step``-th look at a stored result and no further."""
    looks, real = iter(range(1, 10_000)), steps.finished

    def finished(spark, path):
        if next(looks) == step:
            raise Stopped
        return real(spark, path)

    monkeypatch.setattr(steps, "finished", finished)


def service(content):
    """A document service that also hands out whatever else it has under the name ``extra``."""

    def factory():
        def send(keys):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for key in [*keys, *content.get("extra", [])]:
                    if key in content:
                        archive.writestr(f"xml/{key}.xml", content[key])
            return 200, buffer.getvalue(), None

        return send

    return lambda batches: Q.fetch_batches(batches, factory, 2)


def test_daily_job_stopped_at_every_step(spark, monkeypatch):
    root, name = session.run_folder(spark, "tests-ingest"), "ingested_" + uuid.uuid4().hex[:8]
    keys = [f"{i:044d}" for i in range(6)]
    first = {key: invoice(f"NFe{key}", 1 + i % 3, items=i % 3) for i, key in enumerate(keys[:4])}
    # The second day brings new documents, a moved one, one that is cut off, and one from the day before as it was.
    second = {keys[4]: invoice(None, 2), keys[5]: b"<nfeProc>", keys[0]: invoice(None, 9, 4), keys[1]: b"<nfeProc><NFe>", keys[2]: first[keys[2]]}
    days = [(first, keys[:4]), ({**second, "extra": keys[:3]}, keys)]
    latest = {}
    for day, (content, wanted) in enumerate(days, start=1):
        requests = spark.createDataFrame([(i, "a.csv", key) for i, key in enumerate(wanted)], "line_no long, list_file string, chave_acesso string")
        args = (spark, requests, service(content), root, f"run{day}", dt.datetime(2026, 1, day), name, 3)
        stops = 0
        while True:
            with monkeypatch.context() as patch:
                stop_before(patch, day * (stops + 1))
                try:
                    found = ingest.ingest_requested_documents(*args)
                    break
                except Stopped:
                    stops += 1
        assert stops >= (8, 4)[day - 1]
        latest |= {k: v for k, v in content.items() if k != "extra"}
        landing = spark.createDataFrame([(f"{k}.xml", dt.datetime(2026, 1, 1), len(v), v) for k, v in latest.items()], FILES)
        expected = flatten.partition_counts(D.flatten_documents(flatten.classify_files(landing)))
        assert spark_rows(found) == spark_rows(expected)
    rejects = flatten.read_rejects(spark, f"{root}/rejects").select("run", "path").collect()
    assert sorted(map(tuple, rejects)) == [("run2", f"{keys[1]}.xml"), ("run2", f"{keys[5]}.xml")]
    ledger = [r.access_key for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/ledger").collect()]
    assert sorted(ledger) == keys


def redelivered():
    """Files under few keys, with equal times, other days, no key, and a cut-off file that came last."""
    rows = []
    for i in range(24):
        key = [None, f"NFe{i % 5:044d}", f"{i % 5:044d}", f"CTe{i % 5:044d}"][i % 4]
        time = dt.datetime(2026, 1, 1 + (i * 7) % 6)
        content = b"<nfeProc>" if i == 23 else invoice(key, 1 + i % 4, items=i % 3, value=f"{i}.00")
        rows.append((f"in/{(i * 5) % 24:02d}-{'5' * 44}.xml", time, len(content), content))
    return rows


@pytest.mark.parametrize("slices", [1, 3])
def test_merged_table_holds_the_latest_delivery(spark, monkeypatch, slices):
    root, rows, newest = session.run_folder(spark, "tests-merge"), redelivered(), {}
    for path, time, _, content in rows:
        if content == b"<nfeProc>":
            continue
        key = re.search(rb'Id="(?:NFe|CTe)?(\d+)"', content)
        key = key[1] if key else path
        newest[key] = max(newest.get(key, (dt.datetime.min, "")), (time, path))
    for i in range(slices):
        part = spark.createDataFrame(rows[i::slices][::-1], FILES)
        for stop in (5, 4, None):
            with monkeypatch.context() as patch:
                if stop:
                    stop_before(patch, stop if i else 4)
                try:
                    deliveries.merge_deliveries(spark, part, f"{root}/items", f"{root}/state", f"slice{i}")
                except Stopped:
                    continue
    # The same files under another name of the run change nothing.
    deliveries.merge_deliveries(spark, spark.createDataFrame(rows, FILES), f"{root}/items", f"{root}/state", "again")
    kept = [path for _, path in newest.values()]
    files = spark.createDataFrame([r for r in rows if r[0] in kept], FILES)
    table = deliveries.read_rows(spark, f"{root}/items").drop(deliveries.RUN)
    assert spark_rows(table) == spark_rows(deliveries.item_rows(flatten.classify_files(files)))
    totals = deliveries.day_totals(deliveries.read_rows(spark, f"{root}/items"))
    assert totals.agg(F.sum("documents")).first()[0] == len(kept)


def test_a_stopped_run_is_finished_by_the_next(spark, monkeypatch):
    root, rows = session.run_folder(spark, "tests-merge"), redelivered()
    halves = [spark.createDataFrame(part, FILES) for part in (rows[:12], rows[12:])]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        # The rows are in the table, but the index does not know them yet.
        stop_before(patch, 3)
        deliveries.merge_deliveries(spark, halves[0], f"{root}/items", f"{root}/state", "a")
    deliveries.merge_deliveries(spark, halves[1], f"{root}/items", f"{root}/state", "b")
    whole = session.run_folder(spark, "tests-merge")
    deliveries.merge_deliveries(spark, spark.createDataFrame(rows, FILES), f"{whole}/items", f"{whole}/state", "all")
    tables = [deliveries.read_rows(spark, f"{r}/items").select("path", "item_pos", deliveries.DAY) for r in (root, whole)]
    assert spark_rows(tables[0]) == spark_rows(tables[1])


def test_only_unanswered_requests_are_asked_again(spark):
    root, asked = session.run_folder(spark, "tests-replies"), []
    requests = steps.once(spark, f"{root}/requests", lambda: spark.range(40).withColumnRenamed("id", "n"))

    def ask(rows, most):
        if len(asked) == most:
            raise Stopped
        asked.append({r.n for r in rows.collect()})
        return rows.selectExpr("n", "n * 2 AS reply")

    with pytest.raises(Stopped):
        steps.replies_once(requests, "n", lambda rows: ask(rows, 2), f"{root}/replies", 8)
    found = steps.replies_once(requests, "n", lambda rows: ask(rows, 99), f"{root}/replies", 8)
    assert {r.n: r.reply for r in found.collect()} == {n: 2 * n for n in range(40)}
    assert len(asked) == 5 and sum(map(len, asked)) == 40


def test_many_requests_make_larger_groups_not_more(spark, monkeypatch):
    monkeypatch.setattr(steps, "MOST_GROUPS", 3, raising=False)
    root, asked = session.run_folder(spark, "tests-groups"), []

    def ask(rows):
        asked.append(rows.count())
        return rows

    requests = steps.once(spark, f"{root}/requests", lambda: spark.range(40))
    found = steps.replies_once(requests, "id", ask, f"{root}/replies", 2)
    assert sorted(r.id for r in found.collect()) == list(range(40))
    assert len(asked) == 3 and sum(asked) == 40


def test_reject_log_keeps_each_runs_latest_rejects(spark):
    root, day = session.run_folder(spark, "tests-rejects"), dt.date(2026, 1, 5)

    def write(run, *bad):
        files = [(f"{name}.xml", dt.datetime(2026, 1, 1), 5, b"<a>" if name in bad else invoice(None, 1)) for name in run]
        flatten.write_rejects(flatten.classify_files(spark.createDataFrame(files, FILES)), root, day)
        return {r.path for r in flatten.read_rejects(spark, root).collect()}

    assert write("ab", "a") == {"a.xml"}
    assert write("cd", "c", "d") == {"a.xml", "c.xml", "d.xml"}
    assert write("ab") == {"c.xml", "d.xml"}


def test_incremental_refresh_logs_rejects(spark):
    root = session.run_folder(spark, "tests-refresh")
    files = [(f"{i}.xml", dt.datetime(2026, 1, 1), 5, b"<a>" if i % 2 else invoice(None, 1 + i)) for i in range(4)]
    for n in (2, 4):
        flatten.incremental_item_refresh(spark, spark.createDataFrame(files[:n], FILES), f"{root}/items", f"{root}/state", reject_path=f"{root}/rejects")
    assert sorted(r.path for r in flatten.read_rejects(spark, f"{root}/rejects").collect()) == ["1.xml", "3.xml"]
