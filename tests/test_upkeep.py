"""Upkeep of the item table: merging small files and repairing rejected documents.

All documents here are made up for the tests.
"""

import datetime as dt
import uuid
from collections import Counter

import pytest

from dfelake import session
from dfelake.operators import acquire as Q
from dfelake.plans import compaction, deliveries, flatten, repairs
from helpers import spark_rows
from test_deliveries import FILES, Stopped, invoice, service, stop_before


def table_of(spark, files):
    return [(path, dt.datetime(2026, 1, 1), len(content), content) for path, content in files.items()]


def refresh(spark, root, files):
    rows = spark.createDataFrame(table_of(spark, files), FILES)
    flatten.incremental_item_refresh(spark, rows, f"{root}/items", f"{root}/state")


def folder_rows(spark, root):
    return spark_rows(deliveries.read_rows(spark, f"{root}/items").select("path", "total_VNF", deliveries.DAY))


def test_merged_table_keeps_every_row_and_has_few_files(spark, monkeypatch):
    root, view = session.run_folder(spark, "tests-compact"), "merged_" + uuid.uuid4().hex[:8]
    for run in range(3):
        refresh(spark, root, {f"{run}{i}.xml": invoice(None, 1 + i % 2, items=i) for i in range(4)})
    refresh(spark, root, {"alone.xml": invoice(None, 9)})

    def compact(job, file_bytes=compaction.FILE_BYTES):
        return compaction.compact_item_table(spark, view, f"{root}/items", f"{root}/merged", job, file_bytes)

    def seen():
        return spark_rows(spark.table(view).select("path", "total_VNF", deliveries.DAY))

    for stop in (1, 2, None):
        with monkeypatch.context() as patch:
            if stop:
                stop_before(patch, stop)
                with pytest.raises(Stopped):
                    compact("a")
                assert compaction.replaced_folders(spark, f"{root}/merged").isEmpty()
            else:
                found = {r.data_emissao[-2:]: (r.documents, r.files) for r in compact("a").collect()}
    assert found == {"01": (6, 1), "02": (6, 1), "09": (1, 1)}
    assert seen() == folder_rows(spark, root)
    # Each of three runs wrote both days.
    assert compaction.replaced_folders(spark, f"{root}/merged").count() == 6

    compact("b")
    assert compaction.replaced_folders(spark, f"{root}/merged").count() == 6
    assert seen() == folder_rows(spark, root)

    # Later rows join what is merged already, and days may be given several files.
    refresh(spark, root, {"late.xml": invoice(None, 2, items=3)})
    assert {r.data_emissao[-2:]: r.files for r in compact("c").collect()} == {"01": 1, "02": 1, "09": 1}
    assert seen() == folder_rows(spark, root)
    refresh(spark, root, {"later.xml": invoice(None, 1)})
    compact("d", file_bytes=1)
    assert seen() == folder_rows(spark, root)


def test_a_days_files_are_bounded_by_its_size(spark):
    rows = [("d", "r1", "x", 5, 90, False), ("d", "r2", "y", 1, 20, False), ("e", "r1", "z", 1, 10, False), ("f", "j", "m", 3, 90, True)]
    current = spark.createDataFrame(rows, "data_emissao string, load_run string, location string, files long, bytes long, merged boolean")
    found = compaction.folders_to_merge(current, 50).select("location", "wanted", "merge").collect()
    assert sorted(map(tuple, found)) == [("m", 2, False), ("x", 3, True), ("y", 3, True), ("z", 1, False)]


def test_repaired_documents_enter_the_table_once(spark, monkeypatch):
    root, name = session.run_folder(spark, "tests-repair"), "repaired_" + uuid.uuid4().hex[:8]
    keys = [f"{i:044d}" for i in range(5)]
    landed = {
        "none.xml": b"<a>",
        f"x/{keys[0]}.xml": b"<a>",
        "x/good.xml": invoice(f"NFe{keys[0]}", 1),
        f"x/{keys[1]}.xml": b"<a>",
        f"x/{keys[2]}.xml": b"<a>",
        f"x/{keys[3]}.xml": b"<a>",
        f"y/{keys[3]}.xml": b"<nfeProc>",
    }
    files = spark.createDataFrame(table_of(spark, landed), FILES)
    flatten.build_item_table(spark, files, f"{root}/items", f"{root}/rejects", dt.date(2026, 1, 1), name)
    answers = service({keys[0]: invoice(None, 1), keys[2]: b"<still>", keys[3]: invoice(f"NFe{keys[3]}", 7, items=3)})
    calls = []

    def fetch(batches):
        calls.append(1)
        return Q.fetch_batches(batches, lambda: lambda asked: (503, None, None), 1) if len(calls) < 3 else answers(batches)

    def repair(run):
        return repairs.repair_rejected_documents(spark, fetch, name, f"{root}/items", f"{root}/rejects", f"{root}/repairs", run)

    stops = 0
    while True:
        with monkeypatch.context() as patch:
            stop_before(patch, 3 * (stops + 1))
            try:
                found = repair("a")
                break
            except Stopped:
                stops += 1
    assert stops >= 4
    got = {r.path: (r.outcome, r.new_reason, r.data_emissao, r.item_rows) for r in found.collect()}
    assert got == {
        "none.xml": ("no_key", None, None, None),
        f"x/{keys[0]}.xml": ("present", None, None, None),
        f"x/{keys[1]}.xml": ("unavailable", None, None, None),
        f"x/{keys[2]}.xml": ("rejected", "malformed", None, None),
        f"x/{keys[3]}.xml": ("repaired", None, "2025-03-07", 3),
        f"y/{keys[3]}.xml": ("repaired", None, "2025-03-07", 3),
    }
    for _ in range(2):
        assert Counter(r.data_emissao for r in spark.table(name).collect()) == {"2025-03-01": 1, "2025-03-07": 3}
        settled = flatten.read_rejects(spark, f"{root}/rejects").where("settled_by = 'a'").select("path").collect()
        assert sorted(r.path for r in settled) == [f"x/{keys[3]}.xml", f"y/{keys[3]}.xml"]
        assert repair("b").where("outcome = 'repaired'").isEmpty()
