"""Acquisition queries against plain-Python versions over whole tables."""

import io
import os
import re
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dfelake.plans import acquisition as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def table(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def members(folder):
    out = []
    for r in table(folder, "fetch_responses"):
        if r["archive"] is None:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(r["archive"]))
            infos = zf.infolist()
        except Exception:
            continue
        for info in infos:
            if info.is_dir() or info.file_size == 0 or not info.filename.lower().endswith(".xml"):
                continue
            try:
                data = zf.read(info)
            except Exception:
                continue
            out.append((r["batch_id"], info.filename, info.filename.rsplit("/", 1)[-1], data))
    return out


def test_archives_unpack_like_zipfile(spark, folder):
    got = Counter((r[0], r[1], r[2], bytes(r[3])) for r in P.explode_archives(spark, folder).collect())
    assert got == Counter(members(folder))


def clean(cell):
    if cell is None:
        return None
    c = re.sub(r'^"+|"+$', "", re.sub(r"^\s+", "", cell))
    return c or None


def test_key_reconciliation_matches_brute_force(spark, folder):
    keys = Counter(k for k in (clean(r["chave_acesso"]) for r in table(folder, "key_requests")) if k)
    ledger = {k for k in (re.sub(r'^"+|"+$', "", r["chave_acesso"] or "") for r in table(folder, "fetched_keys")) if k}
    names = [r["path"].rsplit("/", 1)[-1] for r in table(folder, "fiscal_documents", ["path"])]
    want = {}
    for k, n in keys.items():
        landed = any(k in name for name in names)
        status = "landed" if landed else ("fetched_no_file" if k in ledger else "pending")
        want[k] = (n, k in ledger, landed, status)
    got = {r[0]: tuple(r[1:]) for r in P.key_reconciliation(spark, folder).collect()}
    assert got == want


def test_resume_keeps_only_unlanded_batches(spark, folder):
    landed_batches = {m[0] for m in members(folder)}
    fetched = set()
    for r in table(folder, "fetch_responses"):
        if r["batch_id"] in landed_batches:
            fetched |= {k for k in r["batch_keys"] if k is not None}
    ledger = {k for k in (re.sub(r'^"+|"+$', "", r["chave_acesso"] or "") for r in table(folder, "fetched_keys")) if k}
    new_ledger = ledger | fetched
    want = sorted(r["line_no"] for r in table(folder, "key_requests")
                  if clean(r["chave_acesso"]) and clean(r["chave_acesso"]) not in new_ledger)
    got = sorted(r["line_no"] for r in P.resume_acquisition(spark, folder).collect())
    assert got == want
