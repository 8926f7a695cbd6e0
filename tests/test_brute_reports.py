"""Reports against plain-Python versions built on the plain-Python flattener."""

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from brute_flatten import flatten
from dfelake.plans import documents as P
from helpers import _norm


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def files(folder):
    return pq.read_table(os.path.join(folder, "fiscal_documents.parquet")).to_pylist()


@pytest.fixture(scope="module")
def flat(files):
    out = {}
    for f in files:
        out[f["path"]] = flatten(f["path"], f["content"])
    return out


def model_of(path):
    base = path.rsplit("/", 1)[-1]
    two = base[20:22]
    return two if len(two) == 2 and two.isdigit() and two.isascii() else None


def test_monthly_item_summary(spark, folder, flat):
    want = defaultdict(lambda: [set(), 0, 0.0])
    for path, rows in flat.items():
        if not isinstance(rows, list):
            continue
        for r in rows:
            d = r["data_emissao"]
            key = (d if d == "data_invalida" else d[:7], model_of(path))
            want[key][0].add(path)
            want[key][1] += 1
            want[key][2] += r["produto_valor_total"]
    want = {k: (len(v[0]), v[1], round(v[2], 6)) for k, v in want.items()}
    got = {(r[0], r[1]): (r[2], r[3], _norm(r[4])) for r in P.monthly_item_summary(spark, folder).collect()}
    assert got == want


def test_reject_reasons_by_model(spark, folder, files, flat):
    want = defaultdict(lambda: [0, 0])
    for f in files:
        reason = flat[f["path"]]
        if isinstance(reason, str):
            key = (reason, model_of(f["path"]))
            want[key][0] += 1
            want[key][1] += f["length"]
    got = {(r[0], r[1]): [r[2], r[3]] for r in P.reject_reasons_by_model(spark, folder).collect()}
    assert got == dict(want)


def test_late_arrivals_and_duplicates(spark, folder, files, flat):
    by_path = {f["path"]: f for f in files}
    late = defaultdict(lambda: [set(), 0, set()])
    keys = defaultdict(list)
    for path, rows in flat.items():
        if not isinstance(rows, list):
            continue
        head = rows[0]
        day = head["data_emissao"]
        if day != "data_invalida":
            lag = (by_path[path]["modification_time"].date() - dt.date.fromisoformat(day)).days
            month = day[:7]
            late[month][2].add(path)
            if lag > 30:
                late[month][0].add(path)
                late[month][1] = max(late[month][1], lag)
        key = head["chave_acesso"]
        if key is not None and key != "N/A":
            for prefix in ("NFe", "CTe"):
                if key.startswith(prefix):
                    key = key[len(prefix):]
                    break
            keys[key].append(path)
    want_late = {m: (len(v[0]), v[1], len(v[2])) for m, v in late.items() if v[0]}
    got_late = {r[0]: (r[1], r[2], r[3]) for r in P.late_arriving_documents(spark, folder).collect()}
    assert got_late == want_late
    want_dup = {}
    for key, paths in keys.items():
        if len(paths) >= 2:
            times = [by_path[p]["modification_time"] for p in paths]
            digests = {hashlib.sha256(by_path[p]["content"]).hexdigest() for p in paths}
            want_dup[key] = (len(paths), min(times), max(times), len(digests) == 1)
    got_dup = {r[0]: (r[1], r[2], r[3], r[4]) for r in P.duplicate_documents(spark, folder).collect()}
    assert got_dup == want_dup


def test_issuer_reject_rates(spark, folder, files, flat):
    import re

    want = defaultdict(lambda: [0, 0])
    for f in files:
        out = flat[f["path"]]
        if out is None:
            continue
        m = re.search(r"(?<![0-9])([0-9]{44})(?![0-9])", f["path"].rsplit("/", 1)[-1])
        issuer = m.group(1)[6:20] if m else None
        want[issuer][0] += 1
        want[issuer][1] += isinstance(out, str)
    got = {r["issuer_cnpj"]: [r["files"], r["rejected"]] for r in P.issuer_reject_rates(spark, folder).collect()}
    assert got == dict(want)
