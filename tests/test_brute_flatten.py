"""The Spark flatten against a plain-Python flattener over whole tables."""

import os

import pyarrow.parquet as pq
import pytest

from brute_flatten import columns, flatten
from dfelake.operators import documents as D
from dfelake.plans import documents as P
from dfelake.plans import flatten as J
from helpers import _norm


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def expected(folder):
    table = pq.read_table(os.path.join(folder, "fiscal_documents.parquet"), columns=["path", "content"]).to_pydict()
    reasons, rows = {}, {}
    for path, content in zip(table["path"], table["content"]):
        out = flatten(path, content)
        if out is None:
            continue
        if isinstance(out, str):
            reasons[path] = out
            continue
        reasons[path] = None
        for r in out:
            rows[(path, r["item_pos"])] = tuple(_norm(r[c]) for c in columns())
    return reasons, rows


def test_reasons_and_every_column_match(spark, folder):
    want_reasons, want_rows = expected(folder)
    classified = J.classify_files(P.landed_files(spark, folder))
    got_reasons = {r["path"]: r["reason"] for r in classified.select("path", "reason").collect()}
    assert got_reasons == want_reasons
    items = D.flatten_documents(classified, lineage=True).select("path", "item_pos", *columns())
    got_rows = {(r["path"], r["item_pos"]): tuple(_norm(v) for v in list(r)[2:]) for r in items.collect()}
    assert set(got_rows) == set(want_rows)
    cols = columns()
    diffs = []
    for key, want in want_rows.items():
        for c, a, b in zip(cols, got_rows[key], want):
            if a != b:
                diffs.append((key, c, a, b))
    assert diffs == [], diffs[:10]


def test_parse_status_root_and_information_node(spark, folder):
    from xml.parsers import expat

    from brute_flatten import info_node, parse

    table = pq.read_table(os.path.join(folder, "fiscal_documents.parquet"), columns=["path", "content"]).to_pydict()
    want_parse, want_node = {}, {}
    for path, content in zip(table["path"], table["content"]):
        if not path.lower().endswith(".xml"):
            continue
        try:
            content.decode("utf-8")
        except UnicodeDecodeError:
            want_parse[path] = ("not_utf8", None)
            continue
        try:
            root = parse(content)
        except expat.ExpatError:
            want_parse[path] = ("malformed", None)
            continue
        want_parse[path] = ("ok", root.name)
        node = info_node(root)
        want_node[path] = (node is not None, node.name if node else None, node.attrs.get("Id") if node else None)
    got_parse = {r[0]: (r[1], r[2]) for r in P.parse_documents(spark, folder).collect()}
    got_node = {r[0]: (r[1], r[2], r[3]) for r in P.locate_info_node(spark, folder).collect()}
    assert got_parse == want_parse
    assert got_node == want_node
