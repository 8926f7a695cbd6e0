"""Acquisition operators on rows built here (keys and archives are made up)."""

import io
import sys
import zipfile


from dfelake.functions.shipping import ship_by_value
from dfelake.operators import acquire as Q

# The made-up transports below run in Python workers.
ship_by_value(sys.modules[__name__])


def zip_of(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def responses(spark, rows):
    return spark.createDataFrame(
        [(b, None, keys, 200 if a else 500, a, None if a else "HTTP 500", 1.5) for b, keys, a in rows],
        "batch_id long, requested_at timestamp_ntz, batch_keys array<string>, http_status int, archive binary, "
        "error string, seconds double",
    )


def test_only_non_empty_xml_files_are_unpacked():
    archive = zip_of([("d/", b""), ("d/a.xml", b"<a/>"), ("B.XML", b"<b/>"), ("c.xml", b""), ("x.pdf", b"%PDF")])
    got = [(r[2], r[3]) for r in Q.unpack_archive(1, archive)]
    assert got == [("d/a.xml", "a.xml"), ("B.XML", "B.XML")]
    assert Q.unpack_archive(2, b"not a zip") == []
    assert Q.unpack_archive(3, archive[: len(archive) // 2]) == []


def test_batches_follow_request_order(spark):
    requests = spark.createDataFrame([(i, "f.csv", f"{i:044d}") for i in range(1, 1202)], "line_no long, list_file string, chave_acesso string")
    ledger = spark.createDataFrame([(f"{i:044d}",) for i in range(1, 1202, 6)], "chave_acesso string")
    pending = Q.pending_keys(Q.scan_access_keys(requests), Q.ledger_keys(ledger))
    assigned = Q.assign_batches(pending).orderBy("line_no").collect()
    assert len(assigned) == 1201 - 201
    sizes = Q.assign_batches(pending).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [r["count"] for r in sizes] == [500, 500]
    expected = sorted(r["line_no"] for r in pending.collect())
    assert [r["line_no"] for r in assigned] == expected
    assert [(r["batch_no"], r["slot"]) for r in assigned[:2]] == [(1, 1), (1, 2)]
    assert (assigned[500]["batch_no"], assigned[500]["slot"]) == (2, 1)


def test_key_cleaning(spark):
    cells = ['  "123"', '"12" ', " NFe1 ", '""', None, "\t\"9\""]
    df = spark.createDataFrame([(i, "f", c) for i, c in enumerate(cells)], "line_no long, list_file string, chave_acesso string")
    got = {r["line_no"]: r["access_key"] for r in Q.scan_access_keys(df).collect()}
    assert got == {0: "123", 1: '12" ', 2: "NFe1 ", 5: "9"}
    ledger = spark.createDataFrame([(' "7" ',), ('"7"',), ("",), (None,)], "chave_acesso string")
    assert sorted(r[0] for r in Q.ledger_keys(ledger).collect()) == [' "7" ', "7"]


def test_landed_batches_advance_the_ledger(spark):
    good = zip_of([("xml/k1.xml", b"<a/>"), ("k2.XML", b"<b/>")])
    resp = responses(spark, [(1, ["k1", "k2", "k3", None], good), (2, ["k4"], None), (3, ["k5"], zip_of([("x.pdf", b"1")]))])
    members = Q.explode_archives(resp)
    ledger = spark.createDataFrame([("k0",)], "access_key string")
    assert sorted(r[0] for r in Q.advance_ledger(ledger, resp, members).collect()) == ["k0", "k1", "k2", "k3"]
    missing = Q.keys_without_document(resp, members).collect()
    assert [(r["batch_id"], r["access_key"]) for r in missing] == [(1, "k3")]
    stats = Q.acquisition_stats(resp, members).first()
    assert (stats["batches"], stats["good_batches"], stats["failed_batches"], stats["documents"]) == (3, 1, 2, 2)
    assert stats["documents_per_second"] == 2 / 4.5


def test_landing_keeps_the_latest_batch_then_the_later_member(spark):
    resp = responses(spark, [
        (1, ["a"], zip_of([("a.xml", b"old")])),
        (2, ["a"], zip_of([("x/a.xml", b"first"), ("y/a.xml", b"second")])),
    ])
    landed = Q.land_documents(Q.explode_archives(resp)).collect()
    assert [(r["file_name"], r["batch_id"], bytes(r["content"])) for r in landed] == [("a.xml", 2, b"second")]


def test_keys_found_inside_file_names_match_brute_force(spark):
    keys = ["123", "NFe1234", "9999", "34"]
    names = ["NFe1234-procNFe.xml", "0123.xml", "abc.xml", "99.xml"]
    kdf = spark.createDataFrame([(k,) for k in keys], "access_key string")
    ndf = spark.createDataFrame([(n,) for n in names], "base_name string")
    digit_lengths = sorted({len(k) for k in keys if k.isdigit()})
    other_lengths = sorted({len(k) for k in keys if not k.isdigit()})
    got = sorted(r[0] for r in Q.keys_in_names(kdf, ndf, other_lengths, digit_lengths).collect())
    assert got == sorted(k for k in keys if any(k in n for n in names))


def test_fetch_records_failures_and_retries(spark):
    def transport():
        # Made-up service: fails once for batch keys starting with "r", always for "x".
        calls = {}

        def send(keys):
            calls[keys[0]] = calls.get(keys[0], 0) + 1
            if keys[0].startswith("x"):
                raise ConnectionError("refused")
            if keys[0].startswith("r") and calls[keys[0]] == 1:
                return 503, None, None
            return 200, zip_of([(f"{keys[0]}.xml", b"<a/>")]), None

        return send

    batches = spark.createDataFrame([(1, ["ok1"]), (2, ["r1"]), (3, ["x1"])], "batch_id long, batch_keys array<string>")
    once = {r["batch_id"]: (r["http_status"], r["error"]) for r in Q.fetch_batches(batches, transport, 1).collect()}
    assert once == {1: (200, None), 2: (503, "HTTP 503"), 3: (None, "refused")}
    again = {r["batch_id"]: r["http_status"] for r in Q.fetch_batches(batches, transport, 1, retries=1, backoff_seconds=0).collect()}
    assert again == {1: 200, 2: 200, 3: None}
