"""Documents with declarations of their own, and the audit, numbering and settlement reports.

All documents here are made up for the tests.
"""

import datetime as dt
import os
import random
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dfelake import session
from dfelake.operators import documents as D
from dfelake.operators import reports as R
from dfelake.plans import answers as P
from dfelake.plans import documents as docs_plan
from dfelake.plans import flatten as J

FILE_SCHEMA = "path string, modification_time timestamp_ntz, length long, content binary"


def files_of(spark, texts, times=None):
    """Landed files named as goods invoices (model 55)."""
    start = dt.datetime(2025, 3, 1)
    rows = []
    for i, text in enumerate(texts):
        data = text.encode()
        landed = times[i] if times else start + dt.timedelta(days=i)
        rows.append((f"/land/{i:020d}55{i:022d}.xml", landed, len(data), bytearray(data)))
    return spark.createDataFrame(rows, FILE_SCHEMA)


def invoice(ide="", head="", name="ACME", totals="", items="", key="1", issuer="11", day="2025-03-01"):
    return (
        f'{head}<NFe><infNFe Id="NFe{key}"><ide><mod>55</mod><serie>1</serie><dhEmi>{day}T10:00:00</dhEmi>{ide}</ide>'
        f"<emit><CNPJ>{issuer}</CNPJ><xNome>{name}</xNome></emit>{items}"
        f"<total><ICMSTot>{totals}</ICMSTot></total></infNFe></NFe>"
    )


def item(value):
    return f'<det nItem="1"><prod><vProd>{value}</vProd></prod></det>'


def accepted(spark, texts, times=None):
    return D.accepted(J.classify_files(files_of(spark, texts, times)))


def test_declared_entities_read_as_their_text(spark):
    head = '<!DOCTYPE NFe [<!ENTITY firm "A &#38;amp; B"><!ENTITY line "<det nItem=\'1\'><prod><vProd>5.00</vProd></prod></det>">]>'
    declared = invoice(head=head, name="&firm;", items="&line;")
    plain = invoice(name="A &amp; B", items=item("5.00"))
    rows = D.flatten_documents(J.classify_files(files_of(spark, [declared, plain]))).drop("path").collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert (rows[0]["emisor_razao_social"], rows[0]["produto_valor_total"]) == ("A & B", 5.0)


def test_a_paper_reference_keeps_all_children_in_order(spark):
    group = "<nNF>7</nNF><extra>x &lt; y</extra><cUF>35</cUF><AAMM>2401</AAMM><mod/><serie>1</serie>"
    docs = accepted(spark, [invoice(ide=f"<NFref><refNF>{group}</refNF></NFref>")])
    found = docs.select(D.first_reference(F.col("doc"))).first()[0]
    assert found == '{"nNF":"7","extra":"x < y","cUF":"35","AAMM":"2401","mod":"","serie":"1"}'


def test_reports_survive_very_large_values(spark):
    texts = [invoice(items=item("1e30"), totals="<vNF>1e30</vNF>"), invoice(items=item("2.50"), totals="<vNF>2.50</vNF>")]
    docs = accepted(spark, texts).cache()
    assert R.monthly_item_summary_by_document(R.document_facts(docs)).first()["product_value"] == pytest.approx(1e30)
    assert R.monthly_item_summary(D.flatten_documents(docs)).first()["product_value"] == pytest.approx(1e30)
    assert R.issuer_monthly_totals_by_document(R.document_facts(docs)).first()["invoice_value"] == pytest.approx(1e30)


def test_audit_lists_only_totals_that_differ(spark):
    texts = [
        invoice(items=item("1.10") + item("2.20"), totals="<vProd>3.30</vProd>"),
        invoice(items=item("1.10"), totals="<vProd>1.11</vProd><vICMS>4</vICMS>"),
        invoice(totals="<vProd>9</vProd>"),
    ]
    found = R.document_total_audit(accepted(spark, texts)).collect()
    rows = sorted((int(r["path"][6:26]), r["total"], r["declared"], r["item_sum"], round(r["difference"], 6)) for r in found)
    assert rows == [
        (1, "total_vICMS", 4.0, 0.0, 4.0),
        (1, "total_valor_produtos", 1.11, 1.1, 0.01),
        (2, "total_valor_produtos", 9.0, 0.0, 9.0),
    ]


def test_number_gaps_equal_a_plain_walk(spark):
    rng = random.Random(5)
    numbers = sorted({rng.randrange(1, 120) for _ in range(50)})
    texts = [invoice(ide=f"<nNF>{n:0{rng.choice([1, 5])}d}</nNF>") for n in numbers + numbers[:5]]
    texts += [invoice(ide="<nNF>abc</nNF>"), invoice(), invoice(ide="<nNF>900</nNF>", issuer="")]
    want = sorted((a + 1, b - 1, b - a - 1) for a, b in zip(numbers, numbers[1:]) if b - a > 1)
    docs = accepted(spark, texts).cache()
    for block in (7, 10_000):
        found = R.invoice_number_gaps(docs, block).select("first_missing", "last_missing", "missing").collect()
        assert sorted(map(tuple, found)) == want


def test_settlement_equals_a_month_by_month_walk(spark):
    rng = random.Random(9)
    rows, sums = [], defaultdict(lambda: [0, 0])
    for i in range(400):
        issuer, month, out, cents = rng.choice("ab"), rng.randrange(1, 13), rng.randrange(2), rng.randrange(1, 90000)
        rows.append((dt.datetime(2025, 1, 1), f"p{i}", issuer, str(out), cents / 100, f"2025-{month:02d}-05"))
        sums[issuer, f"2025-{month:02d}"][1 - out] += cents
    rows.append((dt.datetime(2025, 1, 1), "x", "N/A", "1", 5.0, "2025-01-01"))
    want, carried = {}, defaultdict(int)
    for (issuer, month), (debit, credit) in sorted(sums.items()):
        balance = debit - credit - carried[issuer]
        before, carried[issuer] = carried[issuer], max(0, -balance)
        want[issuer, month] = tuple(v / 100 for v in (debit, credit, before, max(0, balance), carried[issuer]))
    schema = "modification_time timestamp_ntz, path string, emisor_cnpj string, ide_tpNF string, total_vICMS double, data_emissao string"
    found = R.monthly_icms_settlement(spark.createDataFrame(rows, schema)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want


def test_a_later_delivery_replaces_an_earlier_one(spark):
    texts = [invoice(totals="<vICMS>1</vICMS>"), invoice(totals="<vICMS>2</vICMS>"), invoice(key="2", totals="<vICMS>3</vICMS>")]
    times = [dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 1)]
    kept = R.latest_deliveries(accepted(spark, texts, times))
    assert sorted(r["total_vICMS"] for r in kept.collect()) == [1.0, 3.0]


def test_an_incremental_table_registers_with_all_its_rows(spark):
    root = session.run_folder(spark, "tests-register")
    for texts in ([invoice(items=item("1"))], [invoice(items=item("1")), invoice(items=item("2") + item("3"))]):
        J.incremental_item_refresh(spark, files_of(spark, texts), f"{root}/items", f"{root}/state")
    name = "grown_" + uuid.uuid4().hex[:8]
    rows = J.register_items_table(spark, name, f"{root}/items", run_column="load_run").collect()
    assert [tuple(r) for r in rows] == [("2025-03-01", 3)]


def test_a_month_refresh_empties_days_without_files(spark):
    root = session.run_folder(spark, "tests-emptied")
    files = files_of(spark, [invoice(day=d) for d in ("2025-03-01", "2025-03-02", "2025-04-01")])
    J.build_item_table(spark, files, f"{root}/items", f"{root}/rejects", dt.date(2026, 1, 1))
    left = files.filter(~F.col("path").contains(f"{1:020d}55"))
    rows = J.refresh_month_partitions(spark, left, f"{root}/items", "2025-03").collect()
    assert [tuple(r) for r in rows] == [("2025-03-01", 1, 1)]
    days = J.partition_counts(J.read_items(spark, f"{root}/items")).select("data_emissao").collect()
    assert sorted(r[0] for r in days) == ["2025-03-01", "2025-04-01"]


def test_generation_stops_without_a_knowledge_base(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    for name in ("error_catalog", "knowledge_base"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        (table.limit(0) if name == "knowledge_base" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (P.scan_knowledge, P.replay_answer_snapshot):
        with pytest.raises(ValueError, match="knowledge base"):
            query(spark, str(tmp_path))


def test_new_reports_run_over_the_landed_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    settled = docs_plan.monthly_icms_settlement(spark, folder)
    assert settled.filter("due > 0 AND carried_out > 0").isEmpty() and not settled.isEmpty()
    assert not docs_plan.invoice_number_gaps(spark, folder).isEmpty()
    assert docs_plan.document_total_audit(spark, folder).filter("abs(difference) <= 0.005").isEmpty()
