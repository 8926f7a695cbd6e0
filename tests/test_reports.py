"""Reports: the document-level forms agree with the item-table forms."""

import os

import pytest

from dfelake.operators import documents as D
from dfelake.operators import reports as R
from dfelake.plans import documents as P
from dfelake.plans import flatten as J
from helpers import spark_rows


@pytest.fixture(scope="module")
def parsed(spark, data_root):
    classified = J.classify_files(P.landed_files(spark, os.path.join(data_root, "sf0.01"))).cache()
    yield classified
    classified.unpersist()


@pytest.mark.parametrize(
    "by_items, by_docs",
    [
        (R.monthly_item_summary, R.monthly_item_summary_by_document),
        (R.issuer_monthly_totals, R.issuer_monthly_totals_by_document),
        (R.interstate_flows, R.interstate_flows_by_document),
    ],
)
def test_document_level_reports_match_item_level(parsed, by_items, by_docs):
    items = D.flatten_documents(parsed, lineage=True)
    facts = R.document_facts(D.accepted(parsed))
    assert spark_rows(by_docs(facts)) == spark_rows(by_items(items))


def test_approximate_customers_within_tolerance(parsed):
    items = D.flatten_documents(parsed, lineage=True)
    approx = {r[0]: r[1] for r in R.approx_distinct_customers(items).collect()}
    valid = items.filter("cliente_cnpj_cpf IS NOT NULL AND cliente_cnpj_cpf <> 'N/A'")
    pairs = valid.selectExpr("emisor_cnpj", "cliente_cnpj_cpf").distinct()
    exact = {r[0]: r[1] for r in pairs.groupBy("emisor_cnpj").count().collect()}
    for issuer, value in approx.items():
        assert abs(value - exact.get(issuer, 0)) <= 0.05 * max(exact.get(issuer, 0), 1)


def test_quantiles_are_group_values(parsed):
    items = D.flatten_documents(parsed, lineage=True).filter("item_pos > 0")
    values = {}
    for r in items.select("produto_ncm", "produto_valor_total").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in R.item_value_quantiles(items).collect():
        group = sorted(values[r["produto_ncm"]])
        assert r["items"] == len(group)
        assert r["p50"] in group and r["p95"] in group
        n = len(group)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, g in enumerate(group) if g == v]
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_top_products_match_brute_force(parsed):
    items = D.flatten_documents(parsed, lineage=True)
    sums = {}
    for r in items.filter("produto_sku <> 'N/A'").select("emisor_cnpj", "produto_sku", "produto_valor_total").collect():
        key = (r[0], r[1])
        sums[key] = sums.get(key, 0.0) + r[2]
    expected = []
    for issuer in {k[0] for k in sums}:
        ranked = sorted(((sku, v) for (i, sku), v in sums.items() if i == issuer), key=lambda t: (-round(t[1], 6), t[0]))
        expected += [(issuer, n + 1, sku) for n, (sku, _) in enumerate(ranked[:10])]
    got = [(r["emisor_cnpj"], r["rank"], r["produto_sku"]) for r in R.top_products_per_issuer(items).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_state_tax_totals_match_the_item_table(parsed):
    items = D.flatten_documents(parsed, lineage=True)
    per_doc = items.filter("item_pos <= 1").select("path", "emisor_uf", "data_emissao", "model", "total_vICMS")
    expected = {}
    for r in per_doc.collect():
        month = r["data_emissao"] if r["data_emissao"] == "data_invalida" else r["data_emissao"][:7]
        key = (r["emisor_uf"], month, r["model"])
        docs, icms = expected.get(key, (0, 0.0))
        expected[key] = (docs + 1, icms + r["total_vICMS"])
    got = {(r["emisor_uf"], r["month"], r["model"]): (r["documents"], r["total_vICMS"])
           for r in R.state_monthly_tax_totals(D.accepted(parsed)).collect()}
    assert set(got) == set(expected)
    for key, (docs, icms) in expected.items():
        assert got[key][0] == docs and abs(got[key][1] - icms) < 1e-6
