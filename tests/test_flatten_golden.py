"""Flatten semantics on small documents built here (all values made up)."""

import datetime as dt

import pytest

from dfelake.operators import document_views as V
from dfelake.operators import documents as D

KEY = "35251200000000000100550010000000071000000070"
T0 = dt.datetime(2026, 1, 2, 10, 0, 0)

INVOICE = f"""<nfeProc><NFe xmlns="urn:example"><infNFe Id="NFe{KEY}">
  <ide><cUF>35</cUF><mod>55</mod><serie>1</serie><nNF>7</nNF><dhEmi>2025-12-31T23:30:00-03:00</dhEmi>
    <NFref><refNFe>first</refNFe></NFref><NFref><refNFe>second</refNFe></NFref></ide>
  <emit><CNPJ>00000000000100</CNPJ><xNome>Loja A &amp; B</xNome><enderEmit><UF>SP</UF></enderEmit></emit>
  <dest><CPF>00000000011</CPF><xNome>Cliente Um</xNome><enderDest><UF>MG</UF></enderDest></dest>
  <det nItem="1">
    <prod><cProd>001</cProd><qCom>2</qCom><vUnCom>50.00</vUnCom><vProd>100.00</vProd><vFrete>5.00</vFrete></prod>
    <imposto>
      <ICMS><ICMS00><CST>00</CST><vBC>100.00</vBC><pICMS>12.00</pICMS><vICMS>12.00</vICMS></ICMS00></ICMS>
      <IPI><cEnq>999</cEnq><IPITrib><CST>50</CST><vIPI>3.00</vIPI></IPITrib></IPI>
      <PIS><PISAliq><CST>01</CST><vBC>100.00</vBC><pPIS>1.65</pPIS><vPIS>1.65</vPIS></PISAliq></PIS>
      <COFINS><COFINSNT><CST>06</CST></COFINSNT></COFINS>
      <ICMSUFDest><vICMSUFDest>6.00</vICMSUFDest></ICMSUFDest>
    </imposto>
  </det>
  <det nItem="2">
    <prod><cProd>002</cProd><qCom>1</qCom><vUnCom>20.00</vUnCom><vProd>20.00</vProd></prod>
    <imposto>
      <ICMS><ICMSSN102><CSOSN>102</CSOSN></ICMSSN102></ICMS>
      <PIS><PISQtde><CST>03</CST><vPIS>0.50</vPIS></PISQtde></PIS>
    </imposto>
  </det>
  <total><ICMSTot><vProd>120.00</vProd><vNF>128.00</vNF></ICMSTot></total>
</infNFe></NFe></nfeProc>"""


def files(spark, docs):
    rows = []
    for name, body in docs:
        content = body if isinstance(body, bytes) else body.encode("utf-8")
        rows.append((f"/landing/{name}", T0, len(content), content))
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def classify(spark, docs):
    return D.classify_documents(D.scan_xml_files(files(spark, docs)))


def items_of(spark, docs):
    return {(r["path"].rsplit("/", 1)[-1], r["item_pos"]): r for r in D.flatten_documents(classify(spark, docs)).collect()}


def reasons(spark, docs):
    return {r["path"].rsplit("/", 1)[-1]: r["reason"] for r in classify(spark, docs).collect()}


def test_invoice_with_two_items(spark):
    rows = items_of(spark, [(f"{KEY}.xml", INVOICE)])
    assert set(rows) == {(f"{KEY}.xml", 1), (f"{KEY}.xml", 2)}
    one, two = rows[(f"{KEY}.xml", 1)], rows[(f"{KEY}.xml", 2)]
    for r in (one, two):
        assert r["data_emissao"] == "2025-12-31"
        assert r["ide_nfref"] == "first"
        assert r["total_VNF"] == 128.0
        assert r["cliente_cnpj_cpf"] == r["CTe_dest_CPF"] == "00000000011"
        assert r["emisor_razao_social"] == "Loja A & B"
        assert r["chave_acesso"] == f"NFe{KEY}"
        assert r["ide_dhSaiEnti"] == "N/A"
    assert (one["produto_icms_cst"], one["produto_icms_vICMS"], one["produto_pis_cst"], one["produto_pis_vPIS"]) == (
        "00", 12.0, "01", 1.65)
    assert (one["produto_cofins_cst"], one["produto_ipi_vIPI"], one["produto_difal_vICMSUFDest"]) == ("06", 3.0, 6.0)
    assert one["produto_frete"] == "5.00" and one["produto_VSeg"] == "0"
    assert (two["produto_icms_cst"], two["produto_icms_vICMS"], two["produto_pis_cst"], two["produto_pis_vPIS"]) == (
        "102", 0.0, "03", 0.0)
    assert (two["produto_cofins_cst"], two["produto_ipi_vIPI"], two["produto_difal_vICMSUFDest"]) == ("N/A", 0.0, 0.0)
    assert two["produto_frete"] == "0"
    assert two["produto_pis_PISQtde"] == "N/A" and two["produto_pis_PISST"] == 0.0


def test_document_without_items_gives_one_default_row(spark):
    body = INVOICE.split("<det ")[0] + "<total><ICMSTot><vNF>1.00</vNF></ICMSTot></total></infNFe></NFe></nfeProc>"
    rows = items_of(spark, [(f"{KEY}.xml", body)])
    assert list(rows) == [(f"{KEY}.xml", 0)]
    r = rows[(f"{KEY}.xml", 0)]
    assert r["produto_frete"] == "0.0" and r["produto_VSeg"] == "0.0"
    assert r["produto_nro_item"] == "N/A" and r["produto_valor_total"] == 0.0 and r["produto_icms_cst"] == "N/A"


def test_freight_models_pick_their_parties(spark):
    cte_key = KEY[:20] + "57" + KEY[22:]
    cte = f"""<cteProc><CTe><infCte Id="CTe{cte_key}"><ide><mod>57</mod><nCT>9</nCT><CFOP>5932</CFOP>
      <dhEmi>2025-01-07T17:38:48-03:00</dhEmi></ide>
      <rem><CNPJ>11</CNPJ><xNome>Remetente</xNome><enderReme><UF>RJ</UF></enderReme></rem>
      <dest><CNPJ>22</CNPJ><enderDest><UF>BA</UF></enderDest></dest>
      <total><ICMSTot><vNF>99.00</vNF></ICMSTot></total></infCte></CTe></cteProc>"""
    os_key = KEY[:20] + "67" + KEY[22:]
    cteos = f"""<cteOSProc><CTeOS><infCte Id="CTe{os_key}"><ide><mod>67</mod><nCT>3</nCT></ide>
      <toma><CPF>33</CPF><xNome>Tomador</xNome><enderToma><UF>PR</UF></enderToma></toma>
      <dest><CNPJ>44</CNPJ></dest></infCte></CTeOS></cteOSProc>"""
    rows = items_of(spark, [(f"{cte_key}.xml", cte), (f"{os_key}.xml", cteos)])
    r57 = rows[(f"{cte_key}.xml", 0)]
    assert r57["numero_factura"] == "9" and r57["CTe_rem_xNome"] == "Remetente" and r57["CTe_rem_enderReme_UF"] == "RJ"
    assert r57["cliente_cnpj_cpf"] == "22" and r57["total_VNF"] == 0.0 and r57["CTe_ide_CFOP"] == "5932"
    r67 = rows[(f"{os_key}.xml", 0)]
    assert r67["cliente_cnpj_cpf"] == "33" and r67["cliente_uf"] == "PR" and r67["CTe_dest_xNome"] == "Tomador"
    assert r67["CTe_rem_xNome"] == "N/A"


def test_empty_items_count_as_absent(spark):
    start, end = INVOICE.index("<det"), INVOICE.rindex("</det>") + len("</det>")
    items = INVOICE[start:end]
    for empty in ("<det/>", "<det></det>", "<det> \r\n\t</det>", "<det><!-- none --></det>"):
        alone = items_of(spark, [(f"{KEY}.xml", INVOICE[:start] + empty * 2 + INVOICE[end:])])
        assert list(alone) == [(f"{KEY}.xml", 0)]
        between = items.replace("</det>", f"</det>{empty}", 1)
        assert items_of(spark, [(f"{KEY}.xml", INVOICE[:start] + empty + between + INVOICE[end:])]) == items_of(spark, [(f"{KEY}.xml", INVOICE)])
    for held in ('<det nItem="7"/>', "<det>text</det>", "<det><prod/></det>"):
        kept = items_of(spark, [(f"{KEY}.xml", INVOICE[:start] + held + INVOICE[end:])])
        assert list(kept) == [(f"{KEY}.xml", 1)]


def test_renamed_file_gets_zero_totals(spark):
    rows = items_of(spark, [("a.xml", INVOICE)])
    assert all(r["total_VNF"] == 0.0 for r in rows.values())


def test_empty_cnpj_beside_cpf_is_null_without_fallback(spark):
    body = INVOICE.replace("<dest><CPF>", "<dest><CNPJ/><CPF>")
    rows = items_of(spark, [(f"{KEY}.xml", body)])
    assert all(r["cliente_cnpj_cpf"] is None for r in rows.values())


@pytest.mark.parametrize("day", ["2025-02-30T10:00:00", "05/03/2025", ""])
def test_invalid_issue_dates(spark, day):
    body = INVOICE.replace("2025-12-31T23:30:00-03:00", day)
    rows = items_of(spark, [(f"{KEY}.xml", body)])
    assert {r["data_emissao"] for r in rows.values()} == {"data_invalida"}


def test_reference_group_written_as_json(spark):
    body = INVOICE.replace(
        "<NFref><refNFe>first</refNFe></NFref>", "<NFref><refNF><cUF>35</cUF><AAMM>2401</AAMM></refNF></NFref>"
    )
    rows = items_of(spark, [(f"{KEY}.xml", body)])
    assert {r["ide_nfref"] for r in rows.values()} == {'{"cUF":"35","AAMM":"2401"}'}


@pytest.mark.parametrize("bad", ["1,50", "R$ 9.90", "12.3.4", ""])
def test_bad_numbers_reject_the_whole_document(spark, bad):
    body = INVOICE.replace("<vProd>20.00</vProd>", f"<vProd>{bad}</vProd>")
    assert reasons(spark, [(f"{KEY}.xml", body)]) == {f"{KEY}.xml": "bad_number"}


def test_values_that_are_not_read_never_reject(spark):
    ungated = INVOICE.replace("<CSOSN>102</CSOSN>", "<CSOSN>102</CSOSN><pICMS>1,5</pICMS>")
    cte_key = KEY[:20] + "57" + KEY[22:]
    not_totals = INVOICE.replace("<vNF>128.00</vNF>", "<vNF>1,28</vNF>")
    got = reasons(spark, [(f"{KEY}.xml", ungated), (f"{cte_key}.xml", not_totals)])
    assert got == {f"{KEY}.xml": None, f"{cte_key}.xml": None}


def test_structural_rejects(spark):
    docs = [
        ("cut.xml", INVOICE[:300]),
        ("latin.xml", INVOICE.encode("latin-1", "replace").replace(b"Loja A", "Lója".encode("latin-1"))),
        ("noide.xml", INVOICE.replace("<ide>", "<cabecalho>").replace("</ide>", "</cabecalho>")),
        ("empty.xml", b""),
        ("doc.pdf", b"%PDF-1.4"),
    ]
    assert reasons(spark, docs) == {
        "cut.xml": "malformed", "latin.xml": "not_utf8", "noide.xml": "no_info_node", "empty.xml": "malformed",
    }


def test_empty_groups_count_as_absent(spark):
    body = INVOICE.replace("<ICMSUFDest><vICMSUFDest>6.00</vICMSUFDest></ICMSUFDest>", "<ICMSUFDest/>")
    body = body.replace("<dest><CPF>00000000011</CPF><xNome>Cliente Um</xNome><enderDest><UF>MG</UF></enderDest></dest>",
                        "<dest/>")
    rows = items_of(spark, [(f"{KEY}.xml", body)])
    one = rows[(f"{KEY}.xml", 1)]
    assert one["produto_difal_vICMSUFDest"] == 0.0 and one["cliente_cnpj_cpf"] == "N/A"


def test_reject_log_keys_come_from_the_file_name(spark):
    log = V.reject_log(classify(spark, [(f"NFe{KEY}-procNFe.xml", INVOICE[:100]), ("x.xml", "<a>")]), dt.date(2026, 1, 2))
    got = {r["path"].rsplit("/", 1)[-1]: r["access_key"] for r in log.collect()}
    assert got == {f"NFe{KEY}-procNFe.xml": KEY, "x.xml": None}


def test_one_parse_and_no_shuffle_in_the_flatten_plan(spark):
    plan = D.flatten_documents(classify(spark, [(f"{KEY}.xml", INVOICE)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == 1
    assert "Exchange" not in plan


def test_summary_counts_follow_the_explode_law(spark):
    c = classify(spark, [(f"{KEY}.xml", INVOICE), ("a.xml", INVOICE), ("cut.xml", INVOICE[:50])])
    s = V.flatten_summary(c).first()
    assert (s["files"], s["accepted"], s["rejected"], s["malformed"], s["item_rows"]) == (3, 2, 1, 1, 4)
    assert D.flatten_documents(c).count() == 4
