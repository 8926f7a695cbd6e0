"""The structural scan: well-formedness and the information node."""

import pytest

from dfelake.functions import xmlscan
from dfelake.functions.xmlscan import scan_document, xml_structure


def test_information_node_under_any_envelope():
    text = '<?xml version="1.0"?><lote><retorno><nfeProc><NFe><infNFe Id="NFe1"><ide><mod>55</mod></ide></infNFe></NFe></nfeProc></retorno></lote>'
    status, root, _, found, name, info_id, start, length, _ = scan_document(text)
    assert (status, root, found, name, info_id) == ("ok", "lote", True, "infNFe", "NFe1")
    assert text[start:start + length].startswith('<infNFe Id="NFe1">')
    assert text[start:start + length].endswith("</infNFe>")


def test_first_document_of_a_file_wins():
    text = "<lote><a><inf Id='1'><ide><x>1</x></ide></inf></a><a><inf Id='2'><ide><x>2</x></ide></inf></a></lote>"
    assert scan_document(text)[5] == "1"


def test_same_named_siblings_are_visited_together():
    text = "<r><x><y/></x><z><inf Id='Z'><ide><a>1</a></ide></inf></z><x><inf Id='X'><ide><a>1</a></ide></inf></x></r>"
    assert scan_document(text)[5] == "X"


def test_ide_must_be_single_and_structured():
    assert scan_document("<r><inf><ide>text only</ide></inf></r>")[3] is False
    assert scan_document("<r><inf><ide/></inf></r>")[3] is False
    assert scan_document("<r><inf><ide><a/></ide><ide><a/></ide></inf></r>")[3] is False
    assert scan_document("<r><inf><ide versao='1'/></inf></r>")[4] == "inf"


def test_malformed_documents():
    for text in ["", "<a><b></a>", "<a>1</a><b>2</b>", "<a>&nbsp;</a>", "<a><b>truncated"]:
        assert scan_document(text)[0] == "malformed", text


def test_byte_order_mark_and_declaration_are_allowed():
    text = "﻿<?xml version='1.0' encoding='UTF-8'?><r><inf><ide><a>ç</a></ide></inf></r>"
    status, root, _, found, _, _, start, length, _ = scan_document(text)
    assert (status, root, found) == ("ok", "r", True)
    assert text[start:start + length] == "<inf><ide><a>ç</a></ide></inf>"


def test_root_keeps_its_prefix():
    assert scan_document("<p:doc xmlns:p='urn:x'><inf><ide><a>1</a></ide></inf></p:doc>")[1] == "p:doc"


def test_documents_reach_python_in_small_batches(spark):
    texts = spark.createDataFrame([("<r><inf><ide><a/></ide></inf></r>",), ("<r>",), (None,)], "text string")
    scanned = texts.select(xml_structure("text").alias("s")).select("s.status", "s.found", "s.info_start", "s.info_length")
    assert [tuple(r) for r in scanned.collect()] == [("ok", True, 3, 26), ("malformed", None, None, None), (None,) * 4]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_ordinary_documents_are_not_searched_element_by_element(monkeypatch):
    monkeypatch.setattr(xmlscan, "_full_scan", lambda data: pytest.fail("searched element by element"))
    text = "<?xml version='1.0'?><p:r><inf a='>' Id='é&amp;1'>\n<ide><a/></ide><det n='1'/></inf><infSupl/></p:r>"
    begin, end = text.index("<inf "), text.index("<infSupl")
    assert scan_document(text) == ("ok", "p:r", None, True, "inf", "é&1", begin, end - begin, None)


@pytest.mark.parametrize(
    "text",
    [
        "<r><inf><inf><ide><a/></ide></inf ></inf></r>",
        "<r><inf><ide><a/></ide><inf/></inf></r>",
        "<r><inf><a/>text<ide><a/></ide></inf></r>",
        "<r><inf><a/><ide><a/></ide></inf></r>",
        "<r><inf><!--<inf>--><ide><a/></ide></inf></r>",
        "<r><inf><![CDATA[<ide><a/></ide>]]></inf></r>",
        "<r><inf><?p <inf>?><ide><a/></ide></inf></r>",
        "<r><inf><ide><a/></ide><det>1</det></inf></r>",
        "<r><inf><ide><refNF><a>1</a></refNF></ide></inf></r>",
        "<r><inf><ide>text</ide></inf></r>",
        "<r><inf><ide/><ide><a/></ide></inf></r>",
        "<ide><a/></ide>",
        "<r/>",
    ],
)
def test_both_ways_of_searching_agree(text):
    assert scan_document(text) == xmlscan._full_scan(text.encode())
