"""Raw-format readers on files written here (contents made up)."""

import os
import tempfile

import pytest

from dfelake.sources import files as SF


def write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_landed_files_keep_only_xml_in_any_case(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    write(folder, "a/1.xml", "<a/>")
    write(folder, "b/2.XML", "<b/>")
    write(folder, "c/3.pdf", "%PDF")
    got = sorted(os.path.basename(r["path"]) for r in SF.read_landed_files(spark, folder).collect())
    assert got == ["1.xml", "2.XML"]
    with pytest.raises(FileNotFoundError):
        SF.read_landed_files(spark, tempfile.mkdtemp(prefix="empty-"))


def test_key_lists_keep_order_and_text(spark):
    folder = tempfile.mkdtemp(prefix="keys-")
    write(folder, "l1.csv", 'CHAVE ACESSO\n 00123\n"0045"\n\n0099\n')
    rows = SF.read_key_lists(spark, folder).orderBy("line_no").collect()
    assert [r["chave_acesso"] for r in rows] == ["00123", '0045', "0099"]
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    write(folder, "bad/l2.csv", "OTHER\n1\n")
    with pytest.raises(KeyError):
        SF.read_key_lists(spark, os.path.join(folder, "bad"))


def test_knowledge_base_keeps_multiline_fixes(spark):
    folder = tempfile.mkdtemp(prefix="kb-")
    write(folder, "kb.csv", 'id_error;description;id_regra;causa_raiz;correcao\n'
                            '1;d1;10;c1;"passo 1; passo 2\nlinha ""dois"""\n'
                            '2;d2;;N/A;\n')
    rows = SF.read_knowledge_base(spark, folder).orderBy("line_no").collect()
    assert [(r["line_no"], r["id_error"]) for r in rows] == [(1, 1), (2, 2)]
    assert rows[0]["correcao"] == 'passo 1; passo 2\nlinha "dois"'
    assert rows[1]["id_regra"] is None and rows[1]["causa_raiz"] == "N/A"


def test_latest_snapshot_is_chosen_by_creation_time(spark):
    folder = tempfile.mkdtemp(prefix="snap-")
    old = write(folder, "base_refinada_20250102.csv", "x\n")
    new = write(folder, "base_refinada_20250101.csv", "x\n")
    write(folder, "other.csv", "x\n")
    os.utime(old, (1_000_000, 1_000_000))
    os.utime(new, (2_000_000, 2_000_000))
    assert SF.latest_snapshot_file(spark, folder).endswith("base_refinada_20250101.csv")
    assert SF.latest_snapshot_file(spark, tempfile.mkdtemp(prefix="nosnap-")) is None


def test_error_catalog_and_missing_ledger(spark):
    from dfelake.plans import acquisition

    folder = tempfile.mkdtemp(prefix="catalog-")
    write(folder, "c.csv", 'id_error,description,id_regra\n7,"Rejeição: CFOP, inválido",\n8,x,3\n')
    rows = sorted(tuple(r) for r in SF.read_error_catalog(spark, folder).collect())
    assert rows == [(7, "Rejeição: CFOP, inválido", None), (8, "x", 3)]
    empty = acquisition.read_ledger_at(spark, os.path.join(folder, "no-ledger-here"))
    assert empty.count() == 0 and empty.columns == ["access_key"]
