"""Reference links between documents built here (keys made up)."""

import datetime as dt


from dfelake.operators import document_views as V
from dfelake.operators import documents as D
from dfelake.operators import reports as R


def key(n):
    return f"{n:020d}55{n:022d}"


def doc(n, ref=None):
    nfref = f"<NFref><refNFe>{key(ref)}</refNFe></NFref>" if ref is not None else ""
    return (f"/l/{key(n)}.xml",
            f'<nfeProc><NFe><infNFe Id="NFe{key(n)}"><ide><mod>55</mod><dhEmi>2025-01-0{n % 9 + 1}T10:00:00</dhEmi>'
            f"{nfref}</ide></infNFe></NFe></nfeProc>")


def accepted(spark, docs):
    rows = [(p, dt.datetime(2025, 2, 1), len(b), b.encode()) for p, b in docs]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")
    return D.accepted(D.classify_documents(D.scan_xml_files(files)))


def test_returns_pair_with_landed_originals(spark):
    docs = accepted(spark, [doc(1, 2), doc(2), doc(3, 99), doc(4, 4)])
    pairs = R.returns_linked_to_originals(V.references(docs), V.header(docs))
    got = sorted((r["path"][3:23], r["original_path"][3:23]) for r in pairs.collect())
    assert got == sorted([(key(1)[:20], key(2)[:20]), (key(4)[:20], key(4)[:20])])


def test_chains_reach_their_root_and_stop_on_cycles(spark):
    docs = accepted(spark, [doc(1, 2), doc(2, 3), doc(3), doc(5, 6), doc(6, 5), doc(7, 7)])
    links = R.reference_links(V.references(docs), V.header(docs))
    chains = {r["key"]: (r["root"], r["depth"], r["cyclic"]) for r in R.return_chains(links).collect()}
    assert chains == {
        key(1): (key(3), 2, False),
        key(2): (key(3), 1, False),
        key(5): (key(6), 1, True),
        key(6): (key(5), 1, True),
    }
