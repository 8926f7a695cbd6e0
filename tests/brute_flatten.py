"""A plain-Python flattener written from the item-table rules, for comparison.

It shares no code with the library: its own expat tree, its own search for
the information node, its own number and default rules. Slow and simple.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from xml.parsers import expat

from dfelake.spec import ITEM_COLUMNS

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
NA = "N/A"


class Node:
    __slots__ = ("name", "attrs", "kids", "text")

    def __init__(self, name, attrs):
        self.name, self.attrs, self.kids, self.text = name, attrs, [], []


class BadNumber(Exception):
    pass


def parse(data: bytes):
    stack, roots = [], []
    p = expat.ParserCreate("utf-8")

    def start(name, attrs):
        n = Node(name, attrs)
        (stack[-1].kids if stack else roots).append(n)
        stack.append(n)

    def end(name):
        stack.pop()

    def chars(t):
        stack[-1].text.append(t)

    p.StartElementHandler, p.EndElementHandler, p.CharacterDataHandler = start, end, chars
    p.Parse(data, True)
    return roots[0]


def info_node(root):
    todo = [root]
    while todo:
        n = todo.pop()
        ides = [k for k in n.kids if k.name == "ide"]
        if len(ides) == 1 and (ides[0].kids or ides[0].attrs):
            return n
        order, seen = [], {}
        for k in n.kids:
            seen.setdefault(k.name, []).append(k)
        for group in seen.values():
            order.extend(group)
        todo.extend(reversed(order))
    return None


def child(n, name):
    if n is None:
        return None
    found = [k for k in n.kids if k.name == name]
    return found[-1] if found else None


def walk(n, path):
    for name in path:
        n = child(n, name)
        if n is None:
            return None
    return n


def text_of(n):
    if n is None:
        return None
    t = "".join(n.text).strip()
    return t


def txt(*nodes):
    for n in nodes:
        if n is not None:
            t = text_of(n)
            return t if t != "" else None
    return NA


def num(n, read=True):
    if n is None:
        return 0.0
    t = text_of(n)
    if not NUMBER.fullmatch(t):
        if read:
            raise BadNumber(t)
        return 0.0
    return float(t)


def first_variant(group, prefix=None):
    if group is None:
        return None
    for k in group.kids:
        if prefix is None or k.name.startswith(prefix):
            return child(group, k.name)
    return None


def flatten(path: str, content: bytes):
    """Item rows of one file as {column: value}, or a reject reason string."""
    if not re.search(r"\.xml$", path, re.I):
        return None
    try:
        content.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        root = parse(content)
    except expat.ExpatError:
        return "malformed"
    n = info_node(root)
    if n is None:
        return "no_info_node"
    base = path.rsplit("/", 1)[-1]
    model = base[20:22] if len(base) >= 22 and re.fullmatch(r"[0-9]{2}", base[20:22]) else None
    try:
        return _rows(n, model)
    except BadNumber:
        return "bad_number"


def _rows(n, model):
    ide, emit = child(n, "ide"), child(n, "emit")
    ender = child(emit, "enderEmit")
    if model == "67":
        cust = child(n, "toma")
        addr = child(cust, "enderToma")
    else:
        cust = child(n, "dest")
        addr = child(cust, "enderDest")
    rem = child(n, "rem") if model == "57" else None
    rem_addr = child(rem, "enderReme")
    tot = walk(n, ["total", "ICMSTot"]) if model in ("55", "65") else None
    refs = [k for k in ide.kids if k.name == "NFref"] if ide is not None else []
    if not refs:
        nfref = NA
    elif child(refs[0], "refNFe") is not None:
        nfref = txt(child(refs[0], "refNFe"))
    elif child(refs[0], "refNF") is not None:
        group = child(refs[0], "refNF")
        nfref = json.dumps({k.name: text_of(k) for k in group.kids}, separators=(",", ":"), ensure_ascii=False)
    else:
        nfref = NA
    h = {
        "chave_acesso": n.attrs.get("Id", NA) or None,
        "numero_factura": txt(child(ide, "nNF"), child(ide, "nCT")),
        "ide_nfref": nfref,
        "cliente_cnpj_cpf": txt(child(cust, "CNPJ"), child(cust, "CPF")),
        "cliente_nome": txt(child(cust, "xNome")),
        "cliente_ie": txt(child(cust, "IE")),
        "CTe_infCte": n.attrs.get("Id", NA) or None,
        "CTe_dest_CPF": txt(child(cust, "CPF")),
        "CTe_dest_xNome": txt(child(cust, "xNome")),
        "CTe_dest_email": txt(child(cust, "email")),
    }
    for col, tag in [("ide_serie", "serie"), ("ide_mod", "mod"), ("ide_cuf", "cUF"), ("ide_data_emissao", "dhEmi"),
                     ("ide_cmunicipio", "cMunFG"), ("ide_cDV", "cDV"), ("ide_dhSaiEnti", "dhSaiEnti"),
                     ("ide_indFinal", "indFinal"), ("ide_tpEmis", "tpEmis"), ("ide_tpNF", "tpNF"),
                     ("CTe_ide_CFOP", "CFOP"), ("CTe_ide_cDV", "cDV")]:
        h[col] = txt(child(ide, tag))
    for col, tag in [("emisor_cnpj", "CNPJ"), ("emisor_ie", "IE"), ("emisor_razao_social", "xNome")]:
        h[col] = txt(child(emit, tag))
    for col, tag in [("cmunicipio", "cMun"), ("uf", "UF"), ("fone", "fone"), ("cep", "CEP"), ("cPais", "cPais"),
                     ("nro", "nro"), ("xBairro", "xBairro"), ("xLgr", "xLgr"), ("xMun", "xMun"), ("xFant", "xFant")]:
        h[f"emisor_{col}"] = txt(child(ender, tag))
    for col, tag in [("cmunicipio", "cMun"), ("uf", "UF"), ("cep", "CEP"), ("nro", "nro"), ("xBairro", "xBairro"),
                     ("xCpl", "xCpl"), ("xLgr", "xLgr"), ("xMun", "xMun"), ("fone", "fone")]:
        h[f"cliente_{col}"] = txt(child(addr, tag))
    for tag in ["xLgr", "nro", "xBairro", "cMun", "xMun", "CEP", "UF", "cPais"]:
        h[f"CTe_dest_enderDest_{tag}"] = txt(child(addr, tag))
        h[f"CTe_rem_enderReme_{tag}"] = txt(child(rem_addr, tag))
    for tag in ["CNPJ", "IE", "xNome", "xFant", "fone", "email"]:
        h[f"CTe_rem_{tag}"] = txt(child(rem, tag))
    for col, tag in [("valor_produtos", "vProd"), ("desconto", "vDesc"), ("VNF", "vNF"), ("vFCP", "vFCP"),
                     ("vIPI", "vIPI"), ("vbc", "vBC"), ("vST", "vST"), ("vFCPST", "vFCPST"), ("vFCPSTRet", "vFCPSTRet"),
                     ("vBCST", "vBCST"), ("vCOFINS", "vCOFINS"), ("vFrete", "vFrete"), ("vICMS", "vICMS"),
                     ("vICMSDeson", "vICMSDeson"), ("vOutro", "vOutro"), ("vPIS", "vPIS"), ("vSeg", "vSeg")]:
        h[f"total_{col}"] = num(child(tot, tag))
    day = (h["ide_data_emissao"] or "").split("T", 1)[0]
    try:
        valid = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day) and dt.date.fromisoformat(day)
    except ValueError:
        valid = False
    h["data_emissao"] = day if valid else "data_invalida"

    dets = [k for k in n.kids if k.name == "det" and (k.attrs or k.kids or "".join(k.text).strip(" \t\r\n"))]
    rows = []
    for pos, det in enumerate(dets or [None], start=1 if dets else 0):
        rows.append({**h, **_item(det, pos), "item_pos": pos})
    return rows


def _item(det, pos):
    prod = child(det, "prod")
    tax = child(det, "imposto")
    icms = first_variant(child(tax, "ICMS"))
    pis_group = child(tax, "PIS")
    pis = first_variant(pis_group)
    cofins = first_variant(child(tax, "COFINS"))
    ipi = first_variant(child(tax, "IPI"), "IPI")
    difal = child(tax, "ICMSUFDest")

    def raw(tag):
        if pos == 0:
            return "0.0"
        node = child(prod, tag)
        return "0" if node is None else (text_of(node) or None)

    def gated(variant, tag):
        return num(child(variant, tag)) if child(variant, "vBC") is not None else 0.0

    it = {
        "produto_nro_item": (det.attrs.get("nItem", NA) or None) if det is not None else NA,
        "produto_frete": raw("vFrete"),
        "produto_VSeg": raw("vSeg"),
        "produto_icms_cst": txt(child(icms, "CST"), child(icms, "CSOSN")),
        "produto_icms_CSOSN": txt(child(icms, "CSOSN")),
        "produto_icms_orig": txt(child(icms, "orig")),
        "produto_pis_cst": txt(child(pis, "CST")),
        "produto_pis_PISST": num(child(child(pis_group, "PISST"), "vPIS")),
        "produto_pis_PISQtde": txt(child(pis, "PISQtde")),
        "produto_cofins_cst": txt(child(cofins, "CST")),
        "produto_ipi_cst": txt(child(ipi, "CST")),
    }
    for col, tag in [("sku", "cProd"), ("nome", "xProd"), ("cfop", "CFOP"), ("cest", "CEST"), ("ean", "cEAN"),
                     ("ncm", "NCM"), ("unidad", "uCom"), ("cBenef", "cBenef"), ("cEANTrib", "cEANTrib"),
                     ("uTrib", "uTrib")]:
        it[f"produto_{col}"] = txt(child(prod, tag))
    for col, tag in [("cantidad", "qCom"), ("valor_unitario", "vUnCom"), ("valor_total", "vProd"),
                     ("desconto", "vDesc"), ("qTrib", "qTrib"), ("vUnTrib", "vUnTrib")]:
        it[f"produto_{col}"] = num(child(prod, tag))
    for tag in ["vBC", "pICMS", "vICMS"]:
        it["produto_icms_" + ("vbc" if tag == "vBC" else tag)] = gated(icms, tag)
    for tag in ["vFCP", "pICMSEfet", "pICMSST", "pRedBC", "pST", "vBCEfet", "vBCFCPSTRet", "vBCST", "vBCSTRet",
                "vICMSDeson", "vICMSEfet", "vICMSST", "vICMSSTRet", "vICMSSubstituto"]:
        it[f"produto_icms_{tag}"] = num(child(icms, tag))
    for tag in ["vBC", "pPIS", "vPIS"]:
        it["produto_pis_" + ("vbc" if tag == "vBC" else tag)] = gated(pis, tag)
    for tag in ["vBC", "pCOFINS", "vCOFINS"]:
        it["produto_cofins_" + ("vbc" if tag == "vBC" else tag)] = gated(cofins, tag)
    for tag in ["vBC", "pIPI", "vIPI"]:
        it["produto_ipi_" + ("vbc" if tag == "vBC" else tag)] = num(child(ipi, tag))
    for tag in ["vFCPUFDest", "vICMSUFDest", "pFCPUFDest", "pICMSInter", "pICMSUFDest", "vICMSUFRemet"]:
        it[f"produto_difal_{tag}"] = num(child(difal, tag))
    return it


def columns() -> list[str]:
    return [name for name, _ in ITEM_COLUMNS] + ["data_emissao"]
