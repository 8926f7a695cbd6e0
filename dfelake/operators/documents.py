"""Flatten fiscal documents (NF-e, NFC-e, CT-e, CT-e OS) into the item table.

The plan is one pass without a shuffle:

    landed files -> keep *.xml -> validate UTF-8 -> structural scan (expat,
    Arrow-batched) -> from_xml of the information node -> reject reason ->
    posexplode_outer(det) -> 142 projected columns + data_emissao

A document is accepted or rejected as a whole. The reason is computed on the
parsed document, before the explode, with ``exists`` over its items, so that
no per-document regrouping of item rows is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dfelake import spec
from dfelake.functions.columns import (
    bad_number,
    model_from_name,
    xml_number,
    xml_text,
)
from dfelake.functions.reuse import built_once
from dfelake.functions.xmlscan import xml_structure

XML_NAME_PATTERN = r"(?i)\.xml$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REASON_NOT_UTF8 = "not_utf8"
REASON_MALFORMED = "malformed"
REASON_NO_INFO_NODE = "no_info_node"
REASON_BAD_NUMBER = "bad_number"

TOTAL_SOURCES = {
    "total_valor_produtos": "vProd", "total_desconto": "vDesc", "total_VNF": "vNF",
    "total_vFCP": "vFCP", "total_vIPI": "vIPI", "total_vbc": "vBC", "total_vST": "vST",
    "total_vFCPST": "vFCPST", "total_vFCPSTRet": "vFCPSTRet", "total_vBCST": "vBCST",
    "total_vCOFINS": "vCOFINS", "total_vFrete": "vFrete", "total_vICMS": "vICMS",
    "total_vICMSDeson": "vICMSDeson", "total_vOutro": "vOutro", "total_vPIS": "vPIS",
    "total_vSeg": "vSeg",
}
ISSUER_ADDRESS = {
    "emisor_cmunicipio": "cMun", "emisor_uf": "UF", "emisor_fone": "fone", "emisor_cep": "CEP",
    "emisor_cPais": "cPais", "emisor_nro": "nro", "emisor_xBairro": "xBairro",
    "emisor_xLgr": "xLgr", "emisor_xMun": "xMun", "emisor_xFant": "xFant",
}
CUSTOMER_ADDRESS = {
    "cliente_cmunicipio": "cMun", "cliente_uf": "UF", "cliente_cep": "CEP", "cliente_nro": "nro",
    "cliente_xBairro": "xBairro", "cliente_xCpl": "xCpl", "cliente_xLgr": "xLgr",
    "cliente_xMun": "xMun", "cliente_fone": "fone",
}
ADDRESS_EIGHT = ["xLgr", "nro", "xBairro", "cMun", "xMun", "CEP", "UF", "cPais"]
SENDER_PARTY = ["CNPJ", "IE", "xNome", "xFant", "fone", "email"]
PRODUCT_TEXT = {
    "produto_sku": "cProd", "produto_nome": "xProd", "produto_cfop": "CFOP", "produto_cest": "CEST",
    "produto_ean": "cEAN", "produto_ncm": "NCM", "produto_unidad": "uCom",
    "produto_cBenef": "cBenef", "produto_cEANTrib": "cEANTrib", "produto_uTrib": "uTrib",
}
PRODUCT_NUMBER = {
    "produto_cantidad": "qCom", "produto_valor_unitario": "vUnCom", "produto_valor_total": "vProd",
    "produto_desconto": "vDesc", "produto_qTrib": "qTrib", "produto_vUnTrib": "vUnTrib",
}
ICMS_UNGATED = {
    "produto_icms_vFCP": "vFCP", "produto_icms_pICMSEfet": "pICMSEfet",
    "produto_icms_pICMSST": "pICMSST", "produto_icms_pRedBC": "pRedBC", "produto_icms_pST": "pST",
    "produto_icms_vBCEfet": "vBCEfet", "produto_icms_vBCFCPSTRet": "vBCFCPSTRet",
    "produto_icms_vBCST": "vBCST", "produto_icms_vBCSTRet": "vBCSTRet",
    "produto_icms_vICMSDeson": "vICMSDeson", "produto_icms_vICMSEfet": "vICMSEfet",
    "produto_icms_vICMSST": "vICMSST", "produto_icms_vICMSSTRet": "vICMSSTRet",
    "produto_icms_vICMSSubstituto": "vICMSSubstituto",
}
ICMS_GATED = {"produto_icms_vbc": "vBC", "produto_icms_pICMS": "pICMS", "produto_icms_vICMS": "vICMS"}
PIS_GATED = {"produto_pis_vbc": "vBC", "produto_pis_pPIS": "pPIS", "produto_pis_vPIS": "vPIS"}
COFINS_GATED = {
    "produto_cofins_vbc": "vBC", "produto_cofins_pCOFINS": "pCOFINS", "produto_cofins_vCOFINS": "vCOFINS",
}
IPI_NUMBERS = {"produto_ipi_vbc": "vBC", "produto_ipi_pIPI": "pIPI", "produto_ipi_vIPI": "vIPI"}
DIFAL_NUMBERS = {
    "produto_difal_vFCPUFDest": "vFCPUFDest", "produto_difal_vICMSUFDest": "vICMSUFDest",
    "produto_difal_pFCPUFDest": "pFCPUFDest", "produto_difal_pICMSInter": "pICMSInter",
    "produto_difal_pICMSUFDest": "pICMSUFDest", "produto_difal_vICMSUFRemet": "vICMSUFRemet",
}


# ---------------------------------------------------------------- scanning


def scan_xml_files(files: DataFrame) -> DataFrame:
    """Landed files whose name ends in .xml (any case), decoded as UTF-8.

    ``files`` has the binary-file columns (path, modification_time, length,
    content). ``text`` is NULL when the bytes are not well-formed UTF-8.
    """
    xml = files.filter(F.col("path").rlike(XML_NAME_PATTERN))
    as_text = F.col("content").cast("string")
    valid = F.is_valid_utf8(as_text)
    return xml.select(
        "path",
        "modification_time",
        "length",
        valid.alias("valid_utf8"),
        F.when(valid, as_text).alias("text"),
    )


def _parse(info_xml: Column, model: Column) -> Column:
    """Parse the information node once; normalize its items and flag bad numbers.

    Lambda variables bind each intermediate value once, so the parse, the
    item normalization and the number check each run once per document.
    """
    doc = F.from_xml(
        info_xml, spec.INFO_NODE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unread"}
    )

    def with_items(d: Column) -> Column:
        def finish(items: Column) -> Column:
            bad = header_has_bad_number(d, model) | F.coalesce(F.exists(items, _item_has_bad_number), F.lit(False))
            return F.struct(d.alias("doc"), items.alias("items"), bad.alias("bad"))

        return F.element_at(F.transform(F.array(F.transform(d["det"], normalize_item)), finish), 1)

    return F.element_at(F.transform(F.array(doc), with_items), 1)


@built_once
def _parse_columns() -> tuple[Column, Column]:
    cut = F.substring(F.col("text"), F.col("s.info_start") + 1, F.col("s.info_length"))
    info_xml = F.coalesce(F.col("s.info_text"), cut)
    model = model_from_name(F.col("path"))
    return _parse(info_xml, model), model


def classify_documents(scanned: DataFrame, *keep: str) -> DataFrame:
    """Structural scan, parse of the information node and reject reason.

    One row per scanned file with: path, modification_time, length, model,
    status, root, info_element, info_id, doc (the parsed information node),
    items (its normalized items), reason (NULL when accepted) and detail,
    and the columns named in ``keep``.
    """
    structured = scanned.select(
        "path",
        "modification_time",
        "length",
        "valid_utf8",
        "text",
        xml_structure(F.col("text")).alias("s"),
        *keep,
    )
    parse, model = _parse_columns()
    parsed = structured.select(
        "path",
        "modification_time",
        "length",
        "valid_utf8",
        "s",
        model.alias("model"),
        # A generator output is a fixed column: filters on the parsed
        # document are never rewritten into a second parse.
        F.explode(F.array(parse)).alias("p"),
        *keep,
    )
    unread = F.col("p.doc._unread").isNotNull()
    status = F.when(~F.col("valid_utf8"), F.lit(REASON_NOT_UTF8)).otherwise(F.col("s.status"))
    bad = F.coalesce(F.col("p.bad"), F.lit(False))
    reason = (
        F.when(~F.col("valid_utf8"), F.lit(REASON_NOT_UTF8))
        .when(F.col("s.status") == "malformed", F.lit(REASON_MALFORMED))
        .when(~F.col("s.found"), F.lit(REASON_NO_INFO_NODE))
        .when(unread, F.lit(REASON_MALFORMED))
        .when(bad, F.lit(REASON_BAD_NUMBER))
    )
    detail = (
        F.when(~F.col("valid_utf8"), F.lit("content is not valid UTF-8"))
        .when(F.col("s.status") == "malformed", F.col("s.error"))
        .when(~F.col("s.found"), F.lit("no element with exactly one structured ide child"))
        .when(unread, F.lit("the information node cannot be read"))
        .when(bad, F.lit("a value read as a number is not a decimal number"))
    )
    return parsed.select(
        "path",
        "modification_time",
        "length",
        "model",
        status.alias("status"),
        F.when(status == "ok", F.col("s.root")).alias("root"),
        F.col("s.found").alias("found"),
        F.col("s.info_element").alias("info_element"),
        F.col("s.info_id").alias("info_id"),
        F.col("p.doc").alias("doc"),
        F.col("p.items").alias("items"),
        reason.alias("reason"),
        detail.alias("detail"),
        *keep,
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- groups


def _first_value(group: Column) -> Column:
    """First child of a tagged-union group (maps keep document order)."""
    return F.try_element_at(F.map_values(group), F.lit(1))


def _first_ipi(group: Column) -> Column:
    named = F.map_filter(group, lambda k, v: k.startswith("IPI"))
    return F.try_element_at(F.map_values(named), F.lit(1))


class Groups:
    """Groups of one document chosen by its model (customer, address, sender, totals)."""

    def __init__(self, doc: Column, model: Column):
        self.doc = doc
        self.model = model
        self.is67 = model == "67"
        self.is57 = model == "57"
        self.has_totals = model.isin("55", "65")

    def customer(self, name: str) -> Column:
        return F.when(self.is67, self.doc["toma"][name]).otherwise(self.doc["dest"][name])

    def address(self, name: str) -> Column:
        return F.when(self.is67, self.doc["toma"]["enderToma"][name]).otherwise(
            self.doc["dest"]["enderDest"][name]
        )

    def sender(self, name: str) -> Column:
        return F.when(self.is57, self.doc["rem"][name])

    def sender_address(self, name: str) -> Column:
        return F.when(self.is57, self.doc["rem"]["enderReme"][name])

    def total(self, name: str) -> Column:
        return F.when(self.has_totals, self.doc["total"]["ICMSTot"][name])


def normalize_item(item: Column) -> Column:
    """An item with its tax variants resolved: the first child of each group."""
    tax = item["imposto"]
    return F.struct(
        item["_nItem"].alias("nItem"),
        item["prod"].alias("prod"),
        _first_value(tax["ICMS"]).alias("icms"),
        _first_value(tax["PIS"]).alias("pis"),
        F.try_element_at(tax["PIS"], F.lit("PISST"))["vPIS"].alias("pisst_vPIS"),
        _first_value(tax["COFINS"]).alias("cofins"),
        _first_ipi(tax["IPI"]).alias("ipi"),
        tax["ICMSUFDest"].alias("difal"),
    )


def _any(checks: list[Column]) -> Column:
    out = F.lit(False)
    for c in checks:
        out = out | F.coalesce(c, F.lit(False))
    return out


def header_has_bad_number(doc: Column, model: Column) -> Column:
    """A document total that is read (models 55 and 65) is present but not a number."""
    g = Groups(doc, model)
    return _any([bad_number(g.total(src)) for src in TOTAL_SOURCES.values()])


def _item_has_bad_number(item: Column) -> Column:
    prod, icms, pis, cofins, ipi, difal = (item[k] for k in ("prod", "icms", "pis", "cofins", "ipi", "difal"))
    checks = [bad_number(prod[s]) for s in PRODUCT_NUMBER.values()]
    checks += [bad_number(icms[s]) for s in ICMS_UNGATED.values()]
    checks += [bad_number(icms[s], icms["vBC"].isNotNull()) for s in ICMS_GATED.values()]
    checks += [bad_number(pis[s], pis["vBC"].isNotNull()) for s in PIS_GATED.values()]
    checks += [bad_number(cofins[s], cofins["vBC"].isNotNull()) for s in COFINS_GATED.values()]
    checks += [bad_number(ipi[s]) for s in IPI_NUMBERS.values()]
    checks += [bad_number(difal[s]) for s in DIFAL_NUMBERS.values()]
    checks.append(bad_number(item["pisst_vPIS"]))
    return _any(checks)


# ---------------------------------------------------------------- projections


def first_reference(doc: Column) -> Column:
    """refNFe of the first NFref, else its refNF as compact JSON, else N/A."""
    first = F.try_element_at(doc["ide"]["NFref"], F.lit(1))
    return (
        F.when(first["refNFe"].isNotNull(), F.nullif(first["refNFe"], F.lit("")))
        .when(first["refNF"].isNotNull(), first["refNF"])
        .otherwise(F.lit("N/A"))
    )


def header_columns(doc: Column, model: Column) -> dict[str, Column]:
    """Header, issuer, customer, totals and freight columns, keyed by item-table name."""
    g = Groups(doc, model)
    ide = doc["ide"]
    emit = doc["emit"]
    cols: dict[str, Column] = {
        "chave_acesso": xml_text(doc["_Id"]),
        "numero_factura": xml_text(ide["nNF"], ide["nCT"]),
        "ide_serie": xml_text(ide["serie"]),
        "ide_mod": xml_text(ide["mod"]),
        "ide_cuf": xml_text(ide["cUF"]),
        "ide_data_emissao": xml_text(ide["dhEmi"]),
        "ide_cmunicipio": xml_text(ide["cMunFG"]),
        "ide_nfref": first_reference(doc),
        "emisor_cnpj": xml_text(emit["CNPJ"]),
        "emisor_ie": xml_text(emit["IE"]),
        "emisor_razao_social": xml_text(emit["xNome"]),
    }
    for name, src in ISSUER_ADDRESS.items():
        cols[name] = xml_text(emit["enderEmit"][src])
    cols["cliente_cnpj_cpf"] = xml_text(g.customer("CNPJ"), g.customer("CPF"))
    cols["cliente_nome"] = xml_text(g.customer("xNome"))
    cols["cliente_ie"] = xml_text(g.customer("IE"))
    for name, src in CUSTOMER_ADDRESS.items():
        cols[name] = xml_text(g.address(src))
    for name, src in TOTAL_SOURCES.items():
        cols[name] = xml_number(g.total(src))
    cols["ide_cDV"] = xml_text(ide["cDV"])
    cols["ide_dhSaiEnti"] = xml_text(ide["dhSaiEnti"])
    cols["ide_indFinal"] = xml_text(ide["indFinal"])
    cols["ide_tpEmis"] = xml_text(ide["tpEmis"])
    cols["ide_tpNF"] = xml_text(ide["tpNF"])
    cols["CTe_ide_CFOP"] = xml_text(ide["CFOP"])
    cols["CTe_ide_cDV"] = xml_text(ide["cDV"])
    cols["CTe_infCte"] = xml_text(doc["_Id"])
    for src in SENDER_PARTY:
        cols[f"CTe_rem_{src}"] = xml_text(g.sender(src))
    for src in ADDRESS_EIGHT:
        cols[f"CTe_rem_enderReme_{src}"] = xml_text(g.sender_address(src))
    cols["CTe_dest_CPF"] = xml_text(g.customer("CPF"))
    cols["CTe_dest_xNome"] = xml_text(g.customer("xNome"))
    cols["CTe_dest_email"] = xml_text(g.customer("email"))
    for src in ADDRESS_EIGHT:
        cols[f"CTe_dest_enderDest_{src}"] = xml_text(g.address(src))
    return cols


def item_columns(item: Column, item_pos: Column) -> dict[str, Column]:
    """Product and tax columns of one normalized item (``item`` NULL on the no-item row)."""
    prod, icms, pis, cofins, ipi, difal = (item[k] for k in ("prod", "icms", "pis", "cofins", "ipi", "difal"))
    no_item = item_pos == 0

    def raw(src: str) -> Column:
        return (
            F.when(no_item, F.lit("0.0"))
            .when(prod[src].isNull(), F.lit("0"))
            .otherwise(F.nullif(prod[src], F.lit("")))
        )

    cols: dict[str, Column] = {name: xml_text(prod[src]) for name, src in PRODUCT_TEXT.items()}
    cols["produto_nro_item"] = xml_text(item["nItem"])
    cols["produto_frete"] = raw("vFrete")
    cols["produto_VSeg"] = raw("vSeg")
    for name, src in PRODUCT_NUMBER.items():
        cols[name] = xml_number(prod[src])
    cols["produto_icms_cst"] = xml_text(icms["CST"], icms["CSOSN"])
    cols["produto_icms_CSOSN"] = xml_text(icms["CSOSN"])
    cols["produto_icms_orig"] = xml_text(icms["orig"])
    for name, src in ICMS_GATED.items():
        cols[name] = xml_number(icms[src], icms["vBC"].isNotNull())
    for name, src in ICMS_UNGATED.items():
        cols[name] = xml_number(icms[src])
    cols["produto_pis_cst"] = xml_text(pis["CST"])
    for name, src in PIS_GATED.items():
        cols[name] = xml_number(pis[src], pis["vBC"].isNotNull())
    cols["produto_pis_PISST"] = xml_number(item["pisst_vPIS"])
    cols["produto_pis_PISQtde"] = xml_text(pis["PISQtde"])
    cols["produto_cofins_cst"] = xml_text(cofins["CST"])
    for name, src in COFINS_GATED.items():
        cols[name] = xml_number(cofins[src], cofins["vBC"].isNotNull())
    cols["produto_ipi_cst"] = xml_text(ipi["CST"])
    for name, src in IPI_NUMBERS.items():
        cols[name] = xml_number(ipi[src])
    for name, src in DIFAL_NUMBERS.items():
        cols[name] = xml_number(difal[src])
    return cols


def emission_date(issue_text: Column) -> Column:
    """yyyy-MM-dd part of dhEmi before the first T, else ``data_invalida``.

    The clock time and the offset are ignored: the issuer's local date.
    """
    day = F.substring_index(issue_text, "T", 1)
    valid = day.rlike(DATE_PATTERN) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return F.when(F.coalesce(valid, F.lit(False)), day).otherwise(F.lit(spec.INVALID_DATE))


def explode_items(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per det of each document, or one row with item_pos 0 when it has none."""
    exploded = documents.select(
        *keep,
        "doc",
        F.posexplode_outer(F.col("items")).alias("det_pos", "item"),
    )
    return exploded.withColumn(
        "item_pos", F.coalesce(F.col("det_pos") + 1, F.lit(0)).cast("int")
    ).drop("det_pos")


def flatten_documents(classified: DataFrame, lineage: bool = True) -> DataFrame:
    """Accepted documents -> the item table (142 columns + data_emissao).

    With ``lineage`` the rows also carry path, item_pos and model, which the
    jobs use for their metrics; the registered table exposes only the fixed
    schema.
    """
    items = explode_items(accepted(classified), "path", "model")
    cols = list(_item_table_columns())
    if lineage:
        cols += [F.col("path"), F.col("item_pos"), F.col("model")]
    return items.select(*cols)


@built_once
def _item_table_columns() -> tuple[Column, ...]:
    header = header_columns(F.col("doc"), F.col("model"))
    product = item_columns(F.col("item"), F.col("item_pos"))
    merged = {**header, **product}
    cols = [merged[name].alias(name) for name, _ in spec.ITEM_COLUMNS]
    cols.append(emission_date(header["ide_data_emissao"]).alias(spec.PARTITION_COLUMN))
    return tuple(cols)
