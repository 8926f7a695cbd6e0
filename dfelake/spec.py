"""One description of the item table, from which the parse schema, the
projection, the number checks and the table DDL are all derived.

Every XML leaf is read as text (never inferred: CST ``00`` must stay ``00``).
Tax groups whose single child changes name by tax situation (``ICMS00``,
``ICMSSN102``, ``PISAliq``, ...) are read as maps keyed by that name. The
parser keeps document order for maps of up to four entries, which covers a
group's variant and its siblings; larger text groups with a fixed layout
(``refNF``) are read as structs in layout order instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _leaves(names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names.split()]


def _group(names: str, *extra: T.StructField) -> T.StructType:
    return T.StructType(_leaves(names) + list(extra))


ADDRESS_FIELDS = "xLgr nro xCpl xBairro cMun xMun UF CEP cPais fone xFant"
PARTY_FIELDS = "CNPJ CPF IE xNome xFant fone email"

ICMS_VARIANT = _group(
    "orig CST CSOSN vBC pICMS vICMS vFCP pICMSEfet pICMSST pRedBC pST vBCEfet "
    "vBCFCPSTRet vBCST vBCSTRet vICMSDeson vICMSEfet vICMSST vICMSSTRet vICMSSubstituto"
)
PIS_VARIANT = _group("CST vBC pPIS vPIS PISQtde")
COFINS_VARIANT = _group("CST vBC pCOFINS vCOFINS")
IPI_VARIANT = _group("CST vBC pIPI vIPI")
DIFAL_GROUP = _group("vFCPUFDest vICMSUFDest pFCPUFDest pICMSInter pICMSUFDest vICMSUFRemet")
PRODUCT_GROUP = _group(
    "cProd xProd CFOP CEST cEAN vFrete vSeg NCM qCom uCom vUnCom vProd vDesc "
    "cBenef cEANTrib qTrib uTrib vUnTrib"
)
TOTALS_GROUP = _group(
    "vProd vDesc vNF vFCP vIPI vBC vST vFCPST vFCPSTRet vBCST vCOFINS vFrete "
    "vICMS vICMSDeson vOutro vPIS vSeg"
)

ITEM_TYPE = T.StructType(
    [
        T.StructField("_nItem", S),
        T.StructField("prod", PRODUCT_GROUP),
        T.StructField(
            "imposto",
            T.StructType(
                [
                    T.StructField("ICMS", T.MapType(S, ICMS_VARIANT)),
                    T.StructField("PIS", T.MapType(S, PIS_VARIANT)),
                    T.StructField("COFINS", T.MapType(S, COFINS_VARIANT)),
                    T.StructField("IPI", T.MapType(S, IPI_VARIANT)),
                    T.StructField("ICMSUFDest", DIFAL_GROUP),
                ]
            ),
        ),
    ]
)

# A referenced paper invoice (refNF) arrives as the JSON text of its children:
# the structural scan writes it so, because a parsed group loses their order.
REFERENCE_TYPE = _group("refNFe refNF")

INFO_NODE_SCHEMA = T.StructType(
    [
        T.StructField("_Id", S),
        T.StructField(
            "ide",
            _group(
                "nNF nCT serie mod cUF dhEmi cMunFG cDV dhSaiEnti dhSaiEnt indFinal tpEmis tpNF CFOP",
                T.StructField("NFref", T.ArrayType(REFERENCE_TYPE)),
            ),
        ),
        T.StructField("emit", _group("CNPJ CPF IE xNome xFant", T.StructField("enderEmit", _group(ADDRESS_FIELDS)))),
        T.StructField("dest", _group(PARTY_FIELDS, T.StructField("enderDest", _group(ADDRESS_FIELDS)))),
        T.StructField("toma", _group(PARTY_FIELDS, T.StructField("enderToma", _group(ADDRESS_FIELDS)))),
        T.StructField("rem", _group(PARTY_FIELDS, T.StructField("enderReme", _group(ADDRESS_FIELDS)))),
        T.StructField("total", T.StructType([T.StructField("ICMSTot", TOTALS_GROUP)])),
        T.StructField("det", T.ArrayType(ITEM_TYPE)),
        # Filled only when the node could not be read. The reader needs it last.
        T.StructField("_unread", S),
    ]
)

# The item table: 142 columns in their published order, then the partition.
# Kinds: "text" (N/A when absent, NULL when empty), "number" (0.0 when absent),
# "raw" (text kept as written; the freight and insurance quirk).
ITEM_COLUMNS: list[tuple[str, str]] = [
    ("chave_acesso", "text"), ("numero_factura", "text"), ("ide_serie", "text"),
    ("ide_mod", "text"), ("ide_cuf", "text"), ("ide_data_emissao", "text"),
    ("ide_cmunicipio", "text"), ("ide_nfref", "text"),
    ("emisor_cnpj", "text"), ("emisor_ie", "text"), ("emisor_razao_social", "text"),
    ("emisor_cmunicipio", "text"), ("emisor_uf", "text"), ("emisor_fone", "text"),
    ("emisor_cep", "text"), ("emisor_cPais", "text"), ("emisor_nro", "text"),
    ("emisor_xBairro", "text"), ("emisor_xLgr", "text"), ("emisor_xMun", "text"),
    ("emisor_xFant", "text"),
    ("cliente_cnpj_cpf", "text"), ("cliente_nome", "text"), ("cliente_ie", "text"),
    ("cliente_cmunicipio", "text"), ("cliente_uf", "text"), ("cliente_cep", "text"),
    ("cliente_nro", "text"), ("cliente_xBairro", "text"), ("cliente_xCpl", "text"),
    ("cliente_xLgr", "text"), ("cliente_xMun", "text"), ("cliente_fone", "text"),
    ("total_valor_produtos", "number"), ("total_desconto", "number"), ("total_VNF", "number"),
    ("total_vFCP", "number"), ("total_vIPI", "number"), ("total_vbc", "number"),
    ("total_vST", "number"), ("total_vFCPST", "number"), ("total_vFCPSTRet", "number"),
    ("ide_cDV", "text"), ("ide_dhSaiEnti", "text"), ("ide_indFinal", "text"),
    ("ide_tpEmis", "text"), ("ide_tpNF", "text"),
    ("total_vBCST", "number"), ("total_vCOFINS", "number"), ("total_vFrete", "number"),
    ("total_vICMS", "number"), ("total_vICMSDeson", "number"), ("total_vOutro", "number"),
    ("total_vPIS", "number"), ("total_vSeg", "number"),
    ("CTe_ide_CFOP", "text"), ("CTe_ide_cDV", "text"), ("CTe_infCte", "text"),
    ("CTe_rem_CNPJ", "text"), ("CTe_rem_IE", "text"), ("CTe_rem_xNome", "text"),
    ("CTe_rem_xFant", "text"), ("CTe_rem_fone", "text"), ("CTe_rem_email", "text"),
    ("CTe_rem_enderReme_xLgr", "text"), ("CTe_rem_enderReme_nro", "text"),
    ("CTe_rem_enderReme_xBairro", "text"), ("CTe_rem_enderReme_cMun", "text"),
    ("CTe_rem_enderReme_xMun", "text"), ("CTe_rem_enderReme_CEP", "text"),
    ("CTe_rem_enderReme_UF", "text"), ("CTe_rem_enderReme_cPais", "text"),
    ("CTe_dest_CPF", "text"), ("CTe_dest_xNome", "text"), ("CTe_dest_email", "text"),
    ("CTe_dest_enderDest_xLgr", "text"), ("CTe_dest_enderDest_nro", "text"),
    ("CTe_dest_enderDest_xBairro", "text"), ("CTe_dest_enderDest_cMun", "text"),
    ("CTe_dest_enderDest_xMun", "text"), ("CTe_dest_enderDest_CEP", "text"),
    ("CTe_dest_enderDest_UF", "text"), ("CTe_dest_enderDest_cPais", "text"),
    ("produto_sku", "text"), ("produto_nro_item", "text"), ("produto_nome", "text"),
    ("produto_cfop", "text"), ("produto_cest", "text"), ("produto_ean", "text"),
    ("produto_frete", "raw"), ("produto_VSeg", "raw"), ("produto_ncm", "text"),
    ("produto_icms_cst", "text"), ("produto_icms_vbc", "number"), ("produto_icms_pICMS", "number"),
    ("produto_icms_vICMS", "number"), ("produto_icms_vFCP", "number"),
    ("produto_pis_cst", "text"), ("produto_pis_vbc", "number"), ("produto_pis_pPIS", "number"),
    ("produto_pis_vPIS", "number"),
    ("produto_cofins_cst", "text"), ("produto_cofins_vbc", "number"),
    ("produto_cofins_pCOFINS", "number"), ("produto_cofins_vCOFINS", "number"),
    ("produto_ipi_cst", "text"), ("produto_ipi_vbc", "number"), ("produto_ipi_pIPI", "number"),
    ("produto_ipi_vIPI", "number"),
    ("produto_difal_vFCPUFDest", "number"), ("produto_difal_vICMSUFDest", "number"),
    ("produto_cantidad", "number"), ("produto_unidad", "text"),
    ("produto_valor_unitario", "number"), ("produto_valor_total", "number"),
    ("produto_desconto", "number"), ("produto_cBenef", "text"), ("produto_cEANTrib", "text"),
    ("produto_qTrib", "number"), ("produto_uTrib", "text"), ("produto_vUnTrib", "number"),
    ("produto_difal_pFCPUFDest", "number"), ("produto_difal_pICMSInter", "number"),
    ("produto_difal_pICMSUFDest", "number"), ("produto_difal_vICMSUFRemet", "number"),
    ("produto_icms_CSOSN", "text"), ("produto_icms_orig", "text"),
    ("produto_icms_pICMSEfet", "number"), ("produto_icms_pICMSST", "number"),
    ("produto_icms_pRedBC", "number"), ("produto_icms_pST", "number"),
    ("produto_icms_vBCEfet", "number"), ("produto_icms_vBCFCPSTRet", "number"),
    ("produto_icms_vBCST", "number"), ("produto_icms_vBCSTRet", "number"),
    ("produto_icms_vICMSDeson", "number"), ("produto_icms_vICMSEfet", "number"),
    ("produto_icms_vICMSST", "number"), ("produto_icms_vICMSSTRet", "number"),
    ("produto_icms_vICMSSubstituto", "number"),
    ("produto_pis_PISST", "number"), ("produto_pis_PISQtde", "text"),
]

PARTITION_COLUMN = "data_emissao"
INVALID_DATE = "data_invalida"
NFREF_COMMENT = "Referenced document: refNFe of the first NFref, else refNF as JSON, else N/A"


def item_table_schema(with_partition: bool = True) -> T.StructType:
    fields = [
        T.StructField(name, T.DoubleType() if kind == "number" else S)
        for name, kind in ITEM_COLUMNS
    ]
    if with_partition:
        fields.append(T.StructField(PARTITION_COLUMN, S))
    return T.StructType(fields)


def item_table_ddl(run_column: str | None = None, with_path: bool = False) -> str:
    """Column list for CREATE TABLE, with the comment on the reference column.

    ``run_column`` names the second partition level of a table that grows
    run by run; ``with_path`` adds the file that a row comes from.
    """
    parts = []
    for name, kind in ITEM_COLUMNS:
        sql_type = "DOUBLE" if kind == "number" else "STRING"
        comment = f" COMMENT '{NFREF_COMMENT}'" if name == "ide_nfref" else ""
        parts.append(f"`{name}` {sql_type}{comment}")
    if with_path:
        parts.append("`path` STRING")
    parts.append(f"`{PARTITION_COLUMN}` STRING")
    if run_column:
        parts.append(f"`{run_column}` STRING")
    return ", ".join(parts)
