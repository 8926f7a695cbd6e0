"""Per-document and per-item views of the flatten, one per concern.

Each takes the output of :func:`classify_documents` (or its explode) and
returns the columns that concern owns, keyed by path (and item_pos).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dfelake.functions.columns import base_name, first_44_digits, model_from_name
from dfelake.functions.reuse import built_once
from dfelake.operators import documents as D

HEADER_NAMES = [
    "chave_acesso", "numero_factura", "ide_serie", "ide_mod", "ide_cuf", "ide_data_emissao",
    "ide_cmunicipio", "emisor_cnpj", "emisor_ie", "emisor_razao_social", "emisor_cmunicipio",
    "emisor_uf", "emisor_fone", "emisor_cep", "emisor_cPais", "emisor_nro", "emisor_xBairro",
    "emisor_xLgr", "emisor_xMun", "emisor_xFant", "ide_cDV", "ide_dhSaiEnti", "ide_indFinal",
    "ide_tpEmis", "ide_tpNF",
]
FREIGHT_NAMES = (
    ["CTe_ide_CFOP", "CTe_ide_cDV", "CTe_infCte", "CTe_dest_CPF", "CTe_dest_xNome", "CTe_dest_email"]
    + [f"CTe_dest_enderDest_{n}" for n in D.ADDRESS_EIGHT]
    + [f"CTe_rem_{n}" for n in D.SENDER_PARTY]
    + [f"CTe_rem_enderReme_{n}" for n in D.ADDRESS_EIGHT]
)
PRODUCT_NAMES = [
    "produto_sku", "produto_nro_item", "produto_nome", "produton_cm", "produto_cfop", "produto_cest",
    "produto_ean", "produto_frete", "produto_VSeg", "produto_ncm", "produto_unidad", "produto_cBenef",
    "produto_cEANTrib", "produto_uTrib", "produto_cantidad", "produto_valor_unitario",
    "produto_valor_total", "produto_desconto", "produto_qTrib", "produto_vUnTrib",
]
ICMS_NAMES = (
    ["produto_icms_cst", "produto_icms_CSOSN", "produto_icms_orig", "produto_icms_vbc",
     "produto_icms_pICMS", "produto_icms_vICMS"]
    + list(D.ICMS_UNGATED)
)
PIS_COFINS_NAMES = [
    "produto_pis_cst", "produto_pis_vbc", "produto_pis_pPIS", "produto_pis_vPIS", "produto_pis_PISST",
    "produto_pis_PISQtde", "produto_cofins_cst", "produto_cofins_vbc", "produto_cofins_pCOFINS",
    "produto_cofins_vCOFINS",
]
IPI_NAMES = ["produto_ipi_cst", "produto_ipi_vbc", "produto_ipi_pIPI", "produto_ipi_vIPI"]
DIFAL_NAMES = list(D.DIFAL_NUMBERS)


def document_model(scanned: DataFrame) -> DataFrame:
    return scanned.select(
        "path",
        base_name(F.col("path")).alias("base_name"),
        model_from_name(F.col("path")).alias("model"),
    )


def parse_status(classified: DataFrame) -> DataFrame:
    return classified.select("path", "status", "root")


def info_node(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "ok").select(
        "path", "found", "info_element", "info_id"
    )


def reject_reasons(classified: DataFrame) -> DataFrame:
    return classified.select("path", "reason", "detail")


def reject_log(classified: DataFrame, run_date) -> DataFrame:
    """Rejected files with the access key found in their name and the run date."""
    return D.rejected(classified).select(
        "path",
        first_44_digits(base_name(F.col("path"))).alias("access_key"),
        "reason",
        "detail",
        F.lit(run_date).cast("date").alias("run_date"),
    )


@built_once
def _header_columns() -> dict:
    return D.header_columns(F.col("doc"), F.col("model"))


@built_once
def _item_columns() -> dict:
    cols = D.item_columns(F.col("item"), F.col("item_pos"))
    cols["produton_cm"] = F.lit(None).cast("string")
    return cols


def _header(accepted_docs: DataFrame, names: list[str]) -> DataFrame:
    cols = _header_columns()
    return accepted_docs.select("path", *[cols[n].alias(n) for n in names])


def emission_dates(accepted_docs: DataFrame) -> DataFrame:
    issue = _header_columns()["ide_data_emissao"]
    return accepted_docs.select(
        "path",
        issue.alias("ide_data_emissao"),
        D.emission_date(issue).alias("data_emissao"),
    )


def parties(accepted_docs: DataFrame) -> DataFrame:
    model = F.col("model")
    is67 = F.coalesce(model == "67", F.lit(False))
    cols = _header_columns()
    return accepted_docs.select(
        "path",
        "model",
        F.when(is67, "toma").otherwise("dest").alias("customer_group"),
        F.when(is67, "enderToma").otherwise("enderDest").alias("address_group"),
        F.when(model == "57", "rem").alias("sender_group"),
        F.when(model.isin("55", "65"), "total/ICMSTot").alias("totals_group"),
        cols["cliente_cnpj_cpf"].alias("cliente_cnpj_cpf"),
    )


def header(accepted_docs: DataFrame) -> DataFrame:
    return _header(accepted_docs, HEADER_NAMES)


def references(accepted_docs: DataFrame) -> DataFrame:
    return accepted_docs.select("path", D.first_reference(F.col("doc")).alias("ide_nfref"))


def totals(accepted_docs: DataFrame) -> DataFrame:
    return _header(accepted_docs, list(D.TOTAL_SOURCES))


def freight(accepted_docs: DataFrame) -> DataFrame:
    return _header(accepted_docs, FREIGHT_NAMES)


def items(accepted_docs: DataFrame) -> DataFrame:
    """One row per det (item_pos 1..n), or item_pos 0 for a document without det."""
    return D.explode_items(accepted_docs, "path")


def _item_view(item_rows: DataFrame, names: list[str]) -> DataFrame:
    cols = _item_columns()
    return item_rows.select("path", "item_pos", *[cols[n].alias(n) for n in names])


def item_numbers(item_rows: DataFrame) -> DataFrame:
    return _item_view(item_rows, ["produto_nro_item"])


def product(item_rows: DataFrame) -> DataFrame:
    return _item_view(item_rows, PRODUCT_NAMES)


def icms(item_rows: DataFrame) -> DataFrame:
    return _item_view(item_rows, ICMS_NAMES)


def pis_cofins(item_rows: DataFrame) -> DataFrame:
    return _item_view(item_rows, PIS_COFINS_NAMES)


def ipi(item_rows: DataFrame) -> DataFrame:
    return _item_view(item_rows, IPI_NAMES)


def difal(item_rows: DataFrame) -> DataFrame:
    return _item_view(item_rows, DIFAL_NAMES)


def flatten_summary(classified: DataFrame) -> DataFrame:
    """One row: files, accepted, rejected per reason, item rows, success rate.

    Item rows follow the explode law, max(1, number of det) per accepted
    document, so the summary is one aggregate over the classified files.
    """
    accepted = F.col("reason").isNull()
    item_rows = F.when(accepted, F.greatest(F.lit(1), F.coalesce(F.size(F.col("items")), F.lit(0))))
    stats = classified.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if(F.col("reason") == D.REASON_NOT_UTF8).alias("not_utf8"),
        F.count_if(F.col("reason") == D.REASON_MALFORMED).alias("malformed"),
        F.count_if(F.col("reason") == D.REASON_NO_INFO_NODE).alias("no_info_node"),
        F.count_if(F.col("reason") == D.REASON_BAD_NUMBER).alias("bad_number"),
        F.coalesce(F.sum(item_rows), F.lit(0)).cast("bigint").alias("item_rows"),
    )
    return stats.select(
        "*",
        F.try_divide(F.col("accepted").cast("double"), F.col("files").cast("double")).alias("success_rate"),
    )
