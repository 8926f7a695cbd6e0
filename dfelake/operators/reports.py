"""Reports over the item table and the landed files.

All inputs are the item table with its lineage columns (path, item_pos,
model) as :func:`flatten_documents` returns it. Money is summed as a decimal
and cast back at the end, so totals do not depend on row order; the rare
values too large for that are summed beside it as doubles. Per-document
values repeated on every item row (the header) are taken once per path by a
pre-aggregation on path before any coarser grouping: the hot issuer's rows
are combined map-side instead of meeting in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dfelake.functions.columns import (
    NOT_AVAILABLE,
    first_44_digits,
    processing_month,
    strip_key_prefix,
    xml_number,
)
from dfelake.functions.reuse import built_once
from dfelake.operators import documents as D

MONEY = "decimal(38,10)"
# Values below this are summed as decimals: 10**13 of them cannot overflow.
EXACT_BELOW = 1e15


def money(col: Column) -> Column:
    """A value split into a decimal part and, where it is too large for one, a double."""
    fits = F.abs(col) < EXACT_BELOW
    return F.struct(
        F.coalesce(F.when(fits, col).cast(MONEY), F.lit(0).cast(MONEY)).alias("exact"),
        F.coalesce(F.when(~fits, col), F.lit(0.0)).alias("large"),
    )


def sum_of(parts: Column) -> Column:
    """Sum of :func:`money` values as a double."""
    exact = F.coalesce(F.sum(parts["exact"]), F.lit(0).cast(MONEY)).cast("double")
    return exact + F.coalesce(F.sum(parts["large"]), F.lit(0.0))


def money_sum(col: Column) -> Column:
    return sum_of(money(col))


def issue_month(data_emissao: Column) -> Column:
    return F.when(data_emissao == "data_invalida", data_emissao).otherwise(F.substring(data_emissao, 1, 7))


def monthly_item_summary(items: DataFrame) -> DataFrame:
    return (
        items.groupBy(issue_month(F.col("data_emissao")).alias("month"), "model")
        .agg(
            F.count_distinct("path").alias("documents"),
            F.count(F.lit(1)).alias("item_rows"),
            money_sum(F.col("produto_valor_total")).alias("product_value"),
        )
    )


def issuer_monthly_totals(items: DataFrame) -> DataFrame:
    per_doc = items.groupBy("path").agg(
        F.first("emisor_cnpj").alias("emisor_cnpj"),
        F.first("data_emissao").alias("data_emissao"),
        F.first("total_VNF").alias("total_VNF"),
        F.count(F.lit(1)).alias("items"),
    )
    return per_doc.groupBy("emisor_cnpj", issue_month(F.col("data_emissao")).alias("month")).agg(
        F.count(F.lit(1)).alias("documents"),
        money_sum(F.col("total_VNF")).alias("invoice_value"),
        F.sum("items").cast("bigint").alias("items"),
    )


def tax_by_cst(items: DataFrame) -> DataFrame:
    return items.groupBy("produto_icms_cst").agg(
        F.count(F.lit(1)).alias("item_rows"),
        money_sum(F.col("produto_icms_vbc")).alias("base"),
        money_sum(F.col("produto_icms_vICMS")).alias("amount"),
    )


def interstate_flows(items: DataFrame) -> DataFrame:
    goods = items.filter(F.col("model").isin("55", "65"))
    per_doc = goods.groupBy("path").agg(
        F.first("emisor_uf").alias("emisor_uf"),
        F.first("cliente_uf").alias("cliente_uf"),
        F.first("total_VNF").alias("total_VNF"),
        F.count_if(F.col("produto_difal_vICMSUFDest") > 0).alias("difal_items"),
        money_sum(F.col("produto_difal_vICMSUFDest")).alias("difal_amount"),
    )
    return per_doc.groupBy("emisor_uf", "cliente_uf").agg(
        F.count(F.lit(1)).alias("documents"),
        money_sum(F.col("total_VNF")).alias("invoice_value"),
        F.sum("difal_items").cast("bigint").alias("difal_items"),
        money_sum(F.col("difal_amount")).alias("difal_amount"),
    )


def approx_distinct_customers(items: DataFrame) -> DataFrame:
    """Distinct customers per issuer.

    Issuer and customer pairs are counted exactly: with very many issuers a
    sketch per issuer would leave some outside any error bound.
    """
    valid = F.when(
        F.col("cliente_cnpj_cpf").isNotNull() & (F.col("cliente_cnpj_cpf") != NOT_AVAILABLE),
        F.col("cliente_cnpj_cpf"),
    )
    return items.groupBy("emisor_cnpj").agg(
        F.count_distinct(valid).cast("double").alias("customers")
    )


def top_products_per_issuer(items: DataFrame, k: int = 10) -> DataFrame:
    per_product = (
        items.filter(F.col("produto_sku").isNotNull() & (F.col("produto_sku") != NOT_AVAILABLE))
        .groupBy("emisor_cnpj", "produto_sku")
        .agg(money_sum(F.col("produto_valor_total")).alias("value"), F.count(F.lit(1)).alias("items"))
    )
    # The window sees one row per (issuer, product), already combined; the
    # rank limit is pushed into the window as a group limit.
    order = Window.partitionBy("emisor_cnpj").orderBy(F.desc("value"), F.asc("produto_sku"))
    ranked = per_product.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("emisor_cnpj", "rank", "produto_sku", "value", "items")


def item_value_quantiles(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of item value per NCM code.

    ``percentile_approx`` keeps a bounded summary per group (relative rank
    error 1/accuracy), so a huge NCM group never has to fit in one task.
    """
    real = items.filter(F.col("item_pos") > 0)
    return real.groupBy("produto_ncm").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("produto_valor_total", 0.5, accuracy).alias("p50"),
        F.percentile_approx("produto_valor_total", 0.95, accuracy).alias("p95"),
    )


def returns_linked_to_originals(refs: DataFrame, headers: DataFrame) -> DataFrame:
    """Documents that reference another, paired with the landed documents referenced.

    Equi-join on the key; both sides are one row per document, so the join
    output is bounded by the number of landed copies of each referenced key.
    """
    referring = refs.filter(F.col("ide_nfref").isNotNull() & (F.col("ide_nfref") != NOT_AVAILABLE))
    originals = headers.select(
        F.col("path").alias("original_path"),
        strip_key_prefix(F.col("chave_acesso")).alias("ref_key"),
        F.col("ide_data_emissao").alias("original_emission"),
    )
    return referring.join(originals, referring["ide_nfref"] == originals["ref_key"], "inner").select(
        "path", "ide_nfref", "original_path", "original_emission"
    )


def reference_links(refs: DataFrame, headers: DataFrame) -> DataFrame:
    """key -> link: the smallest landed key other than itself its documents reference."""
    keyed = headers.select("path", strip_key_prefix(F.col("chave_acesso")).alias("key"))
    # A missing Id or reference reads N/A and links nothing.
    keyed = keyed.filter(F.col("key") != NOT_AVAILABLE)
    landed = keyed.select(F.col("key").alias("target")).distinct()
    pairs = keyed.join(refs, "path").select("key", F.col("ide_nfref").alias("target"))
    pairs = pairs.filter(F.col("target").isNotNull() & (F.col("target") != F.col("key")))
    linked = pairs.join(landed, "target", "left_semi")
    return linked.groupBy("key").agg(F.min("target").alias("link"))


def return_chains(links: DataFrame, checkpoint=None) -> DataFrame:
    """Follow links to the root of each chain, one step per round.

    Each round joins the frontier with the link table, so every round is one
    distributed equi-join and the number of rounds is the longest chain. A
    walk stops at a key without a link, or when the next key was already seen
    (a cycle), so the loop ends after at most as many rounds as the longest
    walk. ``checkpoint`` (a callable DataFrame -> DataFrame) cuts the lineage
    between rounds.
    """
    link_tbl = links.select(F.col("key").alias("at"), F.col("link").alias("next"))
    state = links.select(
        "key",
        F.col("link").alias("current"),
        F.lit(1).alias("depth"),
        F.array("key", "link").alias("seen"),
        F.lit(False).alias("cyclic"),
        F.lit(False).alias("done"),
    )
    while not state.filter(~F.col("done")).isEmpty():
        stepped = state.join(link_tbl, state["current"] == link_tbl["at"], "left")
        has_next = F.col("next").isNotNull() & ~F.col("done")
        repeat = has_next & F.array_contains(F.col("seen"), F.col("next"))
        advance = has_next & ~repeat
        state = stepped.select(
            "key",
            F.when(advance, F.col("next")).otherwise(F.col("current")).alias("current"),
            F.when(advance, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(advance, F.array_append(F.col("seen"), F.col("next"))).otherwise(F.col("seen")).alias("seen"),
            (F.col("cyclic") | repeat).alias("cyclic"),
            (F.col("done") | ~advance).alias("done"),
        )
        if checkpoint is not None:
            state = checkpoint(state)
    return state.select("key", F.col("current").alias("root"), F.col("depth").cast("int"), "cyclic")


def late_arriving_documents(docs: DataFrame, lag_days: int = 30) -> DataFrame:
    """Accepted documents that landed more than ``lag_days`` after their issue date, per issue month."""
    issued = D.emission_date(_header()["ide_data_emissao"])
    valid = docs.select("path", "modification_time", issued.alias("data_emissao")).filter(F.col("data_emissao") != "data_invalida")
    lag = F.datediff(F.to_date(F.col("modification_time")), F.to_date(F.col("data_emissao")))
    with_lag = valid.select("path", F.substring("data_emissao", 1, 7).alias("month"), lag.alias("lag"))
    late = F.col("lag") > lag_days
    out = with_lag.groupBy("month").agg(
        F.count_distinct(F.when(late, F.col("path"))).alias("late_documents"),
        F.max(F.when(late, F.col("lag"))).cast("int").alias("max_lag_days"),
        F.count_distinct("path").alias("documents"),
    )
    return out.filter(F.col("late_documents") > 0)


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Keys delivered in several files; ``docs``: accepted documents with the ``digest`` of their content."""
    key = strip_key_prefix(_header()["chave_acesso"])
    keyed = docs.select(key.alias("key"), "path", "modification_time", "digest")
    valid = keyed.filter(F.col("key").isNotNull() & (F.col("key") != NOT_AVAILABLE))
    out = valid.groupBy("key").agg(
        F.count_distinct("path").alias("files"),
        F.min("modification_time").alias("first_landed"),
        F.max("modification_time").alias("last_landed"),
        (F.count_distinct("digest") == 1).alias("same_content"),
    )
    return out.filter(F.col("files") >= 2)


def reject_reasons_by_model(classified: DataFrame) -> DataFrame:
    return (
        classified.filter(F.col("reason").isNotNull())
        .groupBy("reason", "model")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    )


def issuer_reject_rates(classified: DataFrame) -> DataFrame:
    """Per issuer named in the file's access key: files, rejects by reason, reject rate.

    The issuer CNPJ is characters 7-20 of the 44-digit access key in the
    file name, so files that never parse are still attributed; files
    without a key in their name form the NULL group.
    """
    key = first_44_digits(F.substring_index(F.col("path"), "/", -1))
    issuer = F.substring(key, 7, 14)
    counted = classified.groupBy(issuer.alias("issuer_cnpj")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason") == "not_utf8").alias("not_utf8"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "no_info_node").alias("no_info_node"),
        F.count_if(F.col("reason") == "bad_number").alias("bad_number"),
    )
    return counted.withColumn("reject_rate", F.col("rejected") / F.col("files"))


def landing_processing_month(files: DataFrame) -> DataFrame:
    day = F.to_date(F.col("modification_time"))
    return files.groupBy(day.alias("landing_date")).agg(F.count(F.lit(1)).alias("files")).select(
        "landing_date", processing_month(F.col("landing_date")).alias("processing_month"), "files"
    )


# ------------------------------------------------------------ document-level forms
#
# The same reports computed from accepted documents before their items are
# exploded: every item of a document sits in one parsed row, so per-document
# facts (header values, item count, sums over items) need no regrouping by
# path. Each report is then one shuffle of one row per document, combined
# map-side.


def _item_value(item: Column) -> Column:
    """produto_valor_total of a normalized item."""
    return xml_number(item["prod"]["vProd"])


def _item_difal(item: Column) -> Column:
    """produto_difal_vICMSUFDest of a normalized item."""
    return xml_number(item["difal"]["vICMSUFDest"])


def _item_money(items: Column, field) -> Column:
    """Sum over a document's items of one item-table number, in the parts of :func:`money`."""

    def add(total: Column, part: Column) -> Column:
        return F.struct(
            (total["exact"] + part["exact"]).cast(MONEY).alias("exact"), (total["large"] + part["large"]).alias("large")
        )

    return F.aggregate(F.transform(items, lambda it: money(field(it))), money(F.lit(0.0)), add)


@built_once
def _header() -> dict:
    return D.header_columns(F.col("doc"), F.col("model"))


def header_values(*names: str) -> list[Column]:
    """Header columns of accepted documents by their item-table names."""
    return [_header()[name].alias(name) for name in names]


TAX_TOTALS = ["total_vICMS", "total_vST", "total_vIPI", "total_vPIS", "total_vCOFINS", "total_vFCP"]


def state_monthly_tax_totals(docs: DataFrame) -> DataFrame:
    """Per issuer state, issue month and model: documents and the declared tax totals.

    Totals come from each document's own totals group (models 55 and 65
    carry them; others count as documents with zero totals).
    """
    header = _header()
    per_doc = docs.select(
        header["emisor_uf"].alias("emisor_uf"),
        issue_month(D.emission_date(header["ide_data_emissao"])).alias("month"),
        "model",
        header["total_VNF"].alias("total_VNF"),
        *[header[c].alias(c) for c in TAX_TOTALS],
    )
    return per_doc.groupBy("emisor_uf", "month", "model").agg(
        F.count(F.lit(1)).alias("documents"),
        money_sum(F.col("total_VNF")).alias("invoice_value"),
        *[money_sum(F.col(c)).alias(c) for c in TAX_TOTALS],
    )


def document_facts(docs: DataFrame) -> DataFrame:
    """One row per accepted document with the values the reports use.

    ``docs`` is ``classify_documents`` output restricted to accepted files;
    every column follows the item table's definition.
    """
    return docs.select(*_fact_columns())


@built_once
def _fact_columns() -> tuple[Column, ...]:
    header = D.header_columns(F.col("doc"), F.col("model"))
    items = F.coalesce(F.col("items"), F.array())
    return (
        F.col("path"),
        F.col("model"),
        header["emisor_cnpj"].alias("emisor_cnpj"),
        header["emisor_uf"].alias("emisor_uf"),
        header["cliente_uf"].alias("cliente_uf"),
        header["cliente_cnpj_cpf"].alias("cliente_cnpj_cpf"),
        header["total_VNF"].alias("total_VNF"),
        D.emission_date(header["ide_data_emissao"]).alias("data_emissao"),
        F.greatest(F.lit(1), F.size(items)).alias("item_rows"),
        _item_money(items, _item_value).alias("product_value"),
        F.size(F.filter(items, lambda it: _item_difal(it) > 0)).alias("difal_items"),
        _item_money(items, _item_difal).alias("difal_amount"),
    )


def monthly_item_summary_by_document(facts: DataFrame) -> DataFrame:
    return facts.groupBy(issue_month(F.col("data_emissao")).alias("month"), "model").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("item_rows").cast("bigint").alias("item_rows"),
        sum_of(F.col("product_value")).alias("product_value"),
    )


def issuer_monthly_totals_by_document(facts: DataFrame) -> DataFrame:
    return facts.groupBy("emisor_cnpj", issue_month(F.col("data_emissao")).alias("month")).agg(
        F.count(F.lit(1)).alias("documents"),
        money_sum(F.col("total_VNF")).alias("invoice_value"),
        F.sum("item_rows").cast("bigint").alias("items"),
    )


def interstate_flows_by_document(facts: DataFrame) -> DataFrame:
    goods = facts.filter(F.col("model").isin("55", "65"))
    return goods.groupBy("emisor_uf", "cliente_uf").agg(
        F.count(F.lit(1)).alias("documents"),
        money_sum(F.col("total_VNF")).alias("invoice_value"),
        F.sum("difal_items").cast("bigint").alias("difal_items"),
        sum_of(F.col("difal_amount")).alias("difal_amount"),
    )


def approx_distinct_customers_by_document(facts: DataFrame) -> DataFrame:
    return approx_distinct_customers(facts)


# Declared totals and the item column each must equal the sum of.
AUDITED_TOTALS = {
    "total_valor_produtos": "produto_valor_total",
    "total_desconto": "produto_desconto",
    "total_vbc": "produto_icms_vbc",
    "total_vICMS": "produto_icms_vICMS",
    "total_vST": "produto_icms_vICMSST",
    "total_vIPI": "produto_ipi_vIPI",
}


def document_total_audit(docs: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Declared totals of goods invoices that differ from the sum of their items.

    A document's items sit in its row, so nothing is shuffled.
    """
    items = F.coalesce(F.col("items"), F.array())
    checks = []
    for total, column in AUDITED_TOTALS.items():
        parts = _item_money(items, lambda it, column=column: D.item_columns(it, F.lit(1))[column])
        checks.append(F.struct(F.lit(total).alias("total"), _header()[total].alias("declared"), parts.alias("parts")))
    goods = docs.filter(F.col("model").isin("55", "65"))
    checked = goods.select("path", F.inline(F.array(*checks)))
    item_sum = F.col("parts.exact").cast("double") + F.col("parts.large")
    compared = checked.select("path", "total", "declared", item_sum.alias("item_sum"))
    return compared.withColumn("difference", F.col("declared") - F.col("item_sum")).filter(
        F.abs("difference") > tolerance
    )


def invoice_number_gaps(docs: DataFrame, block: int = 10_000) -> DataFrame:
    """Runs of document numbers missing within each issuer, model and series.

    Numbers are first combined in blocks of ``block`` neighbours, so the rows
    of a very active issuer spread over many groups; only the ends of each
    block then meet in the window over the series.
    """
    header = _header()
    series = ["emisor_cnpj", "ide_mod", "ide_serie"]
    numbered = docs.select(*[header[c].alias(c) for c in series], header["numero_factura"].alias("text"))
    for c in series:
        numbered = numbered.filter(F.col(c).isNotNull() & (F.col(c) != NOT_AVAILABLE))
    numbered = numbered.filter(F.col("text").rlike(r"\A[0-9]{1,9}\z"))
    number = F.col("text").try_cast("bigint")
    blocks = numbered.groupBy(*series, F.floor(number / block).alias("block")).agg(
        F.array_sort(F.collect_set(number)).alias("seen")
    )
    steps = F.transform("seen", lambda n, i: F.struct(F.get("seen", i - 1).alias("low"), n.alias("high")))
    ends = blocks.select(
        *series, "block",
        F.element_at("seen", 1).alias("first"),
        F.element_at("seen", -1).alias("last"),
        F.filter(steps, lambda s: s["high"] - s["low"] > 1).alias("inside"),
    )
    before = F.lag("last").over(Window.partitionBy(*series).orderBy("block"))
    joint = ends.withColumn("joint", F.struct(before.alias("low"), F.col("first").alias("high")))
    gaps = joint.select(*series, F.inline(F.array_append("inside", F.col("joint"))))
    return gaps.filter(F.col("high") - F.col("low") > 1).select(
        *series,
        (F.col("low") + 1).alias("first_missing"),
        (F.col("high") - 1).alias("last_missing"),
        (F.col("high") - F.col("low") - 1).alias("missing"),
    )


def latest_deliveries(docs: DataFrame) -> DataFrame:
    """Of several accepted files with one access key, the one that landed last (then the greatest path).

    Returns one small row per document kept, with what the settlement reads.
    Documents without an access key can't replace each other, so all are kept.
    """
    header = _header()
    key = strip_key_prefix(header["chave_acesso"])
    small = docs.select(
        F.when(key != NOT_AVAILABLE, key).alias("key"),
        F.struct(
            "modification_time", "path",
            *[header[c].alias(c) for c in ("emisor_cnpj", "ide_tpNF", "total_vICMS")],
            D.emission_date(header["ide_data_emissao"]).alias("data_emissao"),
        ).alias("document"),
    )
    # A missing key is replaced by the path, marked so that it equals no key.
    own = F.struct(F.col("key"), F.when(F.col("key").isNull(), F.col("document.path")).alias("path"))
    return small.groupBy(own.alias("own")).agg(F.max("document").alias("document")).select("document.*")


def monthly_icms_settlement(deliveries: DataFrame) -> DataFrame:
    """State VAT due per issuer and month; credit left over is carried into later months.

    The credit carried out of a month is the running balance (credit less
    debit) above its lowest point so far, or above zero if it never fell
    below: one window over an issuer's months gives it without a loop.
    """
    valid = deliveries.filter(
        (F.col("data_emissao") != "data_invalida")
        & F.col("emisor_cnpj").isNotNull()
        & (F.col("emisor_cnpj") != NOT_AVAILABLE)
        & F.col("ide_tpNF").isin("0", "1")
    )
    outgoing = F.col("ide_tpNF") == "1"
    monthly = valid.groupBy("emisor_cnpj", F.substring("data_emissao", 1, 7).alias("month")).agg(
        F.round(money_sum(F.when(outgoing, F.col("total_vICMS"))), 2).alias("debit"),
        F.round(money_sum(F.when(~outgoing, F.col("total_vICMS"))), 2).alias("credit"),
    )
    so_far = Window.partitionBy("emisor_cnpj").orderBy("month")
    balance = monthly.withColumn("balance", F.sum(F.col("credit") - F.col("debit")).over(so_far))
    lowest = F.least(F.lit(0.0), F.min("balance").over(so_far))
    carried = balance.withColumn("carried_out", F.round(F.col("balance") - lowest, 2))
    carried = carried.withColumn("carried_in", F.coalesce(F.lag("carried_out").over(so_far), F.lit(0.0)))
    due = F.greatest(F.lit(0.0), F.round(F.col("debit") - F.col("credit") - F.col("carried_in"), 2))
    return carried.select("emisor_cnpj", "month", "debit", "credit", "carried_in", due.alias("due"), "carried_out")
