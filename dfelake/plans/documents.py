"""Document queries over a folder of tables: each takes (spark, folder).

``folder`` holds ``fiscal_documents.parquet`` (binary-file rows: path,
modification_time, length, content). Jobs that write take their output
location from the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake import session
from dfelake.operators import document_views as V
from dfelake.operators import documents as D
from dfelake.operators import reports as R
from dfelake.plans import compaction, deliveries
from dfelake.plans import flatten as J
from dfelake.sources.tables import read_table


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fiscal_documents")


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return J.classify_files(landed_files(spark, folder))


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return D.accepted(_classified(spark, folder))


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return D.flatten_documents(_classified(spark, folder), lineage=True)


# ------------------------------------------------------------ components


def scan_xml_files(spark: SparkSession, folder: str) -> DataFrame:
    files = landed_files(spark, folder)
    J.require_xml_files(files)
    return D.scan_xml_files(files)


def document_model(spark: SparkSession, folder: str) -> DataFrame:
    return V.document_model(D.scan_xml_files(landed_files(spark, folder)))


def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    return V.parse_status(_classified(spark, folder))


def locate_info_node(spark: SparkSession, folder: str) -> DataFrame:
    return V.info_node(_classified(spark, folder))


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return V.reject_reasons(_classified(spark, folder))


def emission_date(spark: SparkSession, folder: str) -> DataFrame:
    return V.emission_dates(_accepted(spark, folder))


def resolve_parties(spark: SparkSession, folder: str) -> DataFrame:
    return V.parties(_accepted(spark, folder))


def project_header(spark: SparkSession, folder: str) -> DataFrame:
    return V.header(_accepted(spark, folder))


def first_reference(spark: SparkSession, folder: str) -> DataFrame:
    return V.references(_accepted(spark, folder))


def project_totals(spark: SparkSession, folder: str) -> DataFrame:
    return V.totals(_accepted(spark, folder))


def project_freight(spark: SparkSession, folder: str) -> DataFrame:
    return V.freight(_accepted(spark, folder))


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    return V.item_numbers(V.items(_accepted(spark, folder)))


def project_product(spark: SparkSession, folder: str) -> DataFrame:
    return V.product(V.items(_accepted(spark, folder)))


def normalize_icms(spark: SparkSession, folder: str) -> DataFrame:
    return V.icms(V.items(_accepted(spark, folder)))


def normalize_pis_cofins(spark: SparkSession, folder: str) -> DataFrame:
    return V.pis_cofins(V.items(_accepted(spark, folder)))


def normalize_ipi(spark: SparkSession, folder: str) -> DataFrame:
    return V.ipi(V.items(_accepted(spark, folder)))


def normalize_difal(spark: SparkSession, folder: str) -> DataFrame:
    return V.difal(V.items(_accepted(spark, folder)))


def flatten_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The item table (142 columns + data_emissao) with path and item_pos."""
    return _items(spark, folder).drop("model")


def flatten_stats(spark: SparkSession, folder: str) -> DataFrame:
    return V.flatten_summary(_classified(spark, folder))


def write_rejects(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    run_date = run_date or dt.date.today()
    out = session.run_folder(spark, "reject_log")
    J.write_rejects(_classified(spark, folder), out, run_date)
    return spark.read.parquet(out).select("path", "access_key", "reason", "detail", "run_date")


# ------------------------------------------------------------ jobs


def build_item_table(spark: SparkSession, folder: str) -> DataFrame:
    root = session.run_folder(spark, "item_table")
    table_name = "fiscal_items_" + root.rsplit("/", 1)[-1][:12]
    run = J.build_item_table(
        spark, landed_files(spark, folder), f"{root}/items", f"{root}/rejects", dt.date.today(), table_name
    )
    return run.partitions


def register_items_table(spark: SparkSession, folder: str) -> DataFrame:
    root = session.run_folder(spark, "item_table")
    table_name = "fiscal_items_" + root.rsplit("/", 1)[-1][:12]
    run = J.build_item_table(
        spark, landed_files(spark, folder), f"{root}/items", f"{root}/rejects", dt.date.today()
    )
    J.register_items_table(spark, table_name, run.table_path)
    # A second registration finds the table and changes nothing.
    return J.register_items_table(spark, table_name, run.table_path)


def refresh_month_partitions(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Build the table, then rebuild one month (default: the latest issue month)."""
    root = session.run_folder(spark, "item_table")
    files = landed_files(spark, folder)
    run = J.build_item_table(spark, files, f"{root}/items", f"{root}/rejects", dt.date.today())
    if month is None:
        latest = (
            run.partitions.filter(F.col("data_emissao") != "data_invalida")
            .agg(F.max("data_emissao"))
            .first()[0]
        )
        month = latest[:7]
    return J.refresh_month_partitions(spark, files, run.table_path, month)


def incremental_item_refresh(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Process the files in ``runs`` successive landing-time slices.

    The second slice is stopped after its rows are written and before its
    paths are recorded, then rerun, to show that a resumed run adds
    nothing twice.
    """
    root = session.run_folder(spark, "item_table_incremental")
    files = landed_files(spark, folder)
    stamp = F.unix_micros(F.col("modification_time").cast("timestamp"))
    bounds = files.select(stamp.alias("t")).approxQuantile("t", [i / runs for i in range(1, runs)], 0.0)
    edges = [None, *bounds, None]
    result = None
    for i in range(runs):
        part = files
        if edges[i] is not None:
            part = part.filter(stamp > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(stamp <= edges[i + 1])
        if i == 1:
            _stop_before_recording(spark, part, root)
        result = J.incremental_item_refresh(spark, part, f"{root}/items", f"{root}/state")
    return result


def compact_item_table(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the item table once per calendar quarter of landing, then merge its small files."""
    root = session.run_folder(spark, "compacted_items")
    files = landed_files(spark, folder)
    quarter = F.date_trunc("quarter", "modification_time")
    # One value per quarter.
    for start in sorted(r[0] for r in files.select(quarter).distinct().collect()):
        J.incremental_item_refresh(spark, files.where(quarter == F.lit(start)), f"{root}/items", f"{root}/state")
    view_name = "compacted_items_" + root.rsplit("/", 1)[-1][:12]
    return compaction.compact_item_table(spark, view_name, f"{root}/items", f"{root}/compacted", "first")


def merge_redelivered_documents(spark: SparkSession, folder: str, slices: int = 3) -> DataFrame:
    """The table that holds each access key once, after merging the landed files in slices out of order."""
    root = session.run_folder(spark, "merged_items")
    files = landed_files(spark, folder)
    for i in range(slices):
        part = files.where(F.pmod(F.xxhash64("path"), F.lit(slices)) == i)
        deliveries.merge_deliveries(spark, part, f"{root}/items", f"{root}/state", f"slice{i}")
    return deliveries.day_totals(deliveries.read_rows(spark, f"{root}/items"))


def _stop_before_recording(spark: SparkSession, files: DataFrame, root: str) -> None:
    """Stage and write a run, then stop before recording it, as a crash would."""
    load_run = J.stage_run(spark, files, f"{root}/state")
    J.write_run(spark, files, f"{root}/items", f"{root}/state", load_run)


# ------------------------------------------------------------ reports


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return R.document_facts(_accepted(spark, folder))


def monthly_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_item_summary_by_document(_facts(spark, folder))


def issuer_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.issuer_monthly_totals_by_document(_facts(spark, folder))


def tax_by_cst(spark: SparkSession, folder: str) -> DataFrame:
    return R.tax_by_cst(_items(spark, folder))


def state_monthly_tax_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.state_monthly_tax_totals(_accepted(spark, folder))


def interstate_flows(spark: SparkSession, folder: str) -> DataFrame:
    return R.interstate_flows_by_document(_facts(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_customers_by_document(_facts(spark, folder))


def top_products_per_issuer(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products_per_issuer(_items(spark, folder))


def item_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.item_value_quantiles(_items(spark, folder))


def _document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Path, access key, issue time and reference of each accepted document, written once.

    Both sides of the link joins read this small table instead of parsing
    the documents again.
    """
    out = session.run_folder(spark, "document_links")
    header = R.header_values("chave_acesso", "ide_data_emissao", "ide_nfref")
    small = _accepted(spark, folder).select("path", *header)
    small.write.parquet(out)
    return spark.read.schema(small.schema).parquet(out)


def returns_linked_to_originals(spark: SparkSession, folder: str) -> DataFrame:
    docs = _document_links(spark, folder)
    return R.returns_linked_to_originals(docs.select("path", "ide_nfref"), docs)


def return_chains(spark: SparkSession, folder: str) -> DataFrame:
    docs = _document_links(spark, folder)
    links = R.reference_links(docs.select("path", "ide_nfref"), docs).checkpoint()
    return R.return_chains(links, checkpoint=lambda df: df.checkpoint())


def late_arriving_documents(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_arriving_documents(_accepted(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    scanned = D.scan_xml_files(landed_files(spark, folder))
    hashed = scanned.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    return R.duplicate_documents(D.accepted(D.classify_documents(hashed, "digest")))


def reject_reasons_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return R.reject_reasons_by_model(_classified(spark, folder))


def issuer_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.issuer_reject_rates(_classified(spark, folder))


def document_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.document_total_audit(_accepted(spark, folder))


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return R.invoice_number_gaps(_accepted(spark, folder))


def monthly_icms_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_icms_settlement(R.latest_deliveries(_accepted(spark, folder)))


def processing_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.landing_processing_month(landed_files(spark, folder))


# SQL stating each query's expected result (DuckDB, tables registered as views under their names).

PROCESSING_MONTH_SQL = """
SELECT CAST(modification_time AS DATE) AS landing_date,
       strftime(CAST(modification_time AS DATE) - INTERVAL 1 DAY, '%Y%m') AS processing_month,
       count(*) AS files
FROM fiscal_documents
GROUP BY 1
"""
