"""The daily document job: fetch the requested documents, land them and keep the item table current."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake.operators import acquire as Q
from dfelake.operators import documents as D
from dfelake.plans import acquisition, deliveries, flatten
from dfelake.steps import once


def landed_files(spark: SparkSession, landing_path: str, run: str, landed_at: dt.datetime) -> DataFrame:
    """What one run has landed, as binary-file rows."""
    return spark.read.parquet(f"{landing_path}/{run}").select(
        F.col("file_name").alias("path"),
        F.lit(landed_at).cast("timestamp_ntz").alias("modification_time"),
        F.length("content").cast("long").alias("length"),
        "content",
    )


def ingest_requested_documents(
    spark: SparkSession,
    key_requests: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    root: str,
    run: str,
    run_time: dt.datetime,
    table_name: str,
    batch_size: int = Q.BATCH_SIZE,
) -> DataFrame:
    """One daily run: fetch, land, advance the ledger, flatten what is new, publish it.

    Under ``root`` lie the ``ledger``, the ``landing`` area, the ``items``
    table, the ``rejects`` log, the ``index`` of current files and the
    ``state`` of each run. ``run`` must sort after the names of earlier runs. A
    file landed again under its name replaces its earlier rows, and a
    rejected one leaves none. A stopped run is started again with the same
    arguments and goes on where it stopped.

    Returns documents and item rows per issue day of the registered table.
    """
    state = f"{root}/state/{run}"
    acquisition.acquire_documents(
        spark, key_requests, f"{root}/ledger", f"{root}/landing", fetch, f"{root}/fetches/{run}", run, batch_size
    )
    classified = flatten.classify_files(landed_files(spark, f"{root}/landing", run, run_time))
    items = once(spark, f"{state}/items", lambda: deliveries.item_rows(classified))
    flatten.write_rejects(classified, f"{root}/rejects", run_time.date(), run)
    days = items.groupBy("path").agg(F.first(deliveries.DAY).alias(deliveries.DAY))
    landed = D.scan_xml_files(landed_files(spark, f"{root}/landing", run, run_time)).select("path")
    delivered = landed.join(days, "path", "left").select(
        F.col("path").alias("key"), F.lit(run).alias("version"), "path", deliveries.DAY
    )
    deliveries.replace_documents(spark, delivered, f"{root}/items", f"{root}/index", f"{root}/state", run)
    flatten.register_items_table(spark, table_name, f"{root}/items", deliveries.RUN, with_path=True)
    spark.catalog.refreshTable(table_name)
    return flatten.partition_counts(spark.table(table_name))
