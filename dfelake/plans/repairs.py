"""Fetch rejected documents again and add those whose new copy is sound to the item table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake import spec
from dfelake.operators import acquire as Q
from dfelake.operators import documents as D
from dfelake.plans import deliveries, flatten
from dfelake.steps import finished, once, replies_once

DAY = spec.PARTITION_COLUMN
#: Item rows that one task appends.
ROWS_PER_TASK = 1_000_000


def open_rejects(spark: SparkSession, reject_path: str) -> DataFrame:
    """Rejected files that no repair has settled, each with its latest reason."""
    log = flatten.read_rejects(spark, reject_path).where("settled_by IS NULL")
    latest = F.max_by(F.struct("access_key", "reason"), F.struct("run_date", "run"))
    return log.groupBy("path").agg(latest.alias("last")).select("path", "last.*")


def with_presence(spark: SparkSession, rejects: DataFrame, table_path: str) -> DataFrame:
    """Add ``present``: whether an accepted document already has the reject's access key."""
    held = flatten.read_items(spark, table_path).select(
        F.regexp_replace("chave_acesso", "^(NFe|CTe)", "").alias("access_key")
    )
    known = Q.held_keys(held, rejects.where("access_key IS NOT NULL")).withColumn("known", F.lit(True))
    return rejects.join(known, "access_key", "left").withColumn("present", F.col("known").isNotNull()).drop("known")


def all_replies(
    spark: SparkSession, batches: DataFrame, fetch: Callable[[DataFrame], DataFrame], root: str, attempts: int
) -> DataFrame:
    """A good reply to every batch. Failed calls are repeated up to ``attempts`` times each time the job is started."""
    replies, tried = [], 0
    for attempt in count(1):
        folder = f"{root}/attempt{attempt}"
        if not finished(spark, f"{folder}/failed"):
            if tried == attempts:
                raise RuntimeError(f"the service still fails after {attempts} attempts; start the job again later")
            tried += 1
        found = replies_once(batches, "batch_id", fetch, f"{folder}/replies", 8)
        replies.append(f"{folder}/replies")
        failures = found.where("error IS NOT NULL").select("batch_id", "batch_keys")
        batches = once(spark, f"{folder}/failed", lambda rows=failures: rows)
        if batches.isEmpty():
            return spark.read.option("recursiveFileLookup", "true").parquet(*replies).where("error IS NULL")


def add_documents(spark: SparkSession, items: DataFrame, table_path: str) -> None:
    """Append the item rows of the documents that the table does not have.

    All rows of a document go into one file, so a stopped append has added
    it whole or not at all, and a repeated one adds the rest.
    """
    held = flatten.read_items(spark, table_path).select(DAY, "path")
    new = items.join(held.join(items.select(DAY, "path").distinct(), [DAY, "path"], "left_semi"), [DAY, "path"], "left_anti")
    slots = 1 + items.count() // ROWS_PER_TASK
    dealt = new.select(items.columns).repartition(DAY, F.pmod(F.xxhash64("path"), F.lit(slots)))
    dealt.write.mode("append").partitionBy(DAY).parquet(table_path)


def settle_rejects(spark: SparkSession, reject_path: str, settled: DataFrame, root: str, run: str) -> None:
    """Mark the files in ``settled`` (path) in the reject log; only the folders that name them are written."""

    def marked() -> DataFrame:
        log = flatten.read_rejects(spark, reject_path)
        rows = log.join(settled.select("path", F.lit(run).alias("by")).distinct(), "path", "left")
        touched = rows.where("by IS NOT NULL").select("run_date", "run").distinct()
        rows = rows.withColumn("settled_by", F.coalesce("settled_by", "by")).select(log.columns)
        return rows.join(touched, ["run_date", "run"], "left_semi")

    rows = once(spark, f"{root}/marked", marked)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_date", "run").parquet(reject_path)


def repair_rejected_documents(
    spark: SparkSession,
    fetch: Callable[[DataFrame], DataFrame],
    table_name: str,
    table_path: str,
    reject_path: str,
    root: str,
    run: str,
    batch_size: int = Q.BATCH_SIZE,
    attempts: int = 5,
) -> DataFrame:
    """Ask the document service for every open reject again and add the sound copies to the registered table.

    The table must be one that ``build_item_table`` wrote. ``fetch`` is that
    of ``acquire_documents``. ``root`` keeps the steps of ``run``: started
    again, a stopped run goes on where it stopped. Files with the same
    access key share one copy, whose rows are added once.

    Returns one row per reject: ``path``, ``access_key``, ``reason``,
    ``outcome`` (no_key, present, unavailable, rejected or repaired), the
    new copy's ``new_reason`` if it is rejected too, and the issue day and
    ``item_rows`` of a repaired one.
    """
    state = f"{root}/{run}"
    rejects = once(
        spark, f"{state}/rejects", lambda: with_presence(spark, open_rejects(spark, reject_path), table_path)
    )
    # Keys in any fixed order make batches.
    keys = rejects.where("access_key IS NOT NULL AND NOT present").select("access_key").distinct()
    lines = keys.select(F.col("access_key").alias("line_no"), "access_key")
    batches = once(spark, f"{state}/batches", lambda: Q.batch_requests(Q.assign_batches(lines, batch_size)))
    replies = all_replies(spark, batches, fetch, f"{state}/calls", attempts)
    members = once(spark, f"{state}/members", lambda: Q.explode_archives(replies))
    wanted = keys.select(F.concat("access_key", F.lit(".xml")).alias("file_name"))
    copies = Q.land_documents(members).join(wanted, "file_name", "left_semi").select(
        F.col("file_name").alias("path"),
        F.lit(None).cast("timestamp_ntz").alias("modification_time"),
        F.length("content").cast("long").alias("length"),
        "content",
    )
    classified = flatten.classify_files(copies)
    items = once(spark, f"{state}/items", lambda: deliveries.item_rows(classified))
    refused = once(
        spark, f"{state}/refused", lambda: D.rejected(classified).select("path", F.col("reason").alias("new_reason"))
    )
    added = items.groupBy("path").agg(F.first(DAY).alias(DAY), F.count(F.lit(1)).alias("item_rows"))
    judged = added.join(refused, "path", "full").withColumn("access_key", F.regexp_replace("path", r"\.xml$", ""))
    outcome = (
        F.when(F.col("access_key").isNull(), "no_key")
        .when(F.col("present"), "present")
        .when(F.col("new_reason").isNotNull(), "rejected")
        .when(F.col("item_rows").isNotNull(), "repaired")
        .otherwise("unavailable")
    )
    found = rejects.join(judged.drop("path"), "access_key", "left").select(
        "path", "access_key", "reason", outcome.alias("outcome"), "new_reason", DAY, "item_rows"
    )
    if not finished(spark, f"{state}/settled"):
        add_documents(spark, items, table_path)
        flatten.register_items_table(spark, table_name, table_path)
        spark.catalog.refreshTable(table_name)
        settle_rejects(spark, reject_path, found.where("outcome = 'repaired'"), state, run)
        once(spark, f"{state}/settled", lambda: spark.range(1))
    return found
