"""An item table in which a later delivery of a document replaces the earlier one.

The table is partitioned by issue day and, below it, by the run that wrote the
rows. An index tells for each key which delivery is current and where its
rows lie, so a run finds what it replaces without reading the table. Only
the folders that lose a document are written anew.

A run first prepares everything it is going to write, then writes it. A run
stopped while preparing has changed nothing. One stopped while writing is
finished first by whichever run comes next, from what it had prepared.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake import spec
from dfelake.functions.columns import NOT_AVAILABLE
from dfelake.operators import documents as D
from dfelake.plans import flatten
from dfelake.steps import finished, folders, once

RUN = "load_run"
DAY = spec.PARTITION_COLUMN


def item_rows(classified: DataFrame) -> DataFrame:
    """Item rows with their lineage, in the order of the table's columns."""
    names = [name for name, _ in spec.ITEM_COLUMNS]
    return D.flatten_documents(classified, lineage=True).select(*names, *flatten.LINEAGE, DAY)


def read_rows(spark: SparkSession, table_path: str, *partitions: str) -> DataFrame:
    """The table's rows, or those of some of its folders, with their run."""
    schema = flatten.item_row_schema().add(RUN, "string")
    paths = [f"{table_path}/{p}" for p in partitions] or [table_path]
    return spark.read.schema(schema).option("basePath", table_path).parquet(*paths)


def current_deliveries(spark: SparkSession, index_path: str, keys: DataFrame) -> DataFrame | None:
    """For each of ``keys`` its current ``delivery`` (version, path, day, run); None before the first run."""
    if not folders(spark, index_path):
        return None
    index = spark.read.option("recursiveFileLookup", "true").parquet(index_path).join(keys, "key", "left_semi")
    # Runs only add newer versions of a key.
    return index.groupBy("key").agg(F.max(F.struct("version", "path", DAY, RUN)).alias("delivery"))


def chosen_deliveries(delivered: DataFrame, current: DataFrame | None) -> DataFrame:
    """The newest delivery of each key, unless the table has a newer one, with the one it ``replaces``.

    ``delivered`` has ``key``, ``version``, ``path`` and the issue day, NULL
    for a document without rows.
    """
    newest = delivered.groupBy("key").agg(F.max(F.struct("version", "path", DAY)).alias("new")).select("key", "new.*")
    if current is None:
        return newest.withColumn("replaces", F.lit(None).cast(f"struct<path: string, {DAY}: string, {RUN}: string>"))
    known = F.struct(*(F.col(f"delivery.{c}").alias(c) for c in ("path", DAY, RUN)))
    found = newest.join(current, "key", "left").where("delivery IS NULL OR version > delivery.version")
    return found.withColumn("replaces", F.when(F.col("delivery").isNotNull(), known)).drop("delivery")


def _prepare(spark: SparkSession, root: str, delivered: DataFrame, table_path: str, index_path: str) -> None:
    """Write down the chosen deliveries and what remains of the folders that lose a document.

    Started again, it begins anew, as other runs may have changed the table meanwhile.
    """
    current = current_deliveries(spark, index_path, delivered.select("key"))
    chosen_deliveries(delivered, current).write.mode("overwrite").parquet(f"{root}/chosen")
    gone = spark.read.parquet(f"{root}/chosen").where(f"replaces.{DAY} IS NOT NULL").select("replaces.*")
    touched = _touched(gone)
    rest = read_rows(spark, table_path, *touched).join(gone, ["path", DAY, RUN], "left_anti") if touched else _no_rows(spark)
    rest.write.mode("overwrite").parquet(f"{root}/rest")
    once(spark, f"{root}/prepared", lambda: spark.range(1))


def _touched(rows: DataFrame) -> list[str]:
    """Folders of the table that hold the rows: at most one per day and run."""
    found = rows.select(DAY, RUN).distinct().collect()
    return sorted(f"{DAY}={r[DAY]}/{RUN}={r[RUN]}" for r in found)


def _no_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], flatten.item_row_schema().add(RUN, "string"))


def _apply(spark: SparkSession, root: str, run: str, table_path: str, index_path: str) -> None:
    """Write what the run has prepared. Doing so again changes nothing."""
    chosen, rest = spark.read.parquet(f"{root}/chosen"), spark.read.parquet(f"{root}/rest")
    items = spark.read.parquet(f"{root}/items")
    new = items.join(chosen.select("path"), "path", "left_semi").withColumn(RUN, F.lit(run))
    rows = new.unionByName(rest).select(_no_rows(spark).columns)
    writer = rows.hint("rebalance", DAY, RUN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DAY, RUN).parquet(table_path)
    emptied = set(_touched(chosen.where(f"replaces.{DAY} IS NOT NULL").select("replaces.*"))) - set(_touched(rest))
    for folder in sorted(emptied):
        _no_rows(spark).drop(DAY, RUN).write.mode("overwrite").parquet(f"{table_path}/{folder}")
    once(spark, f"{index_path}/{run}", lambda: chosen.drop("replaces").withColumn(RUN, F.lit(run)))
    once(spark, f"{root}/applied", lambda: spark.range(1))


def replace_documents(
    spark: SparkSession, delivered: DataFrame, table_path: str, index_path: str, state_path: str, run: str
) -> None:
    """Bring the table up to date with one run's deliveries.

    The run's item rows must lie at ``<state_path>/<run>/items``, with one
    row in ``delivered`` per document (see ``chosen_deliveries``). Runs must
    not overlap. A run that is finished is not repeated.
    """
    if not re.fullmatch(r"[\w-]+", run):
        raise ValueError(f"a run's name may hold letters, digits, _ and -, not {run!r}")
    for earlier in folders(spark, state_path):
        root = f"{state_path}/{earlier}"
        if earlier != run and finished(spark, f"{root}/prepared") and not finished(spark, f"{root}/applied"):
            _apply(spark, root, earlier, table_path, index_path)
    root = f"{state_path}/{run}"
    if finished(spark, f"{root}/applied"):
        return
    if not finished(spark, f"{root}/prepared"):
        _prepare(spark, root, delivered, table_path, index_path)
    _apply(spark, root, run, table_path, index_path)


def merge_deliveries(spark: SparkSession, files: DataFrame, table_path: str, state_path: str, run: str) -> None:
    """Merge landed files into a table that holds each access key once.

    Of all accepted files with the same key the one modified last stays,
    of several the one with the greatest path, in whatever order and slices
    they are merged. Documents without a key are all kept. Rejected files
    replace nothing.
    """
    items = once(spark, f"{state_path}/runs/{run}/items", lambda: item_rows(flatten.classify_files(files)))
    access_key = F.when(F.col("chave_acesso") != NOT_AVAILABLE, F.regexp_replace("chave_acesso", "^(NFe|CTe)", ""))
    key = F.coalesce(access_key, F.concat(F.lit("path "), "path"))
    documents = items.groupBy("path").agg(F.first(key).alias("key"), F.first(DAY).alias(DAY))
    delivered = documents.join(files.select("path", "modification_time"), "path").select(
        "key",
        F.struct("modification_time", "path").alias("version"),
        "path",
        DAY,
    )
    replace_documents(spark, delivered, table_path, f"{state_path}/index", f"{state_path}/runs", run)


def day_totals(rows: DataFrame) -> DataFrame:
    """Documents, item rows and invoice value per issue day, each invoice counted once."""
    documents = rows.groupBy(DAY, "path").agg(F.count(F.lit(1)).alias("n"), F.first("total_VNF").alias("value"))
    return documents.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").alias("item_rows"), F.sum("value").alias("invoice_value")
    )
