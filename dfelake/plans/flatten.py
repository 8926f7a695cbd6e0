"""Flatten jobs: landed files -> date-partitioned item table, reject log, catalog table.

``build_item_table`` is the whole job. The parsed documents are persisted
once (memory, spilling to disk; recomputed from lineage if an executor is
lost) and feed the item write, the reject write and the run metrics, so each
file is parsed once per run.

Before the write the item rows are rebalanced by day: adaptive execution
keeps one task per ordinary day, splits a hot day over several tasks and
merges small days, so files per day stay bounded without a sampling pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dfelake import spec
from dfelake.operators import document_views as V
from dfelake.operators import documents as D
from dfelake.steps import exists, folders
from dfelake.session import run_folder

LINEAGE = ["path", "item_pos", "model"]
#: So many paths of a run are broadcast.
FEW_PATHS = 500_000


@dataclass
class FlattenRun:
    partitions: DataFrame
    stats: DataFrame
    table_path: str
    reject_path: str


def classify_files(files: DataFrame) -> DataFrame:
    """binary-file rows -> one classified row per .xml file."""
    return D.classify_documents(D.scan_xml_files(files))


def require_xml_files(files: DataFrame) -> None:
    if D.scan_xml_files(files).isEmpty():
        raise FileNotFoundError("no landed file ends in .xml")


def item_rows_for_write(classified: DataFrame, partitions: int | None = None) -> DataFrame:
    """Item rows laid out for the partitioned write.

    The REBALANCE hint hashes rows by day and lets adaptive execution split
    a day whose partition is too large and merge small ones, so each day is
    written by one task unless it is hot. Unlike a range repartition it
    needs no sampling pass over the parsed documents. ``partitions`` forces
    a range layout on (data_emissao, path) instead.
    """
    items = D.flatten_documents(classified, lineage=True)
    ordered = [name for name, _ in spec.ITEM_COLUMNS] + LINEAGE + [spec.PARTITION_COLUMN]
    items = items.select(*ordered)
    if partitions:
        return items.repartitionByRange(partitions, spec.PARTITION_COLUMN, "path")
    return items.hint("rebalance", spec.PARTITION_COLUMN)


def write_items(items: DataFrame, table_path: str, replace_partitions_only: bool = False) -> None:
    """Write item rows partitioned by data_emissao.

    By default the table's content is replaced (a rerun never duplicates);
    ``replace_partitions_only`` replaces only the partitions present in
    ``items``.
    """
    writer = items.write.mode("overwrite").partitionBy(spec.PARTITION_COLUMN)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path)


def run_label(files: DataFrame) -> str:
    """A name for a run over these files, the same whenever they are processed again; reads only their paths."""
    found = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path")).alias("paths")).first()
    return f"{found.n}-{(found.paths or 0) % (1 << 64):016x}"


def write_rejects(classified: DataFrame, reject_path: str, run_date: dt.date, run: str | None = None) -> DataFrame:
    """Add a run's rejects to the log, below the day in a folder of its own.

    The same run on the same day replaces its rejects, also by none. By
    default a run is told by the files it judged.
    """
    log = V.reject_log(classified, run_date)
    folder = f"{reject_path}/run_date={run_date.isoformat()}/run={run or run_label(classified)}"
    log.drop("run_date").write.mode("overwrite").parquet(folder)
    return log


def read_rejects(spark: SparkSession, reject_path: str) -> DataFrame:
    """The whole reject log, with the run that each row comes from and the repair that settled it, if any."""
    schema = "path string, access_key string, reason string, detail string, settled_by string, run_date date, run string"
    return spark.read.schema(schema).parquet(reject_path)


def item_row_schema() -> T.StructType:
    """An item row as stored: the item columns, the lineage and the issue day."""
    schema = spec.item_table_schema(with_partition=False)
    for name, dtype in (("path", T.StringType()), ("item_pos", T.IntegerType()), ("model", T.StringType())):
        schema = schema.add(name, dtype)
    return schema.add(spec.PARTITION_COLUMN, T.StringType())


def read_items(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(item_row_schema()).parquet(table_path)


def partition_counts(items: DataFrame) -> DataFrame:
    return items.groupBy(spec.PARTITION_COLUMN).agg(
        F.count_distinct("path").alias("documents"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def register_items_table(
    spark: SparkSession, table_name: str, table_path: str, run_column: str | None = None, with_path: bool = False
) -> DataFrame:
    """Create the external table if absent and make its partitions visible.

    A table filled run by run has a folder level below the day; ``run_column``
    names it: ``load_run`` after incremental refreshes, ``stream_batch`` after
    a stream. ``with_path`` adds the column ``path``, the file of each row. Returns the table read back through the catalog: rows per
    data_emissao.
    """
    levels = ", ".join([spec.PARTITION_COLUMN] + ([run_column] if run_column else []))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({spec.item_table_ddl(run_column, with_path)}) "
        f"USING parquet PARTITIONED BY ({levels}) LOCATION '{table_path}'"
    )
    spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name).groupBy(spec.PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("item_rows")
    )


def build_item_table(
    spark: SparkSession,
    files: DataFrame,
    table_path: str,
    reject_path: str,
    run_date: dt.date,
    table_name: str | None = None,
    partitions: int | None = None,
    keep_parsed: bool = True,
) -> FlattenRun:
    """Whole flatten job over binary-file rows.

    With ``keep_parsed`` the parsed documents are persisted (memory, then
    executor disk) and serve the item write, the reject write and the
    metrics. Without it nothing is persisted and the rejects and metrics
    parse the files again: about twice the parse CPU, no executor disk.
    """
    require_xml_files(files)
    classified = classify_files(files)
    if keep_parsed:
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_items(item_rows_for_write(classified, partitions), table_path)
        write_rejects(classified, reject_path, run_date, run_label(files))
        summary = V.flatten_summary(classified)
        # Small results (one row, one row per issue day), frozen before the
        # parsed documents are released: the written table holds exactly
        # these rows, so it is not listed and read back.
        stats = spark.createDataFrame(summary.collect(), summary.schema)
        per_day = partition_counts(D.flatten_documents(classified, lineage=True))
        counts = spark.createDataFrame(per_day.collect(), per_day.schema)
    finally:
        if keep_parsed:
            classified.unpersist()
    if table_name:
        register_items_table(spark, table_name, table_path)
    return FlattenRun(counts, stats, table_path, reject_path)


def refresh_month_partitions(
    spark: SparkSession, files: DataFrame, table_path: str, month: str, partitions: int | None = None
) -> DataFrame:
    """Rebuild the partitions of one issue month (yyyy-MM), leaving all others as they are.

    A day of the month that no file has any more is overwritten with no rows.
    """
    classified = classify_files(files)
    items = item_rows_for_write(classified, partitions)
    of_month = F.col(spec.PARTITION_COLUMN).startswith(month + "-")
    before = _days(read_items(spark, table_path).filter(of_month)) if exists(spark, table_path) else set()
    written = f"{run_folder(spark, 'month_refresh')}/items"
    write_items(items.filter(of_month), written)
    fresh = read_items(spark, written)
    write_items(fresh.hint("rebalance", spec.PARTITION_COLUMN), table_path, replace_partitions_only=True)
    nothing = fresh.drop(spec.PARTITION_COLUMN).limit(0)
    for day in sorted(before - _days(fresh)):
        nothing.write.mode("overwrite").parquet(f"{table_path}/{spec.PARTITION_COLUMN}={day}")
    return partition_counts(read_items(spark, table_path).filter(of_month))


def _days(items: DataFrame) -> set[str]:
    """The issue days of one month's rows: 31 at most."""
    return {r[0] for r in items.select(spec.PARTITION_COLUMN).distinct().collect()}


def stage_run(spark: SparkSession, files: DataFrame, state_path: str) -> str:
    """Step 1: resume a stopped run whose files are all at hand, or stage the new paths under a new load_run.

    A stage that was itself stopped is ignored. A stopped run whose files
    are not all in ``files`` waits until they are: its paths stay reserved,
    so no other run adds them.
    """
    taken = _read_processed(spark, f"{state_path}/processed")
    finished = {r[0] for r in taken.select("load_run").distinct().collect()}
    for load_run in sorted(set(folders(spark, f"{state_path}/stage")) - finished):
        if not exists(spark, f"{state_path}/stage/{load_run}/_SUCCESS"):
            continue
        staged = spark.read.schema("path string").parquet(f"{state_path}/stage/{load_run}")
        if staged.isEmpty():
            continue
        if staged.join(files.select("path"), "path", "left_anti").isEmpty():
            return load_run
        taken = taken.unionByName(staged.withColumn("load_run", F.lit(load_run)))
    load_run = dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    pending = files.select("path").join(taken.select("path"), "path", "left_anti")
    pending.write.mode("overwrite").parquet(f"{state_path}/stage/{load_run}")
    return load_run


def write_run(
    spark: SparkSession, files: DataFrame, table_path: str, state_path: str, load_run: str,
    partitions: int | None = None, reject_path: str | None = None, run_date: dt.date | None = None,
) -> None:
    """Step 2: write the staged files' rows under data_emissao=<day>/load_run=<id>, and their rejects to the log."""
    staged = spark.read.parquet(f"{state_path}/stage/{load_run}")
    # Contents stay where they are; only a very long list of paths is joined by a shuffle.
    run_files = files.join(F.broadcast(staged) if staged.count() <= FEW_PATHS else staged, "path", "left_semi")
    # Parsed once for the rejects and the items; a lost executor's part is parsed again.
    classified = classify_files(run_files).persist(StorageLevel.MEMORY_AND_DISK)
    write_rejects(classified, reject_path or f"{state_path}/rejects", run_date or dt.date.today(), load_run)
    items = D.flatten_documents(classified, lineage=True)
    ordered = [name for name, _ in spec.ITEM_COLUMNS] + LINEAGE + [spec.PARTITION_COLUMN]
    items = items.select(*ordered).withColumn("load_run", F.lit(load_run))
    if partitions:
        items = items.repartitionByRange(partitions, spec.PARTITION_COLUMN, "path")
    else:
        items = items.hint("rebalance", spec.PARTITION_COLUMN)
    (
        items.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(spec.PARTITION_COLUMN, "load_run")
        .parquet(table_path)
    )
    classified.unpersist()


def record_run(spark: SparkSession, state_path: str, load_run: str) -> None:
    """Step 3: record the run's paths as processed."""
    staged = spark.read.parquet(f"{state_path}/stage/{load_run}")
    staged.withColumn("load_run", F.lit(load_run)).write.mode("append").parquet(f"{state_path}/processed")


def incremental_item_refresh(
    spark: SparkSession,
    files: DataFrame,
    table_path: str,
    state_path: str,
    partitions: int | None = None,
    reject_path: str | None = None,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Add to the item table only files no earlier run processed.

    Rejected files go to the log at ``reject_path`` (by default within
    ``state_path``) before they are recorded as processed.

    State under ``state_path``: ``processed`` (path, load_run) and one
    ``stage/<load_run>`` folder per run with the paths that run takes.
    A run stages its paths, writes their rows with dynamic partition
    overwrite under ``load_run``, and only then records them as processed.
    A run stopped before recording is resumed with the same load_run and
    paths and rewrites its own partitions, so nothing is added twice or
    lost. A run's work is proportional to its new files: the item table is
    never scanned to find what is new.
    """
    while True:
        load_run = stage_run(spark, files, state_path)
        staged = spark.read.schema("path string").parquet(f"{state_path}/stage/{load_run}")
        if staged.isEmpty():
            break
        # After a resumed run come the files that are new since.
        write_run(spark, files, table_path, state_path, load_run, partitions, reject_path, run_date)
        record_run(spark, state_path, load_run)
    return partition_counts(read_items(spark, table_path))


def _read_processed(spark: SparkSession, path: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema("path string, load_run string").parquet(path)
    return spark.createDataFrame([], "path string, load_run string")
