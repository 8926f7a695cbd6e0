"""Merge the many small files that regular runs leave in the item table.

Plain Parquet folders cannot be exchanged in one step, so readers use a view.
The view reads a catalog table that lists the folders to read, and a job puts
merged folders beside the old ones before it replaces the view. A query
therefore reads the old folders or the merged ones, never both.

Replaced folders stay on disk, as queries may still read them. They are listed
by ``replaced_folders`` and may go once those queries have ended.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake import spec
from dfelake.plans import flatten
from dfelake.steps import finished, folders, once

FILE_BYTES = 128 << 20
RUN = "load_run"
DAY = spec.PARTITION_COLUMN
#: Folders named in one statement.
FOLDERS_AT_ONCE = 1000


def _published(spark: SparkSession, compact_path: str) -> list[str]:
    return [job for job in folders(spark, compact_path) if finished(spark, f"{compact_path}/{job}/published")]


def replaced_folders(spark: SparkSession, compact_path: str) -> DataFrame:
    """Folders whose rows finished jobs have merged: ``location``, ``files`` and ``bytes``."""
    found = [f"{compact_path}/{job}/folders" for job in _published(spark, compact_path)]
    if not found:
        return spark.createDataFrame([], "location string, files long, bytes long")
    return spark.read.parquet(*found).where("merge").select("location", "files", "bytes")


def current_folders(spark: SparkSession, table_path: str, compact_path: str) -> DataFrame:
    """The folders that hold the table's rows: issue day, run, ``location``, ``files``, ``bytes`` and ``merged``.

    Files are listed by Spark; none is opened.
    """
    merged = [f"{compact_path}/{job}/items" for job in _published(spark, compact_path)]
    roots = [table_path, *(path for path in merged if finished(spark, path))]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    files = reader.load(roots).select("length", F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("location"))
    found = files.groupBy("location").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    run = F.regexp_extract("location", f"/{RUN}=([^/]*)", 1)
    job = F.regexp_extract("location", f"([^/]*)/items/{DAY}=[^/]*$", 1)
    return found.join(replaced_folders(spark, compact_path), "location", "left_anti").select(
        F.regexp_extract("location", f"/{DAY}=([^/]*)", 1).alias(DAY),
        F.when(run != "", run).otherwise(job).alias(RUN),
        "location",
        "files",
        "bytes",
        (run == "").alias("merged"),
    )


def folders_to_merge(current: DataFrame, file_bytes: int) -> DataFrame:
    """Add ``wanted``, the files that the folder's day should have at most, and ``merge``, whether it has more.

    A day that lies in one merged folder is left as it is.
    """
    days = current.groupBy(DAY).agg(
        F.greatest(F.ceil(F.sum("bytes") / file_bytes), F.lit(1)).alias("wanted"),
        F.sum("files").alias("held"),
        (F.count_if(~F.col("merged")) + F.count(F.lit(1)) > 1).alias("scattered"),
    )
    merge = (F.col("held") > F.col("wanted")) & F.col("scattered")
    return current.join(days, DAY).withColumn("merge", merge).drop("held", "scattered")


def _merged_rows(spark: SparkSession, chosen: DataFrame) -> DataFrame:
    """The rows of the chosen folders, so dealt that each day gets the files it should have."""
    # One name per day and run, as the catalog holds them too.
    locations = [r.location for r in chosen.select("location").collect()]
    schema = flatten.item_row_schema()
    rows = spark.read.schema(schema).parquet(*locations)
    rows = rows.withColumn(DAY, F.regexp_extract("_metadata.file_path", f"/{DAY}=([^/]*)", 1))
    # One row per day.
    rows = rows.join(F.broadcast(chosen.select(DAY, "wanted").distinct()), DAY)
    dealt = rows.repartition(DAY, F.pmod(F.xxhash64("path"), F.col("wanted")))
    return dealt.select(schema.fieldNames())


def _publish(spark: SparkSession, view_name: str, version: str, root: str, current: DataFrame) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {version} ({spec.item_table_ddl(RUN, with_path=True)}) "
        f"USING parquet PARTITIONED BY ({DAY}, {RUN}) LOCATION '{root}/items'"
    )
    listed = [f"PARTITION ({DAY}='{r[DAY]}', {RUN}='{r[RUN]}') LOCATION '{r.location}'" for r in current.collect()]
    for start in range(0, len(listed), FOLDERS_AT_ONCE):
        spark.sql(f"ALTER TABLE {version} ADD IF NOT EXISTS " + " ".join(listed[start : start + FOLDERS_AT_ONCE]))
    columns = ", ".join(f"`{name}`" for name in [*(name for name, _ in spec.ITEM_COLUMNS), "path", DAY])
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM {version}")


def compact_item_table(
    spark: SparkSession, view_name: str, table_path: str, compact_path: str, job: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Merge the small files of each issue day and let ``view_name`` show the result.

    ``table_path`` is a table that grows by ``incremental_item_refresh``,
    whose runs must be finished. Rows added since the last job also become
    visible in the view. ``job`` names this job below ``compact_path``. A
    stopped job is started again under its name, or left for good: until it
    replaces the view it has changed nothing. Days that have no more files than
    one per ``file_bytes`` begun are not rewritten.

    Returns documents, item rows and data files per issue day.
    """
    if not re.fullmatch(r"\w+", job):
        raise ValueError(f"a job's name may hold letters, digits and _, not {job!r}")
    root = f"{compact_path}/{job}"
    if not finished(spark, f"{root}/published"):
        plan = once(
            spark, f"{root}/folders", lambda: folders_to_merge(current_folders(spark, table_path, compact_path), file_bytes)
        )
        chosen = plan.where("merge")
        kept = plan.where("NOT merge").select(DAY, RUN, "location")
        if not chosen.isEmpty():
            if not finished(spark, f"{root}/items"):
                _merged_rows(spark, chosen).write.mode("overwrite").partitionBy(DAY).parquet(f"{root}/items")
            location = F.concat(F.lit(f"{root}/items/{DAY}="), DAY)
            kept = kept.union(chosen.select(DAY, F.lit(job), location).distinct())
        _publish(spark, view_name, f"{view_name}_{job}", root, kept)
        once(spark, f"{root}/published", lambda: spark.range(1))
    files = current_folders(spark, table_path, compact_path).groupBy(DAY).agg(F.sum("files").alias("files"))
    return flatten.partition_counts(spark.table(view_name)).join(files, DAY)
