"""Dated answer files, refined snapshots and the history table.

Answer and snapshot files are CSV with a header, every field quoted when
needed, line breaks kept inside quotes. NULL is written as an empty unquoted
field and the empty string as ``""``, so both survive a round trip. Each
day's file is one folder that a rewrite of that day replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dfelake.operators.answers import ANSWER_COLUMNS, SNAPSHOT_COLUMNS
from dfelake.operators.history import for_history_write, new_runs

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("id_error", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("id_regra", T.LongType()),
        T.StructField("causa_raiz", T.StringType()),
        T.StructField("correcao", T.StringType()),
        T.StructField("data_geracao", T.DateType()),
        T.StructField("data_execucao", T.TimestampNTZType()),
        T.StructField("versao", T.StringType()),
        T.StructField("origem", T.StringType()),
        T.StructField("confianca", T.StringType()),
        T.StructField("hash_resposta", T.StringType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("id_error", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("causa_raiz", T.StringType()),
        T.StructField("correcao", T.StringType()),
        T.StructField("origem", T.StringType()),
        T.StructField("usuario_feedback", T.StringType()),
        T.StructField("data_refinamento", T.TimestampNTZType()),
    ]
)
NULL_MARKER = "\u0000"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _write_csv(rows: DataFrame, folder: str) -> None:
    # A day's file holds one run: catalogue-sized, so one output file.
    writer = rows.coalesce(1).write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        if value is not None:
            writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(folder)


def _read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        if value is not None:
            reader = reader.option(key, value)
    # An unquoted empty field is NULL, a quoted "" the empty string: the
    # reader's NULL marker must not itself be the empty string.
    return reader.option("nullValue", NULL_MARKER).option("mode", "FAILFAST").csv(folder)


def answer_file(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/CSV_output_{day.isoformat()}.csv"


def refined_file(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/base_refinada_{day.strftime('%Y%m%d')}.csv"


def write_answer_file(rows: DataFrame, root: str, day: dt.date) -> str:
    folder = answer_file(root, day)
    _write_csv(rows.select(*ANSWER_COLUMNS), folder)
    return folder


def read_answer_file(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    return _read_csv(spark, answer_file(root, day), ANSWER_SCHEMA)


def write_refined_snapshot(rows: DataFrame, root: str, day: dt.date) -> str | None:
    """Write the day's refined snapshot, only when there are rows."""
    if rows.isEmpty():
        return None
    folder = refined_file(root, day)
    _write_csv(rows.select(*SNAPSHOT_COLUMNS).orderBy("line_no"), folder)
    return folder


def read_refined_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _read_csv(spark, folder, SNAPSHOT_SCHEMA)


def read_snapshot_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every refined snapshot file under ``root``, shaped like the snapshot table.

    snapshot_file is the dated file (folder) name, file_created_at the
    modification time of its data file (from the file source's metadata
    column), line_no the position written with each row; the latest file
    is then chosen as for the snapshot table.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/base_refinada_*.csv")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.globStatus(pattern):
        # Before the first refinement there is no file, and so no row.
        empty = spark.createDataFrame([], "snapshot_file string, file_created_at timestamp_ntz")
        return empty.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in SNAPSHOT_SCHEMA if f.name in SNAPSHOT_COLUMNS))
    rows = _read_csv(spark, f"{root.rstrip('/')}/base_refinada_*.csv", SNAPSHOT_SCHEMA)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*base_refinada_[^/]*\.csv)/", 1)
    return rows.select(
        folder.alias("snapshot_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_created_at"),
        *SNAPSHOT_COLUMNS,
    )


def append_history(spark: SparkSession, runs: DataFrame, table_path: str) -> int:
    """Append runs whose versao is not in the history table yet; returns rows loaded.

    The table is created by the first append (Parquet, partitioned by the day
    of data_execucao, files clustered by id_error and id_regra). Reads merge
    schemas, so a run that brings added columns is accepted.
    """
    existing = read_history(spark, table_path)
    rows = new_runs(runs, existing)
    missing = rows.filter(F.col("id_error").isNull() | F.col("data_execucao").isNull())
    if not missing.isEmpty():
        raise ValueError("history rows need id_error and data_execucao")
    counter = Observation("history_load")
    staged = for_history_write(rows).observe(counter, F.count(F.lit(1)).alias("rows"))
    staged.write.mode("append").partitionBy("run_day").parquet(table_path)
    return int(counter.get["rows"])


def read_history(spark: SparkSession, table_path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(table_path)
