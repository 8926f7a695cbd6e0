"""Readers for the raw formats the jobs receive outside Parquet tables.

Row order is data for key lists and the knowledge base: multi-line CSV is
not split inside a file, so each file is read by one task in file order and
its rows are numbered as they come, then ordered by (file, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

XML_GLOB = "*.[xX][mM][lL]"


def read_landed_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """Every landed XML file under a folder, as binary-file rows.

    Raises when no file matches, since an empty landing area means the
    acquisition did not run.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", XML_GLOB)
        .load(landing_path)
        .withColumnRenamed("modificationTime", "modification_time")
        .select("path", F.col("modification_time").cast("timestamp_ntz").alias("modification_time"), "length", "content")
    )
    if files.isEmpty():
        raise FileNotFoundError(f"no .xml file under {landing_path}")
    return files


def _numbered_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    reader = spark.read.schema(schema).option("header", "true").option("multiLine", "true").option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    rows = reader.csv(path).withColumn("source_file", F.input_file_name())
    # Within one file (one task) the generated id grows with the row order.
    rows = rows.withColumn("_seq", F.monotonically_increasing_id())
    order = Window.partitionBy("source_file").orderBy("_seq")
    return rows.withColumn("line_no", F.row_number().over(order).cast("long")).drop("_seq")


def read_key_lists(spark: SparkSession, path: str, key_column: str = "CHAVE ACESSO") -> DataFrame:
    """Key-list CSV files -> (line_no, list_file, chave_acesso), keys read as text."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    if key_column not in raw.columns:
        raise KeyError(f"key list has no column {key_column!r}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in raw.columns])
    rows = _numbered_csv(spark, path, schema, ignoreLeadingWhiteSpace="true")
    return rows.select("line_no", F.col("source_file").alias("list_file"), F.col(f"`{key_column}`").alias("chave_acesso"))


KNOWLEDGE_SCHEMA = T.StructType(
    [
        T.StructField("id_error", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("id_regra", T.LongType()),
        T.StructField("causa_raiz", T.StringType()),
        T.StructField("correcao", T.StringType()),
    ]
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id_error", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("id_regra", T.LongType()),
    ]
)


def read_knowledge_base(spark: SparkSession, path: str) -> DataFrame:
    """The ``;``-separated curated answers, with their file position as line_no."""
    rows = _numbered_csv(spark, path, KNOWLEDGE_SCHEMA, sep=";")
    return rows.select("line_no", "id_error", "description", "id_regra", "causa_raiz", "correcao")


def read_error_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).option("header", "true").option("escape", '"').csv(path)


def latest_snapshot_file(spark: SparkSession, folder: str) -> str | None:
    """The most recently created ``base_refinada_*.csv`` under a folder (None when none).

    Only file metadata is read; the choice is one aggregate row.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime")
    )
    candidates = listing.filter(F.col("path").contains("base_refinada_") & F.col("path").endswith(".csv"))
    best = candidates.agg(F.max(F.struct("modificationTime", "path")).alias("b")).first()["b"]
    return None if best is None else best["path"]
