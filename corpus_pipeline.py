"""Turn raw documents into encoded training text.

``STAGES`` are applied in order. Each takes ``(spark, docs, sf_dir)``,
``docs`` being what the stage before it kept, and returns a DataFrame; all
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake.llm.common import growing, saved
from dfelake.llm.line_dedup import without_repeated_lines
from dfelake.llm.mixing import mixed_to_targets
from dfelake.llm.quality import with_quality
from dfelake.llm.queries import LANGUAGE_SHARES, SHINGLE_WORDS, piece_vocabulary
from dfelake.llm.simhash import fingerprint_of, near_copies
from dfelake.llm.subwords import encoded
from dfelake.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like trusted text."""
    return with_quality(docs, read_table(spark, sf_dir, "labels")).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occurred before; a document that had nothing else goes, one that was blank stays."""
    found = without_repeated_lines(docs)
    left = found.where("removed_lines = 0 OR trim(text) != ''")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id, if any has one."""
    found = near_copies(docs, SHINGLE_WORDS)
    chosen = F.min(F.struct(F.isnull("doc_id"), "doc_id", "fingerprint")).alias("chosen")
    kept = found.groupBy("group").agg(chosen).select("chosen.doc_id", "chosen.fingerprint")
    rows = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = saved(kept.join(growing(rows), "doc_id", "left"), "kept")
    single = docs.join(growing(kept.where("rows = 1")), "doc_id", "left_semi")
    # Rows that share an id, or have none, are told apart by their fingerprints too.
    shared = kept.where("rows > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("id"), "fingerprint")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.join(growing(shared.select("id").distinct()), F.col("row.doc_id").eqNullSafe(F.col("id")), "left_semi")
    rows = rows.withColumn("print", fingerprint_of(F.col("row.text"), SHINGLE_WORDS))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("fingerprint"))
    rows = rows.join(growing(shared), same).dropDuplicates(["id", "fingerprint"])
    return single.unionByName(rows.select("row.*")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of the languages that are short of their share; none is dropped."""
    mixed = mixed_to_targets(docs, read_table(spark, sf_dir, "labels"), LANGUAGE_SHARES, least_rate=1.0)
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids."""
    return encoded(docs, piece_vocabulary(spark)).drop("text")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("mixing to targets", mix_languages),
    ("subword encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
