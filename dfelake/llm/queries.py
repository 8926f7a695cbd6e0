"""Corpus queries: each applies one operator to whole tables and takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake.llm.common import ascii_lower, whole_text
from dfelake.llm.exact_dedup import exact_copies
from dfelake.llm.line_dedup import without_repeated_lines
from dfelake.llm.lm_scores import document_scores
from dfelake.llm.mixing import mixed_to_targets
from dfelake.llm.packing import packed, token_pieces
from dfelake.llm.quality import with_quality
from dfelake.llm.resampling import resampled
from dfelake.llm.sharding import interleaved_shards
from dfelake.llm.simhash import near_copies
from dfelake.llm.subwords import decoded, encoded, read_vocabulary
from dfelake.llm.warc import read_archives, write_archives
from dfelake.sources.tables import read_table

SHARDS = 8
SHINGLE_WORDS = 3
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
SEQUENCE_TOKENS = 2048
RESAMPLED_PERCENT = 10


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts, with the digest of every text."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(ascii_lower(whole_text()), 256))
    found = exact_copies(docs, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    found = near_copies(read_table(spark, folder, "documents"), SHINGLE_WORDS)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight training shards of equal row counts that all hold the same mixture of sources."""
    text = whole_text()
    docs = read_table(spark, folder, "documents").withColumns(
        {
            "size": (F.octet_length(text) + 1).cast("long"),
            "text_crc32": F.crc32(text.cast("binary")),
        }
    )
    carried = ["size", "text_crc32"]
    found = interleaved_shards(docs, SHARDS, carry=carried)
    return found.select(
        "doc_id",
        *carried,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the crawled pages as web archives, then list the records found in them."""
    archives = write_archives(read_table(spark, folder, "pages"))
    records = read_archives(spark, archives)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that an earlier document or line already has."""
    found = without_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "text", "removed_lines")


def documents_mixed_to_targets(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages meet their target shares of tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = mixed_to_targets(docs, read_table(spark, folder, "labels"), LANGUAGE_SHARES, least_rate=1.0)
    return found.select("doc_id", "lang", "domain_shares", "tokens", "rate", "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    found = with_quality(docs, read_table(spark, folder, "labels"))
    return found.select("doc_id", "lang", "words", "perplexity", "limit", "kept")


def piece_vocabulary(spark: SparkSession, path: str | None = None) -> bytes:
    """The SentencePiece vocabulary at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(spark, path or f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    vocabulary = piece_vocabulary(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decoded(encoded(docs, vocabulary), vocabulary)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return found.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("restored"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents, by their id, is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    found = document_scores(docs, ~held_out, piece_vocabulary(spark))
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def word_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the lower-casing one in the folder that TOKENIZER_DIR names."""
    path = path or f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return bytes(spark.read.format("binaryFile").load(path).select("content").first().content).decode()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in as few training sequences as possible."""
    pieces = token_pieces(read_table(spark, folder, "documents"), word_tokenizer(spark), SEQUENCE_TOKENS)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(checked, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def documents_like_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn in favour of those whose words resemble the benchmark texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampled(docs, target, RESAMPLED_PERCENT)
