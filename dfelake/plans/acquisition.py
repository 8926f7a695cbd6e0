"""Acquisition queries over a folder of tables: each takes (spark, folder).

Tables: key_requests (line_no, list_file, chave_acesso), fetched_keys (the
ledger), fetch_responses (recorded replies of the document service, one per
request batch) and fiscal_documents (landed files).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dfelake import session
from dfelake.functions.columns import base_name
from dfelake.operators import acquire as Q
from dfelake.steps import exists, finished, once, replies_once
from dfelake.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def read_ledger_at(spark: SparkSession, path: str) -> DataFrame:
    """Ledger keys stored at ``path``, one folder per run; a missing ledger is empty, an unreadable one raises."""
    if not exists(spark, path):
        return spark.createDataFrame([], "access_key string")
    return spark.read.option("recursiveFileLookup", "true").parquet(path).select("access_key")


def requested(spark: SparkSession, folder: str) -> DataFrame:
    return Q.scan_access_keys(_t(spark, folder, "key_requests"))


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return Q.ledger_keys(_t(spark, folder, "fetched_keys"))


def members(spark: SparkSession, folder: str) -> DataFrame:
    return Q.explode_archives(_t(spark, folder, "fetch_responses"))


def scan_access_keys(spark: SparkSession, folder: str) -> DataFrame:
    return requested(spark, folder)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger(spark, folder)


def malformed_access_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.malformed_access_keys(_t(spark, folder, "key_requests"))


def pending_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.pending_keys(requested(spark, folder), ledger(spark, folder))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    return Q.assign_batches(pending_keys(spark, folder))


def explode_archives(spark: SparkSession, folder: str) -> DataFrame:
    return members(spark, folder).select("batch_id", "member", "file_name", "content")


def _stored_members(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The unpacked archives, written once for all that is read from them."""
    return once(spark, f"{root}/members", lambda: members(spark, folder))


def land_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Land the unpacked documents by file name in a new landing table and read it back."""
    root = session.run_folder(spark, "landing")
    return land(spark, _stored_members(spark, folder, root), f"{root}/documents")[0]


def land(spark: SparkSession, unpacked: DataFrame, landing_path: str) -> tuple[DataFrame, int]:
    """Write the winning document of each file name; returns the table and the count written."""
    counter = Observation("landed")
    docs = Q.land_documents(unpacked).observe(counter, F.count(F.lit(1)).alias("documents"))
    docs.write.mode("overwrite").parquet(landing_path)
    return spark.read.parquet(landing_path), int(counter.get["documents"])


def advance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Land the documents first, then add the new keys to a copy of the ledger."""
    root = session.run_folder(spark, "ledger")
    responses = _t(spark, folder, "fetch_responses")
    unpacked = _stored_members(spark, folder, root)
    land(spark, unpacked, f"{root}/landing")
    ledger_path = f"{root}/ledger"
    ledger(spark, folder).write.mode("overwrite").parquet(f"{ledger_path}/start")
    for turn in ("first", "again"):
        current = read_ledger_at(spark, ledger_path)
        new_keys = Q.advance_ledger(current, responses, unpacked).join(current, "access_key", "left_anti")
        new_keys.write.parquet(f"{ledger_path}/{turn}")
    return read_ledger_at(spark, ledger_path).distinct()


def keys_without_document(spark: SparkSession, folder: str) -> DataFrame:
    return Q.keys_without_document(_t(spark, folder, "fetch_responses"), members(spark, folder))


def acquisition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.acquisition_stats(_t(spark, folder, "fetch_responses"), members(spark, folder))


def key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    keys = requested(spark, folder)
    names = _t(spark, folder, "fiscal_documents").select(base_name(F.col("path")).alias("base_name"))
    distinct_keys = keys.select("access_key").distinct()
    shapes = distinct_keys.select(
        F.length("access_key").alias("n"), F.col("access_key").rlike(r"^[0-9]+$").alias("digits")
    ).distinct().collect()
    landed = Q.keys_in_names(
        distinct_keys,
        names,
        lengths=sorted({r["n"] for r in shapes if not r["digits"]}),
        digit_lengths=sorted({r["n"] for r in shapes if r["digits"]}),
    )
    return Q.key_reconciliation(keys, ledger(spark, folder), landed)


def resume_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    new_ledger = Q.advance_ledger(ledger(spark, folder), _t(spark, folder, "fetch_responses"), members(spark, folder))
    return Q.pending_keys(requested(spark, folder), new_ledger)



def acquire_documents(
    spark: SparkSession,
    key_requests: DataFrame,
    ledger_path: str,
    landing_path: str,
    fetch: Callable[[DataFrame], DataFrame],
    run_root: str,
    run: str,
    batch_size: int = Q.BATCH_SIZE,
    batches_at_once: int = 8,
) -> DataFrame:
    """One acquisition run: fetch what the ledger lacks, land it, then add its keys to the ledger.

    ``fetch`` turns rows of ``batch_id`` and ``batch_keys`` into replies, as
    ``fetch_batches`` with a transport does. ``run`` names the run below
    ``landing_path`` and ``ledger_path``; ``run_root`` keeps its steps. When
    a stopped run is started again with the same names, it goes on where it
    stopped: replies that are stored are not asked for again, archives are
    unpacked once, and no key enters the ledger before its batch has landed.
    Failed batches stay pending for the next run.

    Returns the run's one-row statistics.
    """
    requested_keys = Q.scan_access_keys(key_requests)
    known = Q.held_keys(read_ledger_at(spark, ledger_path), requested_keys)
    pending = Q.pending_keys(requested_keys, known)
    batches = once(spark, f"{run_root}/batches", lambda: Q.batch_requests(Q.assign_batches(pending, batch_size)))
    replies = replies_once(batches, "batch_id", fetch, f"{run_root}/replies", batches_at_once)
    unpacked = once(spark, f"{run_root}/members", lambda: Q.explode_archives(replies))
    once(spark, f"{landing_path}/{run}", lambda: Q.land_documents(unpacked))

    def new_keys() -> DataFrame:
        keys = Q.batch_keys_of(replies, Q.landed_batches(unpacked)).select("access_key").distinct()
        return keys.join(known, "access_key", "left_anti")

    if not finished(spark, f"{ledger_path}/{run}"):
        keys = once(spark, f"{run_root}/keys", new_keys)
        once(spark, f"{ledger_path}/{run}", lambda: keys)
    return Q.acquisition_stats(replies, unpacked)


# SQL stating each query's expected result (DuckDB, tables registered as views under their names).

_CLEAN_REQUESTS = r"""
    SELECT line_no, list_file,
           nullif(regexp_replace(regexp_replace(chave_acesso, '^\s+', ''), '^"+|"+$', '', 'g'), '') AS access_key
    FROM key_requests
"""
_CLEAN_LEDGER = r"""
    SELECT DISTINCT nullif(regexp_replace(chave_acesso, '^"+|"+$', '', 'g'), '') AS access_key
    FROM fetched_keys
"""

SCAN_ACCESS_KEYS_SQL = f"""
SELECT line_no, list_file, access_key FROM ({_CLEAN_REQUESTS}) WHERE access_key IS NOT NULL
"""

READ_LEDGER_SQL = f"""
SELECT access_key FROM ({_CLEAN_LEDGER}) WHERE access_key IS NOT NULL
"""

PENDING_KEYS_SQL = f"""
WITH req AS ({_CLEAN_REQUESTS}), led AS ({_CLEAN_LEDGER})
SELECT r.line_no, r.list_file, r.access_key
FROM req r
WHERE r.access_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM led l WHERE l.access_key = r.access_key)
"""

ASSIGN_BATCHES_SQL = f"""
WITH pending AS ({PENDING_KEYS_SQL}),
     numbered AS (SELECT line_no, access_key, row_number() OVER (ORDER BY line_no) - 1 AS p FROM pending)
SELECT line_no, access_key, CAST(p // 500 + 1 AS INTEGER) AS batch_no, CAST(p % 500 + 1 AS INTEGER) AS slot
FROM numbered
"""

MALFORMED_ACCESS_KEYS_SQL = r"""
WITH c AS (
    SELECT line_no, list_file, chave_acesso AS raw,
           nullif(regexp_replace(regexp_replace(chave_acesso, '^\s+', ''), '^"+|"+$', '', 'g'), '') AS access_key
    FROM key_requests
)
SELECT line_no, list_file, raw, access_key,
       CASE WHEN access_key IS NULL THEN 'missing' ELSE 'not_44_digits' END AS reason
FROM c
WHERE access_key IS NULL OR NOT regexp_full_match(access_key, '[0-9]{44}')
"""
