"""Acquisition: requested access keys -> fetch batches -> unpacked XML -> ledger.

The ledger holds keys already fetched. A batch that landed at least one XML
member marks all its keys as fetched; failed batches stay pending, so a
rerun resumes where the last one stopped.
"""

from __future__ import annotations

import datetime as dt
import io
import sys
import time
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dfelake.functions.columns import ACCESS_KEY_PATTERN
from dfelake.functions.ordering import global_position
from dfelake.functions.shipping import ship_by_value

BATCH_SIZE = 500
#: So many superseded archive members (two numbers each) are broadcast; more are joined by a shuffle.
FEW_MEMBERS = 1_000_000
#: So many requested keys (44 characters each) are broadcast.
FEW_KEYS = 1_000_000

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("member_pos", T.IntegerType()),
        T.StructField("member", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)
FETCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("batch_keys", T.ArrayType(T.StringType())),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("archive", T.BinaryType()),
        T.StructField("error", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)


# ------------------------------------------------------------ keys


def clean_requested_key(cell: Column) -> Column:
    """Leading white space removed, then double quotes at either end; NULL when empty."""
    no_lead = F.regexp_replace(cell, r"^\s+", "")
    cleaned = F.regexp_replace(no_lead, r'\A"+|"+\z', "")
    return F.when(cleaned != "", cleaned)


def clean_ledger_key(cell: Column) -> Column:
    """Double quotes at either end removed, nothing else; NULL when empty."""
    cleaned = F.regexp_replace(cell, r'\A"+|"+\z', "")
    return F.when(cleaned != "", cleaned)


def scan_access_keys(requests: DataFrame, key_column: str = "chave_acesso") -> DataFrame:
    if key_column not in requests.columns:
        raise KeyError(f"key list has no column {key_column!r}")
    cleaned = requests.select("line_no", "list_file", clean_requested_key(F.col(key_column)).alias("access_key"))
    return cleaned.filter(F.col("access_key").isNotNull())


def ledger_keys(ledger: DataFrame, key_column: str = "chave_acesso") -> DataFrame:
    keys = ledger.select(clean_ledger_key(F.col(key_column)).alias("access_key"))
    return keys.filter(F.col("access_key").isNotNull()).distinct()


def malformed_access_keys(requests: DataFrame, key_column: str = "chave_acesso") -> DataFrame:
    key = clean_requested_key(F.col(key_column))
    rows = requests.select("line_no", "list_file", F.col(key_column).alias("raw"), key.alias("access_key"))
    reason = F.when(F.col("access_key").isNull(), F.lit("missing")).when(
        ~F.col("access_key").rlike(ACCESS_KEY_PATTERN), F.lit("not_44_digits")
    )
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def pending_keys(requested: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requested rows whose key the ledger does not hold (byte for byte)."""
    return requested.join(ledger, "access_key", "left_anti").select("line_no", "list_file", "access_key")


def held_keys(ledger: DataFrame, requested: DataFrame) -> DataFrame:
    """The ledger's keys that are among the requested ones.

    The ledger grows with every run and the requests do not, so the requests
    are sent to the ledger, which is read where it lies.
    """
    wanted = requested.select("access_key").distinct()
    if wanted.count() <= FEW_KEYS:
        wanted = F.broadcast(wanted)
    return ledger.join(wanted, "access_key", "left_semi").distinct()


def assign_batches(pending: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches of ``size`` in line_no order, numbered from 1."""
    positioned = global_position(pending, [F.col("line_no")], name="_p")
    p = F.col("_p") - 1
    return positioned.select(
        "line_no",
        "access_key",
        (F.floor(p / size) + 1).cast("int").alias("batch_no"),
        (p % size + 1).cast("int").alias("slot"),
    )


def batch_requests(assigned: DataFrame) -> DataFrame:
    """One row per batch: its keys in slot order (at most ``BATCH_SIZE``)."""
    grouped = assigned.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.struct("slot", "access_key"))).alias("_k")
    )
    return grouped.select(
        F.col("batch_no").cast("long").alias("batch_id"),
        F.transform("_k", lambda s: s["access_key"]).alias("batch_keys"),
    )


# ------------------------------------------------------------ fetching


Transport = Callable[[list[str]], tuple[int | None, bytes | None, str | None]]


def fetch_batches(
    batches: DataFrame,
    transport_factory: Callable[[], Transport],
    concurrency: int,
    retries: int = 0,
    backoff_seconds: float = 5.0,
) -> DataFrame:
    """Send each batch's keys to the document service through an injected transport.

    ``transport_factory`` is called once per task and returns a callable
    ``keys -> (http_status, archive, error)``; a non-200 status or an
    exception becomes an error value, never a task failure. A failed call
    (exception, 429 or 5xx) is retried up to ``retries`` times with a
    doubling backoff. ``concurrency`` caps simultaneous requests through the
    partition count. The result should be written once and read back: a
    re-executed task would fetch again.
    """

    def run(batches_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = transport_factory()
        for rb in batches_iter:
            out = {f.name: [] for f in FETCH_SCHEMA.fields}
            for batch_id, keys in zip(rb.column("batch_id").to_pylist(), rb.column("batch_keys").to_pylist()):
                started = time.monotonic()
                requested_at = _now_naive()
                for attempt in range(retries + 1):
                    try:
                        status, archive, error = send(keys)
                    except Exception as exc:  # the service's failure is data, not a task failure
                        status, archive, error = None, None, str(exc)
                    if not _retryable(status) or attempt == retries:
                        break
                    time.sleep(backoff_seconds * 2**attempt)
                if status is not None and status != 200:
                    archive, error = None, error or f"HTTP {status}"
                out["batch_id"].append(batch_id)
                out["requested_at"].append(requested_at)
                out["batch_keys"].append(keys)
                out["http_status"].append(status)
                out["archive"].append(archive if status == 200 else None)
                out["error"].append(None if status == 200 else error)
                out["seconds"].append(time.monotonic() - started)
            yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema(FETCH_SCHEMA))

    return batches.repartitionByRange(concurrency, "batch_id").mapInArrow(run, FETCH_SCHEMA)


def _retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def _now_naive() -> dt.datetime:
    return dt.datetime.now()


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.BinaryType: pa.binary(), T.DoubleType: pa.float64(), T.TimestampNTZType: pa.timestamp("us"),
    }
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            fields.append(pa.field(f.name, pa.list_(pa.string())))
        else:
            fields.append(pa.field(f.name, mapping[type(f.dataType)]))
    return pa.schema(fields)


# ------------------------------------------------------------ unpacking


def unpack_archive(batch_id: int, archive: bytes | None) -> list[tuple]:
    """XML members of one ZIP: files (not directories), non-empty, name ending .xml (any case)."""
    if archive is None:
        return []
    try:
        zf = zipfile.ZipFile(io.BytesIO(archive))
        infos = zf.infolist()
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return []
    rows = []
    for pos, info in enumerate(infos):
        name = info.filename
        if info.is_dir() or info.file_size == 0 or not name.lower().endswith(".xml"):
            continue
        try:
            content = zf.read(info)
        except Exception:  # one unreadable member does not stop the others
            continue
        if not content:
            continue
        rows.append((batch_id, pos, name, name.rsplit("/", 1)[-1], content))
    return rows


def explode_archives(responses: DataFrame) -> DataFrame:
    """One row per XML member of every fetched archive (batch_id, member_pos, member, file_name, content)."""
    arrow_schema = _arrow_schema(MEMBER_SCHEMA)

    def run(batches_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches_iter:
            # One archive at a time leaves Arrow's memory.
            for batch_id, archive in zip(rb.column("batch_id"), rb.column("archive")):
                rows = unpack_archive(batch_id.as_py(), archive.as_py())
                if rows:
                    cols = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t.type) for c, t in zip(cols, arrow_schema)],
                                                     schema=arrow_schema)

    with_archive = responses.filter(F.col("archive").isNotNull()).select("batch_id", "archive")
    return with_archive.mapInArrow(run, MEMBER_SCHEMA)


def landed_batches(members: DataFrame) -> DataFrame:
    return members.select("batch_id").distinct()


def superseded_members(manifest: DataFrame) -> DataFrame:
    """Members whose name comes again in a later batch, or later in the same archive; contents are not read."""
    last = manifest.groupBy("file_name").agg(F.max(F.struct("batch_id", "member_pos")).alias("last"), F.count(F.lit(1)).alias("n"))
    again = manifest.join(last.where("n > 1"), "file_name")
    return again.where(F.struct("batch_id", "member_pos") < F.col("last")).select("batch_id", "member_pos")


def land_documents(members: DataFrame) -> DataFrame:
    """One row per file name: the member of the highest batch, later in its archive on a tie.

    ``members`` should be stored rows, so that archives are unpacked once.
    Names and places alone decide which members lose. As few do, contents
    stay where they are and are not shuffled.
    """
    lost = superseded_members(members.select("file_name", "batch_id", "member_pos"))
    if lost.count() <= FEW_MEMBERS:
        lost = F.broadcast(lost)
    return members.join(lost, ["batch_id", "member_pos"], "left_anti").select("file_name", "batch_id", "content")


def batch_keys_of(responses: DataFrame, batches: DataFrame) -> DataFrame:
    """Distinct non-null keys of the given batches: (batch_id, access_key)."""
    chosen = responses.join(batches, "batch_id", "left_semi")
    keys = chosen.select("batch_id", F.explode("batch_keys").alias("access_key"))
    return keys.filter(F.col("access_key").isNotNull()).distinct()


def advance_ledger(ledger: DataFrame, responses: DataFrame, members: DataFrame) -> DataFrame:
    """Old ledger keys plus every key of batches that landed at least one document."""
    fetched = batch_keys_of(responses, landed_batches(members)).select("access_key")
    return ledger.select("access_key").unionByName(fetched).distinct()


def keys_without_document(responses: DataFrame, members: DataFrame) -> DataFrame:
    keys = batch_keys_of(responses, landed_batches(members))
    ext = F.lower(F.substring(F.col("file_name"), -4, 4))
    stems = members.select(
        "batch_id",
        F.when(ext == ".xml", F.expr("substring(file_name, 1, length(file_name) - 4)")).alias("access_key"),
    ).filter(F.col("access_key").isNotNull())
    return keys.join(stems.distinct(), ["batch_id", "access_key"], "left_anti")


def acquisition_stats(responses: DataFrame, members: DataFrame) -> DataFrame:
    per_batch = members.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.length("content")).alias("bytes")
    )
    joined = responses.select("batch_id", "seconds").join(per_batch, "batch_id", "left")
    stats = joined.agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("docs") > 0).alias("good_batches"),
        F.count_if(F.col("docs").isNull()).alias("failed_batches"),
        F.coalesce(F.sum("docs"), F.lit(0)).cast("bigint").alias("documents"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("document_bytes"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).cast("double").alias("fetch_seconds"),
    )
    return stats.withColumn(
        "documents_per_second",
        F.when(F.col("fetch_seconds") != 0, F.col("documents") / F.col("fetch_seconds")),
    )


# ------------------------------------------------------------ reconciliation


def _windows(texts: DataFrame, column: str, n: int) -> DataFrame:
    """Every substring of length ``n`` of ``column`` (none when shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(column) - n + 1, F.lit(0)))
    exploded = texts.select(F.explode(starts).alias("_s"), column)
    return exploded.select(F.expr(f"substring({column}, _s, {n})").alias("access_key")).filter(
        F.length("access_key") == n
    )


def keys_in_names(keys: DataFrame, names: DataFrame, lengths: list[int], digit_lengths: list[int] | None = None) -> DataFrame:
    """Keys that occur inside some base name (substring, byte for byte).

    An equi-join on substrings. A key made only of ASCII digits can occur
    only inside a maximal run of digits of a name, so for those keys only
    windows inside digit runs are cut (one per name for a 44-digit run);
    other keys are matched against all substrings of their lengths. Rows
    per name are bounded by the name length times the distinct lengths.
    """
    digit_lengths = digit_lengths or []
    digit = F.col("access_key").rlike(r"^[0-9]+$")
    pieces = []
    runs = names.select(F.explode(F.regexp_extract_all("base_name", F.lit(r"([0-9]+)"), 1)).alias("run"))
    for n in digit_lengths:
        pieces.append(_windows(runs.filter(F.length("run") >= n), "run", n))
    for n in lengths:
        pieces.append(_windows(names, "base_name", n).filter(~digit))
    if not pieces:
        return keys.limit(0)
    union = pieces[0]
    for piece in pieces[1:]:
        union = union.unionByName(piece)
    return keys.join(union.distinct(), "access_key", "left_semi")


def key_reconciliation(requested: DataFrame, ledger: DataFrame, landed: DataFrame) -> DataFrame:
    """Per distinct requested key: requests, in_ledger, landed and a status."""
    per_key = requested.groupBy("access_key").agg(F.count(F.lit(1)).alias("requests"))
    in_ledger = ledger.select("access_key").distinct().withColumn("in_ledger", F.lit(True))
    found = landed.select("access_key").distinct().withColumn("landed", F.lit(True))
    out = per_key.join(in_ledger, "access_key", "left").join(found, "access_key", "left")
    out = out.select(
        "access_key",
        "requests",
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )
    status = F.when(F.col("landed"), "landed").when(F.col("in_ledger"), "fetched_no_file").otherwise("pending")
    return out.withColumn("status", status)


ship_by_value(sys.modules[__name__])
