"""Web archives: write pages as WARC records and read archives in splits.

Each record is a gzip member of its own, as archives on the web are
stored. A reading task gets a byte range, looks for the gzip magic in it,
accepts a candidate only if it decodes to a WARC header, and owns the
records that start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake.functions.shipping import ship_by_value
from dfelake.llm.common import saved
from dfelake.session import run_folder

MAGIC = b"\x1f\x8b\x08"
#: Bytes of a file held at a time, and of those the bytes given to the decoder at once.
_READ, _PACKED = 1 << 20, 1 << 14
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = (
    "archive string, offset long, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary, damaged boolean"
)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record(record_id: str, url: str, digest: str, size: int, refers_to: str | None, payload: bytes) -> bytes:
    """One gzip member that holds one record. A revisit has no payload of its own."""
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(size),
        "Content-Length": str(len(payload)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass")) + packer.compress(payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to new archives in the shared folder.

    Of the pages whose payloads are equal and have ``min_revisit_bytes`` or
    more, the one with the smallest page_id is stored in full and the
    others only refer to it. NULL html is an empty payload. Returns
    ``archive`` (path) and ``bytes``, one row per file. A task that runs
    twice writes two files, of which only one is returned. No page gives no
    file.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), html.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    firsts = rows.groupBy("digest", "size").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    # Only groups of two or more matter, and a page is looked up by its id.
    copies = rows.select("page_id", "digest", "size").join(firsts.where("n > 1"), ["digest", "size"])
    copies = copies.where((F.col("size") >= min_revisit_bytes) & (F.col("page_id") != F.col("first_id")))
    copies = copies.select("page_id", F.col("first_id").cast("string").alias("refers_to")).distinct()
    folder = run_folder(spark, "warc")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, written, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for frame in frames:
            for page_id, url, payload, refers_to in frame.itertuples(index=False, name=None):
                if out is None:
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(name, compression=None)
                payload = bytes(payload)
                held = b"" if refers_to is not None else payload
                written += out.write(_record(page_id, url, payload_digest(payload), len(payload), refers_to, held))
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [path], "bytes": [written]})

    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id")
    joined = rows.join(copies, "page_id", "left").select(page_id, "url", "payload", "refers_to")
    return saved(joined.mapInPandas(write, "archive string, bytes long"), "archives")


class _Blocks:
    """An open file of which one block is held, so that neighbouring records need no further read."""

    def __init__(self, source):
        self.source, self.start, self.held = source, 0, b""

    def bytes_at(self, at: int, least: int, most: int) -> bytes:
        """``least`` to ``most`` bytes from ``at`` on; fewer at the file's end."""
        if not 0 <= at - self.start <= len(self.held) - least:
            self.source.seek(at)
            self.start, self.held = at, self.source.read(_READ)
        return self.held[at - self.start : at - self.start + most]

    def next_magic(self, at: int, end: int) -> int | None:
        """Where the next gzip magic starts between ``at`` and ``end`` - 1."""
        while at < end and len(self.bytes_at(at, len(MAGIC), len(MAGIC))) == len(MAGIC):
            found = self.held.find(MAGIC, at - self.start)
            if found >= 0:
                return self.start + found if self.start + found < end else None
            at = self.start + len(self.held) - len(MAGIC) + 1
        return None


class _Member:
    """Decodes the gzip member that starts at ``offset``, a piece at a time."""

    def __init__(self, blocks: _Blocks, offset: int):
        self.blocks, self.at, self.unpacker = blocks, offset, zlib.decompressobj(31)

    def read(self, most: int = _READ) -> bytes:
        """The next decoded piece of up to ``most`` bytes; empty at the member's end."""
        while not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail
            if not packed:
                packed = self.blocks.bytes_at(self.at, 1, _PACKED)
                self.at += len(packed)
                if not packed:
                    raise EOFError("the archive ends inside a record")
            if piece := self.unpacker.decompress(packed, most):
                return piece
        return b""

    def end(self) -> int:
        return self.at - len(self.unpacker.unused_data)


def _read_header(member: _Member, most: int) -> tuple[list[str], bytes] | None:
    """The header lines of a record and what was decoded behind them; None if they can't be read."""
    held = b""
    try:
        while b"\r\n\r\n" not in held:
            piece = member.read(most)
            if not piece or not (held + piece)[:5] == b"WARC/"[: len(held + piece)]:
                return None
            held += piece
        head, _, rest = held.partition(b"\r\n\r\n")
        return head.decode("utf-8", "surrogatepass").split("\r\n")[1:], rest
    except (zlib.error, EOFError, UnicodeDecodeError):
        return None


def _read_record(blocks: _Blocks, offset: int) -> tuple[dict[str, str], bytes | None, int] | None:
    """Header fields, content and end of the record at ``offset``; None if no record starts there.

    The content is None if the record is damaged behind its header.
    """
    # Byte by byte the decoder gets through the header before it meets a fault close behind.
    for most in (_READ, 1):
        member = _Member(blocks, offset)
        if header := _read_header(member, most):
            break
    else:
        return None
    lines, rest = header
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    try:
        parts, size = [rest], int(fields["content-length"])
        while piece := member.read():
            parts.append(piece)
        content = b"".join(parts)[:size]
        if len(content) == size:
            return fields, content, member.end()
    except (zlib.error, EOFError, KeyError, ValueError):
        pass
    return fields, None, offset + 1


def records_in_range(source, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes | None]]:
    """The records whose first byte lies in ``start`` to ``end`` - 1; the content of a damaged one is None."""
    blocks, at = _Blocks(source), start
    while (found := blocks.next_magic(at, end)) is not None:
        record = _read_record(blocks, found)
        if record is None:
            at = found + 1
            continue
        yield found, record[0], record[1]
        at = record[2]


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the records of the files in ``archives`` (archive, bytes), several tasks to a large file.

    Returns one row per record: ``archive``, ``offset``, ``record_id``,
    ``record_type``, ``target_uri``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (of the full payload, also for a revisit),
    ``payload`` (NULL for a revisit) and ``damaged``. A damaged record has what
    its header says and no payload. Bytes without a readable header are
    passed over. Memory per task holds one record at a time.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = archives.select("archive", "bytes", starts.alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("start") + split_bytes, "bytes"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start, end in frame[["archive", "start", "end"]].itertuples(index=False, name=None):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows, held = [], 0
                    for offset, fields, content in records_in_range(source, start, end):
                        rows.append(_row(path, offset, fields, content))
                        held += len(content or b"")
                        if held > _READ * 8 or len(rows) >= 5000:
                            yield pd.DataFrame(rows, columns=_NAMES)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=_NAMES)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts, "archive", "start").mapInPandas(read, _RECORDS)


_NAMES = [part.split()[0] for part in _RECORDS.split(", ")]


def _number(field: str | None) -> int | None:
    return int(field) if field and field.isdecimal() else None


def _row(path: str, offset: int, fields: dict[str, str], content: bytes | None) -> tuple:
    def bare(name: str) -> str | None:
        return fields[name].strip("<>").removeprefix("urn:page:") if name in fields else None

    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    size = _number(fields.get("warc-payload-length"))
    if content is not None:
        digest, size = digest or payload_digest(content), len(content) if size is None else size
    return (
        path, offset, bare("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
        bare("warc-refers-to"), digest, size, None if revisit else content, content is None,
    )


ship_by_value(sys.modules[__name__])
