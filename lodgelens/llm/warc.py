"""Read and write web archives (WARC 1.1, ISO 28500).

Reads and writes use Spark's built-in file formats, so they work on any filesystem Spark supports,
and an archive becomes visible only after the task that wrote it has succeeded.
"""

from __future__ import annotations

import datetime
import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lodgelens.filesystem import change_suffix
from lodgelens.llm.expressions import let
from lodgelens.llm.storage import shuffle_cleanup, store
from lodgelens.operators.joins import salted_join, repartition_if_small

_MAGIC, _VERSION, _CRLF = "WARC/", "1.1", "\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabet used by ``conv``, followed by the RFC 4648 alphabet.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_BATCH_BYTES = 8 * 2**20
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "header": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "complete": pa.bool_(),
    }
)


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""

    def to_base32(digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        return F.translate(
            F.concat(*(F.lpad(part, 8, "0") for part in chunks)), *_BASE32_ALPHABETS
        )

    return let(F.sha1(payload), to_base32)


def named_field(fields: Column | str, name: str) -> Column:
    """Return the value of the first ``name: value`` line in a header or metadata block, or null."""
    return F.get(_named_fields(fields, name), 0)


def write_archives(
    pages: DataFrame, folder: str, fetched_at: datetime.datetime
) -> None:
    """Write each page's request, response and metadata to ``.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Payloads are deduplicated:
    the smallest ``page_id`` gets the response record, and the others get revisit records. The
    metadata record contains the ``page-id``. A null ``url`` becomes ``about:blank``, and whitespace
    in URLs is percent-encoded. Rows with a null ``page_id`` are dropped, and duplicate rows produce
    records with the same IDs.
    """
    uri = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    fetches = repartition_if_small(
        pages.where(F.col("page_id").isNotNull()).select(
            "page_id", uri.alias("uri"), payload.alias("payload")
        )
    ).withColumn("digest", payload_digest("payload"))

    keys = store(fetches.drop("payload").distinct())
    originals = store(
        keys.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "uri")).alias("original"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
    )
    is_revisit = F.col("original.page_id") < F.col("page_id")
    revisits = salted_join(
        keys, originals, ["digest"], condition=is_revisit, key_counts=originals
    )
    date = fetched_at.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = (
        fetches.join(store(revisits), keys.columns, "left")
        .select(*_build_fetch_records(date))
        .mapInArrow(_compress, "members binary")
    )
    # The text writer appends a NUL separator to each row, restoring the byte ``_compress`` strips.
    with shuffle_cleanup(pages.sparkSession):
        members.selectExpr("string(members)").write.text(
            folder, compression="none", lineSep="\0"
        )
    change_suffix(pages.sparkSession, folder, ".txt", ".warc.gz")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in a folder, returning one row per record.

    Each row has the ``archive`` path, the full ``header``, ``record_id``, ``type``, ``date``,
    ``target_uri``, ``concurrent_to`` (an array), ``refers_to`` and ``stated_digest``. The content
    block is split into ``http_head`` (HTTP messages only) and ``payload``. If a record is truncated
    or has no Content-Length, ``complete`` is false and parsing resumes at the next record.
    Compressed archives are streamed regardless of size; uncompressed ones are loaded into memory.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    archive = F.col("_metadata.file_path").alias("archive")
    chunks = reader.text(folder, lineSep=_MAGIC, pathGlobFilter="*.warc.gz")
    whole_files = reader.load(folder, "binaryFile", pathGlobFilter="*.warc")
    return (
        chunks.select(archive, F.col("value").cast("binary").alias("piece"))
        .union(whole_files.select(archive, "content"))
        .mapInArrow(_parse_archives, from_arrow_schema(_RAW_RECORD_SCHEMA))
        .select(
            named_field("header", "WARC-Record-ID").alias("record_id"),
            F.lower(named_field("header", "WARC-Type")).alias("type"),
            named_field("header", "WARC-Date").try_cast("timestamp").alias("date"),
            named_field("header", "WARC-Target-URI").alias("target_uri"),
            _named_fields("header", "WARC-Concurrent-To").alias("concurrent_to"),
            named_field("header", "WARC-Refers-To").alias("refers_to"),
            named_field("header", "WARC-Payload-Digest").alias("stated_digest"),
            "*",
        )
    )


def _named_fields(fields: Column | str, name: str) -> Column:
    return F.regexp_extract_all(
        fields, F.lit(rf"(?dim)^{re.escape(name)}:[ \t]*([^\r\n]*)"), 1
    )


def _build_fetch_records(date: str) -> list[Column]:
    def record_id(kind: str, prefix: str = "") -> Column:
        md5 = F.md5(
            F.concat_ws(
                " ", f"{prefix}page_id", f"{prefix}uri", "digest", F.lit(date + kind)
            )
        )
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(md5, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def build_record(
        kind: str, fields: Mapping[str, Column | str], block: Column
    ) -> Column:
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id(kind),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("uri"),
            **fields,
            "Content-Length": F.octet_length(block).cast("string"),
        }
        return _concat_bytes(_message_head(_MAGIC + _VERSION, fields), block, _CRLF * 2)

    uri_pattern = r"://([^/?#]*)/?([^#]*)"
    host, target = (F.regexp_extract("uri", uri_pattern, group) for group in (1, 2))
    request_head = _message_head(
        _concat_bytes("GET /", target, " HTTP/1.1"), {"Host": host}
    )
    response_head = _message_head(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload").cast("string"),
        },
    )
    response_fields = {
        "WARC-Concurrent-To": record_id("request"),
        "WARC-Payload-Digest": _concat_bytes("sha1:", F.col("digest")),
        "Content-Type": "application/http; msgtype=response",
    }
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id("response", "original."),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": date,
    }
    is_new = F.col("original").isNull()
    metadata_fields = {
        "WARC-Concurrent-To": F.when(is_new, record_id("response")).otherwise(
            record_id("revisit")
        ),
        "Content-Type": "application/warc-fields",
    }
    request = build_record(
        "request", {"Content-Type": "application/http; msgtype=request"}, request_head
    )
    response = build_record(
        "response", response_fields, _concat_bytes(response_head, F.col("payload"))
    )
    revisit = build_record("revisit", response_fields | revisit_fields, response_head)
    metadata = build_record(
        "metadata",
        metadata_fields,
        _concat_bytes("page-id: ", F.expr("string(page_id)"), _CRLF),
    )
    return [
        request.alias("request"),
        F.when(is_new, response).otherwise(revisit).alias("response"),
        metadata.alias("metadata"),
    ]


def _message_head(
    start_line: Column | str, fields: Mapping[str, Column | str]
) -> Column:
    lines = (
        part for name, value in fields.items() for part in (f"{name}: ", value, _CRLF)
    )
    return _concat_bytes(start_line, _CRLF, *lines, _CRLF)


def _concat_bytes(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part).cast("binary") for part in parts))


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member, concatenate them per row and strip the last byte.

    That byte is always zero: it is the most significant byte of the size field of the last member,
    the small metadata record.
    """
    for batch in batches:
        fetches = zip(*(column.to_pylist() for column in batch.columns))
        members = [
            b"".join(gzip.compress(record, 6, mtime=0) for record in records)[:-1]
            for records in fetches
        ]
        yield pa.record_batch({"members": pa.array(members, pa.binary())})


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse archive chunks into record batches. The chunks must arrive in order."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    records, batch_bytes = [], 0
    for archive, chunks in groupby(rows, itemgetter(0)):
        stream = io.BufferedReader(_ArchiveStream(map(itemgetter(1), chunks)))
        for header, http_head, payload, complete in _parse_records(stream):
            records.append((archive, header, http_head, payload, complete))
            batch_bytes += len(header) + len(payload)
            if batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*records)), schema=_RAW_RECORD_SCHEMA)
                records, batch_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=_RAW_RECORD_SCHEMA)


def _parse_records(
    stream: io.BufferedReader,
) -> Iterator[tuple[str, str | None, bytes, bool]]:
    for line in stream:
        if not line.startswith(_MAGIC.encode()):
            continue
        header = b"".join(takewhile(bytes.strip, stream)).decode(errors="replace")
        header = re.sub(r"\r?\n[ \t]+", " ", header)
        length = re.search(r"(?im)^content-length:[ \t]*(\d{1,10})\s*$", header)
        payload = stream.read(int(length[1])) if length else b""
        complete = bool(length) and len(payload) == int(length[1])
        http_head = None
        if re.search(r"(?im)^content-type:[ \t]*application/http", header):
            head, _, payload = payload.partition(b"\r\n\r\n")
            http_head = head.decode(errors="replace")
        yield header, http_head, payload, complete


class _ArchiveStream(io.RawIOBase):
    """Byte stream that reassembles an archive from the chunks Spark split on ``_MAGIC``."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not (n_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is not None:
                self._current = io.BytesIO(_MAGIC.encode() + chunk)
                return self._current.readinto(buffer)
        return n_read
