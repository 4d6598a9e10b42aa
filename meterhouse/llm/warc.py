"""Write captured pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so it can be indexed by offset. All I/O goes through Spark's
writers and readers: any Hadoop file system works, and a failed task leaves no archive behind.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    regexp_replace,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.batches import slice_batches
from meterhouse.llm.frames import Workspace, broadcast_if_small
from meterhouse.llm.shipping import ship_package
from meterhouse.sources import storage

_SUFFIX = ".warc.gz"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 1
_READ_CHUNK_BYTES = 2**14
_BATCH_BYTES = 2**22

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 2**20,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url``, ``fetched_at`` (UTC) and ``html``.

    ``folder`` must not exist. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the lowest id becomes a response record and its duplicates become revisit records. Output
    rolls over to a new archive after ``archive_bytes``.

    Null html is written as an empty payload, a null timestamp as the Unix epoch, and a null URL as
    an empty target URI. Whitespace and control characters in URLs are percent-encoded. A page with
    no id is always a response, and duplicate rows give duplicate records. Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    fetched_at = expr(
        "ifnull(cast(fetched_at AS timestamp_ntz), timestamp_ntz'1970-01-01')"
    )
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("")).alias("url"),
        regexp_replace(fetched_at.cast("string"), "(.*) (.*)", "$1T$2Z").alias("date"),
        coalesce("html", lit("")).cast("binary").alias("text"),
    ).withColumn("sha1", unhex(F.sha1("text")))
    with Workspace(spark) as workspace:
        revisits = workspace.store(
            _find_revisits(workspace, captures, min_revisit_bytes)
        )
        revisits = broadcast_if_small(revisits, 160 + octet_length("original.url"))
        records = captures.join(revisits, ["page_id", "sha1"], "left").mapInArrow(
            partial(_build_gzip_members, archive_bytes), "part int, value binary"
        )
        # The line separator restores the trailing zero byte that _build_gzip_members stripped.
        lines = records.withColumn("value", col("value").cast("string"))
        lines.write.partitionBy("part").text(folder, compression="none", lineSep="\0")
    for partition in storage.list_folder(spark, folder):
        for file in (
            storage.list_folder(spark, partition.path) if partition.is_folder else ()
        ):
            file_system, source_path = storage.hadoop_path(spark, file.path)
            _, target_path = storage.hadoop_path(
                spark, file.path.removesuffix(".txt") + _SUFFIX
            )
            if not file_system.rename(source_path, target_path):
                raise OSError(f"Cannot give {file.path} its final name")


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the response and revisit records from all ``.warc.gz`` files under a folder.

    Columns: ``archive``, ``offset`` and ``length`` of the gzip member, ``record_id``,
    ``record_type``, ``page_id``, ``url``, ``fetched_at``, ``refers_to`` (the page id of a revisit's
    response), ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and, optionally, ``payload``.
    A revisit has the size and digest of the full payload, but a null payload. A truncated record
    or a digest mismatch raises an error.
    """
    ship_package(spark)
    schema = (
        _RECORDS_SCHEMA
        if with_payload
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )
    files = spark.read.format("binaryFile").load(
        storage.escape_glob(str(folder)),
        recursiveFileLookup=True,
        pathGlobFilter=f"*{_SUFFIX}",
    )
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return files.select("path", "content").mapInArrow(
        partial(_read_archive_files, schema), spark_schema
    )


def _find_revisits(
    workspace: Workspace, captures: DataFrame, min_bytes: int
) -> DataFrame:
    """Return ``page_id``, ``sha1`` and ``original`` per revisit, without shuffling payloads."""
    is_eligible = col("page_id").isNotNull() & (octet_length("text") >= min_bytes)
    digests = workspace.store(captures.where(is_eligible).drop("text"))
    originals = digests.groupBy("sha1").agg(
        F.min(struct("page_id", "url", "date")).alias("original"), count("*").alias("n")
    )
    return (
        digests.join(workspace.store(originals.where("n > 1")), "sha1")
        .where("page_id != original.page_id")
        .select("page_id", "sha1", "original")
        .distinct()
    )


def _build_gzip_members(
    archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for batch in slice_batches(batches, _BATCH_BYTES):
        part_ids, values = [], []
        for capture in batch.to_pylist():
            member = zlib.compress(
                _serialize_record(**capture), _COMPRESSION_LEVEL, _GZIP_WBITS
            )
            # The last byte (the size's high byte) must be zero; if not, append an empty member.
            if member[-1]:
                member += zlib.compress(b"", _COMPRESSION_LEVEL, _GZIP_WBITS)
            part_ids.append(bytes_written // archive_bytes)
            values.append(member[:-1])
            bytes_written += len(member)
        yield pa.record_batch(
            {"part": pa.array(part_ids, pa.int32()), "value": pa.array(values)}
        )


def _make_record_id(sha1: bytes, page_id: int | None, url: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {sha1.hex()}').urn}>"


def _escape_target_uri(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _serialize_record(
    page_id: int | None,
    url: str,
    date: str,
    text: bytes,
    sha1: bytes,
    original: dict | None,
) -> bytes:
    block = (
        _HTTP_HEADER_TEMPLATE % len(text) + _BLANK_LINE + (b"" if original else text)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(sha1, page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(sha1, **original),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def _read_archive_files(
    schema: pa.Schema, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, length, data in _decompress_members(
                memoryview(content.as_buffer())
            ):
                location = {"archive": path, "offset": offset, "length": length}
                rows += [location | capture for capture in _parse_captures(data)]
                buffered_bytes += len(data)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _decompress_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    position = 0
    while position < len(archive):
        offset = position
        output_chunks = []
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            chunk = archive[position : position + _READ_CHUNK_BYTES]
            if not chunk:
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            output_chunks.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield offset, position - offset, b"".join(output_chunks)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_captures(data: bytes) -> Iterator[dict]:
    position = 0
    while position < len(data):
        start = data.index(_BLANK_LINE, position) + len(_BLANK_LINE)
        fields = _parse_header_fields(data[position:start])
        end = start + int(fields["content-length"])
        if not data.startswith(b"WARC/", position) or not data.startswith(
            _BLANK_LINE, end
        ):
            raise ValueError(f"Record {fields.get('warc-record-id')} is malformed")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_capture(fields, data[start:end])
        position = end + len(_BLANK_LINE)


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_BLANK_LINE)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(
            _parse_header_fields(http_header).get("content-length")
        )
    else:
        expected_digest, size = digest, len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"Record {fields['warc-record-id']} does not match its digest"
            )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri") or None,
        "fetched_at": datetime.fromisoformat(fields["warc-date"].removesuffix("Z")),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest or None,
        "payload": payload,
    }


def _parse_optional_int(field: str | None) -> int | None:
    return int(field) if field else None
