"""Read and write WARC archives (ISO 28500) in chunks, so that no record has to fit in memory.

Each row holds one chunk of a record's payload: `record_id`, `chunk_no`, `is_last`, the record's
`warc_head` and `http_head`, and the chunk's `data`. Archives are streamed to and from these rows.
Executors access the files through pyarrow, so a folder may be on a shared mount, HDFS, S3 or GCS.
"""

import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha1
from itertools import chain, count
from math import inf
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import DataError, StorageError
from tollbook.functions.columns import with_columns, aliased_columns, quoted
from tollbook.llm.frames import attach, let
from tollbook.llm.workers import BLOCK_BYTES, arrow_schema, iter_slices
from tollbook.sources.files import Folder
from tollbook.sources.releases import Release, publishing
from tollbook.sources.scratch import materialize
from tollbook.sources.shipping import ship_package

CHUNK_BYTES = 1 << 16

_ARCHIVES_DIR = "archives"
_RECORD_END = b"\r\n\r\n"
_MAX_HEAD_BYTES = 1 << 26
_GZIP_LEVEL = 4
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "warc_head", "http_head", "data"]
_READ_SCHEMA = (
    "record_id STRING, chunk_no BIGINT, is_last BOOLEAN, warc_head STRING, http_head BINARY,"
    " data BINARY, payload_bytes BIGINT, payload_digest STRING, intact BOOLEAN"
)


class Chunk(NamedTuple):
    """A payload chunk read from an archive. Size and SHA-1 are cumulative, including this chunk.

    On the last chunk, `intact` indicates whether the payload matches the declared SHA-1, if any.
    """

    record_id: str | None
    chunk_no: int
    is_last: bool
    warc_head: str
    http_head: bytes
    data: bytes
    payload_bytes: int
    payload_digest: str
    intact: bool | None


def build_page_records(
    pages: DataFrame,
    revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Build one chunked WARC record per page, with the UTF-8 encoded `html` as its payload.

    Identical payloads of at least `revisit_bytes` are deduplicated: the largest `page_id` gets the
    response record, and the others get revisit records that reference it and have no payload. Null
    ids rank lowest, and rows tied for the largest id are all responses. Duplicate rows produce
    identical records.

    Null `html` is treated as empty, and a null URL is written as `about:blank`. In URLs, line
    breaks are percent-encoded and invalid UTF-8 bytes become U+FFFD. `fetched_at` defaults to now.
    Pages are never truncated, empty input produces no records, and extra columns are ignored.
    """
    records = pages.select(
        "page_id", "url", *aliased_columns(payload="binary(coalesce(html, ''))")
    )
    records = with_columns(records, digest="sha1(payload)", size="length(payload)")
    records = with_columns(
        records, record_id=_uuid5_urn_expr("to_json(struct(page_id, url, digest))")
    )
    originals = (
        records.filter(f"size >= {revisit_bytes}")
        .groupBy("digest")
        .agg(
            *aliased_columns(
                latest="max(struct(page_id, record_id))", copies="count(*)"
            )
        )
        .filter("copies > 1")
        .selectExpr(
            "digest", "latest.page_id AS original_page", "latest.record_id AS original"
        )
    )
    records = attach(records, originals, ["digest"], "left", "page_id, url")
    records = with_columns(
        records, original="IF(page_id <=> original_page, NULL, original)"
    )
    http_fields = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "size",
    }
    records = with_columns(
        records,
        payload="IF(original IS NULL, payload, X'')",
        http_head=f"binary({_header_expr('HTTP/1.1 200 OK', http_fields)})",
    )
    records = with_columns(
        records, warc_head=_page_header_expr(fetched_at or datetime.now(UTC))
    )
    data_expr = f"substring(whole, int(n * {chunk_bytes} + 1), {chunk_bytes})"
    chunks_expr = let(
        f"transform(sequence(0, last), n -> (n AS chunk_no, n = last AS is_last, {data_expr} AS data))",
        whole="payload",
        last=f"greatest(length(whole) - 1, 0) DIV {chunk_bytes}",
    )
    return records.selectExpr(
        "record_id", "warc_head", "http_head", f"inline({chunks_expr})"
    )


def write_archives(chunks: DataFrame, folder: str, archives: int | None = None) -> int:
    """Write `.warc.gz` files with one gzip member per record, and return the number of records.

    By default each partition becomes a file. This avoids a shuffle, but each record's chunks must
    be contiguous and ordered, as returned by `build_page_records` and `read_archives`. If
    `archives` sets a partition count, chunks may be in any order and records are deduplicated.

    The folder must not already contain archives. Files are staged in a subfolder that is published
    once all are complete, so a failed run exposes no partial output and is safe to rerun. A retried
    task overwrites its own file, so executor loss neither drops nor duplicates records.
    """
    spark = chunks.sparkSession
    if (
        Folder(spark, folder).last_match("*.warc*")
        or Release(spark, folder).attachments
    ):
        raise StorageError(f"{folder} already holds archives")
    ship_package(spark)
    chunks = chunks.select(*_WRITE_COLUMNS)
    key_cols = ["record_id", "chunk_no"]
    if archives:
        chunks = (
            chunks.repartition(archives, key_cols[0])
            .dropDuplicates(key_cols)
            .sortWithinPartitions(key_cols)
        )
    with publishing(spark, folder) as release:
        target = Folder(spark, release.attach(_ARCHIVES_DIR))
        target.make_folder(".")
        record_counts = chunks.mapInArrow(
            partial(_write_partition, target.uri), "records BIGINT"
        )
        return record_counts.selectExpr("coalesce(sum(records), 0)").collect()[0][0]


def resolve_archive_folder(spark: SparkSession, folder: str) -> str:
    """Return the subfolder published by `write_archives`, falling back to `folder` itself."""
    published_dir = Release(spark, folder).attachments.get(_ARCHIVES_DIR)
    if not published_dir and Folder(spark, folder).matches(f"data/*/{_ARCHIVES_DIR}"):
        raise StorageError(f"the archives in {folder} were never finished")
    return published_dir or folder


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into a DataFrame with the fields of `Chunk`.

    A record without a payload yields one empty chunk, and an empty folder yields no rows. Payload
    size is unlimited. A malformed or truncated archive fails the job, as does a header block over
    64 MiB.
    """
    ship_package(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(resolve_archive_folder(spark, folder))
    read_partition = partial(_read_files, arrow_schema(_READ_SCHEMA), chunk_bytes)
    return files.select("path").mapInArrow(read_partition, _READ_SCHEMA)


def index_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and SHA-1 of its full payload.

    A revisit inherits both from the response it `refers_to`; they are null if that is missing.
    """
    header_cols = aliased_columns(
        page_id=f"try_cast({header('Page-ID')} AS BIGINT)",
        record_type=header("WARC-Type"),
        original=header("WARC-Refers-To"),
    )
    payload_cols = ["payload_bytes", "payload_digest", "intact"]
    records = materialize(
        chunks.filter("is_last").select("record_id", *header_cols, *payload_cols),
        "records",
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS original", "page_id AS refers_to", *payload_cols
    )
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    revisit_targets = originals.join(
        revisits.select("original").distinct(), "original"
    ).distinct()
    resolved_revisits = attach(
        revisits, revisit_targets, ["original"], "left", "record_id"
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def header(name: str) -> str:
    """Return a SQL expression that extracts a field from `warc_head`, or null if it is absent."""
    pattern = quoted(rf"(?i)\n{name}:[ \t]*([^\r\n]*)")
    return f"nullif(regexp_extract(warc_head, {pattern}), '')"


def stream_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield chunks from an uncompressed archive, keeping only one in memory at a time."""
    while line := archive.readline(_MAX_HEAD_BYTES):
        if line.startswith(b"WARC/"):
            head = line + _read_header(archive)
            yield from _iter_record_chunks(
                archive, head.decode(errors="replace"), chunk_bytes
            )
        elif line.strip():
            raise DataError(f"a WARC record cannot start with {line[:40]!r}")


def _iter_record_chunks(
    archive: BinaryIO, head: str, chunk_bytes: int
) -> Iterator[Chunk]:
    header_lines = (line.partition(":") for line in head.split("\n"))
    fields = {name.lower(): value.strip() for name, _, value in header_lines}
    record_id = fields.get("warc-record-id")
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal():
        raise DataError(f"WARC record {record_id} does not state its length")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head = _read_header(archive, int(content_length)) if is_http else b""
    payload_size = int(content_length) - len(http_head)
    bytes_read = 0
    digest = sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_size - bytes_read)
        if len(data := archive.read(read_size)) < read_size:
            raise DataError(f"WARC record {record_id} is cut short")
        digest.update(data)
        bytes_read += read_size
        is_last = bytes_read == payload_size
        intact = _matches_payload_digest(fields, digest.digest()) if is_last else None
        yield Chunk(
            record_id,
            chunk_no,
            is_last,
            head,
            http_head,
            data,
            bytes_read,
            digest.hexdigest(),
            intact,
        )
        if is_last:
            return


def _read_header(archive: BinaryIO, block_bytes: float = inf) -> bytes:
    """Read header lines up to and including the first blank line, or to the end of the block."""
    head = bytearray()
    while line := archive.readline(min(block_bytes, _MAX_HEAD_BYTES + 1) - len(head)):
        head += line
        if len(head) > _MAX_HEAD_BYTES:
            raise DataError(
                f"a block of headers is longer than {_MAX_HEAD_BYTES} bytes"
            )
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _matches_payload_digest(fields: dict[str, str], digest: bytes) -> bool | None:
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha1" or fields.get("warc-type") == "revisit":
        return None
    return expected == digest.hex() or expected == b32encode(digest).decode().lower()


def _uuid5_urn_expr(name_expr: str) -> str:
    """Return a SQL expression for a record id formatted as a version 5 UUID URN."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return (
        f"regexp_replace(sha1({name_expr}), '{pattern}', '<urn:uuid:$1-$2-5$3-8$4-$5>')"
    )


def _header_expr(first_line: str, fields: dict[str, str]) -> str:
    """Return a SQL expression for a header block, omitting fields with null values."""
    line_exprs = ", ".join(
        f"concat('{name}: ', {value})" for name, value in fields.items()
    )
    return rf"concat_ws('\r\n', '{first_line}', {line_exprs}, '', '')"


def _page_header_expr(fetched_at: datetime) -> str:
    sanitized_url = r"replace(replace(make_valid_utf8(url), '\r', '%0D'), '\n', '%0A')"
    fields = {
        "WARC-Type": "IF(original IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": quoted(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": f"coalesce({sanitized_url}, 'about:blank')",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Refers-To": "original",
        "WARC-Profile": f"IF(original IS NULL, NULL, '{_REVISIT_PROFILE}')",
        "Page-ID": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "bigint(length(http_head)) + length(payload)",
    }
    return _header_expr("WARC/1.1", fields)


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["data"])
    )
    chunks = (
        row for sub_batch in sub_batches for row in zip(*sub_batch.to_pydict().values())
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, path = _locate(folder)
    temp_path = f"{path}/.{uuid4().hex}.pending"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES
    ) as archive:
        record_count = _write_records(archive, chain([first_chunk], chunks))
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def _write_records(archive: BinaryIO, chunks: Iterator[tuple]) -> int:
    record_count, expected_key = 0, None
    for record_id, chunk_no, is_last, warc_head, http_head, data in chunks:
        if (record_id, chunk_no) != (expected_key or (record_id, 0)):
            raise DataError(
                f"chunk {chunk_no} of WARC record {record_id} is out of order"
            )
        if chunk_no == 0:
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
            archive.write(compressor.compress(warc_head.encode() + http_head))
        archive.write(compressor.compress(data))
        if is_last:
            archive.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count += 1
        expected_key = None if is_last else (record_id, chunk_no + 1)
    if expected_key:
        raise DataError(f"WARC record {expected_key[0]} lacks its last chunk")
    return record_count


def _read_files(
    schema: pa.Schema, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(chunks: list[Chunk]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(chunks, pa.struct(schema)))

    buffer, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = _locate(uri)
        with io.BufferedReader(fs.open_input_stream(path), BLOCK_BYTES) as archive:
            for chunk in stream_chunks(archive, chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += (
                    len(chunk.warc_head) + len(chunk.http_head) + len(chunk.data)
                )
                if buffered_bytes >= BLOCK_BYTES:
                    yield to_record_batch(buffer)
                    buffer, buffered_bytes = [], 0
    yield to_record_batch(buffer)
