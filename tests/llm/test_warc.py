import gzip
import io
import tracemalloc
import zlib
from base64 import b32encode
from hashlib import sha1
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import with_conflicting_columns
from tests.support.results import in_order, rows_of
from tests.support.tables import read_rows
from tollbook.errors import DataError, StorageError
from tollbook.functions.columns import with_columns
from tollbook.llm import warc
from tollbook.llm.queries import warc_round_trip
from tollbook.llm.warc import (
    resolve_archive_folder,
    header,
    index_pages,
    build_page_records,
    read_archives,
    stream_chunks,
    write_archives,
)
from tollbook.sources.tables import create_literal_table


def create_pages_df(spark, rows):
    return create_literal_table(
        spark, {"page_id": "BIGINT", "url": "STRING", "html": "STRING"}, rows
    )


def get_payload_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), sha1(payload).hexdigest()


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_round_trip_stores_large_duplicates_as_revisits_of_max_page_id(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    archive_dir = str(tmp_path / "a b%20")
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\nWARC/1.1\r\n\0😀" * 200_000
    # Each case is (page row, expected refers_to page ID).
    cases = [
        *(
            ((page_id, "http://a.example/", large_html), 7)
            for page_id in (1, 1, 2, None)
        ),
        *(
            ((7, url, large_html), None)
            for url in ("http://a.example/", "http://b.example/")
        ),
        *(((page_id, None, small_html), None) for page_id in (3, 4)),
        ((5, "http://a.example/\r\nContent-Length: 1\r\n\r\n", None), None),
        ((6, "", ""), None),
        ((8, "http://ü.example/", huge_html), 9),
        ((9, "http://ü.example/", huge_html), None),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [page for page, _ in cases])
    )
    assert write_archives(build_page_records(pages_df), archive_dir) == len(cases)
    assert rows_of(index_pages(read_archives(spark, archive_dir))) == in_order(
        (
            page_id,
            *get_payload_length_and_digest(html),
            "revisit" if refers_to else "response",
            refers_to,
            True,
        )
        for (page_id, _, html), refers_to in cases
    )
    with pytest.raises(StorageError):
        write_archives(build_page_records(pages_df), archive_dir)


def test_unordered_chunks_form_one_gzip_member_with_running_digests(
    spark, tmp_path, output
):
    chunks_df = build_page_records(
        create_pages_df(spark, 2 * [(1, "http://a.example/", "0123456789")]),
        chunk_bytes=3,
    )
    reversed_df = chunks_df.orderBy("chunk_no", ascending=False)
    with pytest.raises(PythonException, match="out of order"):
        write_archives(reversed_df, output)
    assert write_archives(reversed_df, output, archives=2) == 1

    [archive] = Path(resolve_archive_folder(spark, output)).glob("*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    headers, block = decompressor.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    assert decompressor.eof and not decompressor.unused_data
    assert headers.startswith(b"WARC/1.1\r\n") and headers.endswith(
        b"Length: %d" % (len(block) - 4)
    )
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        b"\r\n\r\n0123456789\r\n\r\n"
    )

    result_df = read_archives(spark, output, chunk_bytes=4)
    assert rows_of(
        result_df, "chunk_no", "is_last", "data", "payload_bytes", "payload_digest"
    ) == [
        (0, False, b"0123", *get_payload_length_and_digest("0123")),
        (1, False, b"4567", *get_payload_length_and_digest("01234567")),
        (2, True, b"89", *get_payload_length_and_digest("0123456789")),
    ]


def test_reads_third_party_archive_and_verifies_digests(spark, tmp_path):
    # Synthetic records; the second payload deliberately does not match its digest.
    digest = b32encode(sha1(b"abc").digest())
    headers = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Payload-Digest: sha1:%s\r\n" % digest
    )
    records = [
        headers + b"content-length: 3\r\n\r\n%s\r\n\r\n" % payload
        for payload in (b"abc", b"abd")
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    result_df = read_archives(spark, str(tmp_path)).selectExpr(
        header("WARC-Type"), "data", "intact"
    )
    assert rows_of(result_df) == [
        ("resource", b"abc", True),
        ("resource", b"abd", False),
    ]

    for malformed_record in (records[0][:-6], b"junk\r\n", headers + b"\r\n"):
        with pytest.raises(DataError):
            list(stream_chunks(io.BytesIO(malformed_record), 2))


def test_invalid_utf8_is_preserved_in_payload_and_replaced_in_url(spark, output):
    # Synthetic page with deliberately invalid UTF-8.
    pages_df = spark.range(1).selectExpr(
        "id AS page_id", "string(X'61FF') AS url", "url AS html"
    )
    write_archives(build_page_records(pages_df), output)
    result_df = read_archives(spark, output).selectExpr(
        header("WARC-Target-URI"), "data", "intact"
    )
    assert rows_of(result_df) == [("a\ufffd", b"a\xff", True)]


def test_failed_write_is_unreadable_and_can_be_retried(spark, output):
    pages_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS page_id", "'' AS url", "'' AS html"
    )
    records_df = build_page_records(pages_df)
    # One of the eight records deliberately has no chunk marked as last.
    incomplete_df = with_columns(records_df, is_last=f"{header('Page-ID')} <> '7'")
    with pytest.raises(PythonException, match="lacks its last chunk"):
        write_archives(incomplete_df, output)
    with pytest.raises(StorageError, match="never finished"):
        read_archives(spark, output)
    assert (
        write_archives(records_df, output) == read_archives(spark, output).count() == 8
    )


def test_oversized_headers_raise_instead_of_being_read_as_payload(monkeypatch):
    monkeypatch.setattr(warc, "_MAX_HEAD_BYTES", 100)
    # Synthetic record.
    block = b"HTTP/1.1 200 OK\r\nCookie: %s\r\n\r\nbody" % (b"x" * 100)
    header_template = (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    )
    with pytest.raises(DataError, match="longer than 100 bytes"):
        list(stream_chunks(io.BytesIO(header_template % len(block) + block), 64))


def test_responses_and_revisits_match_brute_force(spark, output):
    rng = Random(24)
    texts = [None, "", "a" * 999, "a" * 1000, "é" * 499, "é" * 500, "b" * 3000]
    rows = [
        (page_id, "", rng.choice(texts)) for page_id in rng.sample(range(-99, 99), 80)
    ]
    expected = []
    for page_id, _, html in rows:
        max_page_id = max(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        is_revisit = (
            page_id < max_page_id and get_payload_length_and_digest(html)[0] >= 1000
        )
        expected.append(
            (page_id, "revisit", max_page_id)
            if is_revisit
            else (page_id, "response", None)
        )
    write_archives(
        build_page_records(create_pages_df(spark, rows), chunk_bytes=700), output
    )
    index_df = index_pages(read_archives(spark, output))
    assert rows_of(index_df, "page_id", "record_type", "refers_to") == in_order(
        expected
    )


def test_reader_does_not_buffer_entire_record():
    size = 1 << 25
    compressed = gzip.compress(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size + bytes(size), 1
    )
    tracemalloc.start()
    bytes_read = sum(
        len(chunk.data)
        for chunk in stream_chunks(gzip.open(io.BytesIO(compressed)), 1 << 16)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_bytes < size / 16


def test_empty_input_writes_no_records_and_returns_no_rows(spark, output):
    assert write_archives(build_page_records(create_pages_df(spark, [])), output) == 0
    assert index_pages(read_archives(spark, output)).collect() == []


def test_round_trip_preserves_every_sample_page(spark, sample):
    actual = rows_of(
        warc_round_trip(spark, sample), "page_id", "payload_bytes", "payload_digest"
    )
    assert actual == sorted(
        (row["page_id"], *get_payload_length_and_digest(row["html"]))
        for row in read_rows(sample, "pages")
    )
