import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from greenbar.llm.warc import (
    index_records,
    pages_to_chunks,
    read_archives,
    write_archives,
)
from greenbar.llm.warc_stream import read_records
from tests.support import (
    assert_same_rows,
    read_output_bytes,
    create_df,
    list_visible_entries,
)


def create_pages_df(spark, rows):
    extra_columns = dict.fromkeys(
        ("payload", "sha", "record_id", "headers", "data"), F.lit("extra")
    )
    return create_df(
        spark, "page_id bigint, url string, html string", rows
    ).withColumns(extra_columns)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_resource_record(payload):
    """Build a synthetic WARC resource record with headers formatted as a third-party writer might."""
    header = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:1>\r\n"
    return (
        f"{header}content-length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_page_write_read_round_trip(scattered, tmp_path, min_revisit_bytes):
    # The synthetic URL and HTML of page 5 mimic WARC headers and record delimiters.
    injection_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_html = "é語" * 5_000
    rows = [
        (4, "a", long_html),
        (2, "b", long_html),
        (2, "b", long_html),
        (None, "c", long_html),
        (1, None, None),
    ]
    rows += [
        (3, "", ""),
        (5, "x\r\nWARC-Type: revisit", injection_html),
        (6, "d", "x" * 200),
    ]
    path = str(tmp_path / "crawl 1%")
    chunks_df = pages_to_chunks(
        create_pages_df(scattered, rows), min_revisit_bytes, chunk_bytes=100
    )
    assert write_archives(chunks_df.repartition(4), path) == len(rows)

    refers_to = [2, None, 2, 2, None, None if min_revisit_bytes else 1, None, None]
    payloads = [(html or "").encode() for *_, html in rows]
    expected = [
        (
            row[0],
            len(payload),
            digest(payload),
            "revisit" if original_id else "response",
            original_id,
            True,
        )
        for row, payload, original_id in zip(rows, payloads, refers_to)
    ]
    index_df = index_records(read_archives(scattered, path, chunk_bytes=64))
    assert_same_rows(index_df.drop("url", "record_id"), expected)


def test_each_record_is_a_gzip_member_with_correct_content_length(spark, tmp_path):
    chunks_df = pages_to_chunks(
        create_pages_df(spark, [(1, "u", "<p>hi</p>"), (2, "v", "<p>hi</p>")]), 0, 4
    )
    write_archives(chunks_df, str(tmp_path / "crawl"), in_order=True)
    remaining = read_output_bytes(tmp_path / "crawl")
    payloads = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        payloads.append(block[:-4].split(b"\r\n\r\n", 1)[1])
        remaining = decompressor.unused_data
    assert sorted(payloads) == [b"", b"<p>hi</p>"]


def test_third_party_archive_chunks_have_cumulative_digests(spark, tmp_path):
    payload = bytes(range(250))
    (tmp_path / "other.warc").write_bytes(make_resource_record(payload))
    chunks_df = read_archives(spark, str(tmp_path), chunk_bytes=100)
    assert_same_rows(
        chunks_df.select("record_id", "chunk_no", "is_last", "data", "digest_so_far"),
        [
            ("<urn:test:1>", n, n == 2, payload[end - 100 : end], digest(payload[:end]))
            for n, end in enumerate((100, 200, 300))
        ],
    )


def test_streams_large_record_with_bounded_memory():
    compressed = io.BytesIO(gzip.compress(make_resource_record(bytes(40 << 20)), 1))
    tracemalloc.start()
    n_bytes = sum(
        len(row["data"])
        for row in read_records(gzip.GzipFile(fileobj=compressed), 1 << 16)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_bytes == 40 << 20 and peak_bytes < 2 << 20


def test_rejects_truncated_archive():
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(make_resource_record(bytes(50))[:-10]), 16))


def test_missing_chunk_fails_without_committing_output(spark, tmp_path):
    chunks_df = pages_to_chunks(
        create_pages_df(spark, [(1, "u", "0123456789")]), chunk_bytes=3
    )
    with pytest.raises(PySparkException, match="out of order"):
        write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "crawl"))
    assert list_visible_entries(tmp_path) == []
