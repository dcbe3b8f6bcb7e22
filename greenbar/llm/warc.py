"""Read and write WARC archives in chunks, so no step has to hold a whole record in memory.

A *chunk table* has one row per ``record_id`` and ``chunk_no``, with a slice of the payload in
``data`` and ``is_last`` set on the final chunk. The record's ``headers`` (``name``/``value`` pairs)
and ``http_head`` are denormalized onto every row, so rows can be filtered without a join.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from greenbar.llm.arrays import SLICE_BYTES, slice_by_bytes
from greenbar.llm.frames import materialize
from greenbar.llm.warc_stream import read_records, write_records
from greenbar.operators.grouping import dedup_keep_first
from greenbar.operators.joins import join_lookup
from greenbar.sources.files import publishing, list_visible_files
from greenbar.sources.task_files import resolve_filesystem, get_storage_settings

CHUNK_BYTES = 64 << 10
CHUNK_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
PAGE_ID_HEADER = "Page-ID"
# The standard WARC profile URI for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, "
    "headers array<struct<name string, value string>>, http_head binary, data binary, "
    "bytes_so_far bigint, digest_so_far string, archive string"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Spark's conv() outputs the base32hex alphabet, while WARC digests use standard base32.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a WARC record in a chunk table.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id becomes the response
    record and the rest become revisit records, which have no payload and never shuffle one.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Null ids sort last. A duplicate row gets its own record, written as a revisit
    of the original. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    # WARC digests use SHA-1, but it has known collisions, so deduplicate on SHA-256 instead.
    payloads = pages.select(
        "page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("sha")
    )
    metadata = payloads.select(
        "page_id",
        "url",
        "sha",
        _record_id("page_id", "url", "sha", F.monotonically_increasing_id()).alias(
            "record_id"
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
        F.col("page_id").isNull().alias("has_no_id"),
    )
    metadata = materialize(metadata)

    eligible = metadata.where(F.col("payload_bytes") >= min_revisit_bytes)
    originals = dedup_keep_first(
        eligible, ["sha"], ["has_no_id", "page_id"], F.count("*").alias("n")
    )
    originals = originals.where("n > 1").select(
        "sha", F.col("record_id").alias("refers_to")
    )
    records = join_lookup(metadata, originals, ["sha"])
    records = records.withColumn("refers_to", F.nullif("refers_to", "record_id"))

    is_revisit = F.col("refers_to").isNotNull()
    unique_payloads = payloads.select("sha", "payload").dropDuplicates(["sha"])
    responses = records.where(~is_revisit)
    if min_revisit_bytes:
        responses = join_lookup(responses, unique_payloads, ["sha"], "inner")
    else:
        # One response per payload means no join key skew, so the payloads need no extra shuffle.
        responses = responses.join(unique_payloads, "sha")
    records = responses.unionByName(
        records.where(is_revisit).withColumn("payload", F.lit(b""))
    )
    return _split_into_chunks(
        _with_headers(records, captured_at or datetime.now(UTC)), chunk_bytes
    )


def write_archives(chunks: DataFrame, path: str, in_order: bool = False) -> int:
    """Write a chunk table as one ``.warc.gz`` file per task and return the record count.

    Set ``in_order`` to skip the shuffle for rows that come directly from ``pages_to_chunks`` or
    ``read_archives``. Each file is renamed to its final path only when complete, so task retries
    are safe. A record with a missing chunk fails the write, and nothing is published.
    """
    spark = chunks.sparkSession
    settings = get_storage_settings(spark)
    chunks = chunks.select(*CHUNK_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    with publishing(spark, path) as staging_dir:
        counts = chunks.mapInArrow(
            lambda batches: _write_file(batches, staging_dir, settings), "n bigint"
        )
        return counts.agg(F.sum("n")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream all ``.warc`` and ``.warc.gz`` files under ``path`` into a chunk table.

    Each row also has its source ``archive``, plus ``bytes_so_far`` and ``digest_so_far``: the
    payload's length and base32 SHA-1 through that chunk. A corrupt archive raises an error.
    """
    settings = get_storage_settings(spark)
    schema = to_arrow_schema(StructType.fromDDL(_READ_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for chunk in _read_file(archive, settings, chunk_bytes):
                buffer.append(chunk | {"archive": archive})
                buffered_bytes += len(chunk["data"]) + len(chunk["http_head"]) + 512
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return list_visible_files(spark, path, "*.{warc,warc.gz}").mapInArrow(
        read_partition, _READ_SCHEMA
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Summarize the output of ``read_archives`` as one row per record, with revisits resolved.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. A revisit inherits
    them from the original response, whose page id is ``refers_to``; they are null if that record is
    missing. ``digest_ok`` indicates whether the computed digest matches the declared one.
    """
    records = chunks.where("is_last").select(
        "record_id",
        get_header(PAGE_ID_HEADER).try_cast("bigint").alias("page_id"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Payload-Digest").alias("declared"),
        F.when(get_header("WARC-Type") == "revisit", get_header("WARC-Refers-To"))
        .otherwise(F.col("record_id"))
        .alias("held_by"),
        "bytes_so_far",
        "digest_so_far",
    )
    records = materialize(records)
    originals = records.where("held_by = record_id").selectExpr(
        "held_by",
        "page_id AS holding_page",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
    )
    return join_lookup(
        records, originals.dropDuplicates(["held_by"]), ["held_by"]
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holding_page")).alias(
            "refers_to"
        ),
        "url",
        "record_id",
        (F.col("declared") == F.concat(F.lit("sha1:"), "payload_digest")).alias(
            "digest_ok"
        ),
    )


def get_header(name: str) -> Column:
    """Return the first value of the header ``name`` (case-insensitive) in a chunk table."""
    matches = F.filter("headers", lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def _record_id(*parts: Column | str) -> Column:
    """Return a version 8 UUID derived from ``parts``."""
    digest = F.md5(F.concat_ws(" ", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _base32(sha1_col: str) -> Column:
    blocks = (
        F.conv(F.substring(sha1_col, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(block, 8, "0") for block in blocks))
    return F.translate(digits, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def _with_headers(records: DataFrame, captured_at: datetime) -> DataFrame:
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for char in " \t\n\v\f\r":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    is_revisit = F.col("refers_to").isNotNull()
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("sha1")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("payload").cast("bigint") + F.length("http_head"),
    }
    headers = (
        F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in fields.items()
    )
    non_null_headers = F.filter(
        F.array(*headers), lambda field: field["value"].isNotNull()
    )
    http_head = F.format_string(_HTTP_HEAD, "payload_bytes").cast("binary")
    return records.withColumn("http_head", http_head).withColumn(
        "headers", non_null_headers
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    def split_payload(payload: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            is_last = F.length(payload) - start < chunk_bytes
            data = F.substr(payload, start, F.lit(chunk_bytes))
            return F.struct(is_last.alias("is_last"), data.alias("data"))

        last_pos = F.greatest(F.length(payload), F.lit(1))
        return F.transform(
            F.sequence(F.lit(1), last_pos, F.lit(chunk_bytes)), build_chunk
        )

    # Bind the payload to a lambda argument so it is read once rather than once per chunk.
    chunks = F.posexplode(F.transform(F.array("payload"), split_payload)[0]).alias(
        "chunk_no", "chunk"
    )
    exploded = records.select("record_id", "headers", "http_head", chunks)
    return exploded.select("*", "chunk.*").select(*CHUNK_COLUMNS)


def _write_file(
    batches: Iterable[pa.RecordBatch], output_dir: str, settings: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    parts = (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["data"], SLICE_BYTES)
    )
    chunks = chain.from_iterable(part.to_pylist() for part in parts)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, dir_path = resolve_filesystem(output_dir, settings)
    fs.create_dir(dir_path)
    temp_path = f"{dir_path}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as out:
        n_records = write_records(chain([first_chunk], chunks), out)
    fs.move(temp_path, f"{dir_path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"n": [n_records]})


def _read_file(
    path: str, settings: Mapping[str, str], chunk_bytes: int
) -> Iterator[dict]:
    fs, file_path = resolve_filesystem(path, settings)
    with io.BufferedReader(fs.open_input_file(file_path), SLICE_BYTES) as file:
        try:
            stream = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file
            yield from read_records(stream, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
