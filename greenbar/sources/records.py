"""Read and write fixed-length records, which have no line terminators and may contain any byte."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.functions.host import EBCDIC, encode_text
from greenbar.functions.layout import Layout
from greenbar.functions.numbers import integer_divide
from greenbar.operators.ordering import sort_rows
from greenbar.operators.reshape import expand_range
from greenbar.sources.files import publishing, list_visible_files
from greenbar.sources.task_files import resolve_filesystem, get_storage_settings
from greenbar.sources.text import sink_lines

# Maximum number of bytes that a task reads from a file at a time.
SPLIT_BYTES = 4 << 20


def scan_raw_records(
    spark: SparkSession,
    path: str,
    record_length: int,
    split_bytes: int = SPLIT_BYTES,
    allow_short: bool = True,
) -> DataFrame:
    """Read a flat file, or a directory's files in path order, as ``rec_no`` and ``raw_record``.

    Record numbers are derived from byte offsets, so files of any size are read in one pass using
    parallel splits. A truncated final record is returned as is if ``allow_short`` is set, and
    raises ``ValueError`` otherwise.
    """
    settings = get_storage_settings(spark)
    records_per_split = max(1, split_bytes // record_length)
    bytes_per_split = records_per_split * record_length

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, file_path = resolve_filesystem(split["path"], settings)
            with fs.open_input_file(file_path) as file:
                if file.size() != split["length"]:
                    raise OSError(f"{split['path']} has changed since it was listed")
                content = file.read_at(
                    bytes_per_split, split["number"] * bytes_per_split
                )
            offsets = np.append(np.arange(0, len(content), record_length), len(content))
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(content),
            ]
            raw = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            first_rec_no = split["n_before"] + split["number"] * records_per_split + 1
            yield pa.record_batch(
                {"rec_no": first_rec_no + np.arange(len(raw)), "raw_record": raw}
            )

    files = _list_record_files(spark, path, record_length, allow_short)
    last_split_index = integer_divide(F.col("length") - 1, bytes_per_split)
    splits = expand_range(files, F.lit(0), last_split_index, "number", step=1)
    return splits.mapInArrow(read_splits, "rec_no bigint, raw_record binary")


def decode_records(
    records: DataFrame, layout: Layout, code_page: str = EBCDIC
) -> DataFrame:
    """Decode ``raw_record`` using ``layout``, ignoring bytes beyond the layout's length.

    ``short_record`` holds the raw bytes of records that are too short and is null otherwise, so
    one pass over the raw bytes serves ``filter_complete_records`` and ``short_records``.
    """
    short_record = F.when(F.length("raw_record") < layout.length, F.col("raw_record"))
    fields = layout.read_binary("raw_record", code_page)
    return records.select("rec_no", *fields, short_record.alias("short_record"))


def filter_complete_records(decoded: DataFrame) -> DataFrame:
    """Return ``rec_no`` and the decoded fields of full-length records."""
    return decoded.filter(F.col("short_record").isNull()).drop("short_record")


def short_records(decoded: DataFrame) -> DataFrame:
    """Return ``rec_no`` and ``raw_record`` of the records that were too short to decode."""
    return decoded.select("rec_no", F.col("short_record").alias("raw_record")).dropna()


def scan_binary_records(
    spark: SparkSession,
    path: str,
    layout: Layout,
    code_page: str = EBCDIC,
    allow_short: bool = False,
) -> DataFrame:
    """Read flat files as ``rec_no`` and the layout's fields.

    A truncated final record raises ``ValueError``. With ``allow_short``, it is instead returned as
    a row with its raw bytes in ``short_record``.
    """
    raw = scan_raw_records(spark, path, layout.length, allow_short=allow_short)
    decoded = decode_records(raw, layout, code_page)
    return decoded if allow_short else decoded.drop("short_record")


def sink_fixed_records(
    df: DataFrame,
    path: str,
    layout: Layout,
    order_by: Sequence[str],
    code_page: str | None = None,
) -> None:
    """Write sorted rows as fixed-length records using ``layout``, truncating long values.

    Without a ``code_page``, records are UTF-8 lines. With one, they are mainframe records with one
    byte per character and no terminators.
    """
    if code_page is not None and layout.end == layout.length:
        raise ValueError("A host record must end in at least one unused position")
    # Sort before formatting to avoid shuffling the padding.
    sorted_df = sort_rows(df, order_by)
    if code_page is None:
        sink_lines(sorted_df.select(layout.fixed_line().alias("line")), path)
        return
    # The text writer passes bytes through but requires a line separator, so use the last pad byte.
    pad_byte = " ".encode(code_page)
    encoded_fields = encode_text(Layout(*layout.fields).fixed_line(), code_page)
    body = F.concat(encoded_fields, F.lit(pad_byte * (layout.length - layout.end - 1)))
    with publishing(df.sparkSession, path) as staging_path:
        sorted_df.select(body.cast("string")).write.text(
            staging_path, lineSep=pad_byte.decode("ascii")
        )


def _list_record_files(
    spark: SparkSession, path: str, record_length: int, allow_short: bool
) -> DataFrame:
    """Return each file's ``path`` and ``length``, and the record count of all preceding files."""
    files = (
        list_visible_files(spark, path).filter("length > 0").toArrow().sort_by("path")
    )
    n_complete, trailing_bytes = np.divmod(files["length"].to_numpy(), record_length)
    if trailing_bytes.any() and not allow_short:
        truncated_path = files["path"][trailing_bytes.nonzero()[0][0]]
        raise ValueError(
            f"{truncated_path} ends inside a record of {record_length} bytes"
        )
    n_records = n_complete + (trailing_bytes > 0)
    return spark.createDataFrame(
        files.append_column("n_before", [n_records.cumsum() - n_records])
    )
