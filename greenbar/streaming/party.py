"""Streaming jobs for the party feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greenbar.functions.dates import truncate_to_hour
from greenbar.functions.host import EBCDIC
from greenbar.operators.grouping import dedup_keep_last
from greenbar.operators.unions import union_all
from greenbar.plans.address.legacy import (
    deduplicate_master,
    deduplicate_eligible_slots,
    match_addresses,
    filter_updates,
)
from greenbar.plans.address.rules import STANDARD_RULES, UPDATE_FIELDS, AddressRules
from greenbar.plans.address.slots import (
    SOURCE_ORDER,
    extract_cleaned_slots,
    with_text_key,
)
from greenbar.plans.host.layouts import PARTY_RECORD
from greenbar.sources.files import get_size_bytes
from greenbar.sources.parquet import scan_output
from greenbar.sources.records import (
    decode_records,
    short_records,
    filter_complete_records,
)
from greenbar.sources.stored import KeyedTable, LookupTable
from greenbar.sources.tables import (
    ADDRESS_MASTER,
    PARTY_RECORDS,
    PARTY_WIDE,
    SLOT_COLUMNS,
)
from greenbar.streaming.runner import (
    StreamJob,
    build_running_total_writer,
    append_batch,
    read_parquet_stream,
    deduplicate_stream,
    build_upsert_writer,
    with_checkpoint,
)

# Target size on disk per master bucket. The bucket count is capped to keep file listing practical.
MASTER_BUCKET_BYTES = 16 << 20
MAX_MASTER_BUCKETS = 16_384


def slot_extract_stream(
    spark: SparkSession,
    party_path: str,
    output: str,
    max_files: int | None = None,
    code_page: str = EBCDIC,
) -> StreamJob:
    """Append populated slots from raw records to ``slots`` and short records to ``short_records``."""
    raw_df = read_parquet_stream(spark, PARTY_RECORDS, party_path, max_files)
    decoded_df = decode_records(raw_df, PARTY_RECORD, code_page)
    slots_path = f"{output}/slots"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_batch(
                extract_cleaned_slots(filter_complete_records(batch_df)),
                slots_path,
                batch_id,
            )
            append_batch(short_records(batch_df), f"{output}/short_records", batch_id)
        finally:
            batch_df.unpersist()

    def read_slots() -> DataFrame:
        return scan_output(
            spark, slots_path, extract_cleaned_slots(decoded_df).schema
        ).drop("batch_id")

    writer = with_checkpoint(
        decoded_df.writeStream.foreachBatch(write_batch), slots_path
    )
    return StreamJob(spark, [writer], read_slots)


def address_updates_stream(
    spark: SparkSession,
    party_path: str,
    master_path: str,
    output: str,
    max_files: int | None = None,
    rules: AddressRules = STANDARD_RULES,
) -> StreamJob:
    """Keep ``address_updates`` equal to the legacy job's result over all records received so far.

    The state holds each address reference's first slot in source order. A late record that sorts
    earlier replaces it, and retracts the update if it matches the master. The master is
    deduplicated once into the bucketed ``kept_master`` table and is never refreshed. Each
    micro-batch reads only the buckets containing its references and joins only the matching rows.
    """
    master_df = deduplicate_master(ADDRESS_MASTER.read(spark, master_path))
    master_table = LookupTable(
        spark, f"{output}/kept_master", master_df.schema, "addref"
    )
    if not master_table.exists():
        n_buckets = get_size_bytes(spark, master_path) // MASTER_BUCKET_BYTES + 1
        master_table.replace(master_df, min(n_buckets, MAX_MASTER_BUCKETS))

    def match_against_master(slots_df: DataFrame) -> DataFrame:
        return match_addresses(slots_df, master_table.rows_for(slots_df))

    first_slots_df = deduplicate_eligible_slots(
        extract_cleaned_slots(
            read_parquet_stream(spark, PARTY_WIDE, party_path, max_files)
        ),
        rules,
    )
    output_df = match_addresses(first_slots_df, master_df).select(
        *UPDATE_FIELDS, *SOURCE_ORDER, "outcome"
    )
    table = KeyedTable(spark, f"{output}/address_updates", output_df.schema, ["addref"])
    writer = build_upsert_writer(
        first_slots_df, table, match_against_master, rereads=True
    )
    return StreamJob(
        spark, [writer], lambda: filter_updates(table.read()).drop("outcome")
    )


def latest_address_stream(
    spark: SparkSession,
    party_path: str,
    output: str,
    max_files: int | None = None,
    rules: AddressRules = STANDARD_RULES,
) -> StreamJob:
    """Upsert each reference's most recently captured address into ``latest_addresses``."""
    party_df = read_parquet_stream(spark, PARTY_WIDE, party_path, max_files)
    slots_df = extract_cleaned_slots(party_df, ["rec_no", "captured_at"]).dropna(
        subset=["addref"]
    )
    eligible_df = rules.eligible(slots_df)
    n_slots = F.count("*").alias("n_slots")
    deduped_df = dedup_keep_last(
        eligible_df, ["addref"], ["captured_at", *SOURCE_ORDER], n_slots
    )
    latest_df = rules.completed(with_text_key(deduped_df)).select(
        "addref",
        "custno",
        "town",
        "state_code",
        "postcode",
        "captured_at",
        "rec_no",
        "n_slots",
    )
    table = KeyedTable(
        spark, f"{output}/latest_addresses", latest_df.schema, ["addref"]
    )
    return StreamJob(spark, [build_upsert_writer(latest_df, table)], table.read)


def feed_volume_stream(
    spark: SparkSession, party_path: str, output: str, max_files: int | None = None
) -> StreamJob:
    """Maintain total, late and resent record counts per capture hour in ``feed_volumes``.

    Every record adds one to the resent count, and the first occurrence of its content subtracts
    one. Content is deduplicated by SHA-256 digest, which keeps the state at 32 bytes per record.
    """
    party_df = read_parquet_stream(spark, PARTY_WIDE, party_path, max_files).dropna(
        subset=["captured_at"]
    )
    hour = truncate_to_hour("captured_at").alias("hour_start")
    is_late = F.col("load_date") > F.col("captured_at").cast("date")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*SLOT_COLUMNS)), 256)).alias("digest")
    distinct_df = deduplicate_stream(party_df.select("captured_at", digest))
    increments_df = union_all(
        party_df.select(hour, F.lit(1), is_late.cast("int"), F.lit(1)),
        distinct_df.select(hour, F.lit(0), F.lit(0), F.lit(-1)),
    )
    schema = StructType.fromDDL(
        "hour_start timestamp_ntz, n_records bigint, n_late bigint, n_resent bigint"
    )
    table = KeyedTable(spark, f"{output}/feed_volumes", schema, ["hour_start"])
    return StreamJob(
        spark,
        [build_running_total_writer(increments_df.toDF(*schema.names), table)],
        table.read,
    )
