"""Streaming job for phone change records."""

from pyspark.sql import DataFrame, SparkSession

from greenbar.plans.phone.records import PHONE_KEY, current_phones, get_skip_reason
from greenbar.sources.stored import KeyedTable
from greenbar.sources.tables import PHONE_RECORDS
from greenbar.streaming.runner import (
    StreamJob,
    append_batch,
    read_parquet_stream,
    build_upsert_writer,
    with_checkpoint,
)


def current_phone_stream(
    spark: SparkSession, phones_path: str, output: str, max_files: int | None = None
) -> StreamJob:
    """Upsert each customer's latest number per phone type into ``current_phones``.

    Records without a customer or a valid date go to ``skipped_records``, with the skip reason.
    """
    phones_df = read_parquet_stream(spark, PHONE_RECORDS, phones_path, max_files)
    current_df = current_phones(phones_df)
    table = KeyedTable(spark, f"{output}/current_phones", current_df.schema, PHONE_KEY)
    skipped_df = phones_df.withColumn("reason", get_skip_reason()).dropna(
        subset=["reason"]
    )
    skipped_path = f"{output}/skipped_records"

    def write_skipped_records(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, skipped_path, batch_id)

    writers = [
        build_upsert_writer(current_df, table),
        with_checkpoint(
            skipped_df.writeStream.foreachBatch(write_skipped_records), skipped_path
        ),
    ]
    return StreamJob(spark, writers, table.read)
