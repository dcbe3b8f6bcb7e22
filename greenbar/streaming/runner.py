"""Streaming file sources and exactly-once micro-batch writers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from greenbar.operators.joins import join_lookup
from greenbar.sources.files import exists, is_file, staging_folder
from greenbar.sources.parquet import scan_output, sink_parquet
from greenbar.sources.stored import KeyedTable
from greenbar.sources.tables import Table

# State grows with the number of keys and is never evicted, so store it on disk instead of the heap.
# Values already set on the session take precedence over these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a function that reads their output.

    Checkpoints are stored next to the outputs, so a job rebuilt with the same ``output`` resumes
    where the previous run stopped.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Poll for new files every ``interval`` until the returned queries are stopped."""
        with _apply_state_settings(self.spark):
            return [
                writer.trigger(processingTime=interval).start()
                for writer in self.writers
            ]

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, stop, and return the result."""
        queries = []
        try:
            with _apply_state_settings(self.spark):
                for writer in self.writers:
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path``, reading at most ``max_files`` per micro-batch."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def build_upsert_writer(
    changes_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    rereads: bool = False,
) -> DataStreamWriter:
    """Build a writer that applies ``transform`` to each micro-batch's changes and upserts them.

    Set ``rereads`` if ``transform`` reads its input more than once. The micro-batch is then written
    to a staging directory first, since each direct read would update the streaming state again.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # The batch is already in the table, but must be recomputed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        elif rereads:
            with staging_folder(table.spark, table.path) as staging_path:
                batch_df.write.parquet(staging_path)
                table.upsert(
                    transform(scan_output(table.spark, staging_path, batch_df.schema)),
                    batch_id,
                )
        else:
            table.upsert(transform(batch_df), batch_id)

    return with_checkpoint(
        changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch, for ``build_running_total_writer``.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has appeared in only one micro-batch.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def build_running_total_writer(
    increments_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that adds each micro-batch's increments to the table's per-key totals."""
    counter_cols = [name for name in increments_df.columns if name not in table.keys]

    def compute_totals(batch_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(f"_{name}") for name in counter_cols)
        batch_totals_df = batch_df.groupBy(*table.keys).agg(*sum_exprs)
        total_exprs = {
            name: F.zeroifnull(name) + F.col(f"_{name}") for name in counter_cols
        }
        return join_lookup(batch_totals_df, table.read(), table.keys).withColumns(
            total_exprs
        )

    return build_upsert_writer(increments_df, table, compute_totals)


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own ``batch_id`` partition, unless that partition exists."""
    partition_path = f"{path}/batch_id={batch_id}"
    if not exists(batch_df.sparkSession, partition_path):
        sink_parquet(batch_df, partition_path)


def with_checkpoint(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Set the query's checkpoint location to a directory next to the table at ``path``."""
    return writer.option("checkpointLocation", f"{path}_progress")


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_SETTINGS`` defaults; queries copy the session config at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
