"""Spark session helpers for checkpointing, shuffle partitions and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

_table_dir: ContextVar[str | None] = ContextVar("table_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the context if needed.

    If none is configured, local mode uses a temporary directory that is deleted on exit. A cluster
    must configure a shared one, because each executor would see a different local directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="greenbar-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the checkpoint directory for one run of a job."""
    return f"{get_checkpoint_dir(spark)}/greenbar-runs/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to Parquet and reading it back, for iterative self-joins.

    A checkpoint retains Spark's size estimate, which a self-join squares on every iteration until
    computing the estimate itself stalls the job. Reading from Parquet resets it to the actual size.
    """
    table_dir = _table_dir.get()
    path = (
        f"{table_dir}/{uuid.uuid4().hex}"
        if table_dir
        else new_run_dir(df.sparkSession, "pass")
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tables_in(folder: str) -> Iterator[None]:
    """Direct ``materialize_as_table`` output to ``folder`` within the block, for bulk cleanup."""
    token = _table_dir.set(folder)
    try:
        yield
    finally:
        _table_dir.reset(token)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, for work that is expensive relative to its input size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle.

    All actions run to completion; the first error in argument order, if any, is then raised.
    """
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
