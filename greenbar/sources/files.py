"""Utilities for any Spark-supported file system, and atomic publishing of outputs."""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from greenbar.workspace import run_concurrently

SUPERSEDED = "_superseded"

_INSIDE_STAGING = re.compile("/_staging-[0-9a-f]{32}(/|$)")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a directory that match a glob, excluding hidden entries."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_visible_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return ``path`` and ``length`` for a file, or recursively for the files in a directory.

    Hidden files and incomplete uploads are skipped, as in Spark's built-in readers.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select("path", "length")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, such as a manifest, without starting a Spark job."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``path`` and clean it up on exit."""
    fs, hadoop_path = _resolve(spark, path)
    staging_path = f"{hadoop_path.getParent().toString()}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs.delete(_resolve(spark, staging_path)[1], True)


def move_into_place(spark: SparkSession, staged: str, path: str) -> None:
    """Commit a staged directory by renaming it to ``path``.

    Existing output is never deleted. It is archived in a sibling ``_superseded`` directory, which
    readers skip, and restored if the rename fails.
    """
    fs, target = _resolve(spark, path)
    source = _resolve(spark, staged)[1]
    if not fs.exists(source):
        fs.mkdirs(source)
    if not fs.exists(target):
        _rename(fs, source, target)
        return
    timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
    archive_uri = (
        f"{target.getParent().toString()}/{SUPERSEDED}/{target.getName()}/{timestamp}"
    )
    archive_path = _resolve(spark, archive_uri)[1]
    _rename(fs, target, archive_path)
    try:
        _rename(fs, source, target)
    except BaseException:
        _rename(fs, archive_path, target)
        raise


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it to ``path`` only if the block succeeds.

    A path already inside a staging directory is written directly, so files are moved only once.
    This matters on object stores that implement rename as a copy.
    """
    if _INSIDE_STAGING.search(path):
        yield path
        return
    with staging_folder(spark, path) as staging_path:
        yield staging_path
        move_into_place(spark, staging_path, path)


def publish_outputs(
    spark: SparkSession, folder: str, writers: Mapping[str, Callable[[str], None]]
) -> None:
    """Write a step's named outputs concurrently and publish them only if all writes succeed.

    Each writer receives the path to write to. The first output is committed last, so it serves as
    the step's completion marker.
    """
    with ExitStack() as stack:
        paths = [
            stack.enter_context(publishing(spark, f"{folder}/{name}"))
            for name in writers
        ]
        run_concurrently(spark, *map(partial, writers.values(), paths))


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _rename(fs, source, target) -> None:
    if not fs.exists(target.getParent()):
        fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {source.toString()} to {target.toString()}")
