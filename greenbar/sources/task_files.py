"""Byte-level file access from Spark tasks, for formats that Spark has no reader for."""

import sys
from collections.abc import Mapping
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HADOOP_PREFIX = "spark.hadoop."
# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


def get_storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Hadoop settings the session was started with, for ``resolve_filesystem``."""
    return {
        key.removeprefix(_HADOOP_PREFIX): value
        for key, value in spark.sparkContext.getConf().getAll()
        if key.startswith(_HADOOP_PREFIX)
    }


def resolve_filesystem(
    path: str, settings: Mapping[str, str]
) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow filesystem and the path within it."""
    scheme, _, location = path.partition(":")
    if scheme in ("hdfs", "viewfs"):
        host, _, file_path = location.removeprefix("//").partition("/")
        return (
            fs.HadoopFileSystem(f"{scheme}://{host}", 0, extra_conf=dict(settings)),
            f"/{file_path}",
        )
    if scheme in ("s3", "s3a"):
        options = {
            _S3_OPTIONS[key]: settings[key] for key in _S3_OPTIONS.keys() & settings
        }
        return fs.S3FileSystem(**options), location.removeprefix("//")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))
