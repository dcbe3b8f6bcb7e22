"""Read and write partitioned and unpartitioned Parquet tables."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greenbar.operators.ordering import number_rows, sort_rows
from greenbar.sources.files import (
    exists,
    list_names,
    move_into_place,
    publishing,
    staging_folder,
)


def scan_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, optionally selecting only ``columns``."""
    df = spark.read.parquet(path)
    return df if columns is None else df.select(*columns)


def scan_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's published output, or return an empty DataFrame if ``path`` does not exist."""
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def scan_partition(spark: SparkSession, root: str, **partition: object) -> DataFrame:
    """Read one partition, given its column values in directory nesting order."""
    path = "/".join(
        [root, *(f"{column}={value}" for column, value in partition.items())]
    )
    return spark.read.option("basePath", root).parquet(path)


def with_source_order(df: DataFrame, name: str = "rec_no") -> DataFrame:
    """Add a 1-based row number to a direct Parquet scan, ordered by file path and row index."""
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    return number_rows(indexed, ["_file", "_row"], name).drop("_file", "_row")


def sink_parquet(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write or replace a table; reading its files in name order preserves ``order_by``."""
    with publishing(df.sparkSession, path) as staging_path:
        (sort_rows(df, order_by) if order_by else df).write.parquet(staging_path)


def get_date_partition_path(root: str, column: str, day: date) -> str:
    """Return the partition path that ``sink_date_partitions`` uses for ``day``."""
    return f"{root}/{column}={day.isoformat()}"


def list_partition_dates(spark: SparkSession, root: str, column: str) -> list[date]:
    """Return the dates of all existing partitions, including empty ones."""
    names = (
        list_names(spark, root, f"{column}=????-??-??") if exists(spark, root) else []
    )
    return [date.fromisoformat(name.partition("=")[2]) for name in names]


def sink_date_partitions(
    df: DataFrame, root: str, column: str, days: Iterable[date] | None = None
) -> None:
    """Overwrite the date partitions in ``df``, earliest first, leaving other partitions unchanged.

    If ``days`` is given, exactly those partitions are replaced, and dates without rows get an empty
    directory. All partitions are written in one pass, with large ones split across several tasks.
    """
    spark = df.sparkSession
    if days is not None:
        days = sorted(set(days))
        df = df.filter(F.col(column).isin([day.isoformat() for day in days]))
    with staging_folder(spark, root) as staging_path:
        df.hint("rebalance", column).write.partitionBy(column).parquet(staging_path)
        if days is None:
            partition_dirs = [f"/{name}" for name in list_names(spark, staging_path)]
        else:
            partition_dirs = [get_date_partition_path("", column, day) for day in days]
        for partition_dir in partition_dirs:
            move_into_place(spark, staging_path + partition_dir, root + partition_dir)


def stage_table(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Register ``df`` as a temp view for later steps in the session and return the view."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return df.sparkSession.table(name)
