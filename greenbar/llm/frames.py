"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greenbar.llm.arrays import SLICE_BYTES, slice_by_bytes
from greenbar.sources.files import staging_folder
from greenbar.workspace import materialize_as_table, new_run_dir, tables_in

# Ids may be null or duplicated, so results are joined back to rows on both id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class AliasedFrame:
    """An input DataFrame with its columns aliased to avoid collisions with an operator's own."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {
            f"_column_{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> str:
        """Return the alias of an input column, matching its name case-insensitively."""
        return {original.lower(): alias for alias, original in self._names.items()}[
            name.lower()
        ]

    def showing(self, *names: str) -> DataFrame:
        """Return the aliased rows with the given columns added back under their original names."""
        return self.rows.withColumns({name: F.col(self[name]) for name in names})

    def keyed(self, *names: str) -> DataFrame:
        """Like ``showing``, but also add the ``DOCUMENT_KEY`` columns."""
        return self.showing("doc_id", *names).withColumn(
            "text_hash", F.xxhash64(self["text"])
        )

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Select the original columns plus ``results``, which replace any of the same name."""
        columns = {
            alias: F.col(alias).alias(name) for alias, name in self._names.items()
        }
        alias_by_name = {name.lower(): alias for alias, name in self._names.items()}
        for name, result in results.items():
            columns[alias_by_name.get(name, name)] = result.alias(name)
        return df.select(*columns.values())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` and ``text`` columns."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def join_documents(left: DataFrame, right: DataFrame) -> DataFrame:
    """Deduplicate ``left`` on ``DOCUMENT_KEY`` and inner-join it to ``right`` on that key.

    The concatenated key is never null, so the deduplication and the join share one shuffle.
    """
    join_key = F.concat_ws(" ", *DOCUMENT_KEY)
    deduplicated = left.withColumn("key", join_key).dropDuplicates(["key"])
    return deduplicated.join(
        right.withColumn("key", join_key).drop(*DOCUMENT_KEY), "key"
    ).drop("key")


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and clean up its shuffle files.

    Spark would otherwise keep them until its next full garbage collection, so a multi-step job
    would need disk space for every step's shuffle files at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    with staging_folder(spark, new_run_dir(spark, "steps")) as staging_dir:
        with tables_in(staging_dir):
            result = build_df()
        return materialize(result)


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF from an Arrow ``kernel`` whose first argument is a text column.

    The kernel receives about ``slice_bytes`` of whole texts per call, which bounds memory usage.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code. A worker keeps one copy for all tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    """Unpickles as the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
