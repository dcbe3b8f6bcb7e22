"""Versioned Parquet tables with atomic updates.

Existing files are immutable. Each write adds a numbered *version* directory containing only the
changed data and commits it with a single rename. An interrupted write therefore leaves the table
in either its old or its new state. Each version has a small manifest of the live versions, so the
cost of a write does not grow with the table's size or history.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greenbar.operators.grouping import dedup_keep_last
from greenbar.operators.joins import broadcast_if_small, join_lookup, measure_size_bytes
from greenbar.operators.unions import union_all
from greenbar.sources.files import (
    exists,
    list_names,
    publishing,
    read_text_file,
    get_size_bytes,
    write_text_file,
)

MAX_CHANGE_SETS = 16

_MANIFEST = "_manifest.json"


class _VersionedStore:
    """Version directories numbered consecutively from 1; the latest holds the current manifest."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest() > 0

    def _folder(self, number: int) -> str:
        return f"{self.path}/{number:010d}"

    def _latest(self) -> int:
        """Find the latest version by exponential search from the last seen, avoiding a listing."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._folder(number))

        low, step = self._last_seen, 1
        while not is_missing(low + step):
            low, step = low + step, 2 * step
        self._last_seen = low + bisect_left(
            range(low + 1, low + step), True, key=is_missing
        )
        return self._last_seen

    def _manifest(self) -> dict:
        if not (latest := self._latest()):
            return {}
        return json.loads(
            read_text_file(self.spark, f"{self._folder(latest)}/{_MANIFEST}")
        )

    @contextmanager
    def _adding(self) -> Iterator[tuple[int, str, dict]]:
        """Yield the next version's number, staging path and mutable manifest; commit on success."""
        manifest = self._manifest()
        version = self._last_seen + 1
        with publishing(self.spark, self._folder(version)) as staging_path:
            yield version, staging_path, manifest
            write_text_file(
                self.spark, f"{staging_path}/{_MANIFEST}", json.dumps(manifest)
            )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths)


class KeyedTable(_VersionedStore):
    """A merge-on-read table with one row per key, updated by upserts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_change_sets: int = MAX_CHANGE_SETS,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys
        self.max_change_sets = max_change_sets

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._merged(self._manifest().get("live", []))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._store(df, n_kept=0)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows by key. ``df`` must contain one row per key.

        Once ``max_change_sets`` have accumulated, the newest versions are compacted into one,
        starting at the oldest that is no larger than all later versions combined. This keeps reads
        cheap and rewrites the base data only after an equal number of bytes have changed.
        """
        live_versions = self._store(df, batch_id=batch_id)
        if len(live_versions) > self.max_change_sets:
            sizes = [version["bytes"] for version in live_versions]
            candidates = (
                i
                for i in range(len(live_versions) - 2)
                if sizes[i] <= sum(sizes[i + 1 :])
            )
            n_kept = next(candidates, len(live_versions) - 2)
            self._store(self._merged(live_versions[n_kept:]), n_kept)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether an upsert with this ``batch_id``, or a later one, has been committed."""
        return batch_id <= self._manifest().get("batch_id", -1)

    def _store(
        self, df: DataFrame, n_kept: int | None = None, batch_id: int | None = None
    ) -> list[dict]:
        """Commit ``df`` as a new version and return the live versions.

        The oldest ``n_kept`` live versions are retained, or all of them if ``n_kept`` is None.
        """
        with self._adding() as (version, staging_path, manifest):
            df.select(*self.schema.names).write.parquet(staging_path)
            entry = {
                "number": version,
                "bytes": get_size_bytes(self.spark, staging_path),
            }
            manifest["live"] = [*manifest.get("live", [])[:n_kept], entry]
            if batch_id is not None:
                manifest["batch_id"] = batch_id
        return manifest["live"]

    def _merged(self, versions: list[dict]) -> DataFrame:
        paths = [self._folder(version["number"]) for version in versions]
        if len(paths) <= 1:
            return self._scan(paths)
        changes = union_all(
            *(
                self._scan([path]).withColumn("_age", F.lit(i))
                for i, path in enumerate(paths[1:])
            )
        )
        latest_changes = dedup_keep_last(changes, self.keys, ["_age"]).drop("_age")
        unchanged = join_lookup(self._scan(paths[:1]), changes, self.keys, "left_anti")
        return unchanged.unionByName(latest_changes)


class _VersionedPartitions(_VersionedStore):
    """A partitioned store whose manifest maps each partition to its latest version."""

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(self._part_folders().values())

    def _part_folders(self) -> dict[str, str]:
        partitions = self._manifest().get("parts", {})
        return {
            name: f"{self._folder(version)}/{name}"
            for name, version in partitions.items()
        }

    def _replace(
        self, df: DataFrame, part: Column, *order_by: str, **metadata: int
    ) -> None:
        rebalanced = df.select(*self.schema.names, part.alias("part")).hint(
            "rebalance", "part"
        )
        with self._adding() as (version, staging_path, manifest):
            rebalanced.sortWithinPartitions("part", *order_by).write.partitionBy(
                "part"
            ).parquet(staging_path)
            manifest.update(
                metadata,
                parts=dict.fromkeys(list_names(self.spark, staging_path), version),
            )


class PartitionedTable(_VersionedPartitions):
    """An unkeyed table partitioned by an integer expression and updated one partition at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, part: Column
    ) -> None:
        super().__init__(spark, path, schema)
        self.part = part

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._replace(df, self.part)

    def update(self, part: int, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite one partition using ``transform``. Output rows must belong to that partition."""
        name = f"part={part}"
        if current_path := self._part_folders().get(name):
            with self._adding() as (version, staging_path, manifest):
                transform(self._scan([current_path])).write.parquet(
                    f"{staging_path}/{name}"
                )
                manifest["parts"][name] = version


class LookupTable(_VersionedPartitions):
    """A table hash-bucketed and sorted by ``key`` for looking up a few keys at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key

    def replace(self, df: DataFrame, n_buckets: int) -> None:
        """Overwrite the table with ``df``."""
        self._replace(df, self._bucket(n_buckets), self.key, n_buckets=n_buckets)

    def rows_for(self, materialized_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``materialized_df``, scanning only the matching buckets.

        Non-matching rows are not shuffled unless the keys are too large to broadcast.
        """
        keys = materialized_df.select(self.key)
        bucket_paths = self._part_folders()
        buckets = keys.agg(
            F.collect_set(self._bucket(self._manifest()["n_buckets"]))
        ).first()[0]
        df = self._scan(
            filter(None, (bucket_paths.get(f"part={bucket}") for bucket in buckets))
        )
        lookup_keys = broadcast_if_small(keys, measure_size_bytes(keys))
        return join_lookup(df, lookup_keys, [self.key], "left_semi")

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n_buckets))
