"""Atomic, idempotent updates to a Parquet table with one row per key, rewriting only the affected buckets."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.sources import files
from drawsight.sources.schema import Table
from drawsight.sources.tables import create_literal_df

FIRST_BUCKETS = 8
# The bucket count doubles whenever the average bucket size exceeds this threshold.
BUCKET_BYTES = 64 << 20
_RETAINED_VERSIONS = 3


class BucketSet(NamedTuple):
    """A subset of a table's hash buckets. ``count`` is the total number of buckets and is a power of two."""

    count: int
    buckets: frozenset[int]

    def among(self, count: int) -> BucketSet:
        """Map this set onto ``count`` buckets, returning the smallest set that covers the same keys."""
        modulus = min(count, self.count)
        remainders = {bucket % modulus for bucket in self.buckets}
        return BucketSet(
            count,
            frozenset(
                bucket for bucket in range(count) if bucket % modulus in remainders
            ),
        )


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the bucket count, and the directory and size in bytes of each non-empty bucket."""

    count: int
    folders: dict[int, tuple[str, int]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str, copy: str) -> TableVersion:
        """Load the version in the commit directory ``copy``. Without a manifest, that directory is the whole table."""
        if not files.exists(spark, f"{path}/{copy}/_version.json"):
            return cls(1, {0: (copy, files.size(spark, f"{path}/{copy}"))})
        manifest = files.read_json(spark, f"{path}/{copy}/_version.json")
        return cls(
            manifest["count"],
            {
                int(bucket): tuple(entry)
                for bucket, entry in manifest["folders"].items()
            },
        )

    @property
    def names(self) -> set[str]:
        """The bucket directories in this version, relative to the table path."""
        return {folder for folder, _ in self.folders.values()}

    @property
    def due_count(self) -> int:
        """The target bucket count for the table's current size."""
        full_buckets = sum(size for _, size in self.folders.values()) // BUCKET_BYTES
        return max(self.count, 1 << full_buckets.bit_length())


def list_applied_changes(spark: SparkSession, path: str) -> list[list[str]]:
    """Return the commit directory and change ID of each change applied to a keyed table, oldest first."""
    return [name.split(".", 1) for name in files.list_names(spark, f"{path}/_applied")]


class KeyedTable:
    """A single-writer, copy-on-write table that applies each change exactly once, tracked by its change ID.

    Parquet cannot be updated in place, so rows are hash-bucketed on the ``bucket_by`` column. A change writes new
    directories for the affected buckets and a manifest of all current directories, then commits by creating an empty
    marker, ``_applied/<commit_dir>.<change_id>``. Readers use the latest marker, so a failure at any point leaves the
    last committed version intact. A writer deletes only the expired directories it wrote, never those of earlier runs.
    """

    def __init__(self, spark: SparkSession, path: str, table: Table) -> None:
        self.spark = spark
        self.path = path
        self.table = table
        commits = list_applied_changes(spark, path)
        current_version = (
            TableVersion.load(spark, path, commits[-1][0])
            if commits
            else TableVersion(FIRST_BUCKETS)
        )
        self._versions = deque([current_version], _RETAINED_VERSIONS)
        self._applied = {encoded_id for _, encoded_id in commits}
        self._written: set[str] = set()

    def read(self, scope: BucketSet | None = None) -> DataFrame:
        """Read the latest committed version, optionally pruned to ``scope``. The table is empty until the first commit.

        ``scope`` may come from another table that is bucketed on the same column.
        """
        version = self._versions[-1]
        scope = scope or BucketSet(1, frozenset([0]))
        selected_buckets = scope.among(version.count).buckets
        paths = [
            f"{self.path}/{folder}"
            for bucket, (folder, _) in version.folders.items()
            if bucket in selected_buckets
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.table.schema)
        df = self.spark.read.schema(self.table.schema).parquet(*paths)
        return (
            df.filter(self._bucket(scope.count).isin(*scope.buckets))
            if scope.count > version.count
            else df
        )

    def scope_of(self, rows: DataFrame) -> BucketSet | None:
        """Return the buckets that ``rows`` hash to, or None (all buckets) if the table is new or needs rebucketing."""
        version = self._versions[-1]
        if not version.folders or version.due_count > version.count:
            return None
        affected_buckets = rows.select(self._bucket(version.count)).distinct().collect()
        return BucketSet(
            version.count, frozenset(bucket for (bucket,) in affected_buckets)
        )

    def widen(self, scope: BucketSet | None) -> BucketSet | None:
        """Map another table's ``scope`` onto this table's buckets. Use the result like that of ``scope_of``."""
        version = self._versions[-1]
        return (
            scope.among(version.count)
            if scope and version.due_count == version.count
            else None
        )

    def has_applied(self, change_id: str) -> bool:
        """Check whether ``change_id`` has already been committed."""
        return quote(change_id, safe="") in self._applied

    def apply(
        self,
        change_id: str,
        update_fn: Callable[[DataFrame], DataFrame],
        scope: BucketSet | None = None,
    ) -> None:
        """Rewrite the rows in ``scope`` (default: all) with ``update_fn``, unless ``change_id`` is already committed."""
        if self.has_applied(change_id):
            return
        commit_dir = f"{len(self._applied) + 1:010d}-{uuid.uuid4().hex}"
        encoded_id = quote(change_id, safe="")
        current_version = self._versions[-1]
        if scope and scope.count != current_version.count:
            raise ValueError(
                "The scope of a change must consist of this table's own buckets."
            )
        num_buckets = current_version.count if scope else current_version.due_count
        updated_df = (
            update_fn(self.read(scope))
            .to(self.table.schema)
            .withColumn("bucket", self._bucket(num_buckets))
        )
        updated_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            f"{self.path}/{commit_dir}"
        )

        folders = {
            bucket: entry
            for bucket, entry in current_version.folders.items()
            if scope and bucket not in scope.buckets
        }
        for folder in (
            f"{commit_dir}/{bucket_dir}"
            for bucket_dir in files.list_names(self.spark, f"{self.path}/{commit_dir}")
        ):
            folders[int(folder.rpartition("=")[2])] = folder, files.size(
                self.spark, f"{self.path}/{folder}"
            )
            self._written.add(folder)
        new_version = TableVersion(num_buckets, folders)
        files.write_json(
            self.spark, f"{self.path}/{commit_dir}/_version.json", asdict(new_version)
        )
        files.mark(self.spark, f"{self.path}/_applied/{commit_dir}.{encoded_id}")
        self._versions.append(new_version)
        self._applied.add(encoded_id)
        self._discard_outdated()

    def upsert(self, change_id: str, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by key and return the updated table."""
        key_cols = list(self.table.key)
        value_struct = F.struct(
            *[name for name in self.table.columns if name not in key_cols]
        )

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            joined_df = existing_df.select(*key_cols, value_struct.alias("old")).join(
                rows.select(*key_cols, value_struct.alias("new")), key_cols, "full"
            )
            return joined_df.withColumn("current", F.coalesce("new", "old")).select(
                *key_cols, "current.*"
            )

        self.apply(change_id, merge_updates, self.scope_of(rows))
        return self.read()

    def _bucket(self, count: int) -> Column:
        bucket_col = self.table.bucket_by or self.table.key[0]
        return F.pmod(
            F.xxhash64(F.col(bucket_col).cast(self.table.types[bucket_col])),
            F.lit(count),
        )

    def _discard_outdated(self) -> None:
        for folder in self._written.difference(
            *(version.names for version in self._versions)
        ):
            fs, hadoop_path = files.get_filesystem_and_path(
                self.spark, f"{self.path}/{folder}"
            )
            fs.delete(hadoop_path, True)
            self._written.remove(folder)
