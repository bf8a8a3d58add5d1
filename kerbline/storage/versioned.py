"""Idempotent Parquet output that commits each batch exactly once, even across retries.

Plain Parquet has no transactions, so a crash while overwriting a merge target loses the table.
Data is therefore always written to a new directory and then committed with a single rename.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.grouping import first_per_group
from kerbline.operators.joins import join_null_safe
from kerbline.storage.files import Folder

# Metadata columns on change rows: the table version that added the row, and an optional tombstone flag for its key.
VERSION = "_version"
DELETED = "_deleted"

# Applies the changes from one or more batches to the base rows and returns the merged result.
Merge = Callable[[DataFrame, DataFrame], DataFrame]

# A bucket is compacted when its pending changes exceed this fraction of its size, which bounds write amplification.
# Below that threshold, changes are only consolidated into fewer directories once the directory limit is reached.
COMPACTION_SHARE = 0.25
MOST_WAITING_FOLDERS = 64

_BUCKET = "bucket"
# Retain recent versions so that in-flight readers have time to finish.
_RETAINED_VERSIONS = 10


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .filter("false")
    )


def _read_folders(
    spark: SparkSession, folder: Folder, names: Iterable[str], schema: StructType
) -> DataFrame:
    """Recursively read the named entries as Parquet, skipping any that do not exist."""
    paths = [folder.path_of(name) for name in names if folder.exists(name)]
    return (
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if paths
        else _create_empty_df(spark, schema)
    )


def replace_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge function that applies the latest change for each key as an upsert or delete."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        latest_changes = first_per_group(changes, keys, [F.desc(VERSION)])
        unchanged_df = join_null_safe(
            stored, latest_changes.select(*keys), keys, "left_anti"
        )
        if DELETED in latest_changes.columns:
            latest_changes = latest_changes.filter(~F.col(DELETED))
        return unchanged_df.unionByName(latest_changes.select(*stored.columns))

    return merge


class BatchFolder:
    """An append-only directory with one ``batch=<id>`` partition per batch, readable as plain Parquet."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without writing if it is already committed."""
        partition_dir = f"batch={batch_id}"
        if self._folder.exists(partition_dir):
            return False
        # Readers skip names that start with an underscore.
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        rows.write.parquet(self._folder.path_of(staging_dir))
        self._folder.rename(staging_dir, partition_dir)
        return True

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all committed batches if ``batch_id`` is None."""
        name = "." if batch_id is None else f"batch={batch_id}"
        return _read_folders(self._spark, self._folder, [name], self._schema)


class DatedFolder:
    """An append-only directory with ``date=<date>/batch=<id>`` partitions, allowing partition pruning by date.

    A batch is committed one date at a time. A retry after a crash adds only the missing dates.
    """

    _NO_DATE = "__HIVE_DEFAULT_PARTITION__"

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch. ``rows`` must have a ``date`` column."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        rows.hint("rebalance", "date").write.partitionBy("date").parquet(
            self._folder.path_of(staging_dir)
        )
        for name in self._folder.names(staging_dir):
            if name.startswith("date=") and not self._folder.exists(
                f"{name}/batch={batch_id}"
            ):
                self._folder.rename(f"{staging_dir}/{name}", f"{name}/batch={batch_id}")
        self._folder.remove(staging_dir)

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read all partitions, or only ``dates`` (an empty string means null) without listing the others."""
        names = (
            ["."]
            if dates is None
            else [f"date={date or self._NO_DATE}" for date in dates]
        )
        return _read_folders(self._spark, self._folder, names, self._schema)


class _BucketPart(NamedTuple):
    """A data directory for one bucket, holding either base rows or pending changes."""

    bucket: int
    name: str
    size: int
    waiting: bool


def _filter_by_buckets(
    parts: list[_BucketPart], buckets: set[int]
) -> list[_BucketPart]:
    return [part for part in parts if part.bucket in buckets]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    parts: list[_BucketPart] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    bucket_by: str | None = None

    @property
    def file_name(self) -> str:
        return f"_versions/{self.number:012d}.json"

    @property
    def folders(self) -> set[str]:
        """Each part's directory and the root directory of the write that produced it."""
        return {
            name
            for part in self.parts
            for name in (part.name, part.name.partition(f"/{_BUCKET}=")[0])
        }

    def has_taken(self, source: str, batch_id: int) -> bool:
        return batch_id <= self.last_batches.get(source, -1)


class VersionedTable:
    """A merge-on-read table that supports batch overwrites and upserts from one writer at a time.

    Each version is a JSON manifest listing the data directories and the last committed batch per source. Readers
    apply pending changes, so an upsert is visible immediately and its cost is proportional to the batch size.

    ``bucket_by`` is a SQL expression that must return a non-null integer, identical for all rows and changes
    that ``merge`` needs to process together. Buckets are read, merged and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Merge | None = None,
        bucket_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._merge, self._bucket_by = merge, bucket_by
        self._own_versions: deque[_Version] = deque()
        self._own_folders: set[str] = set()

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to ``buckets``. The result is empty before the first commit."""
        parts = self._latest().parts
        return self._rows(
            parts if buckets is None else _filter_by_buckets(parts, set(buckets))
        )

    def publish(self, rows: DataFrame, source: str, batch_id: int = 0) -> bool:
        """Overwrite the table with ``rows``. Return False without writing if the batch is already committed."""
        current = self._latest()
        if current.has_taken(source, batch_id):
            return False
        self._commit(current, self._write(rows, waiting=False), source, batch_id)
        return True

    def upsert(self, changes: DataFrame, source: str, batch_id: int = 0) -> bool:
        """Merge ``changes`` into the table. Return False without writing if the batch is already committed."""
        current = self._latest()
        if current.has_taken(source, batch_id):
            return False
        new_parts = self._write(
            changes.withColumn(VERSION, F.lit(current.number + 1).cast("bigint")),
            waiting=True,
        )
        self._commit(
            current, self._compacted([*current.parts, *new_parts]), source, batch_id
        )
        return True

    def superseded_paths(self) -> list[str]:
        """List paths from earlier runs that no retained version references. Deletion is left to the table's owner."""
        versions = [self._version(name) for name in self._folder.names("_versions")]
        expired = versions[:-_RETAINED_VERSIONS]
        retained = versions[-_RETAINED_VERSIONS:]
        unreferenced = {
            name
            for version in expired
            for name in (version.file_name, *version.folders)
        }
        unreferenced.difference_update(*(version.folders for version in retained))
        return sorted(
            self._folder.path_of(name)
            for name in unreferenced
            if self._folder.exists(name)
        )

    def _compacted(self, parts: list[_BucketPart]) -> list[_BucketPart]:
        parts_by_bucket: dict[int, list[_BucketPart]] = {}
        for part in parts:
            parts_by_bucket.setdefault(part.bucket, []).append(part)
        to_compact, to_consolidate = [], []
        for oldest_part, *newer_parts in parts_by_bucket.values():
            if (
                sum(part.size for part in newer_parts)
                > COMPACTION_SHARE * oldest_part.size
            ):
                to_compact += [oldest_part, *newer_parts]
            elif len(newer_parts) >= MOST_WAITING_FOLDERS:
                to_consolidate += sorted(newer_parts, key=lambda part: part.size)[
                    : len(newer_parts) // 2
                ]
        replaced_parts = {*to_compact, *to_consolidate}
        return [
            *(part for part in parts if part not in replaced_parts),
            *(self._write(self._rows(to_compact), waiting=False) if to_compact else []),
            *(
                self._write(self._changes(to_consolidate), waiting=True)
                if to_consolidate
                else []
            ),
        ]

    def _version(self, name: str) -> _Version:
        manifest = json.loads(self._folder.read_text(f"_versions/{name}"))
        return _Version(
            **{**manifest, "parts": [_BucketPart(*part) for part in manifest["parts"]]}
        )

    def _latest(self) -> _Version:
        names = self._folder.names("_versions")
        latest = (
            self._version(names[-1]) if names else _Version(bucket_by=self._bucket_by)
        )
        if latest.bucket_by != self._bucket_by:
            raise ValueError(
                f"the table at {self._folder.path} is laid out by {latest.bucket_by}"
            )
        return latest

    def _merged(self, parts: Iterable[_BucketPart]) -> DataFrame:
        paths = [self._folder.path_of(part.name) for part in parts if not part.waiting]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else _create_empty_df(self._spark, self._schema)
        )

    def _changes(self, parts: Iterable[_BucketPart]) -> DataFrame:
        return self._spark.read.parquet(
            *(self._folder.path_of(part.name) for part in parts if part.waiting)
        )

    def _rows(self, parts: list[_BucketPart]) -> DataFrame:
        """Read ``parts``, merging only the buckets that have pending changes."""
        changed_buckets = {part.bucket for part in parts if part.waiting}
        unchanged_df = self._merged(
            part for part in parts if part.bucket not in changed_buckets
        )
        if not changed_buckets:
            return unchanged_df
        if self._merge is None:
            raise ValueError(
                f"the table at {self._folder.path} needs a merge function to apply changes"
            )
        merged_df = self._merge(
            self._merged(_filter_by_buckets(parts, changed_buckets)),
            self._changes(parts),
        )
        return unchanged_df.union(merged_df.select(*self._schema.names))

    def _write(self, rows: DataFrame, waiting: bool) -> list[_BucketPart]:
        write_dir = f"data/{uuid.uuid4().hex}"
        if self._bucket_by is None:
            rows.write.parquet(self._folder.path_of(write_dir))
            bucket_dirs = {0: write_dir}
        else:
            bucketed_df = rows.withColumn(_BUCKET, F.expr(self._bucket_by)).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.partitionBy(_BUCKET).parquet(
                self._folder.path_of(write_dir)
            )
            partition_names = (
                entry
                for entry in self._folder.names(write_dir)
                if entry.startswith(f"{_BUCKET}=")
            )
            bucket_dirs = {
                int(entry.partition("=")[2]): f"{write_dir}/{entry}"
                for entry in partition_names
            }
        self._own_folders |= {write_dir, *bucket_dirs.values()}
        return [
            _BucketPart(bucket, name, self._folder.size(name), waiting)
            for bucket, name in bucket_dirs.items()
        ]

    def _commit(
        self, current: _Version, parts: list[_BucketPart], source: str, batch_id: int
    ) -> None:
        version = _Version(
            current.number + 1,
            parts,
            {**current.last_batches, source: batch_id},
            self._bucket_by,
        )
        staging_file = f"_draft-{uuid.uuid4().hex}.json"
        self._folder.write_text(staging_file, json.dumps(asdict(version)))
        self._folder.rename(staging_file, version.file_name)
        self._own_versions.append(version)
        self._retire_own_files()

    def _retire_own_files(self) -> None:
        """Delete expired versions written by this instance. Files from earlier runs are never deleted."""
        if len(self._own_versions) > _RETAINED_VERSIONS:
            self._folder.remove(self._own_versions.popleft().file_name)
        referenced_dirs = set().union(
            *(version.folders for version in self._own_versions)
        )
        for name in self._own_folders - referenced_dirs:
            self._folder.remove(name)
        self._own_folders &= referenced_dirs
