"""Versioned merge-on-read Parquet tables that support incremental updates without full rewrites.

Each commit writes a versioned directory of new rows and becomes visible once its marker file exists,
so commits are atomic and idempotent. Readers use the latest version of each key. Once the accumulated
changes reach a set fraction of the table size, they are compacted into a snapshot, which limits write
amplification to a small multiple of the changed data.

Versions older than the second most recent snapshot are never read again. A writer deletes those it
wrote itself; files from earlier runs are left to the storage retention policy.

Concurrent writers are not supported.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnsmith import storage
from turnsmith.functions.literals import literal_table
from turnsmith.operators.joins import join_sparse_keys
from turnsmith.operators.ordered import first_n_per_group
from turnsmith.session import run_concurrently
from turnsmith.sources.tables import read_table

_ROWS = "rows"
_KEYS = "keys"
_SNAPSHOT = "snapshot"
_SNAPSHOT_CHANGE_RATIO = 0.25


@dataclass(frozen=True)
class _VersionedTable(ABC):
    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    base: str | None = None
    """Path to a read-only Parquet table holding the initial rows, before the first commit."""
    changes_per_snapshot: int = 32
    """Minimum number of commits between snapshots."""
    _written: list[tuple[int, str]] = field(
        default_factory=list, init=False, repr=False
    )

    @abstractmethod
    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were just before version ``before``.

        History is only available back to the second most recent snapshot.
        """

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self._finished(_ROWS), default=-1) + 1

    def _conformed(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*[F.col(field.name).cast(field.dataType) for field in fields])

    def _commit(self, version: int, dfs_by_kind: dict[str, DataFrame]) -> None:
        if storage.exists(self.spark, self._marker(_ROWS, version)):
            return
        self._write(version, dfs_by_kind, marker=_ROWS)
        if (version + 1) % self.changes_per_snapshot == 0 and self._needs_snapshot():
            prev_snapshot_version = max(self._finished(_SNAPSHOT), default=-1)
            self._write(version, {_SNAPSHOT: self.read()}, marker=_SNAPSHOT)
            while self._written[0][0] < prev_snapshot_version:
                storage.remove(self.spark, self._written.pop(0)[1])

    def _write(
        self, version: int, dfs_by_kind: dict[str, DataFrame], marker: str
    ) -> None:
        dfs_by_path = {
            self._path(kind, version): df for kind, df in dfs_by_kind.items()
        }
        run_concurrently(
            self.spark,
            [
                partial(df.write.parquet, path, "overwrite")
                for path, df in dfs_by_path.items()
            ],
        )
        storage.write_text(self.spark, self._marker(marker, version), "")
        self._written.extend(
            (version, path) for path in [self._marker(marker, version), *dfs_by_path]
        )

    def _needs_snapshot(self) -> bool:
        base_path, versions = self._layer_paths(None)
        changed_bytes = sum(
            storage.size_in_bytes(self.spark, self._path(_ROWS, version))
            for version in versions
        )
        return (
            not base_path
            or changed_bytes
            >= _SNAPSHOT_CHANGE_RATIO * storage.size_in_bytes(self.spark, base_path)
        )

    def _layer_paths(self, before: int | None) -> tuple[str | None, list[int]]:
        """Return the latest snapshot path (falling back to ``base``) and the versions to apply on top of it."""
        snapshot_version = max(self._finished(_SNAPSHOT, before), default=-1)
        base_path = (
            self._path(_SNAPSHOT, snapshot_version)
            if snapshot_version >= 0
            else self.base
        )
        return base_path, [
            version
            for version in self._finished(_ROWS, before)
            if version > snapshot_version
        ]

    def _layers(self, before: int | None) -> tuple[DataFrame | None, list[int]]:
        base_path, versions = self._layer_paths(before)
        return (
            read_table(self.spark, base_path, self.schema) if base_path else None
        ), versions

    def _changes(self, kind: str, versions: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not versions:
            return literal_table(self.spark, [], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", storage.join_path(self.folder, kind)
        )
        return reader.parquet(*[self._path(kind, version) for version in versions])

    def _finished(self, marker: str, before: int | None = None) -> list[int]:
        versions = map(int, storage.list_names(self.spark, self._marker(marker)))
        return [version for version in versions if before is None or version < before]

    def _marker(self, kind: str, version: int | str = "") -> str:
        return storage.join_path(self.folder, "finished", kind, str(version))

    def _path(self, kind: str, version: int) -> str:
        return storage.join_path(self.folder, kind, f"version={version}")


class KeyedTable(_VersionedTable):
    """A versioned table with one row per key."""

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing any existing row with the same key."""
        self._commit(version, {_ROWS: self._conformed(df)})

    def upserted(self, version: int) -> DataFrame:
        """Return the rows upserted in a recent version. Version -1 precedes the first commit and is empty."""
        return self._changes(_ROWS, [version] if version >= 0 else []).drop("version")

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key prior to version ``before``. ``keys`` filters rows ahead of the shuffle."""
        base_df, versions = self._layers(before)
        df = self._changes(_ROWS, versions)
        if base_df is None and not versions:
            return df.drop("version")
        if base_df is not None:
            df = df.unionByName(base_df.withColumn("version", F.lit(-1)))
        if keys is not None:
            df = join_sparse_keys(df, keys.select(*self.key), self.key, "left_semi")
        return first_n_per_group(df, self.key, [F.desc("version")], 1, "_age").drop(
            "version", "_age"
        )


class GroupedTable(_VersionedTable):
    """A versioned table with any number of rows per key, which are replaced as a group."""

    def replace(self, version: int, keys: DataFrame, df: DataFrame) -> None:
        """Replace all existing rows for ``keys`` with the rows of ``df``. Keys with no new rows are deleted."""
        self._commit(
            version, {_KEYS: keys.select(*self.key), _ROWS: self._conformed(df)}
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table state prior to version ``before``. Data rows are filtered by key and never grouped."""
        base_df, versions = self._layers(before)
        changes = self._changes(_ROWS, versions)
        columns = changes.drop("version").columns
        if not versions:
            return changes.select(columns) if base_df is None else base_df
        versions_desc = F.sort_array(F.collect_set("version"), asc=False).alias(
            "_versions"
        )
        changed_keys = (
            self._changes(_KEYS, versions).groupBy(*self.key).agg(versions_desc)
        )
        if len(versions) > 1:
            # Anti-join on superseded versions, instead of selecting the latest, to avoid shuffling current rows.
            superseded = changed_keys.select(
                *self.key,
                F.explode(F.slice("_versions", 2, len(versions))).alias("version"),
            )
            keyed_changes = changes.dropna(subset=list(self.key))
            changes = join_sparse_keys(
                keyed_changes, superseded, [*self.key, "version"], "left_anti"
            )
        if base_df is None:
            return changes.select(columns)
        unchanged_df = join_sparse_keys(
            base_df, changed_keys.drop("_versions"), self.key, "left_anti"
        )
        return changes.select(columns).unionByName(unchanged_df)
