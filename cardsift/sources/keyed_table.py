"""A Parquet table that is kept current by adding folders of changed rows instead of being rewritten."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import latest_per_key, union_by_name
from cardsift.sources import files
from cardsift.sources.bucketed import read_bucketed, write_bucketed
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize, scratch_scope

MAX_LISTED_VALUES = 1_000


class KeyedTable:
    """A table with one current row per key, built by applying versioned deltas to the `initial` rows.

    Commits are atomic, and their cost scales with the size of the delta rather than the table.
    Every `fold_after` versions, the deltas are compacted into one folder, or into a new full snapshot once they
    reach half the base row count. Folders superseded by compaction are no longer read and can be archived.

    Snapshots are bucketed by key, so applying deltas does not shuffle them, and each bucket is sorted by
    `sorted_by`. Selective lookups on the key or the sort columns skip most of a snapshot.
    """

    def __init__(
        self,
        folder: JobFolder,
        key: Sequence[str],
        initial: DataFrame,
        fold_after: int = 16,
        sorted_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.key = list(key)
        self.initial = initial
        self.fold_after = fold_after
        self.sorted_by = list(sorted_by or key)

    @classmethod
    def empty(
        cls,
        folder: JobFolder,
        key: Sequence[str],
        schema: StructType | str,
        sorted_by: Sequence[str] = (),
    ) -> "KeyedTable":
        """Create a table with no initial rows."""
        return cls(
            folder,
            key,
            folder.spark.createDataFrame([], schema).limit(0),
            sorted_by=sorted_by,
        )

    @classmethod
    def from_exports(
        cls,
        folder: JobFolder,
        key: Sequence[str],
        exports: DataFrame,
        build: Callable[[DataFrame], DataFrame],
        sorted_by: Sequence[str] = (),
    ) -> "KeyedTable":
        """Create a table with `build(exports)` as its initial snapshot in `from_exports` and deltas in `from_feed`."""
        path = folder.path_of("from_exports")
        if not folder.has("from_exports"):
            with scratch_scope(folder.spark):
                write_bucketed(
                    build(exports), path, key, sorted_by or key, exports.count()
                )
        return cls(
            folder.subfolder("from_feed"),
            key,
            read_bucketed(folder.spark, path),
            sorted_by=sorted_by,
        )

    def _live_folders(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """Return the latest snapshot folder, if any, and the delta folders to apply to it, oldest first."""
        snapshot, delta_folders = [], []
        for name in files.list_names(self.folder.spark, self.folder.path):
            version, _, kind = name.partition("-")
            if not version.isdigit() or (before is not None and int(version) >= before):
                continue
            if kind == "snapshot":
                snapshot, delta_folders = [name], []
            else:
                delta_folders = [name] if kind == "folded" else [*delta_folders, name]
        return snapshot, delta_folders

    def _load(self, name: str) -> DataFrame:
        if name.endswith("snapshot"):
            return read_bucketed(self.folder.spark, self.folder.path_of(name))
        return self.folder.spark.read.schema(self.initial.schema).parquet(
            self.folder.path_of(name)
        )

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        indexed_deltas = (
            df.withColumn("_turn", lit(index)) for index, df in enumerate(deltas)
        )
        return latest_per_key(union_by_name(*indexed_deltas), self.key, ["_turn"]).drop(
            "_turn"
        )

    def _overlay(self, base: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        if not deltas:
            return base
        changed_keys = union_by_name(*deltas).select(*self.key)
        return self._newest(deltas).unionByName(
            base.join(changed_keys, self.key, "left_anti")
        )

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        snapshot, delta_folders = self._live_folders()
        return max(
            (int(name.partition("-")[0]) for name in snapshot + delta_folders),
            default=-1,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state just prior to version `before`."""
        snapshot, delta_folders = self._live_folders(before)
        base = self._load(*snapshot) if snapshot else self.initial
        return self._overlay(base, [self._load(name) for name in delta_folders])

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Filter `read(before)` to the rows matching `lookup_df`, a single column of distinct values.

        Small value sets are pushed down as a filter. Larger ones use a semi join, which needs no shuffle on the key.
        """
        df, (column,) = self.read(before), lookup_df.columns
        values = [value for (value,) in lookup_df.take(MAX_LISTED_VALUES + 1)]
        if len(values) <= MAX_LISTED_VALUES:
            return df.filter(col(column).isin(values))
        if self.key == [column]:
            return df.join(lookup_df, column, "left_semi").select(*df.columns)
        return join_lookup(df, lookup_df, [column], "left_semi")

    def commit(self, changes: DataFrame, version: int) -> None:
        """Commit `changes` as `version`. Keys must be unique and non-null. Recommitting a version is a no-op."""
        if version <= self.latest_version():
            return
        new_delta = changes.to(self.initial.schema.toNullable())
        kind = "changes"
        snapshot, delta_folders = self._live_folders()
        if len(delta_folders) >= self.fold_after:
            base = self._load(*snapshot) if snapshot else self.initial
            deltas = [self._load(name) for name in delta_folders]
            n_changed = union_by_name(*deltas).count()
            n_base = base.count()
            if 2 * n_changed >= n_base:
                merged_df = self._overlay(base, [*deltas, materialize(new_delta)])
                path = self.folder.path_of(f"{version:010d}-snapshot")
                write_bucketed(
                    merged_df, path, self.key, self.sorted_by, n_changed + n_base
                )
                return
            new_delta = self._newest([*deltas, new_delta])
            kind = "folded"
        files.publish(
            self.folder.spark,
            self.folder.path_of(f"{version:010d}-{kind}"),
            new_delta.write.parquet,
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert `changes` as the next version, skipping the commit if there are no rows."""
        changes = materialize(changes.select(*self.initial.columns))
        if not changes.isEmpty():
            self.commit(changes, self.latest_version() + 1)


class AppendOnlyTable(KeyedTable):
    """A keyed table whose deltas only insert new keys, so reads do not require a join."""

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        return union_by_name(*deltas)

    def _overlay(self, base: DataFrame, deltas: Sequence[DataFrame]) -> DataFrame:
        return union_by_name(base, *deltas)
