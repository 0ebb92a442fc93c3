"""Versioned Parquet tables that are written incrementally and stay consistent if a job fails mid-write.

Each commit writes a new directory and then an empty marker file, and readers only see directories with a
marker. Commits are therefore atomic, even on an object store, and nothing is ever overwritten or deleted.
A table supports one writer at a time. An instance sees the commits completed before it was opened plus its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit.operators.joins import null_safe_semi_join
from plaudit.sources.files import Location
from plaudit.sources.reports import create_small_df

# Tombstone column that flags the rows ``KeyedTable.merge`` should delete.
DELETED = "_deleted"

# Commit kinds: a full snapshot, the delta of one merge, or all deltas since the last snapshot compacted into one.
_ROWS = "rows"
_CHANGES = "changes"
_GATHERED = "gathered"


class Commit(NamedTuple):
    """A completed write. The attempt ID keeps its directory separate from those of failed attempts."""

    number: int
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{self.kind}-{self.attempt}"

    @classmethod
    def from_name(cls, name: str) -> Commit:
        version, kind, attempt = name.split("-")
        return cls(int(version), kind, attempt)


class VersionedTable:
    """A table with the given DDL schema, stored as a sequence of numbered commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.steps = [
            Commit.from_name(name)
            for name in Location(spark, f"{path}/_finished").children()
        ]

    @property
    def next_number(self) -> int:
        """The lowest version number available for a new commit."""
        return self.steps[-1].number + 1 if self.steps else 0

    def folder(self, commit: Commit) -> str:
        """Return the directory containing a commit's Parquet files."""
        return f"{self.path}/step={commit.name}"

    def unused_folders(self) -> list[str]:
        """List the directories of aborted or superseded commits, for retention cleanup."""
        names = Location(self.spark, self.path).children()
        commit_dirs = {
            f"{self.path}/{name}" for name in names if name.startswith("step=")
        }
        return sorted(
            commit_dirs - {self.folder(commit) for commit in self._needed_steps()}
        )

    def _needed_steps(self) -> list[Commit]:
        return self.steps

    def _write(
        self, version: int, kind: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        if version < self.next_number:
            return
        commit = Commit(version, kind, uuid.uuid4().hex)
        df.write.parquet(self.folder(commit), partitionBy=partition_by)
        Location(self.spark, f"{self.path}/_finished/{commit.name}").create()
        self.steps.append(commit)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.schema}, {DELETED} boolean, step string"
        if not commits:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self.folder, commits))
        )


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(
        self, version: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``df`` as ``version``, unless that version is already committed."""
        self._write(version, _ROWS, df.select(self.columns), partition_by)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._scan(self.steps).select(self.columns)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key.

    A merge writes only a delta of changed rows, which readers apply to the latest snapshot. Deltas are
    compacted into one commit once there are ``max_merges`` of them. A new snapshot is written only when the
    deltas reach half the size of the current one, so write cost is proportional to the amount of changed data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_merges: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.max_merges = max_merges

    def replace(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot at ``version``, unless that version is already committed."""
        self._write(version, _ROWS, df.select(self.columns))

    def merge(self, version: int, changes: DataFrame) -> None:
        """Upsert one row per key as ``version``, unless that version is already committed.

        Rows where the optional ``DELETED`` column is true delete their key.
        """
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        changes = changes.select(*self.columns, is_deleted.alias(DELETED))
        snapshot = self._current_steps()[:1]
        deltas = self._current_steps()[1:]
        if not snapshot:
            self.replace(version, changes.filter(~F.col(DELETED)))
        elif len(deltas) < self.max_merges:
            self._write(version, _CHANGES, changes)
        elif 2 * self._n_bytes(deltas) < self._n_bytes(snapshot):
            self._write(
                version,
                _GATHERED,
                self._without(self._latest(self._scan(deltas)), changes).union(changes),
            )
        else:
            self.replace(version, self._overlay(self.read(), changes))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state prior to version ``before``."""
        commits = self._current_steps(before)
        snapshot = self._scan(commits[:1]).select(self.columns)
        return (
            snapshot
            if len(commits) <= 1
            else self._overlay(snapshot, self._latest(self._scan(commits[1:])))
        )

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``keys``, which contains some or all of the key columns.

        The scan is filtered first, so only the versions of matching rows are shuffled.
        """
        row_versions = null_safe_semi_join(
            self._scan(self._current_steps(before)), keys
        )
        return self._latest(row_versions).filter(~F.col(DELETED)).select(self.columns)

    def _current_steps(self, before: int | None = None) -> list[Commit]:
        """Return the latest snapshot commit and the delta commits to apply to it."""
        active_commits = []
        for commit in self.steps:
            if before is None or commit.number < before:
                n_retained = {_ROWS: 0, _GATHERED: 1, _CHANGES: len(active_commits)}[
                    commit.kind
                ]
                active_commits = [*active_commits[:n_retained], commit]
        return active_commits

    def _needed_steps(self) -> list[Commit]:
        # A stream that replays its last batch reads the table as it was before that batch.
        return self._current_steps(before=self.next_number - 1) + self._current_steps()

    def _n_bytes(self, commits: Sequence[Commit]) -> int:
        return sum(
            Location(self.spark, self.folder(commit)).size() for commit in commits
        )

    def _latest(self, row_versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.columns, DELETED), "step")
        latest_df = (
            row_versions.groupBy(self.key)
            .agg(latest_row.alias("latest"))
            .select("latest.*")
        )
        return latest_df.fillna(False, DELETED)

    def _without(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"old.`{name}` <=> changes.`{name}`" for name in self.key)
        )
        return df.alias("old").join(
            changes.alias("changes"), join_condition, "left_anti"
        )

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self._without(snapshot, changes).unionByName(
            changes.filter(~F.col(DELETED)).select(self.columns)
        )
