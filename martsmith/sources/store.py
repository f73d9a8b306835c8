"""Parquet tables with atomic append, upsert and replace operations.

Each write goes to a new folder, ``<root>/<table>/commit=<number>-<type>-<token>``, and becomes visible only once
Spark has written its ``_SUCCESS`` marker. Files are never modified or deleted, so a failed job leaves the table
unchanged, and a DataFrame is a snapshot of the table at the time it was read. Each table supports one writer at a
time.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.joins import fits_broadcast, lookup, prefilter_by_keys
from martsmith.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    list_completed_subfolders,
    write_success_marker,
    materialize,
    create_scratch_folder,
)
from martsmith.sources.table import Table

FULL = "full"
APPEND = "append"
MERGED = "merged"
UPSERT = "upsert"
_EDITION = "edition"


def _parse_commit_number(commit: str) -> int:
    return int(commit.removeprefix("commit=").split("-")[0])


def _parse_commit_type(commit: str) -> str:
    return commit.split("-")[1]


def _get_trailing_appends(commits: list[str]) -> list[str]:
    return list(
        takewhile(
            lambda commit: _parse_commit_type(commit) == APPEND, reversed(commits)
        )
    )


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root folder.

    Upserts are merge-on-read: only the given rows are written, and readers merge them with the older rows. After
    ``max_upserts`` upserts, the next one first compacts the table into a full snapshot. After ``max_appends``
    consecutive appends, the next one first merges only those into a few files, so no appended row is merged twice.
    """

    spark: SparkSession
    root: str
    max_upserts: int = 16
    max_appends: int = 64
    draft: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store on shared storage that lasts until the application exits."""
        return cls(spark, create_scratch_folder(spark, "store"))

    @contextmanager
    def edition(self) -> Iterator["Store"]:
        """Yield a transactional view of the store. Its writes are published atomically, only if the block succeeds."""
        token = self.draft or f"{_EDITION}{uuid.uuid4().hex}"
        yield replace(self, draft=token)
        if not self.draft:
            write_success_marker(self.spark, f"{self.root}/_editions/{token}")

    def exists(self, table: Table) -> bool:
        """Return whether the table has a completed commit, even an empty one."""
        return bool(self._commits(table.name))

    def version(self, table: Table) -> int:
        """Return the table's latest commit number, or 0 if it has no commits."""
        return max(map(_parse_commit_number, self._commits(table.name)), default=0)

    def read(
        self,
        table: Table,
        key_filter: Callable[[DataFrame], DataFrame] = lambda scan: scan,
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        ``key_filter`` may drop unwanted keys from each scan before upserts are merged with the older rows. If it
        keeps rows for an unwanted key, those rows may be stale.
        """
        live_commits = self._live_commits(table.name)
        upsert_commits = [
            commit for commit in live_commits if _parse_commit_type(commit) == UPSERT
        ]
        if not upsert_commits:
            return key_filter(self._scan(table, live_commits))
        df = self._scan(
            table, live_commits, _deleted="boolean", commit="string"
        ).filter("_deleted IS NOT TRUE")
        upserted_keys = self._scan(table, upsert_commits, commit="string").selectExpr(
            *table.key, "commit AS _overwritten_in"
        )
        current_df = lookup(
            key_filter(df),
            key_filter(upserted_keys),
            table.key,
            "left_anti",
            "commit < _overwritten_in",
        )
        return current_df.select(*table.columns)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._scan(table, [self._write(table, table.conform(df), FULL)])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table without checking for duplicate keys, and return the written rows."""
        append_commits = _get_trailing_appends(self._commits(table.name))
        if len(append_commits) >= self.max_appends:
            self._write(
                table,
                self._scan(table, append_commits).hint(
                    "rebalance", *table.partition_by
                ),
                MERGED,
            )
        return self._scan(table, [self._write(table, table.conform(df), APPEND)])

    def absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table.

        If the existing keys are too large to broadcast, they are prefiltered by the keys of ``df`` during the scan.
        If few remain, they are broadcast, which avoids shuffling the table or a large batch.
        """
        if not self.exists(table):
            return df
        key_columns = list(table.key)
        existing_keys = self.read(table).select(*key_columns)
        if not fits_broadcast(existing_keys):
            existing_keys = materialize(
                self.read(
                    table, lambda scan: prefilter_by_keys(df, scan, *key_columns)
                ).select(*key_columns)
            )
        return df.join(existing_keys, key_columns, "left_anti")

    def insert_absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Append and return the rows whose key is not already in the table. Keys in ``df`` must be unique."""
        return self.append(table, self.absent(table, df))

    def upsert(self, table: Table, df: DataFrame, delete_if: str = "false") -> None:
        """Upsert ``df`` by the table's key. Keys in ``df`` must be non-null and unique.

        A row that matches the SQL condition ``delete_if`` deletes its key instead.
        """
        live_commits = self._live_commits(table.name)
        changes = table.conform(df, f"({delete_if}) IS TRUE AS _deleted")
        if not live_commits:
            self._write(table, changes.filter("NOT _deleted").drop("_deleted"), FULL)
        else:
            if (
                sum(_parse_commit_type(commit) == UPSERT for commit in live_commits)
                >= self.max_upserts
            ):
                self.compact(table)
            self._write(table, changes, UPSERT)

    def compact(self, table: Table) -> None:
        """Compact the table's appends and upserts into a new full snapshot with the same rows."""
        self._write(table, self.read(table), FULL)

    def new_export_folder(self, name: str) -> str:
        """Return the folder for the next version of an export. Once written, it supersedes earlier versions."""
        return f"{self.root}/{name}/{self._next_commit(name, FULL)}"

    def has_export(self, name: str) -> bool:
        """Return whether the export has a completed version."""
        return bool(self._commits(name))

    def export_folder(self, name: str) -> str:
        """Return the folder containing the latest completed version of an export."""
        commits = self._commits(name)
        if not commits:
            raise FileNotFoundError(f"{self.root} has no export named {name}")
        return f"{self.root}/{name}/{commits[-1]}"

    def superseded_folders(self, name: str) -> list[str]:
        """List the folders of a table or export that new readers no longer use, for cleanup by a retention job."""
        live_commits = set(self._live_commits(name))
        return [
            f"{self.root}/{name}/{commit}"
            for commit in self._commits(name)
            if commit not in live_commits
        ]

    def _commits(self, name: str) -> list[str]:
        commit_tokens = {
            commit: commit.split("-")[2]
            for commit in list_completed_subfolders(self.spark, f"{self.root}/{name}")
        }
        unpublished_tokens = {
            token
            for token in commit_tokens.values()
            if token.startswith(_EDITION) and token != self.draft
        }
        unpublished_tokens.difference_update(
            unpublished_tokens
            and list_completed_subfolders(self.spark, f"{self.root}/_editions")
        )
        return [
            commit
            for commit, token in commit_tokens.items()
            if token not in unpublished_tokens
        ]

    def _live_commits(self, name: str) -> list[str]:
        live_commits: list[str] = []
        for commit in self._commits(name):
            superseded = {
                FULL: live_commits,
                MERGED: _get_trailing_appends(live_commits),
            }.get(_parse_commit_type(commit), [])
            live_commits[len(live_commits) - len(superseded) :] = [commit]
        return live_commits

    def _next_commit(self, name: str, commit_type: str) -> str:
        commit_number = (
            max(map(_parse_commit_number, self._commits(name)), default=0) + 1
        )
        return f"commit={commit_number:09d}-{commit_type}-{self.draft or uuid.uuid4().hex[:8]}"

    def _write(self, table: Table, df: DataFrame, commit_type: str) -> str:
        commit = self._next_commit(table.name, commit_type)
        writer = df.write.options(**table.write_options, **SUCCESS_MARKER_OPTIONS)
        writer.parquet(
            f"{self.root}/{table.name}/{commit}",
            partitionBy=list(table.partition_by) or None,
        )
        return commit

    def _scan(
        self, table: Table, commits: list[str], **extra_columns: str
    ) -> DataFrame:
        stored_table = Table(table.name, {**table.columns, **extra_columns})
        if not commits:
            return stored_table.of(self.spark)
        folder = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(stored_table.ddl).option("basePath", folder)
        return reader.parquet(*(f"{folder}/{commit}" for commit in commits)).selectExpr(
            *stored_table.columns
        )
