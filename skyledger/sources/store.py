"""Plain Parquet tables under one root folder, with exactly-once writes across multiple tables.

A table is a folder, optionally partitioned, that `spark.read.parquet` can read directly. Tables that are always
fully overwritten are stored as numbered snapshots instead, and the highest number is the current one.

A job stages its files, then writes a small commit record with its progress and the files' target paths. No change
is visible until that record exists. Once it does, the next run to open the store completes any pending moves.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    lit,
    regexp_extract,
    substring,
    translate,
    when,
)

from skyledger.functions.times import as_utc, to_utc_ntz
from skyledger.operators.skew import fits_broadcast
from skyledger.runtime import run_concurrently, scratch_scope
from skyledger.schemas import Schema, to_ddl, create_empty_df
from skyledger.sources.files import Folder

UNDATED_PARTITION = "undated"
# Replaced files from earlier runs are moved here. The library only deletes files created by the current run.
RETIRED_FOLDER = "_retired"
# Job name shared by all writers of the weather tables, so that overlapping transactions can't both commit.
WEATHER_JOB = "weather"

# Retain this many snapshots so that in-flight readers have time to finish.
_SNAPSHOTS_TO_RETAIN = 3
_PARTITION_NAMES = {"timestamp": "hour", "date": "day", "bigint": "batch", None: "all"}


class CommitConflictError(RuntimeError):
    """Another run of the same job committed first. Nothing was changed, and it is safe to retry."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition, optionally `partitioned_by` a timestamp's UTC hour, a date or a batch number."""

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    partitioned_by: str | None = None
    is_snapshot: bool = False

    @property
    def partition_name(self) -> str:
        return _PARTITION_NAMES[self.schema.get(self.partitioned_by)]

    def partition(self) -> Column:
        value = col(self.partitioned_by) if self.partitioned_by else lit(None)
        if self.partition_name == "hour":
            # Cap the year at four digits so that partition folder names sort chronologically.
            capped = when(
                value.isNotNull(),
                least(value, expr("TIMESTAMP '9999-12-31 23:00:00Z'")),
            )
            value = translate(
                substring(to_utc_ntz(capped).cast("string"), 1, 13), " ", "T"
            )
        return coalesce(value.cast("string"), lit(UNDATED_PARTITION))


PartitionFilter = Callable[[str], bool]


def everywhere(partition: str) -> bool:
    return True


def only_partitions(partitions: Collection[object]) -> PartitionFilter:
    return {str(partition) for partition in partitions}.__contains__


def to_hour_partition(timestamp: datetime) -> str:
    return as_utc(timestamp).isoformat()[:13]


def hours_since(cutoff: datetime) -> PartitionFilter:
    return lambda hour: hour != UNDATED_PARTITION and hour >= to_hour_partition(cutoff)


def hours_before(cutoff: datetime) -> PartitionFilter:
    return lambda hour: hour != UNDATED_PARTITION and hour < to_hour_partition(cutoff)


@dataclass(frozen=True)
class Commit:
    """A job's commit record: the latest position of each step, and the file moves of this commit only."""

    version: int = 0
    staging: str = ""
    positions: Mapping[str, int] = field(default_factory=dict)
    moves: Collection[tuple[str, str]] = ()


class Store:
    """A set of tables under one root folder. Requires a file system with atomic renames."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = Folder(spark, location)
        self._made: set[str] = set()
        for job in self.root.list("_commits"):
            self.last_commit(job)

    def create(self, *tables: Table) -> list[Table]:
        """Create any missing tables as empty folders and return those tables."""
        missing = [table for table in tables if not self.root.is_folder(table.name)]
        for table in missing:
            self.root.create(table.name)
        return missing

    def folders(
        self, table: Table, partition_filter: PartitionFilter = everywhere
    ) -> list[str]:
        names = self.root.list(table.name)
        if table.is_snapshot:
            return [f"{table.name}/{name}" for name in names[-1:]]
        if table.partitioned_by:
            return [
                f"{table.name}/{name}"
                for name in names
                if partition_filter(name.partition("=")[2])
            ]
        return [table.name] if names else []

    def files(
        self, table: Table, partition_filter: PartitionFilter = everywhere
    ) -> list[str]:
        return [
            f"{folder}/{name}"
            for folder in self.folders(table, partition_filter)
            for name in self.root.list(folder)
        ]

    def scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(to_ddl(table.schema)).parquet(
            *(self.root / path for path in paths)
        )

    def read(
        self, table: Table, partition_filter: PartitionFilter = everywhere
    ) -> DataFrame:
        """Read the matching partitions of a table. Missing columns are null; an unwritten table is empty."""
        return self.scan(table, self.folders(table, partition_filter))

    def read_named(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table, such as a dashboard panel, inferring the schema from its files."""
        return self.spark.read.parquet(self.root / f"{name}/{self.root.list(name)[-1]}")

    def read_added(self, table: Table, commit: Commit) -> DataFrame:
        """Read only the files that a job's last commit added to the table."""
        added_paths = {
            target for _, target in commit.moves if target.startswith(f"{table.name}/")
        }
        return self.scan(
            table, [path for path in added_paths if _parent(path) not in added_paths]
        )

    def partitions_holding(self, table: Table, rows: DataFrame) -> PartitionFilter:
        """Return a filter for the partitions that `rows` belong to, so that a merge can prune the rest."""
        if table.partitioned_by is None or not self.folders(table):
            return everywhere
        return only_partitions(rows.agg(collect_set(table.partition())).first()[0])

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table. Rows with the same key must map to the same partition.

        Small inputs have their keys broadcast to prefilter the existing keys, which avoids shuffling the table.
        """
        if not self.folders(table):
            return rows
        key_cols = list(table.key)
        existing_keys_df = self.read(
            table, self.partitions_holding(table, rows)
        ).select(*key_cols)
        if fits_broadcast(incoming_keys_df := rows.select(*key_cols)):
            existing_keys_df = existing_keys_df.join(
                broadcast(incoming_keys_df), key_cols, "left_semi"
            )
        return rows.join(existing_keys_df, key_cols, "left_anti")

    def load(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables in a single commit."""
        with self.transaction() as transaction:
            run_concurrently(
                self.spark,
                *(
                    partial(transaction.replace, table, rows)
                    for table, rows in table_dfs.items()
                ),
            )

    @contextmanager
    def transaction(self, job: str = WEATHER_JOB) -> Iterator[Transaction]:
        """Commit the changes made in the block unless it raises. Its scratch files are deleted on exit.

        Jobs with different names may run concurrently if they overlap only in appends to unpartitioned tables.
        """
        transaction = Transaction(self, job)
        try:
            with scratch_scope(self.spark):
                yield transaction
            transaction.commit()
        finally:
            if not transaction.is_in_doubt:
                self.root.remove(transaction.staging)

    def last_commit(self, job: str = WEATHER_JOB) -> Commit:
        """Return the job's latest commit, first completing any file moves left pending by a crashed writer."""
        names = self.root.list(f"_commits/{job}")
        commit = (
            Commit(**json.loads(self.root.claimed(f"_commits/{job}/{names[-1]}")))
            if names
            else Commit()
        )
        if any(self.root.exists(source) for source, _ in commit.moves[-1:]):
            self._move_files(commit)
        return commit

    def try_commit(
        self, job: str, commit: Commit, created_paths: Collection[str]
    ) -> bool:
        """Record and apply a commit that adds `created_paths`. Return False if another run committed first."""
        expired_path, commit_path = (
            f"_commits/{job}/{version:012d}"
            for version in (commit.version - 2, commit.version)
        )
        is_next_version = self.last_commit(job).version == commit.version - 1
        if not is_next_version or not self.root.claim(
            commit_path, json.dumps(asdict(commit))
        ):
            return False
        self._made.update(created_paths, [commit_path])
        self._move_files(commit)
        self._remove_if_own(expired_path)
        return True

    def _move_files(self, commit: Commit) -> None:
        ensure_folder = cache(self.root.create)
        for source, target in commit.moves:
            if not self._remove_if_own(source):
                ensure_folder(_parent(target))
                self.root.move(source, target)
        for folder in {_parent(source) for source, _ in commit.moves} & self._made:
            if not self.root.list(folder):
                self._remove_if_own(folder)

    def _remove_if_own(self, path: str) -> bool:
        if created_by_this_run := path in self._made:
            self.root.remove(path)
            self._made.remove(path)
        return created_by_this_run


class Transaction:
    """A set of changes that commit atomically. Uncommitted changes are not visible in the store."""

    def __init__(self, store: Store, job: str) -> None:
        self.store, self._job = store, job
        self._before = store.last_commit(job)
        self.version = self._before.version + 1
        self.positions = dict(self._before.positions)
        self.staging = f"_staging/{uuid.uuid4().hex}"
        self.is_in_doubt = False
        self._added: list[tuple[str, str]] = []
        self._made: set[str] = set()
        self._retired: list[str] = []
        self._planning = Lock()

    def advance(self, name: str, position: int) -> bool:
        """Advance a stream or recurring step to `position`. Return False if it was already at or past it."""
        if name in self.positions and position <= self.positions[name]:
            return False
        self.positions[name] = position
        return True

    def append(self, table: Table, rows: DataFrame, *, arranged: bool = False) -> None:
        """Append rows, dropping columns that are not in the table schema. Empty input adds no files.

        Set `arranged` to skip the shuffle if the rows are already range-partitioned on the partition column.
        """
        root = self.store.root
        partition_col = table.partition_name
        conformed_df = self._conformed(table, rows).withColumn(
            partition_col, table.partition()
        )
        # Rebalance so that every task doesn't write a small file to each of the many hour or batch partitions.
        output_df = (
            conformed_df.hint("rebalance", partition_col)
            if partition_col in ("hour", "batch") and not arranged
            else conformed_df
        )
        staging_path = f"{self.staging}/{uuid.uuid4().hex}"
        output_df.write.partitionBy(partition_col).parquet(root / staging_path)

        existing_partitions = (
            set(root.list(table.name)) if table.partitioned_by else None
        )
        for partition in root.list(staging_path):
            source, target = f"{staging_path}/{partition}", (
                table.name
                if existing_partitions is None
                else f"{table.name}/{partition}"
            )
            file_moves = [
                (f"{source}/{file}", f"{target}/{file}") for file in root.list(source)
            ]
            with self._planning:
                # A new partition needs only one folder rename, regardless of its file count.
                is_new = (
                    existing_partitions is not None
                    and partition not in existing_partitions
                    and target not in self._made
                )
                moves = [(source, target)] if is_new else file_moves
                self._added += moves
                self._made.update(path for _, path in file_moves + moves)

    def append_new(self, table: Table, rows: DataFrame) -> None:
        """Append only the rows whose key is not in the table, making redelivery idempotent."""
        self.append(table, self.store.unseen(table, rows))

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partition_filter: PartitionFilter = everywhere,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table, or only the partitions matching `partition_filter`."""
        if not table.is_snapshot:
            self.retire(self.store.files(table, partition_filter))
            self.append(table, rows, arranged=arranged)
            return
        snapshots = self.store.root.list(table.name)
        staging_path = f"{self.staging}/{uuid.uuid4().hex}"
        target = f"{table.name}/{int(max(snapshots, default=0)) + 1:012d}"
        self._conformed(table, rows).write.parquet(self.store.root / staging_path)
        self._added.append((staging_path, target))
        self._made.add(target)
        self.retire(
            [f"{table.name}/{name}" for name in snapshots[: 1 - _SNAPSHOTS_TO_RETAIN]]
        )

    def delete(
        self,
        table: Table,
        condition: Column,
        partition_filter: PartitionFilter = everywhere,
    ) -> None:
        """Delete rows matching `condition` from the selected partitions, rewriting only the affected files."""
        folders = self.store.folders(table, partition_filter)
        file_path_col = regexp_extract(
            "_metadata.file_path", f".*/({table.name}/.*)", 1
        )
        matched_df = self.store.scan(table, folders).filter(condition)
        if folders and (
            affected_files := matched_df.agg(collect_set(file_path_col)).first()[0]
        ):
            self.retire(affected_files)
            self.append(
                table,
                self.store.scan(table, affected_files).filter(
                    ~condition.eqNullSafe(True)
                ),
            )

    def retire(self, paths: Collection[str]) -> None:
        """Mark files for removal on commit. Files from this run are deleted; others move to `RETIRED_FOLDER`."""
        self._retired += paths

    def commit(self) -> None:
        moves = self._added + [
            (path, f"{RETIRED_FOLDER}/{path.replace('/', '.')}")
            for path in self._retired
        ]
        if not moves and self.positions == self._before.positions:
            return
        self.is_in_doubt = True
        committed = self.store.try_commit(
            self._job,
            Commit(self.version, self.staging, self.positions, moves),
            self._made,
        )
        self.is_in_doubt = False
        if not committed:
            raise CommitConflictError(
                f"Another run of the {self._job} job changed {self.store.root.location}"
            )

    def _conformed(self, table: Table, rows: DataFrame) -> DataFrame:
        """Select and cast the table columns present in `rows`. A missing `delivery` defaults to the commit version."""
        versioned_df = (
            rows
            if "delivery" in rows.columns
            else rows.withColumn("delivery", lit(self.version))
        )
        common_cols = filter(set(versioned_df.columns).__contains__, table.schema)
        return versioned_df.selectExpr(
            *(
                f"CAST(`{name}` AS {table.schema[name]}) AS `{name}`"
                for name in common_cols
            )
        )


def _parent(path: str) -> str:
    return path.rpartition("/")[0]
