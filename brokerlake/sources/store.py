"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory, `<root>/<table>/<id>`, and nothing is modified in place. A small JSON manifest
in `<root>/_versions` lists each table's directories, so writing the next manifest publishes any number of tables
atomically, and uncommitted writes are invisible to readers. Only one writer at a time is supported.
"""

import json
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators.execution import run_concurrently
from brokerlake.sources.folders import Folder
from brokerlake.sources.scratch import COMPACT_CODEC, resolve_output_dir


@dataclass(frozen=True)
class Table:
    """A table definition: its name, DDL schema and, if partitioned by month, the SQL expression for `period`.

    Files are sorted by `order`, if given, so that filters on that column benefit from data skipping.
    """

    name: str
    columns: str
    period: str | None = None
    order: str | None = field(default=None, compare=False)

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return dict(column.split(" ") for column in self.columns.split(", "))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
        )

    def periods_in(self, rows: DataFrame) -> list[int]:
        """Return the sorted distinct partition values in `rows`, at most one per calendar month."""
        return sorted(
            row[0] for row in rows.selectExpr(self.period).distinct().collect()
        )


class WriteResult(NamedTuple):
    """The directories written for a table, relative to the store's root."""

    table: Table
    folders: list[str]

    @property
    def periods(self) -> set[int]:
        """The partition values of the directories. Only valid for partitioned tables."""
        return {_parse_period(folder) for folder in self.folders}


class Store:
    """A versioned table store, opened at its latest version. `root` defaults to a shared temporary directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, resolve_output_dir(spark, root, "warehouse"))
        self._versions = self.root.child("_versions")
        self.version = self._versions.highest_number()
        manifest = (
            json.loads(self._versions.read_text(_commit_file_name(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})
        # Track this instance's live directories, and its commits with the directories that each superseded.
        self._own_folders: set[str] = set()
        self._own_versions: deque[tuple[int, set[str]]] = deque()

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def tables(self) -> list[Table]:
        """Return all tables in the store."""
        return [
            Table(name, entry["columns"], entry["period"])
            for name, entry in self._tables.items()
        ]

    def current(self, table: Table) -> WriteResult:
        """Return the table's directories in the current version."""
        return self.written_since(table, 0)

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions in `periods`. A table never written reads as empty."""
        folders = [
            folder
            for folder in self.current(table).folders
            if periods is None or _parse_period(folder) in periods
        ]
        return self.read_back(WriteResult(table, folders))

    def read_with_period(self, table: Table) -> DataFrame:
        """Read the table with its `period` column, if partitioned. Filters on that column prune partitions."""
        df = self.read(table)
        if table.period is None:
            return df
        period_col = F.regexp_extract(
            "_metadata.file_path", "period=(-?[0-9]+)/[^/]*$", 1
        )
        return df.withColumn(
            "period",
            (period_col if self.current(table).folders else F.lit(None)).cast("int"),
        )

    def read_back(self, write_result: WriteResult) -> DataFrame:
        """Read the given directories, whether or not they have been committed."""
        table, folders = write_result
        if not folders:
            null_df = self.spark.range(1).selectExpr(
                *(f"NULL AS {name}" for name in table.types)
            )
            return table.conform(null_df).limit(0)
        return self.spark.read.schema(table.columns).parquet(
            *(f"{self.root.path}/{folder}" for folder in folders)
        )

    def written_since(self, table: Table, version: int) -> WriteResult:
        """Return the table's directories added after `version`. They hold every row inserted or updated since."""
        return WriteResult(
            table,
            [
                folder
                for folder, added_version in self._added_in(table).items()
                if added_version > version
            ],
        )

    def write(
        self, table: Table, rows: DataFrame, *, clustered: bool = False
    ) -> WriteResult:
        """Write rows with the table's declared schema. They become visible to readers only after `commit`.

        Rows are rebalanced by period, which spreads a skewed month over many tasks and gives each small month
        one file. Pass `clustered` to skip that shuffle if the rows are already clustered by period or day.
        """
        folder = f"{table.name}/{uuid.uuid4().hex}"
        target_dir = self.root.child(folder)
        rows = table.conform(rows)
        if table.period is None:
            rows = rows.sortWithinPartitions(table.order) if table.order else rows
            rows.write.parquet(target_dir.path, compression=COMPACT_CODEC)
            folders = [folder]
        else:
            rows = rows.selectExpr("*", f"{table.period} AS period")
            rows = rows if clustered else rows.hint("rebalance", "period")
            rows = (
                rows.sortWithinPartitions("period", table.order)
                if table.order
                else rows
            )
            rows.write.partitionBy("period").parquet(
                target_dir.path, compression=COMPACT_CODEC
            )
            folders = [f"{folder}/{name}" for name in target_dir.names()]
        self._own_folders.update(folders)
        return WriteResult(table, folders)

    def write_all(
        self, dfs_by_table: Mapping[Table, DataFrame], *, clustered: bool = False
    ) -> list[WriteResult]:
        """Call `write` for several tables concurrently."""
        write_tasks = [
            partial(self.write, table, df, clustered=clustered)
            for table, df in dfs_by_table.items()
        ]
        return run_concurrently(self.spark, write_tasks)

    def commit(
        self,
        *,
        replace: Iterable[WriteResult] = (),
        append: Iterable[WriteResult] = (),
        replace_periods: Iterable[WriteResult] = (),
        notes: Mapping[str, Any] | None = None,
        afresh: bool = False,
    ) -> None:
        """Atomically commit writes and the progress metadata in `notes`. `afresh` drops all other tables and notes.

        Raises `FileExistsError` if another job has committed since this store was opened.
        """
        if self._versions.highest_number() != self.version:
            raise FileExistsError(f"Another job has changed {self.root.path}.")
        changed_tables = dict(replace)
        for table, folders in append:
            changed_tables[table] = self.current(table).folders + folders
        for result in replace_periods:
            retained_folders = [
                folder
                for folder in self.current(result.table).folders
                if _parse_period(folder) not in result.periods
            ]
            changed_tables[result.table] = retained_folders + result.folders
        tables = {} if afresh else dict(self._tables)
        superseded = set()
        for table, folders in changed_tables.items():
            old_folders = self._added_in(table)
            new_folders = {
                folder: old_folders.get(folder, self.version + 1) for folder in folders
            }
            tables[table.name] = {
                "columns": table.columns,
                "period": table.period,
                "folders": new_folders,
            }
            superseded |= (old_folders.keys() - new_folders.keys()) & self._own_folders
        notes = {**({} if afresh else self.notes), **(notes or {})}
        manifest = json.dumps({"tables": tables, "notes": notes}, indent=1)
        self._versions.create(_commit_file_name(self.version + 1), manifest.encode())
        self.version, self._tables, self.notes = self.version + 1, tables, notes
        self._own_folders -= superseded
        self._own_versions.append((self.version, superseded))

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows`, commit, and return the stored table."""
        self.commit(replace=[self.write(table, rows)])
        return self.read(table)

    def compact(self, table: Table) -> None:
        """Compact the small files left by appends. Partitions stored in a single directory are skipped."""
        folders = self.current(table).folders
        if table.period is None:
            if len(folders) > 1:
                self.save(table, self.read(table))
        elif fragmented_periods := [
            period
            for period, count in Counter(map(_parse_period, folders)).items()
            if count > 1
        ]:
            self.commit(
                replace_periods=[
                    self.write(table, self.read(table, fragmented_periods))
                ]
            )

    def merge_smallest(
        self,
        table: Table,
        max_folders: int,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the smallest directories so that the table, or each partition, has at most `max_folders`.

        Compaction is size-tiered: the largest directories are rewritten only once the others add up to their size,
        which limits write amplification. `merge_fn` can combine rows during compaction, for example by summing them.
        """
        folders_by_period = defaultdict(list)
        for folder in self.current(table).folders:
            folders_by_period[table.period and _parse_period(folder)].append(folder)
        to_merge = [
            folder
            for folders in folders_by_period.values()
            if len(folders) > max_folders
            for folder in self._smallest(folders, max_folders)
        ]
        if to_merge:
            df = self.read_back(WriteResult(table, to_merge))
            merged = self.write(
                table,
                (
                    merge_fn(df)
                    if merge_fn
                    else df if table.period else df.hint("rebalance")
                ),
            )
            retained_folders = [
                folder
                for folder in self.current(table).folders
                if folder not in to_merge
            ]
            self.commit(replace=[WriteResult(table, retained_folders + merged.folders)])

    def expire_own_versions(self, num_retained: int) -> None:
        """Expire all but this instance's last `num_retained` commits, deleting the directories they superseded.

        Data written by earlier runs is never deleted.
        """
        while len(self._own_versions) > max(num_retained, 1):
            version, superseded = self._own_versions.popleft()
            self._versions.remove(_commit_file_name(version))
            for folder in superseded:
                self.root.remove(folder)

    def unused_folders(self) -> list[str]:
        """Return the directories that the latest version does not reference, for a retention policy to expire."""
        referenced_dirs = {
            "/".join(folder.split("/")[:2])
            for entry in self._tables.values()
            for folder in entry["folders"]
        }
        write_dirs = (
            f"{name}/{write_id}"
            for name in self._tables
            for write_id in self.root.child(name).names()
        )
        return sorted(
            f"{self.root.path}/{write_dir}"
            for write_dir in write_dirs
            if write_dir not in referenced_dirs
        )

    def _added_in(self, table: Table) -> dict[str, int]:
        """Map each current directory of the table to the version that added it."""
        return self._tables[table.name]["folders"] if table in self else {}

    def _smallest(self, folders: list[str], max_folders: int) -> list[str]:
        """Select the directories to compact, smallest first.

        Continues until fewer than half of `max_folders` remain and the next is larger than all those selected combined.
        """
        sizes = {folder: self.root.child(folder).size() for folder in folders}
        remaining = deque(sorted(folders, key=sizes.get))
        selected = []
        while remaining and (
            len(remaining) >= max_folders / 2
            or sizes[remaining[0]] <= sum(map(sizes.get, selected))
        ):
            selected.append(remaining.popleft())
        return selected


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])
