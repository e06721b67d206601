"""A directory of Parquet tables with atomic multi-table commits.

Data files are immutable. A job writes new Parquet folders and then publishes a small, numbered
commit file that lists the folders of each table. Readers use the latest commit, so a job that
fails before committing leaves the tables unchanged. Only one writer at a time is supported.

Upserts are merge-on-read: each writes only its own rows to a new folder, and for each key the
latest folder takes precedence. Once a table has many folders, the most recent ones are compacted.
"""

import copy
import json
import logging
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel import files
from macropanel.operators.groups import repartition_by_group
from macropanel.operators.picking import keep_last
from macropanel.operators.scope import ScopeFilter, everything
from macropanel.operators.series import series_window
from macropanel.schemas import PANEL_KEY, SERIES_KEY, Table

log = logging.getLogger(__name__)

# In an upsert, a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "removed"
# Orders the versions of a key; the highest value is the latest.
AGE_COLUMN = "_age"
MAX_FOLDERS = 8
# Once updates reach this fraction of the base folder's row count, merge with a shuffle instead of an anti join.
LARGE_UPDATE_FRACTION = 0.25
# Generous estimate of the years in a series. Only used to size shuffles; longer series are still read in full.
SERIES_YEARS = 300


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. The optimizer knows it is empty and eliminates joins with it."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def conform_to_schema(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by ``extra_columns``."""
    return rows.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ],
        *extra_columns,
    )


def repartition_by_series(rows: DataFrame) -> DataFrame:
    """Repartition by series key to spread a skewed country or indicator across all partitions.

    Subsequent per-series or per-key operations, and writing their results, need no further shuffle.
    """
    return rows.repartition(*SERIES_KEY)


class Snapshot:
    """A read-only view of the tables as of one commit."""

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._state = state

    @property
    def tables(self) -> list[Table]:
        return [
            Table(name, metadata["key"], metadata["columns"])
            for name, metadata in self._state["tables"].items()
        ]

    def read(self, table: Table, scope: ScopeFilter = everything) -> DataFrame:
        """Read a table, optionally filtered by ``scope``. Later commits don't affect the result."""
        folders = self._folders(table)
        if not folders:
            return empty_table(self.spark, table)
        if len(folders) == 1 or not table.key:
            return scope(self._scan(table.ddl, *folders))
        row_counts = [folder["rows"] for folder in folders]
        if (
            list(table.key) == PANEL_KEY
            and sum(row_counts[1:]) >= LARGE_UPDATE_FRACTION * row_counts[0]
        ):
            return _current(
                repartition_by_group(
                    self.versions(table, scope), SERIES_KEY, sum(row_counts)
                )
            )
        # The base (oldest) folder holds most rows, so only anti-join it against the updated keys.
        base = scope(self._scan(table.ddl, folders[0]))
        updates = self._newest_rows(table, folders[1:], scope)
        unchanged = base.join(
            updates,
            [base[name].eqNullSafe(updates[name]) for name in table.key],
            "left_anti",
        )
        return unchanged.unionByName(_drop_tombstones(updates))

    def read_beside(
        self, table: Table, incoming: DataFrame, scope: ScopeFilter = everything
    ) -> DataFrame:
        """Union ``incoming`` with the stored rows of the same series, for a table keyed by series and year.

        Shuffles once, by series, like :func:`repartition_by_series`. The scope may include other series too.
        """
        rows = self.versions(table, scope).unionByName(
            incoming, allowMissingColumns=True
        )
        # Each incoming row matches at most one series, so the shuffle can be sized without a table scan.
        estimated_rows = incoming.count()
        estimated_rows += sum(
            min(folder["rows"], estimated_rows * SERIES_YEARS)
            for folder in self._folders(table)
        )
        # Ordering by year lets this window and all later per-key operations share one sort.
        window = series_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        flagged = repartition_by_group(rows, SERIES_KEY, estimated_rows).withColumn(
            "_has_news", F.max(F.isnull(AGE_COLUMN)).over(window)
        )
        return _current(flagged.filter("_has_news").drop("_has_news"))

    def versions(self, table: Table, scope: ScopeFilter = everything) -> DataFrame:
        """Read all row versions, even superseded ones, with ``AGE_COLUMN`` and ``TOMBSTONE_COLUMN``. Does not shuffle."""
        if self.is_empty(table):
            return empty_table(self.spark, table).withColumns(
                {TOMBSTONE_COLUMN: F.lit(False), AGE_COLUMN: F.lit(0)}
            )
        return scope(self._stack(table, self._folders(table)))

    def may_have_removals(self, table: Table) -> bool:
        """Return whether the table may contain tombstones. If false, no key among its versions has been deleted."""
        return any(folder.get("removals") != 0 for folder in self._folders(table)[1:])

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def is_empty(self, table: Table) -> bool:
        return not self._folders(table)

    def unused_folders(self) -> list[str]:
        """List the data folders this commit does not reference: superseded ones and orphans from failed jobs."""
        referenced_paths = {
            folder["path"] for table in self.tables for folder in self._folders(table)
        }
        existing_paths = [
            f"{table.name}/{name}"
            for table in self.tables
            for name in files.list_names(self.spark, f"{self.root}/{table.name}")
        ]
        return [
            f"{self.root}/{path}"
            for path in existing_paths
            if path not in referenced_paths
        ]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value that a job committed with its tables to track its progress."""
        return self._state["notes"].get(name, default)

    def _folders(self, table: Table) -> list[dict]:
        """Return each folder's ``path`` and its ``rows`` and ``removals`` counts, oldest first."""
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table.name}")
        return self._state["tables"][table.name]["folders"]

    def _scan(self, schema: str, *folders: dict) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{folder['path']}" for folder in folders]
        )

    def _stack(self, table: Table, folders: list[dict]) -> DataFrame:
        versions = [
            self._scan(f"{table.ddl}, {TOMBSTONE_COLUMN} boolean", folder).withColumn(
                AGE_COLUMN, F.lit(index)
            )
            for index, folder in enumerate(folders)
        ]
        return reduce(DataFrame.union, versions)

    def _newest_rows(
        self, table: Table, folders: list[dict], scope: ScopeFilter = everything
    ) -> DataFrame:
        versions = scope(self._stack(table, folders))
        return (
            keep_last(versions, table.key, AGE_COLUMN)
            if table.key and len(folders) > 1
            else versions
        ).drop(AGE_COLUMN)


class Transaction(Snapshot):
    """A pending commit. It reads its own writes, which are invisible to other readers until committed."""

    def __init__(self, spark: SparkSession, root: str, state: dict[str, Any]):
        super().__init__(spark, root, state)
        self._written: dict[str, dict] = {}

    @property
    def rows_written(self) -> int:
        return sum(folder["rows"] for folder in self._written.values())

    def write(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in parallel."""
        for table in rows_by_table:
            self._folders(table).clear()
        self.update(rows_by_table)

    def update(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Upsert rows, which must be unique by key, into the given tables. Tables without a key are append-only."""
        with ThreadPoolExecutor() as pool:
            inherit_properties = inheritable_thread_target(self.spark)
            futures = [
                pool.submit(inherit_properties(self._add_folder), table, rows)
                for table, rows in rows_by_table.items()
            ]
        for future in futures:
            future.result()

    def written(self, table: Table) -> DataFrame:
        """Return the rows from this transaction's most recent write to a table."""
        return self._scan(table.ddl, self._written[table.name])

    def set_note(self, name: str, value: Any) -> None:
        self._state["notes"][name] = value

    def declare(self, *tables: Table) -> None:
        """Register any missing tables as empty. Raises if an existing table has conflicting column types."""
        for table in tables:
            metadata = {
                "key": list(table.key),
                "columns": dict(table.columns),
                "extras": {},
                "folders": [],
            }
            stored_types = self._state["tables"].setdefault(table.name, metadata)[
                "columns"
            ]
            if conflicts := [
                name
                for name, dtype in table.columns.items()
                if stored_types.get(name, dtype) != dtype
            ]:
                raise ValueError(
                    f"{self.root} holds {table.name} with other types for {conflicts}"
                )

    def merge_folders(self, start_by_table: Mapping[Table, int]) -> None:
        """Compact each table's folders, from the given index onward, into a single folder."""
        compacted = {}
        for table, start in start_by_table.items():
            full_table = Table(
                table.name,
                table.key,
                {**table.columns, **self._state["tables"][table.name]["extras"]},
            )
            compacted[full_table] = self._newest_rows(
                full_table, self._folders(table)[start:]
            )
            del self._folders(table)[start:]
        self.update(compacted)

    def _add_folder(self, table: Table, rows: DataFrame) -> None:
        metadata = self._state["tables"][table.name]
        tombstone_columns = [TOMBSTONE_COLUMN] * (TOMBSTONE_COLUMN in rows.columns)
        rows = conform_to_schema(rows, table, *tombstone_columns)
        if tombstone_columns and not metadata["folders"]:
            rows = _drop_tombstones(rows)
        # Sorting lets reads that filter by country skip Parquet row groups and pages.
        if "country_code" in table.key:
            rows = rows.sortWithinPartitions(*table.key)
        folder = {"path": files.generate_unique_path(table.name, "version")}
        rows.write.parquet(f"{self.root}/{folder['path']}")

        folder["rows"], folder["removals"] = (
            self._stack(table, [folder])
            .agg(F.count("*"), F.count_if(TOMBSTONE_COLUMN))
            .first()
        )
        self._written[table.name] = folder
        if folder["rows"]:
            metadata["folders"].append(folder)
            metadata["extras"] |= {
                name: dtype
                for name, dtype in table.columns.items()
                if name not in metadata["columns"]
            }
        log.info("wrote %d rows of %s", folder["rows"], table.name)


class Store(Snapshot):
    """The tables under ``root`` as of the latest commit when opened, plus this instance's own later commits."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self._log = f"{root}/commits"
        state = {"commit": 0, "tables": {}, "notes": {}}
        if commits := files.list_names(spark, self._log):
            state = json.loads(files.read_text(spark, f"{self._log}/{commits[-1]}"))
        super().__init__(spark, root, state)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically on exit. Nothing is committed if the block raises."""
        state = copy.deepcopy(self._state)
        yield Transaction(self.spark, self.root, state)
        if state != self._state:
            state["commit"] += 1
            files.write_text_atomically(
                self.spark, self._log, f"{state['commit']:012d}.json", json.dumps(state)
            )
            self._state = state
            log.info("published commit %d of %s", state["commit"], self.root)
            self._tidy()

    def create(self, *tables: Table) -> None:
        """Create the given tables if they don't exist."""
        with self.commit() as txn:
            txn.declare(*tables)

    def replace(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in one commit, creating them if they don't exist."""
        with self.commit() as txn:
            txn.declare(*rows_by_table)
            txn.write(rows_by_table)

    def compact(self) -> None:
        """Compact every multi-folder table into a single folder for the fastest reads."""
        with self.commit() as txn:
            txn.merge_folders(
                {table: 0 for table in self.tables if len(self._folders(table)) > 1}
            )

    def _tidy(self) -> None:
        tables_to_compact = [
            table for table in self.tables if len(self._folders(table)) > MAX_FOLDERS
        ]
        with self.commit() as txn:
            txn.merge_folders(
                {
                    table: _find_compaction_start(self._folders(table))
                    for table in tables_to_compact
                }
            )


def _find_compaction_start(folders: list[dict]) -> int:
    """Return the index of the first folder no larger than all newer ones combined, or else the second to last.

    This limits write amplification: each row is rewritten only a few times.
    """
    row_counts = [folder["rows"] for folder in folders]
    return next(
        (
            index
            for index, count in enumerate(row_counts)
            if count <= sum(row_counts[index + 1 :])
        ),
        len(row_counts) - 2,
    )


def _current(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key and all rows with a null ``AGE_COLUMN``, excluding tombstones."""
    with_max_age = versions.withColumn(
        "_newest", F.max(AGE_COLUMN).over(Window.partitionBy(*PANEL_KEY))
    )
    return _drop_tombstones(
        with_max_age.filter(
            F.isnull(AGE_COLUMN) | (F.col(AGE_COLUMN) == F.col("_newest"))
        )
    ).drop(AGE_COLUMN, "_newest")


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(TOMBSTONE_COLUMN)
