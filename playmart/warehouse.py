"""Managed Parquet tables in a single database, with atomic writes.

An append writes one `load_id` partition using dynamic partition overwrite: Spark stages the files
and renames the finished directory into place. A partition therefore exists only once complete, and
the partition list is the durable record of a table's committed loads. Retrying with the same load
id is idempotent: rows are neither lost nor duplicated. Only one job may write a table at a time.

Updating stored rows requires a `rewrite` of the files that contain them. A rewrite can span several
tables and needs exclusive access to them.

The public database exposes the seven core tables for querying, with only their declared columns.
The same files are written through partitioned tables in a second database, `<name>__loads`.
"""

import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial, reduce
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playmart.scratch import resolve_hadoop_path, new_scratch_path
from playmart.session import (
    create_count_pushdown_session,
    run_together,
    unsorted_writes,
)
from playmart.tables import (
    ADDED_COLUMNS,
    CORE_TABLES,
    LOAD_ID,
    STAGING_EVENTS,
    STAGING_TABLES,
    TEXT,
    Table,
)

# A load filter with more contiguous ranges than this falls back to an IN list.
MAX_LOAD_RANGES = 32
# The fact table's bytes are mostly hex ids, which Snappy cannot compress and Zstandard halves.
COMPRESSION = "zstd"

# Registering an existing table directory temporarily changes the database location.
_DEFINITION_LOCK = threading.RLock()
# Empty marker directory indicating that everything alongside it was written by a warehouse.
_OWNERSHIP_MARKER = "_playmart"
# Commit log: a rewrite is committed once this table has an empty load with the rewrite's id.
_REWRITES = Table("rewrites", {"unused": TEXT})
# Prefixes of empty marker loads in a table's next version: the rewrite id and the loads to drop.
_REWRITE, _FORGET = "__rewrite-", "__forget-"
# Manifest in the next version's directory, listing the data files that it replaces.
_REPLACED_MARKER = "_replaced"
# Load id prefix of the temporary partition that holds rejected rows until they are quarantined.
_REJECTED_PREFIX = "refused."
_LOAD_ID_PATTERN = r"[A-Za-z0-9_-]+"
_CORE_NAMES = {table.name for table in CORE_TABLES}
_STAGING_NAMES = {table.name for table in STAGING_TABLES}


class NullKeyError(ValueError):
    """Raised when an entire write is rejected because a row has a null key."""

    def __init__(self, table: Table):
        super().__init__(f"Null key in {table.name}.{table.key}")
        self.table = table


@dataclass(frozen=True)
class Rewrite:
    """Replacement `rows` for some `loads` of a table, with the load id as the last column.

    If `files` is given, only those files are replaced and the loads' other files are preserved.
    Loads left without rows stay registered as empty partitions, unless listed in `forgotten`.
    """

    table: Table
    loads: Sequence[str]
    rows: DataFrame
    forgotten: Sequence[str] = ()
    files: Sequence[str] | None = None


def new_load_id() -> str:
    """Generate a unique load id that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Manages the tables of one database, creating it at `location` if it is not in the catalog.

    `decimal_places` is the scale of song lengths, durations and coordinates in new tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        decimal_places: int = 0,
    ):
        self.spark = spark
        self.database = _validate_name(database, r"[A-Za-z0-9_]+")
        self.decimal_places = decimal_places
        location_clause = f"LOCATION {_quote_sql_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {location_clause}")
        self.location = unquote(
            spark.catalog.getDatabase(f"`{database}`").locationUri
        ).rstrip("/")
        self._files, self._root = resolve_hadoop_path(spark, self.location)
        marker_path = self._root.suffix(f"/{_OWNERSHIP_MARKER}")
        if (
            not self._files.exists(self._root)
            or len(self._files.listStatus(self._root)) == 0
        ):
            self._files.mkdirs(marker_path)
        self._owns_folder = self._files.exists(marker_path)
        self._up_to_date: set[str] = set()
        self._added_columns: dict[str, Row] = {}
        self._loads_database = f"{database}__loads"
        location_clause = f"LOCATION {_quote_sql_string(self.location)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._loads_database}` {location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, decimal_places: int = 0) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        database = f"playmart_{uuid.uuid4().hex}"
        return cls(
            spark, database, new_scratch_path(spark, "warehouse"), decimal_places
        )

    def exists(self, table: Table) -> bool:
        found = self._find(table) or self._undo_swap(table)
        with _DEFINITION_LOCK:
            if found and table.name not in self._up_to_date:
                self._finish_rewrite(table)
                self._finish_adding_columns(table)
                self._up_to_date.add(table.name)
        return found

    def declared_columns(self, table: Table) -> list[str]:
        """Return the public table's column names from the catalog."""
        self.exists(table)
        return [
            column.name
            for column in self.spark.catalog.listColumns(self._public(table))
        ]

    def as_stored(self, table: Table) -> Table:
        """The declaration of `table` with this warehouse's decimals, origins and added columns.

        Files are moved into tables unread, so a staging table that was made otherwise is refused.
        """
        table = self._widened(table.with_decimal_places(self.decimal_places))
        if table.name in _STAGING_NAMES and self.exists(table):
            stored_df = self.spark.table(self._qualified(table)).drop(LOAD_ID)
            table = _with_origin_if_present(table, stored_df.columns)
            schema = ", ".join(
                f"`{name}` {dtype.upper()}" for name, dtype in stored_df.dtypes
            )
            if schema != table.schema:
                raise ValueError(
                    f"{table.name} was created with other columns: {schema}"
                )
        return table

    def added_columns(self) -> list[Row]:
        """Return the `name`, `sql_type` and `json_path` of each column added to the log."""
        load_ids = self._partitions(ADDED_COLUMNS) if self._find(ADDED_COLUMNS) else []
        for load_id in set(load_ids) - set(self._added_columns):
            self._added_columns[load_id] = self.read(ADDED_COLUMNS, [load_id]).first()
        return [self._added_columns[load_id] for load_id in load_ids]

    def add_column(self, name: str, sql_type: str, json_path: str) -> None:
        """Register a column to be added to each `follows_log` table on its next access.

        The record's load id sorts between the staged loads without the column and those with it.
        """
        single_row_df = self.spark.range(1, numPartitions=1)
        values = [name, sql_type, json_path]
        load_id = f"{max(self.loads(STAGING_EVENTS), default='')}-{new_load_id()}"
        self.append(ADDED_COLUMNS, single_row_df.select(*map(F.lit, values)), load_id)
        self._up_to_date.clear()

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist. Existing tables keep their rows."""
        for table in tables:
            with _DEFINITION_LOCK:
                if not self.exists(table):
                    self._define(table)
                    self._up_to_date.add(table.name)

    def drop(self, *tables: Table) -> None:
        """Drop the tables and their data, ignoring any that do not exist."""
        for table in tables:
            self._drop_versions(*_get_leftover_tables(table), table)
            if table.name in _CORE_NAMES:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._public(table)}")

    def drop_leftovers(self, table: Table) -> None:
        """Drop temporary copies of a table left by an interrupted swap or rewrite."""
        if self.exists(table):
            self._drop_versions(*_get_leftover_tables(table))

    def loads(self, table: Table) -> list[str]:
        """Return the table's committed load ids in sorted order."""
        return self._partitions(table) if self.exists(table) else []

    def load_size(self, table: Table, load_id: str) -> tuple[int, int]:
        """Return a load's data file count and total size in bytes."""
        summary = self._files.getContentSummary(self._folder(table, load_id))
        return summary.getFileCount(), summary.getLength()

    def read(self, table: Table, load_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the declared columns from the given loads, or all currently committed loads."""
        if table.grows_by_loads:
            return self.read_by_load(table, load_ids).drop(LOAD_ID)
        return self._scan(table)

    def read_by_load(
        self, table: Table, load_ids: Iterable[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include the load id column.

        The partition filter excludes later appends and gives Spark an accurate size estimate.
        """
        return self._scan(table).filter(self.in_loads(table, load_ids))

    def in_loads(
        self, table: Table, load_ids: Iterable[str] | None = None, column: str = LOAD_ID
    ) -> Column:
        """Build a predicate matching `column` to `load_ids`, by default all of `table`'s loads.

        Only currently committed loads match. Consecutive loads collapse into one range, so the
        predicate does not grow with their number.
        """
        committed = self.loads(table)
        requested = set(committed if load_ids is None else load_ids)
        ranges = [
            list(ids)
            for selected, ids in groupby(committed, requested.__contains__)
            if selected
        ]
        predicates = [
            f"{column} BETWEEN {_quote_sql_string(ids[0])} AND {_quote_sql_string(ids[-1])}"
            for ids in ranges
        ]
        if len(ranges) > MAX_LOAD_RANGES:
            predicates = [
                f"{column} IN ({', '.join(_quote_sql_string(load_id) for ids in ranges for load_id in ids)})"
            ]
        return F.expr(" OR ".join(predicates) or "false")

    def row_counts(
        self, tables: Iterable[Table], as_of: Sequence[str] = ()
    ) -> DataFrame:
        """Return `table_name` and `row_count` for each table.

        If `as_of` lists load ids, return one row per table and `load_id`, with the cumulative count
        through that load. These counts are computed eagerly from the Parquet footers.
        """
        if as_of:
            return self._counts_as_of(list(tables), as_of)

        def count_rows(table: Table) -> DataFrame:
            name_col = F.lit(table.name).alias("table_name")
            return self.read(table).agg(name_col, F.count("*").alias("row_count"))

        return reduce(DataFrame.union, map(count_rows, tables))

    def append(self, table: Table, df: DataFrame, load_id: str) -> bool:
        """Append `df` by column position as one load, or return False if the load already exists.

        Added columns missing from the given table definition are filled with nulls.
        """
        if not self._lacks(table, load_id):
            return False
        self._insert(table, df.withColumn(LOAD_ID, F.lit(load_id)))
        self._record_loads(table, [load_id])
        return True

    def append_routed(self, table: Table, df: DataFrame, load_id: str) -> bool:
        """Like `append`, but route rows with a null key to the quarantine table.

        `df` has the quarantine schema and is evaluated once: one write produces a partition for
        each table. The main table commits last, so any load it contains is complete.
        """
        df = df.withColumn(LOAD_ID, F.lit(load_id))
        return bool(self.append_loads(table, df, [load_id], routed=True))

    def append_loads(
        self, table: Table, df: DataFrame, load_ids: Iterable[str], routed: bool = False
    ) -> list[str]:
        """Append the loads missing from the table in a single write and return their ids.

        `df` has the table's columns, matched by name, plus the load id. Loads commit one at a time,
        oldest first, so an interruption leaves a state that individual appends could have left. If
        `routed` is set, rows with a null key are quarantined as in `append_routed`.
        """
        requested = {_validate_name(load_id, _LOAD_ID_PATTERN) for load_id in load_ids}
        self.create(table)
        if not (missing_ids := sorted(requested - set(self._partitions(table)))):
            return []
        input_table = table
        partition_col = F.col(LOAD_ID)
        targets = [("", table)]
        if routed:
            quarantine = self._widened(table.quarantine())
            is_rejected = F.col(table.key).isNull()
            self.create(quarantine)
            input_table = replace(quarantine, name=table.name)
            partition_col = F.when(
                is_rejected, F.concat(F.lit(_REJECTED_PREFIX), partition_col)
            ).otherwise(partition_col)
            diagnostic_cols = {
                name: F.when(is_rejected, F.col(name)) for name in table.evidence
            }
            df = df.withColumns(diagnostic_cols)
            targets = [(_REJECTED_PREFIX, quarantine), *targets]
        with self._aside(input_table) as temp_table:
            self._insert(
                input_table,
                df.select(*input_table.columns, partition_col),
                into=temp_table,
            )
            for load_id in missing_ids:
                for prefix, target in targets:
                    self._move_in(temp_table, prefix + load_id, target, load_id)
        return missing_ids

    def append_last(
        self,
        table: Table,
        df: DataFrame,
        load_id: str,
        prerequisites: Mapping[Table, DataFrame],
    ) -> bool:
        """Like `append`, but commit only after the same load commits in all `prerequisites`.

        All tables are written concurrently. Loads left in the prerequisite tables by an interrupted
        attempt are overwritten.
        """
        if not self._lacks(table, load_id):
            return False

        def overwrite_load(target: Table) -> None:
            if not self.append(target, prerequisites[target], load_id):
                self.drop_loads(target, [load_id])
                self.append(target, prerequisites[target], load_id)

        with self._aside(table) as temp_table:
            write = partial(
                self._insert, table, df.withColumn(LOAD_ID, F.lit(load_id)), temp_table
            )
            run_together(
                self.spark,
                [write, *(partial(overwrite_load, target) for target in prerequisites)],
            )
            self._move_in(temp_table, load_id, table, load_id)
        return True

    def mark(self, table: Table, load_id: str) -> None:
        """Register an empty load without running a Spark job."""
        if self._lacks(table, load_id):
            self._record_loads(table, [load_id])

    def append_together(
        self, dfs_by_table: Mapping[Table, DataFrame], load_id: str
    ) -> None:
        """Append to tables concurrently. Each commits independently; a retry completes the rest."""
        appends = [
            partial(self.append, *load, load_id) for load in dfs_by_table.items()
        ]
        run_together(self.spark, appends)

    def drop_loads(self, table: Table, load_ids: Iterable[str]) -> None:
        """Drop loads from the table in the given order."""
        self.drop_partitions(table, load_ids)

    def drop_partitions(self, table: Table, values: Iterable[str]) -> None:
        """Drop the partitions with the given values of the table's single partition column."""
        for value in values:
            partition_spec = _format_partition_spec(value, *table.partitioned_by)
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} DROP IF EXISTS {partition_spec}"
            )
        self._announce(table)

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving the others untouched."""
        self.create(table)
        self._insert(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's entire contents with `df`, which may be derived from the table.

        The old rows are kept until the new ones are fully written. For a table partitioned by load
        id, the load id must be the last column of `df`.
        """
        self.create(table)
        incoming = _incoming_table(table)
        outgoing = _outgoing_table(table)
        self._drop_versions(incoming, outgoing)
        self.create(incoming)
        self._insert(table, df, into=incoming)
        if table.grows_by_loads:
            self._record_loads(incoming, self.loads(table))
        with _DEFINITION_LOCK:
            self._rename(table, outgoing)
            self._rename(incoming, table)
        self._announce(table)
        self._drop_versions(outgoing)

    def rewrite(self, *changes: Rewrite) -> None:
        """Atomically rewrite loads across several tables and delete their old files.

        The new loads are staged in temporary tables, committed with a single record, then moved
        into place. If the moves are interrupted, each table is rolled forward on its next access.
        """
        rewrite_id = _REWRITE + new_load_id()
        for change in changes:
            self.create(change.table)
            self._drop_versions(*_get_leftover_tables(change.table))
            if self._widened(change.table) != change.table:
                raise ValueError(
                    f"A rewrite of {change.table.name} must keep its added columns"
                )
        changes = [change for change in changes if change.loads or change.forgotten]
        if not changes:
            return

        def stage_rewrite(change: Rewrite) -> None:
            next_version = _next_table(change.table)
            self.create(next_version)
            self._insert(change.table, change.rows, into=next_version)
            if change.files is not None:
                manifest = self._files.create(
                    self._path(next_version, _REPLACED_MARKER)
                )
                manifest.write("\n".join(change.files).encode())
                manifest.close()
            drop_markers = [_FORGET + load_id for load_id in change.forgotten]
            self._record_loads(next_version, [*change.loads, *drop_markers, rewrite_id])

        run_together(self.spark, [partial(stage_rewrite, change) for change in changes])
        self.create(_REWRITES)
        self._up_to_date -= {change.table.name for change in changes}
        self._record_loads(_REWRITES, [rewrite_id])
        for change in changes:
            self.exists(change.table)
        self.drop_loads(_REWRITES, [rewrite_id])

    def _counts_as_of(self, tables: Sequence[Table], as_of: Sequence[str]) -> DataFrame:
        reader = create_count_pushdown_session(self.spark).read.schema(
            f"{LOAD_ID} STRING"
        )

        def count_by_load(table: Table) -> DataFrame:
            # Must run first, as it completes any interrupted rewrite before the files are listed.
            is_committed = self.in_loads(table)
            df = reader.parquet(_escape_glob(self._path(table).toString()))
            counts_df = df.filter(is_committed).groupBy(LOAD_ID).count()
            return counts_df.select(F.lit(table.name), LOAD_ID, "count")

        rows = reduce(DataFrame.union, map(count_by_load, tables)).collect()
        load_counts = {(name, load_id): count for name, load_id, count in rows}
        totals = []
        for table in tables:
            load_ids = self.loads(table)
            for cutoff in as_of:
                row_count = sum(
                    load_counts.get((table.name, load_id), 0)
                    for load_id in load_ids
                    if load_id <= cutoff
                )
                totals.append(
                    {"table_name": table.name, LOAD_ID: cutoff, "row_count": row_count}
                )
        return self.spark.createDataFrame(pa.Table.from_pylist(totals))

    def _finish_rewrite(self, table: Table) -> None:
        """Move a committed rewrite's loads into place. Safe to retry after any interruption."""
        next_version = _next_table(table)
        if not (self._find(next_version) and self._find(_REWRITES)):
            return
        entries = self._partitions(next_version)
        if set(entries).isdisjoint(self._partitions(_REWRITES)):
            return
        load_ids = [
            entry for entry in entries if not entry.startswith((_REWRITE, _FORGET))
        ]
        fs = self._files
        manifest_path = self._path(next_version, _REPLACED_MARKER)
        replaced_files = (
            set(self._text(manifest_path).splitlines())
            if fs.exists(manifest_path)
            else None
        )
        for load_id in load_ids:
            new_dir, old_dir = self._folder(next_version, load_id), self._folder(
                table, load_id
            )
            if not fs.exists(new_dir):
                continue
            if replaced_files is not None and fs.exists(old_dir):
                for path in (status.getPath() for status in fs.listStatus(old_dir)):
                    if path.getName() not in replaced_files:
                        self._move(path, new_dir.suffix(f"/{path.getName()}"))
            self._move_in(next_version, load_id, table, load_id)
        self._record_loads(table, load_ids)
        ids_to_drop = [
            entry.removeprefix(_FORGET)
            for entry in entries
            if entry.startswith(_FORGET)
        ]
        if ids_to_drop:
            self.drop_loads(table, ids_to_drop)
        self._drop_versions(next_version)

    def _finish_adding_columns(self, table: Table) -> None:
        """Add pending columns to the metadata only. Columns absent from a file read as null."""
        for name, sql_type, _ in self.added_columns() if table.follows_log else ():
            for target in self._names(table):
                if name not in (
                    column.name for column in self.spark.catalog.listColumns(target)
                ):
                    self.spark.sql(
                        f"ALTER TABLE {target} ADD COLUMNS (`{name}` {sql_type})"
                    )

    def _widened(self, table: Table) -> Table:
        added_columns = self.added_columns() if table.follows_log else ()
        return table.with_columns(
            {column.name: column.sql_type for column in added_columns}
        )

    def _lacks(self, table: Table, load_id: str) -> bool:
        """Return whether the load is missing from the table, creating the table if needed."""
        _validate_name(load_id, _LOAD_ID_PATTERN)
        self.create(table)
        return load_id not in self._partitions(table)

    @contextmanager
    def _aside(self, table: Table) -> Iterator[Table]:
        """Yield an empty temporary table with `table`'s schema, to stage loads until complete."""
        temp_table = _incoming_table(table)
        self._drop_versions(temp_table)
        with _DEFINITION_LOCK:
            self._define(temp_table)
        try:
            yield temp_table
        finally:
            self._drop_versions(temp_table)

    def _move_in(
        self, source_table: Table, partition: str, table: Table, load_id: str
    ) -> None:
        """Move a source partition into `table` as a load, empty if its directory is missing."""
        source_dir = self._folder(source_table, partition)
        target_dir = self._folder(table, load_id)
        if not self._files.exists(source_dir.getParent()):
            raise OSError(f"{source_table.name} does not lie in {self.location}")
        if self._files.exists(target_dir):
            self._record_loads(table, [load_id])
            self.drop_loads(table, [load_id])
        if self._files.exists(source_dir):
            self._move(source_dir, target_dir)
        self._record_loads(table, [load_id])

    def _move(self, source, target) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")

    def _text(self, path) -> str:
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _drop_versions(self, *versions: Table) -> None:
        for version in filter(self._find, versions):
            self.spark.sql(f"DROP TABLE {self._qualified(version)}")

    def _database_of(self, table: Table) -> str:
        is_core = table.name.partition("__")[0] in _CORE_NAMES
        return self._loads_database if is_core else self.database

    def _qualified(self, table: Table) -> str:
        """Return the fully qualified table name used for writes."""
        return f"`{self._database_of(table)}`.`{table.name}`"

    def _public(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def _names(self, table: Table) -> list[str]:
        return sorted({self._qualified(table), self._public(table)})

    def _announce(self, table: Table) -> None:
        """Invalidate a core table's cached file listing, so the next query by name refreshes it.

        REFRESH TABLE would list all the files eagerly.
        """
        if table.name in _CORE_NAMES:
            state = self.spark._jsparkSession.sessionState()
            identifier = state.sqlParser().parseTableIdentifier(self._public(table))
            state.catalog().refreshTable(identifier)

    def _partitions(self, table: Table) -> list[str]:
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self._qualified(table)}"
        ).collect()
        return sorted(
            partition.removeprefix(f"{LOAD_ID}=") for (partition,) in partitions
        )

    def _folder(self, table: Table, load_id: str):
        return self._path(table, f"{LOAD_ID}={load_id}")

    def _path(self, table: Table, *parts: str):
        return self._root.suffix("/".join(["", table.name, *parts]))

    def _scan(self, table: Table) -> DataFrame:
        if self.exists(table):
            self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def _insert(self, table: Table, df: DataFrame, into: Table | None = None) -> None:
        input_cols = _get_stored_columns(table)
        stored_cols = _get_stored_columns(self._widened(table))
        df = df.toDF(*input_cols)
        if input_cols != stored_cols:
            df = df.select(
                *(name if name in input_cols else F.lit(None) for name in stored_cols)
            )
        if table.partitioned_by and not table.grows_by_loads:
            # Rebalance to avoid small files while still splitting oversized partitions.
            df = df.hint("rebalance", *table.partitioned_by)
        null_key_error = NullKeyError(table)
        if table.key:
            validated_key = F.coalesce(
                F.col(table.key), F.raise_error(F.lit(str(null_key_error)))
            )
            df = df.withColumn(table.key, validated_key)
        try:
            with unsorted_writes(df.sparkSession):
                df.write.insertInto(self._qualified(into or table), overwrite=True)
        except Exception as error:
            if f"[USER_RAISED_EXCEPTION] {null_key_error}" in str(error):
                raise null_key_error from error
            raise

    def _record_loads(self, table: Table, load_ids: list[str]) -> None:
        """Register load partitions. An empty load writes none but must still count as committed."""
        if load_ids:
            partition_specs = " ".join(map(_format_partition_spec, load_ids))
            self.spark.sql(
                f"ALTER TABLE {self._qualified(table)} ADD IF NOT EXISTS {partition_specs}"
            )
            self._announce(table)

    def _define(self, table: Table, base_dir: str | None = None) -> None:
        table = self._widened(table.with_decimal_places(self.decimal_places))
        clauses = f"OPTIONS (compression '{COMPRESSION}')"
        if table.partitioned_by:
            clauses = (
                f"OPTIONS (compression '{COMPRESSION}', partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({', '.join(table.partitioned_by)})"
            )
        schema = _columns_to_ddl(_get_stored_columns(table))
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table)} ({schema}) USING parquet {clauses}"
        )
        if table.name in _CORE_NAMES:
            table_dir = f"{base_dir or self.location}/{table.name}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._public(table)} ({_columns_to_ddl(table.columns)}) "
                f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {_quote_sql_string(table_dir)}"
            )

    def _find(self, table: Table) -> bool:
        """Return whether the table exists in the catalog or on disk from an earlier session.

        Without a metastore, Spark loses table definitions when a session ends. Their directories
        are re-registered here, but only in a location that was empty when a warehouse first used
        it. A managed table must be created on an empty directory, hence the temporary database
        location. This workaround applies only to the in-memory catalog, which is invisible to other
        jobs and does not survive a crash.
        """
        qualified_name = self._qualified(table)
        table_dir = f"{self.location}/{table.name}"
        with _DEFINITION_LOCK:
            if self.spark.catalog.tableExists(qualified_name):
                return True
            if not (self._owns_folder and self._files.exists(self._path(table))):
                return False
            if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
                return False
            if table.name in _STAGING_NAMES:
                table = _with_origin_if_present(table, self._columns_on_disk(table_dir))
            table, temp_location = (
                self._widened(table),
                f"{self.location}/{_OWNERSHIP_MARKER}",
            )
            set_location_sql = (
                f"ALTER DATABASE `{self._database_of(table)}` SET LOCATION "
            )
            self.spark.sql(set_location_sql + _quote_sql_string(temp_location))
            try:
                self._define(table, temp_location)
                for target in self._names(table):
                    self.spark.sql(
                        f"ALTER TABLE {target} SET LOCATION {_quote_sql_string(table_dir)}"
                    )
            finally:
                self.spark.sql(set_location_sql + _quote_sql_string(self.location))
            if table.partitioned_by:
                self.spark.sql(f"ALTER TABLE {qualified_name} RECOVER PARTITIONS")
            return True

    def _columns_on_disk(self, table_dir: str) -> list[str]:
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{table_dir}/{LOAD_ID}=*/*.parquet"
        )
        matches = fs.globStatus(pattern)
        return (
            self.spark.read.parquet(matches[0].getPath().toString()).columns
            if matches
            else []
        )

    def _undo_swap(self, table: Table) -> bool:
        """Roll back to the old table if `replace` was interrupted between its two renames."""
        with _DEFINITION_LOCK:
            if not self._find(_outgoing_table(table)):
                return self._find(table)
            self._rename(_outgoing_table(table), table)
            return True

    def _rename(self, table: Table, target: Table) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} RENAME TO {self._qualified(target)}"
        )


def _get_stored_columns(table: Table) -> dict[str, str]:
    return (
        {**table.columns, LOAD_ID: TEXT}
        if table.grows_by_loads
        else dict(table.columns)
    )


def _columns_to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def _with_origin_if_present(table: Table, columns: Sequence[str]) -> Table:
    return table.with_origin() if "file_path" in columns else table


def _get_leftover_tables(table: Table) -> list[Table]:
    """Return the temporary tables that an interrupted swap or rewrite can leave behind."""
    return [_outgoing_table(table), _incoming_table(table), _next_table(table)]


def _next_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}__next")


def _incoming_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}__incoming")


def _outgoing_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}__outgoing")


def _format_partition_spec(value: str, column: str = LOAD_ID) -> str:
    return f"PARTITION ({column} = {_quote_sql_string(value)})"


def _validate_name(name: str, pattern: str) -> str:
    if not re.fullmatch(pattern, name):
        raise ValueError(f"{name!r} must match {pattern}")
    return name


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark treats input paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
