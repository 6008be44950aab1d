"""Exactly-once micro-batch writes to a warehouse, and upserts into append-only tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.maintenance.compaction import merge_small_loads
from playmart.scratch import Scratch
from playmart.tables import LOAD_ID, Table
from playmart.warehouse import Warehouse, new_load_id

IS_REMOVED = "is_removed"
COMPACT_AFTER_LOADS = 64


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    tables: Sequence[Table],
    handler: Callable[[DataFrame, str], None],
    every: str | None = None,
    state_tables: Mapping[Table, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, load_id)` to write each micro-batch to `tables`.

    A batch replayed after a restart reuses its original load id, so completed appends are skipped.
    The checkpoint is stored under `name` in the warehouse directory. The query stops after
    processing all available data, unless `every` sets a trigger interval such as "1 minute".

    `state_tables` maps tables that only this stream reads to their lookup columns. Their small
    loads are compacted periodically to keep the number of loads low.
    """
    warehouse.create(*tables)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        loads = [load for table in tables for load in warehouse.loads(table)]
        load_id = _get_or_create_load_id(query_id[:8], batch_id, loads)
        compact_history(warehouse, state_tables or {}, load_id)
        handler(batch_df, load_id)

    return _start_query(
        stream, process_batch, f"{warehouse.location}/_streams/{name}", every
    )


def start_periodic_job(
    spark: SparkSession, job: Callable[[], None], every: str | None
) -> StreamingQuery:
    """Run `job` as a streaming query, once or at interval `every`. It tracks its own progress."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return _start_query(rate_stream, lambda *_: job(), Scratch(spark).folder, every)


def compact_history(
    warehouse: Warehouse, state_tables: Mapping[Table, str], before: str
) -> None:
    """Compact and sort each table's small loads older than `before`, once enough accumulate."""
    for table, sort_column in state_tables.items():
        earlier_loads = get_earlier_loads(warehouse, table, before)
        if len(earlier_loads) >= COMPACT_AFTER_LOADS:
            merge_small_loads(
                warehouse,
                table,
                earlier_loads,
                order=sort_column,
                forget=True,
                at_least=COMPACT_AFTER_LOADS,
            )


def _start_query(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def _get_or_create_load_id(stream: str, batch_id: int, loads: Sequence[str]) -> str:
    """Return the batch's existing load id, or a new one that sorts after the stream's other ids."""
    suffix = f"-{stream}-{batch_id:010d}"
    stream_loads = [load for load in loads if f"-{stream}-" in load]
    batch_loads = [load for load in stream_loads if load.endswith(suffix)]
    # Use the latest timestamp so ids stay ordered after a restart on a host whose clock is behind.
    timestamp = max(load.partition("-")[0] for load in [new_load_id(), *stream_loads])
    return batch_loads[0] if batch_loads else timestamp + suffix


def get_earlier_loads(warehouse: Warehouse, table: Table, load_id: str) -> list[str]:
    return [load for load in warehouse.loads(table) if load < load_id]


def collect_distinct_periods(rows: DataFrame, period: Column | str) -> list:
    """Collect the distinct periods (e.g. hours) in `rows`. The time span bounds the result size."""
    return [value for (value,) in rows.select(period).distinct().collect()]


@dataclass(frozen=True)
class Changelog:
    """A mutable result table stored as row versions and resolved to the latest version per key.

    Each batch writes only its changed rows, in a single atomic append.
    """

    result: Table
    key: tuple[str, ...]

    @cached_property
    def table(self) -> Table:
        return replace(
            self.result, columns={**self.result.columns, IS_REMOVED: "BOOLEAN"}
        )

    def current(
        self,
        warehouse: Warehouse,
        predicate: Column | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding the load id `before`.

        `predicate` is pushed down to the scan. If it matches a row, it must match all later versions.
        """
        loads = [
            load
            for load in warehouse.loads(self.table)
            if before is None or load < before
        ]
        versions_df = warehouse.read_by_load(self.table, loads)
        if predicate is not None:
            versions_df = versions_df.filter(predicate)
        if len(loads) > 1:
            value_columns = [
                name for name in self.table.columns if name not in self.key
            ]
            latest = F.max_by(F.struct(*value_columns), LOAD_ID).alias("newest")
            versions_df = (
                versions_df.groupBy(*self.key).agg(latest).select(*self.key, "newest.*")
            )
        return versions_df.filter(~F.col(IS_REMOVED)).select(*self.result.columns)

    def apply(self, warehouse: Warehouse, changes_df: DataFrame, load_id: str) -> None:
        """Upsert one row per changed key, or delete the key if the optional `is_removed` is true."""
        if IS_REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(IS_REMOVED, F.lit(False))
        warehouse.append(self.table, changes_df.select(*self.table.columns), load_id)
        earlier_loads = get_earlier_loads(warehouse, self.table, load_id)
        if len(earlier_loads) >= COMPACT_AFTER_LOADS:
            snapshot_df = self.current(warehouse).withColumn(IS_REMOVED, F.lit(False))
            warehouse.append(self.table, snapshot_df, f"{load_id}-all")
            # Drop the oldest loads first, so a tombstone is never dropped before the row it deletes.
            warehouse.drop_loads(self.table, earlier_loads)
