"""Erasure, retraction and compaction are atomic and change only the intended data.

The listeners and malformed lines are synthetic test data.
"""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playmart import Warehouse
from playmart.maintenance import incremental
from playmart.maintenance.backfill import backfill_song_ids
from playmart.maintenance.compaction import compact
from playmart.maintenance.removal import erase_listeners, retract_log_files
from playmart.plans import staging
from playmart.registry import QUERIES
from playmart.tables import (
    CORE_TABLES,
    LOG_REJECTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)
from playmart.warehouse import new_load_id
from tests import samples
from tests.samples import JSON_PATHS, as_line, make_play, make_song
from tests.support import (
    SimulatedCrash,
    CrashingWarehouse,
    assert_same_rows,
    defined_rows,
    collect_sorted,
)

TABLES = [*CORE_TABLES, SONGPLAYS.quarantine(), USERS.quarantine(), LOG_REJECTS]
CATALOG = [make_song(), make_song(song_id="S2")]
FILES = {
    "a.json": [
        as_line(make_play(userid=1)),
        as_line(make_play(userid=7, song="Beta")),
        '{"userId": "77", cut',
    ],
    "b.json": [
        as_line(make_play(userid=1)),
        as_line(make_play(userid=7, level="paid", song="Beta")),
        as_line(make_play(userid=7, ts=None)),
        as_line(make_play(userid=None, sessionid=3)),
        '{"userId":"7","song":"cut',
    ],
    "c.json": [as_line(make_play(userid=77, sessionid=2))],
}


class CrashAfterCommitWarehouse(Warehouse):
    """Crashes after a committed rewrite drops the old loads from its second table."""

    tables_opened = 0

    def drop_loads(self, table, load_ids):
        super().drop_loads(table, load_ids)
        self.tables_opened += 1
        if self.tables_opened == 2:
            raise SimulatedCrash()


def load(warehouse, *file_names: str) -> None:
    lines = [
        line
        for name in file_names
        for line in samples.make_log_lines(name, FILES[name])
    ]
    raw_df = samples.create_raw_records_df(warehouse.spark, lines)
    staging.stage_log(warehouse, raw_df, JSON_PATHS, new_load_id(), keep_origin=True)
    incremental.append_pending_star_loads(warehouse)


def create_populated_warehouse(spark, *loads: list[str]) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_SONGS, samples.catalog(spark, CATALOG), new_load_id())
    for file_names in loads:
        load(warehouse, *file_names)
    return warehouse


def contents(warehouse) -> dict[str, list[tuple]]:
    return {table.name: collect_sorted(warehouse.read(table)) for table in TABLES}


def list_data_files(warehouse) -> set[Path]:
    return set(Path(urlparse(warehouse.location).path).rglob("*.parquet"))


def test_erasure_is_atomic_and_purges_user_from_data_files(spark):
    warehouse = create_populated_warehouse(spark, ["a.json", "b.json"], ["c.json"])
    requests_df = spark.sql("VALUES 7, 7, 5, NULL AS requests (userid)")
    before = contents(warehouse)
    unaffected_df = warehouse.read(SONGPLAYS, warehouse.loads(SONGPLAYS)[1:])
    with pytest.raises(SimulatedCrash):
        erase_listeners(CrashingWarehouse(warehouse, "users"), requests_df)
    assert contents(Warehouse(spark, warehouse.database)) == before
    with pytest.raises(SimulatedCrash):
        erase_listeners(
            CrashAfterCommitWarehouse(spark, warehouse.database), requests_df
        )

    restarted = Warehouse(spark, warehouse.database)
    after = contents(restarted)
    deleted_counts = {
        name: len(before[name]) - len(rows)
        for name, rows in after.items()
        if rows != before[name]
    }
    assert deleted_counts == {
        "staging_events": 3,
        "songplays": 2,
        "time": 2,
        "users": 2,
        "songplays_refused": 2,
        "log_rejects": 1,
    }
    assert unaffected_df.count() == 2
    files = list_data_files(restarted)
    for row in (
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ):
        assert 7 not in (
            row.get("userid"),
            row.get("user_id"),
        ) and '"7"' not in row.get("raw", "")
    erase_listeners(restarted, requests_df)
    assert list_data_files(restarted) == files


def test_retraction_reverts_load_and_reload_restores_it(spark):
    def create_backfilled_warehouse(*loads: list[str]) -> Warehouse:
        warehouse = create_populated_warehouse(spark, *loads)
        beta_catalog_df = samples.catalog(
            spark, [make_song(title="Beta", song_id="S3")]
        )
        warehouse.append(STAGING_SONGS, beta_catalog_df, new_load_id())
        incremental.append_pending_star_loads(warehouse)
        backfill_song_ids(warehouse)
        return warehouse

    warehouse = create_backfilled_warehouse(["a.json", "b.json"])
    before = contents(warehouse)
    for _ in range(2):
        retract_log_files(
            warehouse, spark.sql("VALUES 'b.json', 'B.json', 'x' AS t (file_path)")
        )
    assert contents(warehouse) == contents(create_backfilled_warehouse(["a.json"]))
    load(warehouse, "b.json")
    assert contents(warehouse) == before


def test_retraction_on_empty_warehouse_is_noop(spark, warehouse):
    retract_log_files(warehouse, spark.sql("SELECT 'a.json' AS file_path"))
    assert warehouse.loads(STAGING_EVENTS) == []


def test_compaction_recovers_from_crash_and_preserves_rows_and_load_history(spark):
    warehouse = create_populated_warehouse(spark, ["a.json"], ["b.json"], ["c.json"])
    late_df = samples.create_raw_records_df(
        spark, samples.make_log_lines("d.json", [as_line(make_play(userid=9))])
    )
    staging.stage_log(warehouse, late_df, JSON_PATHS, new_load_id(), keep_origin=True)
    before = contents(warehouse)
    load_ids = warehouse.loads(STAGING_EVENTS)
    with pytest.raises(SimulatedCrash):
        compact(CrashAfterCommitWarehouse(spark, warehouse.database), [SONGPLAYS])
    warehouse = Warehouse(spark, warehouse.database)
    compact(warehouse, CORE_TABLES)

    assert contents(warehouse) == before and warehouse.loads(STAGING_EVENTS) == load_ids
    assert len(warehouse.read(SONGPLAYS).inputFiles()) == 1
    assert len(warehouse.read(STAGING_EVENTS).inputFiles()) == 2
    files = list_data_files(warehouse)
    compact(warehouse, CORE_TABLES)
    assert list_data_files(warehouse) == files
    assert incremental.append_pending_fact_loads(warehouse) == load_ids[-1:]
    assert warehouse.read(SONGPLAYS).count() == len(before["songplays"]) + 2


def test_compaction_approximates_target_file_size(spark, warehouse):
    for load_index in range(3):
        rows = [
            make_play(ts=n * 7919 % 10**6, useragent=f"{hash((load_index, n)):x}")
            for n in range(4000)
        ]
        warehouse.append(
            STAGING_EVENTS, samples.events(spark, rows).repartition(12), new_load_id()
        )
    compact(warehouse, [STAGING_EVENTS], target_bytes=100_000)
    sizes = [file.stat().st_size for file in list_data_files(warehouse)]
    assert 1 < len(sizes) <= 1 + sum(sizes) / 25_000 and max(sizes) <= 200_000
    assert warehouse.read(STAGING_EVENTS).count() == 12_000


def test_daily_loads_compact_to_one_file_per_table(spark, awkward_dir, empty_dir):
    staged_count = len(defined_rows(awkward_dir, "delivered_events"))
    stats_by_table = {
        row.table_name: row
        for row in QUERIES["compact_tables"](spark, awkward_dir).collect()
    }
    assert stats_by_table["staging_events"].row_count == staged_count
    assert all(
        row.files_before > row.files_after == row.partitions == 1
        for row in stats_by_table.values()
    )
    assert_same_rows(
        QUERIES["compact_tables"](spark, empty_dir),
        [(name, 0, 0, 0, 0, 1) for name in stats_by_table],
    )
