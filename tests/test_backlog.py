"""Tests that processing a backlog in one pass matches processing each load on arrival."""

from datetime import date

import pytest

from playmart import Warehouse
from playmart.maintenance import incremental
from playmart.plans import deliveries
from playmart.tables import (
    LOAD_ID,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIMES,
    USERS,
)
from tests import samples
from tests.samples import DAY, to_epoch_millis, make_play, make_song
from tests.support import SimulatedCrash, assert_same_rows

LOADS = [f"load-{i:02d}" for i in range(12)]
EMPTY_LOAD = LOADS[3]
LATE_CATALOG = f"{LOADS[7]}-songs"
NON_EMPTY_LOADS = [
    (i, load_id) for i, load_id in enumerate(LOADS) if load_id != EMPTY_LOAD
]


class SpyWarehouse(Warehouse):
    """Records table writes and crashes before committing `stop_at`, a (table, load ID) pair."""

    def __init__(self, warehouse: Warehouse, stop_at: tuple[str, str] | None = None):
        super().__init__(warehouse.spark, warehouse.database)
        self.stop_at, self.writes = stop_at, []

    def _insert(self, table, df, into=None):
        self.writes.append(table.name)
        super()._insert(table, df, into)

    def _move_in(self, version, partition, table, load_id):
        if (table.name, load_id) == self.stop_at:
            raise SimulatedCrash(f"stopped at {table.name}")
        super()._move_in(version, partition, table, load_id)


@pytest.fixture
def behind(spark, warehouse) -> Warehouse:
    """Return a warehouse with a backlog of staged loads, one per day.

    Each non-empty load has one play by one of four users and one play with null keys.
    """
    events = [
        make_play(auth=load_id, ts=to_epoch_millis("2025-01-01") + i * DAY, **overrides)
        for i, load_id in NON_EMPTY_LOADS
        for overrides in ({"userid": i % 4}, {"userid": None, "sessionid": None})
    ]
    events_df = samples.events(spark, events).selectExpr("*", f"auth AS {LOAD_ID}")
    assert warehouse.append_loads(STAGING_EVENTS, events_df, LOADS) == LOADS
    warehouse.append(STAGING_SONGS, samples.catalog(spark, [make_song()]), LATE_CATALOG)
    return warehouse


def assert_matches_incremental_build(warehouse: Warehouse) -> None:
    def read_column(table, column: str):
        return warehouse.read_by_load(table).select(LOAD_ID, column)

    expected_song_ids = [
        (load_id, "S1" if load_id > LATE_CATALOG else None)
        for _, load_id in NON_EMPTY_LOADS
    ]
    assert_same_rows(read_column(SONGPLAYS, "song_id"), expected_song_ids)
    assert_same_rows(read_column(SONGPLAYS.quarantine(), "song_id"), expected_song_ids)
    assert_same_rows(
        read_column(TIMES, "day"), [(load_id, i + 1) for i, load_id in NON_EMPTY_LOADS]
    )
    assert_same_rows(
        read_column(USERS, "user_id"), [(LOADS[i], i % 4) for i in (0, 1, 2, 7)]
    )
    assert_same_rows(read_column(USERS.quarantine(), "user_id"), [(LOADS[0], None)])
    assert [warehouse.loads(table) for table in (SONGPLAYS, TIMES, USERS)] == [
        LOADS
    ] * 3


def test_backlog_writes_once_per_table_and_catalog_version(behind):
    spy = SpyWarehouse(behind)
    assert [incremental.append_pending_star_loads(spy) for _ in range(2)] == [LOADS, []]
    assert sorted(spy.writes) == [
        "artists",
        "songplays",
        "songplays",
        "songs",
        "time",
        "users",
    ]
    assert_matches_incremental_build(behind)


@pytest.mark.parametrize("table", [SONGPLAYS, USERS], ids=lambda table: table.name)
def test_crash_preserves_committed_loads_and_retry_completes_backlog(behind, table):
    with pytest.raises(SimulatedCrash):
        incremental.append_pending_star_loads(
            SpyWarehouse(behind, (table.name, LOADS[2]))
        )
    assert behind.loads(table) == LOADS[:2]
    incremental.append_pending_star_loads(behind)
    assert_matches_incremental_build(behind)


@pytest.mark.parametrize("named_days", [2, deliveries.MAX_NAMED_DAYS])
def test_daily_totals_refresh_in_one_pass_for_any_number_of_days(
    behind, monkeypatch, named_days
):
    monkeypatch.setattr(deliveries, "MAX_NAMED_DAYS", named_days)
    spy = SpyWarehouse(behind)
    days = [date(2025, 1, i + 1) for i, _ in NON_EMPTY_LOADS]
    assert [incremental.refresh_daily_totals(spy) for _ in range(2)] == [days, []]
    assert spy.writes == ["daily_totals", "refreshed_days"]
    assert_same_rows(
        behind.read(incremental.DAILY_TOTALS).select("day", "plays"),
        [(day, 1) for day in days],
    )
    assert_same_rows(
        behind.read_by_load(incremental.REFRESHED_DAYS),
        zip(days, dict(NON_EMPTY_LOADS).values()),
    )
