"""Load histories replayed against both a warehouse and an in-memory reference model.

All users, songs and invalid values are synthetic test data.
"""

import json
from collections import Counter
from datetime import datetime, timedelta

from playmart import Warehouse
from playmart.maintenance import compaction, incremental
from playmart.maintenance.backfill import backfill_song_ids
from playmart.maintenance.columns import add_log_column
from playmart.plans import etl, staging
from playmart.session import run_together
from playmart.tables import (
    CORE_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIMES,
    USERS,
)
from playmart.warehouse import new_load_id
from tests import samples
from tests.samples import JSON_PATHS
from tests.support import sort_rows, collect_sorted

COMPARED_COLUMNS = {
    STAGING_EVENTS: ["userid", "level", "ts", "song", "page", "bitrate"],
    STAGING_SONGS: ["song_id", "title", "year"],
    SONGPLAYS: ["user_id", "level", "start_time", "song_id", "bitrate"],
    SONGPLAYS.quarantine(): ["user_id", "level", "song_id", "bitrate"],
    USERS: ["user_id", "level"],
    USERS.quarantine(): ["user_id", "level"],
    SONGS: ["song_id", "title", "year"],
    TIMES: ["start_time"],
    incremental.DAILY_TOTALS: ["day", "level", "plays"],
}


class WarehouseDriver:
    """Runs history steps against a real warehouse. Inputs map file names to lists of records."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def run(self, log_files: dict, song_files: dict) -> None:
        warehouse, load_id = self.warehouse, new_load_id()
        loads = [
            lambda: staging.stage_log(
                warehouse, self._log_records(log_files), JSON_PATHS, load_id
            ),
            lambda: staging.stage_catalog(
                warehouse, self._records(song_files), load_id
            ),
        ]
        run_together(warehouse.spark, loads)
        etl.fill_star_from_staging(warehouse, load_id)

    def add_log(self, log_files: dict) -> None:
        incremental.stage_new_requests(
            self.warehouse, self._log_records(log_files), JSON_PATHS
        )
        incremental.append_pending_star_loads(self.warehouse)

    def add_catalog(self, song_files: dict) -> None:
        incremental.stage_new_songs(self.warehouse, self._records(song_files))
        incremental.append_pending_star_loads(self.warehouse)
        backfill_song_ids(self.warehouse)

    def add_column(self) -> None:
        add_log_column(self.warehouse, "bitrate", "int", "$['bitrate']")

    def compact(self, tables=(*CORE_TABLES, *compaction.LOAD_TRACKING_TABLES)) -> None:
        compaction.compact(self.warehouse, tables)

    def refresh_totals(self) -> None:
        incremental.refresh_daily_totals(self.warehouse)

    def contents(self) -> dict[str, list[tuple]]:
        def read_rows(table) -> list[tuple]:
            if not self.warehouse.exists(table):
                return []
            df = self.warehouse.read(table)
            exprs = [
                name if name in df.columns else "int(NULL)"
                for name in COMPARED_COLUMNS[table]
            ]
            return collect_sorted(df.selectExpr(*exprs))

        return {table.name: read_rows(table) for table in COMPARED_COLUMNS}

    def _log_records(self, log_files: dict):
        json_keys = {key.lower(): key for key in samples.JSON_KEYS}
        return self._records(log_files, lambda name: json_keys.get(name, name))

    def _records(self, files: dict, map_key=str):
        lines = [
            line
            for name, records in files.items()
            for line in samples.make_log_lines(
                name,
                [
                    json.dumps({map_key(k): value for k, value in r.items()})
                    for r in records
                ],
            )
        ]
        return samples.create_raw_records_df(self.warehouse.spark, lines).coalesce(1)


class ReferenceModel:
    """Runs the same steps on lists of dictionaries, without tracking lineage."""

    def __init__(self):
        self.requests = []
        self.catalog = []
        self.offered = []
        self.times = []
        self.users = []
        self.songs = []
        self.has_bitrate = False
        self.has_totals = False
        self.first_ids = {}

    def run(self, log_files: dict, song_files: dict) -> None:
        self.requests += self._good(log_files)
        self._list(song_files)
        self._add_plays(self.requests)
        self.times += [row for row in self.offered if row["start_time"]]
        self.users += self._profiles(self.requests)
        self.songs += self._versions(self.catalog)

    def add_log(self, log_files: dict) -> None:
        request_offset = len(self.requests)
        play_offset = len(self.offered)
        for request in self._good(log_files):
            if all(
                request | {"bitrate": 0} != other | {"bitrate": 0}
                for other in self.requests
            ):
                self.requests.append(request)
        self._add_plays(self.requests[request_offset:])
        self.times += [row for row in self.offered[play_offset:] if row["start_time"]]
        self.users += self._profiles(self.requests) - set(self.users)

    def add_catalog(self, song_files: dict) -> None:
        self._list(song_files)
        self.songs += self._versions(self.catalog) - set(self.songs)
        for row in self.offered:
            if row["start_time"] and not row["song_id"]:
                row["song_id"] = self.first_ids.get(row["song"])

    def add_column(self) -> None:
        self.has_bitrate = True

    def compact(self, tables=()) -> None:
        pass

    def refresh_totals(self) -> None:
        self.has_totals = True

    def contents(self) -> dict[str, list[tuple]]:
        users = [dict(zip(COMPARED_COLUMNS[USERS], profile)) for profile in self.users]
        fact_rows = [row for row in self.offered if row["start_time"]]
        distinct_plays = {
            (row["start_time"], row["level"], row["userid"], row["song"])
            for row in fact_rows
        }
        totals = Counter(
            (time.date(), level)
            for time, level, *_ in distinct_plays
            if self.has_totals
        )
        table_rows = [
            self.requests,
            self.catalog,
            fact_rows,
            [row for row in self.offered if not row["start_time"]],
            [user for user in users if user["user_id"]],
            [user for user in users if not user["user_id"]],
            [dict(zip(COMPARED_COLUMNS[SONGS], version)) for version in self.songs],
            self.times,
            [
                dict(day=day, level=level, plays=plays)
                for (day, level), plays in totals.items()
            ],
        ]
        return {
            table.name: sort_rows(map(row.get, columns) for row in rows)
            for (table, columns), rows in zip(COMPARED_COLUMNS.items(), table_rows)
        }

    def _good(self, files: dict) -> list[dict]:
        valid_records = [
            record
            for records in files.values()
            for record in records
            if record == mended(record)
        ]
        return [
            record if self.has_bitrate else record | {"bitrate": None}
            for record in valid_records
        ]

    def _list(self, song_files: dict) -> None:
        for song in sorted(self._good(song_files), key=lambda song: song["song_id"]):
            self.catalog.append(song)
            self.first_ids.setdefault(song["title"], song["song_id"])

    def _add_plays(self, requests: list[dict]) -> None:
        for request in filter(_is_play, requests):
            start_time = request["ts"] and datetime(1970, 1, 1) + timedelta(
                0, request["ts"] // 1000
            )
            song_ids = [
                song["song_id"]
                for song in self.catalog
                if song["title"] == request["song"]
            ]
            self.offered += [
                request
                | {
                    "user_id": request["userid"],
                    "start_time": start_time,
                    "song_id": song_id,
                }
                for song_id in song_ids or [None]
            ]

    def _profiles(self, requests: list[dict]) -> set[tuple]:
        return {
            (request["userid"], request["level"])
            for request in filter(_is_play, requests)
        }

    def _versions(self, songs: list[dict]) -> set[tuple]:
        return {tuple(map(song.get, COMPARED_COLUMNS[SONGS])) for song in songs}


def replay_history(target, history: list[tuple]):
    """Run each `(method_name, *args)` step of the history on `target`."""
    for method_name, *args in history:
        getattr(target, method_name)(*args)
    return target


def rewrite_history(history: list[tuple], without=(), change=dict) -> list[tuple]:
    """Return a history that omits the files in `without` and applies `change` to every record."""

    def rewrite_files(arg):
        if not isinstance(arg, dict):
            return arg
        return {
            name: list(map(change, records))
            for name, records in arg.items()
            if name not in without
        }

    return [(method_name, *map(rewrite_files, args)) for method_name, *args in history]


def mended(record: dict) -> dict:
    """Return the record with the invalid values used in test histories replaced by null."""
    return {
        k: None if v == "n/a" or len(str(v)) > 500 else v for k, v in record.items()
    }


def _is_play(request: dict) -> bool:
    return request["page"] == "NextSong"
