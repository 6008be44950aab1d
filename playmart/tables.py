"""Definitions of the warehouse's core tables. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

LOAD_ID = "load_id"

TEXT = "STRING"
ID_TEXT = "VARCHAR(255)"
SHORT_TEXT = "VARCHAR(500)"
NUMBER = "DECIMAL(18,0)"
TIME = "TIMESTAMP_NTZ"


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and partitioning.

    `key` is non-nullable, which is enforced on every write. Uniqueness is not enforced: see the
    duplicate key audit. Append tables are partitioned by `LOAD_ID`, which is not part of `columns`.
    `evidence` lists extra diagnostic columns for the quarantine table. If `follows_log` is set, the
    schema evolves to include every column added to the activity log.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: str | None = None
    partitioned_by: tuple[str, ...] = (LOAD_ID,)
    evidence: Mapping[str, str] = field(default_factory=dict, hash=False)
    follows_log: bool = False

    @property
    def column_names(self) -> list[str]:
        return list(self.columns)

    @property
    def grows_by_loads(self) -> bool:
        return self.partitioned_by == (LOAD_ID,)

    @property
    def has_origin(self) -> bool:
        return "file_path" in self.columns

    @property
    def schema(self) -> str:
        """The DDL schema for file readers, which do not support VARCHAR length limits."""
        return ", ".join(
            f"`{name}` {TEXT if self.is_text(name) else sql_type}"
            for name, sql_type in self.columns.items()
        )

    def is_text(self, column: str) -> bool:
        return self.columns[column] == TEXT or self.max_length(column) is not None

    def max_length(self, column: str) -> int | None:
        """Return a text column's maximum length in code points, or None if it is unbounded."""
        base_type, _, length = self.columns[column].partition("(")
        return int(length.rstrip(")")) if base_type == "VARCHAR" else None

    def with_decimal_places(self, scale: int) -> "Table":
        """Return a copy with the given decimal scale for lengths, durations and coordinates."""
        if not 0 <= scale <= 18:
            raise ValueError(f"Decimal places must lie between 0 and 18, got {scale}")
        scaled_columns = {
            name: f"DECIMAL(18,{scale})" if sql_type == NUMBER else sql_type
            for name, sql_type in self.columns.items()
        }
        return replace(self, columns=scaled_columns)

    def with_origin(self) -> "Table":
        """Return a copy with lineage columns: source file, line number and arrival time."""
        lineage_columns = {"file_path": TEXT, "line_no": "BIGINT", "landed_at": TIME}
        return replace(self, columns={**lineage_columns, **self.columns})

    def with_columns(self, columns: Mapping[str, str]) -> "Table":
        """Return a copy with any missing `columns` appended to the schema."""
        return replace(self, columns={**self.columns, **columns})

    def quarantine(self) -> "Table":
        """Return the definition of the quarantine table for rows rejected for a null key."""
        columns = {**self.columns, **self.evidence}
        return replace(
            self, name=f"{self.name}_refused", columns=columns, key=None, evidence={}
        )


# Column order matters: JSON path lists and inserts are both positional.
STAGING_EVENTS = Table(
    "staging_events",
    {
        "artist": SHORT_TEXT,
        "auth": TEXT,
        "firstname": TEXT,
        "gender": TEXT,
        "iteminsession": "INT",
        "lastname": TEXT,
        "length": NUMBER,
        "level": TEXT,
        "location": TEXT,
        "method": TEXT,
        "page": TEXT,
        "registration": "BIGINT",
        "sessionid": "BIGINT",
        "song": SHORT_TEXT,
        "status": "INT",
        "ts": "BIGINT",
        "useragent": TEXT,
        "userid": "BIGINT",
    },
    follows_log=True,
)

STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "INT",
        "artist_id": ID_TEXT,
        "artist_latitude": NUMBER,
        "artist_longitude": NUMBER,
        "artist_location": SHORT_TEXT,
        "artist_name": SHORT_TEXT,
        "song_id": ID_TEXT,
        "title": SHORT_TEXT,
        "duration": NUMBER,
        "year": "INT",
    },
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": TEXT,
        "start_time": TIME,
        "user_id": "BIGINT",
        "level": TEXT,
        "song_id": ID_TEXT,
        "artist_id": ID_TEXT,
        "session_id": "BIGINT",
        "location": TEXT,
        "useragent": TEXT,
    },
    key="songplay_id",
    evidence={"ts": "BIGINT"},
    follows_log=True,
)

USERS = Table(
    "users",
    {
        "user_id": "BIGINT",
        "first_name": TEXT,
        "last_name": TEXT,
        "gender": TEXT,
        "level": TEXT,
    },
    key="user_id",
)

SONGS = Table(
    "songs",
    {
        "song_id": ID_TEXT,
        "title": SHORT_TEXT,
        "artist_id": ID_TEXT,
        "year": "INT",
        "duration": NUMBER,
    },
    key="song_id",
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": ID_TEXT,
        "name": SHORT_TEXT,
        "location": SHORT_TEXT,
        "latitude": NUMBER,
        "longitude": NUMBER,
    },
    key="artist_id",
)

TIMES = Table(
    "time",
    {
        "start_time": TIME,
        "hour": "INT",
        "day": "INT",
        "week": "INT",
        "month": "INT",
        "year": "INT",
        "weekday": "INT",
    },
    key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIMES)
CORE_TABLES = STAGING_TABLES + STAR_TABLES

# Raw records rejected during a load, one table per feed.
_REJECT_COLUMNS = {
    "file_path": TEXT,
    "line_no": "BIGINT",
    "reason": TEXT,
    "column_name": TEXT,
    "raw": TEXT,
}
LOG_REJECTS = Table("log_rejects", _REJECT_COLUMNS)
CATALOG_REJECTS = Table("catalog_rejects", _REJECT_COLUMNS)

# One narrow row per line read by a stream. Only valid records have a request id.
RECEIPTS = Table(
    "log_receipts",
    {
        "landed_at": TIME,
        "file_path": TEXT,
        "line_no": "BIGINT",
        "verdict": TEXT,
        "request_id": "BINARY",
    },
)

# Erasure tombstones: a hash of each listener's id and the cutoff up to which their requests are
# excluded. The table survives a reset, so reloading the raw log does not restore their data.
ERASED_LISTENERS = Table(
    "erased_listeners", {"listener": "BINARY", "through_ts": "BIGINT"}
)

# Job state for the seven core tables. A reset clears it along with their rows.
_FILE_COLUMNS = {"file_path": TEXT, "landed_at": TIME}
LOADED_FILES = Table("loaded_files", _FILE_COLUMNS)
LOADED_CATALOG_FILES = Table("loaded_catalog_files", _FILE_COLUMNS)
RUN_ATTEMPTS = Table(
    "run_attempts",
    {"run_id": TEXT, "attempt": "INT", "inputs": TEXT, "to_do": "ARRAY<STRING>"},
)
SONG_FILLS = Table(
    "song_fills",
    {
        "song": SHORT_TEXT,
        "artist": SHORT_TEXT,
        "song_id": ID_TEXT,
        "artist_id": ID_TEXT,
    },
)
# One row per valid log record. `details` holds the fields outside the declared schema, as JSON.
DELIVERIES = Table(
    "log_deliveries",
    {
        "file_path": TEXT,
        "request_id": "BINARY",
        "ts": "BIGINT",
        "details": TEXT,
        "delivered_in": TEXT,
    },
)
# The latest load is a snapshot of each watched feed's directories as of the latest poll.
FEED_FOLDERS = Table(
    "feed_folders",
    {"feed": TEXT, "uri": TEXT, "modified": "BIGINT", "newest": "BIGINT"},
)
ADDED_COLUMNS = Table(
    "added_columns", {"name": TEXT, "sql_type": TEXT, "json_path": TEXT}
)
# Marker tables with no rows. Their load ids flag loads of other tables.
FULL_BUILDS = Table("full_builds", {"unused": TEXT})
DEDUPLICATED_LOADS = Table("deduplicated_loads", {"unused": TEXT})
BEGUN_CATALOG_LOADS = Table("begun_catalog_loads", {"unused": TEXT})
BOOKKEEPING_TABLES = (
    RUN_ATTEMPTS,
    FEED_FOLDERS,
    LOADED_FILES,
    LOADED_CATALOG_FILES,
    SONG_FILLS,
    DELIVERIES,
    ADDED_COLUMNS,
    FULL_BUILDS,
    DEDUPLICATED_LOADS,
    BEGUN_CATALOG_LOADS,
)
