"""Schema evolution: add warehouse columns for new fields in the activity log."""

import re

from playmart.sources.records import split_path
from playmart.tables import LOAD_ID, SONGPLAYS, STAGING_EVENTS
from playmart.warehouse import Warehouse

# SQL types that the loader has validation rules for.
_SUPPORTED_TYPES = re.compile(
    r"STRING|VARCHAR\([1-9]\d*\)|INT|BIGINT|DECIMAL\(\d+,\d+\)"
)
# Internal columns that records carry during loading, in addition to the table columns.
_RESERVED_NAMES = re.compile(
    rf"{LOAD_ID}|raw|values|object|outcome|verdict|column_name|split_start|row_id|offset"
    r"|request_id|details|.*_text"
)


def add_log_column(
    warehouse: Warehouse, name: str, sql_type: str, json_path: str
) -> None:
    """Add a column to the staged events, the fact table and its quarantine without rewriting files.

    Existing rows read as null. Every later load populates the column from `json_path`, in addition
    to its own list of paths. Values are validated like declared columns of the same type, so an
    invalid value invalidates its record. Fact rows inherit the value from their play.

    A single commit record applies the change to all tables. Adding the same column again is a
    no-op, and a reset removes it. The column is ignored when deduplicating requests.
    """
    column = (name.lower(), sql_type.upper().replace(" ", ""), json_path)
    existing_columns = {added.name: tuple(added) for added in warehouse.added_columns()}
    if column[0] not in existing_columns:
        _validate_new_column(warehouse, *column)
        warehouse.add_column(*column)
    elif existing_columns[column[0]] != column:
        raise ValueError(
            "{} was added as {} from {} already".format(*existing_columns[column[0]])
        )
    warehouse.create(STAGING_EVENTS, SONGPLAYS, SONGPLAYS.quarantine())


def _validate_new_column(
    warehouse: Warehouse, name: str, sql_type: str, json_path: str
) -> None:
    """Fail fast on a name, type or JSON path that would break every later load."""
    existing_names = {*STAGING_EVENTS.with_origin().columns, *SONGPLAYS.columns}
    if (
        not re.fullmatch("[a-z][a-z0-9_]*", name)
        or name in existing_names
        or _RESERVED_NAMES.fullmatch(name)
    ):
        raise ValueError(f"{name!r} is no free name for a column")
    if not _SUPPORTED_TYPES.fullmatch(sql_type):
        raise ValueError(
            f"The type must match {_SUPPORTED_TYPES.pattern}, but is {sql_type}"
        )
    _, subpath = split_path(json_path)
    validation_query = f"SELECT CAST(NULL AS {sql_type}), try_variant_get(parse_json('1'), ?, 'string')"
    warehouse.spark.sql(validation_query, [f"${subpath}"]).collect()
