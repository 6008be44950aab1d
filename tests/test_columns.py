"""Schema evolution tests: an added log column propagates to the staging and fact tables.

The invalid value is synthetic.
"""

import json

import pytest

from playmart import Warehouse, reset_warehouse
from playmart.maintenance import incremental
from playmart.maintenance.columns import add_log_column
from playmart.maintenance.compaction import compact
from playmart.maintenance.removal import erase_listeners
from playmart.plans import staging
from playmart.tables import LOG_REJECTS, SONGPLAYS, STAGING_EVENTS
from playmart.warehouse import Rewrite, new_load_id
from tests import samples
from tests.samples import JSON_PATHS, as_line, make_play
from tests.support import assert_same_rows


def load(warehouse: Warehouse, rates_by_user: dict) -> None:
    lines = [
        json.dumps(
            json.loads(as_line(make_play(userid=user_id))) | {"stream": {"rate": rate}}
        )
        for user_id, rate in rates_by_user.items()
    ]
    raw_df = samples.create_raw_records_df(
        warehouse.spark, samples.make_log_lines("a.json", lines)
    )
    staging.stage_log(warehouse, raw_df, JSON_PATHS, new_load_id())
    incremental.append_pending_fact_loads(warehouse)


def test_added_column_needs_no_rewrite_and_persists_across_restarts_and_rewrites(
    spark, warehouse
):
    load(warehouse, {1: 96})
    original_files = warehouse.read(SONGPLAYS).inputFiles()
    # Simulate a crash right after the commit, before any table is altered.
    warehouse.add_column("order", "INT", "$.stream.rate")
    add_log_column(
        Warehouse(spark, warehouse.database), "Order", "int", "$.stream.rate"
    )
    assert warehouse.read(SONGPLAYS).inputFiles() == original_files
    assert spark.table(f"{warehouse.database}.songplays").columns == [
        *SONGPLAYS.columns,
        "order",
    ]

    reopened = Warehouse(spark, f"{warehouse.database}_later", warehouse.location)
    load(reopened, {2: " 320 ", 3: 1.5, 4: "", 5: 128})
    reopened.append(
        STAGING_EVENTS, samples.events(spark, [make_play(userid=6)]), new_load_id()
    )
    incremental.append_pending_fact_loads(reopened)
    compact(reopened, [STAGING_EVENTS, SONGPLAYS])
    erase_listeners(reopened, spark.sql("SELECT 5 AS userid"))
    expected_rates = [(1, None), (2, 320), (4, None), (6, None)]
    assert_same_rows(
        reopened.read(STAGING_EVENTS).select("userid", "order"), expected_rates
    )
    assert_same_rows(
        reopened.read(SONGPLAYS).select("user_id", "order"), expected_rates
    )
    rejects_df = reopened.read(LOG_REJECTS).select("reason", "column_name")
    assert_same_rows(rejects_df, [("bad_number", "order")])

    with pytest.raises(ValueError, match="already"):
        add_log_column(reopened, "order", "string", "$.stream.rate")
    with pytest.raises(ValueError, match="added columns"):
        reopened.rewrite(
            Rewrite(SONGPLAYS, [], reopened.read_by_load(SONGPLAYS).drop("order"))
        )
    reset_warehouse(reopened)
    assert reopened.declared_columns(SONGPLAYS) == SONGPLAYS.column_names
    load(reopened, {3: 1.5})
    assert reopened.read(SONGPLAYS).count() == 1


@pytest.mark.parametrize(
    "name, sql_type, json_path",
    [
        ("song_id", "int", "$.a"),
        ("raw", "int", "$.a"),
        ("a` int", "int", "$.a"),
        ("a", "map<int,int>", "$.a"),
        ("a", "decimal(99,0)", "$.a"),
        ("a", "int", "a"),
        ("a", "int", "$.a[x"),
    ],
)
def test_rejects_invalid_column_definition(warehouse, name, sql_type, json_path):
    with pytest.raises(
        Exception, match="free name|type must|PRECISION|JSON path|INVALID_VARIANT"
    ):
        add_log_column(warehouse, name, sql_type, json_path)
    assert warehouse.added_columns() == []
