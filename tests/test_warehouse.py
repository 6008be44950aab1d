"""Tests for atomic table writes and table persistence across sessions."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from playmart import Warehouse, reset_warehouse
from playmart.scratch import Scratch, get_scratch_root
from playmart.tables import CORE_TABLES, STAGING_SONGS, USERS, Table
from playmart.warehouse import NullKeyError, Rewrite
from tests.support import SimulatedCrash, CrashingWarehouse, assert_same_rows

NOTES = Table("notes", {"id": "BIGINT", "text": "VARCHAR(3)"}, key="id")
SNAPSHOT = Table("snapshot", NOTES.columns, key="id", partitioned_by=())
PARTITIONED_BY_TEXT = Table("by_text", NOTES.columns, partitioned_by=("text",))


@pytest.fixture
def notes(spark):
    def make_notes(*rows):
        values = ", ".join(
            f"({'NULL' if key is None else key}, '{text}')" for key, text in rows
        )
        return spark.sql(f"SELECT * FROM VALUES {values} AS t (any_name, other_name)")

    return make_notes


def get_warehouse_path(warehouse: Warehouse) -> Path:
    return Path(urlparse(warehouse.location).path)


def test_append_matches_columns_by_position_and_is_idempotent(warehouse, notes):
    assert warehouse.append(NOTES, notes((1, "a")), "first")
    assert warehouse.append(NOTES, notes((1, "a"), (2, "b")), "second")
    assert not warehouse.append(NOTES, notes((9, "z")), "second")
    assert_same_rows(warehouse.read(NOTES), [(1, "a"), (1, "a"), (2, "b")])
    assert_same_rows(warehouse.read(NOTES, ["first"]), [(1, "a")])


def test_empty_load_is_committed(warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")).limit(0), "empty")
    assert warehouse.loads(NOTES) == ["empty"]
    assert warehouse.read(NOTES).count() == 0


def test_read_is_isolated_from_later_loads(warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")), "first")
    snapshot_df = warehouse.read(NOTES)
    warehouse.append(NOTES, snapshot_df, "second")
    assert (snapshot_df.count(), warehouse.read(NOTES).count()) == (1, 2)


def test_scan_plan_size_is_stable_after_ten_thousand_batches(
    spark, warehouse, notes, setting
):
    def get_plan_size(load_ids=None) -> int:
        return len(
            warehouse.read(NOTES, load_ids)._jdf.queryExecution().analyzed().toJSON()
        )

    batch_ids = [f"batch-{index:05}" for index in range(10_000)]
    for index in (0, 4999, 9999):
        warehouse.append(NOTES, notes((index, "a")), batch_ids[index])
    baseline_size = get_plan_size()
    for batch_id in batch_ids:
        (get_warehouse_path(warehouse) / "notes" / f"load_id={batch_id}").mkdir(
            exist_ok=True
        )
    setting("spark.sql.hive.gatherFastStats", "false")
    setting("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
    spark.sql(f"ALTER TABLE {warehouse.database}.notes RECOVER PARTITIONS")

    assert warehouse.loads(NOTES) == batch_ids
    assert max(get_plan_size(), get_plan_size(batch_ids[:-1])) < baseline_size + 100
    assert_same_rows(
        warehouse.read(NOTES, batch_ids[:-1]).select("id"), [(0,), (4999,)]
    )
    assert_same_rows(
        warehouse.read(NOTES, batch_ids[99::100]).select("id"), [(4999,), (9999,)]
    )


@pytest.mark.parametrize("stop_at", ["notes", "notes_refused"])
def test_append_routed_is_atomic_across_target_and_quarantine(
    spark, warehouse, notes, stop_at
):
    notes_df = notes((1, "a"), (None, "b")).toDF("id", "text")
    with pytest.raises(SimulatedCrash):
        CrashingWarehouse(warehouse, stop_at).append_routed(NOTES, notes_df, "first")
    assert warehouse.loads(NOTES) == []
    warehouse.append(NOTES.quarantine(), notes((None, "old")), "first")
    assert [warehouse.append_routed(NOTES, notes_df, "first") for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(warehouse.read(NOTES), [(1, "a")])
    assert_same_rows(warehouse.read(NOTES.quarantine()), [(None, "b")])


def test_sql_queries_return_declared_columns_and_committed_rows(spark, warehouse):
    def make_user(user_id: int):
        return spark.sql(f"SELECT {user_id}L, 'Ida', 'Ek', 'F', 'free'")

    def query_user_ids(database: str = warehouse.database) -> list[int]:
        return sorted(
            row.user_id for row in spark.sql(f"TABLE {database}.users").collect()
        )

    reset_warehouse(warehouse)
    for table in CORE_TABLES:
        assert (
            spark.table(f"{warehouse.database}.{table.name}").columns
            == table.column_names
        )
    assert query_user_ids() == []
    for user_id in (1, 2):
        warehouse.append(USERS, make_user(user_id), str(user_id))
    assert query_user_ids() == [1, 2]
    warehouse.rewrite(
        Rewrite(USERS, ["1"], make_user(3).withColumn("load_id", F.lit("1")))
    )
    assert query_user_ids() == [2, 3]
    reopened = Warehouse(spark, f"{warehouse.database}_later", warehouse.location)
    assert reopened.declared_columns(USERS) == USERS.column_names
    assert query_user_ids(reopened.database) == [2, 3]


def test_existing_staging_table_rejects_origin_and_decimal_schema_changes(
    spark, warehouse
):
    warehouse.create(STAGING_SONGS)
    decimal_warehouse = Warehouse(spark, warehouse.database, decimal_places=3)
    for target, table in [
        (warehouse, STAGING_SONGS.with_origin()),
        (decimal_warehouse, STAGING_SONGS),
    ]:
        with pytest.raises(ValueError, match="other columns"):
            target.as_stored(table)


def test_single_null_key_aborts_entire_load(spark, warehouse):
    notes_df = spark.range(400, numPartitions=8).select(
        F.nullif("id", F.lit(399)), F.lit("a")
    )
    with pytest.raises(NullKeyError, match="notes.id"):
        warehouse.append(NOTES, notes_df, "first")
    assert warehouse.loads(NOTES) == []
    assert not list(get_warehouse_path(warehouse).glob("notes/load_id=*"))


def test_append_rejects_text_exceeding_varchar_length(warehouse, notes):
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        warehouse.append(NOTES, notes((1, "abcd")), "first")
    assert warehouse.loads(NOTES) == []


def test_rejects_sql_injection_in_load_id_and_database_name(spark, warehouse, notes):
    with pytest.raises(ValueError):
        warehouse.append(NOTES, notes((1, "a")), "x') DROP")
    with pytest.raises(ValueError):
        Warehouse(spark, "a`b")


def test_replace_can_read_target_table_and_preserves_it_on_failure(warehouse, notes):
    warehouse.replace(SNAPSHOT, notes((1, "a")))
    warehouse.replace(SNAPSHOT, warehouse.read(SNAPSHOT).union(notes((2, "b"))))
    with pytest.raises(NullKeyError):
        warehouse.replace(SNAPSHOT, notes((3, "c"), (None, "d")))
    assert_same_rows(warehouse.read(SNAPSHOT), [(1, "a"), (2, "b")])


def test_replace_interrupted_between_renames_is_rolled_back(spark, warehouse, notes):
    warehouse.replace(SNAPSHOT, notes((1, "a")))
    table_name = f"{warehouse.database}.snapshot"
    spark.sql(f"ALTER TABLE {table_name} RENAME TO {table_name}__outgoing")
    assert_same_rows(warehouse.read(SNAPSHOT), [(1, "a")])


def test_replace_preserves_ids_of_emptied_loads(warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")), "first")
    warehouse.replace(NOTES, notes((1, "b")).withColumn("load", F.lit("second")))
    assert warehouse.loads(NOTES) == ["first", "second"]
    assert_same_rows(warehouse.read(NOTES), [(1, "b")])


def test_overwrite_partitions_preserves_files_in_other_partitions(warehouse, notes):
    warehouse.overwrite_partitions(PARTITIONED_BY_TEXT, notes((1, "a"), (2, "b")))
    original_files = sorted(get_warehouse_path(warehouse).glob("by_text/text=a/*"))
    warehouse.overwrite_partitions(PARTITIONED_BY_TEXT, notes((3, "b")))
    assert_same_rows(warehouse.read(PARTITIONED_BY_TEXT), [(1, "a"), (3, "b")])
    assert (
        original_files
        and sorted(get_warehouse_path(warehouse).glob("by_text/text=a/*"))
        == original_files
    )


def test_new_catalog_registers_existing_table_directories(spark, warehouse, notes):
    warehouse.append(NOTES, notes((1, "a")), "007")
    warehouse.replace(SNAPSHOT, notes((2, "b")))
    reopened = Warehouse(spark, f"{warehouse.database}_later", warehouse.location)
    assert not reopened.append(NOTES, notes((9, "z")), "007")
    reopened.replace(SNAPSHOT, reopened.read(SNAPSHOT).union(reopened.read(NOTES)))
    assert_same_rows(reopened.read(SNAPSHOT), [(1, "a"), (2, "b")])
    reopened.drop(NOTES, SNAPSHOT)
    assert not list(get_warehouse_path(warehouse).rglob("*.parquet"))


def test_location_supports_characters_requiring_uri_escaping(spark, tmp_path, notes):
    original = Warehouse(spark, "oddly_placed", str(tmp_path / "50% é %41"))
    original.append_routed(NOTES, notes((1, "a")).toDF("id", "text"), "first")
    reopened = Warehouse(spark, "oddly_placed_later", original.location)
    assert_same_rows(reopened.read(NOTES), [(1, "a")])
    assert [path.name for path in tmp_path.iterdir()] == ["50% é %41"]


def test_non_warehouse_directories_are_not_registered_as_tables(spark, tmp_path):
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "theirs.txt").write_text("not a table")
    with pytest.raises(Exception, match="LOCATION_ALREADY_EXISTS"):
        reset_warehouse(Warehouse(spark, "in_a_used_folder", str(tmp_path)))
    assert (tmp_path / "users" / "theirs.txt").exists()


def test_create_preserves_rows_and_reset_drops_only_core_tables(
    spark, warehouse, notes
):
    warehouse.append(NOTES, notes((1, "a")), "first")
    warehouse.append(USERS, spark.sql("SELECT 1, 'Ida', 'Ek', 'F', 'free'"), "first")
    warehouse.create(*CORE_TABLES)
    assert warehouse.read(USERS).count() == 1
    reset_warehouse(warehouse)
    assert_same_rows(
        warehouse.row_counts(CORE_TABLES), [(table.name, 0) for table in CORE_TABLES]
    )
    assert not list(get_warehouse_path(warehouse).glob("users/**/*.parquet"))
    assert warehouse.read(NOTES).count() == 1


def test_scratch_uses_shared_root_and_cleans_up_only_its_own_files(spark):
    with Scratch(spark) as outer:
        outer_df = outer.store(spark.range(3))
        with Scratch(spark) as inner:
            inner_file = Path(
                urlparse(inner.store(spark.range(3)).inputFiles()[0]).path
            )
            assert (
                inner_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
                and inner_file.exists()
            )
        assert not inner_file.exists() and outer_df.count() == 3
