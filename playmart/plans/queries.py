"""Run the core ETL job and its report on a data directory. Jobs write to a scratch warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.plans import etl, report, staging, star
from playmart.session import run_together
from playmart.sources.dataset import Dataset
from playmart.tables import (
    ARTISTS,
    CORE_TABLES,
    LOAD_ID,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIMES,
    USERS,
    Table,
)
from playmart.warehouse import NullKeyError, Warehouse, new_load_id


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a staged warehouse twice, and describe each table with row counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_EVENTS, data.events, new_load_id())
    warehouse.append(STAGING_SONGS, data.catalog, new_load_id())
    rows_before = dict(
        warehouse.row_counts(filter(warehouse.exists, CORE_TABLES)).collect()
    )
    etl.reset_warehouse(warehouse)
    etl.reset_warehouse(warehouse)

    def describe_table(table: Table) -> DataFrame:
        return warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(warehouse.declared_columns(table))).alias("column_names"),
            F.lit(table.key).cast("string").alias("key_column"),
            F.lit(rows_before.get(table.name)).cast("long").alias("rows_before"),
            F.count("*").alias("rows_after"),
        )

    return reduce(DataFrame.union, map(describe_table, CORE_TABLES))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return the quarantined records so that they can be repaired."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_id = new_load_id()
    run_together(
        spark,
        [
            lambda: staging.stage_log(
                warehouse, data.log_records, data.json_paths, load_id
            ),
            lambda: staging.stage_catalog(warehouse, data.catalog_records, load_id),
        ],
    )
    return staging.read_rejected_records(warehouse)


def strict_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each log file atomically and return the status of each file."""
    data = Dataset(spark, data_dir)
    return staging.stage_clean_log_files(
        Warehouse.scratch(spark), data.log_records, data.json_paths, new_load_id()
    )


def load_catalog_precise(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Load the catalog with a decimal scale of `places` for coordinates and durations."""
    warehouse = Warehouse.scratch(spark, decimal_places=places)
    records = Dataset(spark, data_dir).catalog_records
    table = staging.stage_catalog(warehouse, records, new_load_id(), keep_origin=True)
    return warehouse.read(table).select(
        "file_path",
        "song_id",
        "artist_id",
        "artist_latitude",
        "artist_longitude",
        "duration",
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all five star tables and summarize the stored and rejected rows of each."""
    return etl.summarize_star(_create_star_warehouse(spark, data_dir, *STAR_TABLES))


def strict_etl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, failing fast on the first null key, and return the status of each step."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_id = new_load_id()
    failed_table = None
    try:
        etl.load_typed_rows(warehouse, data.events, data.catalog, load_id, strict=True)
    except NullKeyError as error:
        failed_table = error.table

    def describe_step(step_no: int, table: Table) -> DataFrame:
        status = "failed" if table == failed_table else "not_run"
        if load_id in warehouse.loads(table):
            status = "committed"
        row_flags = warehouse.read(table).select(F.lit(True).alias("is_stored"))
        if table not in (*STAGING_TABLES, TIMES):
            candidates = etl.build_candidate_rows(table, data.events, data.catalog)
            row_flags = row_flags.union(
                candidates.filter(F.isnull(table.key)).select(F.lit(False))
            )
        return row_flags.agg(
            F.lit(step_no).alias("step_no"),
            F.lit(table.name).alias("table_name"),
            F.lit(status).alias("status"),
            F.count_if(~F.col("is_stored")).alias("null_keys"),
            F.count_if("is_stored").alias("stored_rows"),
        )

    steps = [
        describe_step(step_no, table)
        for step_no, table in enumerate(CORE_TABLES, start=1)
    ]
    return reduce(DataFrame.union, steps)


def rerun_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append-only job twice and return each table's row count after each run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        etl.load_typed_rows(warehouse, data.events, data.catalog)
    load_ids = warehouse.loads(STAGING_EVENTS)
    run_no = (
        F.array_position(F.lit(load_ids), F.col(LOAD_ID)).cast("int").alias("run_no")
    )
    return warehouse.row_counts(CORE_TABLES, as_of=load_ids).select(
        run_no, "table_name", "row_count"
    )


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songplay fact table."""
    return _create_star_warehouse(spark, data_dir, SONGPLAYS).read(SONGPLAYS)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension."""
    return _create_star_warehouse(spark, data_dir, USERS).read(USERS)


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song dimension."""
    return _create_star_warehouse(spark, data_dir, SONGS).read(SONGS)


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension."""
    return _create_star_warehouse(spark, data_dir, ARTISTS).read(ARTISTS)


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension."""
    warehouse = Warehouse.scratch(spark)
    fact = star.build_songplay_rows(*_read_staging_tables(spark, data_dir))
    warehouse.append(TIMES, star.times(fact), new_load_id())
    return warehouse.read(TIMES)


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and song dimension once, and compute the five key metrics from them."""
    return etl.build_stored_report(
        _create_star_warehouse(spark, data_dir, SONGPLAYS, SONGS)
    )


def most_played_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played catalog song."""
    events, catalog = _read_staging_tables(spark, data_dir)
    return report.most_played_song(
        report.build_song_counts(events, catalog), star.songs(catalog)
    )


def most_played_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played title, aggregated across the songs that share it."""
    events, catalog = _read_staging_tables(spark, data_dir)
    return report.most_played_title(
        report.build_song_counts(events, catalog), star.songs(catalog)
    )


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest hour of the day, based on the fact table's start times."""
    return report.peak_hour(
        report.build_hour_counts(
            *_read_staging_tables(spark, data_dir), clock.start_hour()
        )
    )


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per hour of the day, busiest first."""
    return report.plays_by_hour(
        report.build_hour_counts(
            *_read_staging_tables(spark, data_dir), clock.hour_of_day()
        )
    )


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five listener locations with the most plays."""
    return report.top_locations(
        report.build_listener_counts(*_read_staging_tables(spark, data_dir))
    )


def plays_per_session_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average plays per session for each subscription level."""
    return report.plays_per_session_by_level(
        report.build_listener_counts(*_read_staging_tables(spark, data_dir))
    )


def mean_return_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days between a user's session starts. Catalog matches do not affect it."""
    return report.mean_return_gap(
        report.build_session_plays(Dataset(spark, data_dir).events)
    )


def _create_star_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse and populate the star `tables` from staging data in `data_dir`."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    etl.fill_star(warehouse, data.events, data.catalog, new_load_id(), tables)
    return warehouse


def _read_staging_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, data_dir)
    return data.events, data.catalog
