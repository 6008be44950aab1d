"""Maintenance jobs that run against a directory of tables.

Each job seeds a scratch warehouse with the directory's staged rows, then applies its deliveries.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import fingerprint
from playmart.maintenance import (
    backfill,
    columns,
    compaction,
    dimensions,
    facts,
    incremental,
    removal,
    replay,
    verification,
)
from playmart.operators.joins import bloom_join
from playmart.plans import deliveries, etl, staging, star, tracing
from playmart.scratch import materialize
from playmart.session import run_together
from playmart.sources import records as json_records
from playmart.sources.dataset import Dataset
from playmart.tables import (
    CORE_TABLES,
    LOAD_ID,
    LOG_REJECTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIMES,
    USERS,
    Table,
)
from playmart.warehouse import Warehouse, new_load_id


def incremental_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered log files to the fact table, and count its rows per day."""
    data = Dataset(spark, data_dir)
    warehouse = _create_loaded_warehouse(data, SONGPLAYS)
    incremental.stage_new_requests(warehouse, data.log_records, data.json_paths)
    return incremental.compute_fact_growth(
        warehouse, incremental.append_pending_fact_loads(warehouse)
    )


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered catalog and log files into all five star tables, and count added rows."""
    data = Dataset(spark, data_dir)
    warehouse = _create_loaded_warehouse(data, *STAR_TABLES)
    before = warehouse.row_counts(STAR_TABLES).withColumnRenamed(
        "row_count", "rows_before"
    )
    incremental.stage_new_songs(warehouse, data.catalog_records)
    incremental.stage_new_requests(warehouse, data.log_records, data.json_paths)
    incremental.append_pending_star_loads(warehouse)
    return before.join(warehouse.row_counts(STAR_TABLES), "table_name").select(
        "table_name",
        "rows_before",
        (F.col("row_count") - F.col("rows_before")).alias("rows_added"),
        F.col("row_count").alias("rows_after"),
    )


def catch_up_star(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("2025-03-20", "2025-03-25"),
) -> DataFrame:
    """Stage the log in several loads, process them together, and count star rows per load."""
    data = Dataset(spark, data_dir)
    tables = [SONGPLAYS, USERS, TIMES]
    warehouse = _create_loaded_warehouse(data, *tables)
    batches = [data.log_records]
    for cutoff in sorted(cutoffs):
        batches += _split_at_cutoff(batches.pop(), cutoff)
    stage = partial(
        incremental.stage_new_requests, warehouse, json_paths=data.json_paths
    )
    load_ids = [stage(batches[0])]
    # The catalog files arrive too late to match plays in the first load.
    incremental.stage_new_songs(warehouse, data.catalog_records)
    load_ids += map(stage, batches[1:])
    incremental.append_pending_star_loads(warehouse)

    load_no = F.array_position(F.lit(load_ids), F.col(LOAD_ID)).alias("load_no")
    added_rows = [
        warehouse.read_by_load(table, load_ids).select(
            load_no, F.lit(table.name).alias("table_name")
        )
        for table in [*tables, SONGPLAYS.quarantine()]
    ]
    by_load = reduce(DataFrame.union, added_rows).groupBy("load_no", "table_name")
    return by_load.agg(F.count("*").alias("rows_added"))


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals after loading the delivered log files, flagging the recomputed days."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_EVENTS, data.events, new_load_id())
    incremental.refresh_daily_totals(warehouse)
    load_id = incremental.stage_new_requests(
        warehouse, data.log_records, data.json_paths
    )
    incremental.refresh_daily_totals(warehouse)
    refreshed = warehouse.read(incremental.REFRESHED_DAYS, [load_id]).withColumn(
        "hit", F.lit(True)
    )
    return (
        warehouse.read(incremental.DAILY_TOTALS)
        .join(refreshed, "day", "left")
        .withColumn("refreshed", F.col("hit").isNotNull())
        .drop("hit")
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the delivered log files, and return each current row with its changes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _, staging_table = run_together(
        spark,
        [
            lambda: dimensions.merge_users(warehouse, data.events),
            lambda: staging.stage_log(
                warehouse, data.log_records, data.json_paths, new_load_id()
            ),
        ],
    )
    return dimensions.merge_users(warehouse, warehouse.read(staging_table))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert songs from the delivered catalog, and return each current row with its merge action."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _, staging_table = run_together(
        spark,
        [
            lambda: dimensions.merge_songs(warehouse, data.catalog),
            lambda: staging.stage_catalog(
                warehouse, data.catalog_records, new_load_id(), keep_origin=True
            ),
        ],
    )
    merged = dimensions.merge_songs(warehouse, warehouse.read(staging_table))
    return merged.select(*SONGS.columns, "action")


def backfill_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill song ids from the delivered catalog files, and return the newly matched plays."""
    data = Dataset(spark, data_dir)
    warehouse = _create_loaded_warehouse(data, SONGPLAYS)
    incremental.stage_new_songs(warehouse, data.catalog_records)
    return backfill.backfill_song_ids(warehouse).select(
        "songplay_id", "start_time", "user_id", "session_id", "song_id", "artist_id"
    )


def erase_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply listener erasure requests to a warehouse, and count the erased rows per table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_id = new_load_id()
    warehouse.append_together(
        {STAGING_EVENTS: data.events, STAGING_SONGS: data.catalog}, load_id
    )
    load_id = new_load_id()
    staging.stage_log(warehouse, data.log_records, data.json_paths, load_id)
    etl.fill_star_from_staging(warehouse, load_id)
    tables = {table.name: table for table in CORE_TABLES}
    tables |= {"refused_plays": SONGPLAYS.quarantine(), "rejected_lines": LOG_REJECTS}
    before = _count_table_rows(warehouse, tables)
    removal.erase_listeners(warehouse, data.table("erasure_requests"))
    return _count_removed_rows(
        before, _count_table_rows(warehouse, tables), "rows_erased"
    )


def load_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase listeners, load the delivered log, and count suppressed and loaded requests for each."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    erasure_requests = data.table("erasure_requests")
    json_paths = data.json_paths
    warehouse.append(STAGING_EVENTS, data.events, new_load_id())
    removal.erase_listeners(warehouse, erasure_requests)
    incremental.stage_new_requests(warehouse, data.log_records, json_paths)

    user_ids = materialize(erasure_requests.select("userid").dropna().distinct())

    def filter_to_erased_users(rows: DataFrame) -> DataFrame:
        return bloom_join(rows, user_ids, ["userid"], "left_semi")

    delivered = json_records.good(
        json_records.validate_log_records(data.log_records, json_paths)
    )
    # Materialize so that the join's hot key detection does not parse the log again.
    delivered = materialize(delivered.select(*STAGING_EVENTS.columns))
    rows_by_kind = {
        "asked": user_ids,
        "erased": filter_to_erased_users(data.events),
        "delivered": filter_to_erased_users(delivered).distinct(),
        "loaded": filter_to_erased_users(warehouse.read(STAGING_EVENTS)),
    }
    tagged = [
        rows.select("userid", F.lit(kind).alias("kind"))
        for kind, rows in rows_by_kind.items()
    ]
    by_listener = reduce(DataFrame.union, tagged).groupBy("userid")
    return by_listener.agg(
        F.expr("count_if(kind = 'erased') AS rows_erased"),
        F.expr(
            "count_if(kind = 'delivered') - count_if(kind = 'loaded') AS requests_withheld"
        ),
        F.expr("count_if(kind = 'loaded') AS rows_loaded"),
    )


def retract_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, retract every file with a rejected record, and count removed rows per table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_id = new_load_id()
    warehouse.append(STAGING_SONGS, data.catalog, load_id)
    staging.stage_log(warehouse, data.log_records, data.json_paths, load_id)
    etl.fill_star_from_staging(warehouse, load_id)
    tables = {table.name: table for table in CORE_TABLES}
    before = _count_table_rows(warehouse, tables)
    removal.retract_log_files(warehouse, warehouse.read(LOG_REJECTS))
    return _count_removed_rows(
        before, _count_table_rows(warehouse, tables), "rows_removed"
    )


def retract_daily_loads(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-03-23"
) -> DataFrame:
    """Load the log in two batches, retract every file with a rejected record, then reload it."""
    data = Dataset(spark, data_dir)
    tables = [SONGPLAYS, USERS, TIMES]
    warehouse = _create_loaded_warehouse(data, *tables)
    tables_by_name = {table.name: table for table in [STAGING_EVENTS, *tables]}

    def load_and_count(*batches: DataFrame) -> DataFrame:
        for records in batches:
            incremental.stage_new_requests(warehouse, records, data.json_paths)
        incremental.append_pending_star_loads(warehouse)
        return _count_table_rows(warehouse, tables_by_name)

    before = load_and_count(*_split_at_cutoff(data.log_records, cutoff))
    removal.retract_log_files(warehouse, warehouse.read(LOG_REJECTS))
    removed_counts = _count_removed_rows(
        before, _count_table_rows(warehouse, tables_by_name), "rows_removed"
    )
    return removed_counts.join(
        load_and_count(data.log_records).toDF("table_name", "rows_reloaded"),
        "table_name",
    )


def log_file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered log files, and report the requests for which each is the only source."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.append(STAGING_EVENTS, data.events, new_load_id())
    incremental.stage_new_requests(warehouse, data.log_records, data.json_paths)
    return deliveries.compute_file_provenance(warehouse)


def trace_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered log into the fact table, and trace each play to its build and files."""
    data = Dataset(spark, data_dir)
    warehouse = _create_loaded_warehouse(data, SONGPLAYS)
    incremental.stage_new_requests(warehouse, data.log_records, data.json_paths)
    incremental.append_pending_fact_loads(warehouse)
    build_no = F.array_position(
        F.lit(warehouse.loads(SONGPLAYS)), F.col("built_in")
    ).alias("build_no")
    return tracing.trace_play_origins(warehouse).select(
        "songplay_id", build_no, "file_path", "records"
    )


def verify_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries, backfill song ids, then reconcile every star table with staging."""
    data = Dataset(spark, data_dir)
    warehouse = _create_loaded_warehouse(data, *STAR_TABLES)
    incremental.stage_new_songs(warehouse, data.catalog_records)
    incremental.stage_new_requests(warehouse, data.log_records, data.json_paths)
    incremental.append_pending_star_loads(warehouse)
    backfill.backfill_song_ids(warehouse)
    return verification.verify_star(warehouse)


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, replay the repairable rejected records, and count each table's changes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_id = new_load_id()
    json_paths = data.json_paths
    run_together(
        spark,
        [
            lambda: staging.stage_log(warehouse, data.log_records, json_paths, load_id),
            lambda: staging.stage_catalog(warehouse, data.catalog_records, load_id),
        ],
    )
    etl.fill_star_from_staging(warehouse, load_id)

    def build_snapshot(sign: int) -> DataFrame:
        tables = {table.name: warehouse.read(table) for table in CORE_TABLES}
        tables["rejects"] = staging.read_rejected_records(warehouse)
        fingerprints = [
            rows.select(F.lit(name), fingerprint(rows.columns), F.lit(sign))
            for name, rows in tables.items()
        ]
        # Add a zero-weight placeholder row per table, so that empty tables are reported too.
        fingerprints.append(
            spark.range(1).select(F.explode(F.lit(list(tables))), F.lit(None), F.lit(0))
        )
        return reduce(DataFrame.union, fingerprints).toDF(
            "table_name", "content", "sign"
        )

    before = materialize(build_snapshot(-1))
    replay.replay_rejects(warehouse, json_paths)
    by_fingerprint = before.union(build_snapshot(1)).groupBy("table_name", "content")
    counts = by_fingerprint.agg(
        F.expr("count_if(sign < 0) AS copies"), F.sum("sign").alias("gain")
    )
    return counts.groupBy("table_name").agg(
        F.expr("sum(copies) AS rows_before"),
        F.expr("sum(greatest(gain, 0)) AS rows_added"),
        F.expr("sum(greatest(-gain, 0)) AS rows_removed"),
        F.expr("sum(copies + gain) AS rows_after"),
    )


def add_log_column(
    spark: SparkSession,
    data_dir: str,
    name: str = "bitrate",
    sql_type: str = "int",
    json_path: str = "$['bitRate']",
    cutoff: str = "2025-03-27",
) -> DataFrame:
    """Load the log, adding a column at `cutoff`, and count its values in old and new rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def load_batch(records: DataFrame) -> str:
        load_id = new_load_id()
        staging_table = staging.stage_log(warehouse, records, data.json_paths, load_id)
        events = warehouse.read(staging_table, [load_id])
        etl.fill_star(warehouse, events, data.catalog, load_id, [SONGPLAYS])
        return load_id

    old_records, new_records = _split_at_cutoff(data.log_records, cutoff)
    load_batch(old_records)
    columns.add_log_column(warehouse, name, sql_type, json_path)
    is_new = F.col(LOAD_ID) == load_batch(new_records)
    column_values = (
        warehouse.read_by_load(table).select(
            F.lit(table.name).alias("table_name"), name, LOAD_ID
        )
        for table in (STAGING_EVENTS, SONGPLAYS)
    )
    by_value = reduce(DataFrame.union, column_values).groupBy("table_name", name)
    return by_value.agg(
        F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
    )


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log day by day, compact the staging and fact tables, and count rows and files."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = [STAGING_EVENTS, SONGPLAYS]
    warehouse.create(*tables)
    day = F.col("landed_at").cast("date").cast("string")
    with json_records.parsed_once(
        json_records.validate_log_records(data.log_records, data.json_paths)
    ) as log:
        for (date,) in log.select(day).distinct().orderBy(day).collect():
            events = (
                json_records.good(log)
                .filter(day == date)
                .select(*STAGING_EVENTS.columns)
            )
            rows_by_table = {
                STAGING_EVENTS: events,
                SONGPLAYS: star.build_songplay_rows(events, data.catalog),
            }
            warehouse.append_together(rows_by_table, new_load_id())

    def get_table_size(table: Table) -> list[int]:
        sizes = [
            warehouse.load_size(table, load_id) for load_id in warehouse.loads(table)
        ]
        return [sum(values) for values in zip((0, 0), *sizes)]

    files_before = {table: get_table_size(table)[0] for table in tables}
    compaction.compact(warehouse, tables)

    def summarize_table(table: Table) -> DataFrame:
        names = ["files_before", "files_after", "bytes_after", "partitions"]
        metrics = zip(names, [files_before[table], *get_table_size(table), 1])
        counts = warehouse.row_counts([table])
        return counts.withColumns(
            {name: F.lit(value).cast("long") for name, value in metrics}
        )

    return reduce(DataFrame.union, map(summarize_table, tables))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listener's subscription level history as a type 2 slowly changing dimension."""
    history = dimensions.build_level_history(Dataset(spark, data_dir).events)
    return _write_and_read_back(dimensions.LEVEL_HISTORY, history)


def artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an artist dimension with one row per artist id."""
    artists = dimensions.resolve_artists(Dataset(spark, data_dir).catalog)
    return _write_and_read_back(dimensions.RESOLVED_ARTISTS, artists)


def songplays_one_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table with exactly one row per play."""
    data = Dataset(spark, data_dir)
    return _write_and_read_back(
        facts.UNIQUE_PLAYS, facts.build_unique_plays(data.events, data.catalog)
    )


def export_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as one denormalized table, partitioned by year and month."""
    data = Dataset(spark, data_dir)
    wide_plays = facts.build_wide_plays(
        star.build_songplay_rows(data.events, data.catalog),
        star.users(data.events),
        star.songs(data.catalog),
        star.build_artist_rows(data.catalog),
    )
    calendar_columns = ["year", "month", "weekday", "hour"]
    other_columns = [
        name for name in wide_plays.columns if name not in calendar_columns
    ]
    return _write_and_read_back(facts.WIDE_PLAYS, wide_plays).select(
        *other_columns, *calendar_columns
    )


def _split_at_cutoff(records: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split records into those that landed before `cutoff` and those that landed at or after it."""
    is_before_cutoff = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)


def _count_table_rows(warehouse: Warehouse, tables: Mapping[str, Table]) -> DataFrame:
    """Materialize each table's current row count, labeled with its key in `tables`."""
    latest_load_id = max(
        (load for table in tables.values() for load in warehouse.loads(table)),
        default="",
    )
    counts = warehouse.row_counts(tables.values(), as_of=[latest_load_id]).drop(LOAD_ID)
    aliases = {table.name: name for name, table in tables.items()}
    return materialize(counts.replace(aliases, subset="table_name"))


def _count_removed_rows(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    joined = before.toDF("table_name", "rows_before").join(after, "table_name")
    removed = (F.col("rows_before") - F.col("row_count")).alias(name)
    return joined.select(
        "table_name", "rows_before", removed, F.col("row_count").alias("rows_after")
    )


def _write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    warehouse.replace(table, rows)
    return warehouse.read(table)


def _create_loaded_warehouse(data: Dataset, *star_tables: Table) -> Warehouse:
    warehouse = Warehouse.scratch(data.spark)
    load_id = new_load_id()
    run_together(
        data.spark,
        [
            lambda: warehouse.append(STAGING_EVENTS, data.events, load_id),
            lambda: warehouse.append(STAGING_SONGS, data.catalog, load_id),
            lambda: etl.fill_star(
                warehouse, data.events, data.catalog, load_id, star_tables
            ),
        ],
    )
    return warehouse
