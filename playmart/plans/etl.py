"""Batch ETL job: stage both feeds, load the star schema and generate the report.

Loads are append-only: each run builds the star schema from everything staged so far. For a clean
rebuild, reset the warehouse first; for incremental loads, see `playmart.maintenance.incremental`.
If the last run was interrupted, restarting the job resumes that run instead of starting a new one.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.plans import lineage, report, runs, staging, star
from playmart.session import run_together
from playmart.sources.files import read_json_files, read_json_lines
from playmart.sources.records import split_paths
from playmart.tables import (
    BOOKKEEPING_TABLES,
    CORE_TABLES,
    FULL_BUILDS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIMES,
    Table,
)
from playmart.warehouse import Warehouse


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the two staging and five star schema tables with their data, and recreate them empty."""
    warehouse.drop(*BOOKKEEPING_TABLES, *CORE_TABLES)
    warehouse.create(*CORE_TABLES)


def run_etl(
    warehouse: Warehouse,
    log_uri: str,
    catalog_uri: str,
    json_paths: Sequence[str],
    *,
    load_id: str | None = None,
    strict: bool = False,
    catalog_has_lines: bool = False,
) -> DataFrame:
    """Run the full ETL job and return the report, followed by each table's row count.

    `log_uri` contains JSON Lines files. `catalog_uri` contains one JSON object per file, or JSON
    Lines if `catalog_has_lines`. Invalid records and rows with a null key are quarantined. With
    `strict`, tables are written sequentially and the job fails on the first such record or row.
    """
    split_paths(STAGING_EVENTS, json_paths)
    spark = warehouse.spark

    def begin_run() -> str:
        warehouse.create(*CORE_TABLES)
        return runs.begin_attempt(warehouse, f"{log_uri} and {catalog_uri}", load_id)

    read_catalog = read_json_lines if catalog_has_lines else read_json_files
    read_tasks = [
        partial(read_json_lines, spark, log_uri),
        partial(read_catalog, spark, catalog_uri),
    ]
    log, catalog, load_id = run_together(spark, [*read_tasks, begin_run])
    staging_tasks = [
        partial(staging.stage_log, warehouse, log, json_paths, load_id, strict=strict),
        partial(staging.stage_catalog, warehouse, catalog, load_id, strict=strict),
    ]
    if strict:
        for task in staging_tasks:
            task()
    else:
        run_together(spark, staging_tasks)
    fill_star_from_staging(warehouse, load_id, strict=strict, in_order=strict)
    row_counts = report.build_report_section(
        "table",
        warehouse.row_counts(CORE_TABLES),
        subject="table_name",
        row_count="row_count",
    )
    return build_stored_report(warehouse).union(row_counts)


def load_typed_rows(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load_id: str | None = None,
    *,
    strict: bool = False,
    in_order: bool = False,
    resume_only: bool = False,
) -> None:
    """Append already typed rows to staging, then load the star schema.

    With `resume_only`, this is a no-op unless there is an unfinished run.
    """
    load_id = runs.begin_attempt(warehouse, load_id=load_id, resume_only=resume_only)
    if load_id is None:
        return
    warehouse.create(*CORE_TABLES)
    warehouse.append(STAGING_EVENTS, events, load_id)
    warehouse.append(STAGING_SONGS, catalog, load_id)
    fill_star_from_staging(
        warehouse, load_id, strict=strict, in_order=in_order or strict
    )


def fill_star_from_staging(
    warehouse: Warehouse,
    load_id: str,
    tables: Iterable[Table] = STAR_TABLES,
    *,
    strict: bool = False,
    in_order: bool = False,
) -> None:
    """Mark the load as a full build and run `fill_star` on all data staged as of `load_id`."""
    warehouse.mark(FULL_BUILDS, load_id)
    staged = [lineage.read_as_of(warehouse, table, load_id) for table in STAGING_TABLES]
    fill_star(warehouse, *staged, load_id, tables, strict=strict, in_order=in_order)


def fill_star(
    warehouse: Warehouse,
    events: DataFrame | None,
    catalog: DataFrame | None,
    load_id: str,
    tables: Iterable[Table] = STAR_TABLES,
    *,
    strict: bool = False,
    in_order: bool = False,
) -> None:
    """Append a load to the star schema `tables`, skipping any that already contain it.

    Rows with a null key are quarantined in the same pass, or raise `NullKeyError` if `strict`.
    Tables are written concurrently unless `in_order`. The time dimension is derived from the stored
    fact table, using only this load or, in a full build, all loads up to and including it.
    """

    def load_table(table: Table) -> None:
        if load_id in warehouse.loads(table):
            return
        if table == TIMES:
            fact = lineage.read_by_build(warehouse, SONGPLAYS, load_id)
            warehouse.append(TIMES, star.times(fact), load_id)
            return
        stored_table = warehouse.as_stored(table)
        extra_cols = [
            name for name in stored_table.columns if name not in table.columns
        ]
        rows = build_candidate_rows(table, events, catalog, extra_cols)
        if strict:
            warehouse.append(stored_table, rows.select(*stored_table.columns), load_id)
        else:
            warehouse.append_routed(table, rows, load_id)

    def load_sequentially(*chain: Table) -> None:
        for table in chain:
            load_table(table)

    tables = sorted(tables, key=STAR_TABLES.index)
    if in_order:
        load_sequentially(*tables)
    else:
        chains = [[table] for table in tables if table in star.DIMENSIONS]
        chains.insert(0, [table for table in tables if table not in star.DIMENSIONS])
        run_together(
            warehouse.spark, [partial(load_sequentially, *chain) for chain in chains]
        )


def build_candidate_rows(
    table: Table,
    events: DataFrame | None,
    catalog: DataFrame | None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the rows of a star schema table from staging, including those with a null key.

    Fact rows copy `extra_cols` from their source request. Columns missing from `events` are null.
    """
    if table == SONGPLAYS:
        missing_cols = {
            name: F.lit(None) for name in extra_cols if name not in events.columns
        }
        return star.offered_songplays(
            events.withColumns(missing_cols), catalog, extra_cols
        )
    source, _ = star.DIMENSIONS[table]
    return star.select_dimension_rows(
        table, events if source == STAGING_EVENTS else catalog
    ).distinct()


def build_stored_report(warehouse: Warehouse) -> DataFrame:
    """Compute the five headline metrics from the stored star schema tables."""
    quarantined = None
    if warehouse.exists(SONGPLAYS.quarantine()):
        quarantined = warehouse.read(SONGPLAYS.quarantine(), warehouse.loads(SONGPLAYS))
    counts = report.build_stored_counts(warehouse.read(SONGPLAYS), quarantined)
    return report.full_report(counts, warehouse.read(SONGS))


def summarize_star(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows, distinct keys and quarantined rows of each star schema table."""
    summaries = []
    for table in STAR_TABLES:
        table_name = F.lit(table.name).alias("table_name")
        summaries.append(
            warehouse.read(table).agg(
                table_name,
                F.count("*").alias("row_count"),
                F.count_distinct(table.key).alias("distinct_keys"),
                F.lit(0).cast("long").alias("refused_rows"),
            )
        )
        if warehouse.exists(table.quarantine()):
            quarantined = warehouse.read(table.quarantine(), warehouse.loads(table))
            summaries.append(
                quarantined.agg(table_name, F.lit(0), F.lit(0), F.count("*"))
            )
    measures = [F.sum(column).alias(column) for column in summaries[0].columns[1:]]
    return reduce(DataFrame.union, summaries).groupBy("table_name").agg(*measures)
