"""The command line: `python -m playmart --help`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.maintenance import (
    backfill,
    columns,
    compaction,
    incremental,
    removal,
    verification,
)
from playmart.maintenance.replay import replay_rejects
from playmart.plans import deliveries, etl, tracing
from playmart.registry import QUERIES
from playmart.session import get_session
from playmart.sources.files import read_path_file
from playmart.streaming import ingest
from playmart.tables import ADDED_COLUMNS, CORE_TABLES
from playmart.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50


def reset(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Drop the seven tables and create them empty. Daily totals go with them."""
    warehouse = _create_warehouse(spark, options)
    incremental.drop_daily_totals(warehouse)
    etl.reset_warehouse(warehouse)
    return warehouse.row_counts(CORE_TABLES)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stage both feeds, fill the star tables and show the report. Finishes a stopped run."""
    return etl.run_etl(
        _create_warehouse(spark, options),
        options.log,
        options.catalog,
        read_path_file(spark, options.paths),
        strict=options.strict,
        catalog_has_lines=options.catalog_has_lines,
    )


def add_log(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the log files not loaded yet to staging, the star and the daily totals."""
    warehouse = _create_warehouse(spark, options)
    paths = read_path_file(spark, options.paths)
    incremental.stage_new_files(warehouse, options.log, paths)
    loads = incremental.append_pending_star_loads(warehouse)
    incremental.refresh_daily_totals(warehouse)
    return (
        incremental.compute_fact_growth(warehouse, loads)
        .filter("rows_added > 0")
        .orderBy("day")
    )


def add_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add the catalog files not loaded yet, and fill their songs into plays that lacked them."""
    warehouse = _create_warehouse(spark, options)
    incremental.stage_new_song_files(
        warehouse, options.catalog, options.catalog_has_lines
    )
    incremental.append_pending_star_loads(warehouse)
    return backfill.backfill_song_ids(warehouse).selectExpr(
        "count(*) AS repaired_plays"
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Do what add-log does as files arrive, listing only the folders that change."""
    warehouse = _create_warehouse(spark, options)
    paths = read_path_file(spark, options.paths)
    days = options.closed_after_days
    closed_after = None if days is None else timedelta(days=days)
    ingest.ingest_log_files(
        warehouse,
        options.log,
        paths,
        options.every,
        closed_after=closed_after,
        to_star=True,
        to_totals=True,
    ).awaitTermination()
    return ingest.ingest_summary(warehouse)


def add_column(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Give staging and the fact a column for a new log key, which later loads fill."""
    warehouse = _create_warehouse(spark, options)
    columns.add_log_column(warehouse, options.name, options.type, options.json_path)
    return warehouse.read(ADDED_COLUMNS)


def replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the rejected records that null values can repair."""
    warehouse = _create_warehouse(spark, options)
    replay_rejects(warehouse, read_path_file(spark, options.paths))
    return warehouse.row_counts(CORE_TABLES)


def files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the loaded log files, and how many requests only each of them delivered."""
    return deliveries.compute_file_provenance(
        _create_warehouse(spark, options)
    ).orderBy("file_path")


def trace(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the builds that made some plays, and the log files that brought them."""
    ids = spark.range(1).select(
        F.explode(F.lit(options.songplay_id)).alias("songplay_id")
    )
    origins = tracing.trace_play_origins(_create_warehouse(spark, options), ids)
    return origins.orderBy(*origins.columns)


def verify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows that each star table lacks or should not have, going by staging."""
    return verification.verify_star(_create_warehouse(spark, options), options.repair)


def erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove listeners from every table that names them, and keep their old requests out."""
    warehouse = _create_warehouse(spark, options)
    removal.erase_listeners(warehouse, spark.read.parquet(options.requests))
    return warehouse.row_counts(CORE_TABLES)


def retract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take log files back out of staging and the star."""
    warehouse = _create_warehouse(spark, options)
    paths = spark.range(1).select(
        F.explode(F.lit(options.file_path)).alias("file_path")
    )
    removal.retract_log_files(warehouse, paths)
    return warehouse.row_counts(CORE_TABLES)


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the small files of the seven tables, and of the records of their deliveries."""
    warehouse = _create_warehouse(spark, options)
    compaction.compact(
        warehouse,
        [*CORE_TABLES, *compaction.LOAD_TRACKING_TABLES],
        options.target_bytes,
    )
    return warehouse.row_counts(CORE_TABLES)


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the five headline answers from the stored tables."""
    return etl.build_stored_report(_create_warehouse(spark, options))


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one named query on a folder of Parquet tables."""
    return QUERIES[options.name](spark, options.data_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    result = options.command(get_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=200)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.location, options.decimal_places)


def _build_parser() -> argparse.ArgumentParser:
    common, stored, paths, catalog = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument(
        "--master", help="such as local[*]; by default spark-submit decides"
    )
    common.add_argument("--output", help="write the result to this new Parquet folder")
    stored.add_argument("--database", default="playmart")
    stored.add_argument(
        "--location", help="the database's folder, if the catalog does not know it"
    )
    stored.add_argument(
        "--decimal-places", type=int, default=0, help="of durations and coordinates"
    )
    paths.add_argument(
        "--paths", required=True, help="file with the log's list of JSON paths"
    )
    log = argparse.ArgumentParser(add_help=False, parents=[paths])
    log.add_argument("--log", required=True, help="folder of JSON Lines activity files")
    catalog.add_argument("--catalog", required=True, help="folder of JSON song files")
    catalog.add_argument(
        "--catalog-has-lines", action="store_true", help="one song per line"
    )

    parser = argparse.ArgumentParser(
        prog="playmart", description="A listening warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command, *parents: argparse.ArgumentParser, **details
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, parents=[common, *parents], **details
        )
        added.set_defaults(command=command)
        return added

    add(reset, stored)
    whole_job = add(run, stored, log, catalog)
    whole_job.add_argument(
        "--strict", action="store_true", help="stop at the first bad record"
    )
    add(add_log, stored, log)
    add(add_catalog, stored, catalog)
    watching = add(watch, stored, log)
    watching.add_argument(
        "--every", help='such as "1 minute"; by default it looks once'
    )
    watching.add_argument(
        "--closed-after-days",
        type=float,
        help="skip folders whose newest file is this old",
    )
    widening = add(add_column, stored)
    widening.add_argument("name")
    widening.add_argument(
        "type", help="STRING, VARCHAR(n), INT, BIGINT or DECIMAL(p,s)"
    )
    widening.add_argument("json_path", help="such as $['bitRate']")
    add(replay, stored, paths)
    add(files, stored)
    add(trace, stored).add_argument("songplay_id", nargs="+")
    add(verify, stored).add_argument(
        "--repair", action="store_true", help="put them right"
    )
    add(erase, stored).add_argument(
        "requests", help="Parquet table with a userid column"
    )
    add(retract, stored).add_argument(
        "file_path", nargs="+", help="as `files` shows it"
    )
    add(compact, stored).add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_BYTES
    )
    add(report, stored)
    listing = "\n".join(
        f"  {name}: {inspect.getdoc(job)}" for name, job in QUERIES.items()
    )
    named = add(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    named.add_argument("name", choices=QUERIES, metavar="name")
    named.add_argument("data_dir")
    return parser
