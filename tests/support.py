"""Test helpers for result comparison and fault injection."""

import math
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import duckdb
from pyspark.sql import DataFrame, SparkSession

from playmart import Warehouse
from playmart.definitions import build_standalone_query
from playmart.sources.dataset import SCHEMAS

T = TypeVar("T")


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = (
        collect_sorted(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def _values_match(one, another) -> bool:
    if isinstance(one, float) and isinstance(another, float):
        return math.isclose(one, another, rel_tol=1e-9, abs_tol=1e-12)
    return one == another


def measure_rows_read(spark: SparkSession, action: Callable[[], T]) -> tuple[T, int]:
    """Run an action and return its result and the number of input rows it scanned."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return result, sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run standalone SQL in DuckDB on the tables in `data_dir`; return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a query that may reference the library's SQL definitions."""
    return run_sql(data_dir, build_standalone_query(statement))[1]


def defined_rows(data_dir: str, name: str) -> list[tuple]:
    return fetch_sql_rows(data_dir, f"SELECT * FROM {name}")


@contextmanager
def running_ahead(jobs: dict, threads: int = 4):
    """Submit jobs to a thread pool and yield their futures by key.

    Small Spark jobs spend most of their time waiting, so running them concurrently is faster.
    """
    pool = ThreadPoolExecutor(threads)
    futures: dict[object, Future] = {key: pool.submit(job) for key, job in jobs.items()}
    try:
        yield futures
    finally:
        pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


class CrashingWarehouse(Warehouse):
    """Warehouse that raises SimulatedCrash before its first write to the `stop_at` table."""

    def __init__(self, warehouse: Warehouse, stop_at: str):
        super().__init__(warehouse.spark, warehouse.database)
        self.stop_at = stop_at
        self.stopped = threading.Event()

    def _insert(self, table, df, into=None):
        self._stop_before(table)
        super()._insert(table, df, into)

    def _move_in(self, version, partition, table, load_id):
        self._stop_before(table)
        super()._move_in(version, partition, table, load_id)

    def _stop_before(self, table):
        if table.name == self.stop_at and not self.stopped.is_set():
            self.stopped.set()
            raise SimulatedCrash(f"stopped at {table.name}")
