"""Persisted history of batch job attempts, used to resume an interrupted run.

A run uses one load id for all seven tables. At startup, each attempt records which tables have not
yet committed that load. The run is complete once all of them have.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playmart.tables import CORE_TABLES, RUN_ATTEMPTS
from playmart.warehouse import Warehouse, new_load_id


class UnfinishedRunError(RuntimeError):
    """A partially committed run on different inputs must be completed or reset first."""


def begin_attempt(
    warehouse: Warehouse,
    inputs: str = "",
    load_id: str | None = None,
    resume_only: bool = False,
) -> str | None:
    """Record an attempt and return the unfinished run's load id, or a new id if there is none.

    With `resume_only`, None is returned instead of a new id. An explicit `load_id` is always used.
    Runs depend on the loads whose ids sort before theirs, so a new id must sort last.
    """
    last_attempt = _get_last_attempt(warehouse)
    if load_id is None:
        load_id = _find_resumable_run(warehouse, last_attempt, inputs)
        if load_id is None and resume_only:
            return None
        load_id = load_id or new_load_id()
    if (
        last_attempt
        and load_id < last_attempt.run_id
        and load_id not in warehouse.loads(CORE_TABLES[0])
    ):
        raise ValueError(
            f"The load id {load_id} must sort after the last run's, {last_attempt.run_id}"
        )
    record = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(load_id).alias("run_id"),
        F.lit(
            last_attempt.attempt + 1
            if last_attempt and last_attempt.run_id == load_id
            else 1
        ).alias("attempt"),
        F.lit(inputs).alias("inputs"),
        F.lit(_list_pending_tables(warehouse, load_id))
        .cast("array<string>")
        .alias("to_do"),
    )
    warehouse.append(RUN_ATTEMPTS, record, new_load_id())
    return load_id


def get_committing_attempts(warehouse: Warehouse) -> DataFrame:
    """Return each `table_name` the latest run committed, with the attempt it was `committed_in`."""
    warehouse.create(RUN_ATTEMPTS)
    last_attempt = _get_last_attempt(warehouse)
    run_id = last_attempt.run_id if last_attempt else None
    return (
        warehouse.read(RUN_ATTEMPTS)
        .filter(F.col("run_id") == run_id)
        .select(F.explode("to_do").alias("table_name"), "attempt")
        .filter(~F.col("table_name").isin(_list_pending_tables(warehouse, run_id)))
        .groupBy("table_name")
        .agg(F.max("attempt").alias("committed_in"))
    )


def _find_resumable_run(
    warehouse: Warehouse, last_attempt: Row | None, inputs: str
) -> str | None:
    pending_tables = (
        _list_pending_tables(warehouse, last_attempt.run_id) if last_attempt else []
    )
    if not pending_tables:
        return None
    if last_attempt.inputs == inputs:
        return last_attempt.run_id
    if len(pending_tables) < len(CORE_TABLES):
        raise UnfinishedRunError(
            f"Run {last_attempt.run_id} on {last_attempt.inputs!r} still has to fill {pending_tables}"
        )
    return None


def _get_last_attempt(warehouse: Warehouse) -> Row | None:
    loads = warehouse.loads(RUN_ATTEMPTS)
    return warehouse.read(RUN_ATTEMPTS, loads[-1:]).first() if loads else None


def _list_pending_tables(warehouse: Warehouse, run_id: str | None) -> list[str]:
    return [table.name for table in CORE_TABLES if run_id not in warehouse.loads(table)]
