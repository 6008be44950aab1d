"""Reconcile the star schema against staging, and optionally repair discrepancies.

Lineage determines each star table's expected rows after any sequence of loads and corrections.
Comparing them with the stored rows one by one would shuffle the whole warehouse twice, so both
sides are first aggregated map-side into a fixed number of bucket checksums. Only rows in buckets
with mismatched checksums are then compared, and a consistent table has none.

Staging is the source of truth. Loads that a table has not yet processed are not discrepancies.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.maintenance.restatement import derive_expected_rows
from playmart.maintenance.rewrites import applying
from playmart.operators.joins import COPIES, skew_join
from playmart.scratch import Scratch, materialize
from playmart.session import run_together
from playmart.tables import LOAD_ID, Table
from playmart.warehouse import Rewrite, Warehouse

NUM_HASH_BUCKETS = 4096

_HASH = "_hash"


def verify_star(warehouse: Warehouse, repair: bool = False) -> DataFrame:
    """Report `rows_stored`, `rows_missing` and `rows_surplus` per star table, before any repair.

    The missing and surplus counts include duplicates and the table's quarantine. A row with an
    incorrect value counts as both. With `repair`, all discrepancies are fixed in a single commit
    that rewrites only the files with surplus rows. Raises ValueError if the fact table has loads
    that were not built from staging.
    """
    with Scratch(warehouse.spark) as scratch:

        def reconcile_table(
            table: Table, expected_df: DataFrame
        ) -> tuple[DataFrame, list[Rewrite]]:
            combined_df = _union_expected_and_stored(warehouse, table, expected_df)
            candidates_df = combined_df.filter(
                _bucket().isin(unbalanced_buckets(combined_df))
            )
            columns = [
                name for name in combined_df.columns if name not in (LOAD_ID, COPIES)
            ]
            net_counts = candidates_df.groupBy(*columns).agg(
                F.sum(COPIES).alias(COPIES)
            )
            mismatches = scratch.store(net_counts.filter(F.col(COPIES) != 0))
            mismatch_counts = mismatches.select(
                F.lit(table.name).alias("table_name"), COPIES
            )
            table_report = warehouse.row_counts([table]).unionByName(
                mismatch_counts, allowMissingColumns=True
            )
            if not repair or mismatches.isEmpty():
                return table_report, []
            delta = scratch.store(
                skew_join(candidates_df, mismatches.select(_HASH), [_HASH], "left_semi")
            )
            is_quarantined = F.isnull(table.key)
            deltas = {
                table: delta.filter(~is_quarantined),
                table.quarantine(): delta.filter(is_quarantined),
            }
            non_empty_deltas = [
                pair for pair in deltas.items() if not pair[1].isEmpty()
            ]
            return table_report, [
                applying(warehouse, scratch, *pair) for pair in non_empty_deltas
            ]

        tasks = [
            partial(reconcile_table, *pair)
            for pair in derive_expected_rows(warehouse, scratch).items()
        ]
        table_reports, repairs = zip(*run_together(warehouse.spark, tasks))
        by_table = reduce(DataFrame.union, table_reports).groupBy("table_name")
        report = materialize(
            by_table.agg(
                F.sum("row_count").alias("rows_stored"),
                F.sum(F.greatest(F.col(COPIES), F.lit(0))).alias("rows_missing"),
                F.sum(F.greatest(-F.col(COPIES), F.lit(0))).alias("rows_surplus"),
            )
        )
        warehouse.rewrite(*(rewrite for rewrites in repairs for rewrite in rewrites))
    return report


def unbalanced_buckets(rows: DataFrame) -> list[int]:
    """Return the buckets (at most `NUM_HASH_BUCKETS`) with a nonzero net row count or checksum."""
    checksums = rows.groupBy(_bucket().alias("bucket")).agg(
        F.sum(COPIES).alias("count"),
        F.sum(F.col(_HASH).cast("decimal(20,0)") * F.col(COPIES)).alias("checksum"),
    )
    return [
        row.bucket for row in checksums.filter("count <> 0 OR checksum <> 0").collect()
    ]


def _union_expected_and_stored(
    warehouse: Warehouse, table: Table, expected_df: DataFrame
) -> DataFrame:
    """Union the expected rows with stored and quarantined rows (`COPIES` = -1), and hash each."""
    combined_df = expected_df
    for stored_table in filter(warehouse.exists, [table, table.quarantine()]):
        stored_df = warehouse.read_by_load(
            stored_table, warehouse.loads(table)
        ).withColumn(COPIES, F.lit(-1))
        combined_df = combined_df.unionByName(stored_df, allowMissingColumns=True)
    columns = [name for name in combined_df.columns if name not in (LOAD_ID, COPIES)]
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    return combined_df.withColumn(_HASH, F.xxhash64(*columns, *map(F.isnull, columns)))


def _bucket() -> Column:
    return F.pmod(_HASH, F.lit(NUM_HASH_BUCKETS))
