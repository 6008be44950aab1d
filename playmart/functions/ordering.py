"""Select one row per group using aggregates, allowing partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """Build a struct sort key that orders by `columns` with nulls last.

    A plain struct sorts nulls first. Field names are preserved.
    """
    fields = []
    for name in columns:
        fields += [F.col(name).isNull().alias(f"_lacks_{name}"), F.col(name)]
    return F.struct(*fields)


def max_by_measure(measure: str, *columns: str, among: Column | None = None) -> Column:
    """Return a struct of `columns` and `measure` from the row with the highest `measure`.

    Ties are broken by `columns` in ascending order.
    """
    sort_key = F.struct((-F.col(measure)).alias("_rank"), *columns, measure)
    return F.min(sort_key if among is None else F.when(among, sort_key))
