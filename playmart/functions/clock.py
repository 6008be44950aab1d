"""UTC date and time expressions for epoch milliseconds.

All of them use integer arithmetic or TIMESTAMP_NTZ, so none depends on the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MILLIS_PER_HOUR = 1_000 * SECONDS_PER_HOUR
MILLIS_PER_DAY = 1_000 * SECONDS_PER_DAY
HOURS_PER_WEEK = 7 * 24

# Largest distance from the epoch that fits in a timestamp once truncated to seconds.
MAX_MILLIS = 9_223_372_036_854_999
# Tighter limit, so that the hours, weeks and windows around a time also fit in a timestamp.
CALENDAR_MILLIS = 9 * 10**15
FIRST_MILLIS_OF_YEAR_1 = -62_135_596_800_000
LAST_MILLIS_OF_YEAR_9999 = 253_402_300_799_999
MAX_PUSHDOWN_RANGES = 16
_LONG_MAX = 2**63 - 1


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    value = _to_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def is_valid_epoch_millis(
    millis: Column | str = "ts", limit: int = MAX_MILLIS
) -> Column:
    """Return whether a value is non-null and within the timestamp range set by `limit`."""
    return _to_column(millis).isNotNull() & _to_column(millis).between(-limit, limit)


def millis_to_seconds(millis: Column | str = "ts") -> Column:
    """Convert epoch milliseconds to seconds, truncating toward zero."""
    return F.call_function("div", _to_column(millis), F.lit(1_000))


def epoch_hour(millis: Column | str = "ts") -> Column:
    """Return the number of hours since the epoch."""
    return floor_div(millis, MILLIS_PER_HOUR)


def epoch_day(millis: Column | str = "ts") -> Column:
    """Return the number of days since the epoch."""
    return floor_div(millis, MILLIS_PER_DAY).cast("int")


def hour_of_day(millis: Column | str = "ts") -> Column:
    return F.pmod(epoch_hour(millis), 24).cast("int")


def start_hour(millis: Column | str = "ts") -> Column:
    """Return the hour of day of `start_time`, even for values outside the timestamp range."""
    return F.pmod(floor_div(millis_to_seconds(millis), SECONDS_PER_HOUR), 24).cast(
        "int"
    )


def day_of(millis: Column | str = "ts") -> Column:
    return F.date_from_unix_date(epoch_day(millis))


def week_start(millis: Column | str = "ts") -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(day_of(millis), "week")


def month_start(millis: Column | str = "ts") -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(millis), "month")


def weekday_of(timestamp: Column | str) -> Column:
    """Return the day of the week of a date or timestamp, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def timestamp_from_epoch(offset: Column | str, unit: str) -> Column:
    """Return the TIMESTAMP_NTZ that is `offset` units (e.g. SECOND or HOUR) after the epoch."""
    return F.timestamp_add(unit, _to_column(offset), _epoch())


def start_time(millis: Column | str = "ts") -> Column:
    """Return the request timestamp truncated to seconds, as stored in the star schema."""
    return timestamp_from_epoch(millis_to_seconds(millis), "SECOND")


def epoch_millis(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds, rounding down."""
    seconds = (_to_column(timestamp) - _epoch()).cast("decimal(20,6)")
    return F.floor(seconds * 1_000).cast("long")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ with no fractional seconds to epoch seconds."""
    return (_to_column(timestamp) - _epoch()).cast("long")


def in_periods(column: str, periods: Iterable[int | None], width: int) -> Column:
    """Return whether `column` is in one of the numbered periods of `width`. None matches null.

    Uses plain range predicates, so that pushdown can skip row groups outside those periods.
    """
    periods = set(periods)
    sorted_periods = sorted(periods - {None})
    range_starts = [number for number in sorted_periods if number - 1 not in periods]
    range_ends = [number for number in sorted_periods if number + 1 not in periods]

    def build_range_predicate(first: int, last: int) -> str:
        low = max(first * width, -_LONG_MAX)
        high = min((last + 1) * width - 1, _LONG_MAX)
        return f"({column} >= {low} AND {column} <= {high})"

    if len(range_starts) <= MAX_PUSHDOWN_RANGES:
        predicates = list(map(build_range_predicate, range_starts, range_ends))
    else:
        period_expr = f"({column} - pmod({column}, {width})) div {width}"
        in_list = ", ".join(map(str, sorted_periods))
        predicates = [
            f"({build_range_predicate(range_starts[0], range_ends[-1])} AND {period_expr} IN ({in_list}))"
        ]
    if None in periods:
        predicates.append(f"{column} IS NULL")
    return F.expr(" OR ".join(predicates) or "false")
