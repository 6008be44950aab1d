"""Strict numeric parsing for feed values, which may arrive unquoted, quoted or padded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation with an optional exponent. A cast alone would also accept "NaN" or a leading tab.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_INTEGER_PATTERN = r"^[0-9]{1,18}(\.0)?\z"


def parse_number(column: str, sql_type: str) -> Column:
    """Parse a string column as `sql_type`, returning null for invalid or out-of-range values.

    DECIMAL types round half away from zero. Integer types accept 12.0 and 1.2E1, but not fractions.
    """
    text = f"`{column}`"
    is_number = f"{text} RLIKE r'{NUMBER_PATTERN}'"
    # Casts reject zero with a large exponent and are slow on long exponents. Cap the exponent at
    # four digits, since beyond that it only decides between overflow and underflow.
    capped = f"regexp_replace({text}, r'([eE][+-]?)0*[1-9][0-9]{{4,}}', '$19999')"
    castable = f"""CASE
        WHEN NOT {text} RLIKE '[eE]' THEN {text}
        WHEN {text} RLIKE r'^[+-]?[0.]*[eE]' THEN '0'
        ELSE {capped}
    END"""
    if sql_type.startswith("DECIMAL"):
        return F.expr(
            f"CASE WHEN {is_number} THEN try_cast({castable} AS {sql_type}) END"
        )

    # Rounding changes the significant digits if and only if it drops a fraction, however small.
    rounded = f"try_cast(try_cast({castable} AS DECIMAL(20,0)) AS {sql_type})"
    mantissa = f"replace(substring_index(upper({text}), 'E', 1), '.')"
    is_integer = f"btrim({mantissa}, '+-0') = btrim(string({rounded}), '-0')"
    # The first branch is only a fast path for plain integers, which covers nearly all values.
    return F.expr(f"""CASE
            WHEN {text} RLIKE r'{PLAIN_INTEGER_PATTERN}'
                THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})
            WHEN {is_number} AND {is_integer} THEN {rounded}
        END""")
