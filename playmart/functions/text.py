"""User agent parsing and row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches APP/VERSION (SYSTEM RELEASE; DEVICE), allowing a leading double quote and any suffix.
USER_AGENT_PATTERN = r'^"?([A-Za-z]+)/[0-9.]+ \(([A-Za-z]+) [0-9.]+; ([A-Za-z]+)\)'


def user_agent_parts(user_agent: Column | str) -> list[Column]:
    """Extract `app`, `system` and `device` from a user agent. All are null if it is malformed."""
    return [
        F.nullif(
            F.regexp_extract(user_agent, USER_AGENT_PATTERN, group), F.lit("")
        ).alias(name)
        for group, name in enumerate(["app", "system", "device"], start=1)
    ]


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a null-safe 32-byte hash of the values in `columns`.

    Comparing fingerprints avoids shuffling wide rows. SHA-256 makes the collision risk negligible.
    """
    row_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
    return F.unhex(F.sha2(row_json, 256))
