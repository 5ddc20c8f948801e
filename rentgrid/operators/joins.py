"""Join helpers: lookups are broadcast only after their size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup with at most this many rows is shipped whole to every executor. Geography and
# census lookups hold thousands of rows at most; anything past the bound falls back to a
# shuffle join, which adaptive execution splits when a key is skewed.
BROADCAST_ROW_LIMIT = 2_000_000


# Row counts of lookups already checked in this process, keyed by the lookup's plan and the
# files it reads; a lookup whose files change gets a new key and is counted again.
_checked: dict[tuple, int] = {}


def _lookup_rows(lookup: DataFrame, max_rows: int) -> int:
    key = (lookup.semanticHash(), tuple(sorted(lookup.inputFiles())))
    if key not in _checked:
        # Counting at most max_rows + 1 rows proves the bound without scanning past it.
        _checked[key] = lookup.limit(max_rows + 1).count()
    return _checked[key]


def checked_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``lookup`` with a broadcast hint if it has at most ``max_rows`` rows.

    The rows are counted on the lookup itself (a small job, once per lookup plan and input
    files), so the hint is never placed on a side whose size grows with the facts; the join
    result is the same either way, only its strategy depends on the check.
    """
    if _lookup_rows(lookup, max_rows) <= max_rows:
        return F.broadcast(lookup)
    return lookup
