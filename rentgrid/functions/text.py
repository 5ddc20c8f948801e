"""Text normalisation used for join keys and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split point before every character that follows a non-alphanumeric one, so each piece
# starts with the character that title case upper-cases.
_WORD_START = r"(?<=[^\p{L}\p{N}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Lower-case, then upper-case every letter at the start or after a non-letter, non-digit.

    ``'KU-RING-GAI o'connell 3RD'`` becomes ``'Ku-Ring-Gai O'Connell 3rd'``. Spark's
    ``initcap`` only starts words after spaces, so it would give ``Ku-ring-gai``.
    """
    pieces = F.split(F.lower(_col(c)), _WORD_START, -1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def fold_key(c) -> Column:
    """Case- and outer-space-insensitive key: ``lower(trim(x))``. Tabs are kept."""
    return F.lower(F.trim(_col(c)))


def upper_key(c) -> Column:
    """``upper(trim(x))``, the key the suburb history matches on."""
    return F.upper(F.trim(_col(c)))


def strip_code_prefix(c) -> Column:
    """Census code to lookup code: lower-case, remove every ``lga``, trim (``LGA10130`` → ``10130``)."""
    return F.trim(F.replace(F.lower(_col(c)), F.lit("lga"), F.lit("")))
