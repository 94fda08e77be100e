"""Date and number renderings, and the seeded pseudo-random order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time.

    ``F.lit(datetime)`` would make a zoned timestamp through the Python
    process's local zone; going through text keeps the wall-clock value
    whatever the session or machine time zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_text(c, pattern: str = "dd.MM.yyyy") -> Column:
    """Render a date as text, by default day.month.year."""
    return F.date_format(_col(c), pattern)


def digit_mask(c) -> Column:
    """Render an integer in the grouped mask ``###-##-####``.

    The digits are left-padded with zeros to at least nine; the last four form
    the third group, the two before them the second, all others the first.
    """
    digits = _col(c).cast("string")
    width = F.greatest(F.length(digits), F.lit(9))
    padded = F.lpad(digits, width, "0")
    return F.concat(
        F.substring(padded, F.lit(1), width - 6), F.lit("-"),
        F.substring(padded, width - 5, F.lit(2)), F.lit("-"),
        F.substring(padded, width - 3, F.lit(4)))


def hash_rank(seed: int | str, key) -> Column:
    """Seeded pseudo-random sort key: lower-case hex MD5 of ``'<seed>:<key>'``.

    Ordering by it (then by the key) picks the same rows on every run and on
    every partitioning, unlike ``rand()`` or ``DataFrame.sample``.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
