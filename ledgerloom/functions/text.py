"""Text comparison keys, case-insensitive LIKE and name helpers.

The business compares text without regard to case or trailing spaces (codes,
e-mails, cities, names), while grouping and sorting stay on the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Titles that mark a woman in the staff and buyer registers.
FEMALE_TITLES = ("ms.", "mrs.")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: ColumnOrName) -> Column:
    """Lower-case text with trailing spaces dropped; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def trimmed_key(c: ColumnOrName) -> Column:
    """Lower-case text with leading and trailing spaces dropped."""
    return F.lower(F.trim(_col(c)))


def like_ci(c: ColumnOrName, pattern: str | Column) -> Column:
    """Case-insensitive SQL LIKE; ``%`` and ``_`` in the pattern are live.

    A NULL value never matches (the predicate is NULL, which filters drop).
    """
    pat = pattern if isinstance(pattern, Column) else F.lit(pattern)
    return F.ilike(_col(c), pat)


def full_name(first: ColumnOrName, last: ColumnOrName, sep: str = " ") -> Column:
    """``first || sep || last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(sep), _col(last))


def is_female_title(title: ColumnOrName) -> Column:
    """TRUE for the titles Ms. and Mrs. in any case, FALSE otherwise (NULL too)."""
    return F.coalesce(F.lower(_col(title)).isin(*FEMALE_TITLES), F.lit(False))


def sex_code(title: ColumnOrName, female: str, male: str) -> Column:
    """Sex derived from the title: ``female`` for Ms./Mrs., else ``male``."""
    return F.when(is_female_title(title), F.lit(female)).otherwise(F.lit(male))
