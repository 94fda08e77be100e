"""Money rounding and the local currency text.

Many amounts are stored at scale 0. Rounding is half away from zero
(2.5 -> 3, -2.5 -> -3), which is what Spark's decimal ROUND does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def round_to_scale(c, scale: int, precision: int = 18) -> Column:
    """Round half away from zero and store as ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(T.DecimalType(precision, scale))


def to_scale0(c, precision: int = 18) -> Column:
    """Round half away from zero to a whole unit, typed ``decimal(p, 0)``."""
    return round_to_scale(c, 0, precision)


def currency_text(c) -> Column:
    """Render an amount as local currency: ``1.234.567,50 KM``.

    The amount is rounded to cents half away from zero first, because
    ``format_number`` alone rounds half to even. Thousands are separated by
    '.', cents by ','.
    """
    cents = F.round(_col(c).cast(T.DecimalType(38, 4)), 2)
    text = F.translate(F.format_number(cents, 2), ",.", ".,")
    return F.concat(text, F.lit(" KM"))
