"""Numeric coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_double(col: Column) -> Column:
    d = col.try_cast("double")
    return F.when(~F.isnan(d), d)


def round_half_even(col: Column, digits: int) -> Column:
    """Round the binary double half-to-even at ``digits`` decimals.

    ``rint(x * 10^d) / 10^d``: the tie rule applies to the double's actual
    value, so 0.5075 (stored as 0.50749999...) rounds to 0.507, as NumPy and
    DuckDB do, whereas ``bround`` would round its decimal text up.
    """
    scale = float(10 ** digits)
    if digits == 0:
        return F.rint(col)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def coerce_numeric(c: Column | str, digits: int | None = 3, fill: float | None = 0.0, to: str = "double") -> Column:
    """Parse to double, treat NaN and unparsable text as missing, fill, round half-even, cast.

    ``fill=None`` keeps missing values as null.  Integer targets round to
    whole numbers first (half-even), then cast.
    """
    col = F.col(c) if isinstance(c, str) else c
    value = _as_double(col)
    if fill is not None:
        value = F.coalesce(value, F.lit(float(fill)))
    if to in ("int", "bigint", "long"):
        return round_half_even(value, 0).cast(to)
    if digits is not None:
        value = round_half_even(value, digits)
    return value.cast(to)
