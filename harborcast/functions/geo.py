"""Coordinate decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COORD_PATTERN = r"^(\d{4})([NS]) (\d{5})([EW])"


def decode_coordinates(c: Column | str) -> Column:
    """Struct(lat, lon) from ``DDMM[NS] DDDMM[EW]`` text, null when it does not match.

    The digits are read as a number over 100 (``5130N`` is 51.30), with
    south and west negative.
    """
    col = F.col(c) if isinstance(c, str) else c
    ok = F.coalesce(col.rlike(COORD_PATTERN), F.lit(False))
    lat = F.regexp_extract(col, COORD_PATTERN, 1).cast("double") / 100.0
    lon = F.regexp_extract(col, COORD_PATTERN, 3).cast("double") / 100.0
    lat = F.when(F.regexp_extract(col, COORD_PATTERN, 2) == "S", -lat).otherwise(lat)
    lon = F.when(F.regexp_extract(col, COORD_PATTERN, 4) == "W", -lon).otherwise(lon)
    return F.struct(F.when(ok, lat).alias("lat"), F.when(ok, lon).alias("lon"))
