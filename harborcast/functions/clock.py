"""Clock-time normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harborcast.functions.text import strip_ws


def clock_24h(c: Column | str) -> Column:
    """``h:mm`` or ``hh:mm`` directly followed by am/pm becomes 24-hour ``HH:MM``.

    ``nan`` and ``unknown`` (any case) and null become null; other text is
    only trimmed, so ``1:23 pm`` (with a space) stays as it is.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = strip_ws(col)
    pattern = r"^(\d{1,2}):(\d{2})([AaPp][Mm])$"
    hour = F.regexp_extract(s, pattern, 1).cast("int")
    minute = F.regexp_extract(s, pattern, 2)
    is_pm = F.lower(F.regexp_extract(s, pattern, 3)) == "pm"
    hour24 = (hour % 12) + F.when(is_pm, 12).otherwise(0)
    return (
        F.when(col.isNull() | F.lower(s).isin("nan", "unknown"), F.lit(None).cast("string"))
        .when(s.rlike(pattern), F.format_string("%02d:%s", hour24, minute))
        .otherwise(s)
    )
