"""Text normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space of any kind (not only spaces)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col.cast("string"), F.lit(WHITE_SPACE))


def name_key(c: Column | str) -> Column:
    """Entity key of a name: trimmed and lower-cased, accents kept."""
    return F.lower(strip_ws(c))


def first_token_list(c: Column | str, pattern: str = "[;,]") -> Column:
    """Split a delimited list and trim every token."""
    col = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(col, pattern), lambda t: strip_ws(t))


def normalize_headers(names: list[str]) -> list[str]:
    """Lower-case, drop characters outside [a-z0-9_], collapse and trim underscores.

    ``Country Name`` becomes ``countryname`` and ``Shape__Area`` becomes
    ``shape_area``.  Two source columns that clean to the same name are an
    error rather than a silent overwrite.
    """
    out = []
    for name in names:
        cleaned = re.sub(r"[^a-z0-9_]", "", name.lower())
        cleaned = re.sub(r"_+", "_", cleaned).strip("_")
        out.append(cleaned)
    seen: dict[str, str] = {}
    for raw, cleaned in zip(names, out):
        if cleaned in seen:
            raise ValueError(f"columns {seen[cleaned]!r} and {raw!r} both clean to {cleaned!r}")
        seen[cleaned] = raw
    return out
