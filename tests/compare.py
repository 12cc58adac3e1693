"""Result comparison helpers: Spark DataFrame against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on floats."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(na, nb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                    return False, f"value differs: {ra} vs {rb}"
            elif x != y:
                return False, f"value differs: {ra} vs {rb}"
    return True, ""


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
