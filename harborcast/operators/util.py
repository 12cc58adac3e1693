"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_K = "_row_key"


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "left") -> DataFrame:
    """Append the columns of a one-row statistics table to every row.

    An equi-join on a constant key with the (provably one-row) side
    broadcast; no Cartesian product is planned.
    """
    left = df.withColumn(_K, F.lit(1))
    right = F.broadcast(one_row.withColumn(_K, F.lit(1)))
    return left.join(right, _K, how).drop(_K)
