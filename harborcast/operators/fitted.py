"""Models that score rows of features in NumPy, saved as a small Parquet table of arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FittedModel:
    """A model is its named arrays; subclasses take them as arguments and turn features into scores from 0 to 1."""

    def arrays(self) -> dict[str, np.ndarray]:
        raise NotImplementedError

    def scores(self, x: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(name, [int(n) for n in a.shape], [float(v) for v in a.ravel()]) for name, a in self.arrays().items()]
        spark.createDataFrame(rows, "name string, shape array<int>, numbers array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(**{r["name"]: np.array(r["numbers"], np.float64).reshape(r["shape"]) for r in spark.read.parquet(path).collect()})

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds ``score`` to rows with ``features``."""

        @F.pandas_udf("double")
        def scored(features: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.stack(features.to_numpy())) if len(features) else np.empty(0))

        return rows.withColumn("score", scored("features"))
