"""Design matrix and feature screens as jobs over the port-year panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborcast.operators import features as fx
from harborcast.plans.workspace import Workspace

CUTOFF = 2020
PROXY_THRESHOLD = 0.80


class FeatureSpace:
    """Roles, fitted encoder, design matrix and model feature list of one workspace.

    Models keep the features named in ``kept``, however closely they follow the label.
    """

    def __init__(self, ws: Workspace, kept: tuple[str, ...] = ()):
        self.ws = ws
        self.kept = kept
        self.spark = ws.spark

    @classmethod
    def of(cls, spark: SparkSession, base: str) -> "FeatureSpace":
        ws = Workspace.of(spark, base)
        return ws.memo("feature_space", lambda: cls(ws))

    def roles(self) -> list[tuple[str, str]]:
        return self.ws.memo("feature_roles", lambda: fx.feature_roles(self.ws.panel()))

    def encoder(self) -> fx.Encoder:
        def make():
            panel = self.ws.panel()
            train = panel.where(F.col("year") <= CUTOFF)
            test = panel.where(F.col("year") > CUTOFF)
            if train.limit(1).count() == 0 or test.limit(1).count() == 0:
                raise ValueError(f"the time split at {CUTOFF} leaves an empty training or test split")
            num = [c for c, r in self.roles() if r == "numeric"]
            cat = [c for c, r in self.roles() if r == "categorical"]
            enc = fx.fit_encoder(train, num, cat)
            # Persist the fitted statistics and the ordered feature names.
            self.ws.stored("design_stats", lambda: enc.stats_table(self.spark))
            self.ws.stored("feature_names", lambda: enc.names_table(self.spark))
            return enc

        return self.ws.memo("encoder", make)

    def design(self) -> DataFrame:
        def build():
            enc = self.encoder()
            panel = self.ws.panel()
            split = F.when(F.col("year") <= CUTOFF, "train").otherwise("test")
            # The panel is stored by year; rows are spread evenly, as training reads only some years.
            return panel.repartition("join_key", "year").select(
                "join_key", "year", split.alias("split"), F.col(fx.LABEL).cast("int").alias("label"), enc.encode()
            )

        return self.ws.stored("design_matrix", build)

    def names(self) -> list[str]:
        return self.encoder().feature_names

    def train(self) -> DataFrame:
        return self.design().where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.design().where(F.col("split") == "test")

    def kept_by_name(self) -> list[int]:
        return [i for i, k in enumerate(fx.leak_flags(self.names())) if k]

    def correlations(self) -> DataFrame:
        return self.ws.memo("label_correlations", lambda: fx.label_correlations(self.train(), self.kept_by_name()))

    def model_positions(self) -> list[int]:
        def make():
            dropped = {
                r["position"]
                for r in self.correlations().where(F.abs(F.col("correlation")) >= PROXY_THRESHOLD).select("position").collect()
            }
            return [p for p in self.kept_by_name() if p not in dropped or self.names()[p] in self.kept]

        return self.ws.memo("model_positions", make)

    def model_names(self) -> list[str]:
        names = self.names()
        return [names[p] for p in self.model_positions()]

    def model_rows(self, df: DataFrame) -> DataFrame:
        """Rows with ``features`` narrowed to the model features."""
        return df.withColumn("features", fx.select_positions(F.col("features"), self.model_positions()))

    def augmented_train(self, seed: int = 42) -> DataFrame:
        """Training rows after identity dropout then Gaussian jitter, with class weights."""

        def build():
            base = self.model_rows(self.train()).select("join_key", "year", "label", "features")
            dropped = fx.identity_dropout(base, self.model_names())
            jittered = fx.gaussian_jitter(dropped, len(self.model_positions()), seed=seed)
            weights = fx.class_weights(self.train()).select("label", "weight")
            return jittered.join(weights, "label").select("join_key", "year", "label", "weight", "features")

        return self.ws.stored(f"augmented_train_{seed}", build)


def feature_roles(spark, base):
    fs = FeatureSpace.of(spark, base)
    return spark.createDataFrame(fs.roles(), "column string, role string")


def design_matrix(spark, base):
    return FeatureSpace.of(spark, base).design()


def drop_named_leaks(spark, base):
    fs = FeatureSpace.of(spark, base)
    names = fs.names()
    rows = [(i, n, k) for i, (n, k) in enumerate(zip(names, fx.leak_flags(names)))]
    return spark.createDataFrame(rows, "position int, feature string, kept boolean")


def drop_label_proxies(spark, base):
    fs = FeatureSpace.of(spark, base)
    names = spark.createDataFrame([(i, n) for i, n in enumerate(fs.names())], "position int, feature string")
    corr = fs.correlations()
    dropped = F.coalesce(F.abs(F.col("correlation")) >= PROXY_THRESHOLD, F.lit(False))
    return corr.join(names, "position").select("position", "feature", "correlation", dropped.alias("dropped"))


def class_weights(spark, base):
    return fx.class_weights(FeatureSpace.of(spark, base).train())


def identity_dropout(spark, base):
    fs = FeatureSpace.of(spark, base)
    rows = fs.model_rows(fs.train()).select("join_key", "year", "features")
    return fx.identity_dropout(rows, fs.model_names()).select("join_key", "year", "dropped", "features")


def gaussian_jitter(spark, base):
    fs = FeatureSpace.of(spark, base)
    rows = fs.model_rows(fs.train()).select("join_key", "year", "features")
    dropped = fx.identity_dropout(rows, fs.model_names()).select("join_key", "year", "features")
    return fx.gaussian_jitter(dropped, len(fs.model_positions()))


def approx_feature_medians(spark, base):
    fs = FeatureSpace.of(spark, base)
    num = [c for c, r in fs.roles() if r == "numeric"]
    return fx.approx_medians(fs.ws.panel().where(F.col("year") <= CUTOFF), num)
