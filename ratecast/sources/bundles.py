"""Scoring bundles: scaler, feature list and model, stored together.

A bundle folder holds three parts, each written with Spark:

* ``scaler/``: one row per input with its centre and scale;
* ``features/``: the input names in model order, the model kind and threshold;
* ``model/``: a fitted Spark ML classifier, or for a stored logistic model a
  one-row table of its weights and intercept.

Loading fails, naming the part, when any of the three is missing.  Scoring
is a projection: scaled inputs, then the class-1 probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratecast.operators.scaling import ScalerStats, scaled_array, scaled_columns

PARTS = ("scaler", "features", "model")
LOGISTIC_WEIGHTS = "logistic_weights"
SPARK_CLASSIFIER = "spark_classifier"


class MissingPart(FileNotFoundError):
    """A bundle part is absent."""


@dataclass
class ScoringBundle:
    stats: ScalerStats
    kind: str
    threshold: float = 0.5
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    model: object | None = field(default=None, repr=False)

    @property
    def features(self) -> tuple[str, ...]:
        return self.stats.names

    def linear(self) -> Column:
        z = scaled_columns(self.stats)
        total = F.lit(self.intercept)
        for w, zi in zip(self.weights, z):
            total = total + F.lit(w) * zi
        return total

    def probability(self, df: DataFrame) -> DataFrame:
        """Add ``rise_prob``, the class-1 probability, computed from the named inputs."""
        missing = [c for c in self.features if c not in df.columns]
        if missing:
            raise ValueError(f"inputs missing for scoring: {missing}")
        if self.kind == LOGISTIC_WEIGHTS:
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear()))
            return df.withColumn("rise_prob", p)
        vec = array_to_vector(F.array(*scaled_columns(self.stats)))
        staged = df.withColumn("_vec", vec)
        model = self.model.copy()
        model.setFeaturesCol("_vec").setProbabilityCol("_prob").setPredictionCol(
            "_pred"
        ).setRawPredictionCol("_raw")
        out = model.transform(staged)
        return out.withColumn("rise_prob", vector_to_array(F.col("_prob"))[1]).drop(
            "_vec", "_prob", "_pred", "_raw"
        )

    def probability_from_array(self, df: DataFrame, arr: str = "features") -> DataFrame:
        """Add ``rise_prob`` from an array column holding the inputs in model order."""
        z = scaled_array(self.stats, arr)
        if self.kind == LOGISTIC_WEIGHTS:
            lin = F.lit(self.intercept)
            for i, w in enumerate(self.weights):
                lin = lin + F.lit(w) * z[i]
            return df.withColumn("rise_prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-lin)))
        staged = df.withColumn("_vec", array_to_vector(z))
        model = self.model.copy()
        model.setFeaturesCol("_vec").setProbabilityCol("_prob").setPredictionCol(
            "_pred"
        ).setRawPredictionCol("_raw")
        out = model.transform(staged)
        return out.withColumn("rise_prob", vector_to_array(F.col("_prob"))[1]).drop(
            "_vec", "_prob", "_pred", "_raw"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``rise_prob`` and ``prediction`` (1 above the threshold, NaN gives 0)."""
        out = self.probability(df)
        p = F.col("rise_prob")
        return out.withColumn(
            "prediction", F.when(~F.isnan(p) & (p > F.lit(self.threshold)), 1).otherwise(0)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the three parts, replacing an earlier bundle at ``path``."""
        self.stats.to_frame(spark).write.mode("overwrite").parquet(f"{path}/scaler")
        meta = [(i, n, self.kind, float(self.threshold)) for i, n in enumerate(self.features)]
        spark.createDataFrame(meta, "idx int, name string, kind string, threshold double").write.mode(
            "overwrite"
        ).parquet(f"{path}/features")
        if self.kind == LOGISTIC_WEIGHTS:
            spark.createDataFrame(
                [(list(self.weights), float(self.intercept))], "weights array<double>, intercept double"
            ).write.mode("overwrite").parquet(f"{path}/model")
        else:
            # A pipeline of one stage loads again whichever classifier it holds.
            PipelineModel([self.model]).write().overwrite().save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoringBundle":
        scaler = _read(spark, path, "scaler")
        feats = _read(spark, path, "features")
        names = [r.name for r in sorted(feats.collect(), key=lambda r: r.idx)]
        if not names:
            raise MissingPart(f"bundle part 'features' is empty at {path}")
        head = feats.where(F.col("idx") == 0).first()
        srows = {r.feature: r for r in scaler.collect()}
        if set(srows) != set(names):
            raise MissingPart(f"bundle part 'scaler' does not match the feature list at {path}")
        stats = ScalerStats(
            tuple(names),
            tuple(float(srows[n].mean) for n in names),
            tuple(float(srows[n].scale) for n in names),
        )
        if head.kind == LOGISTIC_WEIGHTS:
            m = _read(spark, path, "model").first()
            if m is None:
                raise MissingPart(f"bundle part 'model' is empty at {path}")
            return cls(stats, head.kind, head.threshold, tuple(m.weights), float(m.intercept))
        try:
            model = PipelineModel.load(f"{path}/model").stages[0]
        except Exception as exc:
            raise MissingPart(f"bundle part 'model' is missing at {path}") from exc
        return cls(stats, head.kind, head.threshold, model=model)


def _read(spark: SparkSession, path: str, part: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{path}/{part}")
    except AnalysisException as exc:
        raise MissingPart(f"bundle part '{part}' is missing at {path}") from exc


def from_stored_row(row) -> ScoringBundle:
    """A bundle from one ``scoring_models`` row (a stored logistic model)."""
    stats = ScalerStats(tuple(row.features), tuple(row.center), tuple(row.scale))
    if any(not (s > 0 and math.isfinite(s)) for s in stats.scale):
        raise ValueError(f"model {row.model_id} has a non-positive scale")
    return ScoringBundle(
        stats, LOGISTIC_WEIGHTS, float(row.threshold), tuple(row.weights), float(row.intercept)
    )
