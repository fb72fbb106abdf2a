"""A saved survival model: fill values, scaler and classifier, stored together.

The classifier (feature assembler + fitted learner) is an MLlib
``PipelineModel`` in a folder of its own; fill values, scaler parameters and
the candidate name are in the record that then makes it the current model.  A
save that stops halfway leaves the earlier model, whole, in force.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import q
from keelson.operators.cleaning import FillValues, apply_fill_values, drop_columns, encode_categoricals
from keelson.operators.features import engineer_features, recompute_fare_per_person
from keelson.operators.scaling import ScalerParams, apply_scaler
from keelson.presets import PASSENGERS, TableSpec
from keelson.sources.published import latest, publish


@dataclass
class SurvivalModel:
    candidate: str
    fills: FillValues
    scaler: ScalerParams
    classifier: PipelineModel
    spec: TableSpec = PASSENGERS
    version: str = ""  # of the saved copy it was loaded from

    # --- applying -------------------------------------------------------
    def prepare(self, raw: DataFrame) -> DataFrame:
        """Raw passenger rows to unscaled features with the saved fill values."""
        derived = drop_columns(engineer_features(raw), self.spec.drop_columns)
        filled = encode_categoricals(apply_fill_values(derived, self.fills), self.spec)
        return recompute_fare_per_person(filled)

    def scale(self, features: DataFrame) -> DataFrame:
        return apply_scaler(features, self.scaler)

    def score_scaled(self, scaled: DataFrame) -> DataFrame:
        """Append probability (of class 1) and prediction (probability > 0.5)."""
        out = self.classifier.transform(scaled)
        p = vector_to_array(F.col("probability"))[1]
        keep = [F.col(q(c)) for c in scaled.columns if c not in ("probability", "prediction")]
        return out.select(*keep, p.alias("_p")).withColumns({
            "probability": F.col("_p"),
            "prediction": (F.col("_p") > 0.5).cast("int"),
        }).drop("_p")

    def score_features(self, features: DataFrame) -> DataFrame:
        return self.score_scaled(self.scale(features))

    def score_all(self, features: DataFrame) -> DataFrame:
        """Like ``score_features``, but a row that lacks a feature stays, with null results."""
        names = list(self.scaler.features)
        complete = F.forall(F.array(*[F.col(q(c)).isNotNull() for c in names]), lambda ok: ok)
        scored = self.score_features(features.withColumn("_complete", complete).fillna(0, subset=names))
        return scored.withColumns({c: F.when(F.col("_complete"), F.col(c)) for c in ("probability", "prediction")}) \
            .drop("_complete")

    # --- storage --------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new folder, then publish it with its parameters."""
        version = uuid.uuid4().hex
        self.classifier.write().save(f"{path}/{version}")
        publish(spark, path, {"version": version, "candidate": self.candidate, "fills": self.fills.as_dict(),
                              "scaler": self.scaler.as_dict()})


def load_model(spark: SparkSession, path: str, spec: TableSpec = PASSENGERS) -> SurvivalModel | None:
    """The latest complete model saved at ``path``, or None when there is none."""
    d = latest(spark, path)
    if d is None:
        return None
    scaler = ScalerParams.from_dict(d["scaler"])
    return SurvivalModel(
        candidate=d["candidate"],
        fills=FillValues.from_dict(d["fills"]),
        scaler=scaler,
        classifier=PipelineModel.load(f"{path}/{d['version']}"),
        spec=replace(spec, features=scaler.features),
        version=d["version"],
    )


def feature_importances(model: SurvivalModel) -> list[tuple[str, int, float]]:
    """(feature, position, importance) for a tree model; empty for a linear one."""
    fitted = model.classifier.stages[-1]
    if not hasattr(fitted, "featureImportances"):
        return []
    imp = fitted.featureImportances.toArray()
    feats = model.scaler.features
    return [(f, i + 1, float(imp[i])) for i, f in enumerate(feats)]
