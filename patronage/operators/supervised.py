"""Boosted-tree revenue and churn models on MLlib.

Features enter as named double columns and are assembled into a vector only
at the model boundary.  Early stopping follows a patience rule: the number
of rounds is the best validation round, provided 50 further rounds brought
no gain.  MLlib's own validation stop has no patience, so the round budget
grows (150, 300, ... up to the maximum) until the rule is decided from
``evaluateEachIteration``; the model then keeps the trees up to that round,
so that the measured loss is its own.  Models are saved with MLlib persistence and reloaded for
scoring.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.parallel import side_by_side
from patronage.operators.boosting import Fit
from patronage.operators.scaling import Scaler


@dataclass(frozen=True)
class BoostParams:
    """Hyperparameters of one boosted-tree model."""

    rounds: int = 500
    depth: int = 6
    rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_rows: int = 1
    min_gain: float = 0.0
    patience: int = 50
    seed: int = 42

    def as_fit(self, kind: str, label: str, split: str, held: float, **more) -> Fit:
        """These settings for :mod:`patronage.operators.boosting`."""
        own = asdict(self)
        own.pop("min_gain")
        return Fit(kind, label, split, held, **own, **more)

    def as_map(self) -> dict[str, float]:
        return {k: float(v) for k, v in asdict(self).items()}


REVENUE_PARAMS = BoostParams(rounds=500, depth=6)
CHURN_PARAMS = BoostParams(rounds=300, depth=4)

FIRST_BUDGET = 150


def _estimator(kind: str, p: BoostParams, rounds: int, weight: str | None):
    common = dict(
        featuresCol="features",
        labelCol="label",
        maxIter=int(rounds),
        maxDepth=int(p.depth),
        stepSize=float(p.rate),
        subsamplingRate=float(p.subsample),
        featureSubsetStrategy=str(p.colsample) if p.colsample < 1 else "all",
        minInstancesPerNode=int(p.min_rows),
        minInfoGain=float(p.min_gain),
        seed=int(p.seed),
    )
    if kind == "regression":
        return GBTRegressor(**common)
    est = GBTClassifier(**common)
    if weight:
        est = est.setWeightCol(weight)
    return est


def best_round(losses: list[float], patience: int) -> tuple[int, bool]:
    """Best round (1-based) and whether ``patience`` rounds after it were seen."""
    best_i, best = 0, float("inf")
    for i, v in enumerate(losses):
        if v < best:
            best_i, best = i, v
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, len(losses) - best_i - 1 >= patience


def fit_with_patience(train: DataFrame, valid: DataFrame | None, kind: str, p: BoostParams, weight: str | None = None):
    """Fit on ``train`` and keep the rounds that patience on ``valid`` chooses.

    Returns the model and the chosen number of rounds.
    """
    if valid is None or p.patience <= 0:
        return _estimator(kind, p, p.rounds, weight).fit(train), p.rounds
    budget = min(FIRST_BUDGET, p.rounds)
    while True:
        model = _estimator(kind, p, budget, weight).fit(train)
        losses = model.evaluateEachIteration(valid) if kind == "classification" else model.evaluateEachIteration(
            valid, "squared"
        )
        k, decided = best_round(list(losses), p.patience)
        if decided or budget >= p.rounds:
            break
        budget = min(budget * 2, p.rounds)
    return first_rounds(train.sparkSession, model, k), k


def first_rounds(spark: SparkSession, model: GBTRegressionModel | GBTClassificationModel, k: int):
    """The boosted model as it was after its first ``k`` rounds."""
    if k >= model.getNumTrees:
        return model
    fitted = model._java_obj
    parts = [model.uid, fitted.trees()[0:k], fitted.treeWeights()[0:k], fitted.numFeatures()]
    jvm = spark._jvm.org.apache.spark.ml
    if isinstance(model, GBTClassificationModel):
        shorter = GBTClassificationModel(jvm.classification.GBTClassificationModel(*parts, fitted.numClasses()))
    else:
        shorter = GBTRegressionModel(jvm.regression.GBTRegressionModel(*parts))
    return model._copyValues(shorter)


# Training rows per partition of the cached training vectors: every boosting
# level is a job, so a small table should not be spread over many tasks.
ROWS_PER_TRAINING_PARTITION = 100_000


def cached_for_training(df: DataFrame) -> DataFrame:
    """Persist training rows in as many partitions as their size needs."""
    rows = df.persist()
    parts = -(-rows.count() // ROWS_PER_TRAINING_PARTITION)
    packed = rows.coalesce(max(1, parts)).persist()
    packed.count()
    rows.unpersist()
    return packed


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(df)


@dataclass
class TreeModels:
    """Scaler, feature order and the fitted revenue and churn models.

    ``churn_scaler`` is set if the churn model was trained apart from the other.
    """

    features: list[str]
    scaler: Scaler
    revenue: GBTRegressionModel
    churn: GBTClassificationModel
    revenue_rounds: int = 0
    churn_rounds: int = 0
    clip_revenue: bool = True
    churn_scaler: Scaler | None = None

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        side_by_side(
            spark,
            lambda: self.revenue.write().overwrite().save(posixpath.join(path, "revenue")),
            lambda: self.churn.write().overwrite().save(posixpath.join(path, "churn")),
        )
        meta = {
            "features": self.features,
            "scaler": [list(self.scaler.features), list(self.scaler.centre), list(self.scaler.scale)],
            "revenue_rounds": self.revenue_rounds,
            "churn_rounds": self.churn_rounds,
            "clip_revenue": self.clip_revenue,
        }
        if self.churn_scaler:
            own = self.churn_scaler
            meta["churn_scaler"] = [list(own.features), list(own.centre), list(own.scale)]
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(
            posixpath.join(path, "meta")
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TreeModels":
        from patronage.sources.storage import path_exists

        missing = [p for p in ("revenue", "churn", "meta") if not path_exists(spark, posixpath.join(path, p))]
        if missing:
            raise FileNotFoundError(f"saved models incomplete under {path}: missing {', '.join(missing)}")
        meta = json.loads(spark.read.json(posixpath.join(path, "meta")).first()["meta"])
        names, centre, scale = meta["scaler"]
        revenue, churn = side_by_side(
            spark,
            lambda: GBTRegressionModel.load(posixpath.join(path, "revenue")),
            lambda: GBTClassificationModel.load(posixpath.join(path, "churn")),
        )
        return TreeModels(
            features=meta["features"],
            scaler=Scaler(tuple(names), tuple(centre), tuple(scale)),
            revenue=revenue,
            churn=churn,
            revenue_rounds=int(meta["revenue_rounds"]),
            churn_rounds=int(meta["churn_rounds"]),
            clip_revenue=bool(meta["clip_revenue"]),
            churn_scaler=Scaler(*map(tuple, meta["churn_scaler"])) if "churn_scaler" in meta else None,
        )


def require_features(df: DataFrame, features: list[str]) -> None:
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError("missing model features: " + ", ".join(missing))


def prepared_vectors(df: DataFrame, features: list[str], scaler: Scaler) -> DataFrame:
    """Missing values as 0, training-time scaling, then one feature vector."""
    require_features(df, features)
    filled = df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features})
    return assemble(scaler.apply(filled), features)


def revenue_prediction(model: GBTRegressionModel, vectors: DataFrame, clip: bool = True, out: str = "predicted_clv_ml") -> DataFrame:
    pred = model.transform(vectors)
    col = F.greatest(F.col("prediction"), F.lit(0.0)) if clip else F.col("prediction")
    return pred.withColumn(out, col).drop("prediction")


def churn_prediction(model: GBTClassificationModel, vectors: DataFrame, out: str = "churn_probability_ml") -> DataFrame:
    pred = model.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred").transform(vectors)
    return pred.withColumn(out, vector_to_array("_prob")[1]).drop("_prob", "_raw", "_pred")


def score_ml(df: DataFrame, models: TreeModels, key: str = "customer_id") -> DataFrame:
    """Revenue and churn predictions for every input row; extra columns are ignored."""
    require_features(df, models.features)
    vectors = prepared_vectors(df.select(key, *models.features), models.features, models.scaler)
    rev = revenue_prediction(models.revenue, vectors, models.clip_revenue)
    if models.churn_scaler:
        raw = df.select(F.col(key).alias("_key"), *models.features)
        own = churn_prediction(models.churn, prepared_vectors(raw, models.features, models.churn_scaler))
        same = rev[key].eqNullSafe(own["_key"])
        return rev.join(own.select("_key", "churn_probability_ml"), same).select(key, "predicted_clv_ml", "churn_probability_ml")
    both = churn_prediction(models.churn, rev)
    return both.select(key, "predicted_clv_ml", "churn_probability_ml")


def feature_importance(model, features: list[str], name: str, top: int = 10) -> list[tuple]:
    """Top features by the model's normalised split-gain importance (ties by name)."""
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    pairs = sorted(((features[i], float(imp[i]) / total) for i in range(len(features))), key=lambda t: (-t[1], t[0]))
    return [(name, r + 1, f, v) for r, (f, v) in enumerate(pairs[:top])]


def with_params(p: BoostParams, values: dict[str, float]) -> BoostParams:
    cast = {
        "rounds": int,
        "depth": int,
        "rate": float,
        "subsample": float,
        "colsample": float,
        "min_rows": int,
        "min_gain": float,
        "patience": int,
        "seed": int,
    }
    return replace(p, **{k: cast[k](v) for k, v in values.items() if k in cast})

