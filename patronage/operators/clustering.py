"""K-means behavioural segments.

Features are standardised (population std, 0 replaced by 1, nulls as 0);
several seeded k-means fits are run and the lowest-cost one is kept.
Clusters are renumbered by their centroids in ascending lexicographic order,
so ids do not depend on the fit's internal order.  Assignment to saved
centroids is a column expression: no join, no shuffle.
"""

from __future__ import annotations

import json
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.scaling import Scaler, fit_standard
from patronage.sources.storage import ship_package
from patronage.operators.supervised import assemble, cached_for_training


@dataclass
class Segments:
    scaler: Scaler
    centroids: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {
            "features": list(self.scaler.features),
            "centre": list(self.scaler.centre),
            "scale": list(self.scaler.scale),
            "centroids": self.centroids,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Segments":
        meta = json.loads(spark.read.json(path).first()["meta"])
        scaler = Scaler(tuple(meta["features"]), tuple(meta["centre"]), tuple(meta["scale"]))
        return Segments(scaler, [list(c) for c in meta["centroids"]])


def fit_segments(df: DataFrame, features: list[str], k: int = 5, restarts: int = 10, seed: int = 42, max_iter: int = 50):
    """Best of ``restarts`` seeded k-means fits on standardised features.

    Returns the segments model, the renumbered per-cluster rows (centroid,
    size, cost) and the cost of every restart.
    """
    scaler = fit_standard(df, features, nulls_as_zero=True)
    vectors = assemble(scaler.apply(df.select("customer_id", *features), nulls_as_zero=True), features)
    vectors = cached_for_training(vectors.select("customer_id", "features"))
    try:
        # A fit is a row of short jobs that leave most cores idle, so the fits run side by side.
        def fit(restart: int) -> tuple[float, KMeansModel]:
            model = KMeans(k=k, seed=seed + restart, maxIter=max_iter, featuresCol="features").fit(vectors)
            return float(model.summary.trainingCost), model

        with ThreadPoolExecutor(restarts) as pool:
            fits = list(pool.map(inheritable_thread_target(df.sparkSession)(fit), range(restarts)))
        costs = [cost for cost, _ in fits]
        centres = [list(map(float, c)) for c in fits[costs.index(min(costs))][1].clusterCenters()]
    finally:
        vectors.unpersist()
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    seg = Segments(scaler, [centres[i] for i in order])
    return seg, costs


def assign_expr(seg: Segments) -> F.Column:
    """Nearest saved centroid (squared Euclidean), ties to the lower id."""
    feats = list(seg.scaler.features)
    scaled = [
        (F.coalesce(F.col(f).cast("double"), F.lit(0.0)) - F.lit(c)) / F.lit(s)
        for f, c, s in zip(feats, seg.scaler.centre, seg.scaler.scale)
    ]
    dists = []
    for idx, centre in enumerate(seg.centroids):
        d = F.lit(0.0)
        for x, m in zip(scaled, centre):
            d = d + (x - F.lit(m)) * (x - F.lit(m))
        dists.append(F.struct(d.alias("d"), F.lit(idx).alias("c")))
    return F.least(*dists)["c"] if len(dists) > 1 else F.lit(0)


def assign_segments(df: DataFrame, seg: Segments, key: str = "customer_id", out: str = "behavioral_cluster") -> DataFrame:
    missing = [f for f in seg.scaler.features if f not in df.columns]
    if missing:
        raise ValueError("missing clustering features: " + ", ".join(missing))
    return df.withColumn(out, assign_expr(seg).cast("int"))


def cluster_rows(df: DataFrame, seg: Segments, key: str = "customer_id") -> DataFrame:
    """Per cluster: centroid, size and within-cluster squared distance."""
    assigned = assign_segments(df, seg, key, "cluster")
    feats = list(seg.scaler.features)
    cent = F.array(*[F.array(*[F.lit(v) for v in c]) for c in seg.centroids])
    scaled = F.array(
        *[
            (F.coalesce(F.col(f).cast("double"), F.lit(0.0)) - F.lit(c)) / F.lit(s)
            for f, c, s in zip(feats, seg.scaler.centre, seg.scaler.scale)
        ]
    )
    dist = F.aggregate(
        F.arrays_zip(scaled.alias("x"), F.element_at(cent, F.col("cluster") + 1).alias("m")),
        F.lit(0.0),
        lambda acc, z: acc + (z["x"] - z["m"]) * (z["x"] - z["m"]),
    )
    per = assigned.withColumn("_d", dist).groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("size"), F.sum("_d").alias("cost")
    )
    return per.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.element_at(cent, F.col("cluster") + 1).alias("centroid"),
        "size",
        "cost",
    )


def model_path(root: str) -> str:
    return posixpath.join(root, "segments")


# Reference members per cluster used to estimate mean distances.
SILHOUETTE_REFERENCES = 1000


def silhouette(df: DataFrame, seg: Segments, references: int = SILHOUETTE_REFERENCES, key: str = "customer_id") -> float:
    """Mean Euclidean silhouette over every customer.

    Each customer's mean distance to a cluster is taken over that cluster's
    first ``references`` members in seeded hash order (all members when the
    cluster is smaller), so no pair table is ever built; the reference set
    is bounded by k x ``references`` rows and broadcast.
    """
    import numpy as np
    import pandas as pd

    ship_package(df.sparkSession)
    feats = list(seg.scaler.features)
    scaled = seg.scaler.apply(df.select(key, *feats), nulls_as_zero=True)
    assigned = assign_segments(scaled.select(key, *feats), _identity(seg), key, "cluster").persist()
    sizes = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Each task keeps its own first members of every cluster before they are compared.
    first = Window.partitionBy("cluster").orderBy(F.xxhash64(F.lit(7), F.col(key)), key)
    members = assigned.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= references).collect()
    refs = [(r[key], r["cluster"], [float(r[f]) for f in feats]) for r in sorted(members, key=lambda r: (r["cluster"], r["_n"]))]
    ref_keys = np.array([r[0] for r in refs])
    ref_cluster = np.array([r[1] for r in refs])
    ref_x = np.array([r[2] for r in refs])
    shared = df.sparkSession.sparkContext.broadcast((ref_keys, ref_cluster, ref_x, sizes))

    def score(batches):
        keys_, clusters_, X, n = shared.value
        labels = sorted(n)
        member = np.stack([clusters_ == c for c in labels])  # clusters x references
        counts = member.sum(axis=1)
        sq_ref = (X * X).sum(axis=1)
        for pdf in batches:
            P_all = pdf[feats].to_numpy(dtype=float)
            own_all = pdf["cluster"].to_numpy()
            keys_all = pdf[key].to_numpy()
            parts = []
            # Blocks of rows keep the distance matrix at block x references.
            for lo in range(0, len(pdf), 512):
                P = P_all[lo : lo + 512]
                own = own_all[lo : lo + 512]
                sq = (P * P).sum(axis=1)
                d = np.sqrt(np.maximum(sq[:, None] + sq_ref[None, :] - 2.0 * P @ X.T, 0.0))
                is_ref = np.isin(keys_all[lo : lo + 512], keys_)
                d[is_ref] = np.where(keys_all[lo : lo + 512][is_ref, None] == keys_[None, :], 0.0, d[is_ref])
                totals = d @ member.T.astype(float)  # rows x clusters
                own_idx = np.searchsorted(labels, own)
                others = counts[own_idx] - is_ref.astype(int)
                a = np.where(others > 0, totals[np.arange(len(P)), own_idx] / np.maximum(others, 1), 0.0)
                means = totals / np.maximum(counts[None, :], 1)
                means[np.arange(len(P)), own_idx] = np.inf
                b = means.min(axis=1) if len(labels) > 1 else np.full(len(P), np.inf)
                singleton = np.array([n[c] <= 1 for c in own])
                s = np.where(
                    singleton | ~np.isfinite(b), 0.0, (b - a) / np.maximum(np.maximum(a, b), 1e-300)
                )
                parts.append(s)
            yield pd.DataFrame({"s": np.concatenate(parts) if parts else np.zeros(0)})

    out = assigned.select(key, "cluster", *feats).mapInPandas(score, "s double")
    try:
        return float(out.agg(F.avg("s")).first()[0])
    finally:
        assigned.unpersist()


def _identity(seg: Segments) -> Segments:
    """The same centroids for features that are already scaled."""
    n = len(seg.scaler.features)
    return Segments(Scaler(seg.scaler.features, tuple([0.0] * n), tuple([1.0] * n)), seg.centroids)
