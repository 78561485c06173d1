"""Model training and scoring on MLlib.

* support vector classification: ``LinearSVC`` (hinge loss, ``regParam = 1/(C n)``),
  one-vs-rest for several classes; non-linear kernels through radial-basis
  features against a bounded set of landmark rows (a Nystrom-style map);
* epsilon-insensitive regression: primal subgradient steps, each step one
  distributed aggregate over the rows;
* one-class scoring: a ball boundary around the standardised centre whose radius
  leaves a share ``nu`` of rows outside;
* gradient-boosted trees: ``GBTClassifier`` (one-vs-rest for multiclass) and
  ``GBTRegressor``, with their nodes readable as a table.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import GBTClassifier, LinearSVC, OneVsRest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FEATURES = 16
TEST_MOD = 5


def clean_rows(rows: DataFrame, need_label: bool = True) -> DataFrame:
    """One row per ``row_id``, no NaN feature, and (optionally) a label."""
    ok = ~F.exists("features", lambda x: F.isnan(x) | x.isNull())
    out = rows.where(ok).dropDuplicates(["row_id"])
    if need_label:
        out = out.where(F.col("label").isNotNull())
    return out.withColumn("vec", array_to_vector("features"))


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = F.col("row_id") % TEST_MOD == 0
    return rows.where(~test), rows.where(test)


def svc_pipeline(n_train: int, c: float = 1.0, tol: float = 1e-3, max_iter: int = 200,
                 features: str = "vec") -> Pipeline:
    scaler = StandardScaler(inputCol=features, outputCol="z", withMean=True, withStd=True)
    svc = LinearSVC(featuresCol="z", regParam=1.0 / (c * max(n_train, 1)), tol=tol,
                    maxIter=max_iter)
    ovr = OneVsRest(classifier=svc, featuresCol="z", labelCol="label_d",
                    predictionCol="prediction")
    return Pipeline(stages=[scaler, ovr])


def kernel_svc(n_train: int, c: float, tol: float, features: str) -> OneVsRest:
    """Support vector classifier on kernel features, whose scales are left as they are."""
    svc = LinearSVC(featuresCol=features, regParam=1.0 / (c * max(n_train, 1)), tol=tol, maxIter=50, standardization=False)
    return OneVsRest(classifier=svc, featuresCol=features, labelCol="label_d", predictionCol="prediction")


def with_label_double(df: DataFrame) -> DataFrame:
    return df.withColumn("label_d", F.col("label").cast("double"))


def predicted_class() -> Column:
    return F.col("prediction").cast("int")


def _rbf(x: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    d2 = (x ** 2).sum(axis=1)[:, None] + (landmarks ** 2).sum(axis=1) - 2.0 * x @ landmarks.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


def nystroem_basis(train: DataFrame, features: str, n_landmarks: int, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """Landmarks of an RBF kernel and the inverse square root of their kernel matrix.

    The landmarks are cluster centres, so their number bounds what reaches the Spark driver.
    """
    clusters = KMeans(k=n_landmarks, featuresCol=features, seed=1, maxIter=10).fit(train)
    landmarks = np.array(clusters.clusterCenters(), dtype=float)
    values, vectors = np.linalg.eigh(_rbf(landmarks, landmarks, gamma))
    kept = values > 1e-8 * values.max()
    return landmarks, vectors[:, kept] / np.sqrt(values[kept])


def nystroem_features(x: Column, basis: tuple[np.ndarray, np.ndarray], gamma: float) -> Column:
    """A map of vectors whose inner products approximate the RBF kernel ``exp(-gamma |x - y|^2)``."""
    landmarks, whitening = basis

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def mapped(batch: pd.Series) -> pd.Series:
        rows = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, landmarks.shape[1]))
        return pd.Series(list(_rbf(rows, landmarks, gamma) @ whitening))

    return mapped(x)


def epsilon_svr(train: DataFrame, feature_col: str, target: str, epsilon: float = 0.1,
                c: float = 1.0, steps: int = 30) -> tuple[np.ndarray, float]:
    """Linear epsilon-insensitive regression by primal subgradient descent.

    Starts from least squares, then each step computes the subgradient of
    ``0.5 |w|^2 + C sum max(0, |y - w.x - b| - eps)`` (scaled per row) with one
    Spark aggregate.
    """
    lr = LinearRegression(featuresCol=feature_col, labelCol=target, regParam=0.0).fit(train)
    w = np.array(lr.coefficients.toArray(), dtype=float)
    b = float(lr.intercept)
    n = train.count()
    arr = vector_to_array(F.col(feature_col))
    data = train.select(arr.alias("x"), F.col(target).alias("y")).cache()
    lam = 1.0 / (c * max(n, 1))
    for t in range(steps):
        wl = F.array(*[F.lit(float(v)) for v in w])
        pred = F.aggregate(F.arrays_zip(F.col("x").alias("x"), wl.alias("w")), F.lit(b),
                           lambda acc, p: acc + p["x"] * p["w"])
        r = F.col("y") - pred
        g = F.when(r > epsilon, F.lit(-1.0)).when(r < -epsilon, F.lit(1.0)).otherwise(F.lit(0.0))
        sums = data.select(g.alias("g"), "x").agg(
            F.sum("g").alias("gb"),
            *[F.sum(F.col("g") * F.col("x")[j]).alias(f"g{j}") for j in range(len(w))]).collect()[0]
        grad_w = lam * w + np.array([sums[f"g{j}"] for j in range(len(w))]) / n
        grad_b = sums["gb"] / n
        eta = 0.5 / math.sqrt(t + 1)
        w = w - eta * grad_w
        b = b - eta * grad_b
    data.unpersist()
    return w, b


def linear_score(x: Column, coef: np.ndarray, intercept: float) -> Column:
    wl = F.array(*[F.lit(float(v)) for v in coef])
    return F.aggregate(F.arrays_zip(x.alias("x"), wl.alias("w")), F.lit(float(intercept)),
                       lambda acc, p: acc + p["x"] * p["w"])


def linear_decision(rows: DataFrame, coef: DataFrame, rho: float) -> DataFrame:
    """Decision value ``sum coef_j x_j - rho`` and class (+1 / -1) from a stored model table.

    ``coef`` is ``(j, coef)``, one row per feature, so it is no longer than the features
    of a single row. It is applied as a literal weight vector: scoring is a projection.
    A NaN feature gives NULL outputs.
    """
    weights = [r["coef"] for r in coef.orderBy("j").collect()]
    dec = linear_score(F.col("features"), np.array(weights), -rho)
    bad = F.exists("features", lambda x: F.isnan(x) | x.isNull())
    dec = F.when(~bad, dec)
    return rows.select("row_id", dec.alias("decision"),
                       F.when(dec >= 0, F.lit(1)).when(dec < 0, F.lit(-1)).alias("predicted"))


def score_predictions(rows: DataFrame) -> DataFrame:
    """Accuracy of ``predicted_class`` vs ``label``; MSE and R^2 of ``predicted_value`` vs ``target``."""
    labelled = F.col("label").isNotNull()
    err = F.col("target") - F.col("predicted_value")
    return rows.agg(
        F.count_if(labelled).alias("n"),
        (F.count_if(labelled & (F.col("predicted_class") == F.col("label")))
         / F.count_if(labelled)).alias("accuracy"),
        F.avg(err * err).alias("mse"),
        (1 - F.sum(err * err) / (F.var_pop("target") * F.count(F.lit(1)))).alias("r2"))


def one_class_scores(rows: DataFrame, nu: float = 0.5, relative_error: float = 1e-4) -> DataFrame:
    """Score = radius^2 - |z|^2 with the radius leaving a share ``nu`` of rows outside."""
    scaler = StandardScaler(inputCol="vec", outputCol="z", withMean=True, withStd=True).fit(rows)
    z = scaler.transform(rows).withColumn("z_arr", vector_to_array("z"))
    sq = F.aggregate("z_arr", F.lit(0.0), lambda acc, v: acc + v * v)
    z = z.withColumn("sq", sq)
    radius2 = z.approxQuantile("sq", [1.0 - nu], relative_error)[0]
    score = F.lit(radius2) - F.col("sq")
    return z.select("row_id", score.alias("score"), (score >= 0).alias("inlier"))


def gbt_classifier(max_trees: int = 75, depth: int = 5, n_classes: int = 3) -> OneVsRest:
    per_class = max(1, max_trees // n_classes)
    gbt = GBTClassifier(featuresCol="vec", maxIter=per_class, maxDepth=depth, seed=7)
    return OneVsRest(classifier=gbt, featuresCol="vec", labelCol="label_d", parallelism=n_classes)


def gbt_regressor(max_trees: int = 50, depth: int = 5) -> GBTRegressor:
    return GBTRegressor(featuresCol="vec", labelCol="target", maxIter=max_trees, maxDepth=depth,
                        seed=7, predictionCol="predicted_value")


def fit_together(*jobs: tuple[Estimator, DataFrame]) -> list[Model]:
    """Fit several estimators at the same time, each on its own rows.

    Boosting is a long row of short jobs, so one model alone leaves most cores idle.
    """
    with ThreadPool(len(jobs)) as pool:
        return pool.map(inheritable_thread_target(lambda job: job[0].fit(job[1])), jobs, chunksize=1)


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Nodes of a saved tree-ensemble model as a table; leaf values carry the tree weight."""
    data = spark.read.parquet(f"{model_path}/data")
    meta = spark.read.parquet(f"{model_path}/treesMetadata")
    weights = meta.select(F.col(meta.columns[0]).alias("treeID"),
                          F.col(meta.columns[-1]).alias("weights"))
    n = data.join(weights, "treeID")
    leaf = F.col("nodeData.leftChild") < 0
    return n.select(
        F.col("treeID").cast("int").alias("tree"), F.col("nodeData.id").cast("int").alias("node"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("nodeData.split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf, F.col("nodeData.split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~leaf, F.col("nodeData.leftChild")).cast("int").alias("left"),
        F.when(~leaf, F.col("nodeData.rightChild")).cast("int").alias("right"),
        F.when(leaf, F.col("nodeData.prediction") * F.col("weights")).alias("value"))
