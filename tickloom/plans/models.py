"""Model jobs over ``train_rows(row_id, features, label, target)``.

Training rows have ``row_id % 5 != 0``; test rows ``row_id % 5 == 0``. Models
are saved under the shared folder and scored from the loaded copy.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import models as md
from tickloom.session import run_dir, ship_package
from tickloom.sources.tables import read_table, stored

C = 1.0
TOL = 1e-3
GAMMA = 1.0 / md.N_FEATURES
N_LANDMARKS = 200
EPSILON = 0.1
NU = 0.5


def _rows(spark: SparkSession, base_dir: str, need_label: bool = True) -> DataFrame:
    return md.clean_rows(read_table(spark, base_dir, "train_rows"), need_label)


def _train_classifier(spark: SparkSession, base_dir: str):
    rows = md.with_label_double(_rows(spark, base_dir))
    train, test = md.split(rows)
    model = md.svc_pipeline(train.count(), C, TOL).fit(train)
    return model, train, test


def svm_train_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, save, load, and score the test rows with the loaded model."""
    model, _, test = _train_classifier(spark, base_dir)
    path = run_dir(spark, "svm_model")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    return loaded.transform(test).select("row_id", "label",
                                         md.predicted_class().alias("predicted"))


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the classifier, load it in a new session and score every clean row there."""
    model, _, _ = _train_classifier(spark, base_dir)
    path = run_dir(spark, "roundtrip_model")
    model.write().save(path)
    later = spark.newSession()
    everyone = md.with_label_double(_rows(later, base_dir, need_label=False))
    return PipelineModel.read().session(later).load(path).transform(everyone).select(
        "row_id", md.predicted_class().alias("predicted"))


def svm_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary linear SVM (label 0 against the rest): coefficients and intercept (j = -1)."""
    rows = _rows(spark, base_dir).withColumn(
        "y", F.when(F.col("label") == 0, 1.0).otherwise(0.0))
    train, _ = md.split(rows)
    n = train.count()
    svc = LinearSVC(featuresCol="vec", labelCol="y", regParam=1.0 / (C * n), tol=TOL, maxIter=300)
    model = svc.fit(train)
    coefs = [(j, float(v)) for j, v in enumerate(model.coefficients.toArray())]
    coefs.append((-1, float(model.intercept)))
    return spark.createDataFrame(coefs, "j int, coef double")


def svm_kernel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """RBF-kernel multiclass SVM through a Nystroem map, scored on test rows."""
    ship_package(spark)
    train, test = md.split(md.with_label_double(_rows(spark, base_dir)))
    scaler = StandardScaler(inputCol="vec", outputCol="z", withMean=True, withStd=True).fit(train)
    scaled = scaler.transform(train).cache()
    basis = md.nystroem_basis(scaled, "z", N_LANDMARKS, GAMMA)

    def mapped(rows: DataFrame) -> DataFrame:
        return rows.select("row_id", "label", "label_d", array_to_vector(
            md.nystroem_features(vector_to_array("z"), basis, GAMMA)).alias("mapped"))

    known = stored(mapped(scaled), "kernel-features")
    model = md.kernel_svc(known.count(), C, TOL, "mapped").fit(known)
    return model.transform(mapped(scaler.transform(test))).select("row_id", "label", md.predicted_class().alias("predicted"))


def svm_regress(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _rows(spark, base_dir, need_label=False)
    train, test = md.split(rows)
    scaler = StandardScaler(inputCol="vec", outputCol="z", withMean=True, withStd=True).fit(train)
    w, b = md.epsilon_svr(scaler.transform(train), "z", "target", EPSILON, C)
    scored = scaler.transform(test).withColumn("z_arr", vector_to_array("z"))
    return scored.select("row_id", "target",
                         md.linear_score(F.col("z_arr"), w, b).alias("predicted"))


def svm_one_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return md.one_class_scores(_rows(spark, base_dir, need_label=False), NU)


def _train_boosted(spark: SparkSession, base_dir: str):
    rows = md.with_label_double(_rows(spark, base_dir, need_label=False))
    train, test = md.split(rows)
    train = train.cache()
    clf, reg = md.fit_together((md.gbt_classifier(), train.where(F.col("label").isNotNull())), (md.gbt_regressor(), train))
    return clf, reg, test


def boost_train(spark: SparkSession, base_dir: str) -> DataFrame:
    clf, reg, test = _train_boosted(spark, base_dir)
    path = run_dir(spark, "boost")
    clf.write().save(f"{path}/classifier")
    reg.write().save(f"{path}/regressor")
    scored = reg.transform(clf.transform(test))
    return scored.select("row_id",
                         F.when(F.col("label").isNotNull(), md.predicted_class())
                          .alias("predicted_class"), "predicted_value")


def boost_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    _, reg, _ = _train_boosted(spark, base_dir)
    path = run_dir(spark, "boost_regressor")
    reg.write().save(path)
    loaded = GBTRegressionModel.load(path)
    everyone = _rows(spark, base_dir, need_label=False)
    return loaded.transform(everyone).select("row_id", F.col("predicted_value").alias("predicted"))


def boost_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    _, reg, _ = _train_boosted(spark, base_dir)
    path = run_dir(spark, "boost_dump")
    reg.write().save(path)
    return md.tree_nodes(spark, path)

