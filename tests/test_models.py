"""Kernel features: the map's inner products, and classes that no straight line separates."""

import os
from threading import Barrier

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tickloom.operators import models as md
from tickloom.plans import models
from tickloom.session import ship_package


def test_inner_products_approximate_the_kernel(spark):
    ship_package(spark)
    x = np.random.default_rng(3).normal(size=(300, 2))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "i int, x array<double>").withColumn("v", array_to_vector("x"))
    basis = md.nystroem_basis(rows, "v", 60, 0.5)
    mapped = np.array([r.m for r in rows.orderBy("i").select(md.nystroem_features(F.col("x"), basis, 0.5).alias("m")).collect()])
    exact = np.exp(-0.5 * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    assert np.abs(mapped @ mapped.T - exact).max() < 0.05


def test_held_out_accuracy(spark, data_root):
    rows = models.svm_kernel_features(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sum(r.label == r.predicted for r in rows) >= 0.62 * len(rows) > 0


class Meeting(Estimator):
    """Made up for the test: fits only while another one does."""

    def __init__(self, barrier):
        super().__init__()
        self._barrier = barrier

    def _fit(self, rows):
        self._barrier.wait()
        return rows.count()


def test_models_are_fitted_at_the_same_time(spark):
    barrier = Barrier(2, timeout=20)
    assert md.fit_together((Meeting(barrier), spark.range(3)), (Meeting(barrier), spark.range(5))) == [3, 5]
