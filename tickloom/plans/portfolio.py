"""Portfolio candidate evaluation: linear and quadratic expressions and constraint checks.

Inputs: ``candidate_weights(candidate_id, asset, weight)`` (ten assets per
candidate), ``asset_cov(asset_i, asset_j, q)`` and ``securities`` for sectors.
Every candidate is evaluated with equi-joins and grouped sums; the covariance
table is a fixed-size dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.tables import read_table, stored

LINEAR_COEF = -0.01
BUDGET = 1.0
BUDGET_TOL = 1e-6
WEIGHT_MAX = 0.3
SECTOR_MAX = 0.4
OK_TOL = 1e-6

# Reference SQL (DuckDB): each candidate's variance-weighted sum.
LINEAR_EXPOSURE_SQL = """
WITH w AS (SELECT DISTINCT candidate_id, asset, weight FROM candidate_weights),
     v AS (SELECT asset_i AS asset, any_value(q) AS q FROM asset_cov WHERE asset_i = asset_j GROUP BY 1)
SELECT candidate_id, sum(coalesce(v.q, 0) * weight) AS expr, sum(weight) AS total_weight
FROM w LEFT JOIN v USING (asset) GROUP BY candidate_id
"""

QUADRATIC_FORM_SQL = """
WITH w AS (SELECT DISTINCT candidate_id, asset, weight FROM candidate_weights),
     q AS (SELECT DISTINCT asset_i, asset_j, q FROM asset_cov),
     quad AS (SELECT a.candidate_id, sum(q.q * a.weight * b.weight) AS s
              FROM w a JOIN w b ON a.candidate_id = b.candidate_id
              JOIN q ON q.asset_i = a.asset AND q.asset_j = b.asset GROUP BY 1),
     lin AS (SELECT candidate_id, -0.01 * sum(CASE WHEN CAST(right(asset, 1) AS INT) % 2 = 0
                                                   THEN weight ELSE 0 END) AS l
             FROM w GROUP BY 1),
     obj AS (SELECT lin.candidate_id, coalesce(quad.s, 0) + lin.l AS objective
             FROM lin LEFT JOIN quad USING (candidate_id))
SELECT candidate_id, objective,
       row_number() OVER (ORDER BY objective, candidate_id) = 1 AS best
FROM obj
"""


def _weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per candidate and asset; a candidate's rows lie in one partition."""
    return read_table(spark, base_dir, "candidate_weights").repartition("candidate_id") \
        .dropDuplicates(["candidate_id", "asset"])


def _cov(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "asset_cov").dropDuplicates(["asset_i", "asset_j"])


def linear_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _weights(spark, base_dir)
    var = _cov(spark, base_dir).where(F.col("asset_i") == F.col("asset_j")) \
        .select(F.col("asset_i").alias("asset"), F.col("q").alias("coef"))
    j = w.join(var, "asset", "left")
    return j.groupBy("candidate_id").agg(
        F.sum(F.coalesce(F.col("coef"), F.lit(0.0)) * F.col("weight")).alias("expr"),
        F.sum("weight").alias("total_weight"))


def candidate_objectives(w: DataFrame, cov: DataFrame) -> DataFrame:
    """``x'Qx + linear`` per candidate: the pairs of its weights, joined with the covariances.

    Pairs are made where a candidate's weights lie, so with covariances that fit a broadcast
    only the weights are shuffled.
    """
    a = w.select("candidate_id", F.col("asset").alias("asset_i"), F.col("weight").alias("wi"))
    b = w.select("candidate_id", F.col("asset").alias("asset_j"), F.col("weight").alias("wj"))
    pairs = a.join(b, "candidate_id").join(cov, ["asset_i", "asset_j"])
    quad = pairs.groupBy("candidate_id").agg(F.sum(F.col("q") * F.col("wi") * F.col("wj")).alias("_q"))
    even = (F.substring("asset", -1, 1).cast("int") % 2) == 0
    lin = w.groupBy("candidate_id").agg(
        (F.lit(LINEAR_COEF) * F.sum(F.when(even, F.col("weight")).otherwise(0.0))).alias("_l"))
    return lin.join(quad, "candidate_id", "left").select(
        "candidate_id", (F.coalesce(F.col("_q"), F.lit(0.0)) + F.col("_l")).alias("objective"))


def quadratic_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objective per candidate; ``best`` marks the minimum (sense 1), ties to smaller id."""
    obj = stored(candidate_objectives(_weights(spark, base_dir), _cov(spark, base_dir)), "objectives")
    best = obj.agg(F.min_by("candidate_id", F.struct("objective", "candidate_id")).alias("_b"))
    best_id = best.collect()[0]["_b"]
    return obj.withColumn("best", F.col("candidate_id") == F.lit(best_id))


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _weights(spark, base_dir)
    sectors = read_table(spark, base_dir, "securities").where(F.col("sector").isNotNull()) \
        .select(F.col("code").alias("asset"), "sector")
    sector_names = sorted(r[0] for r in sectors.select("sector").distinct().collect())
    ws = w.join(sectors, "asset", "left")
    agg = ws.groupBy("candidate_id").agg(
        F.sum("weight").alias("total"),
        F.min(F.least(F.col("weight"), F.lit(WEIGHT_MAX) - F.col("weight"))).alias("bounds_slack"),
        *[F.sum(F.when(F.col("sector") == s, F.col("weight")).otherwise(0.0)).alias(f"_s{i}")
          for i, s in enumerate(sector_names)])
    rows = [F.struct(F.lit("budget").alias("constraint"), F.col("total").alias("lhs"),
                     (-F.abs(F.col("total") - F.lit(BUDGET))).alias("slack")),
            F.struct(F.lit("bounds").alias("constraint"), F.col("bounds_slack").alias("lhs"),
                     F.col("bounds_slack").alias("slack"))]
    for i, s in enumerate(sector_names):
        rows.append(F.struct(F.lit(f"sector:{s}").alias("constraint"), F.col(f"_s{i}").alias("lhs"),
                             (F.lit(SECTOR_MAX) - F.col(f"_s{i}")).alias("slack")))
    out = agg.select("candidate_id", F.explode(F.array(*rows)).alias("_c")).select(
        "candidate_id", "_c.constraint", "_c.lhs", "_c.slack")
    return out.withColumn("ok", F.col("slack") >= F.lit(-OK_TOL))

