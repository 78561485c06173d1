"""Objectives of portfolio candidates."""

import re

from tickloom.plans import portfolio


def test_pairs_of_weights_are_not_shuffled(spark, tmp_path):
    spark.createDataFrame([(c, f"A{i}", 0.1 * i) for c in range(3) for i in range(1, 4)] * 2, "candidate_id long, asset string, weight double") \
        .write.parquet(f"{tmp_path}/candidate_weights.parquet")
    spark.createDataFrame([(f"A{i}", f"A{j}", float(i + j)) for i in range(1, 4) for j in range(1, 4)], "asset_i string, asset_j string, q double") \
        .write.parquet(f"{tmp_path}/asset_cov.parquet")
    found = portfolio.candidate_objectives(portfolio._weights(spark, str(tmp_path)), portfolio._cov(spark, str(tmp_path)))
    quadratic = sum((i + j) * 0.01 * i * j for i in range(1, 4) for j in range(1, 4))
    assert {(r.candidate_id, round(r.objective, 9)) for r in found.collect()} == {(c, round(quadratic - 0.01 * 0.2, 9)) for c in range(3)}
    shuffled = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().toString())
    assert not [keys for keys in shuffled if "candidate_id" in keys and "asset" in keys]
