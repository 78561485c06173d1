import numpy as np

from tickloom.llm import neighbours
from tickloom.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(vectors, queries, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], dtype=np.float64)
    best = {}
    for q in queries:
        scores = matrix @ np.array(vectors[q], dtype=np.float64)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        best[q] = [(int(ids[i]), scores[i]) for i in order]
    return best


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    loose = rng.normal(size=(5000, 24)) * rng.uniform(0.5, 2, size=(5000, 1))
    dense = rng.normal(size=(40, 24))[rng.integers(0, 40, 1200)] + rng.normal(size=(1200, 24)) * 0.05
    data = np.concatenate([loose, dense]).astype(np.float32)
    vectors = {i: v for i, v in enumerate(data.tolist())}
    found = nearest_vectors(spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA), "vec_id % 50 = 0").collect()
    expected = brute_force(vectors, range(0, len(vectors), 50), 20)
    hits = sum(r.vec_id in {i for i, _ in expected[r.query_id]} for r in found)
    assert len(found) == 20 * len(expected) and hits >= 0.95 * len(found)


def test_recall_without_clusters(spark, monkeypatch):
    """Evenly spread vectors have neighbours in most cells; one far longer vector has a cell of its own."""
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 512)
    data = np.random.default_rng(2).normal(size=(5000, 24)).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[7] *= 50
    vectors = dict(enumerate(data.tolist()))
    found = nearest_vectors(spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA), "vec_id % 20 = 0").collect()
    expected = brute_force(vectors, range(0, len(vectors), 20), 20)
    hits = sum(r.vec_id in {i for i, _ in expected[r.query_id]} for r in found)
    assert len(found) == 20 * len(expected) and hits >= 0.93 * len(found)


def test_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    vectors = {0: [1.0, 0.0], 1: [2.0, 1.0], 2: [2.0, -1.0], 3: [-1.0, 0.0], 20: [0.5, 0.5]}
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, 1) for i, v in vectors.items()] + [(40 + 20 * i, v, None) for i, v in enumerate(odd)]
    rows += [(None, [9.0, 9.0], None), (0, [1.0, 0.0], 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, nearest_vectors(docs, "vec_id % 20 = 0").collect()))
    assert found == [(q, n, i, s) for q, best in brute_force(vectors, [0, 20], 20).items() for n, (i, s) in enumerate(best, 1)]
    assert nearest_vectors(docs.limit(0), "vec_id % 20 = 0").count() == 0
