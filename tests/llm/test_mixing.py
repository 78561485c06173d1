import random
from collections import Counter, defaultdict

import pytest

from tickloom.llm.mixing import mix_sources, planned_copies, source_targets


def shared_out(sizes, weights, most):
    """Targets by giving the excess of full sources to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free = {}, sum(sizes.values())
    while open_ := [s for s in order if s not in target]:
        share = free / sum(weight[s] for s in open_)
        full = [s for s in open_ if most * sizes[s] < share * weight[s]]
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        free -= sum(most * sizes[s] for s in full)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    names = ["a", "b", "é", "Z", "", None, "tiny"]
    rows = [(i, " \n".join("w" * rng.randrange(1, 4) for _ in range(int(rng.paretovariate(1.2) * 5) % 3000)),
             names[int(rng.random() ** 3 * 6)], 1, "s") for i in range(4000)]
    rows += [(5000, "x y", "tiny", 1, None), (5001, None, "a", 2, None), (None, "one", "a", 3, None), (None, "", None, 3, None)]
    rows += rows[:3]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, size string"), rows


@pytest.mark.parametrize("weights, most", [((5, 2, 1), 3), ((1, 50), 2)])
def test_sources_come_near_their_targets(docs, weights, most):
    frame, rows = docs
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    expected = shared_out(sizes, weights, most)
    plan = planned_copies(frame, weights, most).collect()
    assert len(plan) == len(rows)
    taken, source = defaultdict(int), {r[0]: r[2] for r in rows if r[0] is not None}
    for r in plan:
        assert 0 <= r.copies <= most
        if r.doc_id is not None:
            assert r.target == pytest.approx(expected[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
            taken[source[r.doc_id]] += r.copies * r.size
    for name in ("a", "b", "é", "Z", "", "tiny"):
        assert taken[name] == pytest.approx(expected[name], rel=0.02, abs=3), name
    again = planned_copies(frame.repartition(3), weights, most).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, plan))


def test_the_mix_repeats_whole_rows(docs):
    frame, rows = docs
    mixed = mix_sources(frame)
    assert mixed.columns == frame.columns
    found = Counter(r.doc_id for r in mixed.collect())
    plan = Counter()
    for r in planned_copies(frame).collect():
        plan[r.doc_id] += r.copies
    assert found == +plan


def test_empty_tables_and_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert planned_copies(none).count() == mix_sources(none).count() == 0
    empty = spark.createDataFrame([(1, "", "a"), (2, None, None)], none.schema)
    assert {(r.size, r.target, r.copies) for r in planned_copies(empty).collect()} == {(0, 0.0, 0)}
    assert source_targets(spark.createDataFrame([("a", 6), ("b", 2)], "source string, size long"), (1, 1)) \
        .orderBy("source").collect() == [("a", 6, 4.0), ("b", 2, 4.0)]
