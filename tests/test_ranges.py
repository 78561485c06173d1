"""Numbers kept as ranges, against plain sets."""

import random

from tickloom.operators.ranges import BLOCK_NUMBERS, merge_ranges, number_ranges, outside_ranges


def test_ranges_hold_exactly_the_given_numbers(spark):
    rng = random.Random(4)
    near_border = range(BLOCK_NUMBERS - 20, BLOCK_NUMBERS + 20)
    rows = [(k, n) for k in "ab" for n in [*near_border, None] if rng.random() < 0.6 or n is None]
    first, second = ([r for r in rows if rng.random() < 0.6] for _ in range(2))
    parts = [number_ranges(spark.createDataFrame(part, "k string, n long"), ["k"], "n") for part in (first, second)]
    both = {r for r in first + second if r[1] is not None}

    by_block = merge_ranges(parts[0].unionByName(parts[1]), ["k", "block"])
    held = [(r.k, n) for r in by_block.collect() for n in range(r.first, r.last + 1)]
    assert sorted(held) == sorted(both)
    asked = [(k, n) for k in "abc" for n in [*near_border, None]]
    left = outside_ranges(spark.createDataFrame(asked, "k string, n long"), by_block, ["k"], "n")
    assert {tuple(r) for r in left.collect()} == set(asked) - both

    whole = merge_ranges(parts[0].unionByName(parts[1]), ["k"])
    assert whole.count() == sum((k, n - 1) not in both for k, n in both)
