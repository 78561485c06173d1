import random

import numpy as np
import pytest

from tickloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [None, "", "  \n\t", "one two", "One  TWO", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 9, 60, 300]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy) if rng.random() < 0.3 else " ".join(copy).upper())
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)]


def test_groups_equal_brute_force(spark, rows):
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute_force(rows)


def test_every_link_in_a_large_family_of_one_template(spark):
    """Texts of one form, just too different to be linked, and 300 that are just similar enough to one of them."""
    rng = random.Random(3)
    template = [f"w{i}" for i in range(5 * 152 + 4)]
    # Any two of these choose at most two places alike.
    chosen = [[19 * x + (a * x * x + b * x + c) % 19 for x in range(8)]
              for a, b, c in rng.sample([(a, b, c) for a in range(19) for b in range(19) for c in range(19)], 2700)]
    chosen += [places[:5] + rng.sample(range(152), 3) for places in chosen[:300]]
    texts, has = [], np.ones((len(chosen), 152), np.float32)
    for i, places in enumerate(chosen):
        words = list(template)
        for place in places:
            words[5 * place + 4] = f"d{i}p{place}"
            has[i, place] = 0
        texts.append(" ".join(words))
    common = 5 * (has @ has.T)
    linked = 100 * common >= 85 * (2 * 760 - common)
    group = np.arange(len(texts))
    while (low := np.where(linked, group, len(texts)).min(axis=1)).tolist() != group.tolist():
        group = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert len(set(group.tolist())) < 2750
    assert found == dict(enumerate(group.tolist()))


def test_other_columns_and_one_document_of_each_group_stay(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d e f", "x", 7), (2, "a b c d e f", None, 8), (3, None, "z", None), (4, None, "z", None)],
        "doc_id long, text string, node string, n long")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
