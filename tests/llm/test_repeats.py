import random

import pytest

from tickloom.llm.repeats import COVER, PERIOD, remove_repeated_passages


def brute_force(rows, window):
    words = {d: (t or "").split() for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("window", [PERIOD, 50])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice(["ab", "é", "word", "of", "x" * 9]) + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.randrange(window - 2, 3 * window))] for _ in range(8)]
    texts = [None, "", " \n ", "one"]
    for _ in range(70):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(60))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts) + rng.choice(["", " "]))
    texts += [texts[9]] * 3
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(6), window=window)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute_force(rows, window)


def test_null_ids_clashing_names_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text, 1), (2, text, 2), (2, text, 3), (5, text, 4)],
                                 "doc_id long, text string, places long")
    removed = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert removed == [(-1, 0), (2, 0), (2, 0), (5, 60)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
