import itertools
import random
import zlib

import pytest

from tickloom.llm.toxicity import (EXACT, MISSPELLED, NONE, QUOTED, LexiconAutomaton, Scanner,
                                   drop_toxic, score_toxicity)


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def test_automaton_equals_edit_distance():
    terms = ["abbab", "babaab", "aaaaa", "bab"]
    automaton = LexiconAutomaton(terms)
    for n in range(1, 8):
        for word in map("".join, itertools.product("abc", repeat=n)):
            near = any(within_one_edit(word, t) for t in terms if len(t) >= 5)
            assert automaton.match(word) == (EXACT if word in terms else MISSPELLED if near else None), word


def test_quotation_is_not_abuse():
    scanner = Scanner(["grobian"], ["schuft"])   # made-up lexicon
    assert scanner.evidence("You Grobian!") == EXACT
    assert scanner.evidence("du schuftiger kerl") == EXACT
    assert scanner.evidence("you gro8ian") == MISSPELLED
    assert scanner.evidence('he wrote "you grobian" to them') == QUOTED
    assert scanner.evidence(None) == scanner.evidence("") == scanner.evidence("grob") == NONE


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts; toxic ones hold one of three invented terms."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice("aeioutrn") for _ in range(rng.randrange(3, 7))) for _ in range(40)]
        toxic = int(i % 5 == 0)
        if toxic:
            words[rng.randrange(40)] = rng.choice(["grobian", "schmock", "lumpazi"])
        docs.append((i, " ".join(words), "x"))
        labels.append((i, toxic if i % 7 else None))
    docs += [(1000, None, None), (1001, "", None), (None, "grobian", None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, toxic string"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_documents_are_told_apart(tables):
    rows = score_toxicity(*tables).collect()
    assert len(rows) == 903
    for r in rows:
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
            assert r.predicted == int(r.doc_id < 900 and r.doc_id % 5 == 0) and 0 <= r.score <= 1


def test_clean_documents_stay(tables):
    docs, labels = tables
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == 722


def test_empty_tables(tables):
    docs, labels = tables
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0
