import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickloom.llm import collocations
from tickloom.llm.collocations import CountAutomaton, added_up, mine_collocations

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, min_count, max_phrases):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= min_count]
        inside = {(p[i:i + n], f[p]) for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1)}
        found = []
        for p in frequent:
            if (p, f[p]) not in inside:
                score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, text.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, text, left, right) in enumerate(sorted(found)[:max_phrases], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["The", "of", "été", "a", "B", "x-1", "new", "york", "city", "日本", "in"]
    fixed = ["New York City", "in the  city of", "a\tb a b a b", "x-1 of été"]
    texts = [None, "", " ", ". , !", "one"]
    for _ in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randrange(40))]
        texts.append("".join(p + rng.choice([" ", " ", " ", ", ", "\n", " \t"]) for p in parts))
    return [(i, t, rng.choice(["en", "en", "fr", None])) for i, t in enumerate(texts + texts[:20])]


def test_equals_counting_everything(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, n int").repartition(5)
    for min_count, most in ((20, 30), (3, 100000)):
        found = mine_collocations(docs, min_count, max_phrases=most).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, min_count, most)


def test_many_small_shards_add_up(rows, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_PHRASES", 100)
    batch = pa.RecordBatch.from_arrays([pa.array([lang or "und" for *_, lang in rows]), pa.array([t for _, t, _ in rows])],
                                       names=["lang", "text"])
    everything = np.full(1 << collocations.FILTER_BITS - 3, 255, np.uint8)
    shards = list(collocations._shards((batch.slice(i, 5) for i in range(0, len(rows), 5)), everything, 2, 2, 4))
    found = pa.Table.from_batches(collocations._united(iter(shards), 2, 1))
    pairs = sum(max(0, len(re.findall(r"[^\x20\x09]+", piece)) - 1) for _, text, _ in rows
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""))
    assert len(shards) > 20 and sum(found["a"].to_pylist()) == pairs
    assert len(set(map(tuple, found["phrase"].to_pylist()))) == len(found)


def test_automaton_gives_back_its_phrases_and_shares_endings():
    rng = np.random.default_rng(2)
    phrases = rng.integers(1, 6, (4000, 4)).astype(np.uint64)
    phrases[np.arange(4) >= rng.integers(1, 5, 4000)[:, None]] = 0
    phrases, counts = added_up(phrases, np.ones(4000, np.int64))
    automaton = CountAutomaton.of_sorted(phrases, counts)
    found = added_up(*automaton.phrases(4))
    assert (found[0] == phrases).all() and (found[1] == counts).all()
    alike = CountAutomaton.of_sorted(phrases, np.ones(len(phrases), np.int64))
    assert len(alike.counts) < len(automaton.counts) < len(phrases)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
