import itertools
import random

from tickloom.llm.decontamination import (MASKS, MIN_SHARE, SHORTEST_ITEM, WINDOW_WORDS, drop_contaminated,
                                          find_benchmark_passages)


def test_changed_passages_are_found_and_clean_texts_stay(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "to"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefg") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (12, 14, 30, 60)]
    docs, dirty = [], set()
    for i in range(200):
        text = [word() for _ in range(rng.randrange(10, 80))]
        if i % 4 == 0:
            passage = list(items[i // 4 % 4])[:40]
            for k in range(rng.randrange(6), len(passage), 9):
                passage[k] = "changed"
            text[5:5] = [w.title() + "," for w in passage]
            dirty.add((i, i // 4 % 4))
        docs.append((i, " ".join(text), i))
    docs += [(900, None, 0), (901, "", 0), (None, " ".join(items[3]), 0), (0, docs[0][1], 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(
        [(i, " ".join(w), None) for i, w in enumerate(items)] + [(7, None, None), (8, "the of", None), (0, " ".join(items[0]), None)],
        "item_id long, text string, doc_id long")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == dirty and len(found) == len(dirty)
    assert all(r.start == 5 for r in found)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 153
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_every_accepted_change_leaves_a_seed():
    for n in range(SHORTEST_ITEM, WINDOW_WORDS + 1):
        for changed in map(set, itertools.combinations(range(n), int(n * (1 - MIN_SHARE)))):
            assert any(not any(bit == "1" and at + i in changed for i, bit in enumerate(mask))
                       for mask in MASKS for at in range(n - len(mask) + 1)), (n, changed)


def test_equals_comparing_every_alignment(spark):
    rng = random.Random(6)
    items = {i: [rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randrange(5, 30))] for i in range(12)}
    docs = {}
    for d in range(150):
        words = [rng.choice("abcdefghijklmnopqrst") for _ in range(rng.randrange(25))]
        part = list(rng.choice(items))
        for _ in range(rng.randrange(7)):
            part[rng.randrange(len(part))] = "x"
        docs[d] = words + part[rng.randrange(4):] + words[:3]
    expected = set()
    for (d, text), (i, item) in itertools.product(docs.items(), items.items()):
        width = min(len(item), WINDOW_WORDS)
        for start in range(-len(item), len(text)):
            equal = [0 <= start + k < len(text) and text[start + k] == w for k, w in enumerate(item)]
            if len(item) >= SHORTEST_ITEM and max(sum(equal[k:k + width]) for k in range(len(item) - width + 1)) >= MIN_SHARE * width:
                expected.add((d, i))
    frames = [spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{name} long, text string")
              for name, rows in (("doc_id", docs), ("item_id", items))]
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(*frames).collect()} == expected


def test_text_without_spaces(spark):
    passage = "\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3088\u3044\u306e\u3067\u6563\u6b69\u306b\u884c\u304d\u307e\u3059"
    docs = spark.createDataFrame([(1, f"\u524d\u7f6e\u304d{passage}\u3002"), (2, "\u5225\u306e\u6587\u7ae0\u3067\u3059")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()] == [(1, 5)]
