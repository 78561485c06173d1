import hashlib
import random
import re

import pytest

from tickloom.llm.personal_data import KINDS, find_personal_data, personal_data

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return spans


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up addresses and numbers between odd characters."""
    rng = random.Random(8)
    parts = ["a.b@c.de", "@x.y", "a@b", "a@b.c+d@e.f-g", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.04", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "1111111111111117", "+1 (555) 010-2345", "+12", "++49.30.1234567", "é🙂", "word", "12", "-", " ", "\n", "."]
    texts = [None, "", *["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(12))) for _ in range(300)]]
    path = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, "a@b.cd", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, key int").write.parquet(f"{path}/documents.parquet")
    return path, texts


def test_known_formats(spark, folder):
    path, texts = folder
    rows = personal_data(spark, path).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        spans = expected("a@b.cd" if r.doc_id is None else texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), texts[r.doc_id or 0]
        assert r.spans.split(",")[:len(spans)] == (spans or [""])[:len(spans)]
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in spans) for k in KINDS]


def test_contexts_reveal_unknown_identifiers(spark):
    rows = [(i, f"text {i} contact: user{i}@mail.example and the {i}00000 more") for i in range(12)]
    rows += [(100 + i, f"then contact: ZX-{i}99887 or the end") for i in range(3)] + [(200, "number 1234567 is free")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("kind = 'other'")
    assert sorted(r.value for r in found.collect()) == ["ZX-099887", "ZX-199887", "ZX-299887"]


def test_found_identifiers_reveal_further_ones(spark):
    """Invented member numbers: six follow a trusted word and another one, which two new numbers follow too."""
    rows = [(i, f"text {i} contact: user{i}@mail.example and the {i}00000 more") for i in range(20)]
    rows += [(100 + i, f"then contact: ZX-{i}99887 or the end") for i in range(6)]
    rows += [(200 + i, f"our member ZX-{i}99887 came") for i in range(8)] + [(300, "the number 1234567 is free")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("kind = 'other'")
    assert sorted((r.doc_id, r.value) for r in found.collect()) == \
        [(100 + i, f"ZX-{i}99887") for i in range(6)] + [(200 + i, f"ZX-{i}99887") for i in range(8)]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
