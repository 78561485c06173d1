import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickloom.llm.token_store import VOCABULARY, read_token_ids, store_layout, write_token_store
from tickloom.session import run_dir


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.mark.parametrize("n", [0, 5, 300])
def test_store_gives_back_what_the_tokenizer_makes(spark, vocabulary, n):
    rng = random.Random(n)
    odd = [None, "", " a  b\n", "<|endoftext|>", "é" * 5000]
    texts = [rng.choice(odd) if rng.random() < 0.2 else
             " ".join(rng.choice(["the", "of,", "zürich.", "x1", "日本"]) for _ in range(rng.randrange(80)))
             for _ in range(n)]
    path = run_dir(spark, "test-store")
    docs = spark.createDataFrame([(7 * i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int")
    write_token_store(docs.repartition(3), path, vocabulary, block_bytes=2000)

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    start, expected, ids = 0, [], {}
    for i, text in enumerate(texts):
        ids[7 * i] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((7 * i, start, len(ids[7 * i]), zlib.crc32(np.array(ids[7 * i], "<u4").tobytes())))
        start += len(ids[7 * i])
    assert sorted(map(tuple, store_layout(spark, path).collect())) == expected

    some = [7 * i for i in range(0, n, 40)]
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_ids(spark, path, some).collect()}
    assert found == {i: ids[i] for i in some}
