import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tickloom.llm.bpe import (StreamDecoder, Transducer, decode_documents, encode_documents,
                              load_ranks, rank_file)
from tickloom.llm.pieces import PATTERN

# Texts made up to meet every alternative of the split pattern.
ODD = [None, "", " ", "\n", "  a", "a  ", "a \n b", "it's I'LL  we've '' 's", "x\x1c y \x85z", "\xa0 a", "né  ñandú ß",
       "日本語のテキスト 한국어", "🙂🙂 a🙂", "12 345,678.90 %%", "a" * 3000, "ab" * 2000 + " ", "\t\tfor i in x:\n\t\t\tpass\n",
       "<|endoftext|> <|endoftext|>", "a\u200d b \ufeff", "--- === ___ ...", "\x00\x01"]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(rank_file()), special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrstuvwxyzéè 0123.,'\n\t AEIOUst"
    return ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(200))) for _ in range(400)]


def test_transducer_equals_merging(reference):
    rng = random.Random(1)
    transducer = Transducer(load_ranks(rank_file()), table_bytes=1 << 20)
    tokens = [reference.decode_single_token_bytes(i) for i in range(reference.n_vocab)]
    for _ in range(20000):
        word = b"".join(rng.choice(tokens) for _ in range(rng.randrange(1, 5)))[:rng.randrange(1, 40)]
        assert transducer.encode(word) == reference._core_bpe.encode_single_piece(word)


def test_documents_encode_as_the_library_does_and_decode_back(spark, reference, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_documents(encode_documents(docs, rank_file()), rank_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference.encode_ordinary(texts[row.doc_id] or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.n_tokens == len(expected) and row.text == (texts[row.doc_id] or "")


def test_characters_may_span_parts(reference):
    tokens = [reference.decode_single_token_bytes(i) for i in range(reference.n_vocab)]
    decoder = StreamDecoder(tokens)
    ids = reference.encode_ordinary("日本語 🙂 é")
    assert "".join(decoder.feed([i]) for i in ids) + decoder.feed([], final=True) == "日本語 🙂 é"


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), rank_file()).count() == 0
