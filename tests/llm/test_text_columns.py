import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickloom.llm import text_columns
from tickloom.llm.text_columns import ColumnEncoder
from tickloom.llm.token_store import VOCABULARY

PARTS = [*"  \n\t\r\x0b\x1c\x1f\x85\x00\x7f''''sretdmlv..,!<|>019abZ", " ", " ", "　", " ", " ",
         "é", "«", "—", "日", "ж", "²", "١", "́", "😀", "'re", "'ll", "<|endoftext|>", " the", "Ġ", "Ċ"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.mark.parametrize("cache_bytes", [0, 1 << 26])
def test_ids_equal_those_of_whole_texts(vocabulary, monkeypatch, cache_bytes):
    monkeypatch.setattr(text_columns, "GROUP_BYTES", 20_000)
    rng = random.Random(cache_bytes)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(14))) if rng.random() > 0.05 else None
             for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    expected = [np.array(e.ids, "<u4").tobytes()
                for e in tokenizer.encode_batch([t or "" for t in texts[3:]], add_special_tokens=False)]
    assert list(ColumnEncoder(vocabulary, cache_bytes)(pa.array(texts)[3:])) == expected


def test_a_piece_is_encoded_once_while_it_is_remembered(vocabulary, monkeypatch):
    encoder, met = ColumnEncoder(vocabulary), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda pieces: met.extend(pieces) or encode(pieces))
    for text in ("the ending, the end.", "of the end, (the ending)"):
        list(encoder(pa.array([text, text])))
    assert sorted(met) == sorted([b"the", b" ending", b",", b" the", b" end", b".", b"of", b" (", b")"])
