"""Encoding and decoding against the `tokenizers` library, whole texts and odd ones."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultlens.llm import byte_pairs


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def coder(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        return byte_pairs.BytePairCoder(file.read())


def _texts(seed, count):
    """Invented strings: words, runs of one character, marks and special tokens."""
    draw = random.Random(seed)
    for trial in range(count):
        if trial % 2:
            text = "".join(draw.choices("aabnst there in  \n\t\x1c\x85　.!'—é漢😀", k=draw.randint(0, 60)))
        else:
            text = draw.choice("ab 漢-=\n") * draw.randint(1, 700)
        yield text + "<|endoftext|>" * (trial % 3 == 0) + text[:5]


def test_ids_equal_the_library(coder, library):
    for text in _texts(1, 800):
        assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_slices_change_nothing(coder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE", 50)
    text = " ".join(_texts(2, 60)) + "  end of it "
    assert coder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert coder.decode(coder.encode(text)) == text


def test_any_ids_decode_like_the_library(coder, library):
    draw = np.random.default_rng(3)
    for _ in range(300):
        ids = draw.integers(0, library.get_vocab_size(), 30)
        assert coder.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_columns_of_a_table(spark, vocabulary, library):
    texts = [None, "", *_texts(4, 40), "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r["ids"] for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert byte_pairs.encode(docs.limit(0), vocabulary).count() == 0
