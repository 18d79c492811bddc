"""The word-wise encoder against the tokenizers library, on texts made up for the test."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.bpe import TextEncoder, read_model

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PARTS = ["The", "word", "École", "straße", "don't", "'ll", "'tis", " ", "  ", "\n", "\t", "\r\n", ".", ", ", "12", "x7",
         "<|endoftext|>", "é", "日本", "😀", " ", "\x1c", "ª", "«", "İ", "--", "'", "ʼ", "̀", "Σ", "Ⱥb", "ɎȾ", "", "\x00"]


@pytest.fixture(scope="module")
def encoders():
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in FILES]
    return [(TextEncoder(read_model(p)), Tokenizer.from_file(p)) for p in paths]


@settings(max_examples=1500, deadline=None)
@given(text=st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=30)))
def test_same_ids_as_library(encoders, text):
    for ours, library in encoders:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours(text), "<u4").tolist() == expected
