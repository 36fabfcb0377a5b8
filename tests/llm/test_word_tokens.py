"""Token ids from remembered words equal those of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sirocco.llm.word_tokens import word_tokenizer

PARTS = st.sampled_from([" ", "  ", "\n", "\t\n ", "\xa0", "　", "\x1c", "a", "Foo", "naïve", "don't", "'S", "'", "é",
                         "ł", "İ", "Σ", "ß", "µ", "²", "3", "x1", "_", ".", "...", "»,", "日本", "😀", "<|endoftext|>", "\x00"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=30)))
def test_same_ids_as_the_whole_text(name, text):
    words = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text), "<u4").tolist() == expected
