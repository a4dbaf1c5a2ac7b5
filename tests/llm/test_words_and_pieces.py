"""Words, their hashes and token ids agree with plain Python on texts of odd characters."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from policy_mart.llm import pieces, words

PARTS = st.sampled_from([" ", "  ", "\n", "\t", "'s", "a", "Word", " and", "é", "漢字", "\x85", "\xa0", "!!", "<|endoftext|>", "12", ".", ",", "\0", "🙂"])
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=12).map("".join), max_size=8)


@settings(max_examples=80, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_words_hashes_and_joined_text(texts, size):
    found = words.find_words(pa.array(texts, pa.string()), words.NOT_BLANK)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert words.joined(found, np.ones(len(found.starts), bool)).to_pylist() == [" ".join(row) for row in expected]
    flat = sum(expected, [])
    windows = [tuple(flat[at : at + size]) for at in range(len(flat) - size + 1)]
    hashes = words.hash_windows(words.hash_words(found), size).tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_piecewise_ids_are_those_of_whole_texts(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    got = [np.frombuffer(ids, dtype).tolist() for ids, dtype in pieces.encoded(pieces.read_tokenizer(path), texts)]
    assert got == [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
