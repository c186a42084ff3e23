"""Tests that byte-level tokenization matches character-level regular expressions."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wardledger.llm.corpus import iter_text_slices
from wardledger.llm.words import SPLIT_AT_PUNCTUATION, SPLIT_AT_SPACE, TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text("aAbZ09 \t\n\x0b\x00\x1c.-_éÉ \U0001f600", max_size=40)
)


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (SPLIT_AT_SPACE, r"[^\x20\x09-\x0D]+"),
        (SPLIT_AT_PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["space", "punctuation"],
)
@given(TEXTS)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(rule, pattern, texts):
    expected = [
        re.findall(pattern, (text or "").encode().lower().decode()) for text in texts
    ]
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()), rule)
    tokens = [token.decode() for token in tokenized.spelled().to_pylist()]
    assert tokenized.counts.tolist() == [len(matches) for matches in expected]
    assert tokens == sum(expected, [])
    assert (
        len(set(tokens))
        == len(set(tokenized.hashes))
        == len(set(zip(tokens, tokenized.hashes)))
    )


@given(TEXTS, st.integers(1, 50))
def test_slices_cover_each_text_exactly_once(texts, size):
    slices = iter_text_slices(pa.array(texts, pa.string()), size)
    assert [text for text_slice in slices for text in texts[text_slice]] == texts
