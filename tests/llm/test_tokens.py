from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatehouse.llm.tokens import TokenCounter, token_counts
from tests.llm.samples import ODD, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", "Hello, world!  It's a test\n\tof 123 tokens…", "a<|endoftext|>b <|startoftext|>", "ΟΔΟΣ İstanbul ǅ é ﬁ",
         "a\x1cb \x1f c\x85d e", "x" * 3000, "naïve café 12½ Ⅳ ٣", "don't we'll they're I'VE", "𝔘𝔫𝔦 👩‍👩‍👧 日本語 テスト", "ab" * 700,
         "\ua7cb \ua7dcx", "\u0b95\u208f", "e\u0301 \u0308a", "\u1c88B"]


@pytest.fixture(scope="module")
def both():
    return TokenCounter(Path(PATH).read_text(), remembered=50), Tokenizer.from_file(PATH)


@pytest.mark.parametrize("text", TEXTS)
def test_counts_equal_the_library(both, text):
    counter, library = both
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aeinorst '.,12\n", max_size=80)))
def test_any_text_counts_as_in_the_library(both, text):
    counter, library = both
    assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_odd_rows(spark):
    library = Tokenizer.from_file(PATH)
    df = documents(spark, ODD, clashing=True)
    got = token_counts(df, PATH, limit=5).collect()
    assert got[0].asDict().keys() == {"doc_id", "n_bytes", "n_tokens", "over_limit"}
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 5) for i, t, *_ in ODD]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts(df.limit(0), PATH).count() == 0
