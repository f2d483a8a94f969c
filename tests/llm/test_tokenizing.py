import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    vocabulary,
    generate_words,
)
from tillstream.llm.tokenizing import CachedWordEncoder, load_tokenizer

TEXTS = st.lists(
    st.text("ab'sS1. \n\t\r\u00a0\u2003é\u0301Σя世", max_size=30), max_size=5
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    definition = Path(vocabulary(request.param)).read_bytes()
    return load_tokenizer(definition), Tokenizer.from_buffer(definition)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


@settings(max_examples=300)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    assert_same_ids(*both, texts)


def test_edge_cases_match_full_text_encoding(both):
    assert_same_ids(*both, EDGE_CASE_TEXTS[1:])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("#")
    assert_same_ids(
        load_tokenizer(tokenizer.to_str().encode()), tokenizer, EDGE_CASE_TEXTS[1:]
    )


def test_cache_eviction_bounds_size_and_preserves_encoding():
    encoder = CachedWordEncoder(lambda words: [w.encode() for w in words], b" ", 900)
    rng = random.Random(1)
    for _ in range(20):
        text = f"{generate_prose(rng, 10)} {''.join(generate_words(rng, 100))}"
        assert bytes(encoder.encode(pa.array([text])).values.tolist()) == text.encode()
        assert len(encoder._ids.values) <= 900 / 4 + len(text)
