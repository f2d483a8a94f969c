import functools
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, vocabulary
from tests.support import assert_same_rows
from tillstream.llm.sentence_pieces import (
    AhoCorasickAutomaton,
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)

MODEL = "piece_bpe_32k.model"
# Protobuf overrides appended to a model file to select unigram mode or remove extra whitespace.
AS_UNIGRAM = b"\x12\x02\x18\x01"
TRIMMING = b"\x1a\x02\x20\x01"


@functools.cache
def both(suffix: bytes = b"") -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    model_proto = Path(vocabulary(MODEL)).read_bytes() + suffix
    return SentencePieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(max_examples=100)
@given(st.sets(st.text("ab", min_size=1, max_size=4)), st.text("abc", max_size=15))
def test_output_links_yield_all_pieces_ending_at_each_position(pieces, text):
    automaton = AhoCorasickAutomaton({piece: piece for piece in pieces})
    state = 0
    for end, character in enumerate(text, 1):
        match = state = automaton.step(state, character)
        matched_pieces = set()
        while match:
            matched_pieces.add(automaton.piece[match])
            match = automaton.output[match]
        assert matched_pieces - {None} == {
            piece for piece in pieces if text[:end].endswith(piece)
        }


@settings(max_examples=500)
@given(st.text("theinrs=-.;1  \n\r\téя世😀𝒳", max_size=40))
def test_bpe_encoding_matches_sentencepiece_and_round_trips(text):
    codec, reference = both()
    ids = codec.encode(pa.array([text]))
    assert ids.values.tolist() == reference.encode(text)
    assert codec.decode(ids).to_pylist() == [text]


@settings(max_examples=100)
@given(st.text("theinrs", min_size=1, max_size=10))
def test_unigram_model_returns_highest_scoring_segmentation(word):
    codec, reference = both(AS_UNIGRAM)

    def best_score(text):
        splits = (
            (reference.piece_to_id(text[:n]), text[n:]) for n in range(1, len(text) + 1)
        )
        return max(
            (reference.get_score(i) + best_score(tail) for i, tail in splits if i),
            default=0,
        )

    assert sum(map(reference.get_score, codec.segment(word))) == pytest.approx(
        best_score(word)
    )


@pytest.mark.parametrize("variant", [AS_UNIGRAM, TRIMMING])
def test_model_variants_match_sentencepiece(variant):
    codec, reference = both(variant)
    text = "Unbelievable tokenizers,\nnonstandard 😀 𝒳 spelling. "
    assert codec.encode(pa.array([text])).values.tolist() == reference.encode(text)
    assert reference.encode(text) != both()[1].encode(text)


def test_documents_round_trip_through_token_ids(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(random.Random(1), 20_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    metaspace_row = (99, "a▁b")
    encoded_df = encode_documents(
        documents(spark, [*rows, metaspace_row], ["ids", "n_tokens"]), MODEL
    )
    *actual, metaspace_result = encoded_df.collect()
    expected = [(doc_id, both()[1].encode(text or "")) for doc_id, text in rows]
    assert actual == [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    assert metaspace_result.round_trip
    expected_texts = [(doc_id, text or "") for doc_id, text in [*rows, metaspace_row]]
    assert_same_rows(decode_documents(encoded_df, MODEL), expected_texts)


def test_decode_handles_null_special_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 264, 2]),
        (4, [264, None, 10**6]),
        (5, [3 + 0xFF]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), MODEL
    )
    assert_same_rows(
        decoded_df, [(1, ""), (2, ""), (3, "a"), (4, "a ⁇  ⁇ "), (5, "\ufffd")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_documents(encode_documents(documents(spark, []), MODEL), MODEL).collect()
        == []
    )
