import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, vocabulary
from tests.support import assert_same_rows, max_partition_fraction
from tillstream.llm import packing

TOKENIZER = "word_bpe_49k.json"
END = 2
CAPACITY = 128


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_load_matches_best_subset_sum(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in packing.plan_bin_packing(Counter(lengths), 30):
        *others, longest = sorted(remaining.elements())
        subset_sums = (
            longest + sum(c)
            for n in range(len(others) + 1)
            for c in combinations(others, n)
        )
        assert sum(pattern.elements()) == max(
            total for total in subset_sums if total <= 30
        )
        for _ in range(num_bins):
            assert pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**12) for length in range(1, 513)}
    assert len(list(packing.plan_bin_packing(histogram, 512))) < 3 * 512


def test_packs_every_token_once_with_low_padding_overhead(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 5000),
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = documents(spark, rows, ["length", "offset", "ids", "_lane"])
    packed_df = packing.pack_documents(docs, TOKENIZER, END, CAPACITY)

    tokenizer = Tokenizer.from_file(vocabulary(TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [END], "<u4"
        )
        for start in range(0, len(ids), CAPACITY):
            chunk = ids[start : start + CAPACITY]
            expected.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)

    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append(chunk)
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) * CAPACITY < 1.02 * sum(chunk.length for chunk in chunks)
    for sequence_id, doc_ids, n_tokens, ids in packing.assemble_sequences(
        packed_df, CAPACITY
    ).collect():
        seq_chunks = sequences[sequence_id]
        assert [0, *accumulate(c.length for c in seq_chunks)] == [
            *(c.offset for c in seq_chunks),
            n_tokens,
        ]
        padded_length = n_tokens if n_tokens.bit_count() == 1 else CAPACITY
        assert ids == b"".join(chunk.ids for chunk in seq_chunks).ljust(
            4 * padded_length, b"\0"
        )
        assert n_tokens <= CAPACITY and doc_ids == [
            chunk.doc_id for chunk in seq_chunks
        ]


def test_equal_length_chunks_are_assigned_deterministically_without_skew(
    spark, setting
):
    setting("spark.sql.adaptive.enabled", False)
    chunks_df = spark.range(3000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), lit(32).alias("length")
    )
    packed_df = packing.assign_chunks_to_sequences(chunks_df, CAPACITY)
    assert max_partition_fraction(packed_df) < 0.2
    assert_same_rows(
        packing.assign_chunks_to_sequences(chunks_df.repartition(3), CAPACITY),
        packed_df,
    )
    with pytest.raises(ValueError, match="length from 1 to 31"):
        packing.assign_chunks_to_sequences(chunks_df, 31)


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER, END).collect() == []
