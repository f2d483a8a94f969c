import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, vocabulary
from tillstream.llm import token_matrices

TOKENIZER = "byte_bpe_50k.json"
END = 50256
CAPACITY = 100


@settings(max_examples=200)
@given(st.lists(st.integers(1, 37), max_size=40))
def test_best_fit_decreasing_matches_linear_scan(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 37), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    bins = token_matrices.best_fit_decreasing(np.array(lengths, int), 37)
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        loads
    )
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))


def test_written_matrices_contain_all_documents(spark, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(1)
    path = f"{tmp_path}/matrices"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 4000),
        *(generate_prose(rng, rng.randint(1, 40)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs = documents(spark, rows, ["input_ids", "n_tokens"])
    token_matrices.write_token_matrices(
        docs, path, TOKENIZER, END, CAPACITY, shard_tokens=3000
    )

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(vocabulary(TOKENIZER))
    segments_df = token_matrices.segments(token_matrices.read_sequences(spark, path))
    for doc_id, start, ids in segments_df.orderBy("start").collect():
        assert start % CAPACITY == 0
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u2").tolist()
    expected = defaultdict(str)
    for doc_id, text in rows:
        expected[doc_id] += f"{text or ''}<|endoftext|>"
    assert {
        doc_id: tokenizer.decode(ids, False) for doc_id, ids in ids_by_doc.items()
    } == expected

    output_table = pq.read_table(path)
    ids, positions = (
        token_matrices.as_matrix(output_table, c) for c in ("input_ids", "position_ids")
    )
    assert ids.shape == (len(output_table["sequence_id"].unique()), CAPACITY)
    assert output_table["n_tokens"].to_numpy().sum() > 0.95 * ids.size
    for row, bounds in enumerate(output_table["cu_seqlens"].to_pylist()):
        expected_positions = [
            i for start, end in pairwise(bounds) for i in range(end - start)
        ]
        assert positions[row].tolist() == expected_positions + [0] * (
            CAPACITY - bounds[-1]
        )
        assert (ids[row, bounds[-1] :] == END).all()


def test_large_ids_use_32_bits_and_existing_output_raises(spark, tmp_path):
    docs = documents(spark, [(1, None)])
    path = f"{tmp_path}/matrices"
    token_matrices.write_token_matrices(docs, path, TOKENIZER, 70_000, capacity=2)
    assert token_matrices.as_matrix(pq.read_table(path), "input_ids").tolist() == [
        [70_000] * 2
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        token_matrices.write_token_matrices(docs, path, TOKENIZER, END)


def test_empty_input_writes_no_sequences(spark, tmp_path):
    token_matrices.write_token_matrices(
        documents(spark, []), f"{tmp_path}/none", TOKENIZER, END
    )
    assert token_matrices.read_sequences(spark, f"{tmp_path}/none").collect() == []
