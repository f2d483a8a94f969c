"""Test the pipeline on a synthetic corpus and the built-in queries on the sample tables."""

import random
import zlib

import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from tests.llm.support import documents, generate_prose, generate_words
from tests.support import assert_matches_sql, assert_same_rows
from tillstream import plans
from tillstream.llm import queries
from tillstream.llm.learning import is_held_out
from tillstream.scratch import store


def write_corpus(spark, corpus_dir, rows, labels):
    docs = documents(spark, rows, ["source", "score"]).withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = {n: generate_prose(rng, rng.randint(100, 200)) for n in range(150)} | {
        300: None,
        301: "",
    }
    low_quality = {n: " | ".join(generate_words(rng, 100)) for n in range(150, 180)}
    toxic = {
        n: f"{generate_prose(rng, 100)} You stupid idiot." for n in range(180, 210)
    }
    duplicates = {210: texts[0], 211: f"{texts[1]} More."}
    texts[2] += " Write to jo@example.com."
    rows = [*(texts | low_quality | toxic | duplicates).items(), (3, texts[3])]
    labels = [(n, int(n not in low_quality), int(n in toxic)) for n, _ in rows]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)

    docs = queries.read_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = store(stage(spark, docs, corpus_dir))
    ids = {
        name: {row.doc_id for row in df.collect()} for name, df in stage_outputs.items()
    }
    assert ids["quality"] == {*texts, *toxic, *duplicates}
    assert ids["toxicity"] == {*texts, *duplicates}
    assert ids["near_duplicates"] == ids["packing"] == set(texts)
    texts[2] = texts[2].replace("jo@example.com", "[EMAIL]")
    expected = [
        (n, t, "extra", "extra", None if t is None else len(t))
        for n, t in texts.items()
    ]
    assert_same_rows(stage_outputs["pii"], expected)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_similar_documents_returns_components_and_link_counts(spark, tmp_path):
    overlapping_texts = [
        " ".join(f"w{n}" for n in range(i, i + 100)) for i in (0, 0, 4, 8, 500)
    ]
    corpus_dir = write_corpus(spark, tmp_path, enumerate([*overlapping_texts, ""]), [])
    actual_df = queries.similar_documents(spark, corpus_dir).select(
        "doc_id", "component_id", "n_links"
    )
    assert_same_rows(
        actual_df, [(0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0), (5, 5, 0)]
    )


@pytest.mark.parametrize(
    "query", [queries.similar_documents, queries.nearest_sign_codes]
)
def test_queries_match_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), plans.get_reference_sql(query), sample)


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, sample, tmp_path, query, label, accuracy
):
    scores_df = store(query(spark, sample))
    labels_df = queries.read_table(spark, sample, "labels")
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(is_correct) >= accuracy * len(is_correct)

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_label = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), scores_df)
