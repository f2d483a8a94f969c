"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the ``documents``
schema. ``sf_dir`` is the corpus directory, from which the two classifiers read their labels.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from tillstream.llm import jaccard, packing, pii, quality, queries, toxicity
from tillstream.scratch import store
from tillstream.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and filter out low-quality documents."""
    model = quality.fit_quality(docs, queries.read_training_labels(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the grammar-based toxicity classifier and filter out toxic documents."""
    model = toxicity.fit_toxicity(docs, queries.read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute ``n_chars`` if present."""
    redacted_df = pii.redact_pii(docs, pii.fit_pii(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return redacted_df.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and sequence position."""
    chunks_df = packing.pack_documents(
        docs, queries.WORD_TOKENIZER, queries.WORD_END_ID, queries.SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to shared storage as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    chunks_df = run(build_session("corpus pipeline"), args.corpus)
    packing.assemble_sequences(chunks_df, queries.SEQUENCE_TOKENS).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
