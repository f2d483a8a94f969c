"""Predefined queries, each applying one operator to a full table in its intended configuration.

A *corpus* is a directory with ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
Where DuckDB can express a query, ``<NAME>_SQL`` is a reference implementation not meant to scale.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillstream.llm import (
    hamming,
    jaccard,
    neighbour_graph,
    packing,
    pii,
    quality,
    sentence_pieces,
    token_matrices,
    toxicity,
)
from tillstream.llm.learning import is_held_out
from tillstream.llm.pii_labelers import PII_TYPES
from tillstream.scratch import new_scratch_path

# Vocabulary files in $TOKENIZER_DIR and their end-of-document token ids.
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 50256
PIECE_MODEL = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 4096
NEIGHBOURS = 20
QUERY_SPACING = 20


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def read_training_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, corpus, "labels").where(~is_held_out())


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    documents = read_table(spark, corpus, "documents")
    chunks = packing.chunk_documents(
        documents, WORD_TOKENIZER, WORD_END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.assign_chunks_to_sequences(chunk_metadata, SEQUENCE_TOKENS)


def similar_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's cluster and link count at 90% word-trigram Jaccard similarity."""
    documents = read_table(spark, corpus, "documents")
    return jaccard.cluster_near_duplicates(
        documents, width=3, threshold=0.9, count_links=True
    )


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_sort(list_distinct(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2)) IF len(w) > 0]
    )) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(
              translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
              '[^\x20\x09-\x0D]+') AS w
          FROM documents)),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY ALL HAVING 100 * count(*) >= 90 * (max(a.size + b.size) - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS copy_of,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id AND other <> links.doc_id)
           AS n_links
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY 1) USING (doc_id)"""


def sentence_piece_ids(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return sentence_pieces.encode_documents(
        read_table(spark, corpus, "documents"), PIECE_MODEL
    )


def packed_token_matrices(spark: SparkSession, corpus: str) -> DataFrame:
    """Write packed token matrices to a new shared scratch directory and read their rows back."""
    documents = read_table(spark, corpus, "documents")
    path = new_scratch_path(spark)
    token_matrices.write_token_matrices(
        documents, path, BYTE_TOKENIZER, BYTE_END_ID, SEQUENCE_TOKENS
    )
    return token_matrices.read_sequences(spark, path)


def nearest_sign_codes(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the exact nearest neighbours of every twentieth id by sign-code Hamming distance."""
    codes = hamming.compute_sign_codes(read_table(spark, corpus, "embeddings"))
    return hamming.find_nearest_codes(codes, codes.where(_is_query()), NEIGHBOURS)


NEAREST_SIGN_CODES_SQL = f"""
WITH codes AS (
    SELECT vec_id, array_to_string([(x > 0)::INT FOR x IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    AND len([x FOR x IN embedding IF x <> 0]) > 0),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, bit_count(xor(q.code, c.code))::INT AS distance
    FROM codes q JOIN codes c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_SPACING} = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
       vec_id, distance
FROM pairs QUALIFY rank <= {NEIGHBOURS}"""


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the approximate nearest neighbours of every twentieth id by maximum inner product."""
    embeddings = read_table(spark, corpus, "embeddings")
    graph = neighbour_graph.build_graph(embeddings, NEIGHBOURS)
    return neighbour_graph.search_graph(
        graph, embeddings.where(_is_query()), NEIGHBOURS
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being high quality; train without held-out labels."""
    documents = read_table(spark, corpus, "documents")
    model = quality.fit_quality(documents, read_training_labels(spark, corpus))
    return _score_documents(documents, model.score("text"), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being toxic; train without held-out labels."""
    documents = read_table(spark, corpus, "documents")
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, corpus))
    return _score_documents(documents, model.score("text"), toxicity.THRESHOLD)


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the ``certain`` spans."""

    def serialize(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(type_name: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == type_name)).cast(
            "long"
        )

    documents = read_table(spark, corpus, "documents")
    return pii.find_pii(documents, pii.fit_pii(documents)).select(
        "doc_id",
        *(count_spans(t.name).alias(f"n_{t.name}") for t in PII_TYPES if t.certain),
        sha2(serialize(F.filter("spans", lambda s: s["certain"])), 256).alias(
            "base_sha256"
        ),
        serialize(col("spans")).alias("spans"),
    )


def _is_query() -> Column:
    return col("vec_id") % QUERY_SPACING == 0


def _score_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
