"""Naive Bayes classifier that predicts a product's category from the words in its name.

The model is a table of counts by word and category, so the vocabulary can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tillstream.analytics.quality import most_frequent_categories
from tillstream.analytics.sales import PRODUCT
from tillstream.models.behaviour import is_held_out
from tillstream.operators.lookup import Lookup
from tillstream.operators.ranking import top_k
from tillstream.scratch import checkpoint

# Pseudocount added to each word, distributed across categories in proportion to their priors.
_SMOOTHING = 1.0


def predict_categories(purchases: DataFrame) -> DataFrame:
    """Predict categories for unlabelled products, and for the holdout set for evaluation."""
    products = checkpoint(
        most_frequent_categories(purchases).select(
            PRODUCT, col("main_category").alias("known_category")
        )
    )
    needs_prediction = is_held_out(col(PRODUCT)) | col("known_category").isNull()
    return classify(
        products.where(~needs_prediction).toDF(PRODUCT, "category"),
        products.where(needs_prediction),
    )


def classify(training: DataFrame, products: DataFrame) -> DataFrame:
    """Train on names labelled with a ``category`` and add ``predicted_category`` to distinct products.

    Names with only out-of-vocabulary words fall back to the most frequent category.
    """
    category_sizes = training.groupBy("category").agg(count("*").alias("size"))
    prior = col("size") / training.select(count("*")).scalar()
    word_scores = (
        training.select("category", _explode_words())
        .groupBy("word", "category")
        .count()
        .join(category_sizes, "category")
        .select(
            "word",
            "category",
            log(prior).alias("log_prior"),
            log1p(col("count") / (_SMOOTHING * prior)).alias("log_ratio"),
        )
    )
    best_categories = (
        Lookup(word_scores)
        .join(products.select(PRODUCT, _explode_words()), ["word"])
        .groupBy(PRODUCT, "category")
        .agg(F.round(F.max("log_prior") + F.sum("log_ratio"), 9).alias("score"))
        .groupBy(PRODUCT)
        .agg(
            F.min(struct(-col("score"), "category"))["category"].alias(
                "predicted_category"
            )
        )
    )
    fallback_category = (
        top_k(category_sizes, "size", "category", 1).select("category").scalar()
    )
    predicted = products.join(best_categories, PRODUCT, "left")
    return predicted.withColumn(
        "predicted_category", coalesce("predicted_category", fallback_category)
    )


def _explode_words() -> Column:
    words = regexp_extract_all(lower(PRODUCT), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")
