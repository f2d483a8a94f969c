"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   words\n\n",
    "It's 12.5% - don't\ttell;\r\nÉmile's café",
    "ΣΑΣ ΣΑΣ привет мир 你好 世界 😀😀 e\u0301 \u0301x",
    "\ufeffmarked\u00a0 \u2003text\x00 <|endoftext|> end",
    "x" * 3000,
    "a" + " " * 37 + "b",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo za".split()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences containing ``num_words`` synthetic words in total."""
    words = generate_words(rng, num_words)
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame, with extra columns to test for name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return df.withColumns({name: lit("extra") for name in extra_columns})


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
