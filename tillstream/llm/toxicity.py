"""Score document toxicity by matching clauses against a weighted grammar.

The grammar is defined in ``abuse_grammar``. Training on labelled documents learns additional
insults, in any language, and calibrates clause scores into a probability. Scoring is a single pass
over the texts, with no shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    substring,
    when,
)

from tillstream.llm.abuse_grammar import GRAMMAR, SEED_WORDS, Symbol, Transducer
from tillstream.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    map_text,
    split_text_batches,
)
from tillstream.llm.learning import (
    MAX_EXAMPLES,
    collect_matrix,
    fit_logistic,
    sample_labelled_examples,
    sigmoid,
)
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import Words, mix_hashes
from tillstream.scratch import workspace

THRESHOLD = 0.7

# The intercept, then weights for the logarithms of a text's total, max and average clause score.
PRIOR_WEIGHTS = (-5.5, 2.0, 1.5, 3.0)

# Priors for learning insults: the expected number in a corpus, and the fraction of their
# occurrences that are in toxic documents.
_EXPECTED_INSULTS = 200
_INSULT_PRECISION = 0.9
_MIN_WEIGHT = 0.1
_STEM_LENGTHS = range(4, 8)
_SMOOTHING_WORDS = 50

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
_IS_CLAUSE_END_BYTE = np.isin(np.arange(256), list(b".!?;\n"))


class ClauseScorer:
    """Scores clauses with a compiled grammar and a lexicon of seed words and weighted insults.

    An insult that ends in ``*`` is a stem, and matches any longer word with that prefix.
    """

    def __init__(self, insults: Mapping[str, float], grammar: Transducer = GRAMMAR):
        # If several entries match a word, the first takes precedence.
        lexicon = {}
        for symbol, words in SEED_WORDS.items():
            lexicon |= dict.fromkeys(words.split(), (symbol, 1.0))
        for word in sorted(insults, key=insults.get, reverse=True):
            lexicon.setdefault(word, (Symbol.INSULT, insults[word]))
        self._words = pa.array(list(lexicon))
        self._stem_lengths = {len(word) - 1 for word in insults if word.endswith("*")}
        # Append a fallback entry for out-of-vocabulary words.
        self._symbols, self._strengths = map(
            np.array, zip(*lexicon.values(), (Symbol.OTHER, 1.0))
        )
        self._successors, self._weights = grammar.compile()

    def clauses(self, texts: pa.Array) -> "Clauses":
        """Run the grammar over each clause that contains an insult or a harm verb."""
        text_bytes = Ragged.of_bytes(texts)
        words = _split_alphanumeric_words(text_bytes)
        lowercase_vocab = pc.utf8_lower(words.vocabulary.cast(pa.string()))
        lexicon_indices = self._entries(lowercase_vocab)[words.codes.values]

        boundaries = np.searchsorted(
            words.starts, np.flatnonzero(_IS_CLAUSE_END_BYTE[text_bytes.values])
        )
        all_clauses = Ragged(
            lexicon_indices, np.union1d(boundaries, words.codes.offsets)
        )
        is_trigger = np.isin(self._symbols, (Symbol.INSULT, Symbol.HARM))
        candidate_indices = np.flatnonzero(
            all_clauses.count(is_trigger[lexicon_indices])
        )
        candidates = all_clauses.take(candidate_indices)

        symbols = self._symbols[candidates.values]
        transitions = self._successors.tolist()
        states = []
        for clause in Ragged(symbols, candidates.offsets):
            state = 0
            for symbol in clause.tolist():
                states.append(state)
                state = transitions[state][symbol]
        word_scores = (
            self._weights[np.array(states, int), symbols]
            * self._strengths[candidates.values]
        )

        first_word = all_clauses.offsets[candidate_indices]
        last_word = all_clauses.offsets[candidate_indices + 1] - 1
        last_word_length = pc.binary_length(words.vocabulary).to_numpy()[
            words.codes.values[last_word]
        ]
        return Clauses(
            documents=np.searchsorted(words.codes.offsets, first_word, "right") - 1,
            starts=words.starts[first_word],
            ends=words.starts[last_word] + last_word_length,
            scores=np.bincount(candidates.owners, word_scores, len(candidates)),
            n_words=words.codes.lengths,
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features in ``PRIOR_WEIGHTS`` order. The average is per 100 words."""
        clauses = self.clauses(texts)
        total_score, max_score = np.zeros((2, len(texts)))
        np.add.at(total_score, clauses.documents, clauses.scores)
        np.maximum.at(max_score, clauses.documents, clauses.scores)
        avg_score = 100 * total_score / (clauses.n_words + _SMOOTHING_WORDS)
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([total_score, max_score, avg_score])]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        matches = [pc.index_in(words, self._words)]
        lengths = pc.utf8_length(words)
        for length in self._stem_lengths:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            is_longer = pc.greater(lengths, length)
            matches.append(pc.if_else(is_longer, pc.index_in(stems, self._words), None))
        return pc.min_element_wise(*matches, len(self._words)).to_numpy()


@dataclass(frozen=True)
class Clauses:
    """A batch's scored clauses with their row indices and byte spans, plus word counts per text."""

    documents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights, and logistic regression weights for the clause score features."""

    insults: Mapping[str, float]
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Nulls are scored as empty strings."""
        scorer = ClauseScorer(self.insults)
        weights = np.array(self.weights)

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid((scorer.evidence(texts) * weights).sum(axis=1)))

        return map_text(text, predict, "double")

    def matched_clauses(self, documents: DataFrame) -> DataFrame:
        """Return each matched ``clause`` with its ``doc_id`` and ``weight``, to explain scores."""
        scorer = ClauseScorer(self.insults)

        def extract_clauses(batches: Batches) -> Iterator[list]:
            for batch in split_text_batches(batches):
                matches, data = (
                    scorer.clauses(batch["text"]),
                    Ragged.of_bytes(batch["text"]).values,
                )
                clauses = [
                    data[start:end].tobytes().decode()
                    for start, end in zip(matches.starts, matches.ends)
                ]
                yield [batch["doc_id"].take(matches.documents), clauses, matches.scores]

        schema = "doc_id long, clause string, weight double"
        return map_batches(
            select_id_and_text(documents), extract_clauses, schema
        ).where(col("weight") > 0)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic``, on at most ``max_examples`` labelled documents.

    The number of learned insults is not capped. Null labels, labels without a document and ids with
    conflicting labels are ignored. Unless both classes are present, the model falls back to the
    seed grammar and prior weights. A text with no matched clause, such as an empty one, gets the
    lowest score, and identical texts get identical scores. Only ``doc_id``, ``text`` and ``toxic``
    are read.
    """
    examples = sample_labelled_examples(documents, labels, "toxic", max_examples)
    insults = _learn_insults(examples)
    scorer = ClauseScorer(insults)

    def extract_features(batches: Batches) -> Iterator[list]:
        for batch in split_text_batches(batches):
            yield [
                *np.ascontiguousarray(scorer.evidence(batch["text"]).round(2).T),
                batch["label"],
            ]

    schema = "constant double, total double, highest double, average double, label int"
    features_df = map_batches(examples, extract_features, schema)
    matrix = collect_matrix(features_df.groupBy(features_df.columns).count())
    features = matrix[:, :-2]
    targets = matrix[:, -2]
    counts = matrix[:, -1]
    if len(set(targets)) < 2:
        return ToxicityModel({})
    weights = fit_logistic(features, targets, counts, np.array(PRIOR_WEIGHTS), pull=1.0)
    return ToxicityModel(insults, tuple(weights.tolist()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns."""
    return documents.where(model.score("text") < threshold)


def _split_alphanumeric_words(text_bytes: Ragged) -> Words:
    """Split into alphanumeric words. The only non-ASCII separators are U+0080-00BF, U+2000-203F."""
    data = text_bytes.values
    word_mask = _IS_WORD_BYTE[data]
    latin1 = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] == 0x80]
    word_mask[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = False
    return Words.where(text_bytes, word_mask)


def _extract_word_contexts(batches: Batches) -> Iterator[list]:
    """Yield each document's distinct words, with the document's label and a context hash.

    A context is the word's two neighbours at its first occurrence in a document. Counting contexts
    instead of documents stops duplicates and shared passages from inflating a word's significance.
    """
    for batch in split_text_batches(batches):
        words = _split_alphanumeric_words(Ragged.of_bytes(pc.utf8_lower(batch["text"])))
        codes, hashes = words.codes, words.hashes().values
        prev_hashes = np.append(np.uint64(0), hashes)
        next_hashes = np.append(hashes, np.uint64(0))
        prev_hashes[codes.offsets] = next_hashes[codes.offsets] = 0
        contexts = mix_hashes(
            mix_hashes(mix_hashes(prev_hashes[:-1]) + hashes) + next_hashes[1:]
        )

        doc_indices = codes.owners
        vocab_size = len(words.vocabulary)
        _, first_indices = np.unique(
            doc_indices * vocab_size + codes.values, return_index=True
        )
        doc_words = words.vocabulary.cast(pa.string()).take(codes.values[first_indices])
        yield [
            doc_words,
            batch["label"].take(doc_indices[first_indices]),
            contexts[first_indices].view(np.int64),
        ]


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's distinct contexts in ``clean`` and in ``toxic`` documents."""
    contexts = map_batches(
        examples, _extract_word_contexts, "word string, label int, context long"
    )
    clean, toxic = (count_if(col("label") == label) for label in (0, 1))
    return (
        contexts.distinct()
        .groupBy("word")
        .agg(clean.alias("clean"), toxic.alias("toxic"))
    )


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return likely insults with their posterior probability, tested against the base rate."""
    with workspace(examples.sparkSession) as materialize:
        counts = materialize(_count_word_contexts(examples))
        n_words, n_clean, n_toxic = counts.agg(
            count("*"), F.sum("clean"), F.sum("toxic")
        ).first()
        if not n_clean or not n_toxic:
            return {}
        base_rate = round(n_toxic / (n_clean + n_toxic), 9)
        precision = base_rate + _INSULT_PRECISION * (1 - base_rate)
        log_odds = (
            math.log(min(0.01, _EXPECTED_INSULTS / n_words))
            + col("toxic") * math.log(precision / base_rate)
            + col("clean") * math.log(1 - _INSULT_PRECISION)
        )
        # A frequent word can get high odds from only a weak association, so its toxic rate must
        # also be closer to the expected insult precision than to the base rate.
        toxic_rate = col("toxic") / (col("clean") + col("toxic"))
        candidates = counts.union(_aggregate_stem_counts(counts)).where(
            toxic_rate >= (base_rate + precision) / 2
        )
        scored = candidates.select(
            "word", F.round(1 / (1 + exp(-log_odds)), 6).alias("weight")
        )
        insults = scored.where(col("weight") >= _MIN_WEIGHT)
        return dict(sorted(insults.collect()))


def _aggregate_stem_counts(counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem, so a small labelled set generalizes to unseen word forms.

    Each distinct word counts once, so one frequent insult cannot flag every word with its prefix.
    """
    word = col("word")
    total_count = col("clean") + col("toxic")
    stems = (
        when(F.length(word) > length, concat(substring(word, 1, length), lit("*")))
        for length in _STEM_LENGTHS
    )
    normalized_counts = (
        F.sum(col(name) / total_count).alias(name) for name in ("clean", "toxic")
    )
    by_stem = counts.withColumn("word", explode(array_compact(array(*stems))))
    return by_stem.groupBy("word").agg(*normalized_counts)
