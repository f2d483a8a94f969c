"""Detect and redact PII with weak supervision, using only built-in Spark functions.

Labeling functions vote on candidate spans (``pii_labelers``). Spark counts the distinct vote
patterns across the corpus; their number is bounded regardless of corpus size. From those counts,
expectation-maximisation estimates each labeler's reliability, as in Ratner et al., "Data
Programming" (2016). The posteriors train a logistic span classifier, which also uses PII type and
shape features. The classifier is a column expression, so detection and redaction need no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exp,
    flatten,
    get,
    greatest,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from tillstream.llm.batches import sanitize_text
from tillstream.llm.learning import collect_matrix, fit_logistic, sigmoid
from tillstream.llm.pii_labelers import PII_TYPES, LABELERS, PiiType

# Priors for the fraction of candidates that are PII and for each labeler's reliability. The
# reliability prior has a pseudo-count of ``_PRIOR_VOTES`` votes.
PRIOR_PII_RATE = 0.3
PRIOR_RELIABILITY = 0.9
_PRIOR_VOTES = 200

SHAPE_FEATURES = ("long", "quoted")
FEATURES = (
    "constant",
    *LABELERS,
    *SHAPE_FEATURES,
    *(pii_type.name for pii_type in PII_TYPES),
)

_CONTEXT_CHARS = 32
_SCAN_BLOCK = 128


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities and the span classifier's feature weights."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of the PII spans in a text, sorted by start and then ``PII_TYPES`` order.

        Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, the
        classifier's ``probability``, and a ``certain`` flag for spans accepted on format alone.
        Other spans need a probability of at least 0.5. Spans of different types may overlap. Null
        or empty text has no spans.
        """

        def classify_candidate(candidate: Column) -> Column:
            logit = lit([self.weights[t.name] for t in PII_TYPES])[candidate["kind"]]
            logit += self.weights["constant"]
            for name in (*LABELERS, *SHAPE_FEATURES):
                logit += candidate[name] * self.weights[name]
            is_certain = lit([t.certain for t in PII_TYPES])[candidate["kind"]]
            is_valid = candidate["regex_format"] == 1
            span = struct(
                candidate["start"].alias("start"),
                candidate["kind"].alias("order"),
                candidate["end"].alias("end"),
                lit([t.name for t in PII_TYPES])[candidate["kind"]].alias("kind"),
                (1 / (1 + exp(-logit))).alias("probability"),
                is_certain.alias("certain"),
            )
            return when(when(is_certain, is_valid).otherwise(logit >= 0), span)

        accepted = array_compact(transform(candidates(text), classify_candidate))
        return transform(sort_array(accepted), lambda span: span.dropFields("order"))


def fit_pii(documents: DataFrame, iterations: int = 200) -> PiiModel:
    """Fit the labeler reliabilities and the span classifier on the unlabelled ``text`` column.

    Duplicate rows each count, null texts have no candidates, and no other column is read.
    With no candidates, the model falls back to an equally weighted vote of the labelers.
    """
    candidates_df = documents.select(inline(candidates("text")))
    patterns = collect_matrix(
        candidates_df.groupBy(*LABELERS, *SHAPE_FEATURES, "kind").count()
    )
    votes = patterns[:, : len(LABELERS)]
    type_ids = patterns[:, -2]
    counts = patterns[:, -1]
    reliabilities, posteriors = estimate_reliabilities(votes, counts, iterations)

    features = np.column_stack(
        [
            np.ones(len(patterns)),
            patterns[:, :-2],
            np.eye(len(PII_TYPES))[type_ids.astype(int)],
        ]
    )
    prior = np.zeros(len(FEATURES))
    prior[: 1 + len(LABELERS)] = _logit(np.append(PRIOR_PII_RATE, reliabilities))
    weights = fit_logistic(features, posteriors, counts, prior, pull=1.0)
    return PiiModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(FEATURES, weights.tolist())),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's PII posterior using EM.

    Agreement requires at least two votes, so candidates with fewer do not affect the estimates.
    Reliability is floored at 0.5, so a labeler no better than chance is ignored, not inverted.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(iterations):
        posteriors = sigmoid(_logit(PRIOR_PII_RATE) + votes @ _logit(reliabilities))
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        reliabilities = np.maximum(
            (correct + _PRIOR_VOTES * PRIOR_RELIABILITY) / total_votes, 0.5
        )
    return reliabilities, sigmoid(
        _logit(PRIOR_PII_RATE) + votes @ _logit(reliabilities)
    )


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and null ids."""
    return documents.select("doc_id", model.spans("text").alias("spans"))


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its type, such as [EMAIL].

    All rows and columns are preserved. Overlapping spans are merged and take the first span's
    type. Text without spans, including null, is left unchanged.
    """
    return documents.withColumn("text", _let(model.spans("text"), _redact_spans))


def candidates(text: Column | str) -> Column:
    """Return an array of candidates of all PII types, with offsets, votes and shape features."""

    def extract_all(text: Column, has_digit: Column) -> Column:
        candidates_by_type = [
            when(t.needs(text) if t.needs else has_digit, _extract_candidates(t, text))
            for t in PII_TYPES
        ]
        return flatten(array_compact(array(*candidates_by_type)))

    return _let(
        sanitize_text(text),
        lambda text: _let(
            text.rlike("[0-9]"), lambda has_digit: extract_all(text, has_digit)
        ),
    )


def _extract_candidates(pii_type: PiiType, text: Column) -> Column:
    """Return one PII type's candidates, or null. Offsets are derived from match and gap lengths."""

    def to_struct(value: Column, end: Column, before: Column, after: Column) -> Column:
        return struct(
            lit(PII_TYPES.index(pii_type)).alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            *(
                vote(pii_type, value, before, after).alias(name)
                for name, vote in LABELERS.items()
            ),
            (F.length(value) >= 12).cast("int").alias("long"),
            after.isin('"', "'").cast("int").alias("quoted"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            _prefix_scan(lengths, lambda acc, length: acc + length),
            lambda end, i: _let(
                right(gaps[i], lit(_CONTEXT_CHARS)),
                lambda before: to_struct(
                    matches[i], end, before, left(gaps[i + 1], lit(1))
                ),
            ),
        )

    def build_candidates(matches: Column) -> Column:
        spans = _let(
            split(text, pii_type.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    return _let(regexp_extract_all(text, lit(pii_type.pattern), 0), build_candidates)


def _redact_spans(spans: Column) -> Column:
    """Redact ``spans`` from ``text``, slicing it as UTF-32 for constant-time offset lookups."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = utf32.substr(4 * start + 1, 4 * (end - start))
            # Prepend a space so the decoder does not treat a leading U+FEFF as a byte-order mark.
            padded = concat(lit(" ".encode("utf-32-be")), segment)
            return substr(decode(padded, "UTF-32"), lit(2))

        def replace_span(span: Column, i: Column) -> Column:
            cursor = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= cursor, concat(slice_text(cursor, span["start"]), tag)
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(F.length(utf32), 2))
        return concat(array_join(transform(spans, replace_span), ""), suffix)

    redacted = _let(
        encode(sanitize_text("text"), "UTF-32"),
        lambda utf32: _let(
            _prefix_scan(spans["end"], greatest), lambda ends: rebuild_text(utf32, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(col("text"))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over a non-empty array of non-negative integers.

    Appending copies the array, so a single scan would be quadratic. The array is scanned in blocks
    instead, each seeded with the aggregate of the preceding blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), item))

        return aggregate(items, array(initial), accumulate)

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda b: aggregate(b, lit(0), lambda x, y: combine(x, y))
        )
        return flatten(
            zip_with(
                blocks,
                F.slice(scan(totals, lit(0)), 1, size(blocks)),
                lambda block, initial: F.slice(scan(block, initial), 2, _SCAN_BLOCK),
            )
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    return _let(_let(values, split_into_blocks), scan_blocks)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), body)[0]


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
