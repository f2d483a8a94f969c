"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows
from tillstream.llm import abuse_grammar, toxicity
from tillstream.llm.abuse_grammar import ATTACKS, GRAMMAR, Symbol

SUCCESSORS, WEIGHTS = GRAMMAR.compile()
SYNTHETIC_INSULTS = ["grobnik", "snärk", "wuzzock"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def fit_model(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity(df.drop("toxic"), df.drop("text"))


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([symbol for symbol in Symbol if symbol not in ATTACKS]))
)
def test_compiled_grammar_matches_sequential_transducers(clause):
    symbols = list(clause)
    weights = [1.0] * len(clause)
    for name in ("insults", "threats", "targets", "negations", "reported_speech"):
        transducer = getattr(abuse_grammar, name)()
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.step(state, symbol)
            weights[i] *= weight
    state = total = 0
    for symbol in clause:
        state, total = SUCCESSORS[state, symbol], total + WEIGHTS[state, symbol]
    assert total == pytest.approx(
        sum(w for s, w in zip(symbols, weights) if s in ATTACKS)
    )


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("Take out the trash", 1.0),
        ("You are an IDIOT!", 2.5),
        ("“You’re a stupid idiot”", 2.5 + 2.5 * 1.5),
        ("You are not an idiot", 0.05),
        ("She said you are an idiot", 2.5 * 0.15),
        ("She said so. You are an idiot", 2.5),
        ("I'll kill you", 5.0),
        ("Ich werde dich töten", 5.0),
        ("I am not going to hurt you", 5.0 * 0.05),
        ("Kill the process", 0.0),
    ],
)
def test_clause_scores_follow_grammar_weights(text, weight):
    assert toxicity.ClauseScorer({}).clauses(
        pa.array([text])
    ).scores.sum() == pytest.approx(weight)


def test_learns_new_insults_without_bias_from_duplicate_documents(spark):
    rng = random.Random(1)

    def generate_text(is_toxic):
        words = generate_prose(rng, rng.randint(30, 200)).split(" ")
        for _ in range(3 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(SYNTHETIC_INSULTS))
        return " ".join(words)

    rows = [(n, generate_text(n % 5 == 0)) for n in range(500)]
    rows += [(n, "A harmless teapot is grobnik and snärk.") for n in range(-200, 0)]
    label_rows = [(n, int(n < 0 or n % 5 == 0)) for n in range(-200, 300)] + [
        (None, 1),
        (301, None),
    ]
    df = documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 1000)], ["label", "word"])
    model = toxicity.fit_toxicity(
        df, labels(spark, [*label_rows, (1000, 0), (1001, 1)])
    )

    assert {word for word, weight in model.insults.items() if weight > 0.99} == {
        *SYNTHETIC_INSULTS
    }
    assert "teapot" not in model.insults
    filtered_df = toxicity.drop_toxic(df.where("doc_id >= 300"), model)
    assert filtered_df.columns == df.columns
    expected_ids = [n for n in range(300, 500) if n % 5] + list(
        range(1000, 1000 + len(EDGE_CASE_TEXTS))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == expected_ids


@pytest.mark.parametrize("scale", [1, 10, 100])
def test_learns_fixed_precision_insult_across_training_set_sizes(spark, scale):
    samples = ([("grobnik", 1)] * 50 + [("grobnik", 0)] + [("teapot", 0)] * 500) * scale
    random.Random(1).shuffle(samples)
    rows = [(n, f"a{n} {word} b{n}", toxic) for n, (word, toxic) in enumerate(samples)]
    model = fit_model(spark, rows)
    assert model.insults["grobnik"] == 1.0
    filtered_df = toxicity.drop_toxic(
        documents(spark, [(1, "A grobnik too"), (2, "A teapot too")]), model
    )
    assert_same_rows(filtered_df, [(2, "A teapot too")])


def test_common_low_precision_word_is_not_learned_as_insult(spark):
    samples = [("grobnik", 1)] * 50 + [("shut", 1)] * 200 + [("shut", 0)] * 300
    samples += [("teapot", 0)] * 20_000
    rows = [(n, f"a{n} {word} b{n}", toxic) for n, (word, toxic) in enumerate(samples)]
    assert fit_model(spark, rows).insults.keys() & {"grobnik", "shut", "teapot"} == {
        "grobnik"
    }


def test_large_insult_lexicon_is_not_truncated(spark):
    rng = random.Random(1)
    insults = [f"x{n}" for n in range(21_000)] + ["снарк"]
    benign_words = [f"y{n}" for n in range(21_000)]
    samples = [(insults, 1)] * 10 + [(benign_words, 0)] * 20
    texts = [
        (" ".join(rng.sample(words, len(words))), toxic) for words, toxic in samples
    ]
    model = fit_model(spark, [(n, *row) for n, row in enumerate(texts)])
    assert not set(insults) - model.insults.keys()
    assert model.insults.keys().isdisjoint(benign_words)


def test_stem_matches_longer_words_except_seed_words():
    scorer = toxicity.ClauseScorer(
        {"snärk*": 0.5, "snärked": 0.2, "snärky": 0.9, "real*": 1.0}
    )
    clauses = scorer.clauses(
        pa.array(["snärk", "Snärks", "snärked", "snärky", "really"])
    )
    assert dict(zip(clauses.documents, clauses.scores)) == {1: 0.5, 2: 0.5, 3: 0.9}


def test_seed_grammar_scores_full_text_without_labels(spark):
    threat = "I will kill you, you worthless idiot"
    long_text = f"{generate_prose(random.Random(2), 50_000)} {threat}."
    rows = [
        (1, long_text),
        (2, "You are not an idiot."),
        (None, "You idiot"),
        (3, None),
        (3, None),
    ]
    df = documents(spark, rows)
    model = toxicity.fit_toxicity(df, labels(spark, []))
    flagged_df = df.select("doc_id", model.score() >= toxicity.THRESHOLD)
    assert_same_rows(
        flagged_df, [(1, True), (2, False), (None, True), (3, False), (3, False)]
    )
    clauses_df = model.matched_clauses(df).drop("weight")
    assert_same_rows(
        clauses_df, [(1, threat), (2, "You are not an idiot"), (None, "You idiot")]
    )


def test_empty_input_returns_no_documents(spark):
    model = toxicity.fit_toxicity(documents(spark, []), labels(spark, [(1, 1)]))
    assert toxicity.drop_toxic(documents(spark, []), model).collect() == []
