"""PII detection and redaction tests. All names, numbers, addresses and credentials are fake."""

import itertools
import random
import re

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, get_physical_plan
from tillstream.llm import pii

REDACTION_CASES = {
    "Write to jo.doe@mail.example.com today": "Write to [EMAIL] today",
    "😀 card 4111 1111 1111 1111, \ufeffip 10.0.0.1\ufeff": "😀 card [CARD], \ufeffip [IP]\ufeff",
    "Call +1 (555) 555-0100 or (212) 555-0123.": "Call [PHONE] or [LOCAL_PHONE].",
    "Dear Mrs Quon Xavi, meet John Smith.": "Dear Mrs [NAME], meet [NAME].",
    "I live at 12 Mill Lane, SSN 123-45-6789": "I live at [STREET_ADDRESS], SSN [NATIONAL_ID]",
    "Born on 1990-02-03.": "Born on [BIRTH_DATE].",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[CREDENTIAL]"',
    "from me@10.0.0.1.example.org now": "from [EMAIL] now",
}
PII_FREE_TEXTS = [
    "The General Public License, released 2007-06-29 in New York.",
    "Order 123-45-6789 came in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9.",
    "Neither 10.0.0.256 nor 4111 1111 1111 1112 nor +1 23 is valid.",
    "Anna Anna read 3 Little Pigs by the Blue River.",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


UNAMBIGUOUS_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii(
        documents(
            spark, enumerate([*REDACTION_CASES, *PII_FREE_TEXTS, *EDGE_CASE_TEXTS] * 30)
        )
    )


def test_em_distinguishes_random_labeler_from_reliable_labelers():
    true_reliabilities = np.array([0.95, 0.95, 0.9, 0.5])
    votes = np.array(list(itertools.product([1, -1], repeat=4)))
    pos_likelihood, neg_likelihood = (
        np.where(votes == y, true_reliabilities, 1 - true_reliabilities).prod(axis=1)
        for y in (1, -1)
    )
    estimates, posteriors = pii.estimate_reliabilities(
        votes, 1e6 * (0.3 * pos_likelihood + 0.7 * neg_likelihood), 200
    )
    assert estimates == pytest.approx(true_reliabilities, abs=0.005)
    assert ((posteriors > 0.5) == (0.3 * pos_likelihood > 0.7 * neg_likelihood)).all()


def test_unambiguous_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "255",
        "0256",
        "1.2",
        "😀",
        "\n",
        "00",
    ]
    fragments += ["4111111111111111", "+44 20 7946 0958", "10.0.0.1", "1" * 30]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(400)]
    texts.append(" é ".join(f"10.0.{n % 300}.1" for n in range(3000)))
    spans_df = pii.find_pii(
        documents(spark, enumerate(texts), ["spans", "kind"]), model
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(spans_df))
    for doc_id, spans in spans_df.collect():
        expected = sorted(
            (match.start(), rule_index, match.end(), kind)
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                UNAMBIGUOUS_PII_RULES.items()
            )
            for match in re.finditer(pattern, texts[doc_id])
            if is_valid(match[0])
        )
        unambiguous_spans = [
            (span.start, span.end, span.kind) for span in spans if span.certain
        ]
        assert unambiguous_spans == [
            (start, end, kind) for start, _, end, kind in expected
        ]


def test_redacts_pii_and_preserves_other_text(spark, model):
    pathological_texts = [
        "@ " + unit * 100_000 for unit in ("a", "1", "1 ", "a-", "Ab")
    ]
    expected = REDACTION_CASES | {
        text: text for text in [*PII_FREE_TEXTS, *EDGE_CASE_TEXTS, *pathological_texts]
    }
    expected["1." * 100_000] = "[IP]." * 25_000
    rows = [*enumerate(expected), *[(None, next(iter(REDACTION_CASES)))] * 2]
    redacted_df = pii.redact_pii(documents(spark, rows, ["spans"]), model)
    assert_same_rows(
        redacted_df, [(doc_id, expected[text], "extra") for doc_id, text in rows]
    )


def test_redacts_name_at_any_position_in_capitalised_phrase(spark, model):
    expected = {
        "Contact John Smith today": "[NAME] today",
        "ask Mary Jane Watson.": "ask [NAME].",
        "ask Mary Jane McDonald.": "ask [NAME].",
        "John Smith And Mary Jones met": "[NAME] met",
        "The John Smith we met": "[NAME] we met",
        "John Smith Sales/Support": "[NAME] Sales/Support",
        "Please Ask Mrs Quon Ode Xavi.": "Please Ask Mrs [NAME].",
        "Ab " * 100_001 + "John Smith.": "[NAME].",
    }
    expected |= {
        text: text for text in ["Anna Anna Anna", "The Johnson Act", "New John Street"]
    }
    redacted_df = pii.redact_pii(documents(spark, enumerate(expected)), model)
    assert_same_rows(redacted_df, list(enumerate(expected.values())))


def test_fit_on_empty_input_uses_prior_reliabilities(spark):
    model = pii.fit_pii(documents(spark, []))
    assert list(model.reliabilities.values()) == pytest.approx(
        [pii.PRIOR_RELIABILITY] * 6
    )
    assert pii.find_pii(documents(spark, []), model).collect() == []
