"""PII types, their candidate patterns, and the labeling functions that vote on candidates.

Every pattern uses possessive quantifiers or a lookbehind to keep matching linear in text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

Test = Callable[[Column], Column]

# Gazetteers: common given names, capitalised words that are not names, street types, top-level
# domains, and well-known access token prefixes.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Fatima François Hans Isabel James Jane Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mary Michael
    Michel Mohammed Monika Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
"""
NAME_STOPWORDS = """
    Airport And Avenue City College Commons Company County Das Der Die El Foundation General
    Hospital Inc La Las Le Les License Los Ltd National New Public Road School Street The This
    United University
"""
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Terrace Way"
)
TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk"
TOKEN_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb-"

# Context words indicating that the following number or code is not PII.
NON_PII_CUES = (
    "build checksum commit hash invoice isbn md5 order serial sha sha256 sku version"
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _matches(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, digit: acc + digit)
    return when(_has_digit_count(12, 19)(value), checksum % 10 == 0).otherwise(False)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. ``needs`` is a cheap
    prefilter that every text with a candidate passes. ``valid`` checks a candidate's format, and
    ``known`` looks it up in a gazetteer; ``cues`` are context words that typically precede it. For
    a ``certain`` type, a candidate is reported if and only if its format is valid.
    """

    name: str
    pattern: str
    cues: str
    needs: Test | None = None
    valid: Test | None = None
    known: Test | None = None
    certain: bool = False


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_TITLE_WORDS = "dear dr frau herr madame miss monsieur mr mrs ms prof señor señora"
_TITLE = rf"(?iu:{_any_of(_TITLE_WORDS)})"
_NAME_WORD = rf"(?:{_CAPITALISED})++"
# Match a full sequence of capitalised words. A title within it starts a new name. A final word
# attached to other text is excluded so that it cannot trigger a negative vote on the rest.
_NEXT_WORD = rf" (?!{_TITLE} {_NAME_WORD} {_NAME_WORD}){_NAME_WORD}"
_FULL_NAME = rf"(?!{_TITLE} ){_NAME_WORD}{_NEXT_WORD}(?:{_NEXT_WORD}(?![\p{{L}}/]))*+"

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email mail write",
        needs=lambda text: text.contains("@"),
        valid=lambda value: lit(True),
        known=_matches(rf"(?i)\.{_any_of(TOP_LEVEL_DOMAINS)}$"),
        certain=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip server",
        valid=_matches(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"),
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte karte mastercard tarjeta visa",
        valid=_is_card_number,
        known=_matches(r"^(?:4|5[1-5]|3[47]|6011)[0-9 -]{11,22}$"),
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        valid=_has_digit_count(9, 15),
        known=_matches(r"^\+(?:1|33|34|44|49)"),
        certain=True,
    ),
    PiiType(
        "local_phone",
        r"(?=[(0-9])(?<![+0-9][ .-]?)(?<![\w(])"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        valid=_matches(r"^\(?[2-9][0-9]{2}\D+[2-9]"),
    ),
    PiiType(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        cues="security ssn taxpayer",
        valid=_matches(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    PiiType(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    PiiType(
        "street_address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,3}}+",
        cues="address adresse dirección live lives living resides wohnt",
        known=_matches(rf" {_any_of(STREET_TYPES)}\b"),
    ),
    PiiType(
        "credential",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        cues="apikey bearer key passwd password secret token",
        known=_matches(f"^{_any_of(TOKEN_PREFIXES)}"),
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}}){_FULL_NAME}",
        cues=f"{_TITLE_WORDS} name named signed",
        needs=lambda text: lit(True),
        known=_matches(f"(?:^| ){_any_of(GIVEN_NAMES)}(?: |$)"),
    ),
)


def _vote(says_yes: Column | None = None, says_no: Column | None = None) -> Column:
    vote = lit(0)
    for condition, value in ((says_yes, 1), (says_no, -1)):
        if condition is not None:
            vote = when(condition, value).otherwise(vote)
    return vote


def _follows_cue(before: Column, cues: str) -> Column:
    """Check whether a cue precedes the candidate, with at most one short word in between."""
    return before.rlike(
        rf"(?iu)(?<!\p{{L}}){_any_of(cues)}(?:\W{{1,3}}\p{{L}}{{1,6}})?\W{{1,5}}\z"
    )


def _is_common_phrase(phrase: Column) -> Column:
    """Check whether a phrase contains a stopword and no given name followed by a surname."""
    stopword = rf"\b{_any_of(NAME_STOPWORDS)}\b"
    return phrase.rlike(stopword) & ~phrase.rlike(
        f"(?:^| ){_any_of(GIVEN_NAMES)} (?!{stopword})"
    )


# Each labeler takes the PII type, the candidate, and the text before and after it. It returns 1
# for PII, -1 for non-PII, or 0 to abstain.
LABELERS: dict[str, Callable[[PiiType, Column, Column, Column], Column]] = {
    "regex_format": lambda pii_type, value, before, after: (
        when(pii_type.valid(value), 1).otherwise(-1) if pii_type.valid else _vote()
    ),
    "regex_placeholder": lambda pii_type, value, before, after: _vote(
        says_no=value.rlike(r"^(?:(\S++)(?: \1)++|\W*+(\w)(?:\W|\2)*+)$")
    ),
    "gazetteer_known": lambda pii_type, value, before, after: _vote(
        pii_type.known and pii_type.known(value)
    ),
    "gazetteer_common": lambda pii_type, value, before, after: _vote(
        says_no=_is_common_phrase(value) if pii_type.name == "name" else None
    ),
    "context_cue": lambda pii_type, value, before, after: _vote(
        _follows_cue(before, pii_type.cues), _follows_cue(before, NON_PII_CUES)
    ),
    "context_boundary": lambda pii_type, value, before, after: _vote(
        says_no=before.rlike(r"[\p{L}/]\z") | after.rlike(r"^[\p{L}/]")
    ),
}
