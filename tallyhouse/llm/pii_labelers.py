"""Pattern recognizers for PII candidates, and the weak labelers that vote on them.

Patterns use possessive quantifiers and only match from the start of a run of their characters,
so they run in linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers: common given names, street suffixes, top-level domains, calling codes, and
# capitalised words that indicate a title or institution rather than a person.
GIVEN_NAMES = """Ahmed Alice Amanda Ana Andrea Andrew Anna Anne Anthony Antonio Barbara Bob Brian
    Carlos Carmen Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima
    Francisco George Hans Helen Isabel James Jane Javier Jean Jennifer Jessica John Jorge José
    Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Luis Manuel Margaret Maria María Marie
    Mark Martin Mary Matthew Michael Michel Miguel Mohammed Nancy Nicolas Olivia Patricia Paul
    Pedro Peter Pierre Priya Richard Robert Sandra Sarah Sophie Stefan Steven Susan Thomas Wei
    William Wolfgang"""
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
DOMAINS = (
    "au br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us"
)
CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 90 91"
COMMON_WORDS = """Agreement Airport And Avenue Bank Church City College Company County Foundation
    Hospital Inc Institute License Ltd Museum National Of Policy Prize Public Road School States
    Street The United University Version"""

# Context cues: words that precede a person's name, and words that precede a non-PII number.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NON_PII_CUES = (
    "build invoice isbn order release section serial sku ticket tracking version"
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _context_cue_pattern(words: str) -> str:
    """Build a regex for text that ends with one of `words` followed by at most two more words."""
    return rf"(?iuU)\b{_any_of(words)}\b(?:[^\w\n]++\w++){{0,2}}\W*+$"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_digits(value)).between(13, 19), passes_luhn).otherwise(False)


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex whose leftmost, non-overlapping matches are PII candidates, with rules to label them.

    `sign` is a cheaper prefilter regex: only texts that match it are searched. Valid matches of a
    `base` recognizer are always PII, regardless of the labelers' votes. `layout` (format) and
    `listed` (gazetteer) are regexes applied to the match, and `cue` is applied to the preceding
    text. A `vague` match is weak evidence unless `listed` or `cue` also matches.
    """

    name: str
    kind: str
    pattern: str
    sign: str = "[0-9]"
    base: bool = False
    vague: bool = False
    valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    listed: str | None = None
    cue: str | None = None


_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]++"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++"
_EMAIL_CUE = _context_cue_pattern("contact correo courriel email mail mailto write")
_PHONE_CUE = _context_cue_pattern(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

RECOGNIZERS = (
    PatternRecognizer(
        "email",
        "email",
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}(?:\.{_HOST})++",
        sign="@",
        base=True,
        layout=r"\.[A-Za-z]{2,}+$",
        listed=rf"(?i)\.{_any_of(DOMAINS)}$",
        cue=_EMAIL_CUE,
    ),
    PatternRecognizer(
        "ip",
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        base=True,
        valid=_is_ip,
        layout=r"^[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
        cue=_context_cue_pattern("address client host ip server"),
    ),
    PatternRecognizer(
        "card",
        "card",
        "[0-9](?:[ -]?[0-9]){12,}+",
        base=True,
        valid=_is_card,
        layout="^[0-9]{4}(?:[ -][0-9]{4}){3}$",
        listed="^(?:3[47]|4|5[1-5]|6011|65)",
        cue=_context_cue_pattern(
            "amex card carte karte kreditkarte mastercard tarjeta visa"
        ),
    ),
    PatternRecognizer(
        "international phone",
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        base=True,
        valid=lambda value: length(_digits(value)).between(9, 15),
        layout=r"^\+[0-9]{1,3}[ (-]",
        listed=rf"^\+{_any_of(CALLING_CODES)}",
        cue=_PHONE_CUE,
    ),
    PatternRecognizer(
        "spelled-out email",
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?{_HOST}(?:(?: ?[\[(]dot[\])] ?|\.){_HOST})++",
        sign=r"[\[(]at[\])]",
        listed=rf"(?i)\b{_any_of(DOMAINS)}$",
        cue=_EMAIL_CUE,
        vague=True,
    ),
    PatternRecognizer(
        "local phone",
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])",
        vague=True,
        layout=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-",
        cue=_PHONE_CUE,
    ),
    PatternRecognizer(
        "social security number",
        "national_id",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cue=_context_cue_pattern("security ssn taxpayer"),
    ),
    PatternRecognizer(
        "date of birth",
        "birth_date",
        "(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        vague=True,
        cue=_context_cue_pattern(
            "birth birthday born dob geboren nacida nacido naissance"
        ),
    ),
    PatternRecognizer(
        "street address",
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}",
        vague=True,
        listed=rf" {_any_of(STREET_WORDS)}\b",
        cue=_context_cue_pattern("address adresse dirección lives resides wohnt"),
    ),
    PatternRecognizer(
        "full name",
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(f'{TITLES} Call Contact Dear Hello Hi')} )"
        rf"{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{1,2}}",
        sign=" ",
        vague=True,
        listed=rf"(?:^| ){_any_of(GIVEN_NAMES)} ",
        cue=rf"(?U)\b(?:{_any_of(TITLES)}\.?|[Nn]ame is|[Nn]ame:|[Ss]igned by) $",
    ),
)


class Labeler(NamedTuple):
    """A weak labeler that either casts its `vote` or abstains. `trust` is its prior accuracy."""

    name: str
    vote: int
    trust: float


LABELERS = (
    Labeler("regex: passes its check", +1, 0.9),
    Labeler("regex: fails its check", -1, 0.9),
    Labeler("regex: usual layout", +1, 0.8),
    Labeler("regex: repeats itself", -1, 0.95),
    Labeler("gazetteer: listed", +1, 0.85),
    Labeler("gazetteer: common word", -1, 0.9),
    Labeler("context: personal cue", +1, 0.92),
    Labeler("context: impersonal cue", -1, 0.92),
    Labeler("context: inside a longer token", -1, 0.92),
    Labeler("context: nothing in favour", -1, 0.85),
)
# Span features that no labeler votes on. The classifier learns their weights.
TRAITS = ("starts a sentence", "follows a colon", "ends a clause", "is long")


def passes_check(recognizer_id: Column, value: Column) -> Column:
    """Return whether a match passes its recognizer's validator, or null if there is none."""
    return _dispatch_by_recognizer(
        recognizer_id, lambda rec: rec.valid and rec.valid(value)
    )


def evidence_bitmask(
    recognizer_id: Column,
    value: Column,
    is_valid: Column,
    before: Column,
    after: Column,
) -> Column:
    """Encode a match's evidence as a bitmask: one bit per entry in `LABELERS`, then in `TRAITS`."""

    def matches(text: Column, field: str) -> Column:
        matched = _dispatch_by_recognizer(
            recognizer_id, lambda rec: vars(rec)[field] and text.rlike(vars(rec)[field])
        )
        return coalesce(matched, lit(False))

    has_layout = matches(value, "layout")
    has_cue = matches(before, "cue")
    is_listed = matches(value, "listed") & coalesce(is_valid, lit(True))
    is_vague = recognizer_id.isin([i for i, rec in enumerate(RECOGNIZERS) if rec.vague])
    conditions = {
        "regex: passes its check": is_valid,
        "regex: fails its check": ~is_valid,
        "regex: usual layout": has_layout,
        "regex: repeats itself": value.rlike(
            r"(?<!\S)(\p{L}++) \1(?!\S)|^\D*+(\d)(?:\2|\D)++$"
        ),
        "gazetteer: listed": is_listed,
        "gazetteer: common word": value.rlike(
            rf"^(?:\D* )?{_any_of(COMMON_WORDS)}(?: |$)"
        ),
        "context: personal cue": has_cue,
        "context: impersonal cue": before.rlike(_context_cue_pattern(NON_PII_CUES)),
        "context: inside a longer token": before.rlike(r"[\w/]\z|\d[.-]\z")
        | after.rlike(r"^\w"),
        "context: nothing in favour": is_vague & ~(has_layout | is_listed | has_cue),
        "starts a sentence": before.rlike(r"(?:^|[.!?] |\n)\z"),
        "follows a colon": before.rlike(r": ?\z"),
        "ends a clause": after.rlike(r"^(?:[.,;\n]|\z)"),
        "is long": length(value) > 16,
    }
    names = [*(labeler.name for labeler in LABELERS), *TRAITS]
    return sum(
        when(conditions[name], 1 << bit).otherwise(0) for bit, name in enumerate(names)
    )


def _dispatch_by_recognizer(
    recognizer_id: Column, build_expr: Callable[[PatternRecognizer], Column | None]
) -> Column:
    exprs = {i: build_expr(rec) for i, rec in enumerate(RECOGNIZERS)}
    return coalesce(
        *(
            when(recognizer_id == i, expr)
            for i, expr in exprs.items()
            if expr is not None
        )
    )
