"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import pii, queries
from tallyhouse.llm.label_model import estimate_reliabilities, fit_logistic, logistic
from tallyhouse.llm.pii import find_pii, fit_span_model, redact_pii
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_no_python_udfs,
    make_documents_df,
)
from tests.support import values


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_rules(spark):
    fragments = [
        *" .-+@()\n😀é07",
        "a@b.c",
        "x_",
        "4111111111111111",
        "1.2.3.4",
        "256",
        "+49 3012",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    spans_by_doc = dict(find_pii(make_documents_df(spark, texts)).collect())
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.base
        ] == find_reference_spans(text), text


REDACTIONS = {
    "Write to ann@example.org or 10.0.0.1.": "Write to <EMAIL> or <IP>.",
    "😀 +1 (487) 555-7209 é 4111 1111 1111 1111": "😀 <PHONE> é <CARD>",
    "4111111111111111@example.org!": "<EMAIL>!",
    "Try (487) 555-7209, or call 187 155 7209": "Try <PHONE>, or call <PHONE>",
    "Mail ann [at] example [dot] org now": "Mail <EMAIL> now",
    "Contact Mary Quill and Dr. Zork Blarg": "Contact <NAME> and Dr. <NAME>",
    "SSN 123-45-6789, born on 1980-02-03": "SSN <NATIONAL_ID>, born on <BIRTH_DATE>",
    "She moved to 12 Old Mill Road today": "She moved to <ADDRESS> today",
    "my card 4111-1111-1111-1112": "my card <CARD>",
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "Released on 1980-02-03 in 12 Easy Steps, as The The The and Anna Anna said.",
    "Order 487-555-7209 and 9807915762804491 came to 300.1.1.1 at James Street.",
    "The sizes are 100 200 3000.",
]


def test_classifier_adds_spans_and_leaves_pii_free_text_unchanged(spark):
    docs_df = make_documents_df(spark, [*REDACTIONS, *PII_FREE_TEXTS])
    assert [text for _, text in values(redact_pii(docs_df))] == [
        *REDACTIONS.values(),
        *PII_FREE_TEXTS,
    ]
    spans_by_doc = dict(find_pii(docs_df).collect())
    assert [span[:4] for span in spans_by_doc[1]] == [
        ("card", 22, 41, True),
        ("phone", 2, 19, True),
    ]
    assert [span[:4] for span in spans_by_doc[4]] == [("email", 5, 31, False)]


def test_unreliable_labeling_function_is_downweighted(spark):
    model = fit_span_model(make_documents_df(spark, ["serial x487-555-7209"] * 200))
    assert model.reliabilities["local phone"]["regex: usual layout"] < 0.6
    single_doc_df = make_documents_df(spark, ["see 487-555-7209"])
    assert values(redact_pii(single_doc_df)) == [(0, "see <PHONE>")]
    assert values(redact_pii(single_doc_df, model=model)) == values(single_doc_df)


def test_accuracies_and_weights_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.8, 0.65, 0.9])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    accuracy_draws, coverage_draws = rng.random((2, 40_000, 4))
    votes = np.where(accuracy_draws < accuracy, true_labels, -true_labels) * (
        coverage_draws < 0.7
    )
    noisy_feature = (true_labels > 0) ^ (rng.random(true_labels.shape) < 0.1)
    patterns, counts = np.unique(
        np.hstack([votes, noisy_feature]), axis=0, return_counts=True
    )
    estimate, soft_labels = estimate_reliabilities(
        patterns[:, :4], counts, np.full(4, 0.7)
    )
    assert estimate == pytest.approx(accuracy, abs=0.02)
    features = np.column_stack([patterns[:, 4], np.ones(len(patterns))])
    weights = fit_logistic(features, soft_labels, counts, np.zeros(2))
    assert logistic(weights.sum()) > 0.75 and logistic(weights[1]) < 0.25


def test_handles_edge_case_rows(spark):
    email = "a@example.org"
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1." * 3 + "9" * 300_000,
        "Ab " * 20_000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, email),
        (3, email),
        (3, f"to {email}"),
        (4, f"é {email}" * 20_000),
    ]
    rows += [(5, "a@b" + ".c" * 100_000), *enumerate(long_texts, 6), (None, email)]
    expected = [None, "", "<EMAIL>", "<EMAIL>", "to <EMAIL>", "é <EMAIL>" * 20_000]
    expected += ["<EMAIL>", *long_texts, "<EMAIL>"]
    docs_df = make_documents_df(spark, rows, clashing=True)
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert values(redacted_df) == [
        (n, text, *CONFLICTING_COLUMNS) for (n, _), text in zip(rows, expected)
    ]
    span_starts_df = find_pii(
        make_documents_df(spark, rows[:5], clashing=True)
    ).selectExpr("doc_id", "spans.start")
    assert values(span_starts_df) == [(1, []), (2, []), (3, [0]), (3, [0]), (3, [3])]


def test_handles_empty_input_and_extracts_candidates_without_python_udfs(spark):
    docs_df = make_documents_df(spark, [])
    assert find_pii(docs_df).count() == redact_pii(docs_df).count() == 0
    assert_no_python_udfs(
        pii._extract_candidates(
            spark.range(9).selectExpr("id", "string(id) text"), "id", "text"
        )
    )


def test_sample_documents_match_reference_rules(spark, corpus_dir, corpus_texts):
    rows = queries.pii_spans(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        spans = find_reference_spans(corpus_texts[row.doc_id])
        span_strings = [f"{pii_type}:{start}:{end}" for pii_type, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)
