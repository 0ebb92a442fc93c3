"""All addresses, numbers and credentials in this file are synthetic test data."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plaudit.llm import queries
from plaudit.llm.kernels.boosting import BoostedTrees
from plaudit.llm.kernels.personal_spans import KINDS, strict_spans
from plaudit.llm.personal_data import fit_detector
from plaudit.llm.personal_examples import generate_synthetic_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    create_partitioned_df,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@.-+ (_é😀٣",
    "@b.c",
    "0",
    "1.2",
    ".255",
    ".256",
    "000000",
    "4111 1111",
    "+49",
]


def brute_force_pii_spans(text):
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_RULES.values())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans)


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert strict_spans(text) == brute_force_pii_spans(text)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(14).uniform(-1, 1, (4000, 3))
    labels = (features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)
    model = BoostedTrees.fit(features[:3000], labels[:3000])
    assert np.mean((model.margins(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_detector_meets_precision_and_recall_targets_on_unseen_examples(
    spark, detector
):
    examples_df = generate_synthetic_examples(spark, 3000, seed=1)
    predictions = detector.find(
        examples_df.select(F.col("spans").alias("doc_id"), "text")
    ).collect()
    is_true_positive = [
        span in row.doc_id
        for row in predictions
        for span in row.spans
        if span not in row.strict_spans
    ]
    assert np.mean(is_true_positive) >= 0.95
    assert (
        np.mean([span in row.spans for row in predictions for span in row.doc_id])
        >= 0.88
    )


def test_redacts_pii_based_on_format_and_context(spark, detector):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    redactions = {
        "😀 mail jo.doe@example.org from 10.0.0.7.": "😀 mail [EMAIL] from [IP].",
        "Please call (415) 555-0132 after noon": "Please call [PHONE] after noon",
        "dial +1 (415) 555-0132 now": "dial [PHONE] now",
        "write to jo [at] example [dot] org today": "write to [EMAIL] today",
        "cards 4111111111111111 5500005555555559 expired": "cards [CARD] [CARD] expired",
        "SSN: 219-09-9999, IBAN DE89 3704 0044 0532 0130 00.": "SSN: [SSN], IBAN [IBAN].",
        f'token = "{key}" is set': 'token = "[SECRET]" is set',
    }
    non_pii_texts = [
        f"see commit {key}.",
        "Order 415-555-0132 left on 2021-03-14 at 12:30:45",
        "id 4111111111111112 x",
    ]
    result_df = detector.find(documents(spark, [*redactions, *non_pii_texts]))
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert [row.redacted for row in sorted(result_df.collect())] == [
        *redactions.values(),
        *non_pii_texts,
    ]


def test_edge_case_rows_and_long_character_runs_are_unchanged(spark, detector):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500_000 + "@",
        "7" * 500_000,
        "0" * 9000 + "256.1.1.1",
    ]
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
        *[(None, "same", None)] * 2,
    ]
    actual = (
        detector.find(create_partitioned_df(spark, rows))
        .orderBy(F.asc_nulls_last("doc_id"))
        .collect()
    )
    assert [(row.spans, row.redacted) for row in actual] == [
        ([], row[1]) for row in rows
    ]
    assert detector.find(documents(spark, [])).collect() == []


def test_fit_raises_on_too_few_candidates(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        fit_detector(generate_synthetic_examples(spark, 0))


def test_query_reports_and_preserves_strict_spans(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.personal_data_spans(spark, medium_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = brute_force_pii_spans(texts[row.doc_id])
        formatted_spans = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in spans) for kind in range(4)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
