"""Test the reports on nine synthetic reviews against hand-computed expected values.

The toy model scores a text's log-odds of being positive as the mean weight of its in-vocabulary words: excellent 3,
good 1.5, decent 0.5, skip -1, bad -2 and terrible -3.
"""

from datetime import date
from itertools import product
from math import exp, log, nan
from string import ascii_lowercase

import pytest
from pyspark.ml.feature import HashingTF

from plaudit.plans import evaluation, features, profiles, rollups, terms
from tests.made_up import at, business, edit, review, write_data_folder

JANUARY_4, MARCH_4 = at(24 * 10), at(24 * 70)

REVIEWS = [
    *[review("a", "Good soup")] * 2,
    review("b", "Terrible soup, soup", stars=1.0, posted_at=JANUARY_4),
    review("c", "Excellent!", stars=2.0, posted_at=MARCH_4),
    review("d", "Skip the tea", business_id="b2", stars=4.0, posted_at=JANUARY_4),
    review(
        "e", "Decent", business_id="b2", stars=3.2, posted_at=JANUARY_4, useful=None
    ),
    review("f", "Bad tea", business_id="b3", stars=3.0),
    review("g", "123", business_id="gone", stars=6.0),
    review("h", None, stars=nan),
]
BUSINESSES = [
    business("b1", name="One", categories="Food, Bars, Food"),
    business("b2", name="Two", categories="Food", stars=2.0),
    business("b3", name="Three", state=None, stars=None),
    business("b4", name="Four", state="BB", categories="Spa"),
]
ANNOTATED = [
    *[("a", 5.0, ["positive"])] * 2,
    ("b", 1.0, ["positive", "negative"]),
    ("c", 2.0, ["neutral", "positive"]),
    ("d", 4.0, ["POSITIVE"]),
    ("f", 3.0, ["negative"]),
    ("g", 6.0, ["positive"]),
]
EDITS = [
    *[edit(1, "a", 0, "soup soup pie")] * 2,
    edit(2, "a", 1, None),
    edit(3, "a", 2, "the"),
]


def sigmoid(log_odds):
    return 1 / (1 + exp(-log_odds))


CLASS_PAIRS = dict.fromkeys(
    product(("negative", "neutral", "positive"), repeat=2), (0, 0, 0)
) | {
    ("negative", "negative"): (2, 1, 1),
    ("neutral", "positive"): (1, 0, 0),
    ("positive", "neutral"): (1, 0, 0),
    ("positive", "positive"): (1, 1, 1),
}
NON_NULL_COLUMNS = (
    "user_id",
    "business_id",
    "stars",
    "funny",
    "cool",
    "posted_at",
    "received_at",
)

EXPECTED = {
    rollups.monthly_sentiment_trend: [
        ("b1", date(2023, 12, 1), 2, 1, 1),
        ("b1", date(2024, 1, 1), 1, 0, 2 / 3),
        ("b1", date(2024, 3, 1), 1, 1, 1 / 2),
        ("b2", date(2024, 1, 1), 2, 0, 0),
        ("b3", date(2023, 12, 1), 1, 0, 0),
        ("gone", date(2023, 12, 1), 1, 0, 0),
    ],
    rollups.category_sentiment: [
        ("Bars", 1, 1, 0, 3, 3 / 4),
        ("Food", 2, 2, 1, 3, 1 / 2),
    ],
    rollups.top_businesses_per_state: [
        (None, "negative", 1, "b3", "Three", 1),
        ("AA", "negative", 1, "b1", "One", 1),
        ("AA", "negative", 2, "b2", "Two", 1),
        ("AA", "positive", 1, "b1", "One", 3),
    ],
    rollups.business_sentiment_summary: [
        ("b1", "One", 4, 1, 0, 3, 1 / 2, 13 / 4),
        ("b2", "Two", 2, 1, 1, 0, -1 / 2, 3.6),
        ("b3", "Three", None, 1, 0, 0, -1, 3),
        ("b4", "Four", 4, 0, 0, 0, None, None),
    ],
    evaluation.threshold_sweep: [
        *((percent, 0, 3 / 7, (3 * 4 / 7 + 2 * 2 / 5) / 7) for percent in (55, 60)),
        *(
            (percent, 1, 4 / 7, (3 * 2 / 3 + 2 * 2 / 5 + 2 * 2 / 3) / 7)
            for percent in (65, 70)
        ),
        *((percent, 2, 4 / 7, (3 * 2 / 3 + 2 / 2 + 2 / 2) / 7) for percent in (75, 80)),
        (85, 4, 2 / 7, (2 / 2 + 2 / 3) / 7),
        *((percent, 5, 3 / 7, (2 * 2 / 3 + 2 * 4 / 7) / 7) for percent in (90, 95)),
    ],
    evaluation.confidence_calibration: [
        (0, 1, sigmoid(-3), 0, sigmoid(-3) ** 2),
        (1, 1, sigmoid(-2), 0, sigmoid(-2) ** 2),
        (2, 1, sigmoid(-1), 1, sigmoid(1) ** 2),
        (6, 1, sigmoid(0.5), 1, sigmoid(-0.5) ** 2),
        (8, 2, sigmoid(1.5), 1, sigmoid(-1.5) ** 2),
        (9, 1, sigmoid(3), 0, sigmoid(3) ** 2),
    ],
    evaluation.model_agreement: [
        (*pair, *counts) for pair, counts in CLASS_PAIRS.items()
    ],
    evaluation.annotation_class_report: [
        ("negative", 2, 2, 0.5, 0.5, 0.5),
        ("neutral", 1, 1, 0, 0, 0),
        ("positive", 2, 2, 1, 1, 1),
        ("weighted", 5, 5, 0.6, 0.6, 0.6),
    ],
    evaluation.f1_by_state_and_year: [
        (None, 2023, 1, 0, 0),
        ("AA", 2023, 2, 1, 1),
        ("AA", 2024, 4, 0.5, 0.5),
    ],
    evaluation.star_text_conflicts: [
        ("c", "b1", 2, "positive", sigmoid(3)),
        ("d", "b2", 4, "negative", sigmoid(1)),
    ],
    terms.polar_terms: [
        ("bad", 0, 1, 3 / 8),
        ("excellent", 0, 1, 3 / 8),
        ("good", 2, 0, 6),
        ("skip", 1, 0, 8 / 3),
        ("soup", 2, 1, 9 / 4),
        ("tea", 1, 1, 1),
        ("terrible", 0, 1, 3 / 8),
    ],
    terms.business_complaint_terms: [
        ("b1", 1, "excellent", 1, log(7 / 2)),
        ("b1", 2, "terrible", 1, log(7 / 2)),
        ("b1", 3, "soup", 2, 2 * log(7 / 4)),
        ("b3", 1, "bad", 1, log(7 / 2)),
        ("b3", 2, "tea", 1, log(7 / 3)),
    ],
    terms.encoder_unknown_words: [
        ("soup", 4, 3, date(2023, 12, 25), date(2024, 1, 4)),
        ("tea", 2, 2, date(2023, 12, 25), date(2024, 1, 4)),
        ("the", 1, 1, date(2024, 1, 4), date(2024, 1, 4)),
    ],
    profiles.input_quality_audit: sorted(
        [
            *(
                ("all_rows", 9),
                ("repeated_rows", 1),
                ("null_text", 1),
                ("null_useful", 1),
            ),
            *((f"null_{column}", 0) for column in NON_NULL_COLUMNS),
            *(
                ("stars_out_of_range", 2),
                ("stars_off_grid", 1),
                ("text_without_letters", 1),
            ),
            *(("unlisted_business", 1), ("unreviewed_businesses", 1)),
        ]
    ),
    profiles.star_distribution: [
        *(("businesses", stars, n, n / 4) for stars, n in ((None, 1), (2, 1), (4, 2))),
        *(
            ("reviews", stars, n, n / 9)
            for stars, n in ((None, 1), (1, 1), (2, 1), (3, 1), (3.2, 1), (4, 1))
        ),
        *(("reviews", stars, n, n / 9) for stars, n in ((5, 2), (6, 1))),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    annotations = [
        dict(
            review_id=review_id,
            stars=stars,
            sentiment=[dict(result=result) for result in results],
        )
        for review_id, stars, results in ANNOTATED
    ]
    tables = dict(
        reviews=REVIEWS,
        businesses=BUSINESSES,
        review_annotations=annotations,
        review_edits=EDITS,
    )
    return write_data_folder(tmp_path_factory.mktemp("worked"), **tables)


@pytest.fixture
def bucket_of(spark):
    return HashingTF(numFeatures=10_000).indexOf


def assert_rows(result_df, expected):
    sorted_rows = sorted(
        result_df.collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    assert list(map(tuple, sorted_rows)) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_edit_tfidf_uses_idf_fitted_on_complete_reviews(spark, folder, bucket_of):
    expected = [(1, bucket_of("soup"), 2 * log(8 / 4)), (1, bucket_of("pie"), log(8))]
    assert_rows(features.apply_saved_tfidf(spark, folder), sorted(expected))


def test_hash_collisions_are_reported(spark, tmp_path, bucket_of):
    first_term_by_bucket = {}
    candidates = ("zz" + a + b for a, b in product(ascii_lowercase, repeat=2))
    term_b = next(
        term
        for term in candidates
        if first_term_by_bucket.setdefault(bucket_of(term), term) != term
    )
    term_a = first_term_by_bucket[bucket_of(term_b)]
    reviews = [
        review("a", f"{term_b} {term_b} {term_a} soup"),
        review("b", term_b),
        review("c", term_a, cool=None),
    ]
    expected = [
        (bucket_of(term_b), 2, 4, term_b, 3 / 4),
        (bucket_of("soup"), 1, 1, "soup", 1),
    ]
    assert_rows(
        features.hash_collision_report(
            spark, write_data_folder(tmp_path, reviews=reviews)
        ),
        sorted(expected),
    )
