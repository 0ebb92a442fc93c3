"""Small test datasets. All reviews, businesses, models and malformed lines here are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plaudit.sources.schemas import TABLES
from plaudit.sources.tables import table_path

# A Monday.
START = datetime(2023, 12, 25, tzinfo=timezone.utc)

# Texts that the toy model classifies as positive, negative and neutral, respectively.
GOOD = "Excellent!"
BAD = "Terrible."
PLAIN = "It is average"

TOY_VECTORS = {
    "excellent": [3.0, 0.0],
    "love": [2.0, 0.0],
    "good": [1.5, 0.0],
    "kind": [1.25, 0.0],
    "decent": [1.0, 0.5],
    "average": [0.5, 0.5],
    "i": [0.25, 0.0],
    "not": [0.0, 0.75],
    "skip": [0.0, 1.0],
    "bad": [0.0, 2.0],
    "terrible": [0.0, 3.0],
}

STOP_WORDS = [
    "i",
    "it",
    "the",
    "is",
    "are",
    "am",
    "not",
    "will",
    "would",
    "don't",
    "back\\slash",
]

TOY_MODELS = {
    "word_vectors": [
        dict(term=term, vector=vector) for term, vector in TOY_VECTORS.items()
    ],
    "sentiment_head": [
        dict(class_name="positive", weights=[1.0, 0.0], bias=0.0),
        dict(class_name="negative", weights=[0.0, 1.0], bias=0.0),
    ],
    "network_units": [
        dict(
            unit_name="a",
            weights=[1.0, -1.0],
            bias=0.125,
            to_negative=-0.5,
            to_positive=1.0,
        ),
        dict(
            unit_name="b",
            weights=[-0.5, 1.5],
            bias=-0.25,
            to_negative=0.75,
            to_positive=-0.25,
        ),
    ],
    "term_weights": [
        dict(term=term, weight=x - y) for term, (x, y) in TOY_VECTORS.items()
    ]
    + [dict(term="have", weight=0.125), dict(term="nothe", weight=-0.5)],
    "stop_words": [dict(word=word) for word in STOP_WORDS],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "null",
    "123 !!!",
    "'",
    "''s't",
    "We've won; you'll see I'm sure they're OK. Won't try 'the soup'!",
    "They\N{RIGHT SINGLE QUOTATION MARK}re not_bad, caf\N{LATIN SMALL LETTER E WITH ACUTE}good",
    "\N{KELVIN SIGN}IND sk\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}p \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}bad",
    "\N{THUMBS UP SIGN}" * 60,
    "love\N{NO-BREAK SPACE}it\r\nGOOD\N{EM SPACE}good\x00bad",
    "good " * 7_000 + "terrible " * 9_000,
]

EDGE_CASE_TIMESTAMPS = [
    datetime(2, 3, 4, tzinfo=timezone.utc),
    datetime(1582, 10, 10, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc),
    datetime(9999, 12, 1, tzinfo=timezone.utc),
]


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def review(review_id: str, text: str | None = GOOD, **fields) -> dict:
    """Build a fully populated review record, with ``fields`` overriding the defaults."""
    defaults = dict(
        user_id="u",
        business_id="b1",
        stars=5.0,
        useful=0,
        funny=0,
        cool=0,
        posted_at=START,
    )
    return {
        "review_id": review_id,
        "text": text,
        "received_at": fields.get("posted_at", START),
        **defaults,
        **fields,
    }


def business(business_id: str, **fields) -> dict:
    return {
        "business_id": business_id,
        "name": f"Name of {business_id}",
        "state": "AA",
        "stars": 4.0,
        **fields,
    }


def edit(
    edit_id: int, review_id: str, hours: float, text: str | None = GOOD, **fields
) -> dict:
    defaults = dict(business_id="b1", stars=4.0, removed=False)
    return {
        "edit_id": edit_id,
        "review_id": review_id,
        "edited_at": at(hours),
        "text": text,
        **defaults,
        **fields,
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def to_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows), TABLES[table_name])


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the toy models and given tables as Parquet and return the folder path. Other tables are written empty."""
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, {**TOY_MODELS, **tables}.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def write_json_lines(path: Path, rows: list[dict]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    )
    return str(path)


def generate_training_reviews(n_reviews: int) -> list[dict]:
    """Generate reviews whose sentiment matches their star rating. About two thirds are positive."""
    rng = random.Random(3)
    neutral_words = "food staff place table visit menu price wait".split()
    words_by_stars = {
        1.0: "bad terrible rude cold".split(),
        5.0: "good excellent love kind".split(),
    }
    ratings = rng.choices([1.0, 5.0], weights=[1, 2], k=n_reviews)
    return [
        review(
            f"r{i}",
            " ".join(
                rng.choices(neutral_words, k=8)
                + rng.choices(words_by_stars[stars], k=2)
            ),
            stars=stars,
        )
        for i, stars in enumerate(ratings)
    ]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    words = [
        *TOY_VECTORS,
        "the",
        "soup",
        "it's",
        "we've",
        "BAD",
        "a",
        "abcd",
        "abcde",
        "zzzzzzzzz",
    ]
    ratings = [
        None,
        math.nan,
        0.0,
        1.0,
        1.5,
        2.0,
        2.2,
        2.5,
        3.0,
        3.2,
        3.5,
        3.6,
        4.0,
        5.0,
        5.0,
        6.0,
        math.inf,
    ]
    # The last two IDs sort in opposite order by code point and by UTF-16 code unit.
    business_ids = [
        "B1",
        "",
        " b1",
        "\N{FULLWIDTH LATIN SMALL LETTER B}",
        "\N{GRINNING FACE}",
    ]
    business_ids += [f"b{i}" for i in range(1, 26)]
    reviewed_business_ids = [
        *business_ids[:25],
        *["b1"] * 12,
        *["unlisted"] * 4,
        *[None] * 4,
    ]

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def generate_text():
        return maybe_null(" ".join(rng.choices(words, k=rng.randrange(5))))

    def generate_content():
        return dict(
            text=generate_text(),
            business_id=rng.choice(reviewed_business_ids),
            stars=rng.choice(ratings),
        )

    reviews = [
        review(f"-odd{i}", text, stars=1.0 + i % 5)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    reviews += [
        review(f"when{i}", BAD, posted_at=timestamp)
        for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS * 3)
    ]
    for i in range(400):
        hours = rng.choice(
            [rng.randrange(24 * 14), rng.randrange(24 * 400), rng.randrange(20) * 24]
        )
        timestamps = dict(
            posted_at=at(hours),
            received_at=at(hours + rng.choice([0, 24, 24.001, 2000])),
        )
        nullable_fields = {
            name: maybe_null(value) for name, value in {**timestamps, "cool": 1}.items()
        }
        reviews.append(review(f"r{i}", **generate_content(), **nullable_fields))
    reviews += rng.sample(reviews, 30) + [review("copied", BAD, stars=4.5)] * 200
    rng.shuffle(reviews)

    edits = []
    for i in range(150):
        content = dict(generate_content(), removed=rng.random() < 0.2)
        edits.append(
            edit(i, f"r{rng.randrange(370, 420)}", rng.randrange(4), **content)
        )

    def generate_annotations():
        results = rng.choices(
            ["positive", "negative", "neutral", "POSITIVE", "unknown", None],
            k=rng.randrange(4),
        )
        return maybe_null(
            [maybe_null(dict(result=result, confidence=0.5)) for result in results]
        )

    annotations = {
        row["review_id"]: dict(row, sentiment=generate_annotations())
        for row in reviews[::2]
    }
    categories = [
        None,
        "",
        "Food",
        "food, Food, Food",
        "Bars,Food, Shops, ",
        "Bars,  Shops",
    ]
    return {
        "reviews": reviews,
        "businesses": [
            business(
                business_id,
                name=rng.choice(
                    [None, "", ' "Quoted", Ltd ', "Two\nlines", "Chain", "Back\\slash"]
                ),
                state=rng.choice([*["AA"] * 6, "aa", "AA ", "", None]),
                stars=rng.choice(ratings),
                categories=rng.choice(categories),
            )
            for business_id in business_ids
        ],
        "review_edits": edits + rng.sample(edits, 20),
        "review_annotations": [
            *annotations.values(),
            *rng.sample(list(annotations.values()), 20),
        ],
        "review_lines": _make_raw_line_records(MALFORMED_LINES + REVIEW_LINES * 2),
        "business_lines": _make_raw_line_records(MALFORMED_LINES + BUSINESS_LINES),
    }


# Deliberately corrupted for the tests.
MALFORMED_LINES = [
    "",
    " \t ",
    "null",
    "17",
    '[{"review_id":"in an array","business_id":"in an array"}]',
    '{"review_id":"cut off","business_id":"cut',
    '{"review_id":"a","business_id":"a"} and more',
    '{"review_id":"a","business_id":"a"},{"review_id":"b"}',
    "{'review_id':'single','business_id':'quotes'}",
    "<html>timeout</html>",
    "{}",
]

REVIEW_LINES = [
    '{"review_id":"a","stars":4,"useful":2,"text":"Caf\\u00e9 is \\"good\\"\\n","posted_at":"some day"}',
    ' {"text":"terrible","stars":1e0,"review_id":"b","cool":null,"extra":{"deep":{"n":1.0},"mixed":1}} ',
    '{"review_id":"c","stars":"3.0","text":"","extra":{"deep":{"n":2},"mixed":{"hidden":true}}}',
    '{"review_id":"d","useful":1.0,"text":null,"tags":[{"inner":1}],"never":null}',
    '{"review_id":7,"text":"love"}',
    '{"review_id":"e","text":["love"],"Stars":true}',
]

BUSINESS_LINES = [
    '{"business_id":"x","name":"Old","state":"AA","stars":3,"categories":"Food"}',
    '{"business_id":"X","name":"Other"}',
    '{"name":"New","business_id":"x","stars":4.5,"hours":{"monday":"9-5"}}',
    '{"business_id":"x","name":"Rejected","stars":"unrated"}',
    '{"business_id":"y","categories":["Food"]}',
    '{"business_id":"X","name":"Other"}',
    '{"name":"No id"}',
]


def _make_raw_line_records(lines: list[str]) -> list[dict]:
    return [
        dict(line_id=line_id, file_name="a.json", raw_line=line)
        for line_id, line in enumerate(lines)
    ][::-1]
