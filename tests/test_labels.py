import math

from pyspark.sql import functions as F

from plaudit.functions import labels
from plaudit.sources.reports import create_small_df


def test_labels_from_stars(spark):
    expected = {
        1.0: (0, 0),
        2.0: (0, 0),
        2.2: (0, 1),
        3.0: (0, 1),
        3.5: (1, 1),
        4.0: (1, 2),
        5.0: (1, 2),
        **dict.fromkeys([0.0, 6.0, math.nan, None], (None, None)),
    }
    stars = F.col("stars")
    df = create_small_df(spark, [(value,) for value in expected], "stars double")
    assert df.select(
        labels.binary_label(stars), labels.three_class_label(stars)
    ).collect() == [*expected.values()]


def test_annotation_class_uses_most_negative_annotation(spark):
    cases = [
        (["neutral", "negative"], 0),
        (["positive", None, "neutral"], 1),
        (["positive"], 2),
    ]
    cases += [([], None), (None, None), (["POSITIVE", None], None)]
    df = create_small_df(spark, cases, "results array<string>, expected int")
    for actual, expected in df.select(
        labels.annotation_class(F.col("results")), "expected"
    ).collect():
        assert actual == expected


def test_sentiment_encoding_round_trip(spark):
    df = create_small_df(
        spark,
        [(name,) for name in (*labels.SENTIMENTS, "unknown", None)],
        "name string",
    )
    class_index = labels.encode_sentiment(F.col("name"))
    expected = [*enumerate(labels.SENTIMENTS), (None, None), (None, None)]
    assert (
        df.select(class_index, labels.decode_sentiment(class_index)).collect()
        == expected
    )


def test_confidence_equal_to_threshold_is_not_neutral(spark):
    df = create_small_df(
        spark,
        [(True, 0.7), (False, 0.7), (True, 0.6999), (None, None)],
        "up boolean, p double",
    )
    classes_df = df.select(labels.thresholded_class(F.col("up"), F.col("p"), 0.7))
    assert [row[0] for row in classes_df.collect()] == [
        labels.POSITIVE,
        labels.NEGATIVE,
        labels.NEUTRAL,
        None,
    ]
