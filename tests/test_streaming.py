"""Test each streaming job on three input batches, injecting a mid-batch failure into the last two."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from plaudit.models.frozen import FrozenModel
from plaudit.models.heads import linear_head
from plaudit.sources import schemas
from plaudit.sources.records import stream_lines, stream_records
from plaudit.sources.stored import KeyedTable
from plaudit.sources.tables import read_table
from plaudit.streaming import bursts, dashboards, edit_counts, files, runner
from tests.comparison import to_sorted_tuples, physical_plan
from tests.failures import crash_after_marker, crash_before_marker
from tests.made_up import (
    BAD,
    GOOD,
    PLAIN,
    START,
    to_dataframe,
    at,
    business,
    edit,
    review,
    write_json_lines,
)


@pytest.fixture(scope="module")
def large_model(spark, empty_dir):
    """Return the toy model with a broadcast threshold too low for its word vectors."""
    head = linear_head(read_table(spark, empty_dir, "sentiment_head"))
    return FrozenModel(
        read_table(spark, empty_dir, "word_vectors"), head, max_broadcast_bytes=10
    )


@pytest.fixture
def deliver(spark, tmp_path, set_conf):
    """Provide a helper that runs ``start_query(stream, path)`` on three batches and returns the output path."""
    set_conf("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")

    def run_with_failures(
        start_query, first_batch, second_batch, third_batch, schema=schemas.REVIEWS
    ):
        def process_available():
            stream = (
                stream_lines(spark, str(input_dir))
                if schema is None
                else stream_records(spark, str(input_dir), schema)
            )
            start_query(stream, path).awaitTermination()

        write_json_lines(input_dir / "first.json", first_batch)
        process_available()
        for name, rows, crash in (
            ("second", second_batch, crash_after_marker),
            ("third", third_batch, crash_before_marker),
        ):
            write_json_lines(input_dir / f"{name}.json", rows)
            with crash(), pytest.raises(
                StreamingQueryException, match="made-up failure"
            ):
                process_available()
            process_available()
        return path

    return run_with_failures


@pytest.fixture
def run_batches(spark, tmp_path, set_conf):
    """Like ``deliver``, but takes any number of review batches and injects no failures, so no batch is replayed."""
    set_conf("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")

    def run(start_query, *batches):
        for batch_index, rows in enumerate(batches):
            write_json_lines(input_dir / f"{batch_index}.json", rows)
            start_query(
                stream_records(spark, str(input_dir), schemas.REVIEWS), path
            ).awaitTermination()
        return path

    return run


@pytest.fixture
def watched_model(spark, empty_dir):
    """Return the toy model and an accumulator counting how often it scores a text with in-vocabulary words."""
    head = linear_head(read_table(spark, empty_dir, "sentiment_head"))
    n_scored = spark.sparkContext.accumulator(0)

    def counting_head(embeddings):
        n_scored.add(int(embeddings.any(axis=1).sum()))
        return head(embeddings)

    return (
        FrozenModel(read_table(spark, empty_dir, "word_vectors"), counting_head),
        n_scored,
    )


def test_files_are_scored_exactly_once(spark, toy_model, deliver):
    path = deliver(
        lambda stream, path: files.start_scoring(stream, toy_model, path),
        [dict(review_id="a", text=GOOD, stars="any type"), dict(review_id="no text")],
        [dict(review_id="a", text=GOOD), dict(review_id="b", text="")],
        [dict(review_id="c", text=BAD), []],
        schema=None,
    )
    scored = to_sorted_tuples(files.read_scored(spark, path).drop("confidence"))
    assert scored == [
        ("a", "positive"),
        ("a", "positive"),
        ("b", "neutral"),
        ("c", "negative"),
    ]
    assert to_sorted_tuples(files.read_quarantine(spark, path)) == [
        ("[]",),
        ('{"review_id": "no text"}',),
    ]


def test_late_reviews_update_earlier_daily_counts(spark, large_model, deliver):
    path = deliver(
        lambda stream, path: dashboards.start_daily_counts(stream, large_model, path),
        [
            review("a", received_at=at(24)),
            review("b", PLAIN, posted_at=at(24 * 366)),
            review("c", None),
        ],
        [review("a", received_at=at(24)), review("d", posted_at=None)],
        [
            review("e", BAD, posted_at=at(23.9), received_at=at(9000)),
            review("f", BAD, received_at=None),
        ],
    )
    daily_counts = to_sorted_tuples(dashboards.daily_counts_table(spark, path).read())
    assert daily_counts == [
        (date(2023, 12, 25), 2, 0, 2, 1),
        (date(2024, 12, 25), 0, 1, 0, 0),
    ]


def test_review_is_counted_in_four_sliding_windows(spark, large_model, deliver):
    path = deliver(
        lambda stream, path: dashboards.start_window_f1(stream, large_model, path),
        [review("right", posted_at=at(24 * 7))],
        [review("wrong", BAD, posted_at=at(24 * 7 - 0.01))],
        [review("unrated", stars=None), review("undated", posted_at=None)],
    )
    assert sorted(
        dashboards.window_f1_table(spark, path).read().drop("confusion").collect()
    ) == [
        (date(2023, 12, 4), 1, 0.0),
        *((date(2023, 12, day), 2, pytest.approx(2 / 3)) for day in (11, 18, 25)),
        (date(2024, 1, 1), 1, 1.0),
    ]


def test_state_counts_deduplicate_redelivered_reviews(spark, large_model, deliver):
    businesses_df = to_dataframe(
        spark, "businesses", [business("b1"), business("b2", state=None)]
    )
    path = deliver(
        lambda stream, path: dashboards.start_state_counts(
            stream, businesses_df, large_model, path
        ),
        [
            review("a"),
            review("a"),
            review("b", BAD, business_id="b2"),
            review("c", business_id="unlisted"),
        ],
        [review("a"), review("d"), review("e", BAD, business_id="b2")],
        [review("a"), review("d"), review("f", PLAIN), review("g", None)],
    )
    counts = to_sorted_tuples(dashboards.state_table(spark, path).read())
    assert counts == [
        ("AA", "neutral", 1),
        ("AA", "positive", 2),
        (None, "negative", 2),
    ]
    assert "RocksDB" in Path(path, "_checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_state_counts_score_each_review_once(spark, watched_model, run_batches):
    (model, n_scored), businesses_df = watched_model, to_dataframe(
        spark, "businesses", [business("b1")]
    )
    path = run_batches(
        lambda stream, path: dashboards.start_state_counts(
            stream, businesses_df, model, path
        ),
        [review("a"), review("b", BAD)],
        [review("c")],
    )
    assert to_sorted_tuples(dashboards.state_table(spark, path).read()) == [
        ("AA", "negative", 1),
        ("AA", "positive", 2),
    ]
    assert n_scored.value == 3


def test_state_counts_handle_edge_case_rows(spark, toy_model, run_batches):
    businesses_df = to_dataframe(
        spark,
        "businesses",
        [business("b1"), business("b2", state=None), business("", state="")],
    )
    path = run_batches(
        lambda stream, path: dashboards.start_state_counts(
            stream, businesses_df, toy_model, path
        ),
        [
            review("text follows", None),
            review("business follows", business_id=None),
            review(None),
        ],
        [
            review("differs"),
            review("differs", BAD),
            review("", "", business_id=""),
            review(None),
        ],
        [],
        [
            review("text follows"),
            review("business follows", business_id="b2"),
            review("differs", PLAIN),
        ],
    )
    counts = to_sorted_tuples(dashboards.state_table(spark, path).read())
    assert counts == [
        ("", "neutral", 1),
        ("AA", "negative", 1),
        ("AA", "positive", 2),
        (None, "positive", 1),
    ]


def test_deduplication_tracks_ids_when_businesses_table_is_empty(
    spark, toy_model, run_batches
):
    snapshots = iter([[], [business("b1")]])

    def start_query(stream, path):
        return dashboards.start_state_counts(
            stream, to_dataframe(spark, "businesses", next(snapshots)), toy_model, path
        )

    path = run_batches(start_query, [review("a")], [review("a"), review("b", BAD)])
    assert to_sorted_tuples(dashboards.state_table(spark, path).read()) == [
        ("AA", "negative", 1)
    ]


def test_leaderboard_updates_as_reviews_arrive(spark, large_model, deliver):
    businesses_df = to_dataframe(spark, "businesses", [business("b1"), business("b2")])
    path = deliver(
        lambda stream, path: dashboards.start_leaderboard(
            stream, businesses_df, large_model, path
        ),
        [review("a"), review("a"), review("b", business_id="b2")],
        [review("c", business_id="b2"), review("d", BAD, business_id=None)],
        [review("e", business_id="b2"), review("f", BAD)],
    )
    initial_leaders_df = dashboards.read_leaders(spark, path, before=1).drop(
        "business_name"
    )
    assert to_sorted_tuples(initial_leaders_df) == [
        ("positive", 1, "b1", 2),
        ("positive", 2, "b2", 1),
    ]
    assert to_sorted_tuples(dashboards.read_leaders(spark, path)) == [
        ("negative", 2, "b1", "Name of b1", 1),
        ("positive", 1, "b2", "Name of b2", 3),
        ("positive", 2, "b1", "Name of b1", 2),
    ]


def test_leaderboard_scores_each_review_once_with_edge_case_rows(
    spark, watched_model, run_batches
):
    model, n_scored = watched_model
    businesses_df = to_dataframe(
        spark, "businesses", [business("b1"), business("", name=None)]
    )
    path = run_batches(
        lambda stream, path: dashboards.start_leaderboard(
            stream, businesses_df, model, path
        ),
        [
            review("a"),
            review("a"),
            review("b", None),
            review("c", ""),
            review("d", BAD, business_id=None),
        ],
        [],
        [
            review("a"),
            review(None),
            review("e", BAD, business_id=""),
            review("f", business_id="unlisted"),
        ],
    )
    leaders = to_sorted_tuples(dashboards.read_leaders(spark, path))
    assert leaders == [
        ("negative", 2, "", None, 1),
        ("positive", 1, "b1", "Name of b1", 4),
    ]
    assert n_scored.value == 7


def test_business_name_lookup_does_not_recompute_ranks(spark, toy_model, run_batches):
    businesses_df = to_dataframe(spark, "businesses", [business("b1")])
    with mock.patch.object(
        KeyedTable, "replace", autospec=True, side_effect=KeyedTable.replace
    ) as replace_spy:
        path = run_batches(
            lambda stream, path: dashboards.start_leaderboard(
                stream, businesses_df, toy_model, path
            ),
            [review("a", PLAIN)],
            [review("b")],
        )
    assert to_sorted_tuples(dashboards.read_leaders(spark, path, before=1)) == []
    assert to_sorted_tuples(dashboards.read_leaders(spark, path)) == [
        ("positive", 1, "b1", "Name of b1", 1)
    ]
    published_df = replace_spy.call_args.args[-1]
    assert "business_name" in published_df.columns and "Window" not in physical_plan(
        published_df
    )


def test_late_negative_reviews_merge_and_extend_bursts(spark, large_model, deliver):
    def make_negative_reviews(business_id, *hours):
        return [
            review(
                f"{business_id} {hour}",
                BAD,
                business_id=business_id,
                posted_at=at(hour),
            )
            for hour in hours
        ]

    path = deliver(
        lambda stream, path: bursts.start_burst_tracking(stream, large_model, path),
        make_negative_reviews("b1", 10, 11, 12, 60, 61, 62, 200)
        + make_negative_reviews("b2", 0, 24, 48.5),
        make_negative_reviews("b1", 36, 10, 201) + [review("praise", posted_at=at(80))],
        make_negative_reviews("b1", -14, 36)
        + [review("same moment", BAD, posted_at=at(200))],
    )
    first_hour, last_hour = (
        (F.unix_seconds(name) - START.timestamp()) / 3600
        for name in ("first_at", "last_at")
    )
    bursts_df = bursts.read_bursts(spark, path).select(
        "business_id", first_hour, last_hour, "n_reviews"
    )
    assert to_sorted_tuples(bursts_df) == [
        ("b1", -14.0, 62.0, 8),
        ("b1", 200.0, 201.0, 3),
    ]


@pytest.mark.parametrize("limit", [runner.MAX_SEEN_BROADCAST_BYTES, -1])
def test_bursts_handle_edge_cases_at_any_broadcast_limit(
    spark, toy_model, run_batches, set_conf, monkeypatch, limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runner, "MAX_SEEN_BROADCAST_BYTES", limit)
    duplicate = review("copied", BAD)
    invalid_rows = [review(None, BAD), review("no business", BAD, business_id=None)]
    path = run_batches(
        lambda stream, path: bursts.start_burst_tracking(stream, toy_model, path),
        [
            duplicate,
            duplicate,
            review("sours", ""),
            review("text follows", None),
            review("undated", BAD, posted_at=None),
        ],
        invalid_rows,
        [duplicate, review("sours", BAD), review("text follows", BAD), *invalid_rows],
        [review("differs", BAD), review("differs", BAD, business_id="")],
    )
    bursts_df = bursts.read_bursts(spark, path, min_reviews=1).select(
        "business_id", "n_reviews"
    )
    assert to_sorted_tuples(bursts_df) == [("", 1), ("b1", 3)]


def test_new_negative_reviews_are_cached_without_text_and_shuffled_once(
    toy_model, run_batches, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_daily_spans = bursts._daily_spans
    plans = []

    def daily_spans_spy(negative_reviews_df):
        plans.append(physical_plan(negative_reviews_df))
        return original_daily_spans(negative_reviews_df)

    monkeypatch.setattr(bursts, "_daily_spans", daily_spans_spy)
    run_batches(
        lambda stream, path: bursts.start_burst_tracking(stream, toy_model, path),
        [review("a", BAD)],
    )
    (plan,) = plans
    assert not any(
        "InMemoryRelation" in line and "text#" in line for line in plan.splitlines()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_edits_retract_counts_of_superseded_versions(spark, toy_model, deliver):
    path = deliver(
        lambda stream, path: edit_counts.start_edit_counts(stream, toy_model, path),
        [
            edit(1, "moves", 1, business_id="emptied"),
            edit(2, "removed", 1),
            edit(3, "flips", 5),
        ],
        [
            edit(4, "moves", 2, PLAIN, business_id="b2"),
            edit(5, "removed", 3, removed=True),
            edit(6, "flips", 5, BAD),
        ],
        [
            edit(7, "removed", 2),
            edit(6, "flips", 5, BAD),
            edit(8, "new", 1, BAD),
            edit(9, "x", 1, business_id=None),
        ],
        schema=schemas.REVIEW_EDITS,
    )
    assert to_sorted_tuples(edit_counts.counts_table(spark, path).read()) == [
        ("b1", 2, 0, 0),
        ("b2", 0, 1, 0),
    ]


def test_business_outside_top_ten_retains_count_and_can_enter_leaderboard(
    spark, toy_model, tmp_path
):
    business_ids = list("abcdefghijkl")
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")
    businesses_df = to_dataframe(spark, "businesses", list(map(business, business_ids)))
    for name, reviewed_ids in (("first", business_ids), ("second", ["l"])):
        write_json_lines(
            input_dir / f"{name}.json",
            [review(name, business_id=business_id) for business_id in reviewed_ids],
        )
        stream = stream_records(spark, str(input_dir), schemas.REVIEWS)
        dashboards.start_leaderboard(
            stream, businesses_df, toy_model, path
        ).awaitTermination()
    leaders = (
        dashboards.read_leaders(spark, path)
        .orderBy("rank_no")
        .select("business_id", "n_reviews")
        .collect()
    )
    assert leaders == [
        ("l", 2),
        *((business_id, 1) for business_id in business_ids[:9]),
    ]


def test_files_are_scored_with_vectors_too_large_to_broadcast(
    spark, large_model, tmp_path
):
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")
    write_json_lines(input_dir / "first.json", [review("a", BAD)])
    files.start_scoring(
        stream_lines(spark, str(input_dir)), large_model, path
    ).awaitTermination()
    assert files.read_scored(spark, path).first()[:2] == ("a", "negative")


def test_query_keeps_running_with_trigger_interval(spark, toy_model, tmp_path):
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "table")
    input_dir.mkdir()
    query = files.start_scoring(
        stream_lines(spark, str(input_dir)),
        toy_model,
        path,
        interval="100 milliseconds",
    )
    try:
        for n_delivered, name in enumerate(["first", "second"], start=1):
            to_dataframe(spark, "reviews", [review(name)]).coalesce(1).write.json(
                f"{tmp_path}/{name}"
            )
            (tmp_path / name).rename(input_dir / name)
            query.processAllAvailable()
            assert files.read_scored(spark, path).count() == n_delivered
    finally:
        query.stop()
