"""End-to-end tests for the jobs, from input files to output files."""

import csv
import json

import pytest

from plaudit import cli
from plaudit.jobs import backfill, edits, profiling, training
from plaudit.models.frozen import FrozenModel
from plaudit.models.svm import SvmParams
from plaudit.operators.sampling import EmptyClassError
from plaudit.sources.records import read_businesses, read_reviews
from plaudit.sources.reports import read_report, create_small_df, write_report
from plaudit.sources.stored import KeyedTable
from plaudit.sources.tables import read_table
from plaudit.streaming import bursts, dashboards, edit_counts, files
from tests import made_up
from tests.comparison import to_sorted_tuples
from tests.made_up import (
    BAD,
    GOOD,
    PLAIN,
    to_dataframe,
    business,
    generate_training_reviews,
    review,
    write_json_lines,
)

REVIEWS = [
    review("a"),
    review("b", business_id="b2"),
    review("c", business_id="b2", stars=1.0),
    review("d", BAD, stars=2.0),
    review("e", PLAIN, stars=None),
    review("f", None),
]
BUSINESSES = [
    business("b1", categories="Food, Bars"),
    business("b2", name='"Two", Ltd', state="BB", categories="Food"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI subcommand runner. Options given as lists of rows are first written to JSON Lines files."""

    def run_job(job, *flags, **options):
        argv = [job, *flags]
        for name, value in options.items():
            value = (
                write_json_lines(tmp_path / name / "rows.json", value)
                if isinstance(value, list)
                else value
            )
            argv += [
                f"--{name.replace('_', '-')}",
                str(value).removesuffix("/rows.json"),
            ]
        cli.main(argv, spark)

    return run_job


def read_csv(folder):
    (csv_path,) = folder.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_score(spark, run, empty_dir, tmp_path):
    output = tmp_path / "out"
    run("score", reviews=REVIEWS, businesses=BUSINESSES, model=empty_dir, output=output)

    header = ["rank_no", "business_id", "business_name", "n_reviews"]
    assert read_csv(output / "top_positive") == [
        header,
        ["1", "b2", '"Two", Ltd', "2"],
        ["2", "b1", "Name of b1", "1"],
    ]
    assert read_csv(output / "top_negative") == [header, ["1", "b1", "Name of b1", "1"]]
    assert to_sorted_tuples(spark.read.parquet(f"{output}/states")) == [
        ("AA", 1, 1, 1),
        ("BB", 0, 0, 2),
    ]
    header, (metric, value) = read_csv(output / "metrics")
    assert (header, metric, float(value)) == (
        ["metric", "value"],
        "f1_score",
        pytest.approx((0.8 + 2 / 3) / 2),
    )


def test_profile(spark, run, tmp_path):
    run("profile", reviews=REVIEWS, businesses=BUSINESSES, output=tmp_path / "out")
    assert to_sorted_tuples(profiling.read_profile(spark, f"{tmp_path}/out")) == [
        ("category", "Bars", 1, 2),
        ("category", "Food", 2, 1),
        ("counts", "business_rows", 2, None),
        ("counts", "businesses_listed", 2, None),
        ("counts", "businesses_reviewed", 2, None),
        ("counts", "review_rows", 4, None),
        ("state", "AA", 1, 1),
        ("state", "BB", 1, 2),
    ]


@pytest.mark.parametrize(
    "schema", ["infer", "review_id string, business_id string, date string"]
)
def test_profile_accepts_inferred_or_custom_review_schema(spark, run, tmp_path, schema):
    reviews = [
        dict(review_id="a", business_id="b1", date="today"),
        dict(review_id="b", business_id="b1"),
    ]
    run(
        "profile",
        reviews=reviews,
        review_schema=schema,
        businesses=BUSINESSES,
        output=tmp_path / "out",
    )
    assert (
        profiling.read_profile(spark, f"{tmp_path}/out")
        .filter("item = 'review_rows'")
        .first()
        .value
        == 1
    )


def test_query(spark, run, small_dir, tmp_path):
    run(
        "query",
        "preparation.class_balance",
        data_dir=small_dir,
        output=tmp_path / "out",
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("label", "is_minority")
    ) == [(0, True), (1, False)]


def test_train_then_classify(spark, run, tmp_path):
    output = tmp_path / "out"
    run(
        "train",
        "--iteration-limits",
        "3",
        "6",
        reviews=generate_training_reviews(400),
        penalties=0.1,
        output=output,
    )

    header, *rows = read_csv(output / "metrics")
    metrics = {name: float(value) for name, value in rows}
    assert header == ["metric", "value"] and len(metrics) == 6
    assert metrics["best_cv_regParam"] == metrics["best_tfidf_regParam"] == 0.1
    assert {metrics["best_cv_maxIter"], metrics["best_tfidf_maxIter"]} <= {3, 6}
    assert metrics["tfidf_f1_score"] > 0.95 > metrics["cv_f1_score"]
    evaluated_splits = [row[:2] for row in read_csv(output / "evaluation")[1:]]
    assert evaluated_splits == [
        ["cv", "test"],
        ["cv", "validation"],
        ["tfidf", "test"],
        ["tfidf", "validation"],
    ]

    new_reviews = [
        review("up", "EXCELLENT, love it"),
        review("down", "Rude and terrible"),
        review("none", None),
    ]
    run(
        "classify",
        reviews=new_reviews,
        saved_model=output / "model",
        output=tmp_path / "classified",
    )
    classified_df = spark.read.parquet(f"{tmp_path}/classified").select(
        "text", "stars", "prediction"
    )
    assert to_sorted_tuples(classified_df) == [
        ("EXCELLENT, love it", 5.0, 1),
        ("Rude and terrible", 5.0, 0),
    ]


def test_ingested_data_can_be_used_by_profile_score_and_train(
    spark, run, medium_dir, tmp_path
):
    for name, job in (
        ("review_lines", "ingest-reviews"),
        ("business_lines", "ingest-businesses"),
    ):
        read_table(spark, medium_dir, name).select("raw_line").write.text(
            f"{tmp_path}/{name}"
        )
        run(job, lines=tmp_path / name, output=tmp_path / job)
    review_options = dict(
        reviews=tmp_path / "ingest-reviews/accepted", format="parquet"
    )
    input_options = dict(
        review_options, businesses=tmp_path / "ingest-businesses/accepted"
    )

    run("profile", output=tmp_path / "profile", **input_options)
    profile_df = profiling.read_profile(spark, f"{tmp_path}/profile")
    counts = dict(
        profile_df.filter("section = 'counts'").select("item", "value").collect()
    )
    assert counts["review_rows"] > 500 and min(counts.values()) > 0

    run("score", model=medium_dir, output=tmp_path / "score", **input_options)
    assert (
        spark.read.parquet(f"{tmp_path}/score/states").filter("positive > 0").count()
        > 0
    )
    businesses_df = read_businesses(
        spark, str(input_options["businesses"]), file_format="parquet"
    )
    assert (
        businesses_df.filter("name IS NOT NULL").count() > 0.9 * businesses_df.count()
    )

    run("prepare", output=tmp_path / "prepared", **review_options)
    tuning_options = dict(penalties=0.1, iteration_limits=3)
    run(
        "train",
        "--prepared",
        reviews=tmp_path / "prepared",
        output=tmp_path / "train",
        **tuning_options,
    )
    holdout_df = training.read_training_table(spark, f"{tmp_path}/prepared").filter(
        "split != 'train'"
    )
    predictions_df = training.read_predictions(spark, f"{tmp_path}/train").dropna()
    assert predictions_df.count() > 100
    assert to_sorted_tuples(
        predictions_df["review_id", "text", "label"]
    ) == to_sorted_tuples(holdout_df["review_id", "text", "label"])


def test_rankings_use_ingested_business_names(run, empty_dir, tmp_path):
    run("ingest-reviews", lines=REVIEWS, output=tmp_path / "r")
    run("ingest-businesses", lines=BUSINESSES, output=tmp_path / "b")
    input_options = dict(
        reviews=tmp_path / "r/accepted",
        businesses=tmp_path / "b/accepted",
        format="parquet",
    )
    run("score", model=empty_dir, output=tmp_path / "out", **input_options)
    assert [row[2] for row in read_csv(tmp_path / "out" / "top_positive")[1:]] == [
        '"Two", Ltd',
        "Name of b1",
    ]


def test_field_missing_from_all_reviews_is_ignored_unless_declared_or_required(
    spark, run, tmp_path
):
    reviews = [dict(review_id="a", business_id="b1", stars=4, text="fine")]
    run("profile", reviews=reviews, businesses=BUSINESSES, output=tmp_path / "out")
    assert (
        profiling.read_profile(spark, f"{tmp_path}/out")
        .filter("item = 'review_rows'")
        .first()
        .value
        == 1
    )
    with pytest.raises(ValueError, match="no record has .* mood"):
        run(
            "prepare",
            reviews=reviews,
            review_schema="text string, mood string",
            output=tmp_path / "declared",
        )
    with pytest.raises(ValueError, match="no record has .* stars"):
        run(
            "prepare",
            reviews=[reviews[0] | dict(stars="four")],
            output=tmp_path / "essential",
        )


def test_train_with_single_class_raises_and_writes_no_output(run, tmp_path):
    with pytest.raises(EmptyClassError):
        run(
            "train",
            reviews=[review(f"r{i}") for i in range(20)],
            output=tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_jobs_raise_if_output_exists(run, empty_dir, tmp_path):
    jobs = {
        "profile": dict(businesses=BUSINESSES),
        "score": dict(businesses=BUSINESSES, model=empty_dir),
        "train": {},
    }
    for job, options in jobs.items():
        with pytest.raises(FileExistsError, match="already exists"):
            run(job, reviews=REVIEWS, output=tmp_path, **options)


def test_retrained_head_can_be_used_for_scoring(spark, run, empty_dir, tmp_path):
    flipped_reviews = [
        review(f"r{i}", text, stars=stars)
        for i, (text, stars) in enumerate([(GOOD, 1.0), (BAD, 5.0)] * 5)
    ]
    run(
        "retrain-head",
        reviews=flipped_reviews,
        model=empty_dir,
        output=tmp_path / "head",
    )
    model = FrozenModel.load(spark, empty_dir, head_dir=f"{tmp_path}/head")
    scored_df = model.score(to_dataframe(spark, "reviews", flipped_reviews[:2]))
    assert [row.sentiment for row in scored_df.collect()] == ["negative", "positive"]


def test_incremental_jobs_write_their_target_tables(spark, run, empty_dir, tmp_path):
    run(
        "score-history",
        reviews=REVIEWS,
        model=empty_dir,
        head="network_units",
        table=tmp_path / "history",
    )
    assert backfill.read_history(spark, f"{tmp_path}/history").count() == 6

    run(
        "merge-edits",
        reviews=REVIEWS,
        edits=[made_up.edit(1, "new", 0)],
        model=empty_dir,
        table=tmp_path / "scored",
    )
    assert (
        edits.get_current_reviews(
            edits.open_scored_table(spark, f"{tmp_path}/scored")
        ).count()
        == 7
    )

    run(
        "stream-daily",
        reviews=REVIEWS,
        model=empty_dir,
        threshold=0.99,
        table=tmp_path / "days",
    )
    assert dashboards.daily_counts_table(spark, f"{tmp_path}/days").read().first()[
        1:
    ] == (0, 5, 0, 0)


@pytest.mark.parametrize(
    "job, inputs, read, n_rows",
    [
        ("stream-scores", dict(lines=REVIEWS), files.read_scored, 5),
        ("stream-f1", dict(reviews=REVIEWS), dashboards.window_f1_table, 4),
        (
            "stream-states",
            dict(reviews=REVIEWS, businesses=BUSINESSES),
            dashboards.state_table,
            4,
        ),
        (
            "stream-leaders",
            dict(reviews=REVIEWS, businesses=BUSINESSES),
            dashboards.read_leaders,
            3,
        ),
        ("stream-bursts", dict(reviews=REVIEWS), bursts.runs_table, 1),
        (
            "stream-edits",
            dict(edits=[made_up.edit(1, "a", 0)]),
            edit_counts.counts_table,
            1,
        ),
    ],
)
def test_streaming_jobs(
    spark, run, empty_dir, tmp_path, set_conf, job, inputs, read, n_rows
):
    set_conf("spark.sql.shuffle.partitions", "2")
    run(job, model=empty_dir, table=tmp_path / "table", **inputs)
    output_table = read(spark, f"{tmp_path}/table")
    assert (
        output_table.read() if isinstance(output_table, KeyedTable) else output_table
    ).count() == n_rows


@pytest.mark.parametrize(
    "job, inputs, table, n_rows",
    [
        ("ingest-reviews", dict(lines=REVIEWS), "accepted", 6),
        ("ingest-businesses", dict(lines=BUSINESSES * 2), "accepted", 2),
        ("prepare", dict(reviews=REVIEWS), "", 4),
    ],
)
def test_ingest_and_prepare_jobs(spark, run, tmp_path, job, inputs, table, n_rows):
    run(job, output=tmp_path / "out", **inputs)
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == n_rows


def test_profile_raw_and_apply_delivery(spark, run, empty_dir, tmp_path):
    lines = [
        dict(review_id="x", business_id="b1", text=BAD),
        dict(review_id="y", business_id=7, text=[]),
    ]
    lines += [dict(text=""), "no object"]
    delivery = dict(
        review_lines=lines,
        business_lines=[dict(business_id="b3", state=1), dict(categories="A, A,B")],
    )
    run("profile-raw", output=tmp_path / "profile", **delivery)
    profile = {
        row[:2]: row.value
        for row in profiling.read_profile(spark, f"{tmp_path}/profile").collect()
    }
    assert profile == {
        **{("unfilled", name): 3 for name in REVIEWS[0]},
        **{
            ("unfilled", "review_id"): 1,
            ("unfilled", "business_id"): 1,
            ("unfilled", "text"): 0,
        },
        **{("counts", "review_rows"): 2, ("counts", "businesses_reviewed"): 2},
        **{("counts", "business_rows"): 2, ("counts", "businesses_listed"): 2},
        **{("category", "A"): 1, ("category", "A,B"): 1, ("state", None): 2},
    }

    table_options = dict(
        reviews=REVIEWS,
        businesses=BUSINESSES,
        model=empty_dir,
        table=tmp_path / "tables",
    )
    run("apply-delivery", output=tmp_path / "out", **table_options, **delivery)
    summary_df = spark.read.parquet(f"{tmp_path}/out/business_sentiment").select(
        "business_id", "negative", "n_new"
    )
    assert to_sorted_tuples(summary_df) == [("b1", 2, 1), ("b2", 0, 0)]


def test_reloaded_classifier_produces_same_margins(spark, tmp_path):
    reviews_df = to_dataframe(spark, "reviews", generate_training_reviews(30))
    model = training.save_classifier(
        reviews_df, ["food"], f"{tmp_path}/model", setting=SvmParams(max_iter=5)
    )
    classified_df = training.classify_with_saved_model(reviews_df, f"{tmp_path}/model")
    assert (
        classified_df.select("margin").collect()
        == model.transform(reviews_df).select("margin").collect()
    )


def test_training_table_is_partitioned_by_split(spark, tmp_path):
    reviews_df = to_dataframe(
        spark,
        "reviews",
        generate_training_reviews(100) + [review("x", None), review("y", stars=0.0)],
    )
    assert training.write_training_table(reviews_df, [], f"{tmp_path}/table") == 2
    splits = [
        spark.read.parquet(f"{tmp_path}/table/split={name}")
        for name in ("train", "validation", "test")
    ]
    assert sum(split_df.count() for split_df in splits) == 100


def test_timestamps_without_offset_are_parsed_as_utc(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps(dict(review_id="a", posted_at="2023-12-25 00:00:00"))
    )
    epoch_seconds = (
        read_reviews(spark, str(tmp_path))
        .selectExpr("unix_seconds(posted_at)")
        .first()[0]
    )
    assert epoch_seconds == made_up.START.timestamp()


def test_report_round_trip_preserves_edge_case_text(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "back\\slash\\",
        '\\"',
        '""',
    ]
    rows = list(enumerate(texts))
    write_report(
        create_small_df(spark, rows, "n int, text string"), f"{tmp_path}/report"
    )
    assert (
        read_report(spark, f"{tmp_path}/report", "n int, text string").collect() == rows
    )
