import json

from plaudit.jobs import ingest
from plaudit.jobs.refresh import SentimentTables
from plaudit.operators.validation import infer_fields
from plaudit.sources.records import read_lines, stream_lines
from plaudit.sources.reports import create_small_df
from plaudit.streaming import files
from tests.comparison import to_sorted_tuples
from tests.failures import CountingModel
from tests.made_up import BAD, MALFORMED_LINES, GOOD, to_dataframe, business, review


def create_raw_lines_df(spark, lines):
    rows = [("made up", *indexed_line) for indexed_line in enumerate(lines)]
    return create_small_df(spark, rows, "source string, line_id long, raw_line string")


def test_accepts_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    # All lines are synthetic, and most are deliberately invalid.
    valid_lines = [
        '{"review_id":"","useful":-9223372036854775808,"stars":123456789012345678901234567890,"x":[{}]}'
    ]
    invalid_lines = [
        *(line for line in MALFORMED_LINES if line.strip()),
        "\N{NO-BREAK SPACE}",
        '{"review_id":null}',
        '{"Review_id":"a"}',
        '{"review_id":"a"}]',
        '{"review_id":"a",}',
        '{"review_id":"a","review_id":7}',
        '{"review_id":"a","stars":NaN}',
        '{"review_id":"a","stars":true}',
        '{"review_id":"a","useful":01}',
        '{"review_id":"a","useful":1e2}',
        '{"review_id":"a","useful":9223372036854775808}',
        '{"review_id":"a","text":{"nested":"object"}}',
        '{"review_id":"a","text":"raw\ttab"}',
    ]
    ingest.ingest_reviews(
        create_raw_lines_df(spark, [*valid_lines, *invalid_lines, "", "\t "]),
        f"{tmp_path}/out",
    )

    (accepted,) = spark.read.parquet(f"{tmp_path}/out/accepted").collect()
    assert (accepted.review_id, accepted.useful, accepted.stars) == (
        "",
        -(2**63),
        1.2345678901234568e29,
    )
    quarantined_rows = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted(row.bad_line for row in quarantined_rows) == sorted(invalid_lines)
    assert "bad_line" not in accepted.asDict()


def test_business_deduplication_keeps_last_line_of_last_file(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "in").mkdir()
    for file_name, n_lines in (("1.json", 300), ("2.json", 200)):
        lines = [
            f'{{"business_id":"b","name":"{file_name} line {i}"}}'
            for i in range(n_lines)
        ]
        (tmp_path / "in" / file_name).write_text("\n".join([*lines, "made-up junk"]))

    businesses_df = ingest.ingest_businesses(
        read_lines(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    ).accepted
    assert to_sorted_tuples(businesses_df) == [
        ("b", "2.json line 199", None, None, None, 500)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "bad_line", "n_lines"
    )
    assert to_sorted_tuples(quarantine_df) == [("made-up junk", 2)]


def test_infer_fields_returns_expected_types(spark):
    lines = [
        '{"n":1,"big":1,"mix":{"hidden":1},"deep":{"er":{"est":4.0}},"nothing":null,"a b":[{"x":1}]}',
        '{"n":2.5,"big":9223372036854775808,"mix":true,"deep":{"er":null},"N":1}',
        '["no object"]',
    ]
    assert to_sorted_tuples(
        infer_fields(create_raw_lines_df(spark, lines)).drop("source")
    ) == [
        ("N", "long", 1),
        ("a b", "array", 1),
        ("big", "double", 2),
        ("deep", "struct", 2),
        ("deep.er", "struct", 1),
        ("deep.er.est", "double", 1),
        ("mix", "string", 2),
        ("n", "double", 2),
        ("nothing", "string", 0),
    ]


def test_all_jobs_keep_last_value_of_duplicate_json_key(
    spark, toy_model, tmp_path, set_conf
):
    line = '{"review_id":"a","business_id":"x","business_id":"b","text":"good","extra":{"k":1,"k":"two"}}'
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.json").write_text(line)
    set_conf("spark.sql.variant.allowDuplicateKeys", "false")
    files.start_scoring(
        stream_lines(spark, f"{tmp_path}/in"), toy_model, f"{tmp_path}/scored"
    ).awaitTermination()
    assert files.read_scored(spark, f"{tmp_path}/scored").first()[:2] == (
        "a",
        "positive",
    )

    lines_df = create_raw_lines_df(spark, [line])
    assert (
        ingest.ingest_reviews(lines_df, f"{tmp_path}/reviews")
        .accepted.first()
        .business_id
        == "b"
    )
    assert (
        ingest.ingest_businesses(lines_df, f"{tmp_path}/businesses")
        .accepted.first()
        .business_id
        == "b"
    )
    assert ("extra.k", "string", 1) in to_sorted_tuples(
        infer_fields(lines_df).drop("source")
    )


def test_apply_delivery_scores_only_new_reviews_and_is_idempotent(
    spark, toy_model, tmp_path
):
    def open_tables(model):
        return SentimentTables(spark, f"{tmp_path}/tables", model)

    def to_lines_df(*records):
        return create_raw_lines_df(spark, map(json.dumps, records))

    initial_reviews = [
        review("old"),
        review("old"),
        review("silent", None),
        review("early", BAD, business_id="b2"),
    ]
    initial_businesses_df = to_dataframe(spark, "businesses", [business("b1")])
    open_tables(toy_model).load_initial(
        to_dataframe(spark, "reviews", initial_reviews), initial_businesses_df
    )
    incoming_reviews = [("old", BAD), ("silent", GOOD), ("new", BAD), ("new", GOOD)]
    delivery = (
        to_lines_df(
            *(
                dict(review_id=review_id, business_id="b1", text=text)
                for review_id, text in incoming_reviews
            )
        ),
        to_lines_df(
            dict(business_id="b1", name="Renamed"),
            dict(business_id="b2", name="Opened", state="BB"),
        ),
    )
    expected = [("b1", "Renamed", None, 1, 0, 1, 1), ("b2", "Opened", "BB", 1, 0, 0, 0)]

    model = CountingModel(toy_model)
    assert (
        to_sorted_tuples(
            open_tables(model).apply_delivery(*delivery, f"{tmp_path}/first")
        )
        == expected
    )
    assert (
        "Opened"
        in next((tmp_path / "first" / "top_negative").glob("*.csv")).read_text()
    )
    paths_before_rerun = sorted((tmp_path / "tables").rglob("*"))
    assert (
        to_sorted_tuples(
            open_tables(model).apply_delivery(*delivery, f"{tmp_path}/again")
        )
        == expected
    )
    assert (
        model.n_scored == 1
        and sorted((tmp_path / "tables").rglob("*")) == paths_before_rerun
    )
