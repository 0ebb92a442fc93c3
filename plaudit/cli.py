"""Command-line interface with one subcommand per job. ``python -m plaudit --help`` lists them."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.labels import DEFAULT_THRESHOLD
from plaudit.jobs import backfill, edits, ingest, profiling, refresh, scoring, training
from plaudit.models import external, onnx_models
from plaudit.models.experiments import split_examples
from plaudit.models.frozen import FrozenModel
from plaudit.models.heads import HEAD_READERS
from plaudit.models.solvers import SOLVERS
from plaudit.models.svm import Search
from plaudit.models.text_features import CountFeatures, ReviewTokenizer, TfidfFeatures
from plaudit.operators.cleaning import prepare_training_reviews
from plaudit.session import build_session
from plaudit.sources import records, schemas
from plaudit.sources.files import Location
from plaudit.sources.tables import read_stop_words, read_table
from plaudit.streaming import bursts, dashboards, edit_counts, files

OPTIONS = {
    "name": dict(help="a function in plaudit.plans, such as terms.polar_terms"),
    "--data-dir": dict(
        required=True, help="the folder that holds each table as <name>.parquet"
    ),
    "--reviews": dict(required=True, help="review files"),
    "--businesses": dict(required=True, help="business files"),
    "--edits": dict(required=True, help="files of review edits"),
    "--lines": dict(required=True, help="raw JSON Lines files"),
    "--review-lines": dict(required=True, help="raw JSON Lines files of reviews"),
    "--business-lines": dict(required=True, help="raw JSON Lines files of businesses"),
    "--prepared": dict(
        action="store_true", help="--reviews names a table that 'prepare' wrote"
    ),
    "--output": dict(required=True, help="a folder that does not exist yet"),
    "--table": dict(
        required=True,
        help="the table's folder; the job continues where it last stopped",
    ),
    "--format": dict(
        choices=records.FILE_FORMATS,
        default="json",
        help="of the input files (default: json)",
    ),
    "--review-schema": dict(
        help="DDL of the review fields if they are not the standard ones, or 'infer'"
    ),
    "--model": dict(
        required=True, help="the folder with word_vectors.parquet and the head's table"
    ),
    "--head": dict(
        choices=list(HEAD_READERS), default="sentiment_head", help="the head's table"
    ),
    "--head-dir": dict(
        help="the folder with the head's table, if it is not the model's"
    ),
    "--threshold": dict(
        type=float,
        default=DEFAULT_THRESHOLD,
        help="below this confidence a review is neutral",
    ),
    "--encoder": dict(required=True, help="the sentence encoder's ONNX file"),
    "--tokenizer": dict(required=True, help="the encoder's tokenizer.json"),
    "--window": dict(
        type=int,
        help="the most tokens that the encoder takes at once (default: any number)",
    ),
    "--classifier": dict(
        required=True, help="the ONNX file that maps embeddings to two probabilities"
    ),
    "--report-on": dict(
        metavar="BUSINESSES",
        help="business files, to write the reports of 'score' as well",
    ),
    "--saved-model": dict(required=True, help="the model folder that 'train' wrote"),
    "--stop-words": dict(
        help="a folder with stop_words.parquet (default: Spark's English list)"
    ),
    "--vocabulary-size": dict(
        type=int, default=CountFeatures.size, help="of the count branch"
    ),
    "--buckets": dict(
        type=int, default=TfidfFeatures.size, help="of the TF-IDF branch"
    ),
    "--penalties": dict(
        type=float, nargs="+", default=Search.reg_params, help="L2 penalties to try"
    ),
    "--iteration-limits": dict(
        type=int, nargs="+", default=Search.max_iters, help="iteration limits to try"
    ),
    "--tolerance": dict(
        type=float,
        default=Search.tolerance,
        help="a fit stops once it gains less than this",
    ),
    "--solver": dict(
        choices=list(SOLVERS),
        default="linear-svc",
        help="how to fit the SVMs (default: linear-svc)",
    ),
    "--months-at-once": dict(
        type=int,
        default=backfill.MAX_CONCURRENT_MONTHS,
        help="the most work that a stop can lose",
    ),
    "--max-months": dict(type=int, help="end the run after this many months"),
    "--interval": dict(
        help="run until stopped, with a batch this often, e.g. '1 minute' (default: catch up)"
    ),
    "--files-per-batch": dict(type=int, help="the most new files that one batch reads"),
}

REVIEW_OPTIONS = ("--reviews", "--format", "--review-schema")
RAW_INPUT_OPTIONS = ("--review-lines", "--business-lines")
MODEL_OPTIONS = ("--model", "--head", "--head-dir", "--threshold")
TUNING_OPTIONS = (
    "--vocabulary-size",
    "--buckets",
    "--penalties",
    "--iteration-limits",
    "--tolerance",
    "--solver",
)
ONNX_OPTIONS = ("--encoder", "--tokenizer", "--window", "--classifier", "--threshold")
STREAM_OPTIONS = (*MODEL_OPTIONS, "--table", "--interval", "--files-per-batch")


def _read_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    schema = (
        None if args.review_schema == "infer" else args.review_schema or schemas.REVIEWS
    )
    return records.read_reviews(spark, args.reviews, schema, args.format)


def _read_reviews_with_optional_fields(
    spark: SparkSession, args: Namespace
) -> DataFrame:
    """Read reviews for a job that drops incomplete rows, allowing optional standard fields to be absent."""
    reviews = _read_reviews(spark, args)
    required_columns = {None: schemas.REQUIRED_REVIEW_FIELDS, "infer": ()}.get(
        args.review_schema, reviews.columns
    )
    return records.drop_all_null_columns(reviews, required_columns)


def _read_review_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    schema = (
        _read_reviews(spark, args).schema if args.review_schema else schemas.REVIEWS
    )
    return records.stream_records(
        spark, args.reviews, schema, args.format, args.files_per_batch
    )


def _read_businesses(spark: SparkSession, args: Namespace) -> DataFrame:
    return records.read_businesses(spark, args.businesses, file_format=args.format)


def _read_raw_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return records.read_lines(spark, args.review_lines), records.read_lines(
        spark, args.business_lines
    )


def _model(spark: SparkSession, args: Namespace) -> FrozenModel:
    return FrozenModel.load(spark, args.model, args.head, args.head_dir, args.threshold)


def _load_stop_words(spark: SparkSession, args: Namespace) -> list[str]:
    if args.stop_words:
        return read_stop_words(spark, args.stop_words)
    return StopWordsRemover.loadDefaultStopWords("english")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as Parquet."""
    Location(spark, args.output).require_absent()
    pkgutil.resolve_name(f"plaudit.plans.{args.name}")(
        spark, args.data_dir
    ).write.parquet(args.output)


def profile(spark: SparkSession, args: Namespace) -> None:
    """Count rows and businesses, and rank categories and states."""
    profiling.write_profile(
        _read_reviews_with_optional_fields(spark, args),
        _read_businesses(spark, args),
        args.output,
    )


def profile_raw(spark: SparkSession, args: Namespace) -> None:
    """Profile raw files and report which missing values cause reviews to be dropped."""
    profiling.write_raw_profile(*_read_raw_inputs(spark, args), args.output)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score reviews with a frozen model; report top businesses, states and F1."""
    scoring.score_and_report(
        _read_reviews(spark, args),
        _read_businesses(spark, args),
        _model(spark, args),
        args.output,
    )


def annotate(spark: SparkSession, args: Namespace) -> None:
    """Annotate reviews with an ONNX sentence encoder and classifier."""
    encoder_loader = onnx_models.make_encoder_loader(
        spark, args.encoder, args.tokenizer, args.window
    )
    head_loader = onnx_models.make_head_loader(spark, args.classifier)
    annotated = external.annotate(
        records.repartition_to_cores(_read_reviews(spark, args)),
        encoder_loader,
        head_loader,
        args.threshold,
    )
    businesses = args.report_on and records.read_businesses(
        spark, args.report_on, file_format=args.format
    )
    scoring.store_annotations(annotated, args.output, businesses)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Label, tokenize and split the valid reviews, and write them as a training table."""
    training.write_training_table(
        _read_reviews_with_optional_fields(spark, args),
        _load_stop_words(spark, args),
        args.output,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune and evaluate the count and TF-IDF classifiers; save metrics, predictions and the TF-IDF model."""
    count_features = CountFeatures(args.vocabulary_size)
    tfidf_features = TfidfFeatures(args.buckets)
    search = Search(
        args.penalties,
        args.iteration_limits,
        tolerance=args.tolerance,
        solver=SOLVERS[args.solver],
    )
    if args.prepared:
        tokenizer = training.load_training_tokenizer(args.reviews)
        examples = training.read_training_table(spark, args.reviews)
    else:
        tokenizer = ReviewTokenizer(_load_stop_words(spark, args))
        examples = split_examples(
            prepare_training_reviews(_read_reviews_with_optional_fields(spark, args)),
            tokenizer,
        )
    training.train_and_report(
        examples, tokenizer, args.output, count_features, tfidf_features, search
    )


def classify(spark: SparkSession, args: Namespace) -> None:
    """Classify reviews that have text using a saved TF-IDF model; write each with its margin and prediction."""
    training.classify_with_saved_model(
        _read_reviews(spark, args), args.saved_model
    ).write.parquet(args.output)


def retrain_head(spark: SparkSession, args: Namespace) -> None:
    """Fit a new linear head on the frozen embeddings, for use as --head-dir."""
    training.retrain_head(
        _read_reviews_with_optional_fields(spark, args),
        read_table(spark, args.model, "word_vectors"),
        args.output,
    )


def ingest_reviews(spark: SparkSession, args: Namespace) -> None:
    """Load raw review lines into a typed table and quarantine invalid lines."""
    ingest.ingest_reviews(records.read_lines(spark, args.lines), args.output)


def ingest_businesses(spark: SparkSession, args: Namespace) -> None:
    """Load raw business lines into a table with one row per business and quarantine invalid lines."""
    ingest.ingest_businesses(records.read_lines(spark, args.lines), args.output)


def apply_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge a raw batch into the stored tables and refresh the reports, running the initial load if needed."""
    tables = refresh.SentimentTables(spark, args.table, _model(spark, args))
    tables.load_initial(_read_reviews(spark, args), _read_businesses(spark, args))
    tables.apply_delivery(*_read_raw_inputs(spark, args), args.output)


def score_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill scores for all reviews month by month; rerun to resume."""
    backfill.backfill(
        _read_reviews(spark, args),
        _model(spark, args),
        args.table,
        args.months_at_once,
        args.max_months,
    )


def merge_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge edits into a table of scored reviews, running the initial load if needed."""
    table = edits.open_scored_table(spark, args.table)
    model = _model(spark, args)
    edits.load_initial(table, _read_reviews(spark, args), model)
    edits.apply_edits(
        table,
        records.read_records(spark, args.edits, schemas.REVIEW_EDITS, args.format),
        model,
    )


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score raw review files as they arrive."""
    lines = records.stream_lines(spark, args.lines, args.files_per_batch)
    files.start_scoring(
        lines, _model(spark, args), args.table, args.interval
    ).awaitTermination()


def stream_daily(spark: SparkSession, args: Namespace) -> None:
    """Maintain sentiment counts per posting date."""
    reviews = _read_review_stream(spark, args)
    model = _model(spark, args)
    dashboards.start_daily_counts(
        reviews, model, args.table, args.interval
    ).awaitTermination()


def stream_f1(spark: SparkSession, args: Namespace) -> None:
    """Track the model's F1 against star ratings over sliding four-week windows."""
    reviews = _read_review_stream(spark, args)
    model = _model(spark, args)
    dashboards.start_window_f1(
        reviews, model, args.table, args.interval
    ).awaitTermination()


def stream_states(spark: SparkSession, args: Namespace) -> None:
    """Maintain sentiment counts per state."""
    reviews = _read_review_stream(spark, args)
    businesses = _read_businesses(spark, args)
    model = _model(spark, args)
    dashboards.start_state_counts(
        reviews, businesses, model, args.table, args.interval
    ).awaitTermination()


def stream_leaders(spark: SparkSession, args: Namespace) -> None:
    """Maintain leaderboards of businesses by positive and by negative review count."""
    reviews = _read_review_stream(spark, args)
    businesses = _read_businesses(spark, args)
    model = _model(spark, args)
    dashboards.start_leaderboard(
        reviews, businesses, model, args.table, args.interval
    ).awaitTermination()


def stream_bursts(spark: SparkSession, args: Namespace) -> None:
    """Track bursts of negative reviews per business."""
    reviews = _read_review_stream(spark, args)
    model = _model(spark, args)
    bursts.start_burst_tracking(
        reviews, model, args.table, args.interval
    ).awaitTermination()


def stream_edits(spark: SparkSession, args: Namespace) -> None:
    """Maintain sentiment counts per business from a stream of edits."""
    stream = records.stream_records(
        spark, args.edits, schemas.REVIEW_EDITS, args.format, args.files_per_batch
    )
    edit_counts.start_edit_counts(
        stream, _model(spark, args), args.table, args.interval
    ).awaitTermination()


COMMANDS = {
    query: ("name", "--data-dir", "--output"),
    profile: (*REVIEW_OPTIONS, "--businesses", "--output"),
    profile_raw: (*RAW_INPUT_OPTIONS, "--output"),
    score: (*REVIEW_OPTIONS, "--businesses", *MODEL_OPTIONS, "--output"),
    annotate: (*REVIEW_OPTIONS, *ONNX_OPTIONS, "--report-on", "--output"),
    prepare: (*REVIEW_OPTIONS, "--stop-words", "--output"),
    train: (*REVIEW_OPTIONS, "--prepared", "--stop-words", *TUNING_OPTIONS, "--output"),
    classify: (*REVIEW_OPTIONS, "--saved-model", "--output"),
    retrain_head: (*REVIEW_OPTIONS, "--model", "--output"),
    ingest_reviews: ("--lines", "--output"),
    ingest_businesses: ("--lines", "--output"),
    apply_delivery: (
        *REVIEW_OPTIONS,
        "--businesses",
        *RAW_INPUT_OPTIONS,
        *MODEL_OPTIONS,
        "--table",
        "--output",
    ),
    score_history: (
        *REVIEW_OPTIONS,
        *MODEL_OPTIONS,
        "--table",
        "--months-at-once",
        "--max-months",
    ),
    merge_edits: (*REVIEW_OPTIONS, "--edits", *MODEL_OPTIONS, "--table"),
    stream_scores: ("--lines", *STREAM_OPTIONS),
    stream_daily: (*REVIEW_OPTIONS, *STREAM_OPTIONS),
    stream_f1: (*REVIEW_OPTIONS, *STREAM_OPTIONS),
    stream_states: (*REVIEW_OPTIONS, "--businesses", *STREAM_OPTIONS),
    stream_leaders: (*REVIEW_OPTIONS, "--businesses", *STREAM_OPTIONS),
    stream_bursts: (*REVIEW_OPTIONS, *STREAM_OPTIONS),
    stream_edits: ("--edits", "--format", *STREAM_OPTIONS),
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using the function's name and docstring."""
    parser = ArgumentParser(
        prog="plaudit", description="Sentiment analytics for customer reviews."
    )
    subcommands = parser.add_subparsers(required=True, metavar="job")
    for job, options in COMMANDS.items():
        subcommand = subcommands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        for option in options:
            subcommand.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job in the given session, or in a new session that is stopped when the job ends."""
    args = build_parser().parse_args(argv)
    if spark is not None:
        args.job(spark, args)
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)
    with build_session(f"plaudit {args.job.__name__}") as session:
        args.job(session, args)
