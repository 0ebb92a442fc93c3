"""Jobs that train sentiment classifiers and store their data, metrics and models."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.term_counts import bucket_counts
from plaudit.models.batches import LinearHead
from plaudit.models.experiments import (
    ExperimentResult,
    evaluate_held_out,
    run_prepared_experiment,
    split_examples,
)
from plaudit.models.frozen import embed
from plaudit.models.heads import fit_linear_head, linear_head_to_df
from plaudit.models.svm import Search, SvmParams, train_svm
from plaudit.models.text_features import (
    CountFeatures,
    FeatureSpec,
    ReviewTokenizer,
    TfidfFeatures,
)
from plaudit.operators.cleaning import (
    drop_incomplete,
    prepare_training_reviews,
    drop_null_text,
)
from plaudit.operators.sampling import undersample
from plaudit.session import materialize, run_in_parallel, store
from plaudit.sources.files import Location
from plaudit.sources.reports import create_metrics_df, create_small_df, write_report
from plaudit.sources.tables import table_path

log = logging.getLogger(__name__)

TRAINING_TABLE_SCHEMA = (
    "review_id string, label int, tokens array<string>, text string, split string"
)
PREDICTIONS_SCHEMA = "review_id string, split string, text string, label int, count_prediction int, tfidf_prediction int"
EVALUATION_SCHEMA = (
    "branch string, split string, f1_score double, tn long, fp long, fn long, tp long"
)


def write_training_table(
    reviews: DataFrame, stop_words: Iterable[str], output: str
) -> int:
    """Label and tokenize valid reviews, write them partitioned by split, and return the number of dropped reviews.

    The tokenizer is saved with the table so that training and inference use the same preprocessing.
    """
    tokenizer = ReviewTokenizer(stop_words)
    split_examples(prepare_training_reviews(reviews), tokenizer).write.parquet(
        output, partitionBy="split"
    )
    tokenizer.save(f"{output}/_tokenizer")
    n_valid = read_training_table(reviews.sparkSession, output).count()
    n_dropped = reviews.count() - n_valid
    log.info(
        "kept %d reviews and dropped %d that are incomplete or have no valid rating",
        n_valid,
        n_dropped,
    )
    return n_dropped


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a training table in the format expected by ``run_experiment``."""
    return spark.read.schema(TRAINING_TABLE_SCHEMA).parquet(path)


def load_training_tokenizer(path: str) -> ReviewTokenizer:
    """Load the tokenizer saved with the training table at ``path``."""
    return ReviewTokenizer.load(f"{path}/_tokenizer")


def train_and_report(
    examples: DataFrame,
    tokenizer: ReviewTokenizer,
    output: str,
    counts: CountFeatures = CountFeatures(),
    tfidf: TfidfFeatures = TfidfFeatures(),
    search: Search = Search(),
) -> None:
    """Tune a count-vector classifier (``cv``) and an undersampled TF-IDF classifier (``tfidf``) on the same split.

    ``examples`` is a training table or the result of ``split_examples``. Writes to the new directory ``output``:

    - ``metrics`` (CSV): each branch's best ``regParam`` and ``maxIter``, and its test F1.
    - ``evaluation`` (CSV): each branch's F1 and confusion counts on validation and test.
    - ``predictions`` (Parquet): the validation and test rows with text, label and both predictions.
    - ``model``: the TF-IDF classifier, for use with ``classify_with_saved_model``.
    """
    spark = examples.sparkSession
    Location(spark, output).require_absent()
    is_held_out = F.col("split") != "train"
    hashed = examples.withColumn("term_counts", bucket_counts("tokens", tfidf.size))
    prepared = store(
        hashed.withColumn("text", F.when(is_held_out, F.col("text"))),
        "examples",
        ["split"],
    )

    def run_branch(features: FeatureSpec) -> ExperimentResult:
        return run_prepared_experiment(
            prepared, features, balance=features is tfidf, search=search
        )

    branches = dict(
        zip(
            ("cv", "tfidf"),
            run_in_parallel(run_branch, (counts, tfidf), spark, at_a_time=2),
        )
    )

    pred_cols = {"cv": "count_prediction", "tfidf": "tfidf_prediction"}
    held_out = prepared.filter(is_held_out)
    for branch, experiment in branches.items():
        held_out = experiment.with_prediction(held_out, pred_cols[branch])
    held_out.select(
        "review_id", "split", "text", "label", *pred_cols.values()
    ).write.parquet(f"{output}/predictions")

    metrics, evaluation_rows = {}, []
    for branch, experiment in branches.items():
        predictions = read_predictions(spark, output).withColumnRenamed(
            pred_cols[branch], "prediction"
        )
        split_metrics = evaluate_held_out(experiment.name, predictions)
        metrics[f"best_{branch}_regParam"] = experiment.tuned.best.reg_param
        metrics[f"best_{branch}_maxIter"] = experiment.tuned.best.max_iter
        metrics[f"{branch}_f1_score"] = (
            split_metrics["test"].f1 if "test" in split_metrics else None
        )
        for split, (f1, (negatives, positives)) in sorted(split_metrics.items()):
            evaluation_rows.append((branch, split, f1, *negatives, *positives))

    tfidf_result = branches["tfidf"]
    tfidf.assemble(tokenizer, [tfidf_result.featurizer, tfidf_result.tuned.model]).save(
        f"{output}/model"
    )
    write_report(
        create_small_df(spark, evaluation_rows, EVALUATION_SCHEMA),
        f"{output}/evaluation",
    )
    write_report(create_metrics_df(spark, metrics), f"{output}/metrics")


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the held-out predictions written by ``train_and_report``."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{output}/predictions")


def save_tfidf_features(
    reviews: DataFrame,
    stop_words: Iterable[str],
    path: str,
    tfidf: TfidfFeatures = TfidfFeatures(),
) -> None:
    """Fit TF-IDF on the complete reviews and save the pipeline that transforms ``text`` into ``features``."""
    Location(reviews.sparkSession, path).require_absent()
    tfidf.pipeline(ReviewTokenizer(stop_words)).fit(drop_incomplete(reviews)).save(path)


def save_classifier(
    reviews: DataFrame,
    stop_words: Iterable[str],
    path: str,
    features: FeatureSpec = TfidfFeatures(),
    setting: SvmParams = SvmParams(),
) -> PipelineModel:
    """Undersample the valid reviews, fit a single SVM and save it with its feature pipeline."""
    Location(reviews.sparkSession, path).require_absent()
    tokenizer = ReviewTokenizer(stop_words)
    balanced = undersample(prepare_training_reviews(reviews))
    prepared = materialize(
        features.prepare(tokenizer.transform(balanced).select("label", "tokens"))
    )
    featurizer = features.fit(prepared)
    model = features.assemble(
        tokenizer, [featurizer, train_svm(featurizer.transform(prepared), setting)]
    )
    model.save(path)
    return model


def classify_with_saved_model(reviews: DataFrame, path: str) -> DataFrame:
    """Return reviews with non-null text, adding ``margin`` and ``prediction`` from a saved classifier."""
    return (
        PipelineModel.load(path)
        .transform(drop_null_text(reviews))
        .select(*reviews.columns, "margin", "prediction")
    )


def retrain_head(
    reviews: DataFrame, word_vectors: DataFrame, output: str
) -> LinearHead:
    """Fit a new linear head on the frozen embeddings, and save it for ``FrozenModel.load(head_dir=output)``."""
    spark = reviews.sparkSession
    Location(spark, output).require_absent()
    head = fit_linear_head(
        embed(prepare_training_reviews(reviews).select("label", "text"), word_vectors)
    )
    linear_head_to_df(spark, head).write.parquet(table_path(output, "sentiment_head"))
    return head
