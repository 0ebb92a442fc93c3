"""Turn a raw corpus into token IDs for training: filter by quality, deduplicate, decontaminate, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last returns rows of ``docs`` with the input schema.
See the operators' docstrings for how nulls, empty texts and duplicate rows are handled.

When run as a script, it calls ``build``, which checkpoints each stage to an output directory and can resume.
"""

from __future__ import annotations

import argparse
import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plaudit.llm import decontamination, mixing, near_duplicates, quality, token_store
from plaudit.llm.queries import read_table, training_labels, write_and_verify_tokens
from plaudit.session import build_session, store
from plaudit.sources.files import Location

log = logging.getLogger("plaudit.corpus_pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents in ``sf_dir`` and use it to filter ``docs``."""
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return model.keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store to the shared directory and return each document's location and checksum."""
    return write_and_verify_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def build(spark: SparkSession, data_dir: str, output: str, tokenizer_file: str) -> str:
    """Run all stages, checkpoint each result under ``output`` and return the token store's path.

    Stages already completed for this ``data_dir`` are skipped, so an interrupted run loses at most one stage
    and changing the tokenizer reruns only the last. The input tables must therefore not change between runs.
    """
    tokenizer_bytes = Path(tokenizer_file).read_bytes()
    source_uri = Location(spark, data_dir).uri.encode()
    docs = read_table(spark, data_dir, "documents")
    *selection_stages, (encoding_stage_name, _) = STAGES
    for name, stage in selection_stages:
        stage_dir = _run_stage_if_needed(
            spark,
            output,
            name,
            source_uri,
            lambda path: stage(spark, docs, data_dir).write.parquet(path),
        )
        docs = spark.read.schema(docs.schema).parquet(stage_dir)
        log.info("%s: %d documents in %s", name, docs.count(), stage_dir)
    return _run_stage_if_needed(
        spark,
        output,
        encoding_stage_name,
        source_uri + tokenizer_bytes,
        lambda path: token_store.write_tokens(docs, path, tokenizer_file),
    )


def _run_stage_if_needed(
    spark: SparkSession,
    output: str,
    stage: str,
    inputs: bytes,
    write: Callable[[str], None],
) -> str:
    """Return the stage's output path. Without a completion marker for these inputs, run it in a new directory."""
    prefix = f"{stage}-{hashlib.sha256(inputs).hexdigest()[:12]}-"
    for name in Location(spark, f"{output}/_finished").children():
        if name.startswith(prefix):
            return f"{output}/{name}"
    name = prefix + uuid.uuid4().hex[:12]
    write(f"{output}/{name}")
    Location(spark, f"{output}/_finished/{name}").create()
    return f"{output}/{name}"


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus from the command line and print the path of its token store."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)
    with build_session("plaudit corpus") as spark:
        print(build(spark, args.data, args.output, args.tokenizer))


if __name__ == "__main__":
    main()
