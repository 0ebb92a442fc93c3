"""Detect and redact personal data (PII) with strict rules and a boosted-tree span classifier.

Strict rules handle the unambiguous cases. High-recall generators propose additional candidate spans:
obfuscated email addresses, IPv6 addresses, national phone numbers, card numbers adjacent to other digits,
social security and bank account numbers, and secrets. Boosted trees score each by its format and context.
Scores are calibrated on a holdout set, and each PII kind gets the lowest threshold that meets a target precision.

The corpus is scanned once with no shuffle. Null text is treated as empty. Rows are processed independently,
so duplicate rows and null ids are preserved.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from plaudit.functions.draws import ticket
from plaudit.llm.kernels.boosting import BoostedTrees
from plaudit.llm.kernels.isotonic import Calibration
from plaudit.llm.kernels.personal_spans import (
    KINDS,
    N_FEATURES,
    Span,
    candidates,
    extract_features,
    strict_spans,
)
from plaudit.llm.personal_examples import SPANS_TYPE
from plaudit.llm.text_udf import map_texts
from plaudit.session import ship_package

MAX_TRAINING_CANDIDATES = 50_000

_DETECTION_TYPE = pa.struct(
    {"strict_spans": SPANS_TYPE, "spans": SPANS_TYPE, "redacted": pa.string()}
)
_LABELLED_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.int64(),
        "label": pa.bool_(),
        "features": pa.list_(pa.float64()),
    }
)
_HOLDOUT_MODULUS = 3
_CANDIDATES_PER_CALL = 4096


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII detector. ``thresholds`` holds the minimum probability for redaction for each of ``KINDS``."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: np.ndarray

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, strict_spans, spans, redacted)`` for each document.

        Spans are ``(kind, start, end)`` with end-exclusive code point offsets, sorted by start and then kind.
        ``spans`` contains all strict matches and the accepted candidates; when candidates overlap, the
        highest-scoring one is kept. ``redacted`` replaces each span with a placeholder such as ``[EMAIL]``.
        """
        detections = map_texts(
            self._find_in_batch,
            from_arrow_type(_DETECTION_TYPE).simpleString(),
            F.make_valid_utf8("text"),
        )
        return docs.select("doc_id", "text", detections.alias("found")).select(
            "doc_id",
            "found.strict_spans",
            "found.spans",
            F.coalesce("found.redacted", "text").alias("redacted"),
        )

    def _find_in_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._find_in(text.decode()) for text in texts.to_pylist()],
            _DETECTION_TYPE,
        )

    def _find_in(self, text: str) -> tuple:
        strict_matches = strict_spans(text)
        spans = sorted([*strict_matches, *self._additions(text, strict_matches)])
        span_records = (
            [(KINDS[span.kind], span.start, span.end) for span in span_list]
            for span_list in (strict_matches, spans)
        )
        return *span_records, _redact(text, spans) if spans else None

    def _additions(self, text: str, strict_matches: list[Span]) -> Iterator[Span]:
        unmatched, rule_matched, model_matched = 0, 1, 2
        coverage = bytearray(len(text))
        for start, _, end in strict_matches:
            coverage[start:end] = [rule_matched] * (end - start)
        candidate_spans = (
            span
            for span in candidates(text)
            if unmatched in coverage[span.start : span.end]
        )

        accepted = []
        while batch := list(itertools.islice(candidate_spans, _CANDIDATES_PER_CALL)):
            margins = self.trees.margins(
                np.array([extract_features(text, span) for span in batch], float)
            )
            meets_threshold = (
                self.calibration(margins)
                >= self.thresholds[[span.kind for span in batch]]
            )
            accepted += itertools.compress(zip(-margins, batch), meets_threshold)
        for _, span in sorted(accepted):
            if model_matched not in coverage[span.start : span.end]:
                coverage[span.start : span.end] = [model_matched] * (
                    span.end - span.start
                )
                yield span


def fit_detector(
    annotated: DataFrame,
    precision: float = 0.98,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> PiiDetector:
    """Fit a detector on ``(text, spans)`` rows in which all PII is annotated.

    The trees are trained on the driver from a deterministic sample of at most ``max_candidates`` candidates.
    Candidates from a third of the texts are held out for calibration. The classifier adds no spans for a kind
    that cannot reach ``precision``.
    """
    ship_package(annotated.sparkSession)
    texts = annotated.where(F.col("text").isNotNull()).select(
        ticket("text", "held out").alias("draw"), "text", "spans"
    )
    labelled = texts.mapInArrow(_label_candidates, from_arrow_schema(_LABELLED_SCHEMA))
    sample = (
        labelled.orderBy("draw", "features", "label").limit(max_candidates).toArrow()
    )
    split_hashes, kinds, labels = (
        sample[name].to_numpy() for name in ("draw", "kind", "label")
    )
    features = np.asarray(sample["features"].combine_chunks().flatten()).reshape(
        -1, N_FEATURES
    )
    is_held_out = split_hashes % _HOLDOUT_MODULUS == 0
    if is_held_out.all():
        raise ValueError("the annotated texts hold too few candidates to learn from")

    trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
    margins, kinds, labels = (
        trees.margins(features[is_held_out]),
        kinds[is_held_out],
        labels[is_held_out],
    )
    unique_margins, bin_indices = np.unique(margins, return_inverse=True)
    calibration = Calibration.fit(
        unique_margins, np.bincount(bin_indices, labels), np.bincount(bin_indices)
    )
    kind_masks = (kinds == kind for kind in range(len(KINDS)))
    thresholds = [
        _find_lowest_threshold(calibration(margins[mask]), labels[mask], precision)
        for mask in kind_masks
    ]
    return PiiDetector(trees, calibration, np.array(thresholds))


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labelled = []
        for split_hash, text, spans in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            annotations = {
                (span["kind"], span["start"], span["end"]) for span in spans or []
            }
            for span in candidates(text):
                is_pii = (KINDS[span.kind], span.start, span.end) in annotations
                labelled.append(
                    (
                        split_hash,
                        span.kind,
                        is_pii,
                        list(map(float, extract_features(text, span))),
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(labelled, pa.struct(_LABELLED_SCHEMA))
        )


def _find_lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    cutoffs = np.unique(probabilities[probabilities >= 0.5])
    return next(
        (
            cutoff
            for cutoff in cutoffs
            if labels[probabilities >= cutoff].mean() >= precision
        ),
        np.inf,
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for start, kind, end in spans:
        if end > position:
            parts += [text[position:start], f"[{KINDS[kind].upper()}]"]
            position = end
    return "".join([*parts, text[position:]])
