"""Test ONNX encoder windowing and pooling, using a NumPy stub for the ONNX Runtime session."""

from types import SimpleNamespace

import numpy as np
import pytest

from plaudit.jobs import scoring
from plaudit.models import external, onnx_models
from plaudit.sources.reports import read_report
from tests.comparison import to_sorted_tuples
from tests.made_up import to_dataframe, business, review

tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = {"[UNK]": 0, "[CLS]": 1, "good": 2, "bad": 3}


class OneHotSession:
    """Stub session that one-hot encodes token IDs and records its inputs."""

    def __init__(self):
        self.fed = []

    def get_inputs(self):
        return [SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")]

    def run(self, _, inputs):
        self.fed += [
            ids[mask == 1].tolist()
            for ids, mask in zip(inputs["input_ids"], inputs["attention_mask"])
        ]
        return [np.eye(len(VOCABULARY), dtype=np.float32)[inputs["input_ids"]]]


@pytest.fixture
def tokenizer_file(tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(VOCABULARY, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    return f"{tmp_path}/tokenizer.json"


def test_long_texts_are_encoded_in_windows(monkeypatch, tokenizer_file):
    session = OneHotSession()
    monkeypatch.setattr(onnx_models, "_open_session", lambda _: session)
    encoder = onnx_models.OnnxEncoder(
        "unused", tokenizer_file, window=4, tokens_per_run=10
    )

    embeddings = encoder(["good good good good good bad bad", "", "bad"])
    assert sorted(session.fed) == [[1], [1, 2, 2, 2], [1, 2, 2, 3], [1, 3], [1, 3]]
    assert embeddings == pytest.approx(
        np.array([[0, 0.3, 0.5, 0.2], [0, 1, 0, 0], [0, 0.5, 0, 0.5]])
    )


def test_store_annotations_writes_annotations_and_reports(spark, tmp_path):
    reviews_df = to_dataframe(
        spark,
        "reviews",
        [review("a", "long enough"), review("b", "", stars=1.0), review("c", None)],
    )
    annotated_df = external.annotate(
        reviews_df,
        load_encoder=lambda: lambda texts: np.array([[len(text)] for text in texts]),
        load_head=lambda: lambda embeddings: embeddings[:, 0] - 5,
    )
    scoring.store_annotations(
        annotated_df,
        f"{tmp_path}/out",
        to_dataframe(spark, "businesses", [business("b1")]),
    )

    assert scoring.read_annotations(spark, f"{tmp_path}/out").count() == 3
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/states")) == [
        ("AA", 1, 0, 1)
    ]
    assert to_sorted_tuples(read_report(spark, f"{tmp_path}/out/metrics")) == [
        ("f1_score", 1.0)
    ]
