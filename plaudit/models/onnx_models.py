"""ONNX model loaders for ``external.annotate``. Executors need ``onnxruntime`` and ``tokenizers``."""

from __future__ import annotations

import os
import posixpath
import sys
from collections.abc import Callable

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

from plaudit.session import scratch_path
from plaudit.sources.files import Location

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OnnxEncoder:
    """A tokenizer and an ONNX sentence encoder with the inputs ``input_ids`` and ``attention_mask``.

    The model's first output holds one vector per text or per token; token vectors are mean-pooled. Texts
    longer than ``window`` tokens are not truncated: they are split into windows, whose embeddings are
    averaged, weighted by length.
    """

    def __init__(
        self,
        model_file: str,
        tokenizer_file: str,
        window: int | None = None,
        tokens_per_run: int = 16_384,
    ):
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._session = _open_session(model_file)
        self._input_names = [
            model_input.name for model_input in self._session.get_inputs()
        ]
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens_per_window = (
            window and window - self._tokenizer.num_special_tokens_to_add(False)
        )
        self._tokens_per_run = tokens_per_run

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (text_index, ids)
            for text_index, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: -len(window[1]))
        text_indices, ids = zip(*windows)
        vectors = []
        while (start := len(vectors)) < len(ids):
            vectors.extend(
                self._run(
                    ids[
                        start : start
                        + self._tokens_per_run // (len(ids[start]) + 1)
                        + 1
                    ]
                )
            )

        lengths = np.array([max(len(window), 1) for window in ids])
        weighted_sums = np.zeros((len(texts), len(vectors[0])))
        np.add.at(
            weighted_sums, list(text_indices), np.array(vectors) * lengths[:, None]
        )
        return weighted_sums / np.bincount(text_indices, lengths)[:, None]

    def _windows(self, text: str) -> list[np.ndarray]:
        """Tokenize the text into consecutive chunks of token IDs that each fit the window, including special tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        if self._text_tokens_per_window:
            # No tokens are dropped: those beyond the first window move to ``overflowing``.
            encoding.truncate(self._text_tokens_per_window)
        encoding = self._tokenizer.post_process(encoding)
        return [
            np.array(chunk.ids, dtype=np.int32)
            for chunk in (encoding, *encoding.overflowing)
        ]

    def _run(self, windows: tuple[np.ndarray, ...]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        output = self._session.run(
            None, {name: inputs[name] for name in self._input_names}
        )[0]
        if output.ndim == 2:
            return output
        return (
            np.einsum("wtd,wt->wd", output, mask.astype(output.dtype))
            / np.maximum(lengths, 1)[:, None]
        )


class OnnxHead:
    """A head backed by an ONNX model with a single embeddings input and ``[negative, positive]`` output probabilities."""

    def __init__(self, model_file: str):
        self._session = _open_session(model_file)

    def __call__(self, embeddings: np.ndarray) -> np.ndarray:
        probabilities = self._session.run(
            None, {self._session.get_inputs()[0].name: embeddings}
        )[0]
        if probabilities.shape[1:] != (2,) or (probabilities < 0).any():
            raise ValueError("expected two probabilities per review")
        log_negative, log_positive = np.log(
            np.maximum(probabilities.astype(np.float64), np.finfo(np.float64).tiny)
        ).T
        return log_positive - log_negative


def make_encoder_loader(
    spark: SparkSession, model_path: str, tokenizer_path: str, window: int | None = None
) -> Callable[[], OnnxEncoder]:
    """Distribute the encoder and tokenizer files to the executors and return a function that loads them."""
    model_file = _distribute_file(spark, model_path)
    tokenizer_file = _distribute_file(spark, tokenizer_path)
    return lambda: OnnxEncoder(
        SparkFiles.get(model_file), SparkFiles.get(tokenizer_file), window
    )


def make_head_loader(spark: SparkSession, model_path: str) -> Callable[[], OnnxHead]:
    """Distribute the classifier file to the executors and return a function that loads it."""
    model_file = _distribute_file(spark, model_path)
    return lambda: OnnxHead(SparkFiles.get(model_file))


def _distribute_file(spark: SparkSession, path: str) -> str:
    # Copy to a unique name: Spark identifies added files by basename, and exported models often share one.
    staging_path = scratch_path(spark, "model")
    Location(spark, path).copy_to(Location(spark, staging_path))
    spark.sparkContext.addFile(staging_path)
    return posixpath.basename(staging_path)


def _open_session(model_file: str):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model_file, options, providers=["CPUExecutionProvider"]
    )
