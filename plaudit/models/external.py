"""Review annotation with a caller-supplied pretrained sentence encoder and classifier."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from plaudit.functions.labels import DEFAULT_THRESHOLD
from plaudit.models.frozen import Head, classify_sentiment
from plaudit.sources.schemas import DOUBLE, record

# Maps texts to a matrix with one embedding per text.
Encoder = Callable[[list[str]], np.ndarray]


def assemble_documents(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """Copy the raw, uncleaned text to the model input column ``document``."""
    return reviews.withColumn("document", F.col(text_col))


def annotate(
    reviews: DataFrame,
    load_encoder: Callable[[], Encoder],
    load_head: Callable[[], Head],
    threshold: float = DEFAULT_THRESHOLD,
    batch_size: int = 2048,
) -> DataFrame:
    """Add ``document``, ``embedding`` and ``sentiment``, an array of one ``(result, confidence)`` struct.

    All three columns are null for null text. The loaders run once per Python worker, and the loaded
    models are reused across that worker's tasks.
    """

    def make_predict_fn() -> Callable[[np.ndarray], dict]:
        encoder, head = load_encoder(), load_head()

        def predict(documents: np.ndarray) -> dict:
            embeddings = np.asarray(
                encoder(documents.ravel().tolist()), dtype=np.float32
            )
            return {
                "embedding": embeddings,
                "log_odds": np.asarray(head(embeddings), dtype=np.float64),
            }

        return predict

    result_type = record(embedding=ArrayType(FloatType()), log_odds=DOUBLE)
    # Spark would inline a deterministic UDF into every filter on its result and run inference twice.
    predict_udf = predict_batch_udf(
        make_predict_fn, return_type=result_type, batch_size=batch_size
    ).asNondeterministic()
    inferred = assemble_documents(reviews).withColumn(
        "_inferred", predict_udf(F.expr("coalesce(document, '')"))
    )
    scored = classify_sentiment(inferred, F.col("_inferred.log_odds"), threshold)
    return scored.select(
        *reviews.columns,
        "document",
        F.expr("if(document IS NULL, NULL, _inferred.embedding) AS embedding"),
        F.expr(
            "if(document IS NULL, NULL, array(struct(sentiment AS result, confidence))) AS sentiment"
        ),
    )
