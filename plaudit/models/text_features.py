"""Count and TF-IDF features for classifier training, as stages of a persistable MLlib pipeline."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IDF
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from plaudit.functions.term_counts import bucket_counts, vocabulary_counts
from plaudit.functions.text import add_bigrams
from plaudit.operators.cleaning import with_tokens
from plaudit.operators.features import (
    DEFAULT_BUCKETS,
    DEFAULT_VOCABULARY_SIZE,
    term_hasher,
)
from plaudit.operators.terms import top_terms

# With at most this many count features, there are far fewer distinct vectors than reviews.
LOW_DIMENSION_THRESHOLD = 8


class ReviewTokenizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Tokenizes ``text`` into ``tokens``. Stop words are saved with it, so a loaded model needs no stop word table."""

    stopWords = Param(
        Params._dummy(), "stopWords", "the words to drop", TypeConverters.toListString
    )
    pairs = Param(
        Params._dummy(),
        "pairs",
        "whether neighbouring tokens form terms",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        stop_words: Iterable[str] = (),
        keep: Iterable[str] = (),
        pairs: bool = False,
    ):
        super().__init__()
        self._set(stopWords=sorted(set(stop_words) - set(keep)), pairs=pairs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokenized = with_tokens(dataset, self.getOrDefault(self.stopWords))
        if self.getOrDefault(self.pairs):
            return tokenized.withColumn("tokens", add_bigrams("tokens"))
        return tokenized


class VocabularyCounter(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features``, the count of each vocabulary term in ``tokens``."""

    terms = Param(
        Params._dummy(), "terms", "one term per feature", TypeConverters.toListString
    )

    def __init__(self, vocabulary: Sequence[str] = ()):
        super().__init__()
        self._set(terms=vocabulary)

    @property
    def vocabulary(self) -> list[str]:
        return self.getOrDefault(self.terms)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "features", vocabulary_counts("tokens", self.vocabulary)
        )


class DeterministicCountVectorizer(Estimator):
    """Like ``CountVectorizer``, but breaks vocabulary ties alphabetically, independent of partitioning."""

    def __init__(self, size: int):
        super().__init__()
        self._size = size

    def _fit(self, dataset: DataFrame) -> VocabularyCounter:
        vocabulary = top_terms(dataset, self._size)
        if not vocabulary:
            raise ValueError("the training rows hold no tokens")
        return VocabularyCounter(vocabulary)


class FeatureSpec(ABC):
    """Defines how ``tokens`` are converted to ``features``: stateless transformers followed by one estimator."""

    name: str

    # Whether feature vectors are heavily duplicated across reviews.
    repeats_vectors = False

    @abstractmethod
    def _fixed_stages(self) -> list[Transformer]: ...

    @abstractmethod
    def _estimator(self) -> Estimator: ...

    @abstractmethod
    def prepare(self, tokenized: DataFrame) -> DataFrame:
        """Apply the stateless stages. The result can be persisted and shared by all splits."""

    def fit(self, prepared: DataFrame) -> Transformer:
        """Fit the estimator on prepared rows and return the transformer that adds ``features``."""
        return self._estimator().fit(prepared)

    def pipeline(self, tokenizer: ReviewTokenizer) -> Pipeline:
        """Build the unfitted pipeline from ``text`` to ``features``."""
        return Pipeline(stages=[tokenizer, *self._fixed_stages(), self._estimator()])

    def assemble(
        self, tokenizer: ReviewTokenizer, fitted_stages: Sequence[Transformer]
    ) -> PipelineModel:
        """Build a ``PipelineModel`` for raw ``text`` from stages that were fitted on prepared rows."""
        return PipelineModel([tokenizer, *self._fixed_stages(), *fitted_stages])


@dataclass(frozen=True)
class CountFeatures(FeatureSpec):
    """Counts of the ``size`` most frequent terms in the training data."""

    size: int = DEFAULT_VOCABULARY_SIZE

    @property
    def name(self) -> str:
        return f"count_{self.size}"

    @property
    def repeats_vectors(self) -> bool:
        return self.size <= LOW_DIMENSION_THRESHOLD

    def _fixed_stages(self) -> list[Transformer]:
        return []

    def _estimator(self) -> Estimator:
        return DeterministicCountVectorizer(self.size)

    def prepare(self, tokenized: DataFrame) -> DataFrame:
        return tokenized


@dataclass(frozen=True)
class TfidfFeatures(FeatureSpec):
    """Term counts in ``size`` hash buckets, weighted by their inverse document frequency in the training data."""

    size: int = DEFAULT_BUCKETS

    @property
    def name(self) -> str:
        return f"tfidf_{self.size}"

    def _fixed_stages(self) -> list[Transformer]:
        return [term_hasher(self.size)]

    def _estimator(self) -> Estimator:
        return IDF(inputCol="term_counts", outputCol="features")

    def prepare(self, tokenized: DataFrame) -> DataFrame:
        return tokenized.withColumn(
            "term_counts", bucket_counts("tokens", self.size)
        ).drop("tokens")
