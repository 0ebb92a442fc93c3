"""Detect benchmark contamination in documents using Wu-Manber search.

The benchmark's windows are compiled into shift tables and hash buckets and broadcast, so the corpus is
read once and not shuffled. A benchmark larger than ``max_shard_bytes`` is searched shard by shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
``window`` consecutive words of an item, or all words of a shorter item. Null and empty texts have no
words. Document rows are matched independently, so duplicate rows and null ids pass through. Item ids are
deduplicated in the result; an item with a null id contributes to ``hit_words`` but not to ``item_ids``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.kernels.arrays import concat_ranges
from plaudit.llm.kernels.words import NON_ALPHANUMERIC_SPLIT_TABLE, Words
from plaudit.llm.kernels.wu_manber import Matcher
from plaudit.llm.relations import text_bytes
from plaudit.llm.text_udf import map_texts
from plaudit.operators.joins import measure_bytes
from plaudit.session import store

WINDOW_WORDS = 10

# A shard's compiled index is about 15 times the size of its text.
MAX_SHARD_BYTES = 8 << 20

_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_words, item_ids)`` for each document.

    ``hit_words`` holds the sorted, zero-based positions of the words covered by a matching window.
    ``item_ids`` holds the ids of the matching benchmark items, sorted as strings.
    """
    results = _match_benchmark(
        docs.select("doc_id", "text"), benchmark, window, max_shard_bytes
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("found.item_ids")))
    return results.select(
        "row.doc_id", "found.n_words", "found.hit_words", item_ids.alias("item_ids")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that contain any benchmark window."""
    results = _match_benchmark(docs, benchmark, window, max_shard_bytes)
    return results.filter(F.size("found.hit_words") == 0).select("row.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, max_shard_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in a ``found`` struct."""
    results = docs.select(F.struct("*").alias("row"))
    for shard_id, items in enumerate(
        _iter_benchmark_shards(benchmark, max_shard_bytes)
    ):
        index = docs.sparkSession.sparkContext.broadcast(_WindowIndex(items, window))
        matches = map_texts(
            lambda texts, index=index: index.value.search(texts),
            _MATCH_SCHEMA,
            "row.text",
        )
        if shard_id > 0:
            # Materialize each pass so that a worker holds only one shard in memory at a time.
            results = store(results, "searched")
            matches = _merge_matches(F.col("found"), matches)
        results = results.withColumn("found", matches)
    return results


def _iter_benchmark_shards(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    n_shards = math.ceil(measure_bytes(items) / max_bytes)
    if n_shards <= 1:
        yield items.toArrow().group_by(items.columns).aggregate([])
        return
    items = store(items.distinct(), "benchmark")
    for shard_id in range(n_shards):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        ).toArrow()


def _merge_matches(previous: Column, current: Column) -> Column:
    return F.struct(
        current["n_words"].alias("n_words"),
        F.array_sort(F.array_union(previous["hit_words"], current["hit_words"])).alias(
            "hit_words"
        ),
        F.array_union(previous["item_ids"], current["item_ids"]).alias("item_ids"),
    )


class _WindowIndex:
    """Benchmark index with one matcher per window length, so short items don't reduce the shifts for longer ones.

    Identical windows are deduplicated into one pattern to avoid quadratic work on repetitive items and documents.
    A pattern's id is the position of its first word; ``_owners`` holds sorted ``pattern * n_items + item`` keys.
    """

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = Words.split(
            items["text"].combine_chunks(), NON_ALPHANUMERIC_SPLIT_TABLE
        )
        word_ids = (
            words.spelled(np.arange(len(words.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        lengths = np.minimum(words.counts, window)
        self._matchers = []
        self._owners = np.zeros(0, np.int64)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.bounds[:-1],
                np.where(lengths == length, words.counts - length + 1, 0),
            )
            windows = (
                sliding_window_view(word_ids, length)[starts]
                .view(f"V{word_ids.itemsize * length}")
                .ravel()
            )
            _, unique_idx, inverse = np.unique(
                windows, return_index=True, return_inverse=True
            )
            self._matchers.append(Matcher(words, starts[unique_idx], length))
            self._owners = np.union1d(
                self._owners,
                starts[unique_idx][inverse] * len(items)
                + _find_text_indices(words, starts),
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NON_ALPHANUMERIC_SPLIT_TABLE)
        is_hit = np.zeros(len(words.starts), bool)
        match_keys = np.zeros(0, np.int64)
        for matcher in self._matchers:
            positions, patterns = matcher.search(words)
            is_hit[positions[:, None] + np.arange(matcher.length)] = True
            match_keys = np.union1d(
                match_keys, patterns * len(texts) + _find_text_indices(words, positions)
            )

        n_items, (patterns, text_idx) = max(len(self._item_ids), 1), np.divmod(
            match_keys, len(texts)
        )
        start, stop = np.searchsorted(
            self._owners, [patterns * n_items, (patterns + 1) * n_items]
        )
        item_idx = self._owners[concat_ranges(start, stop - start)] % n_items
        text_item_keys = np.unique(
            np.repeat(text_idx, stop - start) * n_items + item_idx
        )

        hits = np.flatnonzero(is_hit)
        hit_text_idx = _find_text_indices(words, hits)
        hit_words = _build_list_array(
            len(texts),
            hit_text_idx,
            pa.array(hits - words.bounds[hit_text_idx], pa.int32()),
        )
        item_ids = _build_list_array(
            len(texts),
            text_item_keys // n_items,
            self._item_ids.take(text_item_keys % n_items),
        )
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )


def _find_text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, side="right") - 1


def _build_list_array(
    n_lists: int, sorted_list_idx: np.ndarray, values: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(sorted_list_idx, np.arange(n_lists + 1)).astype(np.int32),
        values,
    )
