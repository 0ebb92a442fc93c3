"""Exact substring deduplication: find and remove long repeated byte strings using enhanced suffix arrays.

A single suffix array over the whole corpus would be many times its size, so the work is partitioned in a way
that misses no repeats. A *window* is any ``min_length`` consecutive bytes of a text:

1. Select an *anchor* for each window: a substring that depends only on the window's bytes. Adjacent windows
   with the same anchor form a *passage*. Only hashes and positions are stored.
2. Drop passages whose anchor occurs once, as they cannot contain a repeat. Deduplicate the rest, so that a
   text with a million copies is searched once.
3. Group the content of the remaining passages by anchor and search it for maximal repeats.
4. If an anchor has too many distinct passages for one task, recurse on those passages with longer anchors.
   The recursion ends at the latest when the anchor is the whole window.

Texts are read as UTF-8 bytes, and null is treated as empty. Matches never cross documents, but may overlap
within one. Every row is a separate document regardless of its id, so duplicate rows match each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from plaudit.llm.kernels.arrays import merge_spans
from plaudit.llm.kernels.repeats import split_into_passages, find_maximal_repeats
from plaudit.llm.relations import (
    fingerprint,
    join_dimension,
    join_one_per_key,
    prefilter,
    text_bytes,
)
from plaudit.session import ship_package, store

MIN_LENGTH = 400

# An anchor with more distinct passages than this is split using longer anchors.
MAX_ANCHOR_PASSAGES = 512

# Anchors start in the first 64% of a window. Each split shrinks that range by a factor of 16.
_ANCHOR_RANGE_RATIO = 0.64
_SPLIT_FACTOR = 16
_PASSAGES_PER_CALL = 64
_ROWS_PER_BATCH = 20_000

_PASSAGE_LOCATION_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "anchor": pa.int64(),
        "passage": pa.binary(),
        "start": pa.int32(),
        "length": pa.int32(),
        "offset": pa.int32(),
        "times": pa.int32(),
        "copies": pa.int64(),
    }
)
_PASSAGE_CONTENT_SCHEMA = pa.schema(
    [
        *map(_PASSAGE_LOCATION_SCHEMA.field, ("anchor", "passage", "offset", "copies")),
        ("content", pa.binary()),
    ]
)
_REPEAT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "repeat_id": pa.binary()}
)
_PASSAGE_REPEATS_SCHEMA = pa.schema(
    {"passage": pa.binary(), "repeats": pa.list_(_REPEAT_TYPE)}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_passages: int = MAX_ANCHOR_PASSAGES,
) -> DataFrame:
    """Remove all bytes covered by a repeated window and return ``(doc_id, n_bytes, removed, kept)`` per document.

    Every occurrence is removed, including the first. ``removed`` lists the merged spans as half-open
    ``(start, end)`` byte offsets. ``kept`` is the remainder, as binary because a span may end mid-character.
    """
    texts = _prepare_texts(docs)
    occurrences = _RepeatSearch.begin(
        min_length, max_anchor_passages, lists_all=False
    ).run(texts)
    spans = F.collect_set(
        F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    )
    merged_spans = F.arrow_udf(_merge_span_lists, from_arrow_type(_SPANS_TYPE))(spans)
    removals = store(
        occurrences.groupBy("text_key").agg(merged_spans.alias("removed")), "removals"
    )

    affected_content = F.when(F.col("removed").isNotNull(), F.col("content"))
    return join_dimension(texts, removals, "text_key", "left").select(
        "doc_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(
            F.arrow_udf(_remove_spans, "binary")(affected_content, "removed"), "content"
        ).alias("kept"),
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_passages: int = MAX_ANCHOR_PASSAGES,
) -> DataFrame:
    """Return ``(repeat_id, doc_id, start, length)`` for every occurrence of every maximal repeat, in bytes.

    ``repeat_id`` is a hash of the repeated bytes. Repeats are maximal within their passages, so a long repeat
    is reported as overlapping segments, each shorter than twice ``min_length``.
    """
    texts = _prepare_texts(docs)
    occurrences = _RepeatSearch.begin(
        min_length, max_anchor_passages, lists_all=True
    ).run(texts)
    repeats_per_text = store(_collect_repeats_per_text(occurrences), "repeats")
    doc_repeats = join_dimension(
        texts.select("doc_id", "text_key"), repeats_per_text, "text_key"
    ).select("doc_id", F.inline("repeats"))
    return doc_repeats.select(
        F.lower(F.hex("repeat_id")).alias("repeat_id"), "doc_id", "start", "length"
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    content = text_bytes()
    columns = {
        "text_key": fingerprint(content),
        "content": content,
        "copies": F.lit(1).cast("long"),
    }
    return docs.select(
        "doc_id", *(column.alias(name) for name, column in columns.items())
    )


def _collect_repeats_per_text(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("text_key").agg(
        F.collect_set(F.struct(*_REPEAT_TYPE.names)).alias("repeats")
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """One recursion level of the search. Reports every occurrence if ``lists_all``, otherwise only covered spans."""

    window: int
    reach: int
    max_anchor_passages: int
    lists_all: bool

    @classmethod
    def begin(
        cls, window: int, max_anchor_passages: int, lists_all: bool
    ) -> _RepeatSearch:
        if window < 1 or max_anchor_passages < 2:
            raise ValueError(
                "min_length must be at least 1 and max_anchor_passages at least 2"
            )
        return cls(
            window,
            max(min(int(window * _ANCHOR_RANGE_RATIO), window - 7), 1),
            max_anchor_passages,
            lists_all,
        )

    def run(self, texts: DataFrame) -> DataFrame:
        """Return ``(text_key, start, length, repeat_id)`` for the repeats in ``(text_key, content, copies)`` rows."""
        texts = texts.select("text_key", "content", "copies")
        locations = self._shared_places(texts)
        example_location = F.min(
            F.struct("text_key", "start", "length", "offset")
        ).alias("example")
        distinct_passages = locations.groupBy("anchor", "passage").agg(
            F.sum("copies").alias("copies"), example_location
        )
        passages = store(
            distinct_passages.select("anchor", "passage", "copies", "example.*"),
            "passages",
        )
        passage_repeats = self._search_passages(texts, passages)

        # Both join sides grow at the same rate. AQE splits partitions skewed by heavily duplicated passages.
        occurrences = locations.join(passage_repeats, "passage").withColumn(
            "repeat", F.explode("repeats")
        )
        start = F.col("start") + F.col("repeat.start")
        length = F.col("repeat.length")
        period = F.col("length") - self.window + 1
        extra_repetitions = F.col("times") - 1
        if self.lists_all:
            occurrences = occurrences.withColumn(
                "time", F.explode(F.sequence(F.lit(0), extra_repetitions))
            )
            start += F.col("time") * period
        else:
            length += extra_repetitions * period
        return occurrences.select(
            "text_key", start.alias("start"), length.alias("length"), "repeat.repeat_id"
        )

    def _shared_places(self, texts: DataFrame) -> DataFrame:
        locations = store(
            texts.mapInArrow(self._cut, from_arrow_schema(_PASSAGE_LOCATION_SCHEMA)),
            "places",
        )
        anchor_counts = locations.groupBy("anchor").agg(F.sum("copies").alias("copies"))
        shared_anchors = store(
            anchor_counts.where(F.col("copies") > 1).select("anchor"), "shared-anchors"
        )
        return store(
            join_dimension(locations, shared_anchors, "anchor"), "shared-places"
        )

    def _search_passages(self, texts: DataFrame, passages: DataFrame) -> DataFrame:
        passage_counts = passages.groupBy("anchor").count()
        skewed_anchors = store(
            passage_counts.where(F.col("count") > self.max_anchor_passages).select(
                "anchor"
            ),
            "crowded-anchors",
        )
        batch_id = F.pmod("anchor", F.lit(passages.count() // _PASSAGES_PER_CALL + 1))
        contents = _with_passage_content(
            texts, join_dimension(passages, skewed_anchors, "anchor", "left_anti")
        ).withColumn("call", batch_id)
        scan_results = contents.groupBy("call").applyInArrow(
            lambda table: self._scan(table), from_arrow_schema(_PASSAGE_REPEATS_SCHEMA)
        )
        passage_repeats = store(scan_results, "found")
        if skewed_anchors.isEmpty():
            return passage_repeats

        skewed_passages = _with_passage_content(
            texts, join_dimension(passages, skewed_anchors, "anchor")
        ).withColumnRenamed("passage", "text_key")
        next_level = replace(self, reach=max(self.reach // _SPLIT_FACTOR, 1))
        return passage_repeats.union(
            store(
                _collect_repeats_per_text(
                    next_level.run(store(skewed_passages, "crowded-passages"))
                ),
                "found",
            )
        )

    def _cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_length = self.window - self.reach + 1

        def iter_locations() -> Iterator[tuple]:
            for text_key, content, copies in _iter_rows(batches):
                for start, passage, offset, repetitions in split_into_passages(
                    content, self.window, self.reach
                ):
                    anchor_hash = (
                        xxhash.xxh3_64_intdigest(
                            passage[offset : offset + anchor_length]
                        )
                        >> 1
                    )
                    passage_key = xxhash.xxh3_128_digest(passage)
                    yield text_key, anchor_hash, passage_key, start, len(
                        passage
                    ), offset, repetitions, copies * repetitions

        return _to_record_batches(iter_locations(), _PASSAGE_LOCATION_SCHEMA)

    def _scan(self, contents: pa.Table) -> pa.Table:
        repeats_by_passage: dict[bytes, set[tuple]] = {}
        rows = sorted(
            zip(*(contents[name].to_pylist() for name in _PASSAGE_CONTENT_SCHEMA.names))
        )
        for _, group in itertools.groupby(rows, itemgetter(0)):
            # Two copies of a duplicated passage are enough to detect its repeats.
            members = [
                (key, offset, content)
                for _, key, offset, copies, content in group
                for _ in range(min(copies, 2))
            ]
            keys, offsets, passages = zip(*members)
            for passage_index, *repeat in (
                self._occurrences if self.lists_all else self._covered
            )(passages, offsets):
                repeats_by_passage.setdefault(keys[passage_index], set()).add(
                    tuple(repeat)
                )
        return pa.table(
            [list(repeats_by_passage), list(map(list, repeats_by_passage.values()))],
            schema=_PASSAGE_REPEATS_SCHEMA,
        )

    def _occurrences(
        self, passages: tuple[bytes, ...], offsets: tuple[int, ...]
    ) -> Iterator[tuple]:
        for suffixes, intervals in find_maximal_repeats(passages, offsets, self.window):
            for length, first, stop in intervals:
                passage_index, start = suffixes[first]
                repeat_id = xxhash.xxh3_128_digest(
                    passages[passage_index][start : start + length]
                )
                yield from (
                    (passage_index, start, length, repeat_id)
                    for passage_index, start in suffixes[first:stop]
                )

    def _covered(
        self, passages: tuple[bytes, ...], offsets: tuple[int, ...]
    ) -> Iterator[tuple]:
        """Return the span covered by each passage's repeats. It is contiguous because they all contain the anchor."""
        starts, ends = list(offsets), [0] * len(passages)
        for suffixes, intervals in find_maximal_repeats(passages, offsets, self.window):
            max_lengths = [0] * len(suffixes)
            for length, first, stop in reversed(intervals):
                max_lengths[first:stop] = [length] * (stop - first)
            for (passage_index, start), length in itertools.compress(
                zip(suffixes, max_lengths), max_lengths
            ):
                starts[passage_index], ends[passage_index] = min(
                    starts[passage_index], start
                ), max(ends[passage_index], start + length)
        return (
            (passage_index, start, end - start, None)
            for passage_index, (start, end) in enumerate(zip(starts, ends))
            if end
        )


def _with_passage_content(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the passages with their content. Each source text is shuffled once, however many passages it has."""
    slices = F.collect_list(
        F.struct("anchor", "passage", "offset", "copies", "start", "length")
    ).alias("cuts")
    slices_per_text = store(passages.groupBy("text_key").agg(slices), "cuts")

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content, text_slices in zip(*batch.columns):
                content = content.as_py()
                for *metadata, start, length in zip(
                    *(field.to_pylist() for field in text_slices.values.flatten())
                ):
                    yield *metadata, content[start : start + length]

    candidate_texts = prefilter(
        texts.select("text_key", "content"), slices_per_text, "text_key"
    )
    source_texts = join_one_per_key(
        candidate_texts, slices_per_text, "text_key"
    ).select("content", "cuts")
    return source_texts.mapInArrow(
        lambda batches: _to_record_batches(
            extract_passages(batches), _PASSAGE_CONTENT_SCHEMA
        ),
        from_arrow_schema(_PASSAGE_CONTENT_SCHEMA),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _merge_span_lists(span_lists: pa.Array) -> pa.Array:
    merged_spans = (
        merge_spans(*map(np.asarray, spans.values.flatten())) for spans in span_lists
    )
    return pa.array(
        [list(zip(starts.tolist(), ends.tolist())) for starts, ends in merged_spans],
        _SPANS_TYPE,
    )


def _remove_spans(contents: pa.Array, removed: pa.Array) -> pa.Array:
    def get_remaining_bytes(content: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(boundary for span in spans for boundary in (span["start"], span["end"])),
            len(content),
        ]
        return b"".join(
            content[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )

    pairs = zip(contents, removed)
    return pa.array(
        [
            get_remaining_bytes(text.as_py(), spans.as_py()) if spans.is_valid else None
            for text, spans in pairs
        ],
        pa.binary(),
    )
