"""Store a tokenized corpus in directly addressable codes, giving a trainer random access to any token.

A store is a folder with ``shards/*.dac`` and a Parquet table ``manifest`` of ``(file, n_docs, n_tokens,
start)``, where ``start`` is the total token count of all earlier shards. The manifest is committed last and
lists the valid shards, so orphan files from failed tasks are never read.

A shard's header holds ``MAGIC``, then the section count and section lengths in bytes as little-endian
64-bit integers. The sections follow, each padded to a multiple of eight bytes: the document ids, a null mask
with one byte per id, the token offsets of the document boundaries, and the ``addressable_codes`` sections.

Tasks access the folder through PyArrow, so it may be on HDFS, S3, GCS, Azure or a shared mount.
"""

from __future__ import annotations

import functools
import itertools
import logging
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.kernels import addressable_codes
from plaudit.llm.kernels.arrays import (
    to_binary_array,
    counts_to_offsets,
    iter_batch_slices,
)
from plaudit.llm.kernels.tokenizing import Encoder, encoder_for
from plaudit.llm.relations import text_bytes
from plaudit.operators.ranking import running_totals
from plaudit.session import ship_package, store
from plaudit.sources.files import Location

log = logging.getLogger(__name__)

MAGIC = b"TOKDAC01"
END_ID = 1

# A shard is closed once it holds this many tokens. Documents are never split.
SHARD_TOKENS = 2 << 20

_SLICE_BYTES = 1 << 20
_SHARDS_PER_READER = 8

# Positions are range-joined to shards using buckets that each cover roughly one shard's worth of tokens.
_STRETCH_BITS = 21


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new store in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Rows are not
    deduplicated. Rows with equal ids are ordered by a hash of their text, and null ids sort last.

    The texts are range-partitioned in a single shuffle, and each task streams its partition into shards.
    """
    spark = docs.sparkSession
    output_path = Location(spark, folder)
    output_path.require_absent()
    shard_folder = f"{output_path.uri}/shards"
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = spark.sparkContext.broadcast(file.read())

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = _encode(
            batches,
            encoder_for(tokenizer_broadcast.value),
            end_id,
            min(_SLICE_BYTES, shard_tokens),
        )
        for shard_index, shard_batches in enumerate(
            _group_into_shards(encoded_batches, shard_tokens)
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_shard(shard_folder, shard_index, shard_batches)]
            )

    # Break ties by source partition id, so that duplicate rows can spread across several range partitions.
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        text_bytes(F.make_valid_utf8("text")).alias("text"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = store(
        sorted_docs.mapInArrow(
            write_partition, "file string, n_docs long, n_tokens long"
        ),
        "shards",
    )
    shards_with_offsets, totals = running_totals(
        shards, ["file"], {"end": F.col("n_tokens")}
    )
    manifest = shards_with_offsets.select(
        *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    manifest.write.parquet(f"{folder}/manifest")
    log.info("wrote %d tokens to %s", totals["end"], folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as ``(doc_id, start, n_tokens, ids)``, with the token ids packed as little-endian uint32."""
    ship_package(spark)
    shard_folder = f"{Location(spark, folder).uri}/shards"

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = Shard(f"{shard_folder}/{entry['file']}")
            token_ids = to_binary_array(
                shard.tokens.decode().view(np.uint8), 4 * shard.offsets
            )
            columns = [
                shard.doc_ids,
                entry["start"] + shard.offsets[:-1],
                np.diff(shard.offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _SHARDS_PER_READER
    )
    return manifest.repartition(n_partitions).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct ``position`` in ``positions``, zero-based across the store.

    Only shards that contain a requested token are opened, and only those tokens are decoded. Null and
    out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    ship_package(spark)
    shard_folder = f"{Location(spark, folder).uri}/shards"

    def look_up_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard = functools.lru_cache(maxsize=1)(Shard)
        for batch in batches:
            file_runs = pc.run_end_encode(batch["file"])
            run_bounds = itertools.pairwise([0, *file_runs.run_ends.to_pylist()])
            for file_name, (first, stop) in zip(
                file_runs.values.to_pylist(), run_bounds
            ):
                token_ids = open_shard(f"{shard_folder}/{file_name}").tokens.at(
                    batch["offset"][first:stop].to_numpy()
                )
                yield pa.record_batch(
                    [batch["position"][first:stop], token_ids.astype(np.int64)],
                    ["position", "token_id"],
                )

    position = F.col("position")
    start = F.col("start")
    last_position = start + F.col("n_tokens") - 1
    shards = spark.read.parquet(f"{folder}/manifest")
    shards = shards.withColumn(
        "stretch",
        F.explode(F.sequence(_position_bucket(start), _position_bucket(last_position))),
    )
    # Deduplicating the positions caps each bucket's row count at the bucket width, which bounds join skew.
    distinct_positions = (
        positions.select(position.cast("long"))
        .distinct()
        .withColumn("stretch", _position_bucket(position))
    )
    matched_positions = distinct_positions.join(shards.hint("merge"), "stretch").filter(
        position.between(start, last_position)
    )
    sorted_lookups = matched_positions.select(
        "file", "position", (position - start).alias("offset")
    ).sortWithinPartitions("position")
    return sorted_lookups.mapInArrow(look_up_tokens, "position long, token_id long")


def _position_bucket(position: Column) -> Column:
    return F.shiftright(position, _STRETCH_BITS)


class Shard:
    """Reader for one shard file. Local files are memory-mapped, so ``tokens.at(positions)`` reads only the pages it needs.

    Document ``i`` has the id ``doc_ids[i]`` and the tokens from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, uri: str):
        file_system, path = FileSystem.from_uri(uri)
        open_file = (
            pa.memory_map
            if isinstance(file_system, LocalFileSystem)
            else file_system.open_input_file
        )
        with open_file(path) as file:
            content = file.read_buffer()
        if content[: len(MAGIC)].to_pybytes() != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        n_sections = int(np.frombuffer(content, "<i8", 1, len(MAGIC))[0])
        section_lengths = np.frombuffer(content, "<i8", n_sections, len(MAGIC) + 8)
        section_starts = (
            len(MAGIC)
            + 8
            + section_lengths.nbytes
            + counts_to_offsets(section_lengths + -section_lengths % 8)
        )
        doc_ids, null_mask, offsets, *code_sections = map(
            content.slice, section_starts.tolist(), section_lengths.tolist()
        )
        self.doc_ids = pa.array(
            np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
        )
        self.offsets = np.frombuffer(offsets, "<i8")
        self.tokens = addressable_codes.AddressableCodes(code_sections)


@dataclass(frozen=True)
class _EncodedBatch:
    doc_ids: pa.Array
    n_tokens: np.ndarray
    ids: np.ndarray


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, slice_bytes: int
) -> Iterator[_EncodedBatch]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], slice_bytes):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            # Copy the document ids, since a slice would keep the whole batch in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            yield _EncodedBatch(
                doc_ids, np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], end_id)
            )


def _group_into_shards(
    encoded_batches: Iterable[_EncodedBatch], shard_tokens: int
) -> Iterator[list[_EncodedBatch]]:
    shard_batches, n_tokens = [], 0
    for batch in encoded_batches:
        shard_batches.append(batch)
        n_tokens += len(batch.ids)
        if n_tokens >= shard_tokens:
            yield shard_batches
            shard_batches, n_tokens = [], 0
    if shard_batches:
        yield shard_batches


def _write_shard(folder: str, shard_index: int, batches: list[_EncodedBatch]) -> dict:
    """Write a shard and return its manifest entry. File names sort in token order and are unique per task attempt."""
    doc_ids = pa.concat_arrays([batch.doc_ids for batch in batches])
    offsets = counts_to_offsets(np.concatenate([batch.n_tokens for batch in batches]))
    sections = [
        np.asarray(doc_ids.fill_null(0), "<i8"),
        np.asarray(doc_ids.is_null()),
        offsets.astype("<i8"),
    ]
    sections += addressable_codes.encode(
        np.concatenate([batch.ids for batch in batches])
    )

    file_name = f"{TaskContext.get().partitionId():08}-{shard_index:06}-{uuid.uuid4().hex[:12]}.dac"
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        file.write(
            MAGIC
            + np.array(
                [len(sections), *(section.nbytes for section in sections)], "<i8"
            ).tobytes()
        )
        for section in sections:
            file.write(section.tobytes() + bytes(-section.nbytes % 8))
    return {"file": file_name, "n_docs": len(doc_ids), "n_tokens": int(offsets[-1])}
