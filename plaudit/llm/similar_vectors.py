"""Find near-duplicate embeddings by cosine similarity using spherical-cap filters.

Identical vectors are deduplicated, and each distinct vector is assigned to the filters it passes. The number
of filters grows with the table to keep each filter's bucket small. A task runs exact comparisons on one
*tile*: a whole bucket, or two blocks of a large one. It returns a count per vector and a spanning forest
rather than the pairs. Each link is counted once, in the first filter that both vectors share.

A large cluster of near-duplicates would make this quadratic, so a centre is chosen from each oversized bucket.
Vectors within half the threshold angle of a centre form a *clique*. By the triangle inequality they are all
linked, so they are counted without comparison and are compared only with vectors outside their clique.

Vectors that are null, empty or zero, or contain null or non-finite values, have no links. Vectors of different
dimensions are never linked. Every row is a separate vector regardless of its id, so duplicate rows link to
each other. A null id is never used as a component id, and its row is not marked ``kept``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED
from plaudit.llm.components import connected_components, with_component
from plaudit.llm.kernels.arrays import local_components, counts_to_offsets
from plaudit.llm.kernels.product_code import ProductCode, normalize_rows
from plaudit.llm.relations import fingerprint, join_dimension
from plaudit.session import ship_package, store
from plaudit.sources.tables import collect_config_table

_ROWS_PER_CALL = 2048

# Centres come from at most this many of the largest buckets. Other clusters fall back to blockwise comparison.
_MAX_CENTRES = 1024
_NO_CLIQUE = -1

_TILE_COLUMNS = ("bucket", "block", "key", "embedding", "copies", "clique", "earlier")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity search settings. ``recall`` applies to pairs exactly at ``threshold`` and is higher for closer pairs."""

    threshold: float = 0.9
    recall: float = 0.98
    bucket_vectors: int = 320
    block_vectors: int = 640
    seed: int = DEFAULT_SEED


def link_vectors(
    embeddings: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other rows found with cosine similarity at or above the threshold, in double precision.
    ``component_id`` is the smallest id in the connected component, and the vector with that id is marked ``kept``.
    """
    ship_package(embeddings.sparkSession)
    keyed_embeddings = embeddings.select(
        "vec_id", "embedding", _vector_key(F.col("embedding")).alias("key")
    )
    aggregations = (
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    vectors = store(
        keyed_embeddings.groupBy("key")
        .agg(*aggregations)
        .filter(F.col("key").isNotNull()),
        "vectors",
    )

    indexed_vectors = store(
        vectors.withColumn("filters", _assign_filters(vectors, config)), "filters"
    )
    indexed_vectors = _with_cliques(indexed_vectors, config)
    links = store(
        _compare_in_buckets(indexed_vectors, config).union(
            _clique_links(indexed_vectors)
        ),
        "vector-links",
    )
    components = connected_components(links.select("key", "root"))

    link_counts = vectors.drop("embedding").join(
        links.groupBy("key").agg(F.sum("n_links").alias("n_links")), "key", "left"
    )
    linked_vectors = link_counts.withColumn(
        "n_links", F.zeroifnull("n_links") + F.col("copies") - 1
    ).filter(F.col("n_links") > 0)
    linked_vectors = store(
        with_component(linked_vectors, "key", components), "linked-vectors"
    )
    component_ids = store(
        linked_vectors.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        ),
        "component-ids",
    )
    labelled_vectors = store(
        join_dimension(linked_vectors, component_ids, "component").select(
            "key", "n_links", "component_id"
        ),
        "named-vectors",
    )

    component_id = F.coalesce("component_id", "vec_id")
    return join_dimension(
        keyed_embeddings.drop("embedding"), labelled_vectors, "key", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _vector_key(vector: Column) -> Column:
    """Return a 16-byte fingerprint of the vector, or null if it cannot be normalized."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = (F.xxhash64(F.lit(salt), vector) for salt in range(2))
    return F.when(
        all_finite & F.exists(vector, lambda value: value != 0),
        fingerprint(F.concat_ws(" ", *hashes)),
    )


def _map_by_dimension(
    kernel: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to embeddings batched by dimension. It must map a matrix of unit vectors to one value per row."""

    @F.arrow_udf(return_type)
    def apply_kernel(vectors: pa.Array) -> pa.Array:
        dimensions = np.asarray(pc.list_value_length(vectors))
        order = np.argsort(dimensions, kind="stable")
        split_points = {
            *(np.flatnonzero(np.diff(dimensions[order])) + 1),
            *range(_ROWS_PER_CALL, len(order), _ROWS_PER_CALL),
        }
        results = [
            kernel(_to_unit_matrix(vectors.take(row_indices)))
            for row_indices in np.split(order, sorted(split_points))
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    return apply_kernel("embedding")


def _assign_filters(vectors: DataFrame, config: SimilarityConfig) -> Column:
    """Return each vector's filter ids in ascending order, using one product code per embedding dimension."""
    dimension_counts = collect_config_table(
        vectors.groupBy(F.size("embedding")).count(), "vector lengths"
    )
    code_params = config.bucket_vectors, config.threshold, config.recall, config.seed
    codes = {
        dimension: ProductCode.for_table(dimension, n_vectors, *code_params)
        for dimension, n_vectors in dimension_counts
    }

    def decode(unit_vectors: np.ndarray) -> pa.Array:
        row_indices, filter_ids = codes[unit_vectors.shape[1]].decode(unit_vectors)
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(row_indices)).astype(np.int32), filter_ids
        )

    return _map_by_dimension(decode, "array<long>")


def _explode_buckets(indexed_vectors: DataFrame) -> DataFrame:
    """Return one row per vector and ``bucket``, with the vector's preceding filter ids in ``earlier``."""
    bucket = F.struct(F.size("embedding").alias("length"), "filter")
    exploded = indexed_vectors.select(
        "*", F.posexplode("filters").alias("rank", "filter")
    )
    return exploded.withColumns(
        {"bucket": bucket, "earlier": F.slice("filters", 1, F.col("rank"))}
    )


def _with_cliques(indexed_vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add ``clique``: the index of the first centre within half the threshold angle, or ``_NO_CLIQUE`` if none."""
    key_hash = F.xxhash64("key")
    bucket_sizes = (
        _explode_buckets(indexed_vectors)
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min(key_hash).alias("tag"))
    )
    largest_buckets = (
        bucket_sizes.filter(F.col("size") > config.block_vectors)
        .orderBy(F.desc("size"), "tag")
        .take(_MAX_CENTRES)
    )
    if not largest_buckets:
        return indexed_vectors.withColumn("clique", F.lit(_NO_CLIQUE))
    centre_rows = indexed_vectors.filter(
        key_hash.isin([bucket.tag for bucket in largest_buckets])
    ).select("key", "embedding")
    centres = [
        normalize_rows(np.array([embedding]))[0]
        for _, embedding in sorted(centre_rows.collect())
    ]
    # Stay just inside half the angle, so that rounding errors cannot link a pair below the threshold.
    min_cosine = math.cos(math.acos(config.threshold) / 2) + 1e-9

    def assign_cliques(unit_vectors: np.ndarray) -> pa.Array:
        dimension = unit_vectors.shape[1]
        centre_matrix = np.array(
            [
                centre if len(centre) == dimension else np.zeros(dimension)
                for centre in centres
            ]
        )
        is_close = unit_vectors @ centre_matrix.T >= min_cosine
        return pa.array(
            np.where(is_close.any(axis=1), is_close.argmax(axis=1), _NO_CLIQUE),
            pa.int32(),
        )

    return store(
        indexed_vectors.withColumn("clique", _map_by_dimension(assign_cliques, "int")),
        "cliques",
    )


def _clique_links(indexed_vectors: DataFrame) -> DataFrame:
    """Return ``(key, n_links, root)`` for the links within cliques."""
    members = indexed_vectors.filter(F.col("clique") != _NO_CLIQUE)
    clique_stats = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("key").alias("root")
    )
    return members.join(F.broadcast(clique_stats), "clique").select(
        "key", F.col("size") - F.col("copies"), "root"
    )


def _compare_in_buckets(
    indexed_vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(key, n_links, root)`` for each tile in which a vector has links outside its clique.

    In a split bucket, the last blocks are reserved for the largest clique and are never compared with each other.
    """
    bucket_entries = _explode_buckets(indexed_vectors)
    size = F.col("count")
    main_clique = F.max(
        F.when(F.col("clique") != _NO_CLIQUE, F.struct("count", "clique"))
    )
    main_clique_size = F.zeroifnull(main_clique["count"])
    buckets = bucket_entries.groupBy("bucket", "clique").count().groupBy("bucket")
    bucket_layouts = buckets.agg(
        F.sum(size).alias("count"),
        main_clique["clique"].alias("main"),
        F.ceil(main_clique_size / config.block_vectors).alias("main_blocks"),
        F.ceil((F.sum(size) - main_clique_size) / config.block_vectors).alias(
            "other_blocks"
        ),
    )
    split_buckets = store(
        bucket_layouts.filter(size > config.block_vectors), "split-buckets"
    )

    n_main_blocks = F.zeroifnull("main_blocks")
    n_other_blocks = F.coalesce("other_blocks", F.lit(1))
    key_hash = F.xxhash64("key")
    in_main_clique = F.col("clique") == F.col("main")
    block = F.when(
        in_main_clique, n_other_blocks + F.pmod(key_hash, n_main_blocks)
    ).otherwise(F.pmod(key_hash, n_other_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main_clique, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
        - 1,
    )
    block_entries = (
        join_dimension(bucket_entries, split_buckets, "bucket", "left")
        .filter(n_other_blocks > 0)
        .withColumn("block", block)
    )
    block_entries = block_entries.select(
        *_TILE_COLUMNS, F.explode(partner_blocks).alias("partner")
    )
    tiles = block_entries.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, config.threshold),
        "key binary, n_links long, root binary",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = _to_unit_matrix(tile["embedding"].combine_chunks())
    blocks, partner_blocks, cliques = (
        tile[name].to_numpy() for name in ("block", "partner", "clique")
    )
    group_ids = np.where(cliques == _NO_CLIQUE, -1 - np.arange(len(cliques)), cliques)
    adjacency = (
        (vectors @ vectors.T >= threshold)
        & np.equal.outer(partner_blocks, blocks)
        & np.not_equal.outer(group_ids, group_ids)
    )

    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    linked_indices = linked_indices[
        pc.sort_indices(tile["key"].take(linked_indices)).to_numpy()
    ]
    tile = tile.select(["key", "copies", "earlier"]).take(linked_indices)
    adjacency = adjacency[np.ix_(linked_indices, linked_indices)] & ~_overlap_matrix(
        tile["earlier"].combine_chunks()
    )
    n_links = adjacency @ tile["copies"].to_numpy()
    forest = pa.table(
        {
            "key": tile["key"],
            "n_links": n_links,
            "root": tile["key"].take(local_components(adjacency)),
        }
    )
    return forest.filter(n_links > 0)


def _overlap_matrix(lists: pa.Array) -> np.ndarray:
    values, column_indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(lists), len(values)), np.float32)
    incidence[pc.list_parent_indices(lists).to_numpy(), column_indices] = 1
    return incidence @ incidence.T > 0


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(np.asarray(vectors.flatten()).reshape(len(vectors), -1))
