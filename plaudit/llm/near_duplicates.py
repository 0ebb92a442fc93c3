"""Detect near-duplicate documents by weighted Jaccard similarity of word shingles, using BagMinHash LSH.

1. Compute a signature for each text in one pass, keeping only its band hashes.
2. Treat texts that share a band as candidates. Buckets with the same *leader* (the member with the lowest
   hash) are merged into one group, so each text is shuffled to a few groups instead of one bucket per band.
3. Compute exact similarities within each group and emit a spanning forest instead of all pairs. Large groups
   are split into overlapping blocks, which connects a large cluster of near-duplicates in linear time.
4. Compare texts outside the largest component of a split group with the whole group, one pair of blocks at
   a time. This verifies every candidate pair that could merge two clusters.
5. Step 4 would be quadratic when many texts only share a long passage. In that case, count the shingles
   unique to each text and prune pairs whose similarity upper bound is below the threshold.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts
as one shingle. Identical texts always share a cluster, and null is treated as empty; other texts without
words match nothing. Clustering is by text, so a shared id alone does not merge rows. Null ids sort last.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.components import connected_components, with_component
from plaudit.llm.kernels.arrays import local_components, counts_to_offsets
from plaudit.llm.kernels.bag_minhash import WeightedSets, band_keys
from plaudit.llm.relations import (
    fingerprint,
    join_dimension,
    join_one_per_key,
    prefilter,
    text_bytes,
)
from plaudit.llm.text_udf import map_texts
from plaudit.session import store

_BLOCK_BYTES = 2 << 20
_MAX_BLOCK_TEXTS = 1024

# Counting a group's shingles costs about as much as comparing it with this many blocks.
_MAX_PROBE_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Near-duplicate detection settings. By default, LSH misses 1 in 17,000 pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 6
    block_texts: int = 256

    def __post_init__(self):
        if not 1 <= self.block_texts <= _MAX_BLOCK_TEXTS:
            raise ValueError(f"block_texts must lie in 1 to {_MAX_BLOCK_TEXTS}")


def find_duplicate_clusters(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for each row.

    A cluster is a connected component of verified matches. ``class_id`` is its smallest ``doc_id``, and
    ``kept`` is true for that document.
    """
    rows = _assign_components(docs, settings)
    representatives = store(
        _select_representatives(rows).filter(F.col("class_size") > 1), "class-heads"
    )
    representative_key = F.coalesce("head", "row_key")
    return join_dimension(rows, representatives, "component", "left").select(
        "row_key.doc_id",
        representative_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (representative_key == F.col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one copy of the row with the smallest id in each cluster."""
    representatives = store(
        _select_representatives(_assign_components(docs, settings)).select(
            F.col("head").alias("row_key")
        ),
        "class-heads",
    )
    return join_one_per_key(
        docs.select(_row_key(), F.struct("*").alias("row")), representatives, "row_key"
    ).select("row.*")


def _text_key() -> Column:
    return fingerprint(text_bytes()).alias("text_key")


def _row_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", _text_key()).alias(
        "row_key"
    )


def _select_representatives(df: DataFrame) -> DataFrame:
    return df.groupBy("component").agg(
        F.min("row_key").alias("head"), F.count("*").alias("class_size")
    )


def _assign_components(docs: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return ``(row_key, component)`` for each row."""
    bands = map_texts(
        lambda texts: _compute_lsh_bands(texts, settings), "array<long>"
    ).alias("bands")
    signatures = store(
        docs.select(_row_key(), F.octet_length("text").alias("n_bytes"), bands),
        "signatures",
    )
    signatures = signatures.withColumn("text_key", F.col("row_key.text_key"))

    members = _find_candidate_groups(signatures)
    candidates = store(members.select("text_key").distinct(), "candidates")
    texts = prefilter(
        docs.select(_text_key(), text_bytes().alias("text")), candidates, "text_key"
    )
    texts = store(join_one_per_key(texts, candidates, "text_key"), "texts")

    group_sizes = members.groupBy("leader").agg(
        _count_blocks(F.col("n_bytes"), settings).alias("n_blocks")
    )
    split_groups = store(group_sizes.filter(F.col("n_blocks") > 1), "split-groups")
    # Assign each member of a split group to two blocks. Blocks are only half full, since overlap alone connects them.
    n_blocks = F.coalesce(4 * F.col("n_blocks"), F.lit(1))
    block_id = F.explode(
        F.array_distinct(F.array(_block(n_blocks, 0), _block(n_blocks, 1)))
    )
    assignments = join_dimension(members, split_groups, "leader", "left").select(
        "text_key", "leader", block_id.alias("block")
    )
    components = connected_components(_verified_links(assignments, texts, settings))
    if not split_groups.isEmpty():
        components = _resolve_split_groups(
            join_dimension(members, split_groups.select("leader"), "leader"),
            texts,
            components,
            settings,
        )
    return with_component(signatures, "text_key", components).select(
        "row_key", "component"
    )


def _compute_lsh_bands(texts: pa.Array, settings: NearDuplicateConfig) -> pa.Array:
    signatures = WeightedSets.of_shingles(texts, settings.shingle_words).signatures(
        settings.n_bands * settings.band_size
    )
    has_words = np.isfinite(signatures[:, 0])
    keys = band_keys(signatures, settings.n_bands)[has_words]
    return pa.ListArray.from_arrays(
        counts_to_offsets(has_words * settings.n_bands).astype(np.int32), keys.ravel()
    )


def _find_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return ``(leader, text_key, n_bytes)`` for texts that share an LSH bucket with a different text."""
    bands = signatures.select("text_key", "n_bytes", F.explode("bands").alias("band"))
    text_hash = F.xxhash64("text_key")
    buckets = bands.groupBy("band").agg(
        F.min(text_hash).alias("leader"), F.max(text_hash).alias("last")
    )
    shared_buckets = store(
        buckets.filter(F.col("leader") != F.col("last")).drop("last"), "buckets"
    )
    return store(
        join_dimension(bands, shared_buckets, "band").drop("band").distinct(),
        "group-members",
    )


def _count_blocks(n_bytes: Column, settings: NearDuplicateConfig) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the texts, ignoring null sizes."""
    n_texts = F.count(n_bytes)
    return F.ceil(
        F.greatest(
            n_texts / settings.block_texts,
            F.least(F.sum(n_bytes) / _BLOCK_BYTES, n_texts),
        )
    )


def _block(n_blocks: Column | str, draw: int) -> Column:
    return F.pmod(F.xxhash64("leader", "text_key", F.lit(draw)), n_blocks)


def _resolve_split_groups(
    members: DataFrame,
    texts: DataFrame,
    components: DataFrame,
    settings: NearDuplicateConfig,
) -> DataFrame:
    """Compare the *probes* of each split group with all its members and return the updated components.

    Probes are chosen to cover every missing edge. Initially, they are the members outside the largest component.
    """
    members = store(with_component(members, "text_key", components), "split-members")
    component_sizes = members.groupBy("leader", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("main")
    largest_components = store(
        component_sizes.groupBy("leader").agg(largest), "main-classes"
    )
    is_probe = (F.col("component") != F.col("main")).alias("is_probe")
    members = join_dimension(members, largest_components, "leader").select(
        "leader", "text_key", "n_bytes", is_probe
    )

    tile_plan = _plan_tiles(members, settings)
    groups_to_prune = tile_plan.filter(
        F.col("n_probe_blocks") > _MAX_PROBE_BLOCKS
    ).select("leader")
    if not groups_to_prune.isEmpty():
        pruned = _prune_candidates(
            join_dimension(members, groups_to_prune, "leader"), texts, settings
        )
        members = store(
            join_dimension(members, groups_to_prune, "leader", "left_anti").unionByName(
                pruned
            ),
            "narrowed-members",
        )
        tile_plan = _plan_tiles(members, settings)
    if tile_plan.isEmpty():
        return components

    def explode_block_ids(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(df: DataFrame, probe_block: Column, block: Column) -> DataFrame:
        return df.select(
            "text_key", "leader", probe_block.alias("probe_block"), block.alias("block")
        )

    members = join_dimension(members, tile_plan, "leader")
    assignments = assign_tiles(
        members.filter("is_probe"),
        _block("n_probe_blocks", 2),
        explode_block_ids("n_blocks"),
    )
    assignments = assignments.union(
        assign_tiles(
            members, explode_block_ids("n_probe_blocks"), _block("n_blocks", 3)
        )
    )
    return connected_components(
        components.union(_verified_links(assignments, texts, settings))
    )


def _plan_tiles(members: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return ``(leader, n_blocks, n_probe_blocks)`` for each group that has probes."""
    block_counts = members.groupBy("leader").agg(
        _count_blocks(F.col("n_bytes"), settings).alias("n_blocks"),
        _count_blocks(F.when(F.col("is_probe"), F.col("n_bytes")), settings).alias(
            "n_probe_blocks"
        ),
    )
    return store(block_counts.filter(F.col("n_probe_blocks") > 0), "tilings")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Drop members that cannot match any other text.

    Texts not flagged as dissimilar become a group's probes if that reduces the probe count.
    """
    dissimilar = _find_dissimilar_texts(
        texts.join(members, "text_key", "left_semi"), settings
    )
    candidates = join_dimension(members, dissimilar, "text_key", "left").filter(
        ~F.col("is_alone").eqNullSafe(True)
    )
    has_high_overlap = F.col("is_alone").isNull()
    reduces_probes = F.count_if(has_high_overlap) < F.count_if("is_probe")
    probe_choices = store(
        candidates.groupBy("leader").agg(reduces_probes.alias("are_fewer")),
        "probe-choices",
    )
    is_probe = F.when(F.col("are_fewer"), has_high_overlap).otherwise(F.col("is_probe"))
    return (
        join_dimension(candidates, probe_choices, "leader")
        .withColumn("is_probe", is_probe)
        .select(members.columns)
    )


def _find_dissimilar_texts(
    texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return ``(text_key, is_alone)`` for texts with too many unique shingles to match each other.

    If ``n_unique`` of a text's ``n`` shingles occur in no other text, its similarity to any text is at most
    ``(n - n_unique) / n``, and ``is_alone`` is true if that bound is below the threshold. The similarity of a
    pair is at most the larger of their two ``(n - n_unique) / (n + n_unique)`` values.
    """

    def extract_shingles(batch: pa.Array) -> pa.Array:
        text_indices, occurrences = WeightedSets.of_shingles(
            batch, settings.shingle_words
        ).occurrences()
        offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(batch)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), occurrences.view(np.int64)
        )

    shingled = texts.select(
        "text_key",
        map_texts(extract_shingles, "array<long>", F.col("text").cast("string")).alias(
            "all"
        ),
    )
    with_sizes = shingled.select(
        F.struct("text_key", F.size("all").alias("n")).alias("owner"), "all"
    )
    shingles = with_sizes.select("owner", F.explode_outer("all").alias("shingle"))
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.first("owner").alias("owner"), F.count("*").alias("n_texts")
    )
    unique_counts = (
        doc_frequencies.filter(F.col("n_texts") == 1)
        .groupBy("owner.text_key", "owner.n")
        .agg(F.count("*").alias("own"))
    )
    n, n_unique = F.col("n"), F.col("own")
    dissimilar = unique_counts.filter(
        (n - n_unique) / (n + n_unique) < settings.threshold
    )
    return store(
        dissimilar.select(
            "text_key", ((n - n_unique) / n < settings.threshold).alias("is_alone")
        ),
        "originals",
    )


def _verified_links(
    placed: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return a spanning forest of the verified matches within each tile.

    ``placed`` assigns texts to tiles; all its columns except ``text_key`` form the tile key.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("text_key")
        shingle_sets = WeightedSets.of_shingles(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        roots = local_components(shingle_sets.similarities() >= settings.threshold)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "text_key": tile["text_key"].take(non_roots),
                "root": tile["text_key"].take(roots[non_roots]),
            }
        )

    tiles = placed.join(texts, "text_key").groupBy(placed.drop("text_key").columns)
    return tiles.applyInArrow(build_spanning_forest, "text_key binary, root binary")
