"""Resample corpus sources to target weights with pivotal sampling, using only DataFrame operations.

A source's target implies a fractional number of copies for each of its documents. Rounding those counts
independently would add random error to the total. The pivotal method (Deville and Tillé 1998) rounds them in
pairs: mass, measured in words, moves randomly between two documents until one is fully selected or rejected.
This preserves both expected values and their sum. The undecided document moves up a reduction tree, and the
last one in each source is rounded to the nearest integer. Each source is therefore within half a document
of its target.

Document size is the number of words delimited by ASCII whitespace. Null and blank texts have size 0 and are
never sampled. A null source is treated as a regular source. Duplicate rows (same ``doc_id``, ``source`` and
``text``) are all counted and split their copies evenly. Randomness is hash-based, so results are
deterministic regardless of partitioning.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, ticket, uniform
from plaudit.llm.relations import join_dimension, join_one_per_key, prefilter
from plaudit.operators.ranking import running_totals
from plaudit.session import store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPIES_PER_RUN = 1024


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over
    the sources in code point order, nulls last. The total target size is ``total_share`` times the corpus size.
    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total_share: float = 1.0
    max_copies: int = 3
    seed: int = DEFAULT_SEED
    fan_in: int = 128

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not all(
            0 <= value < math.inf
            for value in (*weights, self.total_share, self.max_copies)
        ):
            raise ValueError(
                "weights, total_share and max_copies must be finite and not negative"
            )
        if not any(weights):
            raise ValueError("at least one weight must be above 0")
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for each row, without shuffling text."""
    plan = _build_plan(docs, config)
    copies = F.expr("(copies + copy_no) div n_rows").alias("copies")
    rows = _replicate_rows(plan, plan, "n_rows")
    return rows.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", copies
    )


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows of ``docs``, each repeated by its copy count from ``plan_mix``."""
    sampled = (
        _build_plan(docs, config).filter(F.col("copies") > 0).select("key", "copies")
    )
    rows = prefilter(
        docs.select(_document_key(), F.struct("*").alias("row")), sampled, "key"
    )
    return _replicate_rows(
        join_one_per_key(rows, sampled, "key"), sampled, "copies"
    ).select("row.*")


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64("source", "text", F.isnull("text")).alias("hash")
    ).alias("key")


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document, where ``copies`` is the total across its ``n_rows`` input rows."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        _document_key(), F.struct("source").alias("origin"), size.alias("size")
    )
    units = store(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("n_rows")),
        "mix-units",
    )
    sources = _with_targets(_assign_source_weights(units, config.weights), config)

    expected_copies = F.when(
        F.col("size") > 0, F.col("n_rows") * (F.col("target") / F.col("source_size"))
    ).otherwise(0.0)
    units = join_dimension(units, sources, "origin").withColumns(
        {"whole": F.floor(expected_copies), "fraction": expected_copies % 1}
    )
    max_units = sources.agg(F.max("n_units")).first()[0] or 0
    rounded_up = _select_rounded_up_units(
        units.filter(F.col("fraction") > 0), max_units, config
    ).withColumn("extra", F.lit(1))
    copies = (F.col("whole") + F.zeroifnull("extra")).alias("copies")
    joined = units.join(rounded_up, "key", "left")
    return store(
        joined.select(
            "key", "origin", "size", "n_rows", "source_size", "target", copies
        ),
        "mix-plan",
    )


def _assign_source_weights(
    units: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    size_aggs = F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count(
        "*"
    ).alias("n_units")
    sources = units.groupBy("origin").agg(*size_aggs)
    source_col = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight = F.coalesce(
            *(
                F.when(source_col.eqNullSafe(source), float(w))
                for source, w in weights.items()
            ),
            F.lit(0.0),
        )
    else:
        sources, _ = running_totals(
            sources, [source_col.asc_nulls_last()], {"rank": F.lit(1)}
        )
        weight = F.get(
            F.lit(list(map(float, weights))),
            ((F.col("rank") - 1) % len(weights)).cast("int"),
        )
    return store(sources.withColumn("weight", weight), "mix-sources")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute capped source targets by water-filling: raise the words per unit weight until they sum to the total."""
    cap = F.col("source_size") * float(config.max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (config.total_share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                "n_units",
                F.least(cap, level * weight).alias("target"),
            )
        level = next_level


def _select_rounded_up_units(
    units: DataFrame, max_units: int, config: MixConfig
) -> DataFrame:
    """Return the keys of the units to round up, using a tree reduction with about ``fan_in`` children per node."""
    random_key = ticket("key", "mix order", config.seed)
    mass = (F.col("fraction") * F.col("size")).alias("mass")
    undecided = units.select(
        "origin",
        (random_key % F.ceil(F.col("n_units") / config.fan_in)).alias("node"),
        F.struct(random_key.alias("ticket"), "key", "size", mass).alias("unit"),
    )
    members = F.col("members")
    initial_state = F.struct(
        members[0].alias("unit"), F.slice(members["key"], 1, 0).alias("won")
    )
    outcome = F.aggregate(
        F.slice(members, 2, F.size(members)),
        initial_state,
        lambda acc, unit: _pivotal_sampling_step(acc, unit, config.seed),
    )

    selected_keys, units_per_node = [], 1
    while units_per_node < max_units:
        nodes = undecided.groupBy("origin", "node").agg(
            F.sort_array(F.collect_list("unit")).alias("members")
        )
        reduced = store(
            nodes.select("origin", "node", outcome.alias("outcome")), "mix-tree"
        )
        selected_keys.append(reduced.select(F.explode("outcome.won").alias("key")))
        undecided = reduced.select(
            "origin",
            F.floor(F.col("node") / config.fan_in).alias("node"),
            "outcome.unit",
        )
        units_per_node *= config.fan_in
    selected_root_keys = undecided.filter(
        2 * F.col("unit.mass") >= F.col("unit.size")
    ).select("unit.key")
    return functools.reduce(DataFrame.union, selected_keys, selected_root_keys)


def _pivotal_sampling_step(acc: Column, other: Column, seed: int) -> Column:
    """Randomly transfer mass between the accumulator's unit and ``other``, preserving both expected values."""
    unit, selected_keys = acc["unit"], acc["won"]
    total = unit["mass"] + other["mass"]
    upper = F.least(unit["size"].cast("double"), total)
    lower = F.greatest(F.lit(0.0), total - other["size"])
    gains_mass = (
        uniform(F.struct(unit["ticket"], other["ticket"]), "mix duel", seed)
        * (upper - lower)
        < unit["mass"] - lower
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        remainder = donor.withField("mass", total - recipient["size"])
        recipient_selected = F.struct(
            remainder.alias("unit"),
            F.concat(selected_keys, F.array(recipient["key"])).alias("won"),
        )
        donor_rejected = F.struct(
            recipient.withField("mass", total).alias("unit"), selected_keys.alias("won")
        )
        return F.when(total >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return F.when(gains_mass, transfer_mass(unit, other)).otherwise(
        transfer_mass(other, unit)
    )


def _replicate_rows(df: DataFrame, plan: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed by ``copy_no``. Large counts are split across tasks to avoid skew."""
    last_index = F.col(count_col) - 1
    needs_split = last_index >= _COPIES_PER_RUN
    runs = df.filter(~needs_split).withColumn("run", F.lit(0))
    if not plan.filter(needs_split).isEmpty():
        run_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_RUN)))
        runs = runs.union(
            df.filter(needs_split)
            .withColumn("run", run_starts)
            .repartition("key", "run")
        )
    return runs.withColumn(
        "copy_no",
        F.explode(
            F.sequence("run", F.least(F.col("run") + _COPIES_PER_RUN - 1, last_index))
        ),
    )
