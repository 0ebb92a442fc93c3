"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.sources.reports import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "row_key",
    "found",
    "size",
    "copies",
    "component",
    "content",
    "score",
    "label",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "\x00\x01",
    "É\u0301 naïve 😀\u00a0x\u2028y",
    "a" * 3000,
    "ab " * 1000,
]


def generate_random_words(
    rng: Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> str:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return create_partitioned_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def create_partitioned_df(
    spark, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with conflicting column names and a map column with a dotted name."""
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "a.map": F.create_map(F.lit(1), F.lit(2))
    }
    return create_small_df(spark, rows, schema).repartition(3).withColumns(extra_cols)


def compute_component_ids(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in the connected component of each node in ``range(n_nodes)``."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
