"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "spans",
    "ids",
    "tree",
    "count",
    "matches",
    "_route",
    "toxic",
)

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "a row without an id"),
    (904, "a row that comes twice"),
    (904, "a row that comes twice"),
    (905, "Ünï\x00code 😀 and more"),
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and add the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(sample_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or substitutions."""
    edited = list(words)
    for _ in range(n_edits):
        pos, (n_old, n_new) = rng.randrange(len(edited) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[pos : pos + n_old] = random_words(rng, n_new)
    return edited


def brute_force_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node, computed by checking all pairs."""
    components = [{node} for node in range(n_nodes)]
    for a, b in combinations(range(n_nodes), 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
