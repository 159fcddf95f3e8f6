"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import table

Rows = Sequence[tuple[int | None, str | None]]

# Extra columns that no operator requires, named to collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "node",
    "version",
    "words",
    "ids",
    "rank",
    "host",
    "shard",
    "others",
    "lines",
    "a.b",
)

SYLLABLES = {
    "north": "ka ro mi tu sen val dor ni po lek".split(),
    "south": "ña ció que lla és do bre gui ze ya".split(),
    "east": "жи ва ко мур ле да сто ны пе го".split(),
}


def random_words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(random_words(rng, count, language))


def edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, symbol-only and very long texts, ties, a duplicate row and a null id."""
    rng = random.Random(first_id)
    duplicate_text = random_text(rng, 30)
    texts = [None, "", " \t\n", "?! --", "Ünï\x00cödé 😀 ΑΣ\r\nİx y", "x" * 5000]
    texts += [random_text(rng, 30_000), duplicate_text, duplicate_text]
    rows = list(enumerate(texts, start=first_id))
    return [
        *rows,
        rows[-1],
        (None, random_text(rng, 12)),
        (-(2**63), "smallest id"),
        (2**63 - 1, "largest id"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows`` with ``CONFLICTING_COLUMNS`` appended."""
    conflicting_exprs = (f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return table(spark, schema, rows).selectExpr("*", *conflicting_exprs).repartition(3)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
