"""Helpers shared by the corpus tests. All texts, hosts and insults generated by these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(70_000))

# Null and empty texts, a duplicate row, a duplicate id, a null id, and a very long text.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t", "a"),
    (4, "the same plain sentence twice over", "b"),
    (4, "the same plain sentence twice over", "b"),
    (5, "one id with a first text", "b"),
    (5, "and with quite another, çà et là 😀", None),
    (None, "a text that has no id at all", "a"),
    (6, LONG_TEXT, "c"),
]
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "size",
    "length",
    "position",
    "text_hash",
    "gone",
    "score",
    "sketch",
    "count",
    "a.b",
)


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def make_edge_case_documents(spark) -> DataFrame:
    """Build a DataFrame of :data:`EDGE_CASE_ROWS` with extra columns whose names collide with the operators' own."""
    df = make_df(spark, "doc_id long, text string, source string", EDGE_CASE_ROWS)
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = "ba ne ki lu ra te so mi ven dar pel win".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
