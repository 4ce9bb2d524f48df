"""Helpers for building small test corpora. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import to_tuples

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def words(rng: random.Random, num_words: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(num_words)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(to_tuples(df.select("doc_id", column)))


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
