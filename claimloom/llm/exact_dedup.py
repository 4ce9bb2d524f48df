"""Exact deduplication by progressive refinement: by length, then prefix hash, then full hash.

Each stage counts its keys with partial aggregation and keeps only groups of two or more. Full texts
are hashed map-side and only for the remaining candidates, so no text is ever shuffled. All stages
use native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from claimloom.llm.frames import aggregate_for_join, text_or_empty
from claimloom.llm.sieve import with_bloom_flag
from claimloom.llm.survivors import filter_kept_documents
from claimloom.session import store
from claimloom.sources.scratch import ScratchSpace

PREFIX_CHARACTERS = 256


def exact_duplicate_groups(
    docs: DataFrame,
    prefix_length: int = PREFIX_CHARACTERS,
    report: Sequence[Column] = (),
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `report` columns per document.

    Documents are grouped by identical text, with null treated as empty. The largest id in each
    group is kept. `prefix_length` only shifts work between stages and never affects the result.

    Duplicate rows count towards `group_size` and get the same `kept` value. A row with a null id
    also counts, and is kept only if every id in its group is null.
    """
    length = octet_length(text_or_empty())
    prefix_hash = xxhash64(length, substring(text_or_empty(), 1, prefix_length))
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            docs.select(length.alias("length"), prefix_hash.alias("opening"))
        ).frame
        same_length = fingerprints.join(
            _find_duplicate_keys(fingerprints, "length"), "length", "semi"
        )
        duplicate_prefixes = scratch.keep(_find_duplicate_keys(same_length, "opening"))

        flagged, candidate_col = with_bloom_flag(docs, prefix_hash, duplicate_prefixes)
        digest = when(col(candidate_col), unhex(sha2(text_or_empty(), 256)))
        report_struct = struct(*report).alias("reported")
        hashed = store(
            flagged.select("doc_id", digest.alias("digest"), report_struct)
        ).frame

    candidates = hashed.filter(col("digest").isNotNull())
    groups = aggregate_for_join(
        candidates,
        ["digest"],
        F.max("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    singletons = hashed.filter(col("digest").isNull()).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    result = candidates.join(groups, "digest").unionByName(singletons)
    return result.select("doc_id", "keep_id", "group_size", is_kept, "reported.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one document per group from `exact_duplicate_groups`."""
    return filter_kept_documents(docs, exact_duplicate_groups(docs))


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        aggregate_for_join(df, [key], count("*").alias("rows"))
        .filter(col("rows") > 1)
        .select(key)
    )
