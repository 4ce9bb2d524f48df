"""Filter documents using the results of deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from claimloom.llm.frames import text_or_empty
from claimloom.llm.sieve import join_annotations
from claimloom.session import store


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `dedup_results`, which has one row per document.

    Rows with a null `doc_id` are retained. Rows sharing a kept id are deduplicated to the one with
    the lexicographically greatest text.
    """
    id_stats = dedup_results.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    dropped_or_duplicated = id_stats.filter(
        col("doc_id").isNotNull() & (~col("kept") | (col("rows") > 1))
    )
    annotations = store(dropped_or_duplicated.select("doc_id", "kept"))
    annotated, annotation_col = join_annotations(docs, col("doc_id"), annotations)
    unique_docs = annotated.filter(col(annotation_col).isNull()).drop(annotation_col)
    if not annotations.frame.filter("kept").count():
        return unique_docs
    duplicate_groups = (
        annotated.filter(col(annotation_col)["kept"])
        .drop(annotation_col)
        .groupBy("doc_id")
    )
    deduplicated = duplicate_groups.agg(
        max_by(struct("*"), text_or_empty()).alias(annotation_col)
    )
    return unique_docs.union(deduplicated.select(f"{annotation_col}.*"))
