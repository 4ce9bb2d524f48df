"""Jobs that run the operators on a directory of `documents`, `labels` and `benchmark` Parquet tables.

Each report has one row per document and uses its operator's default settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from claimloom.llm.decontamination import contamination_report
from claimloom.llm.exact_dedup import exact_duplicate_groups
from claimloom.llm.frames import read_table, text_or_empty
from claimloom.llm.identifiers import SPAN_KINDS
from claimloom.llm.licences import fit_licence_model, scan_licences
from claimloom.llm.line_dedup import drop_repeated_runs
from claimloom.llm.mixing import mix_report, assign_cyclic_weights
from claimloom.llm.near_dedup import near_duplicate_groups
from claimloom.llm.quality import fit_quality_model, grade_documents
from claimloom.llm.sanitisation import sanitise
from claimloom.llm.sharding import materialise_shards
from claimloom.operators.balancing import ensure_parallelism

JUNK, TOXIC, CLEAN = 0, 1, 2
SOURCE_WEIGHTS = (1, 2, 3)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels to grades: junk, well written but toxic, or clean. Null if inconclusive."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), TOXIC)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards, then report each document's byte size and shard from the output files."""
    sharded = materialise_shards(_read_documents(spark, data_dir))
    size_bytes = octet_length(text_or_empty())
    return sharded.withColumn("text", size_bytes).withColumnRenamed("text", "n_bytes")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and report which lines were removed."""
    deduplicated = drop_repeated_runs(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination_report(_read_documents(spark, data_dir), benchmark)


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence families, with all matched notices as JSON."""
    docs = _read_documents(spark, data_dir)
    return scan_licences(ensure_parallelism(docs), fit_licence_model(docs)).select(
        "doc_id",
        "licence",
        array_join("families", ",").alias("families"),
        to_json("notices").alias("notices"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, with a SHA-256 digest for later matching."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return exact_duplicate_groups(_read_documents(spark, data_dir), report=[digest])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the data mix."""
    docs = read_table(spark, data_dir, "documents")
    return mix_report(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade, probability of being clean, and whether it is kept."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, ratings(spark, data_dir))
    return grade_documents(ensure_parallelism(docs), model, CLEAN).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, sanitised spans and sanitised text.

    `base_sha256` hashes only the identifier spans, which do not depend on other documents.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    *identifier_kinds, term_kind = SPAN_KINDS
    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ),
        sha2(format_spans(filter_spans(*identifier_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(term_kind)).cast("long").alias("n_term"),
        col("text").alias("sanitised_text"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
