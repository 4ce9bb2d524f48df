"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes a session, the previous stage's output, and the data directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.decontamination import decontaminate
from claimloom.llm.frames import read_table
from claimloom.llm.jobs import CLEAN, SOURCE_WEIGHTS, ratings
from claimloom.llm.mixing import mix_sources, assign_cyclic_weights
from claimloom.llm.near_dedup import drop_near_duplicates
from claimloom.llm.quality import fit_quality_model, filter_by_quality
from claimloom.llm.sharding import materialise_shards
from claimloom.sources.scratch import ScratchSpace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely to be junk or toxic than clean. Keep all if none are labelled."""
    return filter_by_quality(
        docs, fit_quality_model(docs, ratings(spark, sf_dir)), CLEAN
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty and null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its weight, using a document at most three times."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the shards and return the rows with their shard assignment.

    All copies of a document go to the same shard and count towards its size.
    """
    return materialise_shards(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir)).frame
        return final_stage(spark, docs, sf_dir)
