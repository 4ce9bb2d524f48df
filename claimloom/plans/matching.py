"""Fuzzy-match free-text claim diagnoses to the clinic's pathology catalog and to each other.

Similarity ranges from 0 to 100 and is sensitive to case, accents and whitespace unless a job says
otherwise. Ties are broken by lowest catalog id, and a score of 0 is never a match. Diagnoses are
deduplicated first, so scoring cost scales with distinct spellings rather than claim rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    substring,
    when,
)

from claimloom.functions.similarity import RatcliffObershelpScorer
from claimloom.functions.text import fold, normal_code
from claimloom.operators.balancing import FAN_OUT_SLICE_ROWS, skew_join
from claimloom.operators.catalog_match import MatchRule, match_catalog
from claimloom.operators.graphs import greedy_assignment
from claimloom.operators.near_duplicates import cluster_similar_texts
from claimloom.session import store, materialize_concurrently
from claimloom.sources.csv_files import overwrite_csv
from claimloom.sources.exports import (
    CIE_CATALOG,
    CLAIMS,
    MATCH_REVIEWS,
    NEXT_PATHOLOGIES,
    PATHOLOGIES,
    REJECTED_DIAGNOSES,
)
from claimloom.sources.lake import Lake

CROSSWALK = "crosswalk"
PATHOLOGY_MATCH_RULE = MatchRule(
    text="cie_diagnosis", name="pathology_name", entry_id="pathology_id"
)


def load_pathology_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pathology catalog with the crosswalk's column names."""
    return PATHOLOGIES.raw(spark, data_dir).toDF(
        "pathology_id", "pathology_code", "pathology_name"
    )


def coded_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct code and diagnosis pairs on claims, using the crosswalk's column names."""
    pairs = CLAIMS.raw(spark, data_dir, "cie10", "diagnosis").distinct()
    return pairs.toDF("cie_code", "cie_diagnosis")


def count_diagnosis_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``claim_rows`` for each distinct, non-null ``cie_diagnosis``."""
    diagnoses = CLAIMS.raw(spark, data_dir, "diagnosis").dropna().toDF("cie_diagnosis")
    return diagnoses.groupBy("cie_diagnosis").agg(count("*").alias("claim_rows"))


def load_rejected_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ``cie_diagnosis`` manually excluded from the crosswalk, flagged ``rejected``."""
    return (
        REJECTED_DIAGNOSES.raw(spark, data_dir)
        .distinct()
        .withColumn("rejected", lit(True))
    )


def assign_pathologies(diagnoses: DataFrame, data_dir: str) -> DataFrame:
    """Add ``pathology_id`` and ``pathology_name`` to rows that are unique by ``cie_diagnosis``.

    Both are null when the diagnosis is null, rejected or unmatched.
    """
    spark = diagnoses.sparkSession
    matched = match_catalog(
        diagnoses, load_pathology_catalog(spark, data_dir), PATHOLOGY_MATCH_RULE
    )
    flagged = skew_join(
        matched, load_rejected_diagnoses(spark, data_dir), ["cie_diagnosis"], "left"
    )
    pathology_columns = [
        when(isnull("rejected"), col(name)).alias(name)
        for name in ("pathology_id", "pathology_name")
    ]
    return flagged.select(*diagnoses.columns, *pathology_columns)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct diagnosis against every distinct pathology name, keeping zero scores."""
    names = (
        load_pathology_catalog(spark, data_dir)
        .select("pathology_name")
        .dropna()
        .distinct()
    )
    rule = replace(
        PATHOLOGY_MATCH_RULE,
        entry_id="pathology_name",
        keep=None,
        min_score=0,
        keep_unmatched=False,
    )
    diagnoses = count_diagnosis_spellings(spark, data_dir).select("cie_diagnosis")
    return match_catalog(diagnoses, names, rule).drop("match_rank")


def find_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar pathology for each code and diagnosis pair, keeping unmatched rows."""
    pairs = coded_diagnoses(spark, data_dir)
    catalog = load_pathology_catalog(spark, data_dir)
    return match_catalog(pairs, catalog, PATHOLOGY_MATCH_RULE).drop("match_rank")


def find_best_block_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each diagnosis's best pathology using Ratcliff/Obershelp instead of LCS similarity."""
    rule = replace(PATHOLOGY_MATCH_RULE, scorer=RatcliffObershelpScorer)
    matched = match_catalog(
        count_diagnosis_spellings(spark, data_dir),
        load_pathology_catalog(spark, data_dir),
        rule,
    )
    return matched.select("cie_diagnosis", "pathology_id", "similarity")


def find_best_normalized_matches(
    spark: SparkSession, data_dir: str, min_score: int = 80
) -> DataFrame:
    """Match diagnoses ignoring case, accents and punctuation; matches below `min_score` are null."""
    diagnoses = count_diagnosis_spellings(spark, data_dir).withColumn(
        "text", fold(col("cie_diagnosis"))
    )
    catalog = load_pathology_catalog(spark, data_dir).select(
        "pathology_id", fold(col("pathology_name")).alias("name")
    )
    rule = MatchRule("text", "name", "pathology_id", min_score=min_score)
    return match_catalog(diagnoses, catalog, rule).select(
        "cie_diagnosis",
        "pathology_id",
        when(isnotnull("pathology_id"), col("similarity")).alias("similarity"),
    )


def crosswalk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnoses whose matched pathology or its code changes in the next catalog version.

    ``change_type`` is gained, lost, recoded (same entry, different code), retired (the old entry
    was removed) or moved. Rejected diagnoses are excluded.
    """
    pairs = CLAIMS.raw(spark, data_dir, "cie10", "diagnosis").toDF(
        "cie_code", "cie_diagnosis"
    )
    pair_counts = pairs.groupBy(*pairs.columns).agg(count("*").alias("claim_rows"))
    diagnoses = skew_join(
        pair_counts, load_rejected_diagnoses(spark, data_dir), ["cie_diagnosis"], "anti"
    )
    comparison_columns = []
    for version, catalog in (("old", PATHOLOGIES), ("new", NEXT_PATHOLOGIES)):
        id_col, code_col, name_col = (
            f"{version}_pathology_{column}" for column in catalog.types
        )
        entries = catalog.raw(spark, data_dir).toDF(id_col, code_col, name_col)
        diagnoses = match_catalog(
            diagnoses, entries, MatchRule("cie_diagnosis", name_col, id_col)
        )
        diagnoses = diagnoses.drop("match_rank").withColumnRenamed(
            "similarity", f"{version}_similarity"
        )
        comparison_columns += [id_col, code_col, name_col, f"{version}_similarity"]

    old_id = col("old_pathology_id")
    new_id = col("new_pathology_id")
    same_code = col("old_pathology_code").eqNullSafe(col("new_pathology_code"))
    changed = store(diagnoses.filter(~(old_id.eqNullSafe(new_id) & same_code))).frame
    next_catalog_ids = NEXT_PATHOLOGIES.scan(spark, data_dir, "id").select(
        "id", lit(True)
    )
    next_catalog_ids = next_catalog_ids.toDF("old_pathology_id", "lasts")
    change_type = (
        when(old_id.isNull(), "gained")
        .when(new_id.isNull(), "lost")
        .when(old_id == new_id, "recoded")
        .when(isnull("lasts"), "retired")
        .otherwise("moved")
    )
    return skew_join(changed, next_catalog_ids, ["old_pathology_id"], "left").select(
        *pairs.columns,
        change_type.alias("change_type"),
        *comparison_columns,
        "claim_rows",
    )


def publish_crosswalk(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the mapping from claim codes to pathology codes, excluding rejected diagnoses.

    Names are joined on code, so a code with multiple names produces one row per name. Row counts
    before and after rejection are written to the lake's reports.
    """
    lake = Lake(spark, lake_root)
    pairs, catalog, rejected = materialize_concurrently(
        coded_diagnoses(spark, data_dir).dropna(subset="cie_code"),
        load_pathology_catalog(spark, data_dir),
        load_rejected_diagnoses(spark, data_dir),
    )
    crosswalk = match_catalog(
        pairs, catalog, replace(PATHOLOGY_MATCH_RULE, keep_unmatched=False)
    )
    crosswalk = crosswalk.select("cie_code", "pathology_code", "similarity")
    names = catalog.view(lambda df: df.drop("pathology_id"))
    crosswalk = skew_join(crosswalk, names, ["pathology_code"])
    diagnoses = skew_join(pairs.frame, rejected, ["cie_diagnosis"], "left")
    crosswalk = skew_join(
        crosswalk, diagnoses, ["cie_code"], slice_rows=FAN_OUT_SLICE_ROWS
    )

    observation = Observation()
    is_not_rejected = isnull("rejected")
    crosswalk = crosswalk.observe(
        observation,
        count("*").alias("rows_before_rejection"),
        count_if(is_not_rejected).alias("rows_after_rejection"),
    )
    published = overwrite_csv(
        crosswalk.filter(is_not_rejected).drop("rejected"), lake.preprocessed(CROSSWALK)
    )
    lake.report(CROSSWALK, observation.get)
    return published


def build_review_queue(
    spark: SparkSession, data_dir: str, candidates: int = 3
) -> DataFrame:
    """List each diagnosis's top candidates for manual review, with the latest verdict if any."""
    rule = replace(PATHOLOGY_MATCH_RULE, keep=candidates, keep_unmatched=False)
    ranked = match_catalog(
        count_diagnosis_spellings(spark, data_dir),
        load_pathology_catalog(spark, data_dir),
        rule,
    )
    join_keys = ["cie_diagnosis", "pathology_name"]
    latest_verdicts = (
        MATCH_REVIEWS.scan(spark, data_dir)
        .dropna()
        .groupBy(*join_keys)
        .agg(max_by("accepted", "review_id").alias("verdict"))
    )
    return skew_join(ranked, latest_verdicts, join_keys, "left").select(
        "cie_diagnosis",
        col("match_rank").alias("candidate_rank"),
        "pathology_id",
        "pathology_name",
        "similarity",
        "claim_rows",
        "verdict",
    )


def find_official_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match diagnoses to the official CIE catalog and flag whether the codes agree.

    The first letter of the code is used as the blocking key.
    """
    claim_code = normal_code(col("cie10"))
    official_code = normal_code(col("catalog_key"))
    pairs = CLAIMS.raw(spark, data_dir, "cie10", "diagnosis").dropna().distinct()
    entries = CIE_CATALOG.raw(spark, data_dir, "entry_no", "catalog_key", "nombre")
    matched = match_catalog(
        pairs.withColumn("letter", substring(claim_code, 1, 1)),
        entries.withColumn("letter", substring(official_code, 1, 1)),
        MatchRule("diagnosis", "nombre", "entry_no", block="letter"),
    )
    code_agrees = (claim_code == official_code).alias("code_agrees")
    return matched.select(
        "cie10", "diagnosis", "entry_no", "catalog_key", "similarity", code_agrees
    )


def find_one_to_one_matches(
    spark: SparkSession, data_dir: str, min_score: int = 60
) -> DataFrame:
    """Build a one-to-one crosswalk by greedily assigning the highest-scoring pairs first."""
    catalog = store(load_pathology_catalog(spark, data_dir).drop("pathology_code"))
    rule = replace(
        PATHOLOGY_MATCH_RULE, keep=None, min_score=min_score, keep_unmatched=False
    )
    candidates = match_catalog(
        count_diagnosis_spellings(spark, data_dir).select("cie_diagnosis"),
        catalog,
        rule,
    )
    # With n pathologies, each needs only its top n candidates: the others can take at most n - 1.
    rank_window = Window.partitionBy("pathology_id").orderBy(
        desc("similarity"), "cie_diagnosis"
    )
    top_candidates = candidates.withColumn(
        "choice", row_number().over(rank_window)
    ).filter(col("choice") <= catalog.rows)
    return greedy_assignment(
        top_candidates, "cie_diagnosis", "pathology_id", "similarity"
    )


def cluster_spellings(
    spark: SparkSession, data_dir: str, min_score: int = 95
) -> DataFrame:
    """Cluster near-duplicate spellings transitively, using the most frequent as canonical."""
    spelling_counts = store(
        count_diagnosis_spellings(spark, data_dir).toDF("diagnosis", "row_count")
    ).frame
    members = cluster_similar_texts(spelling_counts, "diagnosis", min_score)
    clusters = members.groupBy("component").agg(
        min_by("diagnosis", struct(-col("row_count"), "diagnosis")).alias("canonical"),
        count("*").alias("cluster_size"),
    )
    return skew_join(members, clusters, ["component"], "left").select(
        "diagnosis", "canonical", "cluster_size", "row_count"
    )
