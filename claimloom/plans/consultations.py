"""Reports on consultations and the diagnoses recorded in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_size, col, count, desc, explode, row_number

from claimloom.operators.balancing import skew_join
from claimloom.operators.baskets import count_co_occurrences
from claimloom.operators.checks import find_unmatched_rows
from claimloom.operators.cleaning import raise_on_errors
from claimloom.operators.timelines import get_latest_versions
from claimloom.sources import closures
from claimloom.sources.exports import CONSULTATIONS, PATHOLOGIES


def latest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's latest ``id``, ``certificate_number`` and ``fecha_consulta``."""
    versions = CONSULTATIONS.typed(
        spark, data_dir, "id", "certificate_number", "fecha_consulta", "received_at"
    )
    return get_latest_versions(versions, "id", "received_at").drop("received_at")


def diagnosis_entries(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the diagnosis entries of all consultation rows, without publishing them.

    With `strict`, an invalid closure or diagnosis element raises `UnreadableInput`.
    """
    parsed = closures.read_parsed_consultations(spark, data_dir, strict)
    if strict:
        invalid_rows = parsed.filter(
            array_size(closures.invalid_diagnosis_elements()) > 0
        )
        raise_on_errors(invalid_rows.select("id", "received_at"), CONSULTATIONS.name)
    return closures.bridge(parsed)


def consultations_without_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of consultations that have no diagnosis entry in any version."""
    visits = CONSULTATIONS.typed(
        spark,
        data_dir,
        "id",
        "certificate_number",
        "fecha_consulta",
        "specialty",
        "received_at",
    )
    diagnoses = diagnosis_entries(spark, data_dir).withColumnRenamed(
        "consultation_id", "id"
    )
    return find_unmatched_rows(visits, diagnoses, ["id"])


def top_pathologies_by_specialty(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank each specialty's most frequently diagnosed pathologies, using latest versions only."""
    visit_counts = (
        closures.get_latest_diagnoses(
            closures.read_parsed_consultations(spark, data_dir), "specialty"
        )
        .select("specialty", explode("diagnoses").alias("pathology_id"))
        .groupBy("specialty", "pathology_id")
        .agg(count("*").alias("visits"))
    )
    catalog = PATHOLOGIES.raw(spark, data_dir, "id", "name").toDF(
        "pathology_id", "pathology_name"
    )
    rank_window = Window.partitionBy("specialty").orderBy(
        desc("visits"), "pathology_id"
    )
    return (
        skew_join(visit_counts, catalog, ["pathology_id"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("specialty", "place", "pathology_id", "pathology_name", "visits")
    )


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift of diagnosis pairs recorded in the same visit."""
    visits = closures.get_latest_diagnoses(
        closures.read_parsed_consultations(spark, data_dir)
    )
    return count_co_occurrences(visits, "diagnoses").toDF(
        "diagnosis_a", "diagnosis_b", "together", "visits_a", "visits_b", "lift"
    )
