"""Profile the three code lists and validate claims against the official classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_replace,
    split,
    when,
    zeroifnull,
    zip_with,
)

from claimloom.functions.text import code_category, normal_code
from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import explode_rows, union_all
from claimloom.session import store
from claimloom.sources.csv_files import overwrite_csv
from claimloom.sources.exports import CIE_CATALOG, CLAIMS, PATHOLOGIES, Export
from claimloom.sources.lake import Lake

CODE_LISTS = {
    PATHOLOGIES: ("code", "name"),
    CIE_CATALOG: ("catalog_key", "nombre"),
    CLAIMS: ("cie10", "diagnosis"),
}
CODE_CATALOG = "code_catalog"
# The character that replaces an accented letter after an encoding error.
GARBLED_CHAR = "¿"


def code_catalog(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the distinct code and name pairs of the official classification.

    The pair, code and name counts are written to the lake's reports.
    """
    lake = Lake(spark, lake_root)
    pairs = (
        _read_code_list(spark, data_dir, CIE_CATALOG)
        .distinct()
        .toDF("cie_code", "cie_name")
    )
    published = overwrite_csv(pairs, lake.preprocessed(CODE_CATALOG))
    metrics = _compute_cardinality(published.toDF("code", "name")).drop("row_count")
    lake.report(CODE_CATALOG, metrics.first().asDict())
    return published


def catalog_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether codes and names map one-to-one in each code list."""
    return union_all(
        _compute_cardinality(_read_code_list(spark, data_dir, export)).select(
            lit(export.name).alias("source"), "*"
        )
        for export in CODE_LISTS
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes with multiple names and names with multiple codes; both fan out crosswalk rows."""
    pairs = union_all(
        _read_code_list(spark, data_dir, export).withColumn("source", lit(export.name))
        for export in CODE_LISTS
    )
    code, name = col("code"), col("name")
    sides = explode_rows(
        ("side", "item", "partner"), [("code", code, name), ("name", name, code)]
    )
    return (
        pairs.dropna()
        .distinct()
        .select("source", sides)
        .groupBy("source", "side", "item")
        .agg(
            count("*").alias("partners"),
            F.min("partner").alias("first_partner"),
            F.max("partner").alias("last_partner"),
        )
        .filter(col("partners") > 1)
    )


def validate_claim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each claim diagnosis code, with or without a dot, in the official classification.

    The status is ``listed``, ``category_only`` (only the category matches), ``unknown`` or
    ``missing``.
    """
    catalog = store(
        CIE_CATALOG.raw(spark, data_dir, "entry_no", "catalog_key", "nombre")
        .groupBy(normal_code(col("catalog_key")).alias("normal_code"))
        .agg(
            F.min("entry_no").alias("code_no"),
            min_by("nombre", "entry_no").alias("code_name"),
        )
    )
    categories = catalog.view(
        lambda df: df.toDF("category", "category_no", "category_name")
    )
    codes = (
        CLAIMS.raw(spark, data_dir, "cie10")
        .groupBy("cie10")
        .agg(count("*").alias("row_count"))
        .withColumn("normal_code", normal_code(col("cie10")))
        .withColumn("category", code_category(col("normal_code")))
    )
    codes = skew_join(codes, catalog, ["normal_code"], "left")
    codes = skew_join(codes, categories, ["category"], "left")
    is_listed = isnotnull("code_no")
    status = (
        when(isnull("normal_code"), "missing")
        .when(is_listed, "listed")
        .when(isnotnull("category_no"), "category_only")
        .otherwise("unknown")
    )
    name = when(is_listed, col("code_name")).otherwise(col("category_name"))
    return codes.select(
        "cie10",
        "normal_code",
        status.alias("status"),
        name.alias("official_name"),
        "row_count",
    )


def repair_garbled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair garbled diagnoses whose remaining characters match exactly one official name.

    The official names are masked at the same positions as the diagnoses, which turns the
    wildcard search into an equi-join.
    """
    garbled = store(
        CLAIMS.stored(spark, data_dir)
        .filter(col("diagnosis").contains(GARBLED_CHAR))
        .groupBy("diagnosis")
        .agg(count("*").alias("row_count"))
    ).frame
    patterns = garbled.select(
        length("diagnosis").alias("length"),
        regexp_replace("diagnosis", f"[^{GARBLED_CHAR}]", "_").alias("pattern"),
    ).distinct()
    official_names = (
        CIE_CATALOG.stored(spark, data_dir)
        .filter(~col("nombre").contains(GARBLED_CHAR))
        .select(length("nombre").alias("length"), "nombre")
        .distinct()
    )
    masked_chars = zip_with(
        split("nombre", ""),
        split("pattern", ""),
        lambda char, mask_char: when(mask_char == GARBLED_CHAR, mask_char).otherwise(
            char
        ),
    )
    candidates = (
        skew_join(patterns, official_names, ["length"])
        .groupBy(array_join(masked_chars, "").alias("diagnosis"))
        .agg(count("*").alias("candidates"), F.min("nombre").alias("name"))
    )
    return garbled.join(candidates, "diagnosis", "left").select(
        "diagnosis",
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, col("name")).alias("repaired"),
        "row_count",
    )


def _read_code_list(spark: SparkSession, data_dir: str, export: Export) -> DataFrame:
    return export.raw(spark, data_dir, *CODE_LISTS[export]).toDF("code", "name")


def _compute_cardinality(code_list: DataFrame) -> DataFrame:
    pair_count = col("pairs")
    return (
        code_list.groupBy("code", "name")
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            count("*").alias("pairs"),
            count_distinct("code").alias("codes"),
            count_distinct("name").alias("names"),
        )
        .withColumn(
            "one_to_one", (pair_count == col("codes")) & (pair_count == col("names"))
        )
    )
