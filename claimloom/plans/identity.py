"""Entity resolution for members who were enrolled more than once."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    nullif,
    struct,
    trim,
    when,
)

from claimloom.functions.text import ascii_lower, fold
from claimloom.operators.balancing import FAN_OUT_SLICE_ROWS, skew_join
from claimloom.operators.columns import pushdown_barrier, map_values, melt
from claimloom.operators.graphs import connected_components, build_shared_value_edges
from claimloom.operators.near_duplicates import find_similar_pairs
from claimloom.session import store
from claimloom.sources.exports import CERTIFICATES

NAME_SIMILARITY_THRESHOLD = 90
PERSON_FIELDS = ("nombre", "email", "fecha_nacimiento", "ciudad", "sexo")
# Placeholder entered at enrolment when the birth date is unknown.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def name_key(name: str) -> str | None:
    """Uppercase a name and strip accents and punctuation (an example per-value rule)."""
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return " ".join(re.findall("[A-Za-z0-9]+", unaccented)).upper() or None


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email; return null for values without "@", such as "sin correo"."""
    return when(email.contains("@"), ascii_lower(trim(email)))


def clean_birth_date() -> Column:
    return nullif("fecha_nacimiento", lit(UNKNOWN_BIRTH_DATE))


def birth_and_name(birth_date: Column, name: Column | str) -> Column:
    """Build a composite match key from birth date and name; null if either is null."""
    return concat(birth_date.cast("string"), name)


def map_member_names(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[str], object] = name_key,
    result_type: str = "string",
) -> DataFrame:
    """Apply a custom Python function to every member name; the default builds match keys."""
    names = CERTIFICATES.raw(spark, data_dir, "id", "nombre")
    return map_values(names, "nombre", rule, result_type, into="name_key")


def find_similar_names(
    spark: SparkSession, data_dir: str, min_score: int = 95
) -> DataFrame:
    """Find near-duplicate normalized names across all members, without a blocking key."""
    names = CERTIFICATES.stored(spark, data_dir).select(
        fold(col("nombre")).alias("name")
    )
    return find_similar_pairs(names, "name", min_score).toDF(
        "name_a", "name_b", "similarity"
    )


def duplicate_member_pairs(
    spark: SparkSession, data_dir: str, min_score: int = 90
) -> DataFrame:
    """Return id pairs with the same birth date and city and similar normalized names."""
    blocking_keys = ["fecha_nacimiento", "ciudad"]
    certificates = CERTIFICATES.typed(spark, data_dir, "id", "nombre", *blocking_keys)
    name = pushdown_barrier(fold(col("nombre"))).alias("name")
    return find_name_match_pairs(
        certificates.select(*blocking_keys, name, "id"), blocking_keys, min_score
    )


def find_name_match_pairs(
    people: DataFrame, blocking_keys: Sequence[str], min_score: int | None
) -> DataFrame:
    """Return id pairs within each block whose ``name`` is equal or, if `min_score` is set, similar.

    High-frequency names are split across tasks to mitigate skew.
    """
    members = store(people.select(*blocking_keys, "name", "id").dropna().distinct())
    pairs = (
        members.frame.groupBy(*blocking_keys, "name")
        .count()
        .filter(col("count") > 1)
        .select(*blocking_keys, "name", "name", lit(100))
        .toDF(*blocking_keys, "text_a", "text_b", "similarity")
    )
    if min_score is not None:
        pairs = pairs.union(
            find_similar_pairs(members.frame, "name", min_score, blocking_keys)
        )
    left = members.view(lambda df: df.toDF(*blocking_keys, "text_a", "first"))
    right = members.view(lambda df: df.toDF(*blocking_keys, "text_b", "second"))
    pairs = skew_join(
        pairs, left, [*blocking_keys, "text_a"], slice_rows=FAN_OUT_SLICE_ROWS
    )
    pairs = skew_join(
        pairs, right, [*blocking_keys, "text_b"], slice_rows=FAN_OUT_SLICE_ROWS
    )
    return (
        pairs.filter(col("first") != col("second"))
        .withColumns(
            {"id_a": least("first", "second"), "id_b": greatest("first", "second")}
        )
        .groupBy("id_a", "id_b")
        .agg(F.max("similarity").alias("similarity"))
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster certificates into persons by certificate number, email, or name and birth date.

    Matching is transitive and includes high-frequency values. ``person_id`` is the lowest id in
    the cluster.
    """
    certificates = CERTIFICATES.typed(
        spark,
        data_dir,
        "id",
        "numero_certificado",
        "email",
        "nombre",
        "fecha_nacimiento",
    ).withColumns(
        {
            "email": normalize_email(col("email")),
            "birth_and_name": birth_and_name(
                col("fecha_nacimiento"), fold(col("nombre"))
            ),
        }
    )
    match_keys = ("numero_certificado", "email", "birth_and_name")
    return _assign_person_ids(
        certificates, build_shared_value_edges(certificates, "id", match_keys)
    )


def _assign_person_ids(certificates: DataFrame, edges: DataFrame) -> DataFrame:
    members = connected_components(certificates.select("id").distinct(), "id", edges)
    clusters = (
        members.groupBy("component")
        .agg(F.min("id").alias("person_id"), count("*").alias("cluster_size"))
        .filter(col("cluster_size") > 1)
    )
    return skew_join(members, clusters, ["component"], "left").select(
        "id",
        coalesce("person_id", "id").alias("person_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def build_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record (name, email, birth date, city and sex) per resolved person.

    To avoid merging unrelated people, certificates are linked only on high-confidence matches:
    the same name and birth date, or a similar name plus the same birth date and city, certificate
    number, or email. Emails associated with more than one birth date are not used for matching.

    For each field, the survivorship rule picks the value on the most certificates, breaking ties
    by newest certificate, then greatest value. Placeholders are ignored. ``disputed_fields``
    counts the fields with conflicting values.
    """
    birth_date = col("fecha_nacimiento")
    typed_df = CERTIFICATES.typed(
        spark, data_dir, "id", "numero_certificado", *PERSON_FIELDS
    )
    cleaned_columns = {
        "email": normalize_email(col("email")),
        "fecha_nacimiento": clean_birth_date(),
        "name": fold(col("nombre")),
    }
    certificates = store(typed_df.withColumns(cleaned_columns)).frame
    person_ids = _assign_person_ids(
        certificates, _build_high_confidence_links(certificates)
    )
    person_keys = ["person_id", "cluster_size"]
    resolved = skew_join(certificates, person_ids, ["id"], "left")
    best_values = (
        melt(resolved, PERSON_FIELDS, "string", keep=[*person_keys, "id"])
        .groupBy(*person_keys, "column_name", "value")
        .agg(count_distinct("id").alias("votes"), F.max("id").alias("newest"))
        .groupBy(*person_keys, "column_name")
        .agg(
            max_by("value", struct(isnotnull("value"), "votes", "newest", "value")),
            count("value") > 1,
        )
        .toDF(*person_keys, "field", "value", "is_disputed")
    )
    pivot_exprs = [
        F.max(when(best_values.field == name, best_values.value))
        for name in PERSON_FIELDS
    ]
    return (
        best_values.groupBy(*person_keys)
        .agg(*pivot_exprs, count_if("is_disputed"))
        .toDF("person_id", "certificates", *PERSON_FIELDS, "disputed_fields")
        .withColumn("fecha_nacimiento", birth_date.cast("date"))
    )


def _build_high_confidence_links(certificates: DataFrame) -> DataFrame:
    """Build edges for the match rules of `build_golden_records` without generating all pairs."""
    birth_date = col("fecha_nacimiento")
    email_flags = certificates.groupBy("email").agg(
        (F.min(birth_date) < F.max(birth_date)).alias("is_shared")
    )
    flagged = skew_join(
        certificates, email_flags.filter("is_shared"), ["email"], "left"
    )
    match_keys = {
        "number": col("numero_certificado"),
        "own_email": when(isnull("is_shared"), col("email")),
        "birth_and_city": concat(birth_date.cast("string"), fold(col("ciudad"))),
    }
    blocking_keys = ["column_name", "value"]
    members = melt(
        flagged.withColumns(match_keys), list(match_keys), "string", keep=["name", "id"]
    )
    members = store(members.dropna()).frame
    min_ids = store(
        members.groupBy(*blocking_keys, "name").agg(F.min("id").alias("first"))
    )
    same_name_edges = skew_join(
        members, min_ids, [*blocking_keys, "name"], "left"
    ).select("id", "first")

    similar_pairs = find_similar_pairs(
        min_ids.frame, "name", NAME_SIMILARITY_THRESHOLD, blocking_keys
    )
    for side in "ab":
        id_lookup = min_ids.view(
            lambda df: df.toDF(*blocking_keys, f"text_{side}", f"first_{side}")
        )
        similar_pairs = skew_join(
            similar_pairs, id_lookup, [*blocking_keys, f"text_{side}"], "left"
        )
    with_birth_key = certificates.withColumn(
        "birth_and_name", birth_and_name(birth_date, "name")
    )
    birth_key_edges = build_shared_value_edges(with_birth_key, "id", ["birth_and_name"])
    return same_name_edges.union(similar_pairs.select("first_a", "first_b")).union(
        birth_key_edges
    )
