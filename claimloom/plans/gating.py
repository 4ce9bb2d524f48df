"""Build a DAG of models, skipping everything downstream of a failed test."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimloom.operators.balancing import skew_join
from claimloom.operators.checks import KEY_TESTS, NOT_NULL, UNIQUE
from claimloom.operators.timelines import get_latest_versions
from claimloom.plans.warehousing import ACCIDENT, Model, dependencies, run_model_tests
from claimloom.session import run_concurrently
from claimloom.sources.exports import CERTIFICATES, CLAIMS, CONSULTATIONS
from claimloom.sources.lake import Lake

TEST_OUTCOME_SCHEMA = (
    "model string, column_name string, test_name string, status string, "
    "model_rows bigint, failures bigint"
)


def _build_members(certificates: DataFrame) -> DataFrame:
    return certificates.groupBy("id").agg(
        F.min("numero_certificado").alias("numero_certificado")
    )


def _build_visits(consultations: DataFrame, members: DataFrame) -> DataFrame:
    columns = ("id", "certificate_number", "fecha_consulta", "specialty", "received_at")
    latest = get_latest_versions(consultations.select(*columns), "id", "received_at")
    member_ids = members.select(col("id").alias("certificate_number"))
    return skew_join(latest, member_ids, ["certificate_number"], "semi")


def _build_member_claims(claims: DataFrame, members: DataFrame) -> DataFrame:
    cert_numbers = members.select(
        col("numero_certificado").alias("numcertificado")
    ).distinct()
    return skew_join(claims, cert_numbers, ["numcertificado"], "semi")


MEMBER_MODELS = (
    Model("members", [CERTIFICATES], _build_members, {"id": KEY_TESTS}),
    Model(
        "visits",
        [CONSULTATIONS, "models.members"],
        _build_visits,
        {"id": [UNIQUE], "certificate_number": [NOT_NULL]},
    ),
    Model(
        "specialties",
        ["models.visits"],
        lambda visits: visits.select("specialty").distinct(),
        {"specialty": KEY_TESTS},
    ),
    Model(
        "member_claims",
        [CLAIMS, "models.members"],
        _build_member_claims,
        {"siniestro": KEY_TESTS, "cie10": [NOT_NULL]},
    ),
    Model(
        "accidents",
        ["models.member_claims"],
        lambda claims: claims.filter(col("causa") == ACCIDENT),
        {"siniestro": [UNIQUE]},
    ),
    Model(
        "accident_codes",
        ["models.accidents"],
        lambda accidents: accidents.select("cie10").distinct(),
        {"cie10": [NOT_NULL]},
    ),
)


def build_gated_models(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    models: Sequence[Model] = MEMBER_MODELS,
) -> DataFrame:
    """Materialize and test models in dependency order, and report every test's ``status``.

    The status is pass, fail, or skipped if any direct or transitive dependency failed a test.
    A skipped model's existing table is left unchanged. Independent models are built concurrently.
    """
    warehouse = Lake(spark, lake_root).warehouse
    by_table = {model.table: model for model in models}
    parents = dependencies(models)
    failed_or_skipped: set[str] = set()

    def build_and_test(model: Model) -> list[tuple]:
        if failed_or_skipped.intersection(parents[model.table]):
            failed_or_skipped.add(model.table)
            tests = [
                (column, test)
                for column, names in model.tests.items()
                for test in names
            ]
            return [(model.name, *test, "skipped", None, None) for test in tests]
        model.build(warehouse, data_dir)
        results = run_model_tests(warehouse, [model]).collect() if model.tests else []
        if not all(test.passed for test in results):
            failed_or_skipped.add(model.table)
        return [
            (*test[:3], "pass" if test.passed else "fail", *test[3:5])
            for test in results
        ]

    sorter, outcomes = TopologicalSorter(parents), []
    sorter.prepare()
    while ready := sorter.get_ready():
        for rows in run_concurrently(
            spark, *(partial(build_and_test, by_table[table]) for table in ready)
        ):
            outcomes += rows
        sorter.done(*ready)
    return spark.createDataFrame(outcomes, TEST_OUTCOME_SCHEMA)
