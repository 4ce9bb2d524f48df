"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame

from claimloom.operators.quantiles import compute_exact_quartiles
from claimloom.plans import (
    claims,
    consultations,
    histories,
    identity,
    inspection,
    matching,
    profiles,
)
from claimloom.sources import closures
from claimloom.sources.exports import CLAIMS, CONSULTATIONS


@pytest.fixture
def executed(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain("formatted")
        tree, details = capsys.readouterr().out.split("\n\n\n", 1)
        final_node_ids = re.findall(r"\((\d+)\)", tree.split("== Initial Plan ==")[0])
        nodes = re.findall(r"(?ms)^\((\d+)\) (.*?)\n\n", details)
        return "\n".join(text for node_id, text in nodes if node_id in final_node_ids)

    return get_final_plan


@pytest.mark.parametrize("step", [closures.flatten, closures.bridge])
def test_closures_are_parsed_once_without_shuffle_or_python_udf(
    spark, awkward_data, executed, step
):
    plan = executed(step(closures.with_form(CONSULTATIONS.raw(spark, awkward_data))))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_casting_claims_needs_no_shuffle_or_python_udf(spark, awkward_data, executed):
    plan = executed(CLAIMS.typed(spark, awkward_data))
    assert "Scan parquet" in plan and "Exchange" not in plan and "Python" not in plan


def test_filters_and_projections_are_pushed_down(spark, awkward_data, executed):
    assert "EqualTo(causa,PERCANCE)" in executed(
        inspection.filter_claims_by_cause(spark, awkward_data)
    )
    plan = executed(matching.coded_diagnoses(spark, awkward_data))
    assert "ReadSchema: struct<cie10:string,diagnosis:string>" in plan


def test_quartiles_scan_input_once(spark, awkward_data, executed):
    plan = executed(
        compute_exact_quartiles(CLAIMS.typed(spark, awkward_data), ["cie10"], "pagos")
    )
    assert plan.count("Scan parquet") == 1 and "percentile" not in plan


def test_profile_limits_scans_and_prunes_columns(spark, awkward_data, executed):
    plan = executed(profiles.profile_report(spark, awkward_data))
    scans = re.findall(r"(?s)Location: .*?\[(.*?)\].*?ReadSchema: (\S+)", plan)
    # One additional claims scan, outside this plan, produced the materialized counts.
    assert sum(location.endswith("claims.parquet") for location, _ in scans) == 2
    assert sum("patiend_goal" in columns for _, columns in scans) == 1
    assert sum("pagos" in columns for _, columns in scans) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_data, executed):
    assert "TakeOrdered" in executed(
        inspection.preview_consultations(spark, awkward_data)
    )
    plan = executed(consultations.top_pathologies_by_specialty(spark, awkward_data))
    assert "row_number(), 10, Partial" in plan


def test_similarity_udf_is_evaluated_once(spark, awkward_data, executed):
    assert (
        executed(identity.find_similar_names(spark, awkward_data)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        claims.claims_with_members,
        histories.claims_outside_coverage,
        histories.last_consultation_before_claim,
        identity.duplicate_member_pairs,
    ],
)
def test_large_tables_avoid_broadcast_and_cartesian_joins(
    spark, no_broadcast, awkward_data, executed, job
):
    plan = executed(job(spark, awkward_data))
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan and "Cartesian" not in plan
