"""Match each claim to its members' coverage and consultation history.

Claims reference a certificate by number, while terms and consultations reference it by id. A
claim's members are all the ids with its certificate number. Histories are aggregated to one row
per id and day, re-keyed by number, and then as-of joined. This avoids a many-to-many join for a
group certificate that accounts for a large share of both claims and visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    last_day,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from claimloom.functions.formats import sum_money
from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import explode_rows, union_all
from claimloom.operators.timelines import asof_join_max, merge_intervals
from claimloom.plans.consultations import latest_visits
from claimloom.plans.matching import assign_pathologies, count_diagnosis_spellings
from claimloom.session import MaterializedFrame, store, materialize_concurrently
from claimloom.sources import closures
from claimloom.sources.exports import CERTIFICATES, CLAIMS, CONSULTATIONS, TERMS

NUMBER = "numcertificado"
MEMBER = "certificate_number"
DAY = "fecha_ocurrido"
START = "fecha_inicio_vigencia"
END = "fecha_fin_periodo"
MANY_NUMBERS_THRESHOLD = 16


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each member's overlapping and adjacent terms into continuous coverage spans.

    A term's start date is inclusive and its end date exclusive. ``overlap_days`` measures
    duplicate coverage and ``lapse_days`` the gap before a span.
    """
    terms = (
        TERMS.typed(spark, data_dir).dropna(subset=MEMBER).filter(col(START) < col(END))
    )
    return merge_intervals(terms.distinct(), MEMBER, START, END).withColumnRenamed(
        "periods", "terms"
    )


def monthly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the claims that occurred in each month with that month's person-days of coverage.

    Every month with coverage or a claim has a row, and overlapping coverage counts once. Each span
    becomes a +1 delta at its start and a -1 delta at its end. A running sum over calendar months
    then gives the active coverage, so long spans never need to be exploded.
    """
    spans = coverage_spans(spark, data_dir)
    deltas = spans.select(
        explode_rows(("day", "step"), [(spans.span_start, 1), (spans.span_end, -1)])
    )
    claims = CLAIMS.typed(spark, data_dir, DAY, "pagos").withColumnRenamed(DAY, "day")

    def days_left_in_month(date_col: str) -> Column:
        return datediff(last_day(date_col), date_col) + 1

    monthly_agg = (
        union_all([deltas, claims])
        .dropna(subset="day")
        .groupBy(trunc("day", "month").alias("month"))
        .agg(
            F.sum("step").alias("step"),
            F.sum(col("step") * days_left_in_month("day")).alias("own_days"),
            count_if(isnull("step")).alias("claim_rows"),
            sum_money("pagos").alias("paid"),
        )
    )
    monthly_totals = store(monthly_agg).frame
    first_month = F.min("month")
    offsets = sequence(lit(0), months_between(F.max("month"), first_month).cast("int"))
    prior_months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carryover_days = zeroifnull(F.sum("step").over(prior_months)) * days_left_in_month(
        "month"
    )
    return (
        monthly_totals.select(
            first_month.alias("first"), explode(offsets).alias("passed")
        )
        .select(add_months("first", "passed").alias("month"))
        .join(monthly_totals, "month", "left")
        .fillna(0)
        .withColumn("covered_days", carryover_days + col("own_days"))
        .filter((col("covered_days") > 0) | (col("claim_rows") > 0))
        .select("month", "covered_days", "claim_rows", "paid")
        .withColumn(
            "paid_per_day", try_divide(col("paid").cast("double"), "covered_days")
        )
    )


def claims_outside_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no verifiable coverage on their occurrence date, along with the reason."""
    members = _load_member_keys(spark, data_dir)
    terms = TERMS.typed(spark, data_dir, MEMBER, START, END)
    coverage = terms.groupBy(MEMBER, col(START).alias(DAY)).agg(
        F.max(END).alias("covered_until")
    )
    claims = CLAIMS.typed(spark, data_dir, "siniestro", NUMBER, DAY)
    claims = _asof_join_history(claims, coverage, members, "covered_until")
    uncovered = claims.filter(
        isnull("covered_until") | (col("covered_until") <= col(DAY))
    )

    insured_members = terms.select(MEMBER, lit(True).alias("has_terms")).distinct()
    has_terms_by_number = (
        skew_join(members.frame, insured_members, [MEMBER], "left")
        .groupBy(NUMBER)
        .agg((count("has_terms") > 0).alias("has_terms"))
    )
    reason = (
        when(isnull("has_terms"), "no_certificate")
        .when(isnull(DAY), "no_date")
        .when(~col("has_terms"), "no_terms")
        .otherwise("outside_terms")
    )
    return skew_join(uncovered, has_terms_by_number, [NUMBER], "left").select(
        "siniestro", NUMBER, DAY, reason.alias("reason")
    )


def last_consultation_before_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its members' latest consultation on or before the occurrence date.

    Ties on the date are broken by the highest consultation id.
    """
    visits = (
        latest_visits(spark, data_dir)
        .groupBy(MEMBER, "fecha_consulta")
        .agg(
            struct("fecha_consulta", F.max("id").alias("consultation_id")).alias(
                "visit"
            )
        )
        .withColumnRenamed("fecha_consulta", DAY)
    )
    claims = CLAIMS.typed(spark, data_dir, "siniestro", NUMBER, DAY)
    return _asof_join_history(
        claims, visits, _load_member_keys(spark, data_dir), "visit"
    ).select(
        *claims.columns,
        "visit.consultation_id",
        "visit.fecha_consulta",
        datediff(DAY, "visit.fecha_consulta").alias("days_before"),
    )


def claims_with_prior_diagnosis(
    spark: SparkSession, data_dir: str, within_days: int = 90
) -> DataFrame:
    """Count claims per pathology, and those with the same diagnosis in the prior `within_days`."""
    parsed = CONSULTATIONS.apply_formats(
        closures.read_parsed_consultations(spark, data_dir)
    )
    diagnoses = (
        closures.get_latest_diagnoses(parsed, MEMBER, "fecha_consulta")
        .select(MEMBER, "fecha_consulta", explode("diagnoses").alias("pathology_id"))
        .distinct()
        .withColumn(DAY, col("fecha_consulta"))
    )
    crosswalk = assign_pathologies(count_diagnosis_spellings(spark, data_dir), data_dir)
    crosswalk = crosswalk.select(
        col("cie_diagnosis").alias("diagnosis"), "pathology_id"
    ).dropna()
    claims = CLAIMS.typed(spark, data_dir, "diagnosis", NUMBER, DAY)
    claims = skew_join(claims, crosswalk, ["diagnosis"]).drop("diagnosis")
    return (
        _asof_join_history(
            claims,
            diagnoses,
            _load_member_keys(spark, data_dir),
            "fecha_consulta",
            "pathology_id",
        )
        .groupBy("pathology_id")
        .agg(
            count("*").alias("claim_rows"),
            count_if(datediff(DAY, "fecha_consulta") <= within_days).alias(
                "foreseen_rows"
            ),
        )
    )


def _load_member_keys(spark: SparkSession, data_dir: str) -> MaterializedFrame:
    """Materialize the distinct pairs of certificate id and certificate number."""
    pairs = CERTIFICATES.stored(spark, data_dir).select("id", "numero_certificado")
    return store(pairs.dropna().distinct().toDF(MEMBER, NUMBER))


def _asof_join_history(
    claims: DataFrame,
    history: DataFrame,
    members: MaterializedFrame,
    value_col: str,
    *extra_keys: str,
) -> DataFrame:
    """Add to each claim the maximum `value_col` in its members' daily `history` as of its date.

    `extra_keys` are additional join keys on which the history must match the claim.
    """
    number_counts = members.frame.groupBy(MEMBER).count()
    materialized, hot_ids = materialize_concurrently(
        history,
        number_counts.filter(col("count") > MANY_NUMBERS_THRESHOLD).drop("count"),
    )
    history = materialized.frame
    if hot_ids.rows == 0:
        events = skew_join(history, members, [MEMBER])
    else:
        # Avoid fanning out the history of ids with many certificate numbers. As-of join their
        # claims by id instead, then treat each result as an event for the claim's number.
        regular_members = skew_join(members.frame, hot_ids, [MEMBER], "anti")
        hot_members = skew_join(members.frame, hot_ids, [MEMBER], "semi")
        lookups = skew_join(
            claims.select(NUMBER, *extra_keys, DAY).distinct(), hot_members, [NUMBER]
        )
        hot_events = asof_join_max(
            lookups, history, [MEMBER, *extra_keys], DAY, value_col
        )
        events = skew_join(history, regular_members, [MEMBER]).unionByName(hot_events)
    return asof_join_max(claims, events, [NUMBER, *extra_keys], DAY, value_col)
