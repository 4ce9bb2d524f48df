"""Maintain consultation tables from a stream with duplicates, updates and very late data.

Late data must never be dropped, so no watermark can expire state. These jobs therefore keep their
state in lake tables rather than in executor state stores. Each job returns its table as of when
the stream stops, and the result is independent of batch order and size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    isnull,
    lit,
    to_date,
    zeroifnull,
)

from claimloom.functions.formats import iso_date
from claimloom.operators.balancing import skew_join
from claimloom.operators.cleaning import empty_cells_to_null
from claimloom.operators.ranges import build_range_filter
from claimloom.operators.timelines import get_latest_versions
from claimloom.session import run_concurrently, store
from claimloom.sources import closures
from claimloom.sources.exports import CERTIFICATES, CONSULTATIONS
from claimloom.sources.lake import Lake, TableSpec
from claimloom.streaming.arrivals import Arrivals

VERSION_KEY = ["id", "received_at"]
LATE_AFTER_DAYS = 7
# A day is flagged when its share of invalid rows exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 20
QUALITY_COUNT_COLUMNS = (
    "row_count",
    "bad_closures",
    "bad_dates",
    "orphans",
    "faulty_rows",
)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return get_latest_versions(rows, "id", "received_at")


def _aggregate_visits(rows: DataFrame) -> DataFrame:
    totals = _sum_by_keys(
        rows, ["fecha_consulta", "specialty"], ["visits", "late_visits"]
    )
    return totals.filter((col("visits") != 0) | (col("late_visits") != 0))


def _aggregate_quality(rows: DataFrame) -> DataFrame:
    totals = _sum_by_keys(rows, ["received_day"], QUALITY_COUNT_COLUMNS)
    return totals.withColumn(
        "alert", col("faulty_rows") * ALERT_RATE_DENOMINATOR > col("row_count")
    )


def _sum_by_keys(
    rows: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_columns))


VERSIONS = TableSpec("consultation_versions", clustered_by="received_day")
VERSION_DIAGNOSES = TableSpec("version_diagnoses")
INVALID_CLOSURES = TableSpec("invalid_closures")
CURRENT_DIAGNOSES = TableSpec("current_diagnoses", _get_latest_records)
LATEST_VISITS = TableSpec("latest_visits", _get_latest_records, clustered_by="id")
DAILY_VISITS = TableSpec("daily_visits", _aggregate_visits)
DAILY_QUALITY = TableSpec("daily_quality", _aggregate_quality)


def ingest(
    spark: SparkSession, arrivals: Arrivals, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate new versions and append them to the versions and diagnosis bridge tables.

    Versions with an invalid closure are also stored, and are listed in `INVALID_CLOSURES`. Returns
    a summary of every stored version.
    """
    lake = Lake(spark, lake_root)
    versions_table, bridge_table, invalid_table = map(
        lake.table, (VERSIONS, VERSION_DIAGNOSES, INVALID_CLOSURES)
    )

    def append_new_versions(label: str, batch_df: DataFrame) -> None:
        new_df = store(batch_df.distinct()).frame
        if versions_table.exists():
            existing_keys = versions_table.read(
                _make_batch_key_filter(new_df, "received_day", *VERSION_KEY)
            ).select(*VERSION_KEY)
            new_df = skew_join(new_df, existing_keys, VERSION_KEY, "anti")
        bridge_df = new_df.select(*VERSION_KEY, explode("diagnoses").alias("diagnosis"))
        run_concurrently(
            spark,
            partial(bridge_table.append, label, bridge_df),
            partial(
                invalid_table.append,
                label,
                new_df.select(*VERSION_KEY, "reason").dropna(),
            ),
        )
        # Batches are deduplicated against the versions table, so it must be committed last.
        versions = new_df.withColumn("closure_ok", isnull("reason"))
        versions_table.append(label, versions.drop("reason", "diagnoses"))

    parsed_df = closures.with_form(
        empty_cells_to_null(arrivals.read(spark, CONSULTATIONS))
    )
    parsed_df = parsed_df.withColumns(
        {
            # Parquet predicate pushdown works on dates, but not on timestamps without a time zone.
            "received_day": to_date("received_at"),
            "reason": closures.invalid_reason(),
            "diagnoses": closures.diagnoses(),
        }
    )
    arrivals.feed(closures.flatten(parsed_df), append_new_versions, lake, VERSIONS)

    diagnosis_counts = bridge_table.read().groupBy(*VERSION_KEY).count()
    return (
        versions_table.read()
        .join(diagnosis_counts, VERSION_KEY, "left")
        .select(
            *VERSION_KEY,
            "closure_ok",
            col("day_note_consultation_observation").alias("observation"),
            "pause_consultations",
            zeroifnull("count").alias("diagnosis_rows"),
        )
    )


def current_diagnoses(
    spark: SparkSession, arrivals: Arrivals, lake_root: str | None = None
) -> DataFrame:
    """Maintain the bridge table from each consultation's latest version to its distinct diagnoses.

    A consultation's diagnoses are stored in one row, so an upsert replaces them all at once.
    Versions without diagnoses are kept as tombstones, so a late older version cannot restore them.
    """
    lake = Lake(spark, lake_root)
    table = lake.table(CURRENT_DIAGNOSES)
    versions = closures.with_form(arrivals.read(spark, CONSULTATIONS)).select(
        *VERSION_KEY, closures.distinct_diagnoses().alias("diagnoses")
    )
    arrivals.feed(versions, table.merge, lake, CURRENT_DIAGNOSES)
    return table.read().select(
        col("id").alias("consultation_id"),
        explode("diagnoses").alias("diagnosis"),
        "received_at",
    )


def daily_visits(
    spark: SparkSession, arrivals: Arrivals, lake_root: str | None = None
) -> DataFrame:
    """Maintain counts of total and late-reported visits per day and specialty.

    An update can move a visit to another day or specialty, so each batch retracts its visits'
    previous contributions and adds their new ones.
    """
    lake = Lake(spark, lake_root)
    visits_table = lake.table(LATEST_VISITS)
    daily_table = lake.table(DAILY_VISITS)

    def apply_visit_deltas(label: str, batch_df: DataFrame) -> None:
        incoming_df = store(_get_latest_records(batch_df)).frame
        previous_df = incoming_df.limit(0)
        if visits_table.exists():
            previous_df = store(
                visits_table.read(_make_batch_key_filter(incoming_df, "id"))
            ).frame
        updated_df = _get_latest_records(incoming_df.unionByName(previous_df))
        # The deltas depend on the previous state of the visits table, so commit them first.
        daily_table.merge(
            label,
            _to_visit_deltas(updated_df, 1).union(_to_visit_deltas(previous_df, -1)),
        )
        visits_table.merge(label, incoming_df)

    stream_df = arrivals.read(spark, CONSULTATIONS).select(
        *VERSION_KEY, "fecha_consulta", "specialty"
    )
    arrivals.feed(
        CONSULTATIONS.apply_formats(stream_df), apply_visit_deltas, lake, DAILY_VISITS
    )
    return daily_table.read()


def quality_monitor(
    spark: SparkSession, arrivals: Arrivals, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count invalid closures, invalid dates and unknown certificates per day of receipt.

    Days above the alert threshold are flagged. The certificates in `data_dir` are loaded once, at
    job start.
    """
    lake = Lake(spark, lake_root)
    daily_table = lake.table(DAILY_QUALITY)
    certificate_ids = CERTIFICATES.stored(spark, data_dir).select(
        col("id").alias("certificate_number")
    )
    certificates = store(certificate_ids.distinct().withColumn("is_known", lit(True)))

    def merge_quality_counts(label: str, batch_df: DataFrame) -> None:
        grouped_df = store(batch_df.groupBy(*batch_df.columns).count()).frame
        error_flags = [col("bad_closure"), col("bad_date"), isnull("is_known")]
        count_exprs = [
            (condition.cast("int") * col("count")).alias(name)
            for name, condition in zip(
                QUALITY_COUNT_COLUMNS, [lit(True), *error_flags, greatest(*error_flags)]
            )
        ]
        join_keys = ["certificate_number"]
        lookup = certificates
        if not certificates.may_broadcast():
            # Semi-join on the batch's keys first, so the certificates are scanned but not shuffled.
            lookup = skew_join(
                certificates.frame,
                grouped_df.select(*join_keys).distinct(),
                join_keys,
                "semi",
            )
        joined_df = skew_join(grouped_df, lookup, join_keys, "left")
        daily_table.merge(label, joined_df.select("received_day", *count_exprs))

    stream_df = closures.with_form(arrivals.read(spark, CONSULTATIONS)).select(
        to_date("received_at").alias("received_day"),
        "certificate_number",
        closures.invalid_reason().isNotNull().alias("bad_closure"),
        iso_date(col("fecha_consulta")).isNull().alias("bad_date"),
    )
    arrivals.feed(stream_df, merge_quality_counts, lake, DAILY_QUALITY)
    return daily_table.read()


def _make_batch_key_filter(
    batch_df: DataFrame, *key_columns: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that keeps the stored rows whose key appears in the batch.

    The table is clustered by the first key column, so Parquet data skipping reads only the few
    ranges the batch touches, even if it mixes new visits with an update to an old one.
    """
    batch_keys = store(batch_df.select(*key_columns))
    range_filter = build_range_filter(batch_keys.frame, key_columns[0])
    return lambda rows: skew_join(
        rows.filter(range_filter), batch_keys, key_columns, "semi"
    )


def _to_visit_deltas(visits: DataFrame, sign: int) -> DataFrame:
    is_late = datediff(to_date("received_at"), "fecha_consulta") > LATE_AFTER_DAYS
    return visits.dropna(subset="fecha_consulta").select(
        "fecha_consulta",
        "specialty",
        lit(sign).alias("visits"),
        (is_late.cast("int") * sign).alias("late_visits"),
    )
