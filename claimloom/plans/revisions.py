"""SCD Type 2 history of consultations, built from deliveries that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from claimloom.plans.intake import find_new_deliveries
from claimloom.sources import closures
from claimloom.sources.exports import CONSULTATIONS
from claimloom.sources.files import Folder
from claimloom.sources.lake import Lake, TableSpec

TRACKED_COLUMNS = ("certificate_number", "fecha_consulta", "specialty", "diagnoses")


def _add_validity_periods(versions: DataFrame) -> DataFrame:
    """Return one row per version, with ``valid_to`` and a version count where a period starts.

    Versions that change no tracked column are retained because a late-arriving version may still
    split their period. Rows are deduplicated before the window shuffle, so each window partition
    holds only the distinct versions of one consultation.
    """
    asc_window = Window.partitionBy("id").orderBy("valid_from")
    deduped_df = versions.select("id", "valid_from", *TRACKED_COLUMNS).distinct()
    flagged_df = deduped_df.withColumns(
        {
            "changes": ~struct(*TRACKED_COLUMNS).eqNullSafe(
                lag(struct(*TRACKED_COLUMNS)).over(asc_window)
            ),
            "number": row_number().over(asc_window),
        }
    )
    desc_window = Window.partitionBy("id").orderBy(desc("number"))
    later_versions_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_change = F.min(when(col("changes"), struct("number", "valid_from"))).over(
        later_versions_window
    )
    end_row_number = coalesce(
        next_change["number"], F.max("number").over(desc_window) + 1
    )
    return flagged_df.select(
        "id",
        "valid_from",
        when(col("changes"), next_change["valid_from"]).alias("valid_to"),
        *TRACKED_COLUMNS,
        when(col("changes"), end_row_number - col("number"))
        .cast("long")
        .alias("versions"),
    )


HISTORY_TABLE = TableSpec("consultation_history", _add_validity_periods)


def merge_consultation_history(
    spark: SparkSession, inbox_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Merge new deliveries from `inbox_dir` into the history and return its validity periods.

    A period covers consecutive versions with the same certificate, date, specialty and diagnoses.
    It runs from ``valid_from`` until the next period starts; the current period has a null
    ``valid_to``.
    """
    history_table = Lake(spark, lake_root).table(HISTORY_TABLE)
    for name, label in find_new_deliveries(Folder(spark, inbox_dir), history_table):
        typed_df = CONSULTATIONS.apply_formats(
            CONSULTATIONS.scan_path(spark, f"{inbox_dir}/{name}")
        )
        versions_df = closures.with_form(typed_df).withColumns(
            {
                "valid_from": col("received_at"),
                "valid_to": lit(None),
                "diagnoses": coalesce(closures.distinct_diagnoses(), array()),
                "versions": lit(None),
            }
        )
        history_table.merge(
            label,
            versions_df.select(
                "id", "valid_from", "valid_to", *TRACKED_COLUMNS, "versions"
            ),
        )
    return history_table.read().dropna(subset="versions")
