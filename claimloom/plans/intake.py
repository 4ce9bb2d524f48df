"""Ingest delivered files: load valid lines, quarantine invalid ones and upsert claim bookings."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from claimloom.functions.text import empty_to_null
from claimloom.operators.columns import union_all
from claimloom.operators.timelines import deduplicate_by_precedence
from claimloom.session import cached
from claimloom.sources import deliveries
from claimloom.sources.deliveries import FeedSpec
from claimloom.sources.exports import CLAIMS, CONSULTATIONS, DELIVERY_LINES
from claimloom.sources.files import Folder, replacing
from claimloom.sources.lake import Lake, TableSpec
from claimloom.sources.lake_table import LakeTable

CLAIM_FEED = FeedSpec(CLAIMS.name, CLAIMS.delimiter, CLAIMS.types)
CONSULTATION_FEED = FeedSpec(
    CONSULTATIONS.name,
    CONSULTATIONS.delimiter,
    {
        name: dtype
        for name, dtype in CONSULTATIONS.types.items()
        if name != "received_at"
    },
)

# A claim's current booking is the first when sorted by these columns descending, nulls last.
BOOKING_PRECEDENCE = ("cve_mes", "fecha_pago", "pagos", "ocurrido", "numcertificado")
CURRENT_BOOKINGS = TableSpec(
    "current_bookings",
    lambda df: deduplicate_by_precedence(df, "siniestro", BOOKING_PRECEDENCE),
)


def load_deliveries(
    spark: SparkSession,
    inbox: str,
    feed: FeedSpec,
    lake_root: str | None = None,
    min_columns: int = 1,
) -> DataFrame:
    """Load the files in `inbox` into the feed's raw table and return it.

    Each file is parsed using its own header. Values are unquoted but otherwise unchanged. Lines
    that are malformed, have the wrong field count or belong to a headerless file are quarantined
    with their file name, line number and reason. A file is treated as headerless if its first line
    contains fewer than `min_columns` of the feed's column names; with `min_columns=0`, such a file
    would load as all-null rows.
    """
    lake = Lake(spark, lake_root)
    status = col("status")
    is_rejected = status.isin(*deliveries.REJECTION_STATUSES)
    lines = deliveries.parse_lines(
        deliveries.read_lines(spark, inbox), feed, min_columns
    )
    with cached(
        lines.withColumn("line_text", when(is_rejected, col("line_text")))
    ) as parsed_df:
        quarantine_lines(parsed_df, feed, lake)
        accepted_df = parsed_df.filter(status == deliveries.ACCEPTED).select(
            "file_name", "line_no", *feed.types
        )
        _replace(lake.raw(feed.name), accepted_df)
    return spark.read.schema(accepted_df.schema).parquet(lake.raw(feed.name))


def quarantine_lines(parsed_df: DataFrame, feed: FeedSpec, lake: Lake) -> None:
    """Overwrite the feed's quarantine table with the rejected lines in `parsed_df`."""
    rejected_df = parsed_df.filter(col("status").isin(*deliveries.REJECTION_STATUSES))
    quarantine_df = rejected_df.select(
        "file_name", "line_no", col("status").alias("reason"), "line_text"
    )
    _replace(lake.quarantine(f"{feed.name}_lines"), quarantine_df)


def find_new_deliveries(inbox: Folder, table: LakeTable) -> Iterator[tuple[str, str]]:
    """Yield the name and label of each delivery not yet applied to `table`.

    The label includes a fingerprint of the delivery's files, so a delivery is reprocessed when a
    part file is added or changed.
    """
    applied_labels = set(table.applied())
    for name in inbox.names():
        if (
            fingerprint := inbox.fingerprint(name)
        ) and f"{name} {fingerprint}" not in applied_labels:
            yield name, f"{name} {fingerprint}"


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for each delivered file and report missing headers and columns.

    Accepted, blank and rejected lines sum to the data lines; redelivered lines are counted once.
    """
    lines = DELIVERY_LINES.scan(spark, data_dir)
    return union_all(
        _audit_feed(lines, feed) for feed in (CLAIM_FEED, CONSULTATION_FEED)
    )


def merge_claim_deliveries(
    spark: SparkSession, inbox: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert the unprocessed deliveries in `inbox` into the current bookings table.

    A delivery is a CSV or Parquet export of claims. Delivery order does not matter, since a
    late-arriving older booking never overwrites a newer one. Rows without a claim key are
    quarantined in one folder per delivery.
    """
    lake = Lake(spark, lake_root)
    bookings = lake.table(CURRENT_BOOKINGS)
    has_key = empty_to_null(col("siniestro")).isNotNull()
    for name, label in find_new_deliveries(Folder(spark, inbox), bookings):
        delivery_df = CLAIMS.whole.scan_path(spark, f"{inbox}/{name}")
        _replace(
            lake.quarantine(f"keyless_claims/{name}"), delivery_df.filter(~has_key)
        )
        valid_df = delivery_df.filter(has_key).select("siniestro", *BOOKING_PRECEDENCE)
        bookings.merge(label, CLAIMS.apply_formats(valid_df))
    return bookings.read()


def _replace(path: str, df: DataFrame) -> None:
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)


def _audit_feed(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    distinct_lines = (
        lines.filter(col("feed") == feed.name)
        .groupBy("feed", "file_name", "line_no", "line_text")
        .agg((count("*") - 1).alias("repeats"))
    )
    status = when(col("line_no") > 1, col("status"))
    return (
        deliveries.parse_lines(distinct_lines, feed)
        .groupBy("feed", "file_name")
        .agg(
            F.max("missing_columns").isNotNull().alias("has_header"),
            F.max("missing_columns").alias("missing_columns"),
            F.sum("repeats").alias("repeated_lines"),
            count(status).alias("data_lines"),
            count_if(status == deliveries.ACCEPTED).alias("accepted_lines"),
            count_if(status == deliveries.BLANK).alias("blank_lines"),
            count_if(status.isin(*deliveries.REJECTION_STATUSES)).alias(
                "rejected_lines"
            ),
        )
    )
