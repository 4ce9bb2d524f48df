"""Silver layer: typed tables with unique keys, consistent dates and valid certificate references.

Each raw row is either kept or quarantined with the first outcome below that applies:

- ``copy``: it is an exact duplicate; one row per duplicate group goes on to the other checks.
- ``no_key``: its key is null.
- ``superseded``: another row with the same key is a later version or booking.
- ``conflict``: a different row with the same key has equal precedence.
- ``unreadable``: a date, an amount or the closure cannot be parsed.
- ``date_order``: its dates violate an ordering constraint.
- ``orphan``: its foreign key matches no valid certificate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import union_all
from claimloom.plans.intake import BOOKING_PRECEDENCE
from claimloom.plans.preprocessing import DIAGNOSES, DIAGNOSIS_BRIDGE
from claimloom.plans.quality import CLAIM_DATE_RULES
from claimloom.session import named, run_concurrently
from claimloom.sources import closures
from claimloom.sources.exports import CERTIFICATES, CLAIMS, CONSULTATIONS, TERMS, Export
from claimloom.sources.files import replacing
from claimloom.sources.lake import Lake
from claimloom.sources.scratch import ScratchSpace

KEPT, OUTCOME = "kept", "_outcome"
MAX_COPIES_PER_ARRAY = 10_000


@dataclass(frozen=True)
class CleaningRules:
    """Deduplication, date order and foreign key rules for one export.

    `precedence` lists the columns that determine the latest row for a key. `orderings` holds
    (date, lower bound) column pairs. `link` is a (foreign key, referenced certificate column) pair.
    """

    export: Export
    precedence: Sequence[str] = ()
    orderings: Sequence[tuple[str, str]] = ()
    link: tuple[str, str] | None = None

    def typed(self, column: str) -> Column:
        text_format = self.export.formats.get(column)
        return text_format.parse(col(column)) if text_format else col(column)


PARENT_RULES = CleaningRules(CERTIFICATES)
CHILD_RULES = (
    CleaningRules(
        TERMS,
        orderings=[("fecha_fin_periodo", "fecha_inicio_vigencia")],
        link=("certificate_number", "id"),
    ),
    CleaningRules(CONSULTATIONS, ["received_at"], link=("certificate_number", "id")),
    CleaningRules(
        CLAIMS,
        BOOKING_PRECEDENCE,
        list(CLAIM_DATE_RULES.values()),
        ("numcertificado", "numero_certificado"),
    ),
)


def publish_silver(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish the clean tables, the diagnosis bridge table and the quarantined rows.

    All outputs are staged, then replace the previous set together after the last write. Returns
    stored row counts by table, key and outcome, which account for every raw row.
    """
    silver_dir = Lake(spark, lake_root).silver()
    with ScratchSpace(spark) as scratch, replacing(spark, silver_dir) as staging_dir:
        publish_table = partial(
            _publish_clean_table, spark, data_dir, staging_dir, scratch
        )
        publish_table(PARENT_RULES)
        run_concurrently(
            spark, *(partial(publish_table, rules) for rules in CHILD_RULES)
        )

    outcomes_df = union_all(
        spark.read.parquet(f"{silver_dir}/{prefix}{rules.export.name}").select(
            lit(rules.export.name).alias("table_name"),
            col(rules.export.key).cast("string").alias("record_key"),
            outcome.alias("outcome"),
        )
        for rules in (PARENT_RULES, *CHILD_RULES)
        for prefix, outcome in (("", lit(KEPT)), ("quarantine/", col(OUTCOME)))
    )
    return outcomes_df.groupBy(*outcomes_df.columns).agg(count("*").alias("row_count"))


def _publish_clean_table(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    scratch: ScratchSpace,
    rules: CleaningRules,
) -> None:
    export = rules.export
    raw_df = rules.export.whole.raw(spark, data_dir)
    raw_columns = [named(name) for name in raw_df.columns]
    deduped_df = scratch.keep(
        raw_df.groupBy(*raw_columns).agg(count("*").alias("_rows"))
    ).frame
    ranked_df = _rank_duplicates(deduped_df, rules)
    if rules.link:
        foreign_key, parent_key = rules.link
        parent_keys_df = spark.read.parquet(f"{folder}/{CERTIFICATES.name}").select(
            parent_key
        )
        orphan_keys_df = (
            deduped_df.select(foreign_key)
            .distinct()
            .join(parent_keys_df.toDF(foreign_key), foreign_key, "anti")
        )
        orphan_flags_df = orphan_keys_df.withColumn("_is_orphan", lit(True))
        ranked_df = skew_join(
            ranked_df, orphan_flags_df, [foreign_key], "left", null_safe=True
        )

    if export is CONSULTATIONS:
        # Parse the closure only once, retaining its raw text only for rows written to quarantine.
        parsed_df = closures.with_form(ranked_df).withColumn(OUTCOME, _outcome(rules))
        needs_raw_closure = (col(OUTCOME) != KEPT) | (col("_rows") > 1)
        extra_columns = {
            DIAGNOSES: closures.diagnoses(),
            "_closure": when(needs_raw_closure, col("closure")),
        }
        flat_df = closures.flatten(
            parsed_df.withColumns(extra_columns)
        ).withColumnRenamed("_closure", "closure")
        classified_df = scratch.keep(flat_df).frame
        bridge_df = classified_df.filter(col(OUTCOME) == KEPT).select(
            "id", explode(DIAGNOSES)
        )
        bridge_df.toDF("consultation_id", "diagnosis").write.parquet(
            f"{folder}/{DIAGNOSIS_BRIDGE}"
        )
        output_columns = [
            *raw_df.drop("closure", *closures.FIELD_PATHS).columns,
            *closures.FIELD_PATHS,
        ]
    else:
        classified_df = scratch.keep(
            ranked_df.withColumn(OUTCOME, _outcome(rules))
        ).frame
        output_columns = raw_df.columns

    valid_df = classified_df.filter(col(OUTCOME) == KEPT).select(
        *map(named, output_columns)
    )
    export.apply_formats(valid_df).write.parquet(f"{folder}/{export.name}")
    duplicates_df = _replicate_rows(classified_df, col("_rows") - 1).select(
        *raw_columns, lit("copy")
    )
    rejected_df = classified_df.filter(col(OUTCOME) != KEPT).select(
        *raw_columns, OUTCOME
    )
    rejected_df.union(duplicates_df).write.parquet(f"{folder}/quarantine/{export.name}")


def _rank_duplicates(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add ``_rank`` to each distinct row and, for duplicate keys, ``_best`` (top rank and ties)."""
    key = rules.export.key
    ranked_df = df.withColumn(
        "_rank", struct(lit(0), *map(rules.typed, rules.precedence))
    )
    tie_counts_df = (
        ranked_df.dropna(subset=key).groupBy(key, "_rank").agg(count("*").alias("ties"))
    )
    top_rank_df = tie_counts_df.groupBy(key).agg(
        F.max(struct("_rank", "ties")).alias("_best"), F.sum("ties").alias("variants")
    )
    return skew_join(
        ranked_df, top_rank_df.filter("variants > 1").drop("variants"), [key], "left"
    )


def _outcome(rules: CleaningRules) -> Column:
    parse_failures = [
        text_format.is_fault(col(name))
        for name, text_format in rules.export.formats.items()
    ]
    parse_failures += (
        [closures.invalid_reason().isNotNull()] if rules.export is CONSULTATIONS else []
    )
    date_violations = (
        rules.typed(date) < rules.typed(lower_bound)
        for date, lower_bound in rules.orderings
    )
    return (
        when(isnull(rules.export.key), "no_key")
        .when(col("_rank") < col("_best._rank"), "superseded")
        .when(col("_best.ties") > 1, "conflict")
        .when(reduce(or_, parse_failures), "unreadable")
        .when(reduce(or_, date_violations, lit(False)), "date_order")
        .when(col("_is_orphan") if rules.link else lit(False), "orphan")
        .otherwise(KEPT)
    )


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, exploding in two stages to limit array size."""
    batch_offsets = sequence(lit(0), num_copies - 1, lit(MAX_COPIES_PER_ARRAY))
    batches_df = df.filter(num_copies > 0).withColumn("_start", explode(batch_offsets))
    batch_size = least(num_copies - col("_start"), lit(MAX_COPIES_PER_ARRAY)).cast(
        "int"
    )
    return batches_df.withColumn("_start", explode(array_repeat("_start", batch_size)))
