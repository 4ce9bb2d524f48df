"""Rank claims for manual audit by how unusual their amounts, dates, diagnosis and provider are.

Each signal is a binned value conditioned on a context, such as payment size within a diagnosis
category. Its surprisal, in bits, is log2 of how many times rarer the value is than the context's
mode. A claim's score is the sum of its surprisals, and the largest is reported as the main reason.
The model is a frequency table, so it trains in one pass and assumes no distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    desc,
    greatest,
    isnotnull,
    lit,
    log2,
    signum,
    struct,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from claimloom.functions.text import code_category, normal_code
from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import explode_rows
from claimloom.session import store, materialize_concurrently
from claimloom.sources.exports import CLAIMS

REPORT_COLUMNS = ("siniestro", "cve_mes", "cie10", "clasf_prov", "pagos")
# Maps each signal to the context column it is conditioned on.
SIGNAL_CONTEXTS = {
    "payment_size": "category",
    "paid_to_incurred": "anywhere",
    "tax_share": "anywhere",
    "payment_delay": "provider",
    "first_expense_delay": "anywhere",
    "booking_delay": "anywhere",
    "code_for_diagnosis": "diagnosis",
    "provider_for_state": "state",
}


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's anomaly score in bits, main reason and audit rank."""
    claims_df = store(_extract_signals(CLAIMS.typed(spark, data_dir))).frame
    surprisal_df = store(_compute_surprisal(claims_df)).frame
    # Size each signal's lookup separately, so a large one does not stop the others broadcasting.
    lookups = [
        surprisal_df.filter(col("signal") == name)
        .drop("signal")
        .toDF(context, name, "bits")
        for name, context in SIGNAL_CONTEXTS.items()
    ]
    for (name, context), lookup in zip(
        SIGNAL_CONTEXTS.items(), materialize_concurrently(*lookups)
    ):
        claims_df = skew_join(claims_df, lookup, [context, name], "left")
        claims_df = claims_df.withColumn(name, zeroifnull("bits")).drop("bits")

    top_signal = greatest(
        *(
            struct(col(name).alias("bits"), lit(name).alias("name"))
            for name in SIGNAL_CONTEXTS
        )
    )
    scored_df = claims_df.select(
        *REPORT_COLUMNS,
        F.round(sum(map(col, SIGNAL_CONTEXTS)), 2).alias("anomaly_score"),
        when(greatest(*SIGNAL_CONTEXTS) > 0, top_signal["name"]).alias("main_reason"),
    )
    return _with_rank(store(scored_df).frame)


def _extract_signals(claims_df: DataFrame) -> DataFrame:
    """Select the report columns and encode signals and contexts as numbers, keeping null signals."""
    paid = col("pagos").cast("double")
    paid_ratio = try_divide(paid, "ocurrido")
    numeric_signals = {
        "payment_size": paid,
        "tax_share": try_divide(col("ivarec") * 100.0, paid),
        "payment_delay": datediff("fecha_pago", "fecha_ocurrido"),
        "first_expense_delay": datediff("fecha_primergasto", "fecha_ocurrido"),
        "booking_delay": datediff("mes_cont", "fecha_ocurrido"),
    }
    contexts = {
        "category": code_category(normal_code(col("cie10"))),
        "provider": upper(trim("clasf_prov")),
        "state": upper(trim("state")),
        "diagnosis": col("diagnosis"),
        "anywhere": lit(""),
    }

    def to_log2_bin(name: str) -> Column:
        return (signum(name) * ceil(log2(F.abs(name) + 1))).cast("long").alias(name)

    return claims_df.withColumns(numeric_signals | contexts).select(
        *REPORT_COLUMNS,
        *map(to_log2_bin, numeric_signals),
        F.round(log2(F.abs(paid_ratio))).cast("long").alias("paid_to_incurred"),
        when(isnotnull("category"), xxhash64("category")).alias("code_for_diagnosis"),
        when(isnotnull("provider"), xxhash64("provider")).alias("provider_for_state"),
        *(xxhash64(name).alias(name) for name in contexts),
    )


def _compute_surprisal(claims_df: DataFrame) -> DataFrame:
    """Compute the surprisal in bits for each combination of signal, context and value."""
    observations = [
        (name, claims_df[context], claims_df[name])
        for name, context in SIGNAL_CONTEXTS.items()
    ]
    unpivoted_df = claims_df.select(
        explode_rows(("signal", "context", "value"), observations)
    ).dropna()
    counts_df = store(unpivoted_df.groupBy(*unpivoted_df.columns).count()).frame
    max_counts_df = counts_df.groupBy("signal", "context").agg(
        F.max("count").alias("commonest")
    )
    return skew_join(counts_df, max_counts_df, ["signal", "context"], "left").select(
        *unpivoted_df.columns, log2(col("commonest") / col("count"))
    )


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Add ``audit_rank`` from cumulative counts per score.

    Scores have two decimals, so the unpartitioned window covers only a few thousand rows.
    """
    window = Window.orderBy(desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zeroifnull(F.sum("count").over(window)) + 1
    ranks_df = (
        scored_df.groupBy("anomaly_score")
        .count()
        .withColumn("audit_rank", rank)
        .drop("count")
    )
    return skew_join(scored_df, ranks_df, ["anomaly_score"], "left")
