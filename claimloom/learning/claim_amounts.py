"""Predict each claim's expected payment, as a baseline and to impute unparseable amounts.

Fits a ridge regression on the log payment. A diagnosis code's category and first letter are also
features, so rare or unseen codes back off to those broader groups.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    substring,
    trim,
    upper,
    year,
    zeroifnull,
)

from claimloom.functions.text import code_category, normal_code
from claimloom.learning import CONVERGENCE_PARAMS
from claimloom.session import store
from claimloom.sources.exports import CLAIMS

TRAIN_BEFORE_MONTH = 202501
NUM_HASHED_FEATURES = 2**15
# L2 regularization strength, as a number of pseudo-claims that shrink each coefficient to zero.
PRIOR_CLAIM_COUNT = 5.0
# Clip year offsets to this range so that a mistyped year cannot skew the trend.
YEARS_BACK, YEARS_AHEAD = 10, 2


def expected_payments(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE_MONTH
) -> DataFrame:
    """Predict each claim's payment from its diagnosis code, provider, cause and year.

    Trains only on positive payments booked before the month `train_before`.
    """
    output_cols = ("siniestro", "cve_mes", "pagos")
    code = normal_code(col("cie10"))
    year_offset = zeroifnull(year("fecha_ocurrido") - train_before // 100)
    features = {
        "code": code,
        "category": code_category(code),
        "letter": substring(code, 1, 1),
        "provider": upper(trim("clasf_prov")),
        "cause": upper(trim("causa")),
        "years": greatest(least(year_offset, lit(YEARS_AHEAD)), lit(-YEARS_BACK)),
    }
    claims_df = CLAIMS.typed(
        spark, data_dir, *output_cols, "cie10", "clasf_prov", "causa", "fecha_ocurrido"
    ).withColumns(features)

    # Aggregate claims with identical features into one weighted row to keep iterations cheap.
    train_df = store(
        claims_df.filter((col("pagos") > 0) & (col("cve_mes") < train_before))
        .groupBy(*features)
        .agg(avg(log("pagos")).alias("label"), count("*").alias("weight"))
    ).frame
    num_claims, min_label, max_label = train_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return claims_df.select(
            *output_cols, exp(lit(min_label).cast("double")).alias("expected_paid")
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    model = LinearRegression(
        weightCol="weight",
        regParam=PRIOR_CLAIM_COUNT / num_claims,
        standardization=False,
        **CONVERGENCE_PARAMS,
    ).fit(hasher.transform(train_df))
    expected = exp(greatest(least("prediction", lit(max_label)), lit(min_label)))
    return model.transform(hasher.transform(claims_df)).select(
        *output_cols, expected.alias("expected_paid")
    )
