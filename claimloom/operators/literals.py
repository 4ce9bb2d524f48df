"""Small inline tables, such as band boundaries or the list of metrics in a report."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with `rows` inlined in the query plan, so that Spark knows its size.

    `rows` must not be empty.
    """
    struct_type = StructType.fromDDL(schema)
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, struct_type.names), struct_type)
