"""Tagged external tables in the Spark catalog that can be fully refreshed without data loss."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import Folder
from claimloom.sources.lake_table import LakeTable

TAGS_PROPERTY = "tags"


class Warehouse:
    """Catalog tables named ``schema.table`` whose files are stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        # The catalog would resolve a relative location against its own warehouse directory.
        self.root = Folder(spark, root).absolute()

    def publish(self, name: str, df: DataFrame, tags: Sequence[str] = ()) -> DataFrame:
        """Overwrite a table with `df` and return the new table.

        The catalog is updated only after the new files are committed, so a failed query leaves
        the previous version in place, and `df` may read from the table it replaces.
        """
        self._files(name).replace(df)
        self.register(name, tags)
        return self.table(name)

    def register(self, name: str, tags: Sequence[str] = ()) -> None:
        """Register a table's latest snapshot in the catalog, creating its schema if needed."""
        lake_table = self._files(name)
        table_schema, (location,) = lake_table.read().schema, lake_table.locations()
        schema_name = name.split(".")[0]
        schema_location = _to_sql_literal(f"{self.root}/{schema_name}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {schema_location}"
        )
        if self._keep_definition(name, table_schema.simpleString()):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_to_sql_literal(location)}"
            )
        else:
            self.spark.catalog.createTable(name, location, "parquet", table_schema)
        self.spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ({TAGS_PROPERTY} = {_to_sql_literal(','.join(tags))})"
        )
        self.spark.catalog.refreshTable(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(name)

    def tags(self, name: str) -> list[str]:
        """Return the tags stored in a table's properties."""
        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}
        )
        raw_tags = dict(properties.collect()).get(TAGS_PROPERTY)
        return raw_tags.split(",") if raw_tags else []

    def _keep_definition(self, name: str, expected_schema: str) -> bool:
        """Return whether the table exists with `expected_schema`. Drop it if the schema differs."""
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is a view or owns its files, and so is not replaced."
            )
        if self.table(name).schema.simpleString() == expected_schema:
            return True
        self.spark.sql(f"DROP TABLE {name}")
        return False

    def _files(self, name: str) -> LakeTable:
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(
                f"A table name has the form schema.table, unlike {name!r}."
            )
        return LakeTable(self.spark, f"{self.root}/{name.replace('.', '/')}")


def _to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
