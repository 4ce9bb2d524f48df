"""Read and write relational database tables over parallel JDBC connections."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from claimloom.session import new_work_dir, is_single_machine

JDBC_CONF_PREFIX = "spark.claimloom.jdbc."
JDBC_BATCH_SIZE = "10000"
MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database and schema, with connection `properties` such as user and password."""

    url: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a `Database` from the session's ``spark.claimloom.jdbc.*`` settings.

        ``url``, ``schema`` and ``connections`` map to the fields of the same name; all other
        settings become connection properties. If no URL is set, a single-machine session falls
        back to a new embedded Derby database, which only this process can open.
        """
        settings = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        url = settings.pop("url", None)
        if url is None:
            if not is_single_machine(spark):
                raise ValueError(
                    f"Set {JDBC_CONF_PREFIX}url to the warehouse database."
                )
            db_dir = urlparse(new_work_dir(spark, "database")).path
            url = f"jdbc:derby:{db_dir};create=true"
        schema = settings.pop("schema", "warehouse")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, schema, settings, connections)

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically replace `table` with `df`. Readers see the old table until the load completes.

        Rows are loaded into a staging table, which is swapped in within one transaction. If an
        executor is lost just after committing, its partition is written twice; a row count check
        detects the duplicates and the staging table is reloaded.
        """
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        try:
            self._load(staging_table, df)
            partition_column = _find_partition_column(df)
            index_sql = f'CREATE INDEX {staging_table}_split ON {self.schema}.{staging_table} ("{partition_column}")'
            swap_statements = [
                *self._dropping(spark, table),
                self._renaming(staging_table, table),
            ]
            self._execute(
                spark,
                [index_sql, *swap_statements] if partition_column else swap_statements,
            )
        except BaseException:
            self._execute(spark, self._dropping(spark, staging_table))
            raise

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the count down to the database."""
        return self._query(spark, "COUNT(*) AS n", table).first()[0]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table, range-partitioned across connections on its first bigint column, if any."""
        unpartitioned_df = self._query(spark, "*", table)
        if not (partition_column := _find_partition_column(unpartitioned_df)):
            return unpartitioned_df
        bounds_sql = (
            f'MIN("{partition_column}") AS lowest, MAX("{partition_column}") AS highest'
        )
        lower_bound, upper_bound = self._query(spark, bounds_sql, table).first()
        return spark.read.jdbc(
            self.url,
            f"{self.schema}.{table}",
            column=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
            properties={"fetchsize": JDBC_BATCH_SIZE, **self.properties},
        )

    def _load(self, table: str, df: DataFrame) -> None:
        qualified_name = f"{self.schema}.{table}"
        expected_count = df.count()
        for _ in range(MAX_ATTEMPTS):
            df.repartition(self.connections).write.jdbc(
                self.url,
                qualified_name,
                "overwrite",
                {"batchsize": JDBC_BATCH_SIZE, **self.properties},
            )
            if self.count(df.sparkSession, table) == expected_count:
                return
        raise RuntimeError(
            f"{qualified_name} does not hold the {expected_count} rows that were written to it."
        )

    def _query(self, spark: SparkSession, select_list: str, table: str) -> DataFrame:
        query = f"(SELECT {select_list} FROM {self.schema}.{table}) asked"
        properties = {"fetchsize": JDBC_BATCH_SIZE, **self.properties}
        return spark.read.jdbc(self.url, query, properties=properties)

    def _dropping(self, spark: SparkSession, table: str) -> list[str]:
        """Return the DROP TABLE statement in a list, or an empty list if the table is unreadable."""
        try:
            self._execute(spark, [f"SELECT 1 FROM {self.schema}.{table} WHERE 1 = 0"])
        except (Py4JJavaError, PySparkException):
            return []
        return [f"DROP TABLE {self.schema}.{table}"]

    def _renaming(self, table: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {self.schema}.{table} TO {new_name}"
        return f"ALTER TABLE {self.schema}.{table} RENAME TO {new_name}"

    def _execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute the statements in a single transaction."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()


def _find_partition_column(df: DataFrame) -> str | None:
    return next((name for name, dtype in df.dtypes if dtype == "bigint"), None)
