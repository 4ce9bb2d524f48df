"""Directory layout of the data lake under an output root."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import new_work_dir
from claimloom.sources.files import Folder
from claimloom.sources.lake_table import LakeTable
from claimloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class TableSpec(NamedTuple):
    """A lake table's name and optional merge function. Both are required to read a merged table."""

    name: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    clustered_by: str | None = None


class Lake:
    """Data lake zones under `root`, which defaults to a new folder in the shared work directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark, "lake")
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")

    def raw(self, name: str) -> str:
        """Return the raw zone path for the accepted rows of delivered files."""
        return f"{self.root}/raw/{name}.parquet"

    def preprocessed(self, name: str) -> str:
        return f"{self.root}/preprocessed/{name}.csv"

    def silver(self) -> str:
        """Return the silver zone path, which holds cleaned, typed tables and their rejected rows."""
        return f"{self.root}/silver"

    def quarantine(self, name: str) -> str:
        """Return the quarantine path for a job's rejected input."""
        return f"{self.root}/quarantine/{name}"

    def progress(self, job: str) -> str:
        """Return the checkpoint path for a resumable job."""
        return f"{self.root}/progress/{job}"

    def table(self, spec: TableSpec) -> LakeTable:
        path = f"{self.root}/tables/{spec.name}"
        return LakeTable(self.spark, path, spec.combine, clustered_by=spec.clustered_by)

    def report(
        self,
        job: str,
        metrics: Mapping[str, object],
        preview: Sequence[Mapping] | None = None,
    ) -> None:
        """Log a run's metrics and append them to the job's history under ``reports``.

        `preview` rows may contain PII, so they are stored but never logged.
        """
        logger.info("%s: %s", job, json.dumps(dict(metrics)))
        report_json = json.dumps(
            dict(metrics) | ({} if preview is None else {"preview": preview})
        )
        file_name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}.json"
        Folder(self.spark, f"{self.root}/reports/{job}").create_text(
            file_name, report_json
        )
