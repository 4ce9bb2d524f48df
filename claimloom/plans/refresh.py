"""End-to-end batch pipeline: preprocessing, bronze load, model builds and model tests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from claimloom.operators.columns import union_all
from claimloom.plans import preprocessing, warehousing
from claimloom.plans.warehousing import Model, Seed
from claimloom.session import run_concurrently
from claimloom.sources import closures
from claimloom.sources.csv_files import read_csv
from claimloom.sources.files import Folder
from claimloom.sources.lake import Lake, TableSpec
from claimloom.sources.scratch import ScratchSpace

logger = logging.getLogger(__name__)

PREPROCESSING_STEPS = {
    preprocessing.FLAT_CONSULTATIONS: preprocessing.publish_flat,
    preprocessing.DIAGNOSIS_BRIDGE: preprocessing.publish_bridge,
}
# Models that declare this source reuse the flattened consultations instead of re-parsing closures.
FLAT_SOURCE = "preprocessed.consultations"
MODELS = (
    replace(
        warehousing.CONSULTATION_TABLE,
        sources=[FLAT_SOURCE],
        define=warehousing.typed_flat,
    ),
    replace(warehousing.ALL_CLAIMS, sources=["bronze.claims"]),
    warehousing.ACCIDENT_CLAIMS,
)
TEST_OUTCOMES = TableSpec("test_outcomes")


class RunLog:
    """Track the step statuses of a refresh, writing one marker file per status change.

    Resumes the latest run if it is incomplete and has the same input; otherwise starts a new run.
    """

    def __init__(self, lake: Lake, data_dir: str):
        log_root = lake.progress("refresh")
        run_ids = Folder(lake.spark, log_root).names()
        if run_ids:
            self._folder = Folder(lake.spark, f"{log_root}/{run_ids[-1]}")
            same_input = (
                self._folder.has("input")
                and self._folder.read_text("input") == data_dir
            )
            if same_input and not self._folder.has("complete"):
                return
        next_run_id = int(run_ids[-1]) + 1 if run_ids else 0
        self._folder = Folder(lake.spark, f"{log_root}/{next_run_id:06d}")
        self._folder.create_text("input", data_dir)

    def run_once(self, step: str, action: Callable[[], object]) -> bool:
        """Run `action` unless the step has already finished, and return whether it ran."""
        if self._folder.names(f"*-{step}.finished"):
            logger.info("%s skipped", step)
            return False
        self._record(step, "started")
        try:
            action()
        except Exception as error:
            self._record(step, "failed", str(error))
            raise
        self._record(step, "finished")
        return True

    def complete(self) -> None:
        self._folder.create_text("complete", "")

    def _record(self, step: str, status: str, detail: str = "") -> None:
        logger.info("%s %s", step, status)
        now = datetime.now(timezone.utc)
        self._folder.create_text(f"{now:%Y%m%dT%H%M%S.%f}-{step}.{status}", detail)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    seeds: Sequence[Seed] = warehousing.SEEDS,
    models: Sequence[Model] = MODELS,
) -> DataFrame:
    """Rebuild every published dataset and return the row count of each.

    Rerunning after an interruption skips the finished steps. Every step overwrites its output, so
    the interrupted step is safe to retry. Invalid closures and failed tests are recorded without
    failing the run; test results are written to the lake table `TEST_OUTCOMES`.
    """
    lake = Lake(spark, lake_root)
    warehouse = lake.warehouse
    run_log = RunLog(lake, data_dir)
    seeds = [seed for seed in seeds if seed.enabled]
    scratch = ScratchSpace(spark)

    @cache
    def get_parsed_df() -> DataFrame:
        consultations_df = closures.read_parsed_consultations(spark, data_dir)
        return scratch.keep(preprocessing.parse_consultations(consultations_df)).frame

    def build_table(table: Seed | Model, *inputs: object) -> None:
        if not run_log.run_once(
            table.table, partial(table.build, warehouse, data_dir, *inputs)
        ):
            # Without a metastore, tables from the interrupted session must be registered again.
            warehouse.register(table.table, table.tags)

    with scratch:
        for name, publish in PREPROCESSING_STEPS.items():
            run_log.run_once(
                f"preprocessed.{name}", lambda: publish(get_parsed_df(), lake)
            )
        run_concurrently(spark, *(partial(build_table, seed) for seed in seeds))
        for model in warehousing.in_dependency_order(models):
            build_table(
                model,
                {
                    FLAT_SOURCE: lambda: get_parsed_df().drop(
                        *preprocessing.PARSE_RESULT_COLUMNS
                    )
                },
            )
    if any(model.tests for model in models):
        test_results_df = warehousing.run_model_tests(warehouse, models)
        run_log.run_once(
            "tests", partial(lake.table(TEST_OUTCOMES).replace, test_results_df)
        )
    run_log.complete()
    return _count_published_rows(lake, [table.table for table in (*seeds, *models)])


def _count_published_rows(lake: Lake, table_names: Sequence[str]) -> DataFrame:
    """Count the rows stored in the preprocessed files and the given warehouse tables."""
    datasets = {
        ("preprocessed", name): read_csv(lake.spark, lake.preprocessed(name))
        for name in PREPROCESSING_STEPS
    }
    datasets |= {
        tuple(name.split(".")): lake.warehouse.table(name) for name in table_names
    }
    return union_all(
        df.select(lit(zone), lit(name), count("*")).toDF("zone", "dataset", "row_count")
        for (zone, name), df in datasets.items()
    )
