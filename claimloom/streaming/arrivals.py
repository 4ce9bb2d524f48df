"""Read a landing folder as a file stream and process it in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import SHUFFLE_PARTITIONS_KEY, setting
from claimloom.sources.csv_files import read_options
from claimloom.sources.exports import Export, is_multiline_enabled
from claimloom.sources.files import Folder
from claimloom.sources.lake import Lake, TableSpec


@dataclass(frozen=True)
class Arrivals:
    """A landing `folder` of ``parquet`` or ``csv`` files, with its batch and trigger settings.

    Without `interval`, a job processes the available files and returns, which suits scheduled
    runs. With an interval such as ``"5 minutes"``, it keeps running on a processing-time trigger.
    """

    folder: str
    file_format: str = "parquet"
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, export: Export) -> DataFrame:
        """Return a streaming DataFrame of the incoming rows, using the export's declared schema."""
        reader = spark.readStream.schema(export.schema).format(self.file_format)
        if self.file_format == "csv":
            reader = reader.options(
                **read_options(export.delimiter, is_multiline_enabled(spark))
            )
        return reader.load(
            self.folder,
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
        )

    def feed(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[str, DataFrame], None],
        lake: Lake,
        target: TableSpec,
        output_mode: str = "append",
        state_partitions: int | None = None,
    ) -> None:
        """Call `batch_handler` with each micro-batch's label and rows to populate `target`.

        An interrupted batch is replayed with the same label and rows. Lake tables commit a label
        only once, which gives exactly-once semantics. Labels are only unique within a checkpoint
        directory, so the stream fails if either the checkpoint or the table has been lost.
        """
        spark = stream_df.sparkSession
        checkpoint_dir = lake.progress(target.name)
        table = lake.table(target)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(Folder(spark, checkpoint_dir).read_text("metadata"))[
                "id"
            ]
            table.claim(f"stream {stream_id}")
            if batch_id > 0 and not table.exists():
                raise ValueError(
                    f"{table.path} lacks the batches that {checkpoint_dir} records."
                )
            batch_handler(f"batch {batch_id}", batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        num_partitions = state_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        with setting(spark, SHUFFLE_PARTITIONS_KEY, str(num_partitions)):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if Folder(spark, f"{checkpoint_dir}/commits").count() == 0:
            # No files have arrived yet; process an empty batch so the job still creates its tables.
            batch_handler("no files", spark.createDataFrame([], stream_df.schema))
