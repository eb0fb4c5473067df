"""Structured Streaming file source for Parquet blocks.

Spark checkpoints the file list of each micro-batch before processing it, and after a restart it
replays the same batch with the same id. Every job in this package keys its output by batch id and
skips committed batches, so each block is processed exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankloom.session import tune_for_wide_rows
from rankloom.storage import Location
from rankloom.tasks import create_local_df


@dataclass(frozen=True)
class BlockStream:
    """A stream of the Parquet files arriving at `path`, read oldest first with an explicit schema.

    By default, a job processes the available files and returns. With a `poll_interval` such as
    '1 minute', it keeps running and polls for new files.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the input schema, for deriving a job's output schema."""
        return create_local_df(self.spark, [], self.schema)

    def for_each(
        self, process_batch: Callable[[DataFrame, int], None], job_dir: Location
    ) -> None:
        """Call `process_batch(df, batch_id)` for each pending batch, checkpointing in `job_dir`."""
        reader = tune_for_wide_rows(self.spark).readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the path can be a single file as well as a directory.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        stream_df = reader.parquet(f"{parent}{separator}{{{name}}}")
        writer = stream_df.writeStream.foreachBatch(process_batch)
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        writer.option(
            "checkpointLocation", str(job_dir / "_progress")
        ).start().awaitTermination()
