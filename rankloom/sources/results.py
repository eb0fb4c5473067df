"""Append-only table of experiment results."""

from __future__ import annotations

import shlex
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import current_timestamp, lit

from rankloom.functions import sql
from rankloom.operators.monitor import Metrics
from rankloom.storage import Location, UniqueFolder, publishing
from rankloom.tasks import create_local_df

RESULT_SCHEMA = "exp_id string, dataset_id string, valid map<string, double>, test map<string, double>"
SCHEMA = f"{RESULT_SCHEMA}, recorded_at timestamp, command string"


def metrics_to_results(
    metrics_df: DataFrame, dataset_id: str, metrics: Sequence[str]
) -> DataFrame:
    """Pivot metrics per (exp_id, split) into one result row per experiment."""

    def build_metrics_map(split: str) -> str:
        value_exprs = [
            f"max(if(split = '{split}', {sql.quote(metric)}, NULL))"
            for metric in metrics
        ]
        return f"map_from_arrays({sql.literal(list(metrics))}, {sql.array(value_exprs)}) AS {split}"

    results_df = sql.aggregate(
        metrics_df, ["exp_id"], build_metrics_map("valid"), build_metrics_map("test")
    )
    return results_df.withColumn("dataset_id", lit(dataset_id))


@dataclass(frozen=True)
class ResultTable:
    """Stores one row per completed run, with its validation and test metrics keyed by name.

    Each append writes to its own directory, so concurrent runs cannot conflict.
    """

    folder: Location

    def append(self, results_df: DataFrame, command: str | None = None) -> None:
        """Append (exp_id, dataset_id, valid, test) rows, adding a timestamp and the command line."""
        output_df = results_df.select(
            "exp_id", "dataset_id", "valid", "test"
        ).withColumns(
            {
                "recorded_at": current_timestamp(),
                "command": lit(command or shlex.join(sys.orig_argv)),
            }
        )
        with publishing(UniqueFolder(self.folder, "results")) as staging_dir:
            output_df.write.parquet(str(staging_dir))

    def record(
        self,
        exp_id: str,
        dataset_id: str,
        valid_metrics: Metrics,
        test_metrics: Metrics,
    ) -> None:
        result = (
            exp_id,
            dataset_id,
            list(valid_metrics.items()),
            list(test_metrics.items()),
        )
        self.append(create_local_df(self.folder.spark, [result], RESULT_SCHEMA))

    def latest(self, exp_ids: Sequence[str]) -> dict[str, Row]:
        """Return the latest result for each given experiment, omitting those with no results."""
        results = self.read().where(sql.is_in("exp_id", exp_ids)).collect()
        return {
            row.exp_id: row for row in sorted(results, key=lambda row: row.recorded_at)
        }

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return create_local_df(self.folder.spark, [], SCHEMA)
        reader = self.folder.spark.read.schema(SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(str(self.folder))
