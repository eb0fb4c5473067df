"""Check that results are unchanged when every input task fails partway through and is retried."""

import pytest
from pyspark import TaskContext

from rankloom.features.encoder import Encoder
from rankloom.features.spec import SPLITS, TableSpec
from rankloom.operators.splits import split_holdout
from rankloom.sources.parquet import read_splits, write_splits
from tests.support import collect_sorted_tuples

SPEC = TableSpec.from_config(
    {
        "row_key": "id",
        "feature_cols": {"name": "seen", "type": "sequence", "max_len": 3},
    }
)


@pytest.fixture
def rows(spark):
    return spark.range(0, 600, 1, 2).selectExpr(
        "id", "concat(id % 97, '^', id % 3) AS seen"
    )


def inject_task_failure(df):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[:100]
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the executor is lost")
            yield batch[100:]

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_split_and_encode_writes_each_row_exactly_once(rows, folder, as_if_large):
    def run_pipeline(source_df, output_dir):
        split_df = split_holdout(source_df, ["id"], 0.1, 0.1, "random")
        encoded_df = Encoder.fit(split_df, SPEC).transform(split_df)
        split_dirs = {split: output_dir / split for split in SPLITS}
        write_splits(encoded_df, output_dir, split_dirs)
        return collect_sorted_tuples(
            read_splits(split_dirs, encoded_df.drop("split").schema)
        )

    retried_rows = run_pipeline(inject_task_failure(rows), folder / "retried")
    assert [row[0] for row in retried_rows] == list(range(600))
    assert retried_rows == run_pipeline(rows, folder / "undisturbed")
