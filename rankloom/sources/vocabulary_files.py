"""Export vocabularies as JSON Lines so that trainers outside Spark can use the same token ids.

<output_dir>/feature=<name>/part-*      {"token": ..., "idx": ...}; files and lines sorted by id
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankloom.features.encoder import Encoder
from rankloom.functions import sql
from rankloom.storage import Location, publishing


def write_vocabularies(encoder: Encoder, output_dir: Location) -> None:
    """Write the vocabulary of each categorical and sequence feature.

    A shared vocabulary is written once for each feature that uses it.
    """
    features = [f for f in encoder.spec.features if f.has_ids and f.has_vocabulary]
    if not features:
        raise ValueError(f"dataset {encoder.dataset_id!r} has no vocabulary to export")
    owners = dict.fromkeys(feature.owner for feature in features)
    features_by_owner = {
        name: sql.literal([f.name for f in features if f.owner == name])
        for name in owners
    }
    entries_df = encoder.vocabulary.table.selectExpr(
        f"explode({sql.case('feature', features_by_owner)}) AS feature", "token", "idx"
    )
    sorted_df = entries_df.repartitionByRange("feature", "idx").sortWithinPartitions(
        "feature", "idx"
    )
    with publishing(output_dir) as staging_dir:
        sorted_df.write.partitionBy("feature").json(str(staging_dir))


def read_vocabularies(input_dir: Location) -> DataFrame:
    """Read the output of `write_vocabularies` as (feature, idx, token, line) rows."""
    lines_df = input_dir.spark.read.schema("value string, feature string").text(
        str(input_dir)
    )
    parsed_df = lines_df.selectExpr(
        "*", "from_json(value, 'token string, idx bigint') AS entry"
    )
    return parsed_df.selectExpr("feature", "entry.idx", "entry.token", "value AS line")
