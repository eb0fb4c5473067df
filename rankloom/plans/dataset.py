"""Build an encoded dataset from its config.

    <data_root>/<dataset_id>/
        state/                  feature map, vocabularies, scalers, pretrained embeddings
        origin/                 source, row limit and split settings used to fit the encoder
        report-*/               NPZ input only: rejected archives and per-split counts
        rejected/               rejected CSV lines
        train/ valid/ test/     encoded Parquet, one column per feature
        dataset/                schema; written last to mark the build as complete

Each folder is published atomically. A restarted build resumes after the last completed folder, and
a complete build is reused as is. Rerunning with different settings or columns raises an error.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankloom.features.encoder import Encoder
from rankloom.features.feature_map import FeatureMap, width_of
from rankloom.features.preprocess import preprocess
from rankloom.features.spec import SPLIT_COLUMN, SPLITS, Hook, TableSpec, expand_names
from rankloom.functions import sql
from rankloom.operators.splits import split_holdout
from rankloom.plans.raw_log import prepare_raw_log
from rankloom.session import tune_for_wide_rows
from rankloom.sources import csv
from rankloom.sources.npz import ArraySpec, read_archive_files, unpack_archives
from rankloom.sources.parquet import (
    select_splits,
    read_parquet,
    read_splits,
    union_splits,
    with_row_position,
    write_blocks,
    write_splits,
)
from rankloom.sources.raw_layout import IMPRESSION_LOG_LAYOUT, RawLayout
from rankloom.storage import (
    Location,
    UniqueFolder,
    materialize,
    publishing,
    report,
    require_disjoint_paths,
    record_or_validate_settings,
    write_table,
)
from rankloom.tasks import repartition_small_scan

log = logging.getLogger(__name__)

# Supported data formats, mapped to the columns that identify a row's source file and position.
ROW_POSITION_COLUMNS = {
    "csv": ("file_name", "line_no"),
    "parquet": ("file_path", "row_index"),
    "npz": ("file_path", "row_index"),
}
# Config keys that, together with the split paths, determine which rows a build contains.
SOURCE_CONFIG_KEYS = (
    "data_format",
    "lines_table",
    "sep",
    "csv_columns",
    "n_rows",
    "split_col",
    "valid_size",
    "test_size",
    "split_type",
    "split_seed",
    "data_block_size",
)
# Spark data type of each column type after encoding.
ENCODED_TYPES = {
    "meta": "bigint",
    "categorical": "bigint",
    "sequence": "array<bigint>",
    "numeric": "double",
    "embedding": "array<float>",
    "dense_seq": "array<float>",
    "label": "double",
}


@dataclass(frozen=True)
class Dataset:
    """Encoded rows with a split column, plus their encoder and feature metadata.

    `pretrained` maps each feature with pretrained embeddings to an (idx, embedding) DataFrame.
    """

    encoder: Encoder
    rows: DataFrame
    splits: Sequence[str]
    feature_map: FeatureMap
    pretrained: Mapping[str, DataFrame]

    @classmethod
    def of(cls, encoder: Encoder, df: DataFrame, splits: Sequence[str]) -> Dataset:
        pretrained = {name: encoder.embeddings(name) for name in encoder.pretrained}
        return cls(encoder, df, splits, encoder.feature_map, pretrained)

    @property
    def keys(self) -> Sequence[str]:
        return self.encoder.spec.keys

    def split(self, *names: str) -> DataFrame:
        return self.rows.where(sql.is_in(SPLIT_COLUMN, names))


class DatasetBuilder:
    """Runs the steps of a dataset build, skipping any whose output is already complete."""

    def __init__(
        self,
        spark: SparkSession,
        config: Mapping[str, Any],
        hooks: Mapping[str, Hook] | None = None,
    ):
        self.spark = tune_for_wide_rows(spark)
        self.config = config
        self.data_format = config.get("data_format", "csv")
        if self.data_format not in ROW_POSITION_COLUMNS:
            raise ValueError(
                f"unsupported data_format {self.data_format!r}; use {list(ROW_POSITION_COLUMNS)}"
            )
        if config.get("split_col") and self.data_format != "parquet":
            raise ValueError("split_col needs Parquet data")
        self.is_encoded = self.data_format == "npz" or not config.get(
            "rebuild_dataset", True
        )
        self.spec = TableSpec.from_config(config, hooks)
        self.dataset_id = config["dataset_id"]
        self.folder = get_dataset_folder(spark, config)
        self.paths = {s: config[f"{s}_data"] for s in SPLITS if config.get(f"{s}_data")}
        if not self.paths:
            raise ValueError(
                f"dataset {self.dataset_id!r} names no train, valid or test data"
            )
        derived_splits = [
            s for s in SPLITS if config.get(f"{s}_size") or config.get("split_col")
        ]
        self.splits = [
            split for split in SPLITS if split in self.paths or split in derived_splits
        ]

    def run(self) -> Dataset:
        if self.is_encoded:
            return Dataset.of(
                self.encoder, self.encoder.transform(self.samples), self.splits
            )
        schema_dir = self.folder / "dataset"
        if schema_dir.is_finished():
            log.info("%s is already built", self.folder)
        else:
            output_schema = self.write(self.splits)
            with publishing(schema_dir) as staging_dir:
                (staging_dir / "schema.json").write_json(output_schema.jsonValue())
        schema = StructType.fromJson((schema_dir / "schema.json").read_json())
        df = read_splits({split: self.folder / split for split in self.splits}, schema)
        return Dataset.of(self.encoder, df, self.splits)

    @cached_property
    def encoder(self) -> Encoder:
        """Load the saved encoder if it exists; otherwise create and save one."""
        state_dir = self.folder / "state"
        if state_dir.is_finished():
            encoder = Encoder.load(state_dir, self.dataset_id, self.spec.hooks)
            if encoder.spec.to_config() != json.loads(
                json.dumps(self.spec.to_config())
            ):
                raise ValueError(
                    f"{self.folder} has other columns; choose a new dataset_id"
                )
        elif self.is_encoded:
            encoder = Encoder.declared(self.spark, self.spec, self.dataset_id).save(
                state_dir
            )
        else:
            encoder = Encoder.fit(self.samples, self.spec, self.dataset_id).save(
                state_dir
            )
        if not self.is_encoded:
            source_config = {
                name: self.config.get(name) or None for name in SOURCE_CONFIG_KEYS
            }
            record_or_validate_settings(
                self.folder / "origin", source_config | {"paths": self.paths}
            )
        return encoder

    def write(self, splits: Sequence[str]) -> StructType:
        """Encode and write any incomplete `splits` in a single pass, and return their schema."""
        targets = {
            s: self.folder / s for s in splits if not (self.folder / s).is_finished()
        }
        require_disjoint_paths(self.paths.values(), targets.values())
        pending_df = self.samples
        if len(targets) < len(self.splits):
            pending_df = pending_df.where(sql.is_in(SPLIT_COLUMN, targets))
        if self.data_format == "parquet":
            pending_df = repartition_small_scan(pending_df)
        encoded_df = self.encoder.transform(pending_df)
        block_size = self.config.get("data_block_size", 0)
        if targets and block_size and self.spec.keys:
            sort_keys = [sql.quote(key) for key in self.spec.keys]
            write_blocks(
                materialize(encoded_df), self.folder, targets, sort_keys, block_size
            )
        elif targets:
            write_splits(encoded_df, self.folder, targets, max_file_rows=block_size)
        return encoded_df.drop(SPLIT_COLUMN).schema

    @cached_property
    def samples(self) -> DataFrame:
        """Return the source rows of all splits."""
        config = self.config
        sizes = {s: config.get(f"{s}_size") or 0 for s in ("valid", "test")}
        paths = {
            split: path for split, path in self.paths.items() if not sizes.get(split)
        }
        readers = {
            "csv": self._read_csv,
            "parquet": self._read_parquet,
            "npz": self._read_npz,
        }
        df = readers[self.data_format](paths)
        if not any(sizes.values()):
            return df
        split_df = split_holdout(
            df.where(f"{SPLIT_COLUMN} = 'train'"),
            self.spec.keys or ROW_POSITION_COLUMNS[self.data_format],
            sizes["valid"],
            sizes["test"],
            config.get("split_type", "sequential"),
            config.get("split_seed", 2019),
        )
        return split_df.unionByName(df.where(f"{SPLIT_COLUMN} != 'train'"))

    def _read_parquet(self, paths: Mapping[str, str]) -> DataFrame:
        n_rows = self.config.get("n_rows")
        split_dfs = {
            split: read_parquet(self.spark, path, n_rows)
            for split, path in paths.items()
        }
        for split, df in split_dfs.items():
            self._require_columns(df, paths[split])
        if not self.spec.keys:
            split_dfs = {
                split: with_row_position(df) for split, df in split_dfs.items()
            }
        if split_col := self.config.get("split_col"):
            return sql.with_columns(
                split_dfs["train"], {SPLIT_COLUMN: sql.quote(split_col)}
            )
        return union_splits(split_dfs)

    def _require_columns(self, df: DataFrame, path: str) -> None:
        """Raise if a split lacks a required column, which the union would fill with nulls."""
        required = [*self.spec.keys]
        if self.is_encoded:
            required += [
                column.name for column in (*self.spec.labels, *self.spec.features)
            ]
        if missing := [name for name in required if name not in df.columns]:
            raise ValueError(f"{path}: the source has no column {missing[0]!r}")
        if not self.is_encoded and len(self.paths) > 1:
            try:
                preprocess(df, self.spec)
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error

    def _read_csv(self, paths: Mapping[str, str]) -> DataFrame:
        if table := self.config.get("lines_table"):
            lines_df = csv.filter_lines_by_folder(
                read_parquet(self.spark, table), paths, SPLIT_COLUMN
            )
        else:
            lines_df = union_splits(
                {s: csv.scan_lines(self.spark, p) for s, p in paths.items()}
            )
        column_types = {
            c.name: c.spark_type for c in (*self.spec.columns, *self.spec.labels)
        }
        sep = self.config.get("sep", ",")
        column_names = self.config.get("csv_columns") or csv.parse_header(lines_df, sep)
        layout = csv.CsvLayout.of(column_names, column_types, sep)
        n_rows = self.config.get("n_rows")
        parsed = (
            layout.parse(lines_df, n_rows).stored()
            if table
            else layout.parse_scanned(lines_df, n_rows)
        )
        rejected_dir = self.folder / "rejected"
        if not rejected_dir.is_finished():
            with publishing(rejected_dir) as staging_dir:
                report(
                    parsed.rejected,
                    staging_dir,
                    f"lines were rejected; see {rejected_dir}",
                )
        return parsed.good

    def _read_npz(self, paths: Mapping[str, str]) -> DataFrame:
        """Unpack all archives once, reporting rejected archives and per-split counts."""
        if table := self.config.get("archive_table"):
            archives_df = select_splits(read_parquet(self.spark, table), paths)
        else:
            archives_df = union_splits(
                {s: read_archive_files(self.spark, p) for s, p in paths.items()}
            )
        array_specs = {
            column.name: ArraySpec(ENCODED_TYPES[column.type], width_of(column))
            for column in (*self.spec.labels, *self.spec.features)
        }
        unpacked_df = materialize(unpack_archives(archives_df, array_specs))
        report_dir = UniqueFolder(self.folder, "report")
        valid_df = unpacked_df.where("problem IS NULL").drop("problem")
        rejected_df = unpacked_df.where("problem IS NOT NULL").drop(
            "row_index", *array_specs
        )
        report(
            rejected_df,
            report_dir / "rejected",
            f"archives were rejected; see {report_dir}",
        )
        count_exprs = "count(*) AS n_samples", "count_if(row_index = 0) AS n_blocks"
        for row in write_table(
            sql.aggregate(valid_df, [SPLIT_COLUMN], *count_exprs), report_dir / "counts"
        ).collect():
            log.info("%s has %d samples in %d blocks", *row)
        return valid_df


def get_dataset_folder(spark: SparkSession, config: Mapping[str, Any]) -> Location:
    return Location(spark, config["data_root"]) / config["dataset_id"]


def build_dataset(
    spark: SparkSession,
    config: Mapping[str, Any],
    hooks: Mapping[str, Hook] | None = None,
) -> Dataset:
    """Read, split, fit and encode the dataset in `config`, reusing any completed steps."""
    if config.get("raw_log"):
        config = _with_prepared_log(spark, config)
    elif "feature_cols" not in config:
        config = _with_stored_feature_map(spark, config)
    return DatasetBuilder(spark, config, hooks).run()


def _with_prepared_log(
    spark: SparkSession, config: Mapping[str, Any]
) -> dict[str, Any]:
    """Prepare the raw log and add its splits and columns to `config`, applying `column_overrides`."""
    output = config.get("prepared_root") or f"{config['data_root']}/prepared"
    layout_config = config.get("raw_layout")
    layout = (
        RawLayout.from_config(layout_config) if layout_config else IMPRESSION_LOG_LAYOUT
    )
    prepared_config = prepare_raw_log(
        spark, config["raw_log"], output, layout
    ).dataset_config
    overrides = {
        entry["name"]: entry for entry in expand_names(config.get("column_overrides"))
    }
    columns = [
        column | overrides.get(column["name"], {})
        for column in prepared_config["feature_cols"]
    ]
    return {**prepared_config, "feature_cols": columns, **config}


def _with_stored_feature_map(
    spark: SparkSession, config: Mapping[str, Any]
) -> dict[str, Any]:
    """Data that was encoded elsewhere is described by a file: `feature_map`, by default the
    `feature_map.json` in the dataset's folder."""
    default_path = get_dataset_folder(spark, config) / "feature_map.json"
    path = Location(spark, config.get("feature_map", default_path))
    if not path.exists():
        raise FileNotFoundError(
            f"the dataset declares no feature_cols, and there is no {path}"
        )
    feature_map = FeatureMap.from_json(path.read_json())
    if feature_map.dataset_id != config["dataset_id"]:
        raise ValueError(f"{path} belongs to {feature_map.dataset_id!r}")
    if keyed_by_token := [f.name for f in feature_map.features if f.pretrained_emb]:
        raise ValueError(
            f"declare {keyed_by_token} in feature_cols, with vectors keyed by id"
        )
    return {
        "feature_cols": [feature.to_dict() for feature in feature_map.features],
        "label_col": {"name": list(feature_map.labels)},
        **config,
        "rebuild_dataset": False,
    }
