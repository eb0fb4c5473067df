"""Jobs that derive, select, scale and bucket columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    hour,
    lit,
    log1p,
    nanvl,
    signum,
    split,
    timestamp_add,
    try_element_at,
    unix_micros,
    weekday,
)

from rankloom.features.encoder import Encoder
from rankloom.features.feature_map import FeatureMap
from rankloom.features.preprocess import preprocess
from rankloom.features.spec import SPLIT_COLUMN
from rankloom.functions import sql
from rankloom.operators.scaling import estimate_quantiles
from rankloom.queries.tables import (
    CATEGORICAL_COLUMNS,
    NUMERICAL_COLUMNS,
    NUMERICALS,
    build_sample_spec,
    table,
)
from rankloom.storage import create_scratch_folder


def fill_and_derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply column specs: fill nulls, copy and cast, flatten lists and drop inactive columns."""
    spec = build_sample_spec(
        {"name": "brand", "type": "categorical", "fill_na": "unknown"},
        {"name": "price", "type": "numeric"},
        {
            "name": "item_copy",
            "type": "categorical",
            "preprocess": "copy_from(item_id)",
        },
        {
            "name": "cate_number",
            "type": "categorical",
            "dtype": "int",
            "preprocess": "copy_from(cate_id)",
        },
        {"name": "tag_ids", "type": "sequence"},
        {"name": ["item_id", "cate_id"], "type": "categorical", "active": False},
        label="label",
    )
    return preprocess(table(spark, data_dir, "seq_samples"), spec).drop(SPLIT_COLUMN)


def select_features_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the item and user features from the feature subset that an experiment uses."""
    spec = build_sample_spec(
        {"name": "user_id", "type": "meta"},
        {
            "name": ["item_id", "cate_id", "brand"],
            "type": "categorical",
            "source": "item",
        },
        {"name": "price", "type": "numeric", "source": "item"},
        {
            "name": ["click_history", "cate_history"],
            "type": "sequence",
            "source": "user",
        },
        {
            "name": "search_terms",
            "type": "sequence",
            "splitter": " ",
            "source": "context",
        },
    )
    feature_map = FeatureMap("seq_samples", spec.columns, ("label",)).select(
        ["user_id", "cate_id", "item_id", "price", "click_history", "search_terms"],
        [{"name": "price", "source": "context"}],
    )
    return feature_map.project(
        table(spark, data_dir, "seq_samples"), spec.keys, sources=["item", "user"]
    )


def _to_utc(moment: Column) -> Column:
    """Convert a timestamp to a UTC `timestamp_ntz`, regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(moment), epoch)


def utc_hour(moment: Column) -> Column:
    return hour(_to_utc(moment))


def utc_weekday(moment: Column) -> Column:
    """Return the ISO day of the week in UTC (1 = Monday, 7 = Sunday)."""
    return weekday(_to_utc(moment)) + 1


def last_token(history: Column) -> Column:
    return try_element_at(array_remove(split(history, r"\^"), ""), lit(-1))


def custom_preprocess_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour, weekday and last click using preprocessing hooks named in the spec."""
    categorical = {"type": "categorical"}
    spec = build_sample_spec(
        {
            "name": "hour_of_day",
            **categorical,
            "dtype": "int",
            "preprocess": "utc_hour(shown_at)",
        },
        {"name": "day_of_week", **categorical, "preprocess": "utc_weekday(shown_at)"},
        {
            "name": "last_click",
            **categorical,
            "preprocess": "last_token(click_history)",
        },
        hooks={
            "utc_hour": utc_hour,
            "utc_weekday": utc_weekday,
            "last_token": last_token,
        },
    )
    derived_df = preprocess(table(spark, data_dir, "seq_samples"), spec)
    return derived_df.select("sample_id", "hour_of_day", "day_of_week", "last_click")


def signed_logarithm(x: Column) -> Column:
    return nanvl(signum(x) * log1p(F.abs(x)), lit(0.0))


def custom_normalizer_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all numeric features with a custom hook instead of a fitted scaler."""
    samples_df = table(spark, data_dir, "task_samples")
    spec = build_sample_spec(
        {**NUMERICAL_COLUMNS, "normalizer": "signed_logarithm"},
        hooks={"signed_logarithm": signed_logarithm},
    )
    scaled_df = Encoder.fit(samples_df, spec).transform(samples_df)
    return scaled_df.selectExpr("sample_id", f"{sql.array(NUMERICALS)} AS scaled")


def _fit_transform_numericals(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Fit an encoder on the train split's numeric features, save it and transform all samples."""
    samples_df = table(spark, data_dir, "task_samples")
    spec = build_sample_spec({**NUMERICAL_COLUMNS, "dtype": "float", **options})
    encoder = Encoder.fit(samples_df, spec, "task_samples").save(
        create_scratch_folder(spark, "state")
    )
    return encoder.transform(samples_df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all numeric features using the train split's mean and standard deviation."""
    scaled_df = _fit_transform_numericals(spark, data_dir, normalizer="StandardScaler")
    return scaled_df.selectExpr("sample_id", f"{sql.array(NUMERICALS)} AS scaled")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all numeric features using the train split's minimum and maximum."""
    scaled_df = _fit_transform_numericals(spark, data_dir, normalizer="MinMaxScaler")
    return scaled_df.selectExpr("sample_id", f"{sql.array(NUMERICALS)} AS scaled")


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each numeric feature into ten buckets using the train split's exact deciles."""
    bucketed_df = _fit_transform_numericals(
        spark, data_dir, type="categorical", category_processor="quantile_bucket"
    )
    return bucketed_df.selectExpr(
        "sample_id", f"cast({sql.array(NUMERICALS)} AS array<int>) AS buckets"
    )


def approx_quantile_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the train split's deciles for all numeric features, with a rank error of 0.001."""
    train_df = table(spark, data_dir, "task_samples").where(f"{SPLIT_COLUMN} = 'train'")
    filled_df = preprocess(train_df, build_sample_spec(NUMERICAL_COLUMNS))
    return estimate_quantiles(filled_df, NUMERICALS, num_buckets=10, rank_error=0.001)


def hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each categorical feature into ten buckets without building a vocabulary."""
    samples_df = table(spark, data_dir, "task_samples")
    spec = build_sample_spec(
        {**CATEGORICAL_COLUMNS, "category_processor": "hash_bucket"}
    )
    return Encoder.fit(samples_df, spec).transform(samples_df).drop(SPLIT_COLUMN)
