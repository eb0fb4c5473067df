import logging
import math

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from rankloom.features.encoder import Encoder
from rankloom.features.feature_map import FeatureMap
from rankloom.features.preprocess import array_hook, preprocess
from rankloom.features.spec import TableSpec
from rankloom.operators.vocabulary import Vocabulary
from rankloom.tasks import create_local_df
from tests.support import collect_sorted_tuples

SAMPLES = [
    (1, "train", "b", "c^a^^c", 1.0),
    (2, "train", "b", None, 3.0),
    (3, "train", "a", "d", float("nan")),
    (4, "train", "", "", None),
    (5, "valid", "new", "new^a", 9.0),
    (6, "test", None, "b^b^b^d", float("inf")),
]
ITEM_FEATURE = {"name": "item", "type": "categorical"}
HISTORY_FEATURE = {"name": "history", "type": "sequence"}
PRICE_FEATURE = {"name": "price", "type": "numeric"}


@pytest.fixture(scope="module")
def samples(spark):
    schema = "id int, split string, item string, history string, price double"
    return create_local_df(spark, SAMPLES, schema)


def make_table_spec(*columns, hooks=None):
    return TableSpec.from_config({"feature_cols": columns, "row_key": "id"}, hooks)


def encoded(samples, column_name, *columns, hooks=None):
    encoded_df = Encoder.fit(samples, make_table_spec(*columns, hooks=hooks)).transform(
        samples
    )
    return [
        value
        for _, value in collect_sorted_tuples(encoded_df.select("id", column_name))
    ]


def test_missing_category_maps_to_oov_and_missing_sequence_element_to_padding(
    samples, either_plan
):
    shared_feature = HISTORY_FEATURE | {
        "share_embedding": "item",
        "max_len": 3,
        "padding": "pre",
    }
    encoded_df = Encoder.fit(
        samples, make_table_spec(shared_feature, ITEM_FEATURE)
    ).transform(samples)
    assert collect_sorted_tuples(encoded_df.select("id", "item", "history")) == [
        (1, 1, [2, 0, 3]),
        (2, 1, [0, 0, 0]),
        (3, 2, [0, 0, 4]),
        (4, 5, [0, 0, 0]),
        (5, 5, [0, 5, 2]),
        (6, 5, [1, 1, 4]),
    ]


def test_fill_na_token_is_excluded_from_vocabulary(samples):
    assert encoded(samples, "item", ITEM_FEATURE | {"fill_na": "b"}) == [
        3,
        3,
        2,
        1,
        3,
        3,
    ]


def test_max_features_is_applied_before_dropping_missing_tokens(samples):
    vocabulary = Encoder.fit(
        samples, make_table_spec(HISTORY_FEATURE | {"max_features": 2})
    ).vocabulary
    assert collect_sorted_tuples(vocabulary.entries.select("idx", "token")) == [
        (1, "c")
    ]


def test_values_are_oov_or_unscaled_without_train_rows(samples):
    holdout_df = samples.where("split != 'train'")
    spec = make_table_spec(
        ITEM_FEATURE, HISTORY_FEATURE, PRICE_FEATURE | {"normalizer": "StandardScaler"}
    )
    assert collect_sorted_tuples(
        Encoder.fit(holdout_df, spec).transform(holdout_df)
    ) == [
        (5, "valid", 1, [], 9.0),
        (6, "test", 1, [], math.inf),
    ]


def test_scalers_are_fitted_on_finite_train_values(samples):
    scaled = encoded(samples, "price", PRICE_FEATURE | {"normalizer": "MinMaxScaler"})
    np.testing.assert_allclose(scaled, [1 / 3, 1, math.nan, 0, 3, math.inf])


def test_quantile_boundaries_are_interpolated(samples, either_plan):
    options = {
        "dtype": "float",
        "category_processor": "quantile_bucket",
        "num_buckets": 4,
    }
    encoder = Encoder.fit(
        samples, make_table_spec(PRICE_FEATURE | {"type": "categorical", **options})
    )
    assert encoder.boundaries == {"price": [0.5, 1.0, 2.0]}
    assert [row[-1] for row in collect_sorted_tuples(encoder.transform(samples))] == [
        2,
        3,
        None,
        0,
        3,
        3,
    ]


def test_supports_custom_normalizer_hook(samples):
    hooks = {"capped": array_hook(np.vectorize(lambda x: x if x < 2 else 2.0))}
    capped = encoded(
        samples, "price", PRICE_FEATURE | {"normalizer": "capped"}, hooks=hooks
    )
    assert capped == [1, 2, 2, 0, 2, 2]


def test_derived_column_uses_filled_values_of_later_columns(samples):
    derived_feature = {
        "name": "both",
        "type": "categorical",
        "preprocess": "joined(item, history)",
    }
    source_features = [
        ITEM_FEATURE | {"fill_na": "?", "active": False},
        HISTORY_FEATURE | {"active": False},
    ]
    spec = make_table_spec(
        derived_feature,
        *source_features,
        hooks={"joined": lambda a, b: concat(a, lit("|"), b)}
    )
    derived_df = preprocess(samples.where("id IN (2, 6)"), spec)
    assert collect_sorted_tuples(derived_df) == [
        (2, "train", "b|"),
        (6, "test", "?|b^b^b^d"),
    ]


def test_warns_on_non_numeric_ids_when_remap_is_disabled(spark, caplog):
    df = create_local_df(
        spark, [(1, "007"), (2, "n/a"), (3, "2")], "id int, item string"
    )
    with caplog.at_level(logging.WARNING):
        assert encoded(df, "item", ITEM_FEATURE | {"remap": False}) == [7, 8, 2]
    assert "n/a" in caplog.text


def test_saved_encoder_round_trips_and_validates_dataset_id(samples, folder):
    spec = make_table_spec(
        ITEM_FEATURE, HISTORY_FEATURE, PRICE_FEATURE | {"normalizer": "StandardScaler"}
    )
    fitted = Encoder.fit(samples, spec, "shop")
    non_nan_df = samples.where("id != 3")
    with pytest.raises(FileNotFoundError):
        Encoder.load(folder / "state", "shop")
    fitted.save(folder / "state")

    reloaded = Encoder.load(folder / "state", "shop")
    assert collect_sorted_tuples(
        reloaded.transform(non_nan_df)
    ) == collect_sorted_tuples(fitted.transform(non_nan_df))
    feature_map_json = (folder / "state" / "feature_map.json").read_json()
    assert FeatureMap.from_json(feature_map_json) == fitted.feature_map
    assert [
        feature_map_json[key]
        for key in ("num_fields", "total_features", "input_length")
    ] == [3, 10, 6]
    with pytest.raises(ValueError, match="belongs to 'shop'"):
        Encoder.load(folder / "state", "other")


def test_saved_vocabulary_is_readable_per_feature_partition(spark, samples, folder):
    vocabulary = Encoder.fit(
        samples, make_table_spec(ITEM_FEATURE, HISTORY_FEATURE)
    ).vocabulary
    vocabulary.save(folder, by_feature=True)
    item_vocab_df = spark.read.parquet(str(folder / "tokens" / "feature=item")).select(
        "idx", "token"
    )
    assert collect_sorted_tuples(item_vocab_df) == [
        (0, "__PAD__"),
        (1, "b"),
        (2, "a"),
        (3, "__OOV__"),
    ]
    assert Vocabulary.load(folder).extents == vocabulary.extents


def test_new_pretrained_keys_are_appended_after_oov_and_invalid_rows_are_reported(
    spark, samples, folder
):
    vectors = [
        ("new", [1.0, 1.0]),
        ("a", [2.0, 2.0]),
        ("", [3.0, 3.0]),
        ("short", [4.0]),
    ]
    vectors.append(("new", [5.0, 5.0]))
    vectors_df = create_local_df(spark, vectors, "key string, value array<float>")
    vectors_df.coalesce(1).write.parquet(str(folder / "vectors"))
    spec = make_table_spec(
        ITEM_FEATURE | {"pretrained_emb": str(folder / "vectors"), "pretrain_dim": 2}
    )
    encoder = Encoder.fit(samples, spec).save(folder / "state")

    assert collect_sorted_tuples(
        encoder.pretrained["item"].matrix(encoder.vocabulary.table)
    ) == [
        (0, "__PAD__", [0, 0], False),
        (1, "b", [0, 0], False),
        (2, "a", [2, 2], True),
        (3, "__OOV__", [0, 0], False),
        (4, "new", [5, 5], True),
    ]
    rejected_df = spark.read.parquet(
        str(folder / "state" / "pretrained" / "item" / "rejected")
    )
    assert collect_sorted_tuples(rejected_df) == [
        (3, "", "missing key"),
        (4, "short", "wrong dimension"),
    ]


@pytest.mark.parametrize(
    ("column", "complaint"),
    [
        (PRICE_FEATURE | {"type": "ordinal"}, "unknown type"),
        (PRICE_FEATURE | {"normalizer": "RobustScaler"}, "unknown normalizer"),
        (HISTORY_FEATURE | {"share_embedding": "brand"}, "unknown sharing target"),
        (HISTORY_FEATURE | {"padding": "middle"}, "unknown padding"),
        (HISTORY_FEATURE | {"maxlen": 5}, "unknown options"),
        (ITEM_FEATURE, "declared twice"),
    ],
)
def test_rejects_invalid_column_specs(column, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_table_spec(ITEM_FEATURE, column)


@pytest.mark.parametrize(
    ("derivation", "complaint"),
    [
        ("guess(item)", "unknown preprocess function"),
        ("copy_from(colour)", "no column 'colour'"),
    ],
)
def test_rejects_invalid_preprocess_expressions(samples, derivation, complaint):
    with pytest.raises(ValueError, match=complaint):
        preprocess(samples, make_table_spec(ITEM_FEATURE | {"preprocess": derivation}))


def test_feature_map_select_rejects_unknown_features():
    feature_map = FeatureMap("shop", make_table_spec(ITEM_FEATURE).columns, ("label",))
    with pytest.raises(KeyError, match="colour"):
        feature_map.select(["item", "colour"])
    with pytest.raises(KeyError, match="colour"):
        feature_map.select(overrides=[{"name": "colour", "source": "item"}])
