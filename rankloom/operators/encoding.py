"""Encode tokens as integer ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from rankloom.features.feature_map import width_of
from rankloom.features.spec import FeatureSpec
from rankloom.functions import lists, sql
from rankloom.functions.ragged import (
    ArrowColumn,
    RaggedLayout,
    table_to_columns,
    find,
    from_matrix,
)
from rankloom.operators.lookup import SideTable, by_feature, explode_tokens
from rankloom.operators.vocabulary import Vocabulary, token_list_expr, token_text
from rankloom.tasks import Columns


def encode_tokens(
    df: DataFrame,
    features: Sequence[FeatureSpec],
    vocabulary: Vocabulary,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Encode categorical features as ids and sequence features as arrays of exactly `max_len` ids.

    Joining on a sequence's exploded tokens would shuffle every token to rebuild the arrays, so
    rows with sequences are encoded in place, one batch at a time.
    """
    unknown_ids = {f.name: vocabulary.extents[f.owner].unknown_id for f in features}
    df = sql.with_columns(df, {f.name: token_text(f) for f in features})
    if all(feature.type != "sequence" for feature in features):
        vocab_owners = {feature.name: feature.owner for feature in features}
        encoded_df = vocabulary.lookup.replace(df, vocab_owners, "idx", row_key)
        id_exprs = {
            name: f"coalesce({sql.quote(name)}, {idx}L)"
            for name, idx in unknown_ids.items()
        }
        return sql.with_columns(encoded_df, id_exprs)
    for part in vocabulary.lookup.parts:
        if part_features := [
            feature for feature in features if feature.owner in part.features
        ]:
            df = _encode_in_batches(df, part_features, part.side, unknown_ids, row_key)
    return df


def hash_bucket(feature: FeatureSpec) -> str:
    """Return SQL for a token's hash bucket, which depends only on the column name and the token."""
    hash_expr = f"xxhash64({sql.literal(feature.name)}, {token_text(feature)})"
    return f"pmod({hash_expr}, {feature.num_buckets})"


def declared_ids_expr(feature: FeatureSpec) -> str:
    """Return SQL for a pre-encoded column, mapping null to padding and out-of-range ids to unknown."""
    column = sql.quote(feature.name)
    unknown_id = feature.vocab_size - 1

    def normalise_id(idx: str) -> str:
        return f"bigint(if({idx} < 0, {unknown_id}, least(coalesce({idx}, 0), {unknown_id})))"

    if feature.type == "sequence":
        return f"transform({column}, i -> {normalise_id('i')})"
    return normalise_id(column)


def _encode_in_batches(
    df: DataFrame,
    features: Sequence[FeatureSpec],
    side_table: SideTable,
    unknown_ids: Mapping[str, int],
    row_key: Sequence[str],
) -> DataFrame:
    id_type = LongType()
    encoded_types = {
        f.name: ArrayType(id_type) if f.type == "sequence" else id_type
        for f in features
    }
    schema = StructType(
        [StructField(f.name, encoded_types.get(f.name, f.dataType)) for f in df.schema]
    )

    def encode_batch(batch: pa.Table, vocabularies: dict[str, pa.Table]) -> Columns:
        columns = table_to_columns(batch)
        for f in features:
            columns[f.name] = _encode_column(
                batch[f.name], f, vocabularies[f.owner], unknown_ids[f.name]
            )
        return columns

    def get_lookup_keys(blocks_df: DataFrame) -> DataFrame:
        return explode_tokens(
            blocks_df,
            [(f.owner, _truncated_tokens_expr(f)) for f in features],
            "_block",
        )

    split_by_feature = partial(
        by_feature, features=[feature.owner for feature in features]
    )
    return side_table.map(
        df,
        encode_batch,
        schema,
        get_lookup_keys,
        sum(map(width_of, features)),
        row_key,
        split_by_feature,
    )


def _truncated_tokens_expr(feature: FeatureSpec) -> str:
    if feature.type != "sequence":
        return token_list_expr(feature)
    truncate = lists.last_n if feature.padding == "pre" else lists.first_n
    return sql.let(
        "tokens", token_list_expr(feature), truncate("tokens", feature.max_len)
    )


def _encode_column(
    column: ArrowColumn, feature: FeatureSpec, vocab_table: pa.Table, unknown_id: int
) -> np.ndarray | pa.ListArray:
    ids = np.append(vocab_table["idx"].to_numpy(), unknown_id)
    if feature.type != "sequence":
        return ids[find(column, vocab_table["token"])]
    layout, tokens = RaggedLayout.of(pc.split_pattern(column, feature.splitter))
    flat_ids = ids[find(tokens, vocab_table["token"])]
    flat_ids[pc.equal(tokens, feature.missing_token).to_numpy(zero_copy_only=False)] = 0
    return from_matrix(layout.padded(flat_ids, feature.max_len, feature.padding))
