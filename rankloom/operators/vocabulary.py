"""Vocabulary fitting: count the tokens of many columns in one pass and assign them ids.

A vocabulary is a table, never a Python dictionary. Id 0 is padding. Tokens are numbered from 1 by
descending count, with ties in code point order, and the next id is the out-of-vocabulary (OOV) id.
"""

from __future__ import annotations

import logging
import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rankloom.features.spec import SPLIT_COLUMN, SPLITS, FeatureSpec
from rankloom.functions import lists, numbers, sql
from rankloom.operators.lookup import TokenTable
from rankloom.operators.ordering import top_k_per_group, with_row_number
from rankloom.storage import Location, materialize
from rankloom.tasks import create_local_df

log = logging.getLogger(__name__)

# Reserved tokens for the padding id and the OOV id.
PAD_TOKEN = "__PAD__"
OOV_TOKEN = "__OOV__"

VOCABULARY_SCHEMA = (
    "feature string, idx bigint, token string, cnt bigint, origin string"
)
VOCABULARY_COLUMNS = ("feature", "idx", "token", "cnt", "origin")
# The uncompressed size of a (feature, token, idx) entry.
ENTRY_BYTES_EXPR = "24L + octet_length(feature) + octet_length(token)"


@dataclass(frozen=True)
class VocabularyStats:
    """A vocabulary's size (largest id plus one), OOV id, and lookup table size in bytes."""

    size: int = 2
    unknown_id: int = 1
    n_bytes: int = 0

    def followed_by(self, other: VocabularyStats) -> VocabularyStats:
        """Return the stats after appending the tokens of another vocabulary."""
        n_new = other.size - 2
        return VocabularyStats(
            self.size + n_new, self.unknown_id + n_new, self.n_bytes + other.n_bytes
        )


@dataclass(frozen=True)
class Vocabulary:
    """The vocabularies of a dataset, each keyed by the name of the feature that owns it.

    `origin` records an entry's source: the first split in which the owner had the token,
    'shared' for a token of a feature that shares the vocabulary, 'pretrained', 'declared', or
    'reserved' for the padding and OOV ids.
    """

    table: DataFrame
    extents: Mapping[str, VocabularyStats]

    @property
    def entries(self) -> DataFrame:
        """The table without the reserved ids."""
        return self.table.where("origin != 'reserved'")

    @cached_property
    def lookup(self) -> TokenTable:
        entries = self.entries.select("feature", "token", "idx")
        return TokenTable(
            entries, {name: stats.n_bytes for name, stats in self.extents.items()}
        )

    def save(self, folder: Location, by_feature: bool = False) -> None:
        """Write the table and its stats; `by_feature` partitions the table by feature."""
        writer = (
            self.table.write.partitionBy("feature") if by_feature else self.table.write
        )
        writer.parquet(str(folder / "tokens"))
        (folder / "extents.json").write_json(
            {name: asdict(stats) for name, stats in self.extents.items()}
        )

    @classmethod
    def load(cls, folder: Location) -> Vocabulary:
        table = (
            folder.spark.read.schema(VOCABULARY_SCHEMA)
            .parquet(str(folder / "tokens"))
            .select(*VOCABULARY_COLUMNS)
        )
        stats_by_feature = (folder / "extents.json").read_json()
        return cls(
            table,
            {
                name: VocabularyStats(**stats)
                for name, stats in stats_by_feature.items()
            },
        )


def token_text(feature: FeatureSpec) -> str:
    """Return a SQL expression for the feature as a string, lowercased if configured."""
    text = f"cast({sql.quote(feature.name)} AS string)"
    return f"lower({text})" if feature.lower else text


def token_list_expr(feature: FeatureSpec) -> str:
    if feature.type == "sequence":
        return lists.split_tokens(token_text(feature), feature.splitter)
    return f"array({token_text(feature)})"


def count_stacked_tokens(
    tokens: DataFrame, names: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate (slot, token) rows into (feature, token, cnt), where `slot` indexes `names`.

    Map-side partial aggregation means that a hot token shuffles only one row per task.
    """
    counts = sql.aggregate(tokens, [*group_by, "slot", "token"], "count(*) AS cnt")
    return counts.selectExpr(
        *group_by, f"{sql.literal(list(names))}[slot] AS feature", "token", "cnt"
    )


def count_tokens(
    df: DataFrame, features: Sequence[FeatureSpec], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return (feature, token, cnt) over the untruncated values of any number of features, using
    one scan and one shuffle."""
    tokens = sql.stack(df, map(token_text, features), "token", group_by)
    splitters = {
        slot: f.splitter for slot, f in enumerate(features) if f.type == "sequence"
    }
    if splitters:
        split_exprs = {
            slot: lists.split_tokens("token", splitter)
            for slot, splitter in splitters.items()
        }
        tokens_expr = sql.case("slot", split_exprs, "array(token)")
        tokens = tokens.selectExpr(
            *group_by, "slot", f"explode({tokens_expr}) AS token"
        )
    return count_stacked_tokens(
        tokens, [feature.name for feature in features], group_by
    )


def fit_vocabulary(
    df: DataFrame,
    features: Sequence[FeatureSpec],
    pretrained_keys: Mapping[str, DataFrame] | None = None,
) -> Vocabulary:
    """Fit vocabularies on the train rows of a preprocessed table with a split column.

    Tokens found only in a sharing feature are numbered after the owner's. A meta feature
    identifies groups and is not a model input, so its vocabulary also includes the tokens first
    seen in valid, then in test. `pretrained_keys` holds (token, first_row) per owner; keys not
    seen in the data are numbered after the OOV id.
    """
    candidates = _build_token_candidates(
        _count_eligible_tokens(df, features), features, pretrained_keys or {}
    )
    owners = [f for f in features if not f.share_embedding]
    return _assign_token_ids(
        candidates, [f.name for f in owners], [f.name for f in owners if not f.remap]
    )


def vocabulary_from_counts(counts: DataFrame, names: Sequence[str]) -> Vocabulary:
    """Assign an id to every row of a (feature, token, cnt) table."""
    candidates = counts.selectExpr(
        "*", "1 AS tier", "-cnt AS place", "'train' AS origin"
    )
    return _assign_token_ids(candidates, names, [])


def sweep_min_counts(
    df: DataFrame, features: Sequence[FeatureSpec], min_counts: Sequence[int]
) -> DataFrame:
    """Return the vocabulary size and each split's OOV occurrences, per feature and `min_count`.
    Tokens are counted once for all `min_counts`."""
    counts = count_tokens(df, features, [SPLIT_COLUMN])
    per_split = [
        f"sum(if({SPLIT_COLUMN} = '{split}', cnt, 0)) AS {split}" for split in SPLITS
    ]
    tokens = sql.aggregate(counts, ["feature", "token"], *per_split)
    is_not_missing = (
        f"token != {_feature_option_expr(features, lambda f: f.missing_token)}"
    )
    in_vocab = f"coalesce({is_not_missing} AND train >= min_count, false)"
    return sql.aggregate(
        tokens.selectExpr("*", f"explode({sql.literal(min_counts)}) AS min_count"),
        ["feature", "min_count"],
        f"count_if({in_vocab}) + 2 AS vocab_size",
        *(f"sum(if({in_vocab}, 0, {split})) AS {split}_unknown" for split in SPLITS),
    )


def build_declared_vocabulary(
    spark: SparkSession, features: Sequence[FeatureSpec]
) -> Vocabulary:
    """Build identity vocabularies for already encoded columns, using the last id as the OOV id."""
    owners = [feature for feature in features if not feature.share_embedding]
    if undeclared := [feature.name for feature in owners if not feature.vocab_size]:
        raise ValueError(f"already encoded features need a vocab_size: {undeclared}")
    tables = [
        spark.range(f.vocab_size).selectExpr(
            sql.literal(f.name),
            "id",
            f"if(id = {f.vocab_size - 1}, '{OOV_TOKEN}', string(id))",
            "0L",
            f"if(id = {f.vocab_size - 1}, 'reserved', 'declared')",
        )
        for f in owners
    ]
    stats_by_feature = {
        f.name: VocabularyStats(
            f.vocab_size, f.vocab_size - 1, f.vocab_size * (44 + len(f.name.encode()))
        )
        for f in owners
    }
    return Vocabulary(
        reduce(DataFrame.union, tables, create_local_df(spark, [], VOCABULARY_SCHEMA)),
        stats_by_feature,
    )


def build_reserved_entries(
    spark: SparkSession, unknown_ids: Mapping[str, int]
) -> DataFrame:
    """Build the padding and OOV entries of each vocabulary."""
    entries = [
        (name, idx, token, 0, "reserved")
        for name, unknown_id in unknown_ids.items()
        for idx, token in ((0, PAD_TOKEN), (unknown_id, OOV_TOKEN))
    ]
    return create_local_df(spark, entries, VOCABULARY_SCHEMA).coalesce(1)


def _feature_option_expr(
    features: Sequence[FeatureSpec], get_option: Callable[[FeatureSpec], Any]
) -> str:
    """Return a SQL expression that maps the `feature` column to that feature's option value."""
    values = {feature.name: sql.literal(get_option(feature)) for feature in features}
    return sql.case("feature", values, statistics.mode(values.values()))


def _count_eligible_tokens(df: DataFrame, features: Sequence[FeatureSpec]) -> DataFrame:
    """Return (split, feature, token, cnt) for the tokens that pass their feature's filters."""
    meta = [f for f in features if f.type == "meta"]
    capped = [f for f in features if f.max_features and f not in meta]
    uncapped = [f for f in features if f not in meta and f not in capped]

    train_df = df.where(f"{SPLIT_COLUMN} = 'train'")
    train_counts = [count_tokens(train_df, uncapped)] if uncapped else []
    if capped:
        train_counts.append(_apply_max_features(count_tokens(train_df, capped), capped))
    counts = [
        part.selectExpr(f"'train' AS {SPLIT_COLUMN}", "*") for part in train_counts
    ]
    if meta:
        counts.append(count_tokens(df, meta, [SPLIT_COLUMN]))

    min_count = _feature_option_expr(
        features, lambda f: 1 if f in meta else f.min_categr_count
    )
    missing_token = _feature_option_expr(features, lambda f: f.missing_token)
    return reduce(DataFrame.union, counts).where(
        f"cnt >= {min_count} AND token != {missing_token}"
    )


def _apply_max_features(
    counts: DataFrame, features: Sequence[FeatureSpec]
) -> DataFrame:
    """Keep each feature's `max_features` most frequent tokens.

    This runs before the other filters, so missing or rare tokens can count towards the limit.
    """
    k = max(feature.max_features for feature in features)
    top = top_k_per_group(counts, ["feature"], ["-cnt", "token"], k, "place")
    return top.where(
        f"place <= {_feature_option_expr(features, lambda f: f.max_features)}"
    ).drop("place")


def _build_token_candidates(
    counts: DataFrame,
    features: Sequence[FeatureSpec],
    pretrained_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per owner and token, with its priority `tier` and in-tier sort key `place`.

    The tiers are, in order, the owner's splits, each sharing feature, and the pretrained keys.
    A token that appears in several tiers is deduplicated to the first.
    """
    sharing_features = [feature.name for feature in features if feature.share_embedding]
    sharing_index = sql.case(
        "feature", {name: str(i) for i, name in enumerate(sharing_features, 1)}, "0"
    )
    candidates = counts.selectExpr(
        f"coalesce({_feature_option_expr(features, lambda f: f.share_embedding)}, feature) AS feature",
        "token",
        f"int({sharing_index} + array_position({sql.literal(SPLITS)}, {SPLIT_COLUMN})) AS tier",
        "-cnt AS place",
        "cnt",
        f"if({sharing_index} > 0, 'shared', {SPLIT_COLUMN}) AS origin",
    )
    last_tier = str(len(SPLITS) + len(sharing_features) + 1)
    for owner, keys in pretrained_keys.items():
        values = (
            sql.literal(owner),
            "token",
            last_tier,
            "first_row",
            "0L",
            "'pretrained'",
        )
        candidates = candidates.union(keys.selectExpr(*values))
    if not (
        sharing_features or pretrained_keys or any(f.type == "meta" for f in features)
    ):
        return candidates
    is_first = "tier = min(tier) OVER (PARTITION BY token, feature) AS is_first"
    return candidates.selectExpr("*", is_first).where("is_first").drop("is_first")


def _assign_token_ids(
    candidates: DataFrame, names: Sequence[str], identity_features: Sequence[str]
) -> Vocabulary:
    """Assign ids in (tier, place, token) order. `identity_features` use the token as the id."""
    candidates = materialize(candidates)
    is_identity = sql.is_in("feature", identity_features)
    parsed_id = (
        f"if({is_identity}, {numbers.parse_integer('token', signed=False)}, NULL)"
    )
    summary = sql.aggregate(
        candidates,
        ["feature"],
        "count(*) AS n_tokens",
        "count_if(origin = 'pretrained') AS n_pretrained",
        f"count({parsed_id}) AS n_integers",
        f"coalesce(max({parsed_id}), 0) AS largest",
        f"sum({ENTRY_BYTES_EXPR}) AS n_bytes",
    ).collect()

    stats_by_feature = dict.fromkeys(names, VocabularyStats())
    for row in summary:
        last_id = row.largest if row.feature in identity_features else row.n_tokens
        stats_by_feature[row.feature] = VocabularyStats(
            last_id + 2, last_id - row.n_pretrained + 1, row.n_bytes
        )
        if row.feature in identity_features and row.n_integers < row.n_tokens:
            unparsed = candidates.where(f"{parsed_id} IS NULL")
            _warn_non_integer_tokens(
                unparsed, row.feature, row.n_tokens - row.n_integers
            )

    unknown_ids = {name: stats.unknown_id for name, stats in stats_by_feature.items()}
    tables = [build_reserved_entries(candidates.sparkSession, unknown_ids)]
    if identity_features:
        tables.append(
            candidates.selectExpr("*", f"{parsed_id} AS idx").where("idx IS NOT NULL")
        )
    if len(identity_features) < len(names):
        n_rows = sum(
            row.n_tokens for row in summary if row.feature not in identity_features
        )
        remapped = candidates.where(f"NOT {is_identity}")
        ranked = with_row_number(
            remapped, ["feature"], ["tier", "place", "token"], "rank", n_rows
        )
        tables.append(
            ranked.selectExpr("*", "rank + int(origin = 'pretrained') AS idx")
        )
    return Vocabulary(
        reduce(DataFrame.union, [t.select(*VOCABULARY_COLUMNS) for t in tables]),
        stats_by_feature,
    )


def _warn_non_integer_tokens(unparsed: DataFrame, feature: str, n_tokens: int) -> None:
    tokens = unparsed.where(f"feature = {sql.literal(feature)}").orderBy(
        "place", "token"
    )
    most_common = [row.token for row in tokens.take(5)]
    log.warning(
        "%s: %d train tokens are not integers and count as unknown, such as %s",
        feature,
        n_tokens,
        most_common,
    )
