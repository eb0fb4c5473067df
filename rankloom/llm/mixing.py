"""Resample a corpus to target mixture weights, with soft assignment of documents to domains.

Each document gets a nonnegative sampling rate r, so the expected token count of group g is
sum(r * tokens * membership in g). The rates minimise the squared residuals between these counts and
their targets, each divided by the group's available tokens. The solver is a spectral projected
gradient method with exact line search (Birgin, Martinez and Raydan, 2000). Each iteration is one
Spark aggregation that returns a row per group. The rates are never collected to the driver, and
the executors run only Spark SQL expressions.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    octet_length,
    pmod,
    sequence,
    struct,
    transform_keys,
    when,
    xxhash64,
)

from rankloom.llm.domains import UNKNOWN, DomainClassifier
from rankloom.llm.support import (
    Workspace,
    broadcast_if_small,
    with_columns_evaluated_once,
    store,
)

log = logging.getLogger(__name__)

MAX_GROUPS = 10_000
# Maximum number of solver steps to replay before the rates are checkpointed.
CHECKPOINT_INTERVAL = 10

# Weights by group name, or a function that computes them from each group's token count.
Weights = Mapping[str, float] | Callable[[Mapping[str, float]], Mapping[str, float]]


def temperature_weights(exponent: float) -> Weights:
    """Weight groups by token count to the power `exponent`: 1 is proportional, 0 is uniform."""
    return lambda token_counts: {
        name: n_tokens**exponent for name, n_tokens in token_counts.items()
    }


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights for domains, and optionally sources, within a budget of `budget` tokens.

    Groups without a weight get none of the budget, and weights for groups with no tokens are
    ignored. The budget defaults to the corpus size. Rates are unbounded unless `max_rate` is set.
    Infeasible targets are approximated as closely as possible. The solver stops when the relative
    error is below `tolerance` or stops decreasing.
    """

    domains: Weights
    sources: Weights | None = None
    budget: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-3
    seed: int = 0


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Compute a sampling plan for (doc_id, text, source) rows.

    Returns (doc_id, source, n_tokens, posteriors, rate, n_copies). `n_copies` is the rate,
    stochastically rounded using a hash of the ID so that its expected value equals the rate.

    Rows with the same ID (even null) and source are treated as one document with their combined
    tokens. A null source becomes `unknown`. A text that is null or has no words gets a rate of 0.
    Extra input columns are ignored.
    """
    texts = docs.select("doc_id", _source_or_unknown(docs).alias("source"), "text")
    facets = {"domain": (col("posteriors"), config.domains)}
    if config.sources is not None:
        facets["source"] = create_map("source", lit(1.0)), config.sources
    with Workspace(docs.sparkSession, "mixture") as workspace:
        memberships = workspace.store(classifier.predict(texts, ["doc_id", "source"]))
        rates_df = fit_sampling_rates(memberships, facets, config, workspace)
        uniform_draw = pmod(xxhash64("doc_id", lit(config.seed)), 2**32) / 2**32
        n_copies = floor(col("rate") + uniform_draw).cast("int").alias("n_copies")
        return store(
            rates_df.select(*memberships.columns, "rate", n_copies), "mixture-plan"
        )


def resample_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Repeat each row of `docs`, unchanged, `n_copies` times as computed by `plan_mixture`."""
    sampled = plan_mixture(docs, classifier, config).where("n_copies > 0")
    plan = broadcast_if_small(
        sampled.select("doc_id", "source", "n_copies"), octet_length("source") + 64
    )
    keyed_df = docs.select(
        "doc_id", _source_or_unknown(docs).alias("source"), struct("*").alias("row")
    )
    join_condition = keyed_df["doc_id"].eqNullSafe(plan["doc_id"]) & (
        keyed_df["source"] == plan["source"]
    )
    # Rare documents can be heavily upsampled, so avoid building an array of row copies.
    copy_index = explode(sequence(lit(1), "n_copies"))
    return keyed_df.join(plan, join_condition).select("row", copy_index).select("row.*")


def _source_or_unknown(docs: DataFrame) -> Column:
    return coalesce(docs["source"], lit(UNKNOWN))


def fit_sampling_rates(
    memberships: DataFrame,
    facets: Mapping[str, tuple[Column, Weights]],
    config: MixtureConfig,
    workspace: Workspace,
) -> DataFrame:
    """Add a fitted `rate` to a materialised DataFrame with `n_tokens`, starting from uniform rates.

    Each facet allocates the full budget. It consists of a map column of memberships that sum to
    one, and the target weights.
    """
    df, token_counts, targets = _index_groups(memberships, facets, config.budget)
    if not token_counts:
        return memberships.withColumn("rate", lit(0.0))
    initial_rate = min(sum(targets) / sum(token_counts), config.max_rate)
    df = workspace.store(
        df.withColumn("rate", when(col("n_tokens") > 0, initial_rate).otherwise(0.0))
    )
    residuals = [
        initial_rate * count - target for count, target in zip(token_counts, targets)
    ]

    def weighted_dot(xs: Sequence[float], ys: Sequence[float]) -> float:
        return sum(x * y / count for x, y, count in zip(xs, ys, token_counts))

    steps, step_size, errors = [], 1 / len(facets), []
    while True:
        errors.append(
            math.sqrt(
                weighted_dot(residuals, residuals) / weighted_dot(targets, targets)
            )
        )
        stalled = len(errors) > 3 and errors[-4] - errors[-1] < config.tolerance / 10
        if errors[-1] <= config.tolerance or stalled:
            break
        if len(steps) == CHECKPOINT_INTERVAL:
            df = workspace.store(_apply_steps(df, steps, config.max_rate))
            steps = []
        scaled_residuals = [
            step_size * residual / count
            for residual, count in zip(residuals, token_counts)
        ]
        deltas, squared_norm = _evaluate_step(
            _apply_steps(df, steps, config.max_rate), scaled_residuals, config.max_rate
        )
        curvature = weighted_dot(deltas, deltas)
        if not curvature:
            break
        step_fraction = min(1.0, max(0.0, -weighted_dot(residuals, deltas) / curvature))
        steps.append({"pulls": scaled_residuals, "taken": step_fraction})
        residuals = [
            residual + step_fraction * delta
            for residual, delta in zip(residuals, deltas)
        ]
        step_size = squared_norm / len(facets) / curvature
    if errors[-1] > config.tolerance:
        log.warning(
            "the targets are out of reach and are missed by %.2f%%", 100 * errors[-1]
        )
    return _apply_steps(df, steps, config.max_rate).drop("groups")


def _index_groups(
    memberships: DataFrame,
    facets: Mapping[str, tuple[Column, Weights]],
    budget: float | None,
) -> tuple[DataFrame, list[float], list[float]]:
    """Index the groups that have tokens and add `groups`, a map from group index to membership.

    Returns the DataFrame along with the available and target token counts of each group.
    """

    def prefix_keys(facet: str) -> Column:
        return transform_keys(
            facets[facet][0], lambda key, _: concat(lit(f"{facet}:"), key)
        )

    membership_map = map_concat(*map(prefix_keys, facets))
    grouped = memberships.select("n_tokens", explode(membership_map)).groupBy("key")
    totals = grouped.agg(F.sum(col("n_tokens") * col("value")).alias("supply"))
    token_counts = dict(
        sorted(totals.where("supply > 1e-6").limit(MAX_GROUPS + 1).collect())
    )
    if len(token_counts) > MAX_GROUPS:
        raise ValueError(f"there are more than {MAX_GROUPS} domains and sources")
    targets = {}
    for facet, (_, weights) in facets.items():
        facet_counts = {
            k.partition(":")[2]: n
            for k, n in token_counts.items()
            if k.partition(":")[0] == facet
        }
        weights = weights(facet_counts) if callable(weights) else weights
        total_weight = sum(weights.get(name, 0) for name in facet_counts)
        if facet_counts and (total_weight <= 0 or min(weights.values()) < 0):
            raise ValueError(
                f"{facet} weights must not be negative, and one must be supplied"
            )
        for name in facet_counts:
            share = weights.get(name, 0) / total_weight
            targets[f"{facet}:{name}"] = share * (budget or sum(facet_counts.values()))
    group_indices = _json_literal(
        {key: i for i, key in enumerate(token_counts)}, "map<string, int>"
    )
    nonempty_groups = map_filter(
        membership_map, lambda key, _: map_contains_key(group_indices, key)
    )
    groups = transform_keys(nonempty_groups, lambda key, _: group_indices[key])
    return (
        memberships.withColumn("groups", groups),
        [*token_counts.values()],
        [targets[k] for k in token_counts],
    )


def _json_literal(value, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _projected_direction(
    rate: Column, scaled_residuals: Column, max_rate: float
) -> Column:
    """Return the change in rate after a gradient step projected onto the feasible range."""
    gradient = aggregate(
        map_entries("groups"),
        lit(0.0),
        lambda acc, g: acc + g["value"] * scaled_residuals[g["key"]],
    )
    upper_bound = when(col("n_tokens") > 0, max_rate).otherwise(0.0)
    return least(greatest(rate - gradient, lit(0.0)), upper_bound) - rate


def _apply_steps(df: DataFrame, steps: list[dict], max_rate: float) -> DataFrame:
    rate = aggregate(
        _json_literal(steps, "array<struct<pulls: array<double>, taken: double>>"),
        col("rate"),
        lambda rate, step: rate
        + step["taken"] * _projected_direction(rate, step["pulls"], max_rate),
    )
    return df.withColumn("rate", rate)


def _evaluate_step(
    df: DataFrame, scaled_residuals: list[float], max_rate: float
) -> tuple[list[float], float]:
    """Return a full step's token delta per group and its squared norm summed over all facets."""
    direction = _projected_direction(
        col("rate"), _json_literal(scaled_residuals, "array<double>"), max_rate
    )
    exploded = with_columns_evaluated_once(df, move=direction).select(
        "n_tokens", "move", explode("groups")
    )
    delta = col("n_tokens") * col("value") * col("move")
    sums = sorted(
        exploded.groupBy("key").agg(F.sum(delta), F.sum(delta * col("move"))).collect()
    )
    return [row[1] for row in sums], sum(row[2] for row in sums)
