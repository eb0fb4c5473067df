"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from rankloom.queries.tables import CATEGORICALS, NUMERICALS


def list_expr(template: str, names: Iterable) -> str:
    """Build a SQL list by substituting each name for `{0}` in the template."""
    return f"[{', '.join(template.format(name) for name in names)}]"


def last(array: str, n: int | str) -> str:
    return f"coalesce(list_slice({array}, greatest(1, len({array}) - {n} + 1), len({array})), [])"


def repeat_expr(value: str, n: int | str) -> str:
    return f"[{value} FOR filler IN range({n})]"


def finite_or_zero(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN {x} ELSE 0 END"


def with_reserved_entries(vocab_table: str, features: str, fill_value: str) -> str:
    """Add padding and OOV entries to a (feature, idx, token, ...) vocabulary for each feature in
    the SQL list `features`, using `fill_value` for their last column."""
    return f"""
    SELECT * FROM {vocab_table}
    UNION ALL SELECT name, 0, '__PAD__', {fill_value} FROM unnest({features}) f(name)
    UNION ALL SELECT name, (SELECT count(*) + 1 FROM {vocab_table} WHERE feature = name), '__OOV__',
        {fill_value} FROM unnest({features}) f(name)"""


def ranked_tokens_query(occurrences_query: str, min_count: int = 1) -> str:
    """Rank (feature, token) occurrences by frequency into (feature, idx, token, cnt) rows."""
    return f"""
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, token) AS idx,
        token, count(*) AS cnt
    FROM ({occurrences_query}) WHERE token <> '' GROUP BY feature, token HAVING count(*) >= {min_count}"""


def shared_tokens_query(vocab_table: str, vocab_owners: dict[str, str]) -> str:
    """Merge each feature's vocabulary into its owner's, as (feature, idx, token, origin) rows."""
    cases = " ".join(
        f"WHEN '{feature}' THEN '{owner}'" for feature, owner in vocab_owners.items()
    )
    return f"""
    SELECT owner AS feature, row_number() OVER (PARTITION BY owner ORDER BY shares, idx) AS idx,
        token, CASE WHEN shares THEN 'history' ELSE 'owner' END AS origin
    FROM (SELECT *, CASE feature {cases} ELSE feature END AS owner, owner <> feature AS shares
          FROM {vocab_table}
          QUALIFY row_number() OVER (PARTITION BY owner, token ORDER BY shares) = 1)"""


def categorical_cells_query(source_table: str, key_cols: str) -> str:
    """Unpivot the categorical columns into rows of keys, field index `n`, `feature` and `token`."""
    return f"""
    SELECT {key_cols}, unnest(range(1, 17)) AS n, unnest({CATEGORICALS}) AS feature,
        unnest({list_expr("{0}", CATEGORICALS)}) AS token FROM {source_table}"""


# One row per sample and numerical feature, with nulls replaced by 0.
NUMERICAL_CELLS = f"""
SELECT sample_id, split, unnest(range(1, 64)) AS n, unnest({NUMERICALS}) AS feature,
    unnest({list_expr("coalesce({0}, 0)", NUMERICALS)}) AS x FROM task_samples"""

# These aggregates expect a label `y`, a probability `p` and `mid`, the score's tie-averaged rank.
LOG_LOSS = """avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7))
    + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))))"""
AUC = "(sum(y * mid) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"


def mid_rank_expr(partition_by: str, score_col: str = "p") -> str:
    return f"""rank() OVER (PARTITION BY {partition_by} ORDER BY {score_col})
        + (count(*) OVER (PARTITION BY {partition_by}, {score_col}) - 1) / 2 AS mid"""


def sequence_cells_query(
    categorical_cols: Iterable[str], history_cols: Iterable[str]
) -> str:
    """Explode the given `seq_samples` columns into one row per token, with its position `pos`."""
    token_exprs = {name: f"[coalesce({name}, '')]" for name in categorical_cols}
    token_exprs |= {
        name: f"string_split(coalesce({name}, ''), '^')" for name in history_cols
    }
    return " UNION ALL ".join(
        f"""SELECT sample_id, split, '{name}' AS feature, {name in history_cols} AS in_list,
            unnest({expr}) AS token, generate_subscripts({expr}, 1) AS pos FROM seq_samples"""
        for name, expr in token_exprs.items()
    )


def encoded_cells_query(
    key_col: str, vocab_owners: dict[str, str] | None = None
) -> str:
    """Encode the tokens in `cells` using `vocab`, returning an `ids` list per key and feature."""
    cases = " ".join(
        f"WHEN '{feature}' THEN '{owner}'"
        for feature, owner in (vocab_owners or {}).items()
    )
    owner_expr = f"CASE c.feature {cases} ELSE c.feature END" if cases else "c.feature"
    return f"""
    SELECT {key_col}, c.feature, list(CASE WHEN in_list AND c.token = '' THEN 0
        ELSE coalesce(v.idx, sizes.n + 1, 1) END ORDER BY pos) AS ids
    FROM (SELECT *, {owner_expr} AS owner FROM cells c) c
    LEFT JOIN vocab v ON v.feature = owner AND v.token = c.token
    LEFT JOIN (SELECT feature, max(idx) AS n FROM vocab GROUP BY 1) sizes ON sizes.feature = owner
    GROUP BY ALL"""


def feature_ids_expr(feature: str) -> str:
    """Look up a sample's ID list in `encoded`; the outer query must select from `seq_samples s`."""
    return f"(SELECT ids FROM encoded e WHERE e.sample_id = s.sample_id AND feature = '{feature}')"


def left_pad_expr(array: str, width: int | str, fill_value: str = "0::BIGINT") -> str:
    return f"list_reverse(list_resize(list_reverse({array}), {width}, {fill_value}))"
