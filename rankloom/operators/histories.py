"""Join samples with user histories and item attributes stored in side tables.

A sample has a `user_index`, a target `item_index`, and `seq_len`: the number of leading entries of
the user's `full_item_seq` that were known at sample time. Later entries are never read, since they
would leak future data into training.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from rankloom.functions import lists, sql
from rankloom.functions.ragged import RaggedLayout, table_to_columns, find
from rankloom.operators.lookup import SideTable
from rankloom.tasks import Columns, repartition_small_scan

# Keep input partitions small: a sample is a few bytes on disk but expands to a full history.
SAMPLE_BYTES_PER_TASK = 2**14


def with_history(
    samples: DataFrame,
    users: DataFrame,
    max_len: int,
    extra_sequences: Mapping[str, str] | None = None,
    padding: str = "pre",
) -> DataFrame:
    """Add `history`, the last `max_len` known entries, and `first_pos`, its 1-based start position
    in the user's sequence. With `padding='post'`, take the first entries instead.

    `extra_sequences` maps output names to additional array columns to slice at the same positions.
    """
    sequence_cols = {"history": "full_item_seq", **(extra_sequences or {})}
    side_table = SideTable(
        users.select("user_index", *sequence_cols.values()), ["user_index"]
    )
    joined = side_table.join(repartition_small_scan(samples, SAMPLE_BYTES_PER_TASK))
    known_len = f"least(seq_len, {lists.length('full_item_seq')})"
    first_pos = f"greatest(1, {known_len} - {max_len - 1})" if padding == "pre" else "1"
    slice_exprs = [
        f"{lists.or_empty(f'slice({source}, {first_pos}, least({known_len}, {max_len}))')} AS {name}"
        for name, source in sequence_cols.items()
    ]
    sample_cols = map(sql.quote, samples.columns)
    return joined.selectExpr(*sample_cols, f"{first_pos} AS first_pos", *slice_exprs)


def padded_ids(ids: str, width: int, padding: str = "pre") -> str:
    """Return SQL that left- or right-pads up to `width` ids with 0 and replaces nulls with 0."""
    pad = lists.pad_left if padding == "pre" else lists.pad_right
    return f"transform({pad(ids, width, '0L')}, i -> coalesce(i, 0L))"


def with_item_attributes(
    df: DataFrame,
    ids_col: str,
    width: int,
    items: DataFrame,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Add one array column per attribute, aligned with the ids in `ids_col` (at most `width`).

    Padding, unknown items and null attributes default to 0, or [] for array attributes.
    """
    attributes_df = items.where("item_index != 0").select(
        "item_index", *attributes.values()
    )
    new_fields = [
        StructField(n, ArrayType(attributes_df.schema[c].dataType))
        for n, c in attributes.items()
    ]

    def prepare(item_table: pa.Table) -> tuple[pa.ChunkedArray, Columns]:
        filled = {}
        for name, attribute in attributes.items():
            values = item_table[attribute]
            default = pa.array(
                [[] if pa.types.is_list(values.type) else 0], values.type
            )
            chunks = [*values.fill_null(default[0]).chunks, default]
            filled[name] = pa.chunked_array(chunks).combine_chunks()
        return item_table["item_index"], filled

    def compute(batch: pa.Table, lookup: tuple[pa.ChunkedArray, Columns]) -> Columns:
        (known_ids, filled), (layout, ids) = lookup, RaggedLayout.of(batch[ids_col])
        indices = find(ids, known_ids) % (len(known_ids) + 1)
        return table_to_columns(batch) | {
            name: layout.lists(v.take(indices)) for name, v in filled.items()
        }

    def explode_keys(blocks: DataFrame) -> DataFrame:
        return blocks.selectExpr("_block", f"explode({ids_col}) AS item_index")

    schema = StructType([*df.schema, *new_fields])
    side_table = SideTable(attributes_df, ["item_index"])
    return side_table.map(df, compute, schema, explode_keys, width, prepare=prepare)


def assemble_inputs(
    samples: DataFrame,
    users: DataFrame,
    items: DataFrame,
    max_len: int,
    attributes: Mapping[str, str],
    padding: str = "pre",
) -> DataFrame:
    """Add `item_seq` (the padded history followed by the target), one aligned array per item
    attribute, and `history_mask`. Histories are padded to the largest `seq_len`, up to `max_len`.
    """
    max_seq_len = samples.selectExpr("coalesce(max(seq_len), 0)").collect()[0][0]
    width = min(max_len, max_seq_len)
    sequences_df = with_history(samples, users, max_len, padding=padding).selectExpr(
        *map(sql.quote, samples.columns),
        f"array_append({padded_ids('history', width, padding)}, item_index) AS item_seq",
    )
    enriched_df = with_item_attributes(
        sequences_df, "item_seq", width + 1, items, attributes
    )
    mask = f"transform(slice(item_seq, 1, {width}), i -> i > 0)"
    return enriched_df.selectExpr("*", f"{mask} AS history_mask")


def find_unmatched_samples(
    samples: DataFrame, users: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the samples whose user or target item is missing from its side table."""
    df = keys_df = samples.select(*keys, "user_index", "item_index")
    for table, key, flag in (
        (users, "user_index", "has_user"),
        (items, "item_index", "has_item"),
    ):
        joined = SideTable(table.selectExpr(key, f"true AS {flag}"), [key]).join(
            df, keys_df
        )
        df = sql.with_columns(joined, {flag: f"{flag} IS NOT NULL"})
    return df.where("NOT (has_user AND has_item)")


def mask_recent_actions(
    samples: DataFrame,
    users: DataFrame,
    keys: Sequence[str],
    max_len: int,
    window_ms: int,
) -> DataFrame:
    """Return the padded history and a mask keeping actions at least `window_ms` before `sample_ms`.

    An all-padding history keeps its last position, so that attention has one unmasked position.
    """
    history_df = with_history(samples, users, max_len, {"times": "full_time_seq"})
    is_old_enough = f"get(times, i) <= try_subtract(sample_ms, {window_ms}L)"
    keep_mask = f"transform(history, (item, i) -> coalesce(item != 0 AND {is_old_enough}, false))"
    masked_df = history_df.selectExpr(
        *keys,
        f"{padded_ids('history', max_len)} AS item_seq",
        f"if(exists(history, item -> item != 0), {keep_mask}, array(true)) AS kept",
    )
    return masked_df.selectExpr(
        *keys,
        "item_seq",
        f"{lists.pad_left('kept', max_len, 'false')} AS keep_mask",
        "size(array_remove(kept, false)) AS n_kept",
    )


def build_next_item_examples(
    samples: DataFrame, users: DataFrame, keys: Sequence[str], max_len: int
) -> DataFrame:
    """Emit the true next item (label 1) and its supplied negative (label 0) per history step."""
    history_df = with_history(samples, users, max_len, {"negatives": "neg_item_seq"})
    exploded_df = history_df.selectExpr(
        *keys,
        "first_pos",
        "history",
        "negatives",
        "posexplode(history) AS (i, item_index)",
    )
    steps = exploded_df.selectExpr(
        *keys,
        "first_pos + i AS pos",
        "item_index",
        "get(history, i + 1) AS positive",
        "get(negatives, i + 1) AS negative",
    ).where("item_index != 0 AND positive != 0")
    examples = steps.selectExpr(
        "*", "posexplode(array(negative, positive)) AS (label, next_item)"
    )
    return examples.where("next_item != 0").select(
        *keys, "pos", "label", "item_index", "next_item"
    )
