"""Generate a copy of the standard tables with worst-case data quality issues.

Covers key skew (one key holds a third of the rows), null values and array elements, non-finite
numbers, duplicate rows, and tables split across many files. All of these issues are synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (key column if rows may be duplicated under a new key, columns to skew).
TABLES = {
    "impressions": ("row_id", ["item_id", "event_time"]),
    "seq_samples": ("sample_id", ["user_id", "item_id"]),
    "task_samples": ("sample_id", ["categorical_13", "numerical_1"]),
    "long_samples": ("sample_id", ["user_index", "item_index"]),
    "pretrained_vectors": ("row_id", ["emb_key"]),
    "predictions": (None, ["group_id", "click_pred"]),
    "user_info": (None, []),
    "item_info": (None, ["item_vector"]),
}
UNCHANGED_TABLES = ("csv_lines", "model_weights", "mlp_weights", "hash_planes")
NON_NULLABLE_COLUMNS = "row_id sample_id split feature user_index item_index seq_len exp_id scored_at".split()
NULL_INJECTION_ONLY_COLUMNS = (
    "label click conversion user_vector item_vector emb_value".split()
)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "^",
    "__PAD__",
    "__OOV__",
    "it's",
    "a\\b",
    "${x}",
    "\U0001f600",
    "～",
]
EDGE_CASE_NUMBERS = [float("nan"), float("inf"), float("-inf"), -0.5, -0.0]
N_FILES = 10


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in UNCHANGED_TABLES:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    for name, (key_column, skewed_columns) in TABLES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for column in skewed_columns:
            hot_value = next(row[column] for row in reversed(rows) if row[column])
            for row in rng.sample(rows[1:], len(rows) // 3):
                row[column] = hot_value
        for row in rows[1:]:
            row.update(
                {
                    column: _inject_edge_case(column, value, rng)
                    for column, value in row.items()
                }
            )
        if key_column:
            rows += [row | {key_column: row[key_column] + 2**50} for row in rows[::9]]
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(N_FILES):
            part_table = edge_case_table.take(list(range(part, len(rows), N_FILES)))
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _inject_edge_case(column: str, value, rng: random.Random):
    if column in NON_NULLABLE_COLUMNS or rng.random() > 0.12:
        return value
    if column in NULL_INJECTION_ONLY_COLUMNS or rng.random() < 0.5:
        return None
    if isinstance(value, list):
        return [
            None if rng.random() < 0.3 else element
            for element in value[: len(value) // 2]
        ]
    edge_cases_by_type = {
        str: EDGE_CASE_STRINGS,
        float: EDGE_CASE_NUMBERS,
        int: [0, -1],
    }
    return rng.choice(edge_cases_by_type.get(type(value), [None]))
