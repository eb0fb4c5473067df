"""Normalize JSON records with mixed prompt, instruction and message layouts to canonical turns.

A record's schema fingerprint is the hash of its nested field paths. Each fingerprint is resolved
once per batch, to the first layout whose required paths are all present. Layouts are declarative
and compile to Spark expressions that extract the turns.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from rankloom.llm.support import broadcast_if_small, let, or_empty, prepare_tasks, store
from rankloom.operators.ordering import RangePartitioning

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
TURN_ORDER = ("unnumbered", "turn", "role", "text")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _extract_list(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Return the string at `path`, or the concatenated `text` fields if it holds content parts."""
    parts = transform(
        _extract_list(value, path), lambda p: try_variant_get(p, "$.text", "string")
    )
    return coalesce(
        array_join(parts, ""), try_variant_get(value, f"$.{path}", "string")
    )


@dataclass(frozen=True)
class FieldsParser:
    """Parses one turn by joining the non-empty fields at `paths` with a blank line."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        texts = array_remove(
            array(*(_extract_text(record, path) for path in self.paths)), ""
        )
        turns = array(_make_turn(lit(self.role), array_join(texts, "\n\n")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessagesParser:
    """Parses one turn per element of the array at `path`. Roles without an alias are unchanged."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = try_variant_get(message, f"$.{self.role}", "string")
            mapped_roles = [
                when(role == alias, name) for alias, name in self.aliases.items()
            ]
            return _make_turn(
                coalesce(*mapped_roles, role), _extract_text(message, self.text)
            )

        return transform(_extract_list(record, self.path), parse_message)


@dataclass(frozen=True)
class ExchangesParser:
    """Parses a user and an assistant turn from each [question, answer] pair at `path`."""

    path: str

    def turns(self, record: Column) -> Column:
        def parse_pair(pair: Column) -> Column:
            question, answer = (
                try_variant_get(pair, f"$[{i}]", "string") for i in (0, 1)
            )
            return array(
                _make_turn(lit("user"), question), _make_turn(lit("assistant"), answer)
            )

        return flatten(transform(_extract_list(record, self.path), parse_pair))


@dataclass(frozen=True)
class ChatLayout:
    """Matches records with all `required` paths and concatenates the turns parsed by `parts`."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FieldsParser | MessagesParser | ExchangesParser, ...]

    def turns(self, record: Column) -> Column:
        empty_turns = array().cast(TURNS_SCHEMA)
        return concat(
            *(coalesce(parser.turns(record), empty_turns) for parser in self.parts)
        )


SYSTEM_PARSER = FieldsParser("system", ("system", "system_prompt"), optional=True)


def message_layout(name: str, parser: MessagesParser) -> ChatLayout:
    required = tuple(f"{parser.path}[].{key}" for key in (parser.role, parser.text))
    return ChatLayout(name, required, (SYSTEM_PARSER, parser))


def exchange_layout(question: str, answer: str, *context: str) -> ChatLayout:
    final_exchange = FieldsParser("user", (question, *context)), FieldsParser(
        "assistant", (answer,)
    )
    return ChatLayout(
        f"{question}_{answer}",
        (question, answer),
        (SYSTEM_PARSER, ExchangesParser("history"), *final_exchange),
    )


LAYOUTS = (
    message_layout("messages", MessagesParser("messages", "role", "content")),
    message_layout(
        "speakers",
        MessagesParser(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    message_layout(
        "content_parts",
        MessagesParser("contents", "role", "parts", {"model": "assistant"}),
    ),
    exchange_layout("instruction", "output", "input"),
    exchange_layout("instruction", "response", "context"),
    exchange_layout("prompt", "completion"),
    exchange_layout("prompt", "response"),
    exchange_layout("question", "answer", "context"),
    exchange_layout("question", "response"),
)


def field_paths(value: Any, prefix: str = "") -> Iterator[str]:
    """Yield the path of every field in a JSON value, such as `messages` and `messages[].role`."""
    if isinstance(value, dict):
        for key, child in value.items():
            path = f"{prefix}.{key}" if prefix else key
            yield path
            yield from field_paths(child, path)
    elif isinstance(value, list):
        for child in value:
            yield from field_paths(child, f"{prefix}[]")


def _detect_layout(record: Column, layouts: Sequence[ChatLayout]) -> Column:
    requirements = [(layout.name, set(layout.required)) for layout in layouts]

    @arrow_udf("struct<fingerprint: string, layout: string>")
    def detect_udf(records: pa.Array) -> pa.Array:
        layout_cache, fingerprints = {None: None}, []
        for text in records.to_pylist():
            try:
                paths = set(field_paths(json.loads(text or "")))
            except (ValueError, RecursionError):
                fingerprints.append(None)
                continue
            fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                matches = (name for name, required in requirements if required <= paths)
                layout_cache[fingerprint] = next(matches, None)
            fingerprints.append(fingerprint)
        columns = fingerprints, [
            layout_cache[fingerprint] for fingerprint in fingerprints
        ]
        return pa.StructArray.from_arrays(
            [pa.array(column, pa.string()) for column in columns],
            ["fingerprint", "layout"],
        )

    return detect_udf(record)


def normalise_turns(
    records_df: DataFrame,
    column: str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Replace the JSON string in `column` with `fingerprint`, `layout` and `turns` of (role, text).

    No rows are dropped or merged. A record that matches no layout gets a null layout and turns but
    keeps its fingerprint, so the most common unknown schemas can be counted. All three columns are
    null for null, empty or malformed JSON. A null role or text becomes an empty string. Existing
    columns with these three names are overwritten, and all others are preserved.
    """
    prepare_tasks(records_df.sparkSession)
    detected = _detect_layout(col(column), layouts)
    detected_df = records_df.withColumns(
        {"fingerprint": detected["fingerprint"], "layout": detected["layout"]}
    )

    def parse_turns(record: Column) -> Column:
        return coalesce(
            *(when(col("layout") == x.name, x.turns(record)) for x in layouts)
        )

    return detected_df.withColumn(
        "turns", let(try_parse_json(column), parse_turns)
    ).drop(column)


def group_turns(df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Group flat (conv_id, turn, role, text) rows into (conv_id, part, is_whole, turns).

    A conversation with up to `turns_per_part` rows becomes a single part with `is_whole` set.
    Longer ones are split into parts of at most that size, regardless of turn numbering; `part` is
    increasing but may have gaps. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept. A null role or text becomes an empty string, and rows with a null
    id form one conversation.
    """
    turns_df = df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).count()
    long_convs_df = store(
        counts_df.where(col("count") > turns_per_part), "long-conversations"
    )
    n_long_rows = long_convs_df.agg(F.sum("count")).first()[0]
    if not n_long_rows:
        return _group_whole_conversations(turns_df)
    long_ids_df = broadcast_if_small(long_convs_df.select("long_id"))
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    parts_df = _group_in_parts(
        turns_df.join(long_ids_df, join_cond, "semi"), n_long_rows, turns_per_part
    )
    return _group_whole_conversations(
        turns_df.join(long_ids_df, join_cond, "anti")
    ).union(parts_df)


def _collect_sorted_turns() -> Column:
    sorted_turns = sort_array(collect_list(struct(*TURN_ORDER)))
    return transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    ).alias("turns")


def _group_whole_conversations(turns_df: DataFrame) -> DataFrame:
    grouped_df = turns_df.groupBy("conv_id").agg(_collect_sorted_turns())
    return grouped_df.selectExpr("conv_id", "0L AS part", "true AS is_whole", "turns")


def _group_in_parts(turns_df: DataFrame, n_rows: int, turns_per_part: int) -> DataFrame:
    """Range-partition the turns across tasks, then split each range into numbered parts."""
    # Range boundaries are embedded in the query plan, so use only a prefix of the text.
    range_keys = [*TURN_ORDER[:-1], "left(text, 32)"]
    partitioned_df = RangePartitioning.balanced(
        turns_df, ["conv_id"], range_keys, n_rows
    ).assign(turns_df)
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "_slice").orderBy(*TURN_ORDER)
    )
    numbered_df = partitioned_df.withColumn(
        "nth", floor((row_number - 1) / turns_per_part)
    )
    grouped_df = numbered_df.groupBy("conv_id", "_slice", "nth").agg(
        _collect_sorted_turns()
    )
    part_expr = "shiftleft(bigint(_slice), 32) + nth AS part"
    return grouped_df.selectExpr("conv_id", part_expr, "false AS is_whole", "turns")
