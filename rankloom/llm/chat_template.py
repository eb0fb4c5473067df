"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import itertools
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from rankloom.llm.support import Batches, let, map_stream

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `role_start`, the role, `role_end`, the text and `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of every control string. Content therefore cannot open or close a turn, and escaping is
    reversible. Turns render independently, so concatenating the rendered parts of a conversation
    gives the full text.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {control!r} cannot be escaped safely"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, conversations_df: DataFrame) -> DataFrame:
        """Add or replace `formatted` and `loss_spans`, computed from each row's `turns`.

        Spans are half-open code point ranges covering the text of each turn in `trained_roles`.
        Null `turns` produces nulls, and an empty array produces an empty string.
        """

        def render_turn(turn: Column) -> Column:
            role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
            header = concat(lit(self.role_start), self.escape(role), lit(self.role_end))
            return struct(
                header.alias("head"),
                self.escape(text).alias("body"),
                role.isin(*self.trained_roles).alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(turn["head"])
            end = start + length(turn["body"])
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["trained"], appended).otherwise(acc["spans"])
            return struct(
                (end + len(self.turn_end)).alias("length"), spans.alias("spans")
            )

        segments = transform("turns", render_turn)
        turn_end = lit(self.turn_end)
        text = array_join(
            transform(segments, lambda s: concat(s.head, s.body, turn_end)), ""
        )
        initial = struct(
            lit(0).alias("length"), array().cast(SPANS_SCHEMA).alias("spans")
        )
        spans = aggregate(segments, initial, accumulate_spans)["spans"]
        return conversations_df.withColumns({"formatted": text, "loss_spans": spans})

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into its original turns."""

        def parse_turn(segment: Column) -> Column:
            content = substr(segment, lit(len(self.role_start) + 1))
            role, text = (
                substring_index(content, self.role_end, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, spans: Column) -> Column:
        """Return all text covered by the loss mask, concatenated and unescaped."""

        def extract_spans(text: Column) -> Column:
            return transform(
                spans, lambda s: text.substr(s["start"] + 1, s["end"] - s["start"])
            )

        return self.unescape(array_join(let(formatted, extract_spans), ""))

    def audit(self, rendered_df: DataFrame) -> DataFrame:
        """Compute counts and SHA-256 digests per conversation by parsing its rendered parts.

        `turns_sha256` covers each turn's role and text, both newline-terminated, and `loss_sha256`
        covers the trained text. Parts marked `is_whole` are hashed without a shuffle. The parts of
        a longer conversation are hashed incrementally in order, never all held in memory at once.
        """
        turns = self.parse(col("formatted"))
        lines = transform(
            turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
        )
        parts_df = rendered_df.select(
            "conv_id",
            "part",
            "is_whole",
            lines.alias("lines"),
            self.trained_text(col("formatted"), col("loss_spans")).alias("trained"),
            length("formatted").alias("n_chars"),
        )
        whole_digests_df = parts_df.where("is_whole").select(
            "conv_id",
            size("lines").alias("n_turns"),
            sha2(array_join("lines", ""), 256).alias("turns_sha256"),
            length("trained").alias("loss_chars"),
            sha2("trained", 256).alias("loss_sha256"),
            col("n_chars").alias("formatted_chars"),
        )
        split_df = parts_df.where("NOT is_whole").repartition("conv_id")
        split_digests_df = map_stream(
            split_df.sortWithinPartitions("conv_id", "part"),
            _compute_digests,
            DIGESTS_SCHEMA,
        )
        return split_digests_df.unionByName(whole_digests_df)


def _compute_digests(batches: Batches) -> Iterator[pa.Table]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = itertools.starmap(
        _digest, itertools.groupby(parts, operator.itemgetter("conv_id"))
    )
    while rows := list(itertools.islice(digests, 10_000)):
        yield pa.Table.from_pylist(rows)


def _digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update("".join(part["lines"]).encode())
        loss_hash.update(part["trained"].encode())
        row["n_turns"] += len(part["lines"])
        row["loss_chars"] += len(part["trained"])
        row["formatted_chars"] += part["n_chars"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
