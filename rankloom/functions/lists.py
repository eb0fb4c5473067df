"""SQL expression builders for array columns. Arrays are ordered from oldest to newest."""

from __future__ import annotations

import re

from rankloom.functions.numbers import (
    finite_or_zero,
    finite_signed_log,
    is_finite,
    signed_log,
)
from rankloom.functions.sql import let, literal, struct


def length(items: str) -> str:
    return f"coalesce(array_size({items}), 0)"


def or_empty(items: str) -> str:
    return f"coalesce({items}, array())"


def first_n(items: str, n: int | str) -> str:
    return or_empty(f"slice({items}, 1, {n})")


def last_n(items: str, n: int | str) -> str:
    return or_empty(f"slice({items}, greatest(1, size({items}) - ({n}) + 1), {n})")


def pad_left(items: str, width: int | str, fill: str) -> str:
    return f"concat(array_repeat({fill}, ({width}) - size({items})), {items})"


def pad_right(items: str, width: int | str, fill: str) -> str:
    return f"concat({items}, array_repeat({fill}, ({width}) - size({items})))"


def pad_or_truncate(items: str, width: int, padding: str, fill: str) -> str:
    """Pad or truncate to exactly `width` elements, at the start for 'pre' or the end for 'post'."""
    if padding == "pre":
        return pad_left(last_n(items, width), width, fill)
    return pad_right(first_n(items, width), width, fill)


def split_tokens(text: str, delimiter: str) -> str:
    """Split on a literal `delimiter`, keeping empty tokens; '' yields one empty token."""
    return f"split({text}, {literal(re.escape(delimiter))})"


def join_tokens(items: str, delimiter: str, null_token: str = "") -> str:
    """Cast the elements to strings and join them with `delimiter`; a null array yields ''."""
    strings = f"cast({items} AS array<string>)"
    return f"coalesce(array_join({strings}, {literal(delimiter)}, {literal(null_token)}), '')"


def parse_list(text: str, delimiter: str, element_type: str) -> str:
    """Parse delimited text into a typed array.

    Null or blank text yields an empty array, and unparseable elements become null.
    """
    elements = f"transform({split_tokens(text, delimiter)}, t -> try_cast(t AS {element_type}))"
    return f"if({text} RLIKE '\\\\S', {elements}, array())"


def clean_floats(items: str) -> str:
    """Replace null, NaN and infinite elements with 0. Clean arrays skip the slower `transform`."""
    # With no match, array_contains returns null if the array has a null element, else false.
    has_non_finite = " OR ".join(
        f"array_contains({items}, float('{x}'))" for x in ("nan", "inf", "-inf")
    )
    return f"if(({has_non_finite}) <=> false, {items}, transform({items}, x -> {finite_or_zero('x')}))"


def dot(left: str, right: str) -> str:
    """Return the dot product in double precision, or null if either vector is null."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (s, x) -> s + x)"


def dense_summary(items: str) -> str:
    """Build a struct of signed-log mean, signed-log last value and log count of finite elements."""
    total = f"aggregate(valid, 0D, (s, x) -> s + {signed_log('x')})"
    summary = struct(
        mean_value=f"{total} / greatest(size(valid), 1)",
        last_value=finite_signed_log(f"try_element_at({items}, -1)"),
        log_len="log1p(size(valid))",
    )
    return let("valid", f"filter({or_empty(items)}, x -> {is_finite('x')})", summary)


def top_k_positions(items: str, k: int) -> str:
    """Return the sorted 1-based positions of the k largest elements of a non-empty array.

    Each of the top k values is looked up in turn. For a repeated value, the search resumes after
    the previous match, so ties are broken in favor of earlier elements.
    """
    prev_position = "element_at(found, -1)"
    next_position = f"{prev_position} + array_position(slice({items}, {prev_position} + 1, size({items})), top)"
    is_tie = f"size(found) > 0 AND element_at({items}, {prev_position}) = top"
    position = f"int(if({is_tie}, {next_position}, array_position({items}, top)))"
    top_values = f"slice(sort_array({items}), -least(size({items}), {k}), {k})"
    return f"""sort_array(aggregate({top_values}, cast(array() AS array<int>),
        (found, top) -> array_append(found, {position})))"""
