"""Column layout of the raw, wide-format impression log."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawLayout:
    """Describes which columns hold scalar codes, id lists and dense lists.

    Dense lists are keyed by field id. `paired_ids` maps a field to the id list that its dense
    values align with one-to-one. Without a `key`, timestamp ties are broken by file order.
    """

    scalars: Sequence[str]
    id_lists: Sequence[str]
    dense_lists: Mapping[int, str]
    paired_ids: Mapping[int, str]
    entities: Sequence[str] = ("user_id", "item_id")
    key: str | None = "row_id"
    time: str = "event_time"
    label_type: str = "label_type"
    positive_type: int = 2
    max_len: int = 50
    splitter: str = "^"

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> RawLayout:
        """Build a layout from a config in which `dense_lists` is a list of column names,
        `paired_with` maps some of them to their id lists, and `key` defaults to None.
        """
        options = {"key": None, "scalars": [], "id_lists": [], **config}
        dense_cols = dict(enumerate(options.pop("dense_lists", [])))
        paired_with = options.pop("paired_with", {})
        paired_ids = {
            fid: paired_with[name]
            for fid, name in dense_cols.items()
            if name in paired_with
        }
        return cls(dense_lists=dense_cols, paired_ids=paired_ids, **options)

    @property
    def pairs(self) -> dict[int, tuple[str, str]]:
        """The (id column, dense column) of each paired field that has both columns."""
        return {
            fid: (id_col, self.dense_lists[fid])
            for fid, id_col in self.paired_ids.items()
            if id_col in self.id_lists and fid in self.dense_lists
        }

    def missing_from(self, columns: Sequence[str]) -> list[str]:
        expected = [*self.scalars, *self.id_lists, *self.dense_lists.values()]
        return [name for name in expected if name not in columns]

    def present_in(self, columns: Sequence[str]) -> RawLayout:
        """Return the layout restricted to `columns`, warning about missing feature columns."""
        if missing := self.missing_from(columns):
            log.warning("skipping feature columns that the source lacks: %s", missing)
        return replace(
            self,
            scalars=[name for name in self.scalars if name in columns],
            id_lists=[name for name in self.id_lists if name in columns],
            dense_lists={
                fid: name for fid, name in self.dense_lists.items() if name in columns
            },
        )


def _build_column_names(prefix: str, *field_ids: int) -> dict[int, str]:
    return {fid: f"{prefix}_{fid}" for fid in field_ids}


# Field ids of the impression log, grouped by column type.
IMPRESSION_LOG_LAYOUT = RawLayout(
    scalars=[
        *_build_column_names(
            "user_int_feats", 1, 3, 4, *range(48, 60), 82, 86, *range(92, 110)
        ).values(),
        *_build_column_names(
            "item_int_feats", *range(5, 11), 12, 13, 16, 81, 83, 84, 85
        ).values(),
    ],
    id_lists=[
        *_build_column_names(
            "user_int_feats", 15, 60, *range(62, 67), 80, 89, 90, 91
        ).values(),
        *_build_column_names("item_int_feats", 11).values(),
        *_build_column_names("domain_a_seq", *range(38, 47)).values(),
        *_build_column_names("domain_b_seq", *range(67, 80), 88).values(),
        *_build_column_names("domain_c_seq", *range(27, 38), 47).values(),
        *_build_column_names("domain_d_seq", *range(17, 27)).values(),
    ],
    dense_lists=_build_column_names("user_dense_feats", *range(61, 67), 87, 89, 90, 91),
    paired_ids=_build_column_names("user_int_feats", *range(62, 67), 89, 90, 91),
)
