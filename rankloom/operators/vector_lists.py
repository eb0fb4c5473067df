"""Vector lookup for every entry of a list column, used for pooling and search over histories.

Exploding the lists and joining would shuffle a vector per entry and then regroup them. Instead the
rows stay intact, and each batch of rows receives one copy of each vector it references.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankloom.functions.ragged import (
    RaggedLayout,
    table_to_columns,
    find,
    to_matrix,
    append_zero_row,
)
from rankloom.operators.histories import with_history
from rankloom.operators.lookup import SideTable
from rankloom.tasks import Columns, to_nullable_schema, to_arrow_table

# Rows are processed in chunks of about this many entries, so their vectors fit in the CPU cache.
ENTRIES_PER_CHUNK = 2**15


@dataclass
class VectorLookup:
    """The vectors referenced by a batch. The last row is a zero placeholder for missing vectors."""

    matrix: np.ndarray
    _derived: dict = field(default_factory=dict)

    @classmethod
    def of(
        cls, vectors: pa.ChunkedArray, dim: int, *index_arrays: np.ndarray
    ) -> tuple[VectorLookup, list[np.ndarray]]:
        """Return a lookup of only the referenced `vectors`, and `index_arrays` remapped to it.

        An index of -1 (missing) is preserved.
        """
        is_used = np.zeros(len(vectors) + 1, bool)
        for indices in index_arrays:
            is_used[indices] = True
        used = np.flatnonzero(is_used[:-1])
        index_map = np.full(len(is_used), -1, np.int32)
        index_map[used] = np.arange(len(used))
        return cls(append_zero_row(to_matrix(vectors.take(used), dim))), [
            index_map[idx] for idx in index_arrays
        ]

    def derived(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return `function(matrix)`, cached across the chunks of a batch."""
        if function not in self._derived:
            self._derived[function] = function(self.matrix)
        return self._derived[function]


@dataclass
class GatheredChunk:
    """A chunk of rows, with their lists filtered to the entries that have a vector.

    `whole` is the layout of the unfiltered lists, and `found` is the mask of retained entries.
    `slots` and `target_slots` are row indices into `catalogue.matrix`.
    """

    rows: pa.Table
    whole: RaggedLayout
    found: np.ndarray
    slots: np.ndarray
    target_slots: np.ndarray | None
    catalogue: VectorLookup

    @cached_property
    def shape(self) -> RaggedLayout:
        return self.whole.where(self.found)

    @cached_property
    def vectors(self) -> np.ndarray:
        return self.catalogue.matrix.take(self.slots, axis=0)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each retained entry in its unfiltered list."""
        return self.whole.place[self.found]

    def along(self, column: str) -> np.ndarray:
        """Return the values of a parallel list column at the retained entries."""
        return RaggedLayout.of(self.rows[column])[1].filter(self.found).to_numpy()

    def target_products(self) -> np.ndarray:
        """Return the inner product of each entry's vector with its row's target vector."""
        targets = self.shape.per_entry(self.catalogue.matrix[self.target_slots])
        return np.einsum("ij,ij->i", self.vectors, targets)


@dataclass(frozen=True)
class VectorLists:
    """Rows with a list of at most `max_len` keys in `entries` and an optional `target` key, plus
    the (key, vector) lookup table that those keys reference."""

    rows: DataFrame
    keys: Sequence[str]
    max_len: int
    vectors: DataFrame
    dim: int

    @classmethod
    def of_histories(
        cls,
        samples: DataFrame,
        users: DataFrame,
        items: DataFrame,
        keys: Sequence[str],
        max_len: int,
        dim: int,
    ) -> VectorLists:
        """Build from each sample's known history and target item, looking up `item_vector`."""
        projected = samples.select(*keys, "user_index", "item_index", "seq_len")
        rows = with_history(projected, users, max_len).selectExpr(
            *keys, "history AS entries", "item_index AS target", "first_pos"
        )
        vectors = items.selectExpr("item_index AS key", "item_vector AS vector")
        return cls(rows, keys, max_len, vectors.where("vector IS NOT NULL"), dim)

    def map(
        self, compute: Callable[[GatheredChunk], Columns], columns: str
    ) -> DataFrame:
        """Apply `compute` to each chunk and return the key columns plus its output `columns`.

        Entries that are null, have no vector, or are the padding id 0 are skipped.
        """
        schema = StructType(
            [*self.rows.select(*self.keys).schema, *to_nullable_schema(columns)]
        )
        arrow_schema = to_arrow_schema(to_nullable_schema(schema))
        dim = self.dim
        has_target = "target" in self.rows.columns

        def process_batch(batch: pa.Table, side_rows: pa.Table) -> Columns:
            layout, entries = RaggedLayout.of(batch["entries"])
            indices = find(entries, side_rows["key"])
            target_indices = (
                find(batch["target"], side_rows["key"]) if has_target else indices[:0]
            )
            lookup, (indices, target_indices) = VectorLookup.of(
                side_rows["vector"], dim, indices, target_indices
            )
            found = indices >= 0
            if pa.types.is_integer(entries.type):
                found &= entries.fill_null(0).to_numpy() != 0
            results = []
            for start, end in layout.runs(ENTRIES_PER_CHUNK):
                entry_slice = slice(layout.offsets[start], layout.offsets[end])
                chunk = GatheredChunk(
                    batch[start:end],
                    RaggedLayout(layout.lengths[start:end]),
                    found[entry_slice],
                    indices[entry_slice][found[entry_slice]],
                    target_indices[start:end] if has_target else None,
                    lookup,
                )
                results.append(
                    to_arrow_table(
                        table_to_columns(chunk.rows) | compute(chunk), arrow_schema
                    )
                )
            return table_to_columns(pa.concat_tables(results))

        def select_lookup_keys(blocks: DataFrame) -> DataFrame:
            keys_expr = "array_append(entries, target)" if has_target else "entries"
            return blocks.selectExpr("_block", f"explode({keys_expr}) AS key")

        side_table = SideTable(self.vectors, ["key"])
        return side_table.map(
            self.rows, process_batch, schema, select_lookup_keys, self.max_len + 1
        )
