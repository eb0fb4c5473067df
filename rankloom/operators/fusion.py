"""Fuse frozen pretrained embeddings with learned id embeddings of a different dimension."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rankloom.functions import lists, sql

FUSION_MODES = ("init", "sum", "concat")


@dataclass(frozen=True)
class EmbeddingFusion:
    """Combines a pretrained embedding and an id embedding according to `usage`.

    `init` projects the pretrained embedding, `sum` adds the id embedding to that projection, and
    `concat` projects the concatenation of the two. `projection` has shape (inputs, outputs).
    """

    usage: str
    pretrain_dim: int
    embedding_dim: int
    projection: np.ndarray

    def __post_init__(self) -> None:
        if self.usage not in FUSION_MODES:
            raise ValueError(f"unknown usage {self.usage!r}; use one of {FUSION_MODES}")
        n_inputs = self.pretrain_dim + (
            self.embedding_dim if self.usage == "concat" else 0
        )
        if self.projection.shape != (n_inputs, self.embedding_dim):
            raise ValueError(
                f"{self.usage} needs a projection of {n_inputs} by {self.embedding_dim} values, "
                f"not {self.projection.shape}"
            )

    def vector(self, pretrained_expr: str, embedding_expr: str) -> str:
        """Return the SQL expression that fuses the pretrained and id embeddings."""
        input_expr = (
            f"concat({pretrained_expr}, {embedding_expr})"
            if self.usage == "concat"
            else pretrained_expr
        )
        weights_expr = sql.literal(self.projection.T.tolist())
        projected_expr = (
            f"transform({weights_expr}, weights -> {lists.dot(input_expr, 'weights')})"
        )
        if self.usage == "sum":
            return f"zip_with({projected_expr}, {embedding_expr}, (a, b) -> a + b)"
        return projected_expr
