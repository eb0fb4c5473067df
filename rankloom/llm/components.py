"""Connected components over an edge list of document ids."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from rankloom.llm.support import Workspace, join_skewed
from rankloom.tasks import Columns, map_batches


def connected_components(
    links_df: DataFrame, workspace: Workspace, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return (doc_id, component) for each linked document except the component roots.

    A component is labeled by its root, the smallest id in it. `links_df` has two id columns.
    In each iteration, tasks contract their partition of the edges to star graphs. Each document
    then takes its smallest neighbor as parent, reconnects its other neighbors to that parent, and
    moves to its grandparent (pointer jumping). The edge count never grows, and each step is
    materialized.
    """
    src_col, dst_col = links_df.columns
    edges = workspace.store(
        links_df.where(col(src_col) != col(dst_col)).select(
            greatest(src_col, dst_col).alias("doc_id"),
            least(src_col, dst_col).alias("component"),
        )
    )
    while True:
        n_tasks = max(1, math.ceil(edges.count() / links_per_task))
        partitioned_df = edges.repartition(n_tasks)
        stars_df = workspace.store(
            map_batches(
                partitioned_df, _contract_edges, edges.schema, min_rows=links_per_task
            )
        )
        if n_tasks == 1:
            return stars_df
        parents_df = workspace.store(
            stars_df.groupBy("doc_id").agg(F.min("component").alias("parent"))
        )
        relinked_df = stars_df.join(parents_df, "doc_id").where("component != parent")
        grandparents_df = join_skewed(
            parents_df, parents_df.toDF("parent", "above"), "parent", "left"
        )
        updated_df = workspace.store(
            relinked_df.selectExpr(
                "component AS doc_id", "parent AS component", "true AS moved"
            ).union(
                grandparents_df.selectExpr(
                    "doc_id", "coalesce(above, parent)", "above IS NOT NULL"
                )
            )
        )
        edges = updated_df.drop("moved")
        if updated_df.where("moved").isEmpty():
            return edges


def _contract_edges(edges: pa.Table) -> Columns:
    ids, inverse = np.unique(
        np.concatenate([c.to_numpy() for c in edges]), return_inverse=True
    )
    endpoints = inverse.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = ids[parent] != ids
    return {"doc_id": ids[is_child], "component": ids[parent[is_child]]}
