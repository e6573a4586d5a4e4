"""Compute the connected components of a graph of ids without collecting a whole component in one task."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.workers import coalesce_batches, ship_library
from evenkeel.operators.joins import skew_aware_join
from evenkeel.sources.scratch import materialize


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each ``(left[i], right[i])`` pair using vectorized operations."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(df: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Return each ``node`` connected to a smaller id, with its component's smallest id as ``component_id``.

    ``df`` is an undirected edge list with two integer id columns. Duplicates, self-loops and null ids are ignored.
    Tasks first contract their local edges into stars. Each materialized iteration then links every node to its
    minimum neighbour's minimum neighbour and reattaches its other neighbours, until the graph is a star forest.
    Path lengths halve in each iteration.
    """
    left_id, right_id = (F.col(name).cast("long") for name in df.columns)
    edges_df = df.filter(left_id != right_id).select(
        left_id.alias("node"), right_id.alias("parent")
    )
    edges_df = materialize(
        _contract_local_components(materialize(edges_df, "links"), edges_per_task),
        "stars",
    )
    while not _is_star_forest(edges_df):
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("least")),
            "least_neighbours",
        )
        joined_df = skew_aware_join(edges_df, min_parents_df, ["node"])
        joined_df = skew_aware_join(
            joined_df,
            min_parents_df.toDF("parent", "beyond"),
            ["parent"],
            "left",
            left_like=edges_df,
        )
        source = F.expr("if(parent = least, node, least)")
        target = F.coalesce("beyond", "parent")
        next_edges_df = joined_df.filter(source != target).select(
            F.greatest(source, target), F.least(source, target)
        )
        edges_df = materialize(next_edges_df.toDF("node", "parent").distinct(), "links")
    return edges_df.toDF("node", "component_id")


def with_component(
    df: DataFrame,
    id_column: str,
    components_df: DataFrame,
    output_column: str = "component_id",
) -> DataFrame:
    """Add each row's component id, defaulting to its own id if absent from the ``connected_components`` result."""
    joined_df = skew_aware_join(
        df, components_df.toDF(id_column, output_column), [id_column], "left"
    )
    return joined_df.withColumn(output_column, F.coalesce(output_column, id_column))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children of its own."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        F.expr("max(is_child) = 1 AND count(*) > 1").alias("is_unsettled")
    )
    return nodes_df.filter("is_unsettled").count() == 0


def _contract_local_components(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_per_task):
            ids, endpoints = np.unique(
                [column.to_numpy() for column in batch.columns], return_inverse=True
            )
            union_find = UnionFind(len(ids))
            union_find.unite(*endpoints)
            roots = ids[union_find.roots]
            yield pa.record_batch(
                {"node": ids[ids != roots], "parent": roots[ids != roots]}
            )

    ship_library(edges_df.sparkSession)
    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    return edges_df.coalesce(num_partitions).mapInArrow(
        contract_batches, "node long, parent long"
    )
