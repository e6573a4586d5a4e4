"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``-ln(u) / weight``, where ``u`` is a hash of the document id and the child's
name, and the lowest score wins (CRUSH "straw" selection; Weil et al., 2006). A child is thus selected in proportion
to its weight. Its score doesn't depend on any other node, so changing a weight moves documents only into or out of
that node, and only among the subtrees of its parent.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.expressions import nested_literal, uniform
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import get_shuffle_partitions

LEVELS = ("region", "rack", "shard")
# Row numbering is split into this many hash ranges per shuffle partition, so that no task sorts a whole shard.
RANGES_PER_PARTITION = 8

type NodePath = tuple[str] | tuple[str, str] | tuple[str, str, int]


@dataclass(frozen=True)
class ShardTree:
    """A shard topology with a weight per ``(region,)``, ``(region, rack)`` and ``(region, rack, shard number)``."""

    weights: Mapping[NodePath, float]

    def __post_init__(self):
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise InputError("weights must be finite and not negative")
        if len(set(self.shards)) < len(self.shards):
            raise InputError("a shard number is used twice")
        for path, weight in {(): 1, **self.weights}.items():
            if weight and len(path) < len(LEVELS) and not self._children(path):
                raise InputError(
                    f"{'/'.join(path) or 'the tree'} has no shard with a weight"
                )

    @classmethod
    def of_shards(cls, shard_weights: Mapping[tuple[str, str, int], float]) -> Self:
        """Build a tree in which the weight of each rack and region is the sum of its shard weights."""
        weights = Counter()
        for (path, weight), depth in product(shard_weights.items(), range(len(LEVELS))):
            weights[path[: depth + 1]] += weight
        return cls(dict(weights))

    @classmethod
    def even(cls, regions: int, racks_per_region: int, shards_per_rack: int) -> Self:
        """Build a tree of equally weighted shards, numbered from 0."""
        leaves = enumerate(
            product(range(regions), range(racks_per_region), range(shards_per_rack))
        )
        return cls.of_shards(
            {
                (f"region-{region}", f"rack-{rack}", shard): 1.0
                for shard, (region, rack, _) in leaves
            }
        )

    @property
    def shards(self) -> list[int]:
        """All shard numbers, in ascending order."""
        return sorted(path[-1] for path in self.weights if len(path) == len(LEVELS))

    def with_shard(self, region: str, rack: str, weight: float = 1.0) -> Self:
        """Return a copy of the tree with a new shard, numbered after the highest existing one.

        No other weight changes, so documents move only into the new shard. In a new region it takes documents from
        all shards; in an existing region or rack, only from the shards there.
        """
        path = (region, rack, self.shards[-1] + 1)
        return type(self)(
            {path[:1]: weight, path[:2]: weight, path: weight, **self.weights}
        )

    def reweighted(self, path: NodePath, weight: float) -> Self:
        """Return a copy of the tree with a new weight for one region, rack or shard; 0 drains it."""
        if path not in self.weights:
            raise InputError(f"the tree has no node {path}")
        return type(self)({**self.weights, path: weight})

    def place(self, doc_id: Column) -> Column:
        """Return an id's ``region``, ``rack`` and ``shard`` as a struct. A null id is hashed like any other."""
        node_ids = {
            path: node_id for node_id, path in enumerate([(), *sorted(self.weights)])
        }
        children = [[] for _ in node_ids]
        for path, weight in self.weights.items():
            if weight:
                children[node_ids[path[:-1]]].append(
                    {"node": node_ids[path], "path": json.dumps(path), "weight": weight}
                )
        children_by_node = nested_literal(
            children, "array<array<struct<node: int, path: string, weight: double>>>"
        )
        locations = nested_literal(
            [dict(zip(LEVELS, path)) for path in node_ids],
            "array<struct<region: string, rack: string, shard: int>>",
        )

        def score_child(child: Column) -> Column:
            score = (
                -F.ln(uniform(doc_id.cast("string"), child["path"])) / child["weight"]
            )
            return F.struct(score.alias("straw"), child["node"].alias("node"))

        def select_child(node: Column, _: Column) -> Column:
            return F.array_min(F.transform(children_by_node[node], score_child))["node"]

        return locations[F.aggregate(F.lit(list(LEVELS)), F.lit(0), select_child)]

    def _children(self, parent: tuple) -> list[NodePath]:
        return [
            path
            for path, weight in self.weights.items()
            if weight and path[:-1] == parent
        ]


def shard_documents(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each document's ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index in the shard.

    The shard depends only on ``doc_id`` and the tree, so null, empty, long and duplicate texts are distributed like
    any others. Slots are ordered by a hash of the id and don't depend on partitioning. Rows with the same id,
    including null, share a shard and get consecutive slots, ordered by a hash of their text. Empty input produces
    empty output. Existing columns with these four names are replaced; all others are preserved.
    """
    require_columns(docs, ["doc_id", "text"])
    ranges_per_shard = math.ceil(
        RANGES_PER_PARTITION
        * get_shuffle_partitions(docs.sparkSession)
        / len(tree.shards)
    )
    sort_key = uniform(F.col("doc_id").cast("string"))
    assigned_docs = docs.drop(*LEVELS, "slot").select(
        F.struct("*").alias("row"),
        F.inline(F.array(tree.place(F.col("doc_id")))),
        F.floor(sort_key * ranges_per_shard).alias("range"),
        sort_key.alias("order"),
        F.xxhash64("text").alias("tie"),
    )
    # The offsets are small enough to broadcast, with one row per shard and range: at most RANGES_PER_PARTITION per
    # shuffle partition, plus one per shard.
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col(
        "count"
    )
    range_offsets = (
        assigned_docs.groupBy("shard", "range")
        .count()
        .select("shard", "range", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("order", "row.doc_id", "tie")
    )
    return assigned_docs.join(
        F.broadcast(range_offsets), ["shard", "range"], "left"
    ).select("row.*", *LEVELS, (F.col("start") + row_number - 1).alias("slot"))


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write the output of ``shard_documents`` as Parquet to a new directory.

    The output is partitioned by ``region``, ``rack`` and ``shard``, and each file is sorted by ``slot``.
    """
    shard_documents(docs, tree).sortWithinPartitions(*LEVELS, "slot").write.parquet(
        path, partitionBy=list(LEVELS)
    )
