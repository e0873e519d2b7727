"""Distributed connected components using local contraction and pointer jumping."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize

LINKS_PER_GROUP = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `smallest` node in its component.

    The smallest node itself has no row. Each iteration hash-partitions the edges by source node
    into groups of about `LINKS_PER_GROUP` and contracts each group into star graphs. Pointer
    jumping between iterations makes a chain of length n converge in about log2(n) iterations.
    Every iteration is materialized to shared storage.

    High-degree nodes do not cause skew: their incoming edges are partitioned by the other endpoint,
    and map-side contraction turns their outgoing edges into incoming edges of another node.
    """
    edges = materialize(links.toDF("node", "smallest"), "links")
    while num_groups := math.ceil(edges.count() / LINKS_PER_GROUP):
        contracted_edges = edges.mapInArrow(_contract_batches, edges.schema)
        grouped_edges = contracted_edges.groupBy(
            pmod(xxhash64("node"), lit(num_groups))
        )
        edges = materialize(
            grouped_edges.applyInArrow(_contract_edges, edges.schema), "stars"
        )
        if num_groups == 1 or _are_disjoint_stars(edges):
            break
        parents = materialize(
            edges.groupBy("node").agg(F.min("smallest")), "steps-ahead"
        )
        with_grandparents = edges.join(
            parents.toDF("smallest", "smaller"), "smallest", "left"
        )
        smallest = coalesce("smaller", "smallest").alias("smallest")
        edges = materialize(with_grandparents.select("node", smallest), "links")
    return edges


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(posexplode(array("node", "smallest")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.where("end = 0 AND links > 1").isEmpty()


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_edges(pa.table(batch)).to_batches()


def _contract_edges(links: pa.Table) -> pa.Table:
    """Use union-find to link each node directly to the smallest node reachable within `links`."""
    parents: dict = {}

    def find_root(node):
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for edge in zip(links["node"].to_pylist(), links["smallest"].to_pylist()):
        smaller_root, larger_root = sorted(map(find_root, edge))
        if smaller_root != larger_root:
            parents[larger_root] = smaller_root
    return pa.table([list(parents), list(map(find_root, parents))], schema=links.schema)
