"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs, aliased_columns
from tallyhouse.sources.scratch import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable via edges ``(a, b)``.

    The smallest node of each component is omitted from the output. Edges are directed from the
    higher node to the lower. In each iteration, a node's smallest neighbour becomes its parent, the
    edge to the parent is redirected to the grandparent, and all other edges are redirected to their
    endpoints' parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Path lengths halve until every component is a star. Adjacency lists are
    never collected, and each iteration is checkpointed.
    """
    edges = input_edges.where("a != b").select(
        *aliased_columns(high="greatest(a, b)", low="least(a, b)")
    )
    while True:
        parents = scratch.save(
            edges.groupBy("high").agg(*aliased_columns(parent="min(low)"))
        )
        updated_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "beyond"), "low", "left")
            .withColumns(
                exprs(
                    target="coalesce(beyond, low)",
                    source="if(low = parent, high, parent)",
                )
            )
            .select(
                *aliased_columns(
                    high="greatest(source, target)",
                    low="least(source, target)",
                    changed="low != parent OR beyond IS NOT NULL",
                )
            )
            .where("high != low")
            .groupBy("high", "low")
            .agg(*aliased_columns(changed="max(changed)"))
        )
        edges, n_changed = scratch.save_counted(updated_edges, "count_if(changed)")
        if not n_changed:
            return edges.select(*aliased_columns(node="high", component="low"))
