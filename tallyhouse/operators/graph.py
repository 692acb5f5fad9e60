"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows,
and the number of iterations scales with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize, scratch_dir, short_lived_scratch
from tallyhouse.sources.tables import Table


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node ID) and ``size`` for every node connected to another node."""
    members = assign_components(materialize(input_edges, "links"), src_col, dst_col)
    sizes = members.groupBy("component").agg(*named_exprs(size="count(*) + 1"))
    roots = sizes.selectExpr("component AS node", "component", "size")
    return roots.unionByName(
        lookup_join(members, sizes, ["component"], spread_by="node", matches="size")
    )


def assign_components(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Materialize ``node`` and ``component`` for every connected node except each component's root.

    The root is the minimum node and serves as the component ID. ``input_edges`` is read more than once, so pass
    a materialized DataFrame.
    """
    spark = input_edges.sparkSession
    endpoints = f"{src_col}, {dst_col}"
    without_self_loops = input_edges.filter(f"{src_col} != {dst_col}")
    stars_table = Table(spark, scratch_dir(spark, "stars"))
    with short_lived_scratch(spark):
        edges = without_self_loops.select(
            *named_exprs(node=f"greatest({endpoints})", neighbour=f"least({endpoints})")
        )
        while True:
            edges = materialize(
                _small_star(materialize(_large_star(edges), "edges")), "edges"
            )
            if _is_star_forest(edges):
                return stars_table.replace(
                    edges.withColumnRenamed("neighbour", "component")
                )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Add the reverse of each edge. Input edges are stored once, with ``node`` greater than ``neighbour``."""
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _add_reverse_edges(edges)
        .groupBy("node")
        .agg(*named_exprs(edges="count(*)", downward="bool_or(neighbour < node)"))
    )
    return degrees.filter("downward AND edges > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame, descending_edges: DataFrame) -> DataFrame:
    min_neighbours = descending_edges.groupBy("node").agg(
        *named_exprs(least_neighbour="min(neighbour)")
    )
    return lookup_join(
        edges, min_neighbours, ["node"], spread_by="neighbour", how="left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = edges.selectExpr("neighbour AS node", "node AS neighbour")
    return _with_min_neighbour(ascending_edges, edges).select(
        *named_exprs(node="neighbour", neighbour="nvl(least_neighbour, node)")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(edges, edges)
        .select(
            *named_exprs(
                node="if(neighbour = least_neighbour, node, neighbour)",
                neighbour="least_neighbour",
            )
        )
        .distinct()
    )
