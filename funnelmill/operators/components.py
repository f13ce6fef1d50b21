"""Connected components, computed without enumerating all pairs within a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from funnelmill.operators.checkpoints import (
    checkpoint,
    join_by_pointer,
    with_group_totals,
)
from funnelmill.operators.combine import union_by_name
from funnelmill.operators.hierarchy import find_roots


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Connect each node to the smallest node with the same value, giving n edges instead of n squared."""
    return with_group_totals(df, value_col, F.min(node_col).alias("_smallest")).select(
        node_col, "_smallest"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another with its ``component``, the smallest reachable node.

    ``edges_df`` has two node columns. Each node is hooked to its smallest neighbour, the resulting
    trees are contracted to their roots, and the algorithm recurses on the edges between roots.
    Every two levels of recursion at least halve the node count, regardless of path length.
    """
    normalized_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"), least(*edges_df.columns).alias("low")
    )
    unique_edges_df, edge_count, _ = checkpoint(
        normalized_df.where(col("high") != col("low")).distinct()
    )
    if not edge_count:
        return unique_edges_df.toDF("node", "component")

    candidate_parents_df = union_by_name(
        unique_edges_df.toDF("node", "parent"),
        unique_edges_df.select(col("low").alias("node")),
    )
    roots_df = find_roots(
        candidate_parents_df.groupBy("node").agg(F.min("parent").alias("parent"))
    ).select("node", "root")
    root_edges_df = unique_edges_df
    for endpoint in ("low", "high"):
        root_edges_df = join_by_pointer(
            root_edges_df,
            edge_count,
            roots_df.toDF(endpoint, f"{endpoint}_root"),
            endpoint,
        )
    components_df = connected_components(
        root_edges_df.select("high_root", "low_root")
    ).toDF("root", "component")
    return join_by_pointer(
        roots_df, 2 * edge_count, components_df, "root", "left"
    ).select("node", coalesce("component", "root").alias("component"))
