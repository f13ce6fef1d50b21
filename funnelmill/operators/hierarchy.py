"""Operators on hierarchies with at most one parent per node, supporting arbitrary depth and cycles.

Both operators use pointer jumping: each iteration doubles the distance a pointer spans, so the
iteration count is logarithmic in the depth and no node is ever paired with all of its ancestors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from funnelmill.operators.checkpoints import Checkpoint, checkpoint, join_by_pointer
from funnelmill.operators.combine import union_by_name, sum_by


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given its ``parent`` (null or another node).

    Both are null for a node that is on a cycle or leads into one.
    """
    is_unresolved = ~col("at_root")
    current = checkpoint(
        nodes_df.select(
            "node",
            coalesce("parent", "node").alias("root"),
            col("parent").isNotNull().cast("bigint").alias("depth"),
            col("parent").isNull().alias("at_root"),
        ),
        pending=is_unresolved,
    )
    resolved_dfs = []
    # If an iteration resolves no nodes, the remaining nodes can never reach a root.
    while 0 < current.pending < current.size:
        ancestors_df = union_by_name(*resolved_dfs, current.rows).toDF(
            "root", "next_root", "next_depth", "next_at_root"
        )
        next_df = join_by_pointer(
            current.rows.where(is_unresolved), current.pending, ancestors_df, "root"
        ).select(
            "node",
            col("next_root").alias("root"),
            (col("depth") + col("next_depth")).alias("depth"),
            col("next_at_root").alias("at_root"),
        )
        resolved_dfs.append(current.rows.where("at_root"))
        current = checkpoint(next_df, pending=is_unresolved)
    result_cols = [
        when(col("at_root"), col(name)).alias(name) for name in ("root", "depth")
    ]
    return union_by_name(*resolved_dfs, current.rows).select("node", *result_cols)


def subtree_totals(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each ``node`` and all of its descendants.

    A null or unknown ``parent`` ends the ancestor chain. Nodes on a cycle are descendants of each
    other, so they all get the total of the cycle and every subtree attached to it.
    """
    initial_df = nodes_df.select(
        "node",
        col("parent").alias("above"),
        col("node").alias("lowest"),
        lit(True).alias("reached"),
        *measures,
    )
    current = initial = checkpoint(initial_df)
    while current.pending:
        current = checkpoint(_pointer_jump(current, measures), pending=col("changed"))

    # After convergence, only cycle nodes are ``reached``, every remaining pointer targets one, and their
    # ``lowest`` is the cycle's smallest node. Their sums are overcounted, so recompute them.
    cycle_nodes_df = current.rows.where("reached").select("node", "lowest")
    contributors_df = current.rows.where(col("above").isNotNull()).select(
        "node", "above"
    )
    contributors_df = contributors_df.join(
        initial.rows.select("node", *measures), "node"
    )
    partial_sums_df = sum_by(["above"], contributors_df.drop("node")).join(
        cycle_nodes_df.toDF("above", "lowest"), "above"
    )
    cycle_totals_df = join_by_pointer(
        cycle_nodes_df,
        current.size,
        sum_by(["lowest"], partial_sums_df.drop("above")),
        "lowest",
    )
    return union_by_name(current.rows.where(~col("reached")), cycle_totals_df).select(
        "node", *measures
    )


def _pointer_jump(current: Checkpoint, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the pointer distance from d to 2d.

    At distance d, ``above`` is the ancestor d levels up, ``lowest`` is the smallest node on the path
    to it, and the measures cover the nodes fewer than d levels down.
    """
    nodes_df = current.rows
    ancestors_df = nodes_df.select("node", "above", "lowest").toDF(
        "above", "next_above", "next_lowest"
    )
    descendant_sums_df = nodes_df.groupBy(col("above").alias("node")).agg(
        struct(*[try_sum(name).alias(name) for name in measures]).alias("below")
    )
    min_node = least("lowest", "next_lowest")
    is_reached = col("below").isNotNull()
    sum_exprs = [
        when(is_reached, try_add(name, f"below.{name}"))
        .otherwise(col(name))
        .alias(name)
        for name in measures
    ]
    return (
        join_by_pointer(nodes_df, current.size, ancestors_df, "above", "left")
        .join(descendant_sums_df, "node", "left")
        .select(
            "node",
            col("next_above").alias("above"),
            min_node.alias("lowest"),
            is_reached.alias("reached"),
            *sum_exprs,
            (
                (is_reached != col("reached"))
                | (is_reached & (min_node != col("lowest")))
            ).alias("changed"),
        )
    )
