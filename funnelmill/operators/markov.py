"""Hitting probabilities for a Markov chain estimated from observed transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from funnelmill.operators.checkpoints import checkpoint, join_by_pointer
from funnelmill.operators.combine import sum_by

TOLERANCE = 1e-15


def compute_hitting_probabilities(
    transitions_df: DataFrame, target_state: str
) -> DataFrame:
    """Return the ``visits`` of each ``state`` and its probability (``chance``) of reaching the target state.

    ``transitions_df`` holds the ``count`` of each ``state`` and ``next_state`` pair. ``next_state`` is null
    at a dead end and after the target. The transitions come from finite sequences, so every walk terminates.

    Each iteration squares the transition matrix with a self-join, doubling the walk length, until the
    probability left in transient states is negligible. The target state is absorbing.
    """
    transitions_df, row_count, _ = checkpoint(transitions_df)
    visits_df = transitions_df.groupBy("state").agg(F.sum("count").alias("visits"))
    end_state = when(col("state") == target_state, target_state).otherwise(
        col("next_state")
    )
    one_step_df = join_by_pointer(transitions_df, row_count, visits_df, "state").select(
        "state", end_state.alias("end"), (col("count") / col("visits")).alias("chance")
    )
    is_pending = (col("end") != target_state) & (col("chance") > TOLERANCE)
    matrix = checkpoint(one_step_df.where(col("end").isNotNull()), pending=is_pending)
    while matrix.pending:
        squared_df = (
            join_by_pointer(
                matrix.rows,
                matrix.size,
                matrix.rows.toDF("end", "next_end", "next_chance"),
                "end",
            )
            .groupBy("state", col("next_end").alias("end"))
            .agg(F.sum(col("chance") * col("next_chance")).alias("chance"))
        )
        matrix = checkpoint(squared_df, pending=is_pending)
    absorbed_df = matrix.rows.where(col("end") == target_state).select(
        "state", least("chance", lit(1.0)).alias("chance")
    )
    return sum_by(["state"], visits_df, absorbed_df)
