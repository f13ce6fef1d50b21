"""Test the DataFrame operators against plain Python reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from funnelmill.functions.times import MICROS_PER_MINUTE, from_epoch_micros
from funnelmill.operators.checkpoints import checkpoint, with_group_totals
from funnelmill.operators.components import connected_components
from funnelmill.operators.hierarchy import find_roots, subtree_totals
from funnelmill.operators.markov import compute_hitting_probabilities
from funnelmill.operators.quantiles import (
    nearest_rank,
    upper_median,
    select_order_statistics,
)
from funnelmill.operators.sequences import Timelines
from funnelmill.operators.skew import find_hot_keys, skew_join, split_by_hot_keys
from tests.comparison import assert_same_rows, rows_of
from tests.scale import max_task_row_share
from tests.tables import make_df


def numbers(spark, column_names: str, rows):
    return make_df(spark, dict.fromkeys(column_names.split(), "bigint"), list(rows))


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with rows split evenly between key 1, null keys and unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id + 1 END AS key"
    return spark.range(0, 30_000, numPartitions=32).selectExpr(key_expr)


def test_finds_hot_keys_from_sample(lopsided):
    assert set(find_hot_keys(lopsided, "key", lopsided.count())) == {1, None}


def test_split_by_hot_keys_preserves_all_rows(lopsided):
    assert [df.count() for df in split_by_hot_keys(lopsided, "key", {1: 2})] == [
        20_000,
        10_000,
    ]
    assert [
        df.count() for df in split_by_hot_keys(lopsided, "key", {1: 2, None: 2})
    ] == [10_000, 20_000]


def test_salted_join_distributes_hot_and_null_keys(spark, lopsided, at_scale):
    lookup_df = spark.range(30_000).toDF("key")
    assert max_task_row_share(lopsided.join(lookup_df, "key", "left")) > 0.3
    assert (
        max_task_row_share(skew_join(lopsided, lookup_df, "key", {1: 43, None: 43}))
        < 0.12
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = numbers(
        spark,
        "key n",
        [(key, n) for n, key in enumerate([1, 1, 1, 2, 3, 3, 4, None, None])],
    )
    lookup_df = numbers(
        spark, "key value", [(1, 10), (1, 11), (2, 20), (5, 50), (None, 0)]
    )
    salted_df = skew_join(df, lookup_df, "key", {1: 8, 3: 2, None: 3}, how)
    assert rows_of(salted_df) == rows_of(df.join(lookup_df, "key", how))


def test_group_totals_are_populated_for_non_null_keys_only(spark, at_scale):
    df = numbers(spark, "key n", [(1, n) for n in range(20)] + [(2, 5), (None, 6)])
    totals_df = with_group_totals(df, "key", F.sum("n").alias("total"))
    assert Counter(rows_of(totals_df, "key", "total")) == {
        (1, 190): 20,
        (2, 5): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize("hot", [{}, {1: 4}, {1: 4, 2: 2, 3: 2}])
def test_timeline_results_are_independent_of_hot_keys(spark, hot):
    rng = Random(5)
    timestamps = [
        datetime(1969, 12, 31, 20) + timedelta(minutes=20 * rng.randrange(40))
        for _ in range(150)
    ]
    events = [(rng.choice([1, 1, 2, 3]), ts, rng.randrange(30)) for ts in timestamps]
    expected = []
    for _, timeline in groupby(sorted(set(events)), key=lambda event: event[0]):
        for previous, event in pairwise([None, *timeline]):
            expected.append((*event, previous and previous[2]))
            if event[2] == 0:
                break

    df = make_df(
        spark,
        {"key": "bigint", "at": "timestamp_ntz", "n": "int"},
        events + events[:40],
    )
    timelines = (
        Timelines.of(df, "key", ["at", "n"], hot)
        .until_first(col("n") == 0)
        .with_previous("before", "n")
    )
    assert rows_of(timelines.rows, "key", "at", "n", "before.n") == expected


@pytest.mark.parametrize(
    "step", [MICROS_PER_MINUTE, 0], ids=["over weeks", "at one instant"]
)
def test_hot_key_timeline_sort_is_distributed_across_tasks(spark, step):
    df = spark.range(30_000).select(
        expr("if(id % 3 = 0, 1, id)").alias("key"), col("id").alias("n")
    )
    df = df.withColumn("at", from_epoch_micros(col("n") * step))

    def measure_skew(hot_keys: dict) -> float:
        lagged_df = (
            Timelines.of(df, "key", ["at", "n"], hot_keys)
            .with_previous("before", "n")
            .rows
        )
        return max_task_row_share(lagged_df.where("n > nvl(before.n, -1)"))

    assert measure_skew({}) > 0.3
    assert measure_skew({1: 64}) < 0.12


def test_percentiles_are_exact_for_hot_and_regular_keys(spark, at_scale):
    rng = Random(7)
    groups = {
        1: [rng.choice([0, 0, rng.randint(-(2**31), 2**31)]) for _ in range(400)],
        2: [rng.randint(-(2**40), 2**40) for _ in range(201)],
        3: [4, 1, 3, 2],
        4: [-9],
    }
    df = numbers(
        spark,
        "key n",
        [(key, n) for key, group in groups.items() for n in (*group, None)]
        + [(5, None)],
    )
    result_df = select_order_statistics(
        checkpoint(df), ["key"], "n", {"p90": nearest_rank(90), "upper": upper_median}
    )
    assert rows_of(result_df) == [
        (
            key,
            sorted(group)[math.ceil(len(group) * 9 / 10) - 1],
            sorted(group)[len(group) // 2],
        )
        for key, group in groups.items()
    ]


@pytest.fixture
def parents():
    """Return a parent map with a deep chain, a wide fan-out, cycles of length 1, 2 and 5, and branches into cycles."""
    chain = {0: None} | {node: node - 1 for node in range(1, 21)}
    siblings = {node: 3 for node in range(30, 50)}
    cycles = {60: 60, 61: 62, 62: 61, 70: 73, 73: 71, 71: 74, 74: 72, 72: 70}
    return chain | siblings | cycles | {55: 72, 56: 55, 57: 56, 58: 60, 99: None}


def get_node_and_ancestors(node: int, parents: dict) -> list[int]:
    """Return the node followed by its distinct ancestors."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_roots_and_depths_with_cycles(spark, parents):
    paths = [get_node_and_ancestors(node, parents) for node in parents]
    expected = [
        (
            (path[0], path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (path[0], None, None)
        )
        for path in paths
    ]
    assert_same_rows(
        find_roots(numbers(spark, "node parent", parents.items())).collect(), expected
    )


def test_subtree_totals_count_each_node_once_in_cycles(spark, parents):
    parents |= {98: 12345}
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(get_node_and_ancestors(node, parents), node + 1))
    nodes_df = numbers(
        spark,
        "node parent weight",
        [(node, parent, node + 1) for node, parent in parents.items()],
    )
    assert dict(subtree_totals(nodes_df, ["weight"]).collect()) == expected


def test_connected_components_of_long_chains_with_random_ids(spark):
    nodes = Random(11).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:297], nodes[297:299]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (nodes[299], nodes[299])
    ]
    result_df = connected_components(numbers(spark, "one other", edges + edges[:5]))
    assert_same_rows(
        result_df.collect(), [(node, min(chain)) for chain in chains for node in chain]
    )


def test_hitting_probabilities_match_linear_system_solution(spark):
    transitions = [
        ("a", "b", 50),
        ("a", None, 950),
        ("b", "a", 1),
        ("b", "goal", 400),
        ("b", "lost", 599),
    ]
    transitions += [("goal", None, 400), ("lost", None, 599)]
    states = ["a", "b", "goal", "lost"]
    visits = defaultdict(int)
    transition_matrix = np.zeros((4, 4))
    for state, next_state, count in transitions:
        visits[state] += count
        if next_state:
            transition_matrix[states.index(state), states.index(next_state)] = (
                count / 1_000
            )
    probabilities = np.linalg.solve(np.eye(4) - transition_matrix, [0, 0, 1, 0])

    df = make_df(
        spark,
        {"state": "string", "next_state": "string", "count": "bigint"},
        transitions,
    )
    assert_same_rows(
        compute_hitting_probabilities(df, "goal").collect(),
        zip(states, visits.values(), probabilities),
    )


def test_hitting_probabilities_converge_for_long_random_walks(spark):
    transitions = [
        ("a", "b", 998),
        ("a", "goal", 1),
        ("a", None, 1),
        ("b", "a", 998),
        ("goal", None, 1),
    ]
    df = make_df(
        spark,
        {"state": "string", "next_state": "string", "count": "bigint"},
        transitions,
    )
    assert_same_rows(
        compute_hitting_probabilities(df, "goal").collect(),
        [("a", 1000, 0.5), ("b", 998, 0.5), ("goal", 1, 1.0)],
    )
