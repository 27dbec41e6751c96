"""Test graph algorithms and queries against dense linear algebra and flood fill references."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from dialhouse.analytics.mobility import cell_clusters, cell_mobility_rank, count_moves
from dialhouse.models.revenue import tariff_mix_projection
from dialhouse.operators.frames import create_literal_df
from dialhouse.operators.graph import ConvergenceError, connected_components, pagerank
from dialhouse.operators.lookup import repeated_lookup
from tests.support import (
    to_multiset,
    get_executed_plan,
    collect_multiset,
    run_queries_concurrently,
    run_sql,
    read_reference_sql,
)


def solve_pagerank(nodes, edges):
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def flood_fill(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return to_multiset(
        (node, min(component), len(component)) for node, component in components.items()
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcome(request, spark):
    data_dir = request.getfixturevalue(request.param)
    futures = run_queries_concurrently(
        spark, [cell_mobility_rank, cell_clusters, tariff_mix_projection], data_dir
    )
    return data_dir, lambda query: [
        tuple(row.values()) for row in futures[query].result().to_pylist()
    ]


def load_cell_graph(data_dir):
    cells = run_sql(
        data_dir, "SELECT DISTINCT cell_id FROM cell_sites WHERE cell_id <> ''"
    )[1]
    return [cell for (cell,) in cells], run_sql(
        data_dir, read_reference_sql(count_moves, "cell_moves")
    )[1]


def test_pagerank_converges_with_cycle_hub_dangling_and_isolated_nodes(spark):
    edges = (
        [(n, (n + 1) % 13, 1) for n in range(13)]
        + [(n, 0, n) for n in range(13, 30)]
        + [(14, 30, 5)]
    )
    scores_df = pagerank(
        spark.range(32).selectExpr("id AS node"),
        create_literal_df(
            spark, [dict(zip(["source", "target", "weight"], edge)) for edge in edges]
        ),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        solve_pagerank(range(32), edges), rel=1e-7
    )


def test_pagerank_raises_if_it_does_not_converge(spark):
    chain_df = spark.range(60).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight"
    )
    with pytest.raises(ConvergenceError):
        pagerank(spark.range(61).selectExpr("id AS node"), chain_df, max_passes=1)


def test_repeated_lookup_balances_skewed_edges_without_reshuffling_cache(
    shuffling_spark,
):
    edges_df = shuffling_spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS source", "id AS target"
    )
    with repeated_lookup(edges_df, "source") as join_edges:
        joined_df = join_edges(shuffling_spark.range(3000).selectExpr("id AS source"))
        plan = get_executed_plan(joined_df)
        assert not re.search(
            r"Exchange.*\n(.*(Filter|TableCache).*\n)*.*InMemoryTableScan", plan
        )
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert (
        sum(row[1] for row in partition_counts) == 3000
        and max(row[1] for row in partition_counts) < 800
    )


def test_repeated_lookup_caches_small_graph_and_never_broadcasts(spark):
    edges_df = spark.range(300).selectExpr("id % 100 AS source", "id AS target")
    with repeated_lookup(edges_df, "source") as join_edges:
        for num_sources in (100, 10):
            joined_df = join_edges(spark.range(num_sources).selectExpr("id AS source"))
            plan = get_executed_plan(joined_df)
            assert "Broadcast" not in plan and "InMemoryTableScan" in plan
            assert collect_multiset(joined_df) == to_multiset(
                (n % 100, n) for n in range(300) if n % 100 < num_sources
            )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2001, 2700)]
    edges += [tuple(rng.sample(range(3000, 3300), 2)) for _ in range(150)]
    components_df = connected_components(
        create_literal_df(spark, [{"a": a, "b": b} for a, b in edges])
    )
    assert collect_multiset(components_df) == flood_fill(
        {node for edge in edges for node in edge}, edges
    )


def test_cell_ranks_match_exact_pagerank(outcome):
    data_dir, get_rows = outcome
    (cells, moves), ranks = load_cell_graph(data_dir), get_rows(cell_mobility_rank)
    assert to_multiset(row[:3] for row in ranks) == to_multiset(
        (
            cell,
            sum(n for a, _, n in moves if a == cell),
            sum(n for _, b, n in moves if b == cell),
        )
        for cell in cells
    )
    assert {row[0]: row[3] for row in ranks} == pytest.approx(
        solve_pagerank(cells, moves), rel=1e-7
    )


def test_cell_clusters_match_flood_fill(outcome):
    data_dir, get_rows = outcome
    cells, moves = load_cell_graph(data_dir)
    move_counts = {(a, b): n for a, b, n in moves}
    edges = [
        (a, b)
        for (a, b), n in move_counts.items()
        if n + move_counts.get((b, a), 0) >= 5
    ]
    assert to_multiset(get_rows(cell_clusters)) == flood_fill(cells, edges)


def test_tariff_mix_matches_reference_markov_chain(outcome):
    data_dir, get_rows = outcome
    tariffs = {
        code
        for (code,) in run_sql(data_dir, "SELECT tariff_code FROM tariffs")[1]
        if code
    }
    fees = run_sql(
        data_dir,
        """SELECT subscriber_id, month(op_ts), tariff_code FROM billing
           WHERE year(op_ts) = 2026 AND charge_type = 'monthly_fee' AND amount IS NOT NULL
             AND subscriber_id IN (SELECT nullif(subscriber_id, '') FROM subscribers)
           ORDER BY op_ts, tariff_code""",
    )[1]
    monthly_tariffs = {
        (sub_id, month): code for sub_id, month, code in fees if code in tariffs
    }
    transitions, mix = {}, {}
    for tariff in tariffs:
        months = [
            (sub_id, month)
            for (sub_id, month), code in monthly_tariffs.items()
            if code == tariff
        ]
        transitions[tariff] = [
            monthly_tariffs.get((sub_id, month + 1))
            for sub_id, month in months
            if month < 12
        ] or [tariff]
        mix[tariff] = sum(month == 12 for _, month in months)
    expected = {}
    for months_ahead in range(13):
        expected |= {(tariff, months_ahead): count for tariff, count in mix.items()}
        mix = {
            b: sum(
                mix[a] * transitions[a].count(b) / len(transitions[a]) for a in tariffs
            )
            for b in tariffs
        }
    assert {
        row[:2]: row[2] for row in get_rows(tariff_mix_projection)
    } == pytest.approx(expected)
