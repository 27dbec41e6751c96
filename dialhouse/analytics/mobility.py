"""Graph analytics on subscriber movements between cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dialhouse.functions.decimals import sum_counts
from dialhouse.operators.frames import union_all
from dialhouse.operators.graph import connected_components, pagerank
from dialhouse.operators.ordered import with_previous_row
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import filter_valid_usage, join_events_to_master


def count_moves(feeds: Feeds, within_seconds: int = 1800) -> DataFrame:
    """Count the `moves` from each `source` cell to each `target` cell.

    A move is a pair of consecutive events of one subscriber on different known cells, at most
    `within_seconds` apart. Events with the same timestamp are ordered by cell id.
    """
    cell_usage = join_events_to_master(filter_valid_usage(feeds), feeds, "cell_sites")
    matched_usage = join_events_to_master(cell_usage, feeds, "subscribers")
    visits = matched_usage.select("subscriber_id", "event_ts", "cell_id")
    return (
        with_previous_row(
            visits,
            "subscriber_id",
            "event_ts",
            ["cell_id"],
            within_seconds,
            distinct=True,
        )
        .filter("previous.cell_id <> cell_id")
        .groupBy(expr("previous.cell_id AS source"), expr("cell_id AS target"))
        .agg(expr("count(*) AS moves"))
    )


def compute_cell_pagerank(feeds: Feeds) -> DataFrame:
    """Compute each known cell's outbound and inbound move counts and its PageRank in the mobility graph."""
    moves = materialize(count_moves(feeds), "moves")
    cells = feeds.members("cell_sites").selectExpr("cell_id AS node")
    scores = pagerank(cells, moves.withColumnRenamed("moves", "weight"))
    endpoints = moves.selectExpr(
        "stack(2, source, moves, 0L, target, 0L, moves) AS (node, leaving, entering)"
    )
    return (
        union_all([scores, endpoints])
        .groupBy(expr("node AS cell_id"))
        .agg(
            sum_counts("leaving").alias("moves_out"),
            sum_counts("entering").alias("moves_in"),
            expr("max(score) AS score"),
        )
    )


def cluster_cells(feeds: Feeds, min_moves: int = 5) -> DataFrame:
    """Cluster known cells into connected components, using undirected edges with at least `min_moves` moves."""
    edges = (
        count_moves(feeds)
        .groupBy(
            expr("least(source, target) AS a"), expr("greatest(source, target) AS b")
        )
        .agg(expr("sum(moves) AS moves"))
        .filter(f"moves >= {min_moves}")
    )
    components = connected_components(edges).withColumnRenamed("node", "cell_id")
    return (
        feeds.members("cell_sites")
        .join(components, "cell_id", "left")
        .selectExpr(
            "cell_id",
            "coalesce(component, cell_id) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def cell_mobility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by their centrality in the subscriber mobility graph."""
    return compute_cell_pagerank(read_feeds(spark, data_dir))


def cell_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into areas connected by frequent movement, for planning and fault handling."""
    return cluster_cells(read_feeds(spark, data_dir))
