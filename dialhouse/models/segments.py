"""Behavioural segmentation of subscribers by service mix and usage volume."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, ln

from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import filter_valid_usage, join_summary_to_master

SERVICE_SHARES = {"voice_share": "VOICE", "sms_share": "SMS", "data_share": "DATA"}


def segment_subscribers(
    feeds: Feeds, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each subscriber's event count, `SERVICE_SHARES` and k-means `cluster`.

    The features are the standardized shares and log event count. K-means can converge to a poor
    local optimum, so it is run with several seeds and the model with the lowest cost is kept.
    """
    usage_df = (
        filter_valid_usage(feeds)
        .groupBy("subscriber_id")
        .agg(
            expr("count(*) AS events"),
            *(
                expr(f"count_if(service_code = '{code}') / count(*) AS {name}")
                for name, code in SERVICE_SHARES.items()
            ),
        )
    )
    profiles_df = materialize(
        join_summary_to_master(usage_df, feeds, "subscribers"), "usage-profiles"
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    assembler = VectorAssembler(
        inputCols=[*SERVICE_SHARES, "log_events"], outputCol="raw"
    )
    assembled_df = assembler.transform(
        profiles_df.withColumn("log_events", ln("events"))
    )
    scaled_df = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    # Only the row solver handles fewer distinct points than clusters.
    estimators = (
        KMeans(
            k=num_clusters, seed=seed, tol=0.01, solver="row", predictionCol="cluster"
        )
        for seed in range(num_runs)
    )
    models = run_concurrently(
        profiles_df.sparkSession,
        (partial(kmeans.fit, scaled_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*profiles_df.columns, "cluster")


def subscriber_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers into five behavioural segments."""
    return segment_subscribers(read_feeds(spark, data_dir))
