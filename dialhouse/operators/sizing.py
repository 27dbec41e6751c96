"""DataFrame size estimates based on source file statistics, without running a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_INPUT_SETTING = "spark.dialhouse.taskInputBytes"
DEFAULT_TASK_INPUT = 8 * 1024 * 1024

_UNKNOWN_SIZE = 2**63 - 1
# Cap the task count to limit scheduling overhead. Beyond this, tasks get larger and may spill.
_MAX_TASKS = 100_000


def get_source_sizes(df: DataFrame) -> list[tuple[int, int]]:
    """Return the size in bytes and the column count of each source in a DataFrame's logical plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        (int(str(leaf.stats().sizeInBytes())), leaf.output().size())
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate the partition count for a fixed input size per task, with at least one task per core.

    Adaptive query execution (AQE) coalesces partitions by compressed size, a poor predictor of memory use in
    a task that sorts and aggregates several times. AQE does not override an explicit partition count.
    Falls back to the session's shuffle partition count if a source's size is unknown.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(size for df in dfs for size, _ in get_source_sizes(df))
    if total_bytes >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = math.ceil(
        total_bytes / int(spark.conf.get(TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT)))
    )
    return max(min(num_partitions, _MAX_TASKS), spark.sparkContext.defaultParallelism)
