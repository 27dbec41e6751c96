"""Rules for identifying cells with poor call quality."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Predicate on the `call_count_aggregates` columns: the call success rate is below 90%.
IS_LOW_SUCCESS_RATE = "successes < attempts * 0.9"


def call_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum call attempts and successes over cell measurements."""
    return [
        expr("sum(call_attempts) AS attempts"),
        expr("sum(call_successes) AS successes"),
    ]
