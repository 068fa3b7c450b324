"""SparkSession helpers and recommended settings for these jobs. The library also works with any other session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Clean up checkpoints once no DataFrame references them; training leaves many obsolete ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression is slow on plans that are built in a loop.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "boostframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `settings` extends and overrides the recommended settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_static_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize. The default of 200 is too high for local mode."""
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))
