"""Runs a streaming query until all available input has been processed."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from boostframe.session import get_static_shuffle_partitions

# These jobs have no watermark, so state grows with the number of keys. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_until_idle(spark: SparkSession, writer: DataStreamWriter, path: str) -> None:
    """Process all available data, resuming from the checkpoint under `path`."""
    with _temporary_session_defaults(
        spark,
        {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_static_shuffle_partitions(spark)),
        },
    ):
        query = (
            writer.option("checkpointLocation", f"{path}/progress")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
