"""Idempotent streaming sinks. Writes are keyed by batch ID, so replaying a batch does not change the output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from boostframe.sources.folders import VersionStore
from boostframe.sources.keyed_table import KeyedTable
from boostframe.sources.tables import create_small_dataframe
from boostframe.streaming.runner import run_until_idle


def append_stream(
    stream_df: DataFrame,
    path: str,
    schema: str,
    process_batch: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Append the result of `process_batch(batch_df, batch_id)` for each micro-batch, and return the full table.

    The output is a plain Parquet table partitioned by batch. Writing a batch does not access any other batch.
    """
    spark = stream_df.sparkSession
    versions = VersionStore(spark, f"{path}/table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not versions.publish(
            lambda output_path: process_batch(batch_df, batch_id).write.parquet(
                output_path
            ),
            batch_id,
        ):
            _force_evaluation(batch_df)

    run_until_idle(spark, stream_df.writeStream.foreachBatch(append_batch), path)
    if not versions.exists(0):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(versions.path, recursiveFileLookup=True)


def upsert_stream(
    stream_df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert each micro-batch's new or updated rows into a `KeyedTable`, and return its contents."""
    table = KeyedTable(
        stream_df.sparkSession,
        f"{path}/table",
        stream_df.schema.toNullable().toDDL(),
        key_cols,
        newest_by,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            _force_evaluation(batch_df)

    run_until_idle(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        path,
    )
    return table.read()


def _force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate an already written batch with a no-op write, so that the state store is still updated."""
    batch_df.write.format("noop").mode("append").save()
