"""Checkpointing and staging on shared storage, so intermediate results survive executor loss."""

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from boostframe.session import is_local_mode

logger = logging.getLogger(__name__)

SCRATCH_DIR_ENV_VAR = "BOOSTFRAME_SCRATCH_DIR"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may do without one. It uses the folder in the environment variable
    BOOSTFRAME_SCRATCH_DIR, or else one in its warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = (
            os.environ.get(SCRATCH_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/boostframe-scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    logger.info("%s goes to %s", prefix, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so that all later reads and retries see the same rows."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Materialize `df` as a new Parquet table, which is compressed and supports column pruning.

    `partition_by` may name the last column, enabling partition pruning for filters on it.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
