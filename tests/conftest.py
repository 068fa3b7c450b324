import os

import pytest

from boostframe import build_session
from tests.builders import write_edge_case_tables
from tests.result_columns import assert_result_schema


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Use four cores and retry a failed task once.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Over TCP, delayed ACKs add 40 ms to each small round trip to a Python worker.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Keep small shuffles in several partitions, as they would be on a cluster.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("boostframe-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory containing the sf0.001 tables plus synthetic edge-case rows."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir
    )
    return output_dir


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the sf0.01 dataset, which is large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def run(spark, data_dir):
    """Provide a function that runs a built-in job on `data_dir`, checks its schema and returns a pandas DataFrame."""

    def run_job(job, **options):
        return (
            assert_result_schema(job.__name__, job(spark, data_dir, **options))
            .toArrow()
            .to_pandas()
        )

    return run_job
