"""Check that every job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from boostframe.cli import jobs
from tests.builders import get_executed_plan
from tests.comparing import assert_matches_sql
from tests.result_columns import RESULT_COLUMNS, assert_result_schema

SQL_BY_JOB = {
    name: sql
    for name, job in jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (
        sql := getattr(
            import_module(f"{job.__module__}_sql"), f"{name.upper()}_SQL", None
        )
    )
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, odd_dir, name):
    result_df = assert_result_schema(name, jobs()[name](spark, odd_dir))
    plan = get_executed_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert_matches_sql(result_df, odd_dir, SQL_BY_JOB[name])


def test_every_job_has_expected_schema_defined():
    assert set(RESULT_COLUMNS) == set(jobs())
