"""Empty-result handling for training jobs with no usable input rows."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from boostframe.sources.tables import create_small_dataframe
from boostframe.training.validation import NoUsableRowsError

Job = Callable[..., DataFrame]


def return_empty_if_no_usable_rows(schema: str) -> Callable[[Job], Job]:
    """Decorate a job to return an empty DataFrame with `schema`, without saving a model, on `NoUsableRowsError`."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except NoUsableRowsError:
                return create_small_dataframe(spark, [], schema)

        return wrapper

    return decorator
