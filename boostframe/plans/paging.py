"""Keyset pagination over a work list, for jobs that process one model per row."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from boostframe.functions.columns import named


def iter_pages(df: DataFrame, key: str, page_size: int) -> Iterator[pa.Table]:
    """Yield all rows in pages of at most `page_size`, ordered by `key`, which must be unique and non-null."""
    remaining = df
    while True:
        page = remaining.orderBy(named(key)).limit(page_size).toArrow()
        if page.num_rows:
            yield page
        if page.num_rows < page_size:
            return
        remaining = df.filter(named(key) > lit(page[key][-1].as_py()))
