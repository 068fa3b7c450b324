"""Stream deduplication."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming `dropDuplicates` shuffles all rows with the same key to one task, so each Arrow batch is
    deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key_col].unique(), batch[key_col]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )
