"""A Parquet table that supports upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from boostframe.sources.folders import VersionStore
from boostframe.sources.tables import read_parquet_folders

# Batches whose number is a multiple of this write a full snapshot, which bounds read cost.
SNAPSHOT_EVERY = 32


class KeyedTable:
    """A merge-on-read table keeping the row with the largest `newest_by` values per key; ties go to the latest batch.

    An upsert writes only its own rows, so its cost does not grow with the table; reads merge the batches
    since the last snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._schema = f"{schema}, batch_no bigint"
        self._keys = keys
        self._newest_by = newest_by

    def upsert(self, rows: DataFrame, batch_no: int | None = None) -> bool:
        """Upsert `rows` atomically. Return False and leave the table unchanged if `batch_no` is already committed.

        Without `newest_by`, a batch cannot be deduplicated, so its keys must be unique.
        """
        if batch_no is not None:
            return self._commit(rows, batch_no)
        while not self._commit(rows, self._versions.next_number()):
            continue
        return True

    def read(self) -> DataFrame:
        versions = self._live_numbers()
        rows = self._batches(versions)
        return (self._newest(rows) if len(versions) > 1 else rows).drop("batch_no")

    def _commit(self, rows: DataFrame, batch_no: int) -> bool:
        rows = rows.withColumn("batch_no", lit(batch_no).cast("bigint"))
        if batch_no and batch_no % SNAPSHOT_EVERY == 0:
            recent_versions = list(
                filter(
                    self._versions.exists, range(batch_no - SNAPSHOT_EVERY, batch_no)
                )
            )
            active_versions = (
                recent_versions
                if batch_no - SNAPSHOT_EVERY in recent_versions
                else self._live_numbers()
            )
            rows = self._newest(self._batches(active_versions).unionByName(rows))
        elif self._newest_by:
            rows = self._newest(rows)
        return self._versions.publish(rows.write.parquet, batch_no)

    def _live_numbers(self) -> list[int]:
        versions = self._versions.numbers()
        latest_snapshot = max(
            (version for version in versions if version % SNAPSHOT_EVERY == 0),
            default=0,
        )
        return [version for version in versions if version >= latest_snapshot]

    def _batches(self, numbers: Sequence[int]) -> DataFrame:
        return read_parquet_folders(
            self._spark,
            [self._versions.folder(version) for version in numbers],
            self._schema,
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name not in self._keys))
        latest_values = max_by(values, struct(*self._newest_by, "batch_no")).alias(
            "newest"
        )
        return (
            rows.groupBy(*self._keys)
            .agg(latest_values)
            .select(*self._keys, "newest.*")
            .select(rows.columns)
        )
