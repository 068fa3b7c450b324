"""The distributed state of a training run, and the pass that aggregates gradients over it."""

import math
import pickle
from collections.abc import Callable, Mapping, Sequence
from functools import cache

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, expr, xxhash64
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from boostframe.ensemble import Header
from boostframe.kernels import histograms
from boostframe.kernels.cells import BLOCK_DTYPES, to_blocks
from boostframe.plans.lineage import materialize
from boostframe.training.settings import Settings
from boostframe.training.validation import validate_cells

BLOCK_SCHEMA = ", ".join(["segment int", *(f"{name} binary" for name in BLOCK_DTYPES)])
SUMS_SCHEMA = StructType(
    [StructField("task_no", LongType()), StructField("sums", BinaryType())]
)

# Minimum work per task (cells x features x margins), to amortize task startup overhead.
LEAST_TASK_WORK = 300_000
MOST_TASK_BYTES = 256 << 20
# Partial sums are merged on the executors with this fan-in until their total size is at most COLLECT_BYTES.
MERGE_FAN_IN = 32
COLLECT_BYTES = 32 << 20


class CachedBlocks:
    """Cells and their margins, cached on the executors and backed by a reliable checkpoint.

    Margins are updated lazily: each pass applies the pending trees on the fly, and `store_margins` periodically
    persists the result. Recovering from a lost executor therefore takes one re-read of its checkpoint files.
    """

    def __init__(
        self,
        cells_df: DataFrame,
        header: Header,
        base_margins: Mapping[int, list[float]],
        settings: Settings,
    ):
        """`base_margins` holds each segment's initial margins; a `start` column in `cells_df` is added to them."""
        cells_df = materialize(cells_df)
        agg_exprs = [
            count("*").alias("cells"),
            bit_xor(xxhash64("hash", "rows")).alias("data_hash"),
        ]
        self._census = validate_cells(
            cells_df, header, col("bins").isNotNull(), ["segment"], agg_exprs
        )
        cell_count = sum(stats.cells for stats in self._census)
        margin_count = sum(
            stats.cells * len(base_margins[stats.segment]) for stats in self._census
        )
        cores = cells_df.sparkSession.sparkContext.defaultParallelism
        self._tasks = settings.num_workers or _choose_task_count(
            cell_count, margin_count, header.num_features, cores
        )
        self._storage = (
            StorageLevel.DISK_ONLY
            if settings.use_external_memory
            else StorageLevel.MEMORY_AND_DISK_DESER
        )

        # The count aggregation has already distributed even the largest segment evenly, so only shuffle if there are
        # too few partitions. Sorting makes the summation order deterministic.
        has_enough_partitions = cells_df.rdd.getNumPartitions() >= self._tasks
        partitioned_df = (
            cells_df.coalesce(self._tasks)
            if has_enough_partitions
            else cells_df.repartition(self._tasks, "hash")
        )
        blocks_df = partitioned_df.sortWithinPartitions("segment", "hash").mapInArrow(
            _task(to_blocks, base_margins), BLOCK_SCHEMA
        )
        self._blocks = blocks_df.persist(self._storage)
        self.cells_per_task = cell_count / self._tasks
        self.data_hash = sum(stats.data_hash for stats in self._census)

    def row_count(self, segment: int | None) -> int:
        return sum(stats.rows for stats in self._census if stats.segment == segment)

    def sums(self, requests: Sequence[dict]) -> list[np.ndarray]:
        """Compute the losses and histograms for every model's request in a single pass over the blocks."""
        end_offsets = np.cumsum([request["size"] for request in requests])
        partial_sums_df, task_count = (
            self._blocks.mapInArrow(
                _task(histograms.sum_blocks, requests), SUMS_SCHEMA
            ),
            self._tasks,
        )
        while task_count > 1 and task_count * end_offsets[-1] * 8 > COLLECT_BYTES:
            task_count = math.ceil(task_count / MERGE_FAN_IN)
            repartitioned_df = partial_sums_df.repartitionById(
                task_count, expr(f"int(task_no DIV {MERGE_FAN_IN})")
            )
            partial_sums_df = repartitioned_df.sortWithinPartitions(
                "task_no"
            ).mapInArrow(_task(histograms.merge_sums), SUMS_SCHEMA)
        return np.split(
            sum(
                np.frombuffer(entry.as_buffer())
                for entry in partial_sums_df.toArrow()["sums"]
            ),
            end_offsets[:-1],
        )

    def store_margins(self, requests: Sequence[dict]) -> None:
        """Apply the requests' pending trees to the stored margins."""
        blocks_df = materialize(
            self._blocks.mapInArrow(
                _task(histograms.update_blocks, requests), BLOCK_SCHEMA
            )
        )
        self.close()
        self._blocks = blocks_df.persist(self._storage)

    def close(self) -> None:
        self._blocks.unpersist()


def _choose_task_count(cells: int, margins: int, features: int, cores: int) -> int:
    """Choose one task per core, or fewer for small workloads and more if the blocks would be too large."""
    block_bytes = cells * (2 * features + 24) + 8 * margins
    return max(
        min(math.ceil(margins * features / LEAST_TASK_WORK), cores),
        math.ceil(block_bytes / MOST_TASK_BYTES),
    )


_serialize_cached = cache(cloudpickle.dumps)


def _task(kernel: Callable, *arguments: object) -> Callable:
    """Wrap a kernel as a function of a partition's batches. The kernel is serialized once, not on every pass."""
    serialized_kernel = _serialize_cached(kernel)
    return lambda batches: pickle.loads(serialized_kernel)(batches, *arguments)
