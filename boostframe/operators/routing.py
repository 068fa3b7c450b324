"""Multi-model scoring that routes each row to an ensemble by ID."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from boostframe.ensemble import Ensemble, Header
from boostframe.functions.trees import PART_BYTES, broadcast_kernel
from boostframe.functions.vectors import sparse_fill_value, as_arrow_compatible_bag
from boostframe.kernels.scorer import Scorer, score_bags_by_id
from boostframe.operators.bags import result_type
from boostframe.plans.joins import lookup_join
from boostframe.plans.lineage import materialize
from boostframe.session import get_static_shuffle_partitions
from boostframe.sources.ensembles import HEADER_COLUMNS, PART_NODES, EnsembleStore

# Maximum number of ensembles to broadcast. Together they must also fit within PART_NODES and PART_BYTES.
MAX_SHIPPED_ENSEMBLES = 4096
# Target number of vectors a task holds alongside one ensemble when the store is too large to broadcast.
VECTORS_PER_SHARD = 200_000


class EnsembleRouter:
    """Scores each bag of vectors with the stored ensemble that matches its `ensemble_id`.

    A small store is broadcast to avoid a shuffle. For a large store, each ensemble's bags are partitioned
    into shards of bounded size, and each shard is cogrouped with a replica of only that ensemble's nodes.
    """

    def __init__(self, store: EnsembleStore):
        self._store = store
        self._scorers = None
        self._header_bytes = None
        headers = store.headers.limit(MAX_SHIPPED_ENSEMBLES + 1).toArrow()
        if headers.num_rows > MAX_SHIPPED_ENSEMBLES:
            return
        self._header_bytes = headers.nbytes
        nodes = store.nodes.limit(PART_NODES + 1).toArrow()
        if nodes.num_rows <= PART_NODES:
            scorers = {}
            for row in headers.to_pylist():
                header = Header(*(row[column] for column in HEADER_COLUMNS))
                ensemble_nodes = nodes.filter(
                    pc.equal(nodes["ensemble_id"], row["ensemble_id"])
                )
                scorers[row["ensemble_id"]] = Scorer(
                    Ensemble.from_arrow(header, ensemble_nodes)
                )
            if len(pickled := cloudpickle.dumps(scorers)) <= PART_BYTES:
                self._scorers = broadcast_kernel(pickled)

    def attach(self, rows: DataFrame, key: str, column: str) -> DataFrame:
        """Append `column` from the store's headers with a left join on `key`."""
        return lookup_join(
            rows, self._store.headers.select(key, column), [key], self._header_bytes
        )

    def score(
        self,
        rows: DataFrame,
        bag: str = "array_features",
        output: str = "arrayed_output",
        as_margins: bool = False,
    ) -> DataFrame:
        """Append results in the same format as `score_bags`, preserving all input rows and columns."""
        bags = as_arrow_compatible_bag(rows, bag)
        absent = sparse_fill_value(rows, bag)
        scorers = self._scorers
        if scorers is None:
            return self._score_in_shards(
                rows.withColumn("_bag", bags), output, as_margins, absent
            )

        @arrow_udf(result_type(as_margins))
        def score_routed(ensemble_ids: pa.Array, bag_batch: pa.Array) -> pa.Array:
            return score_bags_by_id(
                scorers(), ensemble_ids, bag_batch, as_margins, absent
            )

        return rows.withColumn(output, score_routed("ensemble_id", bags))

    def _score_in_shards(
        self, rows: DataFrame, output: str, as_margins: bool, absent: float
    ) -> DataFrame:
        shard_count = ceil(
            F.sum(greatest(size("_bag"), lit(1))) / VECTORS_PER_SHARD
        ).alias("_shards")
        shards_per_ensemble = materialize(
            rows.groupBy("ensemble_id")
            .agg(shard_count)
            .join(self._store.headers, "ensemble_id")
        )
        # Repartition the nodes before exploding so that no single task builds every replica of a hot ensemble.
        replicas = (
            shards_per_ensemble.join(self._store.nodes, "ensemble_id", "left")
            .repartition(
                get_static_shuffle_partitions(rows.sparkSession),
                "ensemble_id",
                "round_no",
                "class_no",
                "node_no",
            )
            .withColumn("_shard", explode(sequence(lit(0), col("_shards") - 1)))
        )
        # Both sides of the cogroup derive from `shards_per_ensemble`, so re-alias one to avoid ambiguous columns.
        replicas = replicas.toDF(*replicas.columns)
        with_shard_count = lookup_join(
            rows, shards_per_ensemble.select("ensemble_id", "_shards"), ["ensemble_id"]
        )
        sharded = with_shard_count.withColumn(
            "_shard", pmod(xxhash64("_bag", spark_partition_id()), "_shards")
        )

        def score_shard(bags: pa.Table, nodes: pa.Table) -> pa.Table:
            header = Header(*(nodes[column][0].as_py() for column in HEADER_COLUMNS))
            scorer = Scorer(Ensemble.from_arrow(header, nodes.drop_null()))
            return bags.append_column(
                output, scorer.bags(bags["_bag"].combine_chunks(), as_margins, absent)
            )

        shard_keys = (col("ensemble_id"), col("_shard"))
        schema = StructType(
            [
                *sharded.schema,
                StructField(output, DataType.fromDDL(result_type(as_margins))),
            ]
        )
        matched = sharded.filter("_shard IS NOT NULL")
        unmatched = sharded.filter("_shard IS NULL")
        scored = (
            matched.groupBy(*shard_keys)
            .cogroup(replicas.groupBy(*shard_keys))
            .applyInArrow(score_shard, schema)
        )
        return scored.unionByName(unmatched, allowMissingColumns=True).drop(
            "_bag", "_shards", "_shard"
        )
