"""Table storage for ensembles: `ensembles` has one row per model and `tree_nodes` has one row per node."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boostframe.ensemble import NODE_SCHEMA, Ensemble, Header, Tree
from boostframe.sources.tables import (
    SCHEMAS,
    read_table,
    create_small_dataframe,
    table_path,
)

# Maximum number of nodes per chunk collected to the driver, unless a single tree is larger.
PART_NODES = 250_000

HEADER_COLUMNS = ("task", "num_features", "num_margins", "base_margin", "missing_value")


@dataclass(frozen=True)
class NodeTable:
    """An ensemble backed by a DataFrame of tree nodes."""

    header: Header
    nodes: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, ensemble: Ensemble) -> "NodeTable":
        return cls(
            ensemble.header, spark.createDataFrame(ensemble.to_arrow()).coalesce(1)
        )

    def load(self) -> Ensemble:
        """Collect all trees into driver memory. Scoring and training only need `parts`."""
        return Ensemble(
            self.header, tuple(tree for chunk in self.parts() for tree in chunk.trees)
        )

    def parts(self) -> Iterator[Ensemble]:
        """Yield ordered chunks whose margins sum to the total. Each has one tree or at most `PART_NODES` nodes."""
        if self._whole is not None:
            yield self._whole
            return
        tree_index = col("round_no").cast("bigint") * self.header.num_margins + col(
            "class_no"
        )
        min_index, max_index = self.nodes.agg(
            F.min(tree_index), F.max(tree_index)
        ).first()
        if min_index == max_index:
            yield Ensemble.from_arrow(self.header, self.nodes.toArrow())
            return
        in_first_half = tree_index <= (min_index + max_index) // 2
        yield from NodeTable(self.header, self.nodes.filter(in_first_half)).parts()
        yield from NodeTable(
            replace(self.header, base_margin=0.0), self.nodes.filter(~in_first_half)
        ).parts()

    @cached_property
    def last_round(self) -> int:
        return (
            self._whole.last_round
            if self._whole
            else self.nodes.agg(F.max("round_no")).first()[0]
        )

    def extended(self, trees: Iterable[Tree]) -> "NodeTable":
        """Return a copy with `trees` appended. Their round numbers must start at 1 and are offset by `last_round`."""
        new_nodes = NodeTable.of(
            self.nodes.sparkSession, Ensemble(self.header, tuple(trees))
        ).nodes
        renumbered_nodes = new_nodes.withColumn(
            "round_no", col("round_no") + self.last_round
        )
        return replace(self, nodes=self.nodes.unionByName(renumbered_nodes))

    @cached_property
    def _whole(self) -> Ensemble | None:
        nodes = self.nodes.limit(PART_NODES + 1).toArrow()
        return (
            Ensemble.from_arrow(self.header, nodes)
            if nodes.num_rows <= PART_NODES
            else None
        )


@dataclass(frozen=True)
class EnsembleStore:
    """A collection of ensembles, each with an ID and a name."""

    headers: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "EnsembleStore":
        return cls(
            read_table(spark, folder, "ensembles"),
            read_table(spark, folder, "tree_nodes"),
        )

    @classmethod
    def of(
        cls, spark: SparkSession, ensembles: Mapping[str, Ensemble], first_id: int = 1
    ) -> "EnsembleStore":
        """Create a store from ensembles keyed by name, assigning sequential IDs starting at `first_id`."""
        headers = []
        node_tables = [
            NODE_SCHEMA.insert(0, pa.field("ensemble_id", pa.int64())).empty_table()
        ]
        for ensemble_id, (name, ensemble) in enumerate(ensembles.items(), first_id):
            if ensemble.header.double_precision:
                raise ValueError(
                    f"a store cannot hold the double-precision thresholds of {name}"
                )
            headers.append(
                (
                    ensemble_id,
                    name,
                    *(getattr(ensemble.header, column) for column in HEADER_COLUMNS),
                )
            )
            table = ensemble.to_arrow()
            node_tables.append(
                table.add_column(
                    0, "ensemble_id", pa.repeat(ensemble_id, table.num_rows)
                )
            )
        nodes_df = spark.createDataFrame(pa.concat_tables(node_tables).combine_chunks())
        return cls(
            create_small_dataframe(spark, headers, SCHEMAS["ensembles"]),
            nodes_df.withColumn("threshold", col("threshold").cast("float")).coalesce(
                1
            ),
        )

    def append_to(self, folder: str) -> None:
        """Append to the store in `folder`. Nodes are written first so that a listed ensemble is always complete."""
        self.nodes.write.mode("append").parquet(table_path(folder, "tree_nodes"))
        self.headers.write.mode("append").parquet(table_path(folder, "ensembles"))

    def named(self, name: str) -> NodeTable:
        return self._only(col("ensemble_name") == name, repr(name))

    def with_id(self, ensemble_id: int | None) -> NodeTable:
        return self._only(col("ensemble_id") == ensemble_id, f"with id {ensemble_id}")

    def table_of(self, header: Mapping) -> NodeTable:
        """Return the node table for a row of `headers`."""
        nodes_df = self.nodes.filter(col("ensemble_id") == header["ensemble_id"]).drop(
            "ensemble_id"
        )
        return NodeTable(
            Header(*(header[column] for column in HEADER_COLUMNS)),
            nodes_df.withColumn("threshold", col("threshold").cast("double")),
        )

    def _only(self, condition: Column, description: str) -> NodeTable:
        matches = self.headers.filter(condition).take(2)
        if len(matches) != 1:
            raise LookupError(
                f"the store has {'more than one' if matches else 'no'} ensemble {description}"
            )
        return self.table_of(matches[0])


def read_ensemble_nodes(spark: SparkSession, folder: str, name: str) -> NodeTable:
    return EnsembleStore.read(spark, folder).named(name)


def load_ensemble(spark: SparkSession, folder: str, name: str) -> Ensemble:
    return read_ensemble_nodes(spark, folder, name).load()
