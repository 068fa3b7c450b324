"""Evaluate ensembles with Arrow UDFs. Null vectors and vectors of the wrong size return null."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from boostframe.ensemble import Ensemble
from boostframe.kernels.matrices import to_lists, to_matrix
from boostframe.kernels.scorer import Scorer
from boostframe.sources.ensembles import NodeTable

# Maximum serialized size of the prepared trees in a single broadcast.
PART_BYTES = 32 << 20


def broadcast_kernel(pickled: bytes) -> Callable[[], Any]:
    """Broadcast a pickled kernel and return its getter. It is sent once per executor and unpickled once per worker."""
    broadcast = SparkSession.active().sparkContext.broadcast({"pickled": pickled})

    def get_kernel() -> Any:
        cache = broadcast.value
        if "kernel" not in cache:
            cache["kernel"] = pickle.loads(cache["pickled"])
        return cache["kernel"]

    return get_kernel


@dataclass(frozen=True)
class EnsembleChunk:
    """A contiguous slice of an ensemble's trees and the pickled kernel built from it."""

    ensemble: Ensemble
    pickled: bytes
    is_last: bool = False

    def per_vector(
        self,
        func: Callable[[Any, np.ndarray], np.ndarray],
        element_type: str,
        vector: Column,
    ) -> Column:
        """Apply `func(kernel, matrix)` to batches of a vector column. It must return one row per matrix row."""
        get_kernel = broadcast_kernel(self.pickled)
        num_features = self.ensemble.header.num_features

        @arrow_udf(f"array<{element_type}>")
        def apply_trees(vectors: pa.Array) -> pa.Array:
            matrix, is_valid = to_matrix(vectors, num_features)
            return to_lists(func(get_kernel(), matrix), is_valid)

        return apply_trees(vector)


def chunk_ensemble(
    trees: Ensemble | NodeTable, build_kernel: Callable[[Ensemble], Any] = Scorer
) -> Iterator[EnsembleChunk]:
    """Split the trees, in order, into chunks whose margins sum to those of the full ensemble.

    Each chunk serializes to at most `PART_BYTES`, unless it contains a single tree.
    """

    def split_to_fit(ensemble: Ensemble) -> Iterator[EnsembleChunk]:
        pickled = cloudpickle.dumps(build_kernel(ensemble))
        mid = len(ensemble.trees) // 2
        if len(pickled) <= PART_BYTES or not mid:
            return iter([EnsembleChunk(ensemble, pickled)])
        second_half = Ensemble(
            replace(ensemble.header, base_margin=0.0), ensemble.trees[mid:]
        )
        return chain.from_iterable(
            map(
                split_to_fit,
                (replace(ensemble, trees=ensemble.trees[:mid]), second_half),
            )
        )

    chunks = chain.from_iterable(
        map(split_to_fit, trees.parts() if isinstance(trees, NodeTable) else [trees])
    )
    return (
        replace(chunk, is_last=next_chunk is None)
        for chunk, next_chunk in pairwise(chain(chunks, [None]))
    )
