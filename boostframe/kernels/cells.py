"""Storage layout of training data on the executors.

Training rows with identical bins, label and initial margins are aggregated into one *cell*. Cells are stored in
*blocks*: table rows that each hold a few thousand cells as raw arrays, so Spark passes them to a task in one copy.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

# Dtypes of a block's arrays. `bins` has one row per feature, with bin 0 reserved for missing values. `margins` has
# one row per class of each model that uses the block's segment.
BLOCK_DTYPES = {
    "bins": "uint16",
    "labels": "float64",
    "rows": "float64",
    "hashes": "uint64",
    "margins": "float64",
}

Batches = Iterator[pa.RecordBatch]
Block = dict[str, np.ndarray]


def to_blocks(batches: Batches, base_margins: Mapping[int, Sequence[float]]) -> Batches:
    """Pack cells into single-segment blocks. The input must be sorted by segment."""
    for batch in batches:
        segment_ranges = np.unique(
            batch["segment"].to_numpy(), return_index=True, return_counts=True
        )
        for segment, offset, num_cells in zip(
            *(column.tolist() for column in segment_ranges)
        ):
            cells = batch.slice(offset, num_cells)
            margins = np.repeat(
                np.array(base_margins[segment])[:, None], num_cells, axis=1
            )
            if "start" in cells.schema.names:
                margins += np.resize(
                    cells["start"].flatten().to_numpy().reshape(num_cells, -1).T,
                    margins.shape,
                )
            block = {
                "bins": np.frombuffer(b"".join(cells["bins"].to_pylist()), np.uint16)
                .reshape(num_cells, -1)
                .T,
                "labels": cells["label"].to_numpy(),
                "rows": cells["rows"].to_numpy(),
                "hashes": cells["hash"].to_numpy().view(np.uint64),
                "margins": margins,
            }
            yield serialize_block(segment, block)


def serialize_block(segment: int, block: Block) -> pa.RecordBatch:
    buffers = {
        name: [np.asarray(block[name], dtype).tobytes()]
        for name, dtype in BLOCK_DTYPES.items()
    }
    return pa.record_batch({"segment": pa.array([segment], pa.int32()), **buffers})


def unpack(batches: Batches) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for i, segment in enumerate(batch["segment"].to_pylist()):
            block = {
                name: np.frombuffer(batch[name][i].as_buffer(), dtype)
                for name, dtype in BLOCK_DTYPES.items()
            }
            num_cells = len(block["labels"])
            block["bins"] = block["bins"].reshape(-1, num_cells)
            block["margins"] = block["margins"].reshape(-1, num_cells).copy()
            yield segment, block
