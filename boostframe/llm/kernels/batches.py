"""Split and regroup Arrow batches so that task memory usage is independent of partition size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Estimated memory overhead per row, excluding its text.
ROW_OVERHEAD_BYTES = 64


def chunk_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges totaling at most `max_size`. An oversized entry gets its own range."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield start, stop
        start = stop


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding up to about `max_bytes` of `column`."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            estimate_row_bytes(batch[column]), max_bytes
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, so Arrow's allocator would otherwise retain its peak memory in later jobs.
        pa.default_memory_pool().release_unused()


def group_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total number of keys."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split like `split_batches`, but keep rows with the same key together. Input must be sorted by `key` ascending."""
    last_group = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*last_group, input_batch])
        starts = group_boundaries(batch[key].to_numpy())[:-1]
        sizes = np.add.reduceat(estimate_row_bytes(batch[column]), starts)
        for first, stop in chunk_ranges_by_size(sizes[:-1], max_bytes):
            yield batch.slice(starts[first], starts[stop] - starts[first])
        last_group = [batch.slice(starts[-1])]
    yield from last_group


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the word dictionary, word indices and per-text offsets into those indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty word.
    empty = np.flatnonzero(indices == words.dictionary.index("").as_py())
    return (
        as_bytes(words.dictionary),
        np.delete(indices, empty),
        offsets - np.searchsorted(empty, offsets),
    )
