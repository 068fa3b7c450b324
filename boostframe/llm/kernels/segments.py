"""Byte-level kernels for substring deduplication.

A window is `width` consecutive bytes. Its anchor (minimizer) is the n-gram whose leading bytes have the lowest hash,
so equal windows have equal anchors at equal offsets. A segment is a run of windows that share one anchor position.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest, xxh3_128_digest

from boostframe.llm.kernels.batches import (
    as_bytes,
    group_boundaries,
    lengths_to_offsets,
    split_batches,
    rebatch_by_key,
)
from boostframe.llm.kernels.suffixes import lcp_array, suffix_array

PIECE_SCHEMA = "doc_id long, offset int, copies long, data binary"
SEGMENT_SCHEMA = "doc_id long, offset int, copies long, start int, length int, lead int, anchor long, high long, low long"
FETCHED_SEGMENT_SCHEMA = f"{PIECE_SCHEMA}, lead int, anchor long, crowded boolean"
WINDOW_RUN_SCHEMA = "doc_id long, start int, stop int"
CLEANED_DOC_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

BATCH_BYTES = 1 << 20
# Number of windows per anchor selection pass. Longer texts are processed in chunks.
CHUNK_SIZE = 1 << 17
# Suffixes are sorted as sequences of anchor-aligned blocks of this size.
BLOCK_BYTES = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def cut_segments(
    pieces: Iterable[pa.RecordBatch], width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split pieces into segments and yield each one's position, anchor offset, anchor hash and 128-bit digest."""
    for batch in split_batches(pieces, "data", BATCH_BYTES):
        locations, hashes = [], []
        for row, data in enumerate(as_bytes(batch["data"])):
            for base in range(0, len(data) - width + 1, CHUNK_SIZE):
                chunk = data[base : base + CHUNK_SIZE + width - 1]
                for start, stop, anchor in _anchor_runs(chunk, width, gram):
                    segment = chunk[start : stop + width - 1]
                    locations += row, base + start, len(segment), anchor - start
                    hashes += xxh3_64_digest(
                        chunk[anchor : anchor + gram]
                    ), xxh3_128_digest(segment)
                if len(hashes) >= CHUNK_SIZE:
                    yield _build_segment_batch(batch, locations, hashes)
                    locations, hashes = [], []
        if locations:
            yield _build_segment_batch(batch, locations, hashes)


def _anchor_runs(data: bytes, width: int, gram: int) -> Iterable[tuple[int, int, int]]:
    """Return each segment's start window, exclusive stop window and anchor position."""
    count = len(data) - gram + 1
    prefixes = np.ndarray(count, "<u8", data + bytes(8), strides=(1,)) << np.uint64(
        8 * max(0, 8 - gram)
    )
    minima = (prefixes * _HASH_MULTIPLIER & ~_LOW_32_MASK) | np.arange(
        count, dtype=np.uint64
    )
    covered, grams_per_window = 1, width - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    boundaries = group_boundaries(minima)
    return zip(
        boundaries[:-1].tolist(),
        boundaries[1:].tolist(),
        (minima[boundaries[:-1]] & _LOW_32_MASK).tolist(),
    )


def _build_segment_batch(
    pieces: pa.RecordBatch, locations: list[int], hashes: list[bytes]
) -> pa.RecordBatch:
    rows, *span_cols = np.array(locations, np.int32).reshape(-1, 4).T
    parents = pieces.select(["doc_id", "offset", "copies"]).take(rows)
    names = [*parents.schema.names, "start", "length", "lead", "anchor", "high", "low"]
    return pa.record_batch(
        [
            *parents.columns,
            *span_cols,
            *np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 3).T,
        ],
        names,
    )


def fetch_segments(pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each piece's `wanted` list into one row per segment, including the segment's bytes."""
    for batch in split_batches(pieces, "data", BATCH_BYTES):
        texts, requested = as_bytes(batch["data"]), batch["wanted"].flatten()
        rows = batch["wanted"].value_parent_indices().to_numpy()
        starts = requested.field("start").to_numpy()
        lengths = requested.field("length").to_numpy()
        locations = zip(rows.tolist(), starts.tolist(), (starts + lengths).tolist())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "offset": batch["offset"].to_numpy()[rows] + starts,
                "copies": requested.field("copies"),
                "data": pa.array(
                    [texts[row][start:stop] for row, start, stop in locations],
                    pa.binary(),
                ),
                **{
                    name: requested.field(name)
                    for name in ("lead", "anchor", "crowded")
                },
            }
        )


def unique_windows(
    segments: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that occur only once. Input segments must be deduplicated and sorted by anchor."""
    block_size = min(BLOCK_BYTES, width // 2)
    for batch in rebatch_by_key(segments, "anchor", "data", BATCH_BYTES):
        texts = as_bytes(batch["data"])
        lengths = np.array([len(text) for text in texts])
        left_pad = -batch["lead"].to_numpy() % block_size
        right_pad = -(left_pad + lengths) % block_size
        padded = b"".join(
            bytes(left) + text + bytes(right)
            for left, text, right in zip(left_pad, texts, right_pad)
        )
        starts = lengths_to_offsets(left_pad + lengths + right_pad)[:-1] + left_pad
        row_ids = np.repeat(
            np.arange(len(texts)), (left_pad + lengths + right_pad) // block_size
        )
        is_unique = _unique_window_mask(
            np.frombuffer(padded, np.uint8).reshape(-1, block_size),
            starts[row_ids],
            (starts + lengths - width)[row_ids],
            width,
        )
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_unique, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        rows = row_ids[run_starts // block_size]
        shift = (batch["offset"].to_numpy() - starts)[rows]
        runs = [
            batch["doc_id"].take(rows),
            (run_starts + shift).astype(np.int32),
            (run_stops + shift).astype(np.int32),
        ]
        yield pa.record_batch(runs, ["doc_id", "start", "stop"]).filter(
            batch["copies"].to_numpy()[rows] == 1
        )


def _unique_window_mask(
    blocks: np.ndarray, first: np.ndarray, last: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of unique windows. `first` and `last` bound the window positions in each block's segment.

    A window consists of the tail of one block and a prefix of the suffix starting at the next. Suffixes with a common
    prefix are adjacent in the suffix array, and blocks with a common tail are adjacent when sorted by reversed bytes.
    """
    block_size = blocks.shape[1]
    is_unique = np.zeros(blocks.size, bool)
    order, lcp = _build_suffix_and_lcp_arrays(blocks)
    ranks = np.flatnonzero(
        (order * block_size >= first[order])
        & (order * block_size - block_size < last[order])
    )
    if not len(ranks):
        return is_unique
    lcp = np.minimum.reduceat(
        lcp[: ranks[-1] + 1], np.concatenate(([0], ranks[:-1] + 1))
    )
    order = order[ranks]
    tails, tail_ranks = _distinct_rows(blocks[order - 1, ::-1])
    tail_lcp = np.concatenate(([0], _common_prefix_lengths(tails[1:], tails[:-1])))
    first, last = first[order], last[order]
    for tail_length in range(block_size):
        windows = order * block_size - tail_length
        in_bounds = (first <= windows) & (windows <= last)
        window_keys = (
            np.cumsum(lcp < width - tail_length) << 32
            | np.cumsum(tail_lcp < tail_length)[tail_ranks]
        )
        _, indices, counts = np.unique(
            window_keys[in_bounds], return_index=True, return_counts=True
        )
        is_unique[windows[in_bounds][indices[counts == 1]]] = True
    return is_unique


def _build_suffix_and_lcp_arrays(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the block-level suffix array and its longest common prefix (LCP) array, measured in bytes."""
    symbols = _distinct_rows(blocks)[1]
    order = np.array(suffix_array(symbols), np.int64)
    block_lcp = lcp_array(symbols, order)
    prev_mismatch = np.roll(order, 1) + block_lcp
    partial_lcp = _common_prefix_lengths(
        blocks[order + block_lcp], blocks.take(prev_mismatch, axis=0, mode="clip")
    )
    return order, block_lcp * blocks.shape[1] + np.where(
        prev_mismatch < len(order), partial_lcp, 0
    )


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct byte rows in ascending order and the dense rank of each input row."""
    distinct, ranks = np.unique(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(),
        return_inverse=True,
    )
    return distinct.view(np.uint8).reshape(-1, rows.shape[1]), ranks


def _common_prefix_lengths(rows: np.ndarray, different_rows: np.ndarray) -> np.ndarray:
    return (rows != different_rows).argmax(axis=1)


def cut_out_repeats(
    docs: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by duplicate windows, i.e. those outside a document's sorted `unique` runs."""
    span_list_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in split_batches(docs, "data", 4 * BATCH_BYTES):
        texts = as_bytes(batch["data"])
        unique = batch["unique"].flatten()
        offsets = lengths_to_offsets(
            batch["unique"].value_lengths().fill_null(0).to_numpy()
        ).tolist()
        starts = unique.field("start").to_numpy().tolist()
        stops = unique.field("stop").to_numpy().tolist()
        removed, cleaned = [], []
        for text, low, high in zip(texts, offsets, offsets[1:]):
            bounds = []
            for first, stop in zip(
                [0, *stops[low:high]], [*starts[low:high], len(text) - width + 1]
            ):
                if first < stop and bounds and first <= bounds[-1]:
                    bounds[-1] = stop + width - 1
                elif first < stop:
                    bounds += first, stop + width - 1
            removed.append(list(zip(bounds[::2], bounds[1::2])))
            cleaned.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                )
            )
        sizes = pa.array(map(len, texts), pa.int64())
        columns = [
            batch["doc_id"],
            sizes,
            pa.array(removed, span_list_type),
            pa.array(cleaned, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
