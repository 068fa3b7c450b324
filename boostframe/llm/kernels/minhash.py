"""Shingling, b-bit MinHash signatures (Li and König, WWW 2010) and exact Jaccard verification."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_digest, xxh3_128_digest

from boostframe.llm.kernels.batches import (
    as_bytes,
    group_boundaries,
    lengths_to_offsets,
    expand_ranges,
    split_batches,
    split_words,
    rebatch_by_key,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, high long, low long, signature binary, buckets array<long>"
CANDIDATE_ROUTE_SCHEMA = (
    "host long, part long, doc_id long, label long, n_shingles long"
)

BATCH_BYTES = 1 << 20
# Number of shingles permuted at a time, sized so that the intermediate matrix fits in the CPU cache.
CHUNK_SIZE = 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Match documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.

    With the defaults, LSH banding misses 1 in 190,000 pairs at the threshold and 1 in 20 million at 80% similarity.
    The similarity estimate, which uses `bits` bits per MinHash value, rejects a pair only if it is more than `margin`
    standard errors below the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    bits: int = 2
    margin: float = 5.0

    def __post_init__(self):
        if self.minima < 64 or self.minima % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "bands * band_rows must be a multiple of 64, and bits between 1 and 8"
            )
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent between 1 and 100"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words is a single shingle."""
        words, word_indices, offsets = split_words(pc.ascii_lower(texts))
        hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), "<u8").take(
            word_indices
        )
        count = max(0, len(hashes) - self.shingle_words + 1)
        shingles = _combine_hashes(
            hashes[i : i + count] for i in range(self.shingle_words)
        )
        sets = []
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if stop - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[group_boundaries(sorted_shingles)[:-1]])
            else:
                sets.append(
                    _combine_hashes(hashes[start:stop, None])
                    if stop > start
                    else hashes[:0]
                )
        return sets

    def sketch(self, docs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each document's shingle count, 128-bit shingle set digest, packed signature and LSH buckets."""
        seeds = np.frombuffer(
            b"".join(xxh3_64_digest(b"", seed) for seed in range(self.minima)), "<u4"
        )
        multipliers = seeds[::2, None] | 1
        xor_masks = seeds[1::2, None]
        for batch in split_batches(docs, "text", BATCH_BYTES):
            sets = self.shingle_sets(batch["text"])
            minima = np.full((len(sets), self.minima), 0xFFFFFFFF, np.uint32)
            for doc_minima, shingles in zip(minima, sets):
                for start in range(0, len(shingles), CHUNK_SIZE):
                    permuted = (
                        shingles[start : start + CHUNK_SIZE].astype(np.uint32)
                        ^ xor_masks
                    )
                    permuted *= multipliers
                    np.minimum(doc_minima, permuted.min(axis=1), out=doc_minima)
            planes = (
                minima[:, None, :] >> np.arange(self.bits, dtype=np.uint32)[:, None] & 1
            ).astype(np.uint8)
            buckets = _combine_hashes(
                minima.astype(np.uint64).reshape(-1, self.band_rows).T
            ).view(np.int64)
            high, low = (
                np.frombuffer(
                    b"".join(xxh3_128_digest(s.tobytes()) for s in sets), "<i8"
                )
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "high": high,
                    "low": low,
                    "signature": pa.array(
                        [row.tobytes() for row in np.packbits(planes, axis=2)],
                        pa.binary(),
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1) * self.bands, buckets
                    ),
                }
            )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into an array of 64-bit words, indexed by word, bit plane and document."""
        words = np.frombuffer(b"".join(as_bytes(signatures)), "<u8")
        return words.reshape(-1, self.bits, self.minima // 64).T

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, correcting for chance collisions in the low bits."""
        mismatches = sum(
            np.bitwise_count(np.bitwise_or.reduce(a ^ b)).astype(np.int32)
            for a, b in zip(left, right)
        )
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return False where the similarity estimated from unpacked signatures is far below the threshold."""
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return self.estimate(left, right) >= threshold - self.margin * std_error

    def links(
        self,
        intersection_size: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return whether sets with the given sizes and intersection size meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )

    def screen_tiles(self, tiles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find candidate matches by comparing each tile's left and right signatures where the labels differ.

        Instead of emitting pairs, route each candidate document once to the matching part of the higher-weight label.
        """
        for batch in rebatch_by_key(tiles, "tile", "signature", BATCH_BYTES):
            signatures = self.unpack(batch["signature"])
            sizes = batch["n_shingles"].to_numpy()
            n_shared = batch["n_shared"].to_numpy()
            labels = batch["label"].to_numpy()
            parts = batch["part"].to_numpy()
            on_left, on_right = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("on_left", "on_right")
            )
            targets, ranks = np.unique(
                np.c_[batch["weight"].to_numpy(), labels, parts],
                axis=0,
                return_inverse=True,
            )
            boundaries = group_boundaries(batch["tile"].to_numpy())
            routes = []
            for start, stop in zip(boundaries, boundaries[1:]):
                left = start + np.flatnonzero(on_left[start:stop])[:, None]
                right = start + np.flatnonzero(on_right[start:stop])[None, :]
                size_mask = self.links(
                    np.minimum(n_shared[left], n_shared[right]),
                    sizes[left],
                    sizes[right],
                )
                signature_mask = self.may_link(
                    signatures[..., left], signatures[..., right]
                )
                rows, columns = np.nonzero(
                    size_mask & signature_mask & (labels[left] != labels[right])
                )
                left_rows = left[rows, 0]
                right_rows = right[0, columns]
                source_rows = np.where(
                    ranks[left_rows] < ranks[right_rows], left_rows, right_rows
                )
                routes.append(
                    np.unique(
                        source_rows * len(targets)
                        + np.maximum(ranks[left_rows], ranks[right_rows])
                    )
                )
            probe_rows, target_rows = np.divmod(np.concatenate(routes), len(targets))
            probes = batch.select(["doc_id", "label", "n_shingles"]).take(probe_rows)
            yield pa.record_batch(
                [*targets[target_rows, 1:].T, *probes.columns],
                ["host", "part", *probes.schema.names],
            )

    def confirm(
        self, candidate_groups: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Verify candidates by exact Jaccard similarity and yield the matching label pairs.

        Rows are grouped by `meeting`. Each probe row, flagged by `visiting`, is compared with its group's target rows.
        """
        for batch in rebatch_by_key(candidate_groups, "meeting", "text", BATCH_BYTES):
            sets = self.shingle_sets(batch["text"])
            sizes, labels = (
                np.array([len(shingles) for shingles in sets]),
                batch["label"].to_numpy(),
            )
            is_probe = batch["visiting"].to_numpy(zero_copy_only=False)
            boundaries = group_boundaries(batch["meeting"].to_numpy())
            label_pairs = set()
            for start, stop in zip(boundaries, boundaries[1:]):
                target_rows = start + np.flatnonzero(~is_probe[start:stop])
                hashes = np.concatenate([sets[row] for row in target_rows])
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                doc_indices = np.repeat(
                    np.arange(len(target_rows)), sizes[target_rows]
                )[order]
                for row in start + np.flatnonzero(is_probe[start:stop]):
                    match_starts = np.searchsorted(hashes, sets[row])
                    matches = expand_ranges(
                        match_starts,
                        np.searchsorted(hashes, sets[row], "right") - match_starts,
                    )
                    intersection_sizes = np.bincount(
                        doc_indices[matches], minlength=len(target_rows)
                    )
                    is_similar = self.links(
                        intersection_sizes, sizes[target_rows], sizes[row]
                    )
                    label_pairs.update(
                        (label, labels[row])
                        for label in set(labels[target_rows[is_similar]].tolist())
                    )
            yield pa.record_batch(
                list(np.array(sorted(label_pairs), np.int64).reshape(-1, 2).T),
                ["host", "label"],
            )

    def list_shingles(self, docs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's text with the list of its shingles."""
        for batch in split_batches(docs, "text", BATCH_BYTES):
            sets = self.shingle_sets(batch["text"])
            offsets = lengths_to_offsets([len(shingles) for shingles in sets])
            shingle_lists = pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_lists)


def _combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of 64-bit values into one hash per row. The result depends on column order."""
    combined = np.uint64(0)
    for column in columns:
        combined = (combined + column) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
