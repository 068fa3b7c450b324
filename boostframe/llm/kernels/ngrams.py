"""Count hashed character n-grams per label and score batches of texts against a weight matrix."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from boostframe.llm.kernels.batches import (
    as_bytes,
    group_boundaries,
    lengths_to_offsets,
    estimate_row_bytes,
    chunk_ranges_by_size,
)

COUNTS_SCHEMA = "label string, bucket long, total long"
# Sentinel bucket that holds document counts instead of n-gram counts.
DOC_COUNT_BUCKET = -1
BATCH_BYTES = 1 << 17

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that preserves letters and maps everything else to a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(codes.view("U1")), codes, np.uint32(ord(" ")))


def _normalize_texts(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by single spaces. Return the code points and per-text offsets."""
    padded = [
        f" {(text or b'').decode(errors='replace').lower()} "
        for text in as_bytes(texts)
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    codes = letter_table.take(np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"))
    is_letter = codes != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return codes.take(keep_indices), np.searchsorted(keep_indices, offsets)


def _hash_ngrams(
    codes: np.ndarray, offsets: np.ndarray, max_order: int, bits: int
) -> Iterator[np.ndarray]:
    """Yield the bucket at each position for each n-gram order. N-grams that overrun a text get bucket `1 << bits`."""
    hashes = np.zeros(len(codes), np.uint32)
    for order in range(max_order):
        hashes = ((hashes ^ hashes >> 15) + np.roll(codes, -order)) * _HASH_MULTIPLIER
        buckets = (hashes >> 32 - bits).astype(np.intp)
        for offset_from_end in range(1, order + 1):
            buckets[np.maximum(offsets[1:] - offset_from_end, 0)] = 1 << bits
        yield buckets


def count_ngrams(
    examples: Iterable[pa.RecordBatch], max_order: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero bucket counts for each label in each batch."""
    letter_table = build_letter_table()
    for batch in filter(len, examples):
        labels = batch["label"].dictionary_encode()
        order = np.argsort(labels.indices.to_numpy())
        boundaries = group_boundaries(labels.indices.to_numpy()[order])
        for label, group_start, group_stop in zip(
            labels.dictionary, boundaries, boundaries[1:]
        ):
            texts = batch["text"].take(order[group_start:group_stop])
            totals = np.zeros((1 << bits) + 1, np.int64)
            for start, end in chunk_ranges_by_size(
                estimate_row_bytes(texts), BATCH_BYTES
            ):
                for buckets in _hash_ngrams(
                    *_normalize_texts(texts[start:end], letter_table), max_order, bits
                ):
                    totals += np.bincount(buckets, minlength=len(totals))
            seen = np.flatnonzero(totals[:-1])
            columns = [
                pa.repeat(label, len(seen) + 1),
                np.append(seen, DOC_COUNT_BUCKET),
                np.append(totals[seen], len(texts)),
            ]
            yield pa.record_batch(columns, ["label", "bucket", "total"])


def classify(
    texts: pa.Array,
    letter_table: np.ndarray,
    log_priors: np.ndarray,
    log_likelihoods: np.ndarray,
    max_order: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most probable class (-1 if it has no letters) and confidence score.

    A batch's bucket indices and text offsets form a CSR matrix, which is multiplied by each class's weights using
    one lookup and one segmented sum.
    """
    classes = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    if not len(log_priors):
        return classes, scores
    bits = log_likelihoods.shape[1].bit_length() - 1
    seen_mask = (log_likelihoods[0] != 0).astype(np.int32)
    for start, stop in chunk_ranges_by_size(estimate_row_bytes(texts), BATCH_BYTES):
        codes, offsets = _normalize_texts(texts[start:stop], letter_table)
        totals = np.zeros((len(log_priors) + 1, stop - start))
        for buckets in _hash_ngrams(codes, offsets, max_order, bits):
            for row, weights in enumerate([*log_likelihoods, seen_mask]):
                totals[row] += np.add.reduceat(
                    weights.take(buckets, mode="wrap"),
                    offsets[:-1],
                    dtype=weights.dtype,
                )
        log_joint = totals[:-1] + log_priors[:, None]
        lengths = np.diff(offsets)
        coverage = totals[-1] / sum(
            np.maximum(lengths - order, 0) for order in range(max_order)
        )
        classes[start:stop] = np.where(lengths > 1, log_joint.argmax(axis=0), -1)
        scores[start:stop] = np.where(
            lengths > 1,
            coverage / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
            0,
        )
    return classes, scores
