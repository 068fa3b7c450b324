"""Tokenize full texts and split their token ids into pieces of bounded length."""

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boostframe.llm.kernels.batches import as_bytes, split_batches, split_words

PIECES = "doc_id long, piece int, start long, length long, ids binary"
ID_BYTES = 4
BATCH_BYTES = 4 << 20
# Approximate memory limit for the word cache. The newest entries are evicted first.
MEMORY_BYTES = 128 << 20
WORD_OVERHEAD_BYTES = 130
WORDS_PER_CALL = 128


class TokenEncoder:
    """Encode texts as little-endian 32-bit ids. With `by_word`, token ids are cached for each distinct word."""

    def __init__(self, definition: str, by_word: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text).tobytes() for text in as_bytes(texts)]
        # Evict the newest entries, since the words cached first tend to be the most frequent.
        while self._known_bytes > MEMORY_BYTES:
            word, ids = self._known.popitem()
            self._known_bytes -= WORD_OVERHEAD_BYTES + len(word) + len(ids)
        words, word_indices, offsets = split_words(texts)
        word_ids = pa.array(self._word_ids(words), pa.binary())
        return as_bytes(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, word_ids.take(word_indices)), b""
            )
        )

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids, caching letters and trailing punctuation separately to reduce cache misses."""
        cache = self._known
        ids, pending = list(map(cache.get, words)), []
        for index in [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]:
            # Split only after an ASCII letter: others may normalize to end in a mark that merges with what follows.
            stem = words[index].rstrip(b".,;:!?")
            letters = stem if stem[-1:].isalpha() else words[index]
            if letters.decode(errors="replace").isalpha():
                pending.append((index, letters, words[index][len(letters) :]))
            else:
                ids[index] = self._learn(words[index])
        uncached_words = list(
            {letters for _, letters, _ in pending if letters not in cache}
        )
        for start in range(0, len(uncached_words), WORDS_PER_CALL):
            self._learn_together(uncached_words[start : start + WORDS_PER_CALL])
        for index, letters, punctuation in pending:
            ids[index] = cache[letters] + (
                cache[punctuation] if punctuation in cache else self._learn(punctuation)
            )
        return ids

    def _learn_together(self, words: list[bytes]) -> None:
        """Tokenize and cache words in one call, or individually if end-of-word markers don't match the word count."""
        ids = self._ids(b" ".join(words))
        ends = (ID_BYTES * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
        packed = ids.tobytes()
        if len(ends) != len(words):
            for word in words:
                self._learn(word)
            return
        self._known.update(
            zip(words, [packed[start:end] for start, end in zip([0, *ends], ends)])
        )
        self._known_bytes += (
            WORD_OVERHEAD_BYTES * len(words) + sum(map(len, words)) + len(packed)
        )

    def _learn(self, word: bytes) -> bytes:
        ids = self._known[word] = self._ids(word).tobytes()
        self._known_bytes += WORD_OVERHEAD_BYTES + len(word) + len(ids)
        return ids

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def tokenize_batches(
    docs: Iterable[pa.RecordBatch], worker_state: dict, end_id: int, piece_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append `end_id` and split the ids into pieces of at most `piece_tokens` tokens.

    `worker_state` is a broadcast value holding the encoder's arguments. Workers reuse it across tasks, along with the
    encoder cached in it.
    """
    if "encoder" not in worker_state:
        worker_state["encoder"] = TokenEncoder(
            worker_state["definition"], worker_state["by_word"]
        )
    end_token = end_id.to_bytes(ID_BYTES, "little")
    piece_bytes = piece_tokens * ID_BYTES
    for batch in split_batches(docs, "text", BATCH_BYTES):
        encoded = [
            ids + end_token for ids in worker_state["encoder"].encode(batch["text"])
        ]
        locations = [
            (row, start)
            for row, ids in enumerate(encoded)
            for start in range(0, len(ids), piece_bytes)
        ]
        pieces = [encoded[row][start : start + piece_bytes] for row, start in locations]
        rows, starts = np.array(locations, np.int64).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": (starts // piece_bytes).astype(np.int32),
                "start": starts // ID_BYTES,
                "length": pa.array(
                    [len(ids) // ID_BYTES for ids in pieces], pa.int64()
                ),
                "ids": pa.array(pieces, pa.binary()),
            }
        )
