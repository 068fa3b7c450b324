import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from boostframe.llm.kernels import tokens
from boostframe.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from boostframe.llm.packing_patterns import best_fit_decreasing, choose_patterns
from boostframe.llm.queries import TOKENIZER_FILE, packing_report
from boostframe.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_document_texts,
    add_conflicting_columns,
)


def tokenize_and_chunk_texts(texts, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def check_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9)))
def test_patterns_use_every_piece_once_within_capacity(histogram):
    packed_counts = Counter()
    for slots, count in choose_patterns(histogram, 40):
        assert (
            count > 0 and sum(length * num_pieces for length, num_pieces in slots) <= 40
        )
        packed_counts.update(
            {length: num_pieces * count for length, num_pieces in slots}
        )
    assert packed_counts == histogram


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40)))
def test_histogram_best_fit_matches_sequential_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [40] if max(free_space, default=0) < length else []
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    patterns = best_fit_decreasing(Counter(lengths), 40)
    assert sorted(
        40 - sum(a * b for a, b in slots)
        for slots, count in patterns
        for _ in range(count)
    ) == sorted(free_space)


def test_exact_complements_beat_best_fit_and_handle_billions_of_pieces():
    histogram = {51: 6, 27: 6, 26: 6, 23: 6, 24: 6, 49: 6, 42: 6, 29: 12}
    assert (
        sequences(choose_patterns(histogram, 100))
        == 18
        < sequences(best_fit_decreasing(histogram, 100))
    )
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 100_000).astype(int) % 4096 + 1
    large_histogram = {
        length: count * 100_003 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        sequences(choose_patterns(large_histogram, 4096))
        <= 1.0005 * sum(a * b for a, b in large_histogram.items()) / 4096
    )


@pytest.mark.parametrize(
    "tokenizer_file, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, tokenizer_file, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "it 's it's a<|endoftext|>b e \u0301e\u0301 ΟΔΟΣ x\x1cy\x0b\x85z \u00a0 ",
    ]
    texts += ["a " * 63, "a " * 64, make_random_text(1, 20_000)]
    actual = tokenize_pieces(
        documents(spark, texts), tokenizer_file, 1, 64, by_word
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        tokenize_and_chunk_texts(enumerate(texts), tokenizer_file, 64)
    )


def test_per_word_encoding_matches_full_text_encoding_with_small_cache(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 50_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
        "utf-8"
    )
    text_encoder = tokens.TokenEncoder(tokenizer_json, False)
    word_encoder = tokens.TokenEncoder(tokenizer_json, True)
    rng = random.Random(1)
    fragments = [
        *"abEé \n.,!?'1ßİΣ猫\u0301\u00a0\u1100\u1161",
        " ",
        "'s",
        "</w>",
        "<|endoftext|>",
    ]
    for alphabet in (fragments, fragments[:10], fragments):
        texts = pa.array(
            ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(1000)]
        )
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


def test_packs_skewed_lengths_duplicates_and_null_ids_independently_of_partitioning(
    spark,
):
    rows = [(n, 0, 30 if n % 2 else n % 97 + 1) for n in range(3000)] + [
        (7, 0, 30),
        (None, 0, 100),
    ]
    pieces_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, piece int, length int")
    )
    pieces_df = pieces_df.withColumn("offset", lit("clash"))
    packed = pack_pieces(pieces_df.repartition(5), 100).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert (
        check_and_count_sequences(packed, 100)
        <= 1.05 * sum(row[2] for row in rows) / 100
    )
    assert Counter(pack_pieces(pieces_df.coalesce(1), 100).collect()) == Counter(packed)
    assert pack_pieces(pieces_df.limit(0), 100).collect() == []
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(pieces_df, 99)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = tokenize_pieces(
        documents(spark, [make_random_text(n, n) for n in range(30)]),
        TOKENIZER_FILE,
        1,
        64,
        True,
    )
    actual = {
        (doc_id, piece_index): row.ids[4 * offset : 4 * (offset + length)]
        for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for offset, length, doc_id, piece_index in row.pieces
    }
    assert actual == {row[:2]: row.ids for row in pieces_df.collect()}


def test_report_packs_all_pieces_with_near_optimal_sequence_count(spark, data_dir):
    rows = packing_report(spark, data_dir).collect()
    pieces = tokenize_and_chunk_texts(
        read_document_texts(data_dir).items(), TOKENIZER_FILE, 4096
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        check_and_count_sequences(rows, 4096)
        <= sum(row.length for row in rows) // 4096 + 2
    )
