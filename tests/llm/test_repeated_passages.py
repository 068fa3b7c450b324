import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boostframe.llm.kernels.suffixes import lcp_array, suffix_array
from boostframe.llm.queries import repeated_passage_report
from boostframe.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words_at,
    make_random_text,
    read_document_texts,
)


def brute_force_passage_dedup(texts, width):
    """Return the removed spans and remaining bytes of each text by counting every `width`-byte window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + width])
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    results = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if counts[hash(text[pos : pos + width])] > 1:
                duplicate_mask[pos : pos + width] = b"\1" * width
        kept_bytes = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", duplicate_mask)], kept_bytes)
        )
    return results


def removed(spark, texts, width, **options):
    rows = sorted(
        remove_repeated_passages(documents(spark, texts), width, **options).collect()
    )
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=30), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    symbols = pattern * repeats
    order = suffix_array(np.array(symbols))
    assert order == sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    prefix_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert lcp_array(np.array(symbols), np.array(order)).tolist() == [
        0,
        *prefix_lengths,
    ]


@pytest.mark.parametrize(
    "width, anchor_segments", [(2, 200), (13, 200), (16, 3), (70, 2)]
)
def test_dedup_matches_brute_force_regardless_of_anchor_splitting(
    spark, width, anchor_segments
):
    rng = random.Random(width)
    source = "".join(rng.choices("ab\0é", weights=[9, 9, 3, 1], k=900))
    texts = [
        "".join(
            source[pos : pos + rng.randint(0, 120)] for pos in rng.sample(range(900), 3)
        )
        for _ in range(25)
    ]
    texts += [*EDGE_CASE_TEXTS, "\0" * 200, "ab" * 99]
    assert removed(
        spark, texts, width, anchor_segments=anchor_segments
    ) == brute_force_passage_dedup(texts, width)


def test_dedup_handles_injected_passages_long_texts_and_threshold_boundary(spark):
    passage = make_random_text(1, 100)
    long_text = make_random_text(2, 60_000)
    other = make_random_text(3, 200)
    texts = [
        f"{make_random_text(10 + n, 90)} {passage} {make_random_text(-n - 500, 90)}"
        for n in range(260)
    ]
    texts += [
        long_text,
        replace_words_at(long_text, 5, 21_900, 22_000),
        "a" * 400,
        "b" * 401,
    ]
    texts += [
        f"1{other[:399]}2",
        f"3{other[:399]}4",
        f"5{other[500:900]}6",
        f"7{other[500:900]}8",
        *EDGE_CASE_TEXTS,
    ]
    assert removed(spark, texts, 400) == brute_force_passage_dedup(texts, 400)


def test_dedup_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = documents(
        spark, ["abcdefgh", "abcdefgh", "stuvwxyz", "stuvwxyz"], [1, 1, 2, None]
    )
    rows = remove_repeated_passages(docs_df, 6).select("doc_id", "kept").collect()
    assert sorted(map(tuple, rows)) == [(1, b""), (1, b""), (2, b"stuvwxyz")]
    assert removed(spark, [], 400) == []


def test_report_matches_brute_force(spark, data_dir):
    texts = read_document_texts(data_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_passage_dedup(texts.values(), 400)
        )
    ]
    assert sorted(
        map(tuple, repeated_passage_report(spark, data_dir).collect())
    ) == sorted(expected)
