import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform, xxhash64

from boostframe.llm.decontamination import (
    WINDOW_SIZES,
    drop_contaminated,
    find_contamination,
)
from boostframe.llm.queries import contamination_report
from boostframe.llm.simhash import (
    block_probe_masks,
    block_keys,
    is_first_block_match,
    window_fingerprints,
)
from boostframe.plans import joins
from boostframe.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    documents,
    replace_words_at,
    make_random_text,
    read_stored_rows,
    read_document_texts,
)


def benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string").withColumn(
        "words", lit("clash")
    )


def brute_force_contamination(texts, items, shingle_size=5):
    """Compute the expected `find_contamination` rows, assuming no two benchmark items share a shingle."""

    def get_shingles(text):
        words = text.split()
        return [
            tuple(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        ]

    rows = []
    benchmark_shingles = [set(get_shingles(item)) for item in items]
    for doc_id, doc_shingles in enumerate(map(get_shingles, texts)):
        for item_id, item_shingles in enumerate(benchmark_shingles):
            if len(shared := item_shingles.intersection(doc_shingles)) >= 0.75 * len(
                item_shingles
            ):
                positions = [
                    i for i, shingle in enumerate(doc_shingles) if shingle in shared
                ]
                span, start = min(
                    (b - a, a)
                    for a in positions
                    for b in positions
                    if shared <= set(doc_shingles[a : b + 1])
                )
                rows.append(
                    (
                        doc_id,
                        item_id,
                        start,
                        start + span + shingle_size,
                        len(shared) / len(item_shingles),
                    )
                )
    return rows


def replace_word_span(text, start, end, replacement):
    words = text.split()
    return " ".join([*words[:start], replacement, *words[end:]])


def test_fingerprints_match_bitwise_majority_of_word_hashes(spark):
    words_df = create_small_dataframe(
        spark, [(make_random_text(1, 70).split(),)], "words array<string>"
    )
    hashes = words_df.select(transform("words", lambda word: xxhash64(word))).first()[0]
    actual = (
        window_fingerprints(words_df, WINDOW_SIZES)
        .select("position", "size", "fingerprint")
        .collect()
    )
    assert {(pos, size): value % 2**64 for pos, size, value in actual} == {
        (pos, size): sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes[pos : pos + size]) > size
        )
        for size in WINDOW_SIZES
        for pos in range(71 - size)
    }


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_fingerprints_within_hamming_radius_match_exactly_once(spark, radius):
    rng = random.Random(radius)
    rows = [
        (rng.getrandbits(63), sum(1 << bit for bit in rng.sample(range(63), radius)))
        for _ in range(2000)
    ]
    query_keys, index_keys = (
        block_keys(lit(15), F.expr(expr)) for expr in ("~one", "~one ^ flips")
    )
    first_match_keys = F.filter(
        query_keys, lambda key: is_first_block_match(key, col("flips"), radius)
    )
    for probes, indexed in (
        create_small_dataframe(spark, rows, "one long, flips long")
        .select(first_match_keys, index_keys)
        .collect()
    ):
        assert (
            len(
                set(probes)
                & {key ^ mask for key in indexed for mask in block_probe_masks(radius)}
            )
            == 1
        )


@pytest.mark.parametrize("options", [{}, {"index_bytes": 100_000}])
def test_detects_items_of_varying_length_without_false_positives(spark, options):
    items = [make_random_text(n, n) for n in (5, 14, 45, 200)]
    words = items[2].split()
    texts = [
        f"{make_random_text(-1, 9)} {item} {make_random_text(-2, 9)}" for item in items
    ]
    texts += [
        items[1].upper().replace(" ", ",\n"),
        replace_words_at(items[2], 22),
        " ".join(words[8:]),
    ]
    texts.append(f"{make_random_text(-3, 40_000)} {items[0]}")
    texts += [
        " ".join(words[:25]),
        " ".join(reversed(words)),
        "too short",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = benchmark(
        spark, [*enumerate(items), (0, items[0]), (8, None), (9, "too short")]
    )
    actual = find_contamination(documents(spark, texts), benchmark_df, **options)
    assert sorted(map(tuple, actual.collect())) == [
        *((n, n, 9, 9 + length, 1) for n, length in enumerate((5, 14, 45, 200))),
        (4, 1, 0, 14, 1),
        (5, 2, 0, 45, 36 / 41),
        (6, 2, 0, 37, 33 / 41),
        (7, 0, 40_000, 40_005, 1),
    ]


def test_detects_exact_copies_at_any_length_and_stride_offset(spark):
    items = {
        length: make_random_text(length, length) for length in (*range(8, 70), 100, 333)
    }
    cases = [(length, offset) for length in items for offset in range(4)]
    texts = [
        f"{make_random_text(-1, offset)} {items[length]}" for length, offset in cases
    ]
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, items.items())
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (n, length, offset, offset + length, 1)
        for n, (length, offset) in enumerate(cases)
    ]


def test_high_recall_with_single_word_substitution(spark):
    items = {n: make_random_text(n, 25 + n % 40) for n in range(200)}
    texts = [
        f"{make_random_text(-1, n % 4)} {replace_words_at(item, 5 + n % 17)} {make_random_text(-2, 9)}"
        for n, item in items.items()
    ]
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, items.items())
    )
    assert actual.filter("doc_id = item_id").count() >= 0.97 * len(items)


def test_matches_brute_force_with_inserted_words(spark):
    # The benchmark items and their edited copies are synthetic test data.
    items = [make_random_text(n, 40) for n in range(4)]
    texts = [
        replace_word_span(item, pos, pos, make_random_text(-9, gap))
        for item in items
        for pos in (10, 30)
        for gap in (3, 6, 10, 300)
    ]
    texts += [
        f"{items[0]} {items[0]}",
        f"{texts[0]} {items[0]}",
        f"{replace_words_at(items[0], 5)} {replace_words_at(items[0], 34)}",
    ]
    expected = brute_force_contamination(texts, items)
    assert len(expected) == len(texts)
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, enumerate(items))
    )
    assert sorted(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("length, options", [(5, {}), (4, {"index_bytes": 1_000_000})])
def test_matches_brute_force_with_multiple_edits(spark, length, options):
    # The benchmark items and their edited copies are synthetic test data.
    items = [make_random_text(n, n) for n in range(30, 60)]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        middle, third = len(words) // 2, len(words) // 3
        copies = [
            replace_word_span(
                item, middle - 1, middle - 1 + count, make_random_text(-9, count)
            )
            for count in (2, 3, 5)
        ]
        scattered = " gap ".join(
            " ".join(words[i : i + length]) for i in range(len(words) - length + 1)
        )
        texts += [
            f"{make_random_text(-1, n % 4)} {copy}"
            for copy in (*copies, replace_words_at(item, third, 2 * third), scattered)
        ]
    expected = brute_force_contamination(texts, items, length)
    assert len(expected) < len(texts) and min(row[-1] for row in expected) == 0.75
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, enumerate(items))
    assert (
        sorted(
            map(
                tuple,
                find_contamination(
                    docs_df, benchmark_df, shingle_words=length, **options
                ).collect(),
            )
        )
        == expected
    )


def test_overlap_does_not_accumulate_across_repeated_shingles_or_duplicate_ids(spark):
    words = make_random_text(1, 40).split()
    head = " ".join(words[:28])
    tail = " ".join(words[12:])
    docs_df = documents(spark, [head, tail, f"{head} {head}"], [1, 1, 2])
    assert (
        find_contamination(docs_df, benchmark(spark, [(0, " ".join(words))])).collect()
        == []
    )


def test_ignores_instruction_shared_by_many_items(spark):
    instruction = make_random_text(1, 50)
    items = [f"{instruction} {make_random_text(10 + n, 6)}" for n in range(20)]
    actual = find_contamination(
        documents(spark, [instruction, items[3]]), benchmark(spark, enumerate(items))
    )
    assert [row[:2] for row in actual.collect()] == [(1, 3)]


@pytest.mark.parametrize(
    "broadcast_bytes, scans", [(joins.BROADCAST_BYTES, 2), (-1, 4)]
)
def test_sharded_index_returns_same_matches_with_fixed_scan_count(
    spark, monkeypatch, broadcast_bytes, scans
):
    items = [
        f"{make_random_text(-9, 8 * (n % 2))} {make_random_text(n, 24)}".split()
        for n in range(24)
    ]
    # Truncate each item at either end so that similarities fall above, at and below the threshold.
    texts = [
        " ".join(words)
        for item in items
        for trim in (4, 5, 6)
        for words in (item[trim:], item[:-trim])
    ]
    texts += [" ".join(sum(items, [])), make_random_text(-1, 500), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts)
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    expected = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert min(row.similarity for row in expected) == 0.75

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    instrumented_df = docs_df.select("doc_id", "text").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    assert (
        sorted(
            find_contamination(
                instrumented_df, benchmark_df, index_bytes=220_000
            ).collect()
        )
        == expected
    )
    assert rows_read.value == scans * len(texts)


def test_sharded_index_with_no_matching_documents(spark):
    benchmark_df = benchmark(spark, [(n, make_random_text(n, 24)) for n in range(2)])
    assert (
        find_contamination(
            documents(spark, EDGE_CASE_TEXTS), benchmark_df, index_bytes=60_000
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, EDGE_CASE_TEXTS), benchmark_df, index_bytes=20_000
        ).collect()
        == []
    )


def test_drop_contaminated_handles_duplicates_null_ids_and_empty_tables(spark):
    item = make_random_text(1, 20)
    docs_df = documents(spark, [item, item, "a", "a", "b"], [1, 1, 2, 2, None])
    benchmark_df = benchmark(spark, [(None, item)])
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 4
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []


def test_report_flags_documents_meeting_containment_threshold(spark, data_dir):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = [
        get_shingles(row["text"]) for row in read_stored_rows(data_dir, "benchmark")
    ]
    shingle_sets = {
        doc_id: get_shingles(text)
        for doc_id, text in read_document_texts(data_dir).items()
    }
    expected = {
        doc_id: any(len(item & shingles) >= 0.75 * len(item) for item in items)
        for doc_id, shingles in shingle_sets.items()
    }
    report = contamination_report(spark, data_dir)
    assert_built_in_only(report)
    assert (
        any(expected.values())
        and {row.doc_id: row.contaminated for row in report.collect()} == expected
    )
