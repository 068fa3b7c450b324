import random
from itertools import combinations

import pyarrow as pa
import pytest

from boostframe.llm.components import connected_components
from boostframe.llm.kernels.minhash import MinHash
from boostframe.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from boostframe.llm.queries import near_duplicate_report
from boostframe.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words_at,
    make_random_text,
    read_document_texts,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    roots = find_component_roots(
        shingle_sets,
        [
            (a, b)
            for a, b, n in overlaps
            if n and 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


@pytest.mark.parametrize("options", [{}, {"tile_rows": 4, "meeting_shingles": 300}])
def test_matches_brute_force_near_similarity_threshold(spark, options):
    rng = random.Random(3)
    base_text = make_random_text(1, 100)
    shared_prefix = make_random_text(2, 60)
    words = make_random_text(3, 400).split()
    texts = [
        replace_words_at(base_text, *rng.sample(range(100), rng.randint(1, 4)))
        for _ in range(80)
    ]
    texts += [
        f"{shared_prefix} {make_random_text(100 + n, rng.randint(5, 40))}"
        for n in range(60)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        make_random_text(4, 16),
        make_random_text(4, 13),
        make_random_text(5, 16),
        make_random_text(5, 12),
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        None,
    ]
    texts += [
        make_random_text(6, 30_000),
        replace_words_at(make_random_text(6, 30_000), 29_000),
        make_random_text(6, 15_000),
    ]
    rng.shuffle(texts)
    actual = group_near_duplicates(documents(spark, texts), **options).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_bias_corrected_minhash_approximates_jaccard_similarity(bits):
    minhash = MinHash(bands=1024, bits=bits)
    words = make_random_text(1, 700).split()
    texts = [" ".join(words[start : start + 300]) for start in (0, 30, 150, 400)]
    (sketches,) = minhash.sketch([pa.record_batch({"doc_id": range(4), "text": texts})])
    assert len(sketches["signature"][0].as_py()) == 4096 * bits // 8
    signatures = minhash.unpack(sketches["signature"])
    shingle_sets = list(map(shingles, texts))
    expected = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert minhash.estimate(signatures[..., :1], signatures) == pytest.approx(
        expected, abs=0.05
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-40, 0), 40)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(500, 530)),
        *((999, n) for n in range(900, 950)),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "one long, other long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplicates_rows_and_drops_null_ids(spark):
    docs_df = documents(
        spark, ["a b", "a b", "A B", None, None, "other"], [1, 1, 2, 3, 3, None]
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == sorted(
        docs_df.filter("doc_id IN (1, 3)").distinct().collect()
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_repeated_near_duplicates_yield_one_row_per_document(spark):
    docs_df = documents(
        spark,
        [make_random_text(1, 100), replace_words_at(make_random_text(1, 100), 50)]
        * 2000,
        [1, 2] * 2000,
    )
    assert sorted(map(tuple, group_near_duplicates(docs_df).collect())) == [
        (1, 96, 1, True),
        (2, 96, 1, False),
    ]


def test_report_matches_brute_force(spark, data_dir):
    actual = sorted(map(tuple, near_duplicate_report(spark, data_dir).collect()))
    assert actual == brute_force_near_duplicates(read_document_texts(data_dir))
