import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from boostframe.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from boostframe.llm.queries import language_report
from boostframe.sources.tables import create_small_dataframe
from tests.llm.corpus import documents, read_stored_rows, add_conflicting_columns

EXAMPLES = [
    ("The cat, the hat.", "en"),
    ("that is it", "en"),
    ("Der Bär ist da", "de"),
    ("кот и дом", "ru"),
]


def examples(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, lang string").repartition(2)
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("123", "yy"), ("unlabelled", None)]
    return fit_language_model(examples(spark, EXAMPLES + invalid_rows), bucket_bits=20)


def ngrams(text):
    padded = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [
        padded[i : i + order]
        for order in (1, 2, 3)
        for i in range(len(padded) - order + 1)
    ]


def unhashed_naive_bayes(text):
    priors = Counter(lang for _, lang in EXAMPLES)
    counts = {
        lang: Counter(
            gram
            for sample, label in EXAMPLES
            if label == lang
            for gram in ngrams(sample)
        )
        for lang in priors
    }
    vocabulary = set().union(*counts.values())
    known_ngrams = [gram for gram in ngrams(text) if gram in vocabulary]
    joint = {
        lang: priors[lang]
        * math.prod(
            (freqs[gram] + 0.1) / (freqs.total() + 0.1 * len(vocabulary))
            for gram in known_ngrams
        )
        for lang, freqs in counts.items()
    }
    best_lang = max(joint, key=joint.get)
    return best_lang, pytest.approx(
        joint[best_lang] / sum(joint.values()) * len(known_ngrams) / len(ngrams(text))
    )


def test_scores_match_unhashed_naive_bayes(spark, model):
    texts = ["the", "IST DA!", "дом", "is", "a", "it ist", "猫"]
    rows = sorted(
        identify_language(documents(spark, texts), model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row[1:] for row in rows] == [unhashed_naive_bayes(text) for text in texts]


def test_non_alphabetic_text_is_undetermined_and_long_text_is_not_truncated(
    spark, model
):
    texts = [
        None,
        "",
        "12 + 3 ½",
        "the hat " * 1000 + "der bär " * 50_000,
        "the",
        "the",
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, None, None]).withColumn(
        "score", lit("old")
    )
    actual = Counter(
        (row.doc_id, row.lang_pred, row.score > 0)
        for row in identify_language(docs_df, model).collect()
    )
    assert actual == {
        **{(n, "und", False): 1 for n in range(3)},
        (3, "de", True): 1,
        (None, "en", True): 2,
    }


def test_filter_rejects_unknown_scripts_and_keeps_rows_unchanged(spark, model):
    docs_df = documents(spark, ["the cat", None, "!!!", "猫が好きです"])
    assert (
        filter_by_language_score(docs_df, model).collect()
        == docs_df.filter("doc_id = 0").collect()
    )


def test_breaks_ties_alphabetically_and_respects_max_cells(spark):
    tied_model = fit_language_model(
        examples(spark, [("same", f"l{n:02}") for n in range(40)]), max_cells=4096
    )
    assert tied_model.log_likelihoods[:, :-1].size <= 4096
    assert identify_language(documents(spark, ["same"]), tied_model).first()[-2:] == (
        "l00",
        pytest.approx(1 / 40),
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(examples(spark, []))
    docs_df = documents(spark, ["word", "1"])
    assert {
        row.lang_pred for row in identify_language(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.text for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == ["word"]
    assert identify_language(documents(spark, []), model).collect() == []


def test_report_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir, "documents")
    }
    rows = language_report(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels
    }
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct) and all(
        0 <= row.score <= 1 for row in rows
    )
