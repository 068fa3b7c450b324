import re

import pytest

from boostframe.llm.license_texts import NOTICE_TEMPLATES, LicenseTemplate
from boostframe.llm.licenses import scan_licenses
from boostframe.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    documents,
    replace_words_at,
    make_random_text,
    read_document_texts,
)

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def brute_force_license_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in PHRASES.items()
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_counts_every_mention(spark, data_dir, tmp_path):
    texts = [
        *read_document_texts(data_dir).values(),
        *EDGE_CASE_TEXTS,
        "MIT-License mit\nlicense",
        "émit license, mit licenseé",
    ]
    texts += [
        "general public",
        "General_Public*LICENSE apache license",
        "MİT license",
        "the mit license " * 5000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(spark, str(tmp_path))
    assert_built_in_only(report)
    rows = sorted(report.collect())
    assert [row[1:6] for row in rows] == [
        brute_force_license_matches(text) for text in texts
    ]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
    assert all(
        ("cc-by-nc" in row.labels) == ("CC BY-NC" in (text or ""))
        for row, text in zip(rows, texts)
    )


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    template_text = make_random_text(1, 40)
    words = template_text.split()
    texts = [
        f"{make_random_text(2, 7)} {template_text} {template_text}",
        " ".join([*words[:20], "two", "more", *words[20:]]),
        " ".join(words[:10] + words[13:]),
        replace_words_at(template_text, 15),
        " ".join(words[20:] + words[:20]),
        " ".join([*words[:20], make_random_text(3, 30), *words[20:]]),
    ]
    rows = sorted(
        scan_licenses(
            documents(spark, texts), [LicenseTemplate("own", template_text)]
        ).collect()
    )
    assert [
        [(span.start, span.end, span.score) for span in row.licenses] for row in rows
    ] == [
        [(7, 47, 1), (47, 87, 1)],
        [(0, 42, 40 / 42)],
        [(0, 37, 37 / 40)],
        [(0, 40, 39 / 40)],
        [],
        [],
    ]


def test_each_notice_matches_only_its_own_label(spark):
    rows = sorted(
        scan_licenses(
            documents(
                spark, [f"Note. {template.text} End." for template in NOTICE_TEMPLATES]
            ),
            NOTICE_TEMPLATES,
        ).collect()
    )
    assert [[span.label for span in row.licenses] for row in rows] == [
        [template.label] for template in NOTICE_TEMPLATES
    ]


def test_handles_duplicates_null_ids_empty_input_and_invalid_templates(spark):
    rows = scan_licenses(
        documents(spark, ["mit license"] * 3 + ["no"], [1, 1, None, None])
    ).collect()
    assert sorted(((row.doc_id or 0), len(row.licenses)) for row in rows) == [
        (0, 0),
        (0, 1),
        (1, 1),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
