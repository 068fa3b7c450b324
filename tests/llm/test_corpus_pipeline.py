import corpus_pipeline
from boostframe.plans.lineage import stage
from boostframe.sources.tables import create_small_dataframe
from tests.llm.corpus import replace_words_at, make_random_text, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, doc_rows, benchmark_rows):
    add_conflicting_columns(
        create_small_dataframe(spark, doc_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    item = make_random_text(99, 30)
    clean_texts = [make_random_text(n, 120) for n in range(40)]
    texts = [f"Site menu\n{text}" for text in clean_texts]
    texts += [
        None,
        "12345",
        replace_words_at(clean_texts[1], 60),
        f"{make_random_text(98, 80)} {item}",
        *[texts[2]] * 20,
    ]
    rows = [
        (n, text, None if n % 7 == 0 else "en", "site", None)
        for n, text in enumerate(texts)
    ]
    write_tables(
        spark,
        tmp_path,
        [*rows, rows[5], (None, make_random_text(97, 50), "en", None, 1)],
        [(1, item)],
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    schema = docs_df.schema
    remaining_ids = {None, *range(len(texts))}
    dropped_ids = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        previous_df, docs_df = docs_df, stage(
            transform(spark, docs_df, str(tmp_path)), name
        )
        dropped_ids[name] = remaining_ids - {row.doc_id for row in docs_df.collect()}
        remaining_ids -= dropped_ids[name]
    assert list(dropped_ids.values()) == [
        {40, 41},
        set(),
        {None, 42, *range(44, 64)},
        {43},
        set(),
    ]
    assert [(row.text, row.n_chars) for row in sorted(previous_df.collect())] == [
        (text, len(text)) for text in clean_texts
    ]


def test_empty_tables_pass_through(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        result.columns
    )
