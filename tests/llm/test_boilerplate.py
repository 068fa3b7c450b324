import duckdb
import pytest
from pyspark.sql.functions import lit

from boostframe.llm.boilerplate import drop_boilerplate_lines, extract_host
from boostframe.llm.queries import texts_without_boilerplate
from boostframe.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE_SQL
from boostframe.plans import joins
from boostframe.sources.tables import create_small_dataframe, table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_built_in_only,
    get_executed_plan,
    add_conflicting_columns,
)


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "source string, text string").repartition(3)
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_detects_boilerplate_per_site(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    cases = [
        ("small", "menu\none\n\nmenu", "one\n", 2),
        ("small", " menu\r\n\ntwo\ntwo", "\ntwo\ntwo", 1),
        ("small", "menu", "", 1),
        ("small", None, None, 0),
        ("small", "", "", 0),
        *[
            ("at the ratio", text, text, 0)
            for text in ["menu\na", "menu\nb", "menu\nc", "d", "e", None]
        ],
        *[("too few", "menu\nmenu\nmenu", "menu\nmenu\nmenu", 0)] * 2,
        *[(None, f"foot\n{n}", str(n), 1) for n in range(3)],
    ]
    pages_df = make_pages_df(spark, [case[:2] for case in cases])
    result = drop_boilerplate_lines(pages_df, max_ratio=0.5)
    assert result.columns == [*pages_df.columns, "n_dropped"]
    assert_same_rows(
        result.select("source", "text", "n_dropped"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_drops_only_lines_on_more_than_one_percent_of_pages(spark):
    lines = ["footer"] * 15 + ["banner"] * 6 + ["quote"] * 5 + [""] * 474
    result = drop_boilerplate_lines(
        make_pages_df(spark, [("site", f"{n}\n{line}") for n, line in enumerate(lines)])
    )
    expected = [
        (str(n), 1) if line in ("footer", "banner") else (f"{n}\n{line}", 0)
        for n, line in enumerate(lines)
    ]
    assert_same_rows(result.select("text", "n_dropped"), expected)


def test_long_duplicate_pages_are_boilerplate_unless_counted_once(spark):
    text = "\n".join(f"line {n}" for n in range(50_000))
    pages_df = make_pages_df(spark, [("site", text)] * 3)
    assert [
        (row.text, row.n_dropped) for row in drop_boilerplate_lines(pages_df).collect()
    ] == [("", 50_000)] * 3
    assert (
        drop_boilerplate_lines(
            pages_df, count_copies_once=True, dropped_col=None
        ).collect()
        == pages_df.collect()
    )


def test_empty_input_and_host_extraction(spark):
    assert drop_boilerplate_lines(make_pages_df(spark, [])).collect() == []
    hosts_df = spark.range(1).select(
        extract_host(lit("https://News.Example.com:80/a?b")),
        extract_host(lit("no url")),
    )
    assert tuple(hosts_df.first()) == ("news.example.com", None)


def test_job_matches_reference_sql_without_shuffling_text(spark, data_dir):
    result = texts_without_boilerplate(spark, data_dir)
    assert_built_in_only(result)
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(result)
        and result.filter("n_dropped > 0").count()
    )
    expected = duckdb.read_parquet(table_path(data_dir, "documents")).query(
        "documents", TEXTS_WITHOUT_BOILERPLATE_SQL
    )
    assert_same_rows(result, expected.fetchall())
