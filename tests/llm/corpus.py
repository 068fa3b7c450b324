"""Small corpora that are made up for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boostframe.sources.tables import create_small_dataframe, table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!!",
    "x",
    "naïve 𝒳 İstanbul\u00a0ΣΑΣ \x00 \ufeff",
    "tie tie",
    "tie tie",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "words",
    "position",
    "label",
    "row",
    "page",
    "site",
    "outcome",
    "key",
    "count",
    "size",
    "a.b",
]


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_words_at(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting columns. IDs default to each text's index."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(table_path(data_dir, table_name))).to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_built_in_only(df: DataFrame) -> None:
    assert not [
        op
        for op in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
        if op in get_executed_plan(df)
    ]
