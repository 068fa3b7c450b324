"""Preprocess raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and accepts an empty DataFrame. All stages except the last preserve the
input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from boostframe.llm.boilerplate import drop_boilerplate_lines
from boostframe.llm.decontamination import drop_contaminated
from boostframe.llm.language import fit_language_model, filter_by_language_score
from boostframe.llm.near_duplicates import drop_near_duplicates
from boostframe.llm.packing import pack_pieces
from boostframe.llm.queries import SEQUENCE_TOKENS, tokenize_documents, read
from boostframe.plans.lineage import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labels, then drop texts that are null, have no letters or match no language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute n_chars. No rows are dropped.

    Duplicate documents are counted once, so that the one retained by the next stage still has its text.
    """
    stripped_df = drop_boilerplate_lines(docs, count_copies_once=True, dropped_col=None)
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster. Drop rows with a null ID."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir` or have a null ID."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs, sequence and offset. Null text yields only the end token."""
    return pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage's output is written to shared storage and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
