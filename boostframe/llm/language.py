"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, shiftright

from boostframe.functions.columns import named
from boostframe.llm.kernels import ngrams
from boostframe.llm.kernels.ngrams import classify, build_letter_table
from boostframe.llm.shapes import text_or_empty
from boostframe.plans.lineage import stage

UNDETERMINED = "und"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes parameters for language identification.

    `log_likelihoods` has one row per language and one column per bucket, plus a final padding column for positions
    with no n-gram. The padding column and buckets unseen in training are 0, so they do not favor any language.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int


def fit_language_model(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_order: int = 3,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
    max_cells: int = 1 << 23,
) -> LanguageModel:
    """Fit a model on all n-grams of 1 to `max_order` characters in labeled texts that contain a letter.

    Rows are not deduplicated. Counts are pre-aggregated in each task and then summed by Spark, so only the matrix is
    collected to the driver. Buckets are merged as needed to keep it within `max_cells` weights.
    If there are no valid rows, the model has no languages.
    """
    valid_df = examples.select(
        named(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    valid_df = valid_df.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = valid_df.mapInArrow(
        partial(ngrams.count_ngrams, max_order=max_order, bits=bucket_bits),
        ngrams.COUNTS_SCHEMA,
    )
    counts = stage(
        counts.groupBy("label", "bucket").agg(F.sum("total").alias("total")),
        "ngram-counts",
    )
    doc_counts = counts.filter(col("bucket") == ngrams.DOC_COUNT_BUCKET)
    bits = min(bucket_bits, (max_cells // max(1, doc_counts.count())).bit_length() - 1)
    if bits < 1:
        raise ValueError(
            f"{label_col} has more distinct values than a matrix of {max_cells} weights can tell apart"
        )
    priors = doc_counts.toArrow().sort_by("label")
    cells = (
        counts.filter(col("bucket") != ngrams.DOC_COUNT_BUCKET)
        .groupBy("label", shiftright("bucket", bucket_bits - bits).alias("bucket"))
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    matrix = np.zeros((priors.num_rows, (1 << bits) + 1))
    matrix[
        pc.index_in(cells["label"], priors["label"]).to_numpy(),
        cells["bucket"].to_numpy(),
    ] = cells["total"]
    seen_mask = matrix.any(axis=0)
    smoothed = matrix[:, seen_mask] + smoothing
    matrix[:, seen_mask] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    totals = priors["total"].to_numpy()
    return LanguageModel(
        tuple(priors["label"].to_pylist()),
        np.log(totals / totals.sum()),
        matrix,
        max_order,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred` and `score`, classifying each full text independently and without a shuffle.

    The score is the language's posterior probability times the fraction of the text's n-grams seen in training,
    so unknown scripts score low. Ties are broken by language name, ascending. Null texts and texts with no letters
    get 'und' with score 0, as do all texts if the model has no languages.
    """
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return docs.withColumns(
        {"lang_pred": prediction.language, "score": prediction.score}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, for which `identify_language` predicts a language scoring at least `min_score`.

    A model with no languages cannot score texts, so it only filters out those with no letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model, text_col)
    return docs.filter(
        (prediction.language != UNDETERMINED) & (prediction.score >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    labels = np.array([*model.languages, UNDETERMINED], object)
    broadcast_model = spark.sparkContext.broadcast(
        (model.log_priors, model.log_likelihoods, model.max_order)
    )

    @arrow_udf("language string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = build_letter_table()
        for texts in batches:
            classes, scores = classify(texts, letter_table, *broadcast_model.value)
            yield pa.StructArray.from_arrays(
                [pa.array(labels[classes], pa.string()), scores], ["language", "score"]
            )

    return predict_language_udf(text_or_empty(text_col))
