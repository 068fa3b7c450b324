"""Exact substring deduplication using many small suffix arrays instead of one corpus-wide array.

Texts are split into segments around content-defined anchors (see `kernels.segments`), so identical windows always
share an anchor. Only hashes are shuffled at first, and identical segments are deduplicated and counted. The distinct
segments that share an anchor are then fetched and suffix-sorted together.

Only windows that occur exactly once are tracked. Each belongs to a single document, so results never need to be
joined back to the copies of a passage, however many there are.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    lit,
    sort_array,
    struct,
)

from boostframe.llm.kernels import segments
from boostframe.llm.shapes import (
    select_id_and_text,
    map_groups,
    aggregate_for_skew_join,
)
from boostframe.plans.lineage import stage


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    anchor_segments: int = 200,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    Returns one row per input row: doc_id, n_bytes, removed (the maximal byte spans, end exclusive) and kept. `kept`
    is binary because a span boundary may fall inside a character. All occurrences are removed, including overlapping
    ones within a text; matches never cross document boundaries. Duplicate rows count as repeated text. Nothing is
    removed from null, empty or short texts, and rows with a null id are dropped.

    An anchor with more than `anchor_segments` distinct segments is not sorted in one task. Its segments are split
    again around longer anchors, and finally whole windows, which breaks up any group without changing the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts_df = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    pieces_df = texts_df.select(
        "doc_id", lit(0).alias("offset"), lit(1).cast("long").alias("copies"), "data"
    )
    find_unique_windows = partial(segments.unique_windows, width=min_bytes)
    unique_run_dfs = []
    for gram in sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 12, min_bytes}
    ):
        distinct_df = _distinct_segments(pieces_df, min_bytes, gram)
        anchor_stats_df = aggregate_for_skew_join(
            distinct_df,
            ["anchor"],
            count("*").alias("variants"),
            F.min("copies").alias("fewest"),
        )
        shared_anchors_df = stage(
            anchor_stats_df.filter("variants > 1 AND fewest = 1"), "shared-anchors"
        )
        singletons_df = distinct_df.filter("copies = 1").join(
            shared_anchors_df, "anchor", "left_anti"
        )
        start = col("offset") + col("start")
        unique_run_dfs.append(
            singletons_df.select(
                "doc_id",
                start.alias("start"),
                (start + col("length") - min_bytes + 1).alias("stop"),
            )
        )
        needs_split = (col("variants") > anchor_segments) & lit(gram < min_bytes)
        candidates_df = _fetch_segments(
            pieces_df,
            distinct_df.join(shared_anchors_df, "anchor").withColumn(
                "crowded", needs_split
            ),
        )
        unique_run_dfs.append(
            map_groups(
                candidates_df.filter("NOT crowded"),
                "anchor",
                find_unique_windows,
                segments.WINDOW_RUN_SCHEMA,
            )
        )
        pieces_df = candidates_df.filter("crowded").select(*pieces_df.columns)
        if pieces_df.isEmpty():
            break
    runs_by_doc_df = (
        reduce(DataFrame.unionByName, unique_run_dfs)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("unique"))
    )
    remove_repeats = partial(segments.cut_out_repeats, width=min_bytes)
    return texts_df.join(
        runs_by_doc_df.hint("shuffle_hash"), "doc_id", "left"
    ).mapInArrow(remove_repeats, segments.CLEANED_DOC_SCHEMA)


def _distinct_segments(pieces_df: DataFrame, width: int, gram: int) -> DataFrame:
    """Return each distinct segment with its occurrence count and the location of one occurrence."""
    segments_df = pieces_df.mapInArrow(
        partial(segments.cut_segments, width=width, gram=gram), segments.SEGMENT_SCHEMA
    )
    location_aggs = (
        first(name).alias(name)
        for name in ("doc_id", "offset", "start", "length", "lead")
    )
    counts_df = segments_df.groupBy("anchor", "high", "low").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return stage(counts_df.drop("high", "low"), "distinct-segments")


def _fetch_segments(pieces_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    request = struct("start", "length", "copies", "lead", "anchor", "crowded")
    requests_df = locations_df.groupBy("doc_id", "offset").agg(
        collect_list(request).alias("wanted")
    )
    joined_df = pieces_df.drop("copies").join(
        requests_df.hint("shuffle_hash"), ["doc_id", "offset"]
    )
    return stage(
        joined_df.mapInArrow(segments.fetch_segments, segments.FETCHED_SEGMENT_SCHEMA),
        "rival-segments",
    )
