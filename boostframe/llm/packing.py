"""Tokenize documents and pack them into fixed-capacity training sequences.

Spark builds a histogram of piece lengths, and packing patterns are chosen from that histogram alone
(`packing_patterns`). Spark then ranks the pieces within each length and joins them to their slots. The packing is
therefore global and independent of the input partitioning.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boostframe.functions.columns import named
from boostframe.llm.kernels.tokens import PIECES, tokenize_batches
from boostframe.llm.packing_patterns import PackingPattern, choose_patterns
from boostframe.llm.shapes import text_or_empty
from boostframe.plans.joins import BROADCAST_BYTES, ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import stage
from boostframe.sources.tables import create_small_dataframe

# Frequent lengths are salted before ranking to avoid skew. Use about this many salt buckets in total, provided that
# each still gets PIECES_PER_SALT_BUCKET pieces.
MAX_SALT_BUCKETS = 1 << 16
PIECES_PER_SALT_BUCKET = 128

_SLOT_SCHEMA = "slot_length long, first_rank long, stop_rank long, first_sequence long, per_sequence long, first_offset long"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_piece_tokens: int = 4096,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and return doc_id, piece, start, length and ids (32-bit little-endian) for each piece.

    `eos_token_id` is appended to every document, so a null or empty text yields just that token. Only documents longer
    than `max_piece_tokens` are split. Duplicate rows and null ids are kept. `tokenizer_file` is a `tokenizers` JSON
    file, resolved against TOKENIZER_DIR if set; it is only needed on the driver. `by_word` is many times faster, and
    produces the same ids for tokenizers that drop whitespace and split words at punctuation.
    """
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text("utf-8")
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json, "by_word": by_word}
    )
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return texts.mapInArrow(
        lambda batches: tokenize_batches(
            batches, broadcast_config.value, eos_token_id, max_piece_tokens
        ),
        PIECES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add or replace sequence_id and offset so that each sequence is contiguous from 0 and fits within `capacity`.

    Every row is packed, including duplicates, and must have a `length` between 1 and `capacity`. `keys` determine
    the slot assignment among pieces of equal length.
    """
    spark = pieces.sparkSession
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    keyed_pieces = pieces.select(
        col("length").cast("long"),
        struct(*map(named, keys)).alias("key"),
        struct(*map(named, passthrough_cols)).alias("row"),
    )
    keyed_pieces = stage(keyed_pieces, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slot_rows = list(_iter_pattern_slots(choose_patterns(histogram, capacity)))
    slots = create_small_dataframe(spark, slot_rows, _SLOT_SCHEMA)
    if len(slot_rows) * 2 * ROW_OVERHEAD_BYTES <= BROADCAST_BYTES:
        slots = broadcast(slots)
    join_condition = expr(
        "length = slot_length AND first_rank <= rank AND rank < stop_rank"
    )
    assigned = _rank_within_length(keyed_pieces, histogram).join(slots, join_condition)
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with sequence_id, ids and pieces, an array of (offset, length, doc_id, piece)."""
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def _iter_pattern_slots(
    patterns: Sequence[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_SCHEMA` row for each length in each pattern, mapping a rank range to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for slots, num_sequences in patterns:
        offset = 0
        for length, num_pieces in slots:
            yield length, next_rank[length], next_rank[
                length
            ] + num_pieces * num_sequences, first_sequence, num_pieces, offset
            next_rank[length] += num_pieces * num_sequences
            offset += num_pieces * length
        first_sequence += num_sequences


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length, using a salt (`lane`) to spread frequent lengths across tasks."""
    bucket_size = max(
        PIECES_PER_SALT_BUCKET, sum(histogram.values()) // MAX_SALT_BUCKETS
    )
    buckets_per_length = [
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    ]
    lookup_bytes = (
        sum(num_buckets for _, num_buckets in buckets_per_length) * ROW_OVERHEAD_BYTES
    )
    salted = lookup_join(
        df,
        create_small_dataframe(
            df.sparkSession, buckets_per_length, "length long, lanes long"
        ),
        ["length"],
        lookup_bytes,
    )
    salted = salted.withColumn("lane", pmod(xxhash64("key"), "lanes"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("lane_start"))
    )
    numbered = salted.withColumn(
        "in_lane",
        row_number().over(Window.partitionBy("length", "lane").orderBy("key")),
    )
    with_offsets = lookup_join(
        numbered, bucket_offsets, ["length", "lane"], lookup_bytes
    )
    return with_offsets.withColumn("rank", expr("lane_start + in_lane - 1"))
