"""Corpus jobs that each apply one operator to a full table in a data directory and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from boostframe.llm.boilerplate import drop_boilerplate_lines
from boostframe.llm.chat_layouts import normalize_turns
from boostframe.llm.chat_template import ChatTemplate, format_chats
from boostframe.llm.decontamination import find_contamination
from boostframe.llm.language import fit_language_model, identify_language
from boostframe.llm.licenses import scan_licenses
from boostframe.llm.near_duplicates import group_near_duplicates
from boostframe.llm.neighbours import quantize, top_k_join
from boostframe.llm.packing import pack_pieces, tokenize_pieces
from boostframe.llm.repeated_passages import remove_repeated_passages
from boostframe.llm.secret_scan import REGEX_RULES, scan_secrets
from boostframe.llm.sieve import find_hot_keys, split_by_bloom_filter
from boostframe.sources.folders import MetadataFolder
from boostframe.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096
CHAT_PART_TURNS = 1024

# A Parquet file below this size is usually one row group, which only one task can read.
SMALL_FILE_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it for parallelism if it is a single small file."""
    path = table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    file_bytes = MetadataFolder(spark, data_dir).file_bytes(path.rpartition("/")[2])
    num_partitions = min(
        spark.sparkContext.defaultParallelism, file_bytes // MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and file_bytes < SMALL_FILE_BYTES
        else df
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's match count per regex rule, a hash of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in REGEX_RULES]
    return scan_secrets(read(spark, sf_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 400+ bytes and report, per document, the amount removed and a hash of the rest."""
    return remove_repeated_passages(
        read(spark, sf_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% flagged as `held_out` from training."""
    docs = read(spark, sf_dir, "documents").withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per document, the positions and labels of license name matches, all matched labels and the top score."""

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    scanned_df = scan_licenses(read(spark, sf_dir, "documents"))
    return scanned_df.withColumn(
        "names", F.filter("licenses", lambda span: span.exact)
    ).select(
        "doc_id",
        col("n_words").cast("long"),
        size("names").cast("long").alias("n_base"),
        array_min("names.start").cast("long").alias("first_word"),
        array_max("names.start").cast("long").alias("last_word"),
        format_labels("names").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read(spark, sf_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in more than 1% of its source's documents."""
    return drop_boilerplate_lines(
        read(spark, sf_dir, "documents").select("doc_id", "source", "text")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, ranked by inner product after quantization."""
    vectors_df = read(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k_join(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5)


def chat_report(records_df: DataFrame, part_turns: int = CHAT_PART_TURNS) -> DataFrame:
    """Format chat records (conv_id, turn, record), then parse the output and hash its turns and loss text.

    Conversations with more than `part_turns` records are formatted and parsed in parts across multiple tasks. Only
    the two strings to be hashed are then concatenated, since SHA-256 cannot be computed from per-part digests.
    """
    template = ChatTemplate()
    turns_df = normalize_turns(records_df, position_col="turn")
    maybe_long_df, short_df = split_by_bloom_filter(
        turns_df, "conv_id", find_hot_keys(records_df, "conv_id", part_turns)
    )
    unsplit_df = _parse_formatted_chats(
        format_chats(short_df, template), template
    ).drop("part")
    parts_df = _parse_formatted_chats(
        format_chats(maybe_long_df, template, part_positions=part_turns), template
    )
    merged_df = parts_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        expr("listagg(listing) WITHIN GROUP (ORDER BY part NULLS LAST) AS listing"),
        expr("listagg(loss_text) WITHIN GROUP (ORDER BY part NULLS LAST) AS loss_text"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return unsplit_df.unionByName(merged_df).select(
        "conv_id",
        "n_turns",
        sha2("listing", 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_formatted_chats(chats_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Extract the turn count, newline-delimited turns and text covered by the loss mask from each formatted chat."""
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return chats_df.withColumn("turns", template.parse(col("formatted"))).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("listing"),
        template.masked_text(col("formatted"), col("loss_spans")).alias("loss_text"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the match count and maximum similarity."""
    docs = read(spark, sf_dir, "documents")
    matches_df = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    stats_df = matches_df.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    report_df = (
        docs.select("doc_id")
        .join(stats_df, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return report_df.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that each fit in one sequence, and add a checksum of the token ids."""
    pieces_df = tokenize_pieces(
        docs, TOKENIZER_FILE, EOS_TOKEN_ID, SEQUENCE_TOKENS, by_word=True
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the packed sequence and offset assigned to each document piece."""
    return pack_pieces(
        tokenize_documents(read(spark, sf_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )
