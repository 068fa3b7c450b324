"""Detect benchmark contamination in documents, using only built-in functions.

Each document is scanned word by word with a sliding window no longer than a shingle. The windows' SimHash fingerprints
are looked up in a multi-index of each item's prefix-filtered shingles, at least one of which occurs in every match.
Documents with a hit become candidates, and all their shingles are then compared exactly with those of the items.

The index is broadcast to avoid shuffling the corpus: one scan probes the index and another selects the candidates. An
index that exceeds the broadcast limit is sharded, and two scans route documents to the relevant shards, regardless of
the number of shards.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    split,
    struct,
    when,
    xxhash64,
)

from boostframe.functions.columns import named
from boostframe.llm.arrays import positions
from boostframe.llm.shapes import (
    select_id_and_text,
    aggregate_for_skew_join,
    text_or_empty,
)
from boostframe.llm.sieve import split_by_bloom_filter
from boostframe.llm.simhash import (
    NUM_BLOCKS,
    block_probe_masks,
    block_keys,
    is_first_block_match,
    window_fingerprints,
)
from boostframe.plans.joins import BROADCAST_BYTES, ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import stage

# The shingle length is rounded down to one of these window sizes, since a match may have no longer run of exact words.
# The sizes are odd to avoid ties when computing fingerprint bits.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Weight of a shingle that is unique to one item. Integer weights make sums independent of aggregation order.
_WEIGHT_SCALE = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.75,
    shingle_words: int = 5,
    radius: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the best matching passage for each document and each `benchmark` item (item_id, text) it contains.

    The output columns are doc_id, item_id, start and end (zero-based word offsets, end exclusive) and similarity. Words
    are lowercased runs of letters and digits. Similarity is the weighted fraction of the item's distinct shingles found
    anywhere in the document. A shingle shared by n distinct items has weight 1/n, which downweights common
    instructions. The passage is the shortest span containing all matched shingles; ties go to the earliest.

    There are no false negatives, regardless of where or how a match was edited. A window within Hamming distance
    `radius` of an item's window only marks its document as a candidate. The index is sharded by item and broadcast in
    shards of about `index_bytes` each. Neither setting affects the result.

    Items shorter than one shingle, null or empty texts and documents with a null ID never match.
    Duplicate documents and items count once; a null item_id is reported as null.
    """
    items = benchmark.select(
        "item_id", _tokenize(text_or_empty("text")).alias("words")
    ).distinct()
    items = items.filter(F.size("words") >= shingle_words)
    items = stage(
        items.withColumn("item", xxhash64("item_id", "words")), "benchmark-items"
    )
    weights = _shingle_weights(items, shingle_words)
    weight_bytes = (
        weights.agg(F.sum(octet_length("shingle") + 2 * ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    prefix_shingles = _prefix_filter_shingles(weights, min_similarity)
    index = _WindowIndex.of(
        prefix_shingles, shingle_words, radius, weight_bytes, index_bytes
    )
    docs_by_shard = _route_to_shards(
        select_id_and_text(docs, id_col, text_col),
        index.parts,
        prefix_shingles,
        shingle_words,
    )
    matches = (
        _match_shingles(
            index.candidates(shard_docs, shard_id),
            weights.filter(_item_shard_id(index.parts) == shard_id),
            shingle_words,
        )
        for shard_id, shard_docs in enumerate(docs_by_shard)
    )
    length = col("end") - col("start")
    return (
        _find_candidate_passages(reduce(DataFrame.unionByName, matches), shingle_words)
        .filter(col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(
                struct(-col("similarity"), length, "start", "end", "similarity")
            ).alias("best")
        )
        .select("doc_id", "item_id", "best.start", "best.end", "best.similarity")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Drop rows flagged by `find_contamination`. Rows with a null ID are also dropped, since they are not checked."""
    matches = find_contamination(docs, benchmark, id_col=id_col, **options)
    contaminated_ids = stage(
        matches.select(col("doc_id").alias(id_col)).distinct(), "contaminated-documents"
    )
    clean_docs = docs.filter(named(id_col).isNotNull()).join(
        contaminated_ids, id_col, "left_anti"
    )
    return clean_docs.select(*map(named, docs.columns))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _tokenize(col("text")).alias("words"))


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode into one row per shingle, replacing `words` with the `shingle` and its `start` offset."""
    exploded = df.withColumn(
        "start", explode(positions(F.size("words") - shingle_words + 1))
    )
    shingle = concat_ws(
        " ", *(get("words", col("start") + offset) for offset in range(shingle_words))
    )
    return exploded.withColumn("shingle", shingle).drop("words")


def _shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return item, item_id, shingle, its inverse-frequency weight and the item's total weight."""
    shingles = (
        _explode_shingles(items.withColumn("wording", xxhash64("words")), shingle_words)
        .drop("start")
        .distinct()
    )
    weights = aggregate_for_skew_join(
        shingles,
        ["shingle"],
        ceil(_WEIGHT_SCALE / count_distinct("wording")).alias("weight"),
    )
    weighted_shingles = shingles.drop("wording").join(weights, "shingle")
    item_weights = weighted_shingles.groupBy("item").agg(
        F.sum("weight").alias("item_weight")
    )
    return stage(weighted_shingles.join(item_weights, "item"), "shingle-weights")


def _prefix_filter_shingles(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Return (item, shingle) rows such that any text reaching `min_similarity` with an item contains at least one.

    Each item's shingles are selected by descending weight until the remainder cannot reach the threshold, so text
    shared by many items generates no candidates. Ties favor longer shingles, whose words tend to be rarer.
    """
    weight_window = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    cumulative_fraction = F.sum("weight").over(weight_window) / col("item_weight")
    prefix_shingles = weights.withColumn("reachable", cumulative_fraction).filter(
        col("reachable") >= min_similarity
    )
    return prefix_shingles.select("item", "shingle")


def _match_shingles(
    docs: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    """Join each shingle occurrence in `docs` to `weights`. `version` distinguishes different texts with the same ID."""
    tokenized = docs.select(
        "doc_id",
        xxhash64("text").alias("version"),
        _tokenize(col("text")).alias("words"),
    )
    return stage(
        _explode_shingles(tokenized, shingle_words).join(broadcast(weights), "shingle"),
        "matched-shingles",
    )


def _find_candidate_passages(matches: DataFrame, shingle_words: int) -> DataFrame:
    """For each start offset, return the shortest passage containing all shingles a document shares with an item.

    A passage must extend through every shingle's first occurrence, and through the next occurrence of each shingle
    that precedes its start. It therefore cannot start after any shingle's last occurrence.
    """
    pair_keys = ["doc_id", "version", "item"]
    pair_window = Window.partitionBy(*pair_keys)
    preceding_window = pair_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shingle_window = Window.partitionBy(*pair_keys, "shingle").orderBy("start")
    occurrence_cols = {
        "is_first": lag("start").over(shingle_window).isNull(),
        "next_start": lead("start").over(shingle_window),
    }
    last_shingle_start = greatest(
        F.max(when(col("is_first"), col("start"))).over(pair_window),
        F.max("next_start").over(preceding_window),
    )
    passage_cols = {
        "end": last_shingle_start + shingle_words,
        "latest_start": F.min(when(col("next_start").isNull(), col("start"))).over(
            pair_window
        ),
        "similarity": F.sum(when(col("is_first"), col("weight"))).over(pair_window)
        / col("item_weight"),
    }
    passages = (
        matches.distinct()
        .repartition(*pair_keys)
        .withColumns(occurrence_cols)
        .withColumns(passage_cols)
    )
    return passages.filter("start <= latest_start").select(
        "doc_id", "item_id", "start", "end", "similarity"
    )


def _item_shard_id(num_shards: int) -> Column:
    return pmod("item", lit(num_shards))


def _route_to_shards(
    docs: DataFrame, num_shards: int, prefix_shingles: DataFrame, shingle_words: int
) -> list[DataFrame]:
    """Return the documents that could match each index shard, based on the `prefix_shingles` they contain."""
    if num_shards == 1:
        return [docs]
    shingle_hash = xxhash64("shingle").alias("gram")
    shingle_routes = prefix_shingles.groupBy(shingle_hash).agg(
        collect_set(_item_shard_id(num_shards)).alias("parts")
    )
    doc_shingles = _explode_shingles(_tokenize_docs(docs), shingle_words).select(
        "doc_id", shingle_hash
    )
    doc_routes = (
        _replicate_per_shard(doc_shingles, shingle_routes, "gram")
        .groupBy("doc_id")
        .agg(collect_set("part").alias("parts"))
    )
    routed_docs = stage(
        _replicate_per_shard(docs, doc_routes, "doc_id").hint("rebalance", "part"),
        "dealt-documents",
        "part",
    )
    return [
        routed_docs.filter(col("part") == shard_id) for shard_id in range(num_shards)
    ]


def _replicate_per_shard(df: DataFrame, routes: DataFrame, join_key: str) -> DataFrame:
    """Replicate each row for every shard that `routes` lists for its join key, adding the shard ID as `part`."""
    routes = stage(routes, "routes")
    route_bytes = (
        routes.agg(F.sum(ROW_OVERHEAD_BYTES + 8 * F.size("parts"))).first()[0] or 0
    )
    return lookup_join(df, routes, [join_key], route_bytes).select(
        *df.columns, explode("parts").alias("part")
    )


@dataclass(frozen=True)
class _WindowIndex:
    """A SimHash index over the first `size` words of each item's prefix-filtered shingles."""

    known: DataFrame
    size: int
    radius: int
    parts: int

    @classmethod
    def of(
        cls,
        prefix_shingles: DataFrame,
        shingle_words: int,
        radius: int,
        weight_bytes: int,
        shard_bytes: int,
    ) -> "_WindowIndex":
        size = max(size for size in WINDOW_SIZES if size <= shingle_words)
        windows = prefix_shingles.select(
            "item", F.slice(split("shingle", " "), 1, size).alias("words")
        )
        fingerprints = window_fingerprints(windows, [size]).selectExpr(
            "item", "size", "fingerprint AS known"
        )
        fingerprints = stage(fingerprints, "item-fingerprints")
        index_bytes = (
            fingerprints.count()
            * NUM_BLOCKS
            * len(block_probe_masks(radius))
            * ROW_OVERHEAD_BYTES
        )
        return cls(
            fingerprints,
            size,
            radius,
            max(1, math.ceil(max(index_bytes, weight_bytes) / shard_bytes)),
        )

    def candidates(self, docs: DataFrame, shard_id: int) -> DataFrame:
        """Return documents with a window within `radius` bits of a shard entry, plus Bloom filter false positives."""
        entries = (
            self.known.filter(_item_shard_id(self.parts) == shard_id)
            .withColumn("key", explode(block_keys(col("size"), col("known"))))
            .withColumn("flip", explode(lit(block_probe_masks(self.radius))))
            .selectExpr("known", "key ^ flip AS key")
        )
        hits = (
            window_fingerprints(_tokenize_docs(docs), [self.size])
            .withColumn("key", explode(block_keys(col("size"), col("fingerprint"))))
            .join(broadcast(entries), "key")
            .filter(
                is_first_block_match(
                    col("key"), expr("fingerprint ^ known"), self.radius
                )
            )
        )
        return split_by_bloom_filter(docs, "doc_id", hits)[0]
