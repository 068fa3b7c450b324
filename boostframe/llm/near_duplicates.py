"""Cluster near-duplicate documents with b-bit MinHash, verifying every edge against the full shingle sets.

1. Deduplicate documents with identical shingle sets, then assign the rest to LSH buckets by MinHash band.
2. Compare each bucket member with the bucket's first document. This links a cluster of any size with linear work.
3. Where a bucket still spans several components, compare members across those components in tiles of bounded size.
   An exact bound first prunes members that share too few shingles with any other component.

Each comparison first estimates similarity from the packed signatures; texts are shuffled only for pairs that pass.
No candidate is dropped, and no step enumerates the pairs within a component.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from boostframe.functions.columns import named
from boostframe.llm.components import connected_components
from boostframe.llm.kernels.minhash import (
    SKETCH_SCHEMA,
    CANDIDATE_ROUTE_SCHEMA,
    MinHash,
)
from boostframe.llm.shapes import (
    select_id_and_text,
    map_groups,
    aggregate_for_skew_join,
)
from boostframe.llm.sieve import find_hot_keys, split_by_bloom_filter
from boostframe.operators.splitting import uniform_from_key
from boostframe.plans.lineage import stage


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_rows: int = 256,
    meeting_shingles: int = 30_000,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest id in the connected component) and kept per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one shingle; a null,
    empty or blank text yields none and forms its own component. The similarity threshold is inclusive. Duplicate
    rows produce one result row, and rows with a null id are ignored. `tile_rows` and `meeting_shingles` limit the
    signatures and shingles, respectively, on each side of a comparison batch.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sketches = stage(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA), "sketches")
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    by_set_hash = sketches.filter("n_shingles > 0").groupBy("high", "low")
    distinct_sketches = by_set_hash.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    distinct_sketches = stage(distinct_sketches, "distinct-sketches")

    banded = distinct_sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = aggregate_for_skew_join(
        banded, ["bucket"], F.min("doc_id").alias("host"), count("*").alias("members")
    )
    members = stage(
        banded.join(buckets.filter("members > 1").hint("shuffle_hash"), "bucket"),
        "bucket-members",
    )
    candidates = distinct_sketches.select("doc_id", "n_shingles", "signature").join(
        members, "doc_id", "left_semi"
    )
    candidate_texts, _ = split_by_bloom_filter(texts, "doc_id", members)
    candidates = stage(
        candidate_texts.join(candidates.hint("shuffle_hash"), "doc_id").dropDuplicates(
            ["doc_id"]
        ),
        "suspects",
    )

    linker = _DuplicateLinker(minhash, candidates, tile_rows, meeting_shingles)
    initial_components = connected_components(linker.link_with_first(members))
    merged_components = connected_components(
        linker.link_across(members, initial_components)
    )

    roots = _relabel(
        _relabel(
            distinct_sketches.select("high", "low", col("doc_id").alias("label")),
            initial_components,
        ),
        merged_components,
    )
    return (
        sketches.join(roots, ["high", "low"], "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("label", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each component found by `group_near_duplicates`.

    Rows with a null id are dropped. Rows whose id is known to be neither dropped nor duplicated skip the shuffle.
    """
    components = group_near_duplicates(docs, id_col=id_col, **options)
    dropped_ids = stage(
        components.filter("NOT kept").select("doc_id"), "dropped-documents"
    )
    keyed_docs = docs.select(
        named(id_col).cast("long").alias("doc_id"), struct("*").alias("row")
    ).dropna(subset="doc_id")
    possible_duplicates, unique_docs = split_by_bloom_filter(
        keyed_docs,
        "doc_id",
        dropped_ids.unionByName(find_hot_keys(keyed_docs, "doc_id")),
    )
    deduplicated = (
        possible_duplicates.repartition("doc_id")
        .join(dropped_ids, "doc_id", "left_anti")
        .withColumn(
            "copy_no", row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
        )
        .filter("copy_no = 1")
    )
    return unique_docs.unionByName(deduplicated.drop("copy_no")).select("row.*")


class _DuplicateLinker:
    """Finds edges among `candidates` (doc_id, text, n_shingles, signature), the documents that share an LSH bucket.

    `label` identifies a component of documents already known to be connected. Large components are split into shards
    (`part`). To verify an edge, a probe document's text is routed to one shard of the target component (`host`) and
    compared with that shard's documents.
    """

    def __init__(
        self,
        minhash: MinHash,
        candidates: DataFrame,
        tile_rows: int,
        meeting_shingles: int,
    ):
        self.minhash = minhash
        self.texts = candidates.select("doc_id", "text")
        self.signatures = candidates.select("doc_id", "n_shingles", "signature")
        self.tile_rows = tile_rows
        self.meeting_shingles = meeting_shingles

    def link_with_first(self, members: DataFrame) -> DataFrame:
        """Return the verified edges between each bucket's first document and its other members."""
        minhash = self.minhash

        @arrow_udf("boolean")
        def may_link(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                minhash.may_link(minhash.unpack(left), minhash.unpack(right))
            )

        singleton_cols = {"label": col("doc_id"), "part": lit(0).cast("long")}
        routes = (
            members.filter("doc_id != host")
            .groupBy("doc_id")
            .agg(collect_set("host").alias("hosts"))
            .join(self.signatures, "doc_id")
            .withColumn("host", explode("hosts"))
            .join(
                self.signatures.toDF("host", "host_shingles", "host_signature"), "host"
            )
            .filter(may_link("signature", "host_signature"))
            .select("host", "doc_id", "n_shingles")
        )
        return self._confirm(
            routes.withColumns(singleton_cols),
            self.signatures.withColumns(singleton_cols),
        )

    def link_across(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return edges between the roots of `components`, from the candidate pairs `link_with_first` left unresolved."""
        labelled = _relabel(
            self.signatures.withColumn("label", col("doc_id")), components
        )
        weights = aggregate_for_skew_join(
            labelled, ["label"], F.sum("n_shingles").alias("weight")
        )
        sharded = labelled.join(weights, "label").withColumn(
            "part", _assign_shard(col("weight"), self.meeting_shingles)
        )
        sharded = stage(sharded, "labelled-suspects")
        other_members = (
            members.filter("members > 2 AND doc_id != host")
            .select("bucket", "doc_id")
            .join(sharded, "doc_id")
        )
        unresolved = self._unsettled(other_members)
        if unresolved.isEmpty():
            return components.limit(0)
        eligible = stage(
            self._hopeful(unresolved).select(*other_members.columns, "n_shared"),
            "hopeful-members",
        )
        routes = map_groups(
            self._tiles(self._unsettled(eligible)),
            "tile",
            self.minhash.screen_tiles,
            CANDIDATE_ROUTE_SCHEMA,
        )
        return self._confirm(routes.distinct(), sharded)

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that contain more than one label.

        Adds the bucket's most frequent label, the member counts with and without it, and its minimum shingle count.
        """
        label_stats = members.groupBy("bucket", "label").agg(
            count("*").alias("share"), F.min("n_shingles").alias("size")
        )
        bucket_stats = aggregate_for_skew_join(
            label_stats,
            ["bucket"],
            F.max(struct("share", "label")).label.alias("main_label"),
            F.max("share").alias("majority"),
            (F.sum("share") - F.max("share")).alias("minority"),
            F.min("size").alias("smallest"),
        )
        return stage(
            members.join(bucket_stats.filter("minority > 0"), "bucket"),
            "unsettled-members",
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Add n_shared, the number of shingles shared with other labels, and prune members that cannot match.

        n_shared is an upper bound on any intersection across labels. This exact bound avoids quadratic work on
        documents that only share boilerplate with many others, or fall just outside a large cluster.
        """
        docs = members.select("doc_id", "label").distinct().join(self.texts, "doc_id")
        shingle_sets = docs.mapInArrow(
            self.minhash.list_shingles, "doc_id long, label long, shingles array<long>"
        )
        shingles = stage(shingle_sets, "shingle-sets").select(
            "doc_id", "label", explode("shingles").alias("shingle")
        )
        shared_shingles = aggregate_for_skew_join(
            shingles, ["shingle"], (F.min("label") < F.max("label")).alias("shared")
        ).filter("shared")
        shared_counts = (
            shingles.join(shared_shingles, "shingle", "left_semi")
            .groupBy("doc_id")
            .agg(count("*").alias("n_shared"))
        )
        min_union_size = col("n_shingles") + greatest(
            col("smallest") - col("n_shared"), lit(0)
        )
        return members.join(shared_counts, "doc_id").filter(
            100 * col("n_shared") >= self.minhash.min_percent * min_union_size
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split each bucket into minority blocks followed by majority blocks, and pair the blocks into tiles.

        Pairs of two majority blocks are skipped because their members have the same label.
        """
        in_majority = col("label") == col("main_label")
        num_minority_blocks = ceil(col("minority") / self.tile_rows)
        block = when(
            in_majority,
            num_minority_blocks + _assign_shard(col("majority"), self.tile_rows),
        )
        num_paired_blocks = num_minority_blocks + when(in_majority, 0).otherwise(
            ceil(col("majority") / self.tile_rows)
        )
        return (
            members.withColumn(
                "block", block.otherwise(_assign_shard(col("minority"), self.tile_rows))
            )
            .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
            .selectExpr(
                "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
                "block <= partner AS on_left",
                "block >= partner AS on_right",
                *(
                    "doc_id",
                    "label",
                    "part",
                    "weight",
                    "n_shingles",
                    "n_shared",
                    "signature",
                ),
            )
        )

    def _confirm(self, routes: DataFrame, sharded: DataFrame) -> DataFrame:
        """Verify candidate edges in batches (`meeting`), salting (`shift`) shards that receive many probe documents."""
        routes = stage(routes, "visits")
        shard_load = aggregate_for_skew_join(
            routes, ["host", "part"], F.sum("n_shingles").alias("load")
        )
        probes = routes.join(shard_load, ["host", "part"]).withColumns(
            {
                "shift": _assign_shard(col("load"), self.meeting_shingles),
                "visiting": lit(True),
            }
        )
        targets = (
            sharded.withColumns({"host": col("label"), "visiting": lit(False)})
            .join(shard_load, ["host", "part"])
            .withColumn(
                "shift",
                explode(
                    sequence(lit(0), ceil(col("load") / self.meeting_shingles) - 1)
                ),
            )
        )
        columns = (
            xxhash64("host", "part", "shift").alias("meeting"),
            "doc_id",
            "label",
            "visiting",
        )
        batches = (
            probes.select(*columns)
            .unionByName(targets.select(*columns))
            .join(self.texts, "doc_id")
        )
        return map_groups(
            batches, "meeting", self.minhash.confirm, "host long, label long"
        )


def _assign_shard(total_size: Column, shard_size: int) -> Column:
    """Return the document's zero-based shard index when `total_size` is split into shards of about `shard_size`.

    Shards are ranges of a single uniform value per document, so a tile block of a large component overlaps only a
    few of that component's shards.
    """
    return floor(uniform_from_key(["doc_id"]) * ceil(total_size / shard_size))


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", coalesce("root", "label")).drop("root")
