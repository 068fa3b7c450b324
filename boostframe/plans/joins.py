"""Left joins against a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from boostframe.functions.columns import named
from boostframe.session import get_static_shuffle_partitions

# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = 32 << 20
# Per-row size in a broadcast hash table, excluding string data.
ROW_OVERHEAD_BYTES = 64
# Keys with more than this fraction of the rows are salted across all shuffle partitions.
HOT_KEY_SHARE = 0.002


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Left join the non-key columns of `table` to `rows`, with nulls for unmatched keys. Preserves the row count.

    The table is broadcast only if `table_bytes` is given and within BROADCAST_BYTES. Otherwise both sides are
    shuffled: hot keys, including null, are salted and their lookup rows are replicated to every partition.
    """
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    table = table.withColumnsRenamed(aliases)
    join_conditions = [named(key) == col(alias) for key, alias in aliases.items()]
    if table_bytes is not None and table_bytes <= BROADCAST_BYTES:
        table = table.hint("broadcast")
    elif not rows.isStreaming:
        # Streams cannot be checked for skew up front, but their rate limit already bounds the rows per key.
        cast_keys = (
            col(alias).try_cast(rows.schema[key].dataType)
            for key, alias in aliases.items()
        )
        rows, table = _salt_hot_keys(
            rows, table, xxhash64(*map(named, keys)), xxhash64(*cast_keys)
        )
        join_conditions.append(expr("_row_task = _table_task"))
    return rows.join(table, join_conditions, "left").drop(
        *aliases.values(), "_row_task", "_table_task"
    )


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, row_hash: Column, table_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides, salting hot keys across all partitions and replicating their lookup rows to match."""
    hot_key_hashes = (
        rows.select(row_hash.alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot = f"_key_hash IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes) or 'NULL'})"
    num_partitions = get_static_shuffle_partitions(rows.sparkSession)
    hash_partition = f"int(pmod(_key_hash, {num_partitions}))"
    # Salting by partition ID also spreads exact duplicates and, unlike a random salt, is stable across retries.
    salted = rows.withColumn("_key_hash", row_hash).selectExpr(
        "* EXCEPT (_key_hash)",
        f"IF({is_hot}, spark_partition_id() % {num_partitions}, {hash_partition}) AS _row_task",
    )
    replicated = table.withColumn("_key_hash", table_hash).selectExpr(
        "* EXCEPT (_key_hash)",
        f"explode(IF({is_hot}, sequence(0, {num_partitions - 1}), array({hash_partition}))) AS _table_task",
    )
    # Repartition directly by ID; hashing the salts could send several of them to the same partition.
    return salted.repartitionById(
        num_partitions, "_row_task"
    ), replicated.repartitionById(num_partitions, "_table_task").hint("merge")
