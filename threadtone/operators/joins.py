"""Equi-joins for skewed keys and for selective lookups in large tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.runtime import materialize

# Maximum number of keys to push down as an IN filter, and maximum total key size to broadcast.
MAX_LISTED_KEYS = 200
MAX_BROADCAST_KEY_BYTES = 32 << 20

# This many Bloom filter bits per key gives a false positive rate of about 1 in 400.
# At its maximum size, a filter with a billion keys still rejects 5 in 6 non-matching rows.
FILTER_BITS_PER_KEY = 16
MAX_FILTER_BYTES = 512 << 20

_KEY_OVERHEAD_BYTES = 32

# Each key sets four bits in one filter page. The page size is fixed by Spark's bitmap aggregate.
_PAGE_BYTES = 4096
_PROBES = 4
_LEAST_PAGES = 16


def skew_safe_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark broadcasts a side if it is small enough, and otherwise shuffles both. It splits a skewed
    partition only if both sides read directly from that shuffle and no downstream operator relies
    on its partitioning, so grouping by the key before or after the join would silently put a hot
    key back into one task. Wrapping the key in a no-op hides that partitioning from the planner.

    In outer, semi and anti joins only the left side can be split.
    """
    opaque_key = F.greatest(key, key)
    joined_df = left.withColumn(key, opaque_key).join(
        right.withColumn(key, opaque_key), key, how
    )
    return joined_df.withColumn(key, opaque_key)


def sparse_join(
    table: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``semi``, ``left`` or ``anti`` join where few rows of ``table`` match.

    Only rows that pass a Bloom filter built from ``lookup_df`` are shuffled, so ``lookup_df`` must
    be cheap to recompute. Left and anti joins scan ``table`` twice. The query plan does not depend
    on input size.
    """
    if how not in ("inner", "semi", "left", "anti"):
        raise ValueError(f"Unsupported join type {how}")
    candidates, unmatched_df = split_by_keys(table, lookup_df, key)
    joined_df = skew_safe_join(candidates, lookup_df.hint("merge"), key, how)
    if how in ("inner", "semi"):
        return joined_df
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True)


def split_by_keys(
    table: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows whose ``key`` may be in ``keys`` and definite non-matches.

    Neither output is shuffled. Only a Bloom filter, sized by the number of keys, is broadcast.
    """
    target_bytes = keys.count() * FILTER_BITS_PER_KEY / 8
    num_pages = max(
        math.ceil(min(target_bytes, MAX_FILTER_BYTES) / _PAGE_BYTES), _LEAST_PAGES
    )
    # Make the name longer than any existing column name to avoid collisions.
    hash_col = "_" * max(map(len, table.columns)) + "digest"
    key_hash = F.xxhash64(F.col(key).cast("string"))
    page = F.pmod(F.xxhash64(hash_col), F.lit(num_pages))
    bit_positions = [
        F.pmod(F.shiftright(hash_col, 16 * i), F.lit(8 * _PAGE_BYTES))
        for i in range(_PROBES)
    ]

    def read_word(index: Column) -> Column:
        return F.conv(F.hex(F.substr("bits", 8 * index + 1, F.lit(8))), 16, -10).cast(
            "long"
        )

    bitmaps = materialize(
        keys.select(key_hash.alias(hash_col))
        .select(page.alias("page"), F.explode(F.array(*bit_positions)).alias("place"))
        .repartition("page")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("place").alias("bits"))
        .select(
            "page",
            F.transform(F.sequence(F.lit(0), F.lit(_PAGE_BYTES // 8 - 1)), read_word),
        )
    )

    def is_bit_set(position: Column) -> Column:
        # Words were read as big-endian, so reverse the byte index.
        bit = (position % 64).bitwiseXOR(56).cast("int")
        return (
            F.getbit(F.get(bitmaps[1], F.shiftright(position, 6).cast("int")), bit) == 1
        )

    # Use a generator so that Spark does not re-evaluate an expensive key for each probe.
    hashed_df = table.select("*", F.explode(F.array(key_hash)).alias(hash_col))
    might_contain = (bitmaps[0] == page) & F.least(*map(is_bit_set, bit_positions))
    splits = (
        hashed_df.join(F.broadcast(bitmaps), might_contain, how)
        for how in ("semi", "anti")
    )
    return tuple(df.drop(hash_col) for df in splits)


def rows_with_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` is in ``keys``, which must be cheap to recompute.

    A range or short IN predicate is pushed down to the scan, which can then skip most of a table
    sorted by the key. Rows are shuffled only if the keys are too large to broadcast, and then only
    those that pass a Bloom filter built from the keys.
    """
    key_col = F.col(key)
    keys = keys.select(key).filter(key_col.isNotNull()).distinct()
    key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return table.filter(key_col.isin(key_values))
    size_expr = F.sum(F.octet_length(key_col.cast("string")) + _KEY_OVERHEAD_BYTES)
    min_key, max_key, total_bytes = keys.agg(F.min(key), F.max(key), size_expr).first()
    in_range_df = table.filter(key_col.between(min_key, max_key))
    if total_bytes <= MAX_BROADCAST_KEY_BYTES:
        return in_range_df.join(F.broadcast(keys), key, "left_semi").select(
            table.columns
        )
    return sparse_join(in_range_df, keys, key, "semi").select(table.columns)
