"""Deduplication to one row per key.

These operators use aggregations instead of ranking windows: duplicates are combined before the shuffle, so a key
replayed a billion times costs one row per map task. Rows are packed into structs first, which lets the aggregation
copy bytes instead of rebuilding each struct for every comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.text import quoted_name
from cardsift.session import written

# Maximum number of 64-bit words in the duplicate key bitmap, so it is always small enough to broadcast.
_BITMAP_WORDS = 1 << 19


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key by ``order``, with any ``extra_aggs`` computed over all rows for that key.

    If ``order`` is empty, rows are compared column by column, which avoids shuffling a separate sort key.
    """
    first_row = F.min_by("_values", "_order") if order else F.min("_values")
    return _select_row_per_key(_pack_rows(rows, key, order), key, first_row, extra_aggs)


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key by ``order``, with any ``extra_aggs`` computed over all rows for that key."""
    return _select_row_per_key(
        _pack_rows(rows, key, order), key, F.max_by("_values", "_order"), extra_aggs
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with multiple rows; ``conflicting`` is true if the 64-bit hashes of those rows differ."""
    values = [F.col(quoted_name(name)) for name in rows.columns if name not in key]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    key_stats = rows.groupBy(*key).agg(
        F.count("*").alias("_n"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
    )
    return key_stats.filter(F.col("_n") > 1).drop("_n")


def split_unique_rows(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a guaranteed unique key and possible duplicates. ``rows`` must be stable across reads.

    Only key hashes are shuffled, which avoids shuffling wide rows when most keys are unique.
    Duplicate hashes set a bit in a bounded bitmap; a unique row that collides with one counts as a possible duplicate.
    """
    key_hash = F.xxhash64(*key)
    duplicate_hashes = (
        rows.groupBy(key_hash.alias("hash")).count().filter(F.col("count") > 1)
    )
    word_index, bit_mask = _bitmap_position(F.col("hash"))
    bitmap = written(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )

    word_index, bit_mask = _bitmap_position(key_hash)
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_unique = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == 0
    return joined.filter(is_unique).drop("_word", "_bits"), joined.filter(
        ~is_unique
    ).drop("_word", "_bits")


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)), bit_mask


def _pack_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    values = ", ".join(quoted_name(name) for name in rows.columns if name not in key)
    return rows.withColumns(
        {"_values": F.expr(f"struct({values})"), "_order": F.struct(*order)}
    )


def _select_row_per_key(
    packed: DataFrame, key: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    aggregated = packed.groupBy(*key).agg(row_agg.alias("_chosen"), *extra_aggs)
    return aggregated.select(
        *("_chosen.*" if name == "_chosen" else name for name in aggregated.columns)
    )
