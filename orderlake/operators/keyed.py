"""Join and deduplication helpers that tolerate key skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 1000
KEY_HASH = "_key_hash"

# Maximum number of 64-bit words in a key bitmap, regardless of key cardinality.
BITMAP_WORDS = 2**20


def first_per_key(rows: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the smallest ``order`` for each key, treating null keys as equal.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(rows, key, F.min_by, order)


def last_per_key(rows: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the largest ``order`` for each key; see ``first_per_key``."""
    return _deduplicate_by_key(rows, key, F.max_by, order)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_fn: Callable[..., Column], order: Column
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in key]
    deduplicated = rows.groupBy(*key).agg(
        agg_fn(F.struct(*value_columns), order).alias("picked")
    )
    return deduplicated.select(*key, "picked.*").select(*rows.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {column: f"_right_{column}" for column in key}
    join_condition = F.expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, treating nulls as equal. ``rows`` must have unique keys."""
    if len(key) > 1:
        return null_safe_join(rows, existing.select(*key), key, "left_anti")
    # A null-safe join would reshuffle rows that an upstream aggregate has already partitioned by this key.
    null_key_exists = (
        existing.filter(F.isnull(*key)).selectExpr("count(*) > 0").scalar()
    )
    unmatched = rows.join(existing.select(*key), list(key), "left_anti").select(
        *rows.columns
    )
    return unmatched.filter(F.isnotnull(*key) | ~null_key_exists)


def key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(column).cast("string") for column in key)).alias(KEY_HASH)


def with_key_flags(
    rows: DataFrame, key: Sequence[str], key_flags: DataFrame
) -> DataFrame:
    """Add the boolean columns of ``key_flags`` to ``rows``, matching on ``key_hash`` without shuffling ``rows``.

    Each flag is broadcast as a bitmap of bounded size. Collisions can cause false positives but never false
    negatives, so a flag marks the rows that need an exact check. Rows with equal keys get equal flags.
    """
    flags = [column for column in key_flags.columns if column != KEY_HASH]
    word = F.expr(f"pmod(shiftright({KEY_HASH}, 6), {BITMAP_WORDS})")
    mask = f"shiftleft(1L, int({KEY_HASH} & 63))"
    bitmap_aggs = (
        F.expr(f"bit_or(if({flag}, {mask}, 0L)) AS {flag}") for flag in flags
    )
    bitmaps = materialize(key_flags.groupBy(word.alias("_word")).agg(*bitmap_aggs))
    joined = rows.select("*", key_hash(key)).join(
        F.broadcast(bitmaps), word == F.col("_word"), "left"
    )
    return joined.select(
        *rows.columns,
        *(F.expr(f"(coalesce({flag}, 0L) & {mask}) <> 0 AS {flag}") for flag in flags),
    )


def split_by_key_uniqueness(
    rows: DataFrame, key: Sequence[str], *tables: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key is guaranteed unique across ``tables`` and possible duplicates.

    ``tables`` must include ``rows``. Only key hashes are shuffled, so wide unique rows can skip an aggregate or join.
    """
    hashes = reduce(DataFrame.union, (table.select(key_hash(key)) for table in tables))
    duplicate_hashes = (
        hashes.groupBy(KEY_HASH)
        .agg(F.expr("count(*) > 1 AS _rivalled"))
        .filter("_rivalled")
    )
    flagged = with_key_flags(rows, key, duplicate_hashes)
    return flagged.filter("NOT _rivalled").drop("_rivalled"), flagged.filter(
        "_rivalled"
    ).drop("_rivalled")


def _size_in_bytes(rows: DataFrame) -> int:
    return rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join ``rows`` to ``lookup``, which must have one row per key.

    The lookup is broadcast if its measured size is within ``broadcast_bytes``. Otherwise only its rows
    for the ``hot_keys`` most frequent keys are broadcast. The remaining rows are shuffled, and none of
    their keys can account for more than ``1 / hot_keys`` of the input.

    The lookup is read more than once, so materialize it first if it is expensive to compute.
    """
    if _size_in_bytes(lookup) <= broadcast_bytes:
        return null_safe_join(rows, F.broadcast(lookup), key, "inner")
    top_keys = materialize(
        rows.groupBy(*key)
        .count()
        .orderBy(F.desc("count"), *key)
        .limit(hot_keys)
        .select(*key)
    )
    hot_lookup = null_safe_join(lookup, F.broadcast(top_keys), key, "left_semi")
    cold_rows = null_safe_join(rows, F.broadcast(top_keys), key, "left_anti")
    return null_safe_join(rows, F.broadcast(hot_lookup), key, "inner").unionByName(
        null_safe_join(cold_rows, lookup, key, "inner")
    )
