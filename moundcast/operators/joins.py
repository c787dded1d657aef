"""Null-safe equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.session import shuffle_tasks
from moundcast.storage.scratch import materialize

# Broadcast threshold for narrow tables, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 200_000

# Each word holds 64 bits and takes far less memory than a join key.
_BITMAP_WORDS = 500_000

# Approximate rows per salt bucket, on either side, for a skewed key in a many-to-many join.
_ROWS_PER_SALT = 500
_SAMPLE_FRACTION = 0.02


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of the key columns.

    Adaptive query execution (AQE) can split a skewed partition only when both sides come directly from a
    shuffle. A null-safe join never inherits the partitioning of an aggregate, so this holds even
    if ``right`` was just grouped by the same keys.
    """
    renamed = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return left.join(renamed, conditions, how).drop(*[f"_other_{key}" for key in keys])


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "left",
) -> DataFrame:
    """Run a left or inner ``null_safe_join`` against a materialized lookup table, salting skewed keys.

    ``count_col`` is the column of ``lookup_df`` that holds each key's row count in ``df``. A key with more
    rows than the per-task average is salted across as many tasks as needed. There are fewer skewed keys
    than tasks, so they can always be broadcast.
    """
    total_rows = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    num_salts = F.ceil(
        F.col(count_col) / (total_rows // shuffle_tasks(df.sparkSession) + 1)
    )
    skewed_keys = lookup_df.filter(num_salts > 1).select(
        *keys, num_salts.alias("_shares")
    )
    primitive_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "double", "string")
    ]
    salt = F.pmod(F.xxhash64(*keys, *primitive_cols), F.coalesce("_shares", F.lit(1)))
    salted = (
        null_safe_join(df, F.broadcast(skewed_keys), keys)
        .withColumn("_salt", salt)
        .drop("_shares")
    )
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow table if ``max_rows``, an upper bound on its row count, is within the threshold."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``, which should be cheap to count.

    Small key sets are broadcast to avoid shuffling ``df``.
    """
    distinct_keys = keys_df.select(*keys).distinct()
    return null_safe_join(
        df, broadcast_if_small(distinct_keys, keys_df.count()), keys, "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``.

    Key sets too large to broadcast are hashed into a bounded bitmap (a Bloom filter), which allows false positives.
    """
    if keys_df.count() <= MAX_BROADCAST_ROWS:
        return null_safe_join(
            df, F.broadcast(keys_df.select(*keys).distinct()), keys, "left_semi"
        )
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = materialize(
        keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = F.col("_bits").bitwiseAND(bit_mask) != 0
    return df.join(
        F.broadcast(bitmap), (word_idx == F.col("_word")) & is_set, "left_semi"
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Detect skewed keys by sampling and return them with the number of salt buckets for each side."""
    max_salts = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def estimate_num_salts(is_on_side: Column) -> Column:
        num_salts = F.floor(
            F.count_if(is_on_side) / (_SAMPLE_FRACTION * _ROWS_PER_SALT)
        )
        return F.greatest(F.least(num_salts, F.lit(max_salts)), F.lit(1))

    left_sample = left.sample(_SAMPLE_FRACTION, seed=0).select(
        *keys, F.lit(True).alias("is_left")
    )
    sample = left_sample.union(
        right.sample(_SAMPLE_FRACTION, seed=0).select(*keys, F.lit(False))
    )
    num_left_salts = estimate_num_salts(F.col("is_left"))
    num_right_salts = estimate_num_salts(~F.col("is_left"))
    salt_counts = sample.groupBy(*keys).agg(
        num_left_salts.alias("_left_shares"), num_right_salts.alias("_right_shares")
    )
    return salt_counts.filter(F.greatest("_left_shares", "_right_shares") > 1)


def _salt(
    df: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Hash each row of a skewed key to a salt bucket on ``side`` and replicate it for each bucket on ``other_side``."""
    salt = F.pmod(F.xxhash64(*df.columns), F.col(f"_{side}_shares"))
    other_salts = F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_shares") - 1))
    with_salt_counts = null_safe_join(df, skewed_keys, keys).fillna(
        1, ["_left_shares", "_right_shares"]
    )
    return with_salt_counts.withColumn(f"_{side}_salt", salt).withColumn(
        f"_{other_side}_salt", other_salts
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join two materialized tables of distinct rows whose keys may be skewed on either side.

    AQE cannot split the right side of a left join, and it does not detect a small input that produces
    a huge output. Skewed keys are therefore salted on both sides, so that each pair of matching rows
    is joined exactly once. The choice of salted keys affects only load balancing, never the result.
    """
    skewed_keys = materialize(_find_skewed_keys(left, right, keys))
    if (num_skewed := skewed_keys.count()) == 0:
        return null_safe_join(left, right.hint("merge"), keys)
    skewed_keys = broadcast_if_small(skewed_keys, num_skewed)
    salt_cols = ["_left_salt", "_right_salt"]
    salted_right = _salt(right, skewed_keys, keys, "right", "left").select(
        *right.columns, *salt_cols, F.lit(True).alias("_met")
    )
    joined = null_safe_join(
        _salt(left, skewed_keys, keys, "left", "right"),
        salted_right.hint("merge"),
        [*keys, *salt_cols],
    )
    # A key with multiple right-side buckets always has a match, so drop unmatched rows caused by an empty bucket.
    filtered = joined.filter(F.col("_met") | (F.col("_right_shares") == 1))
    return filtered.drop("_left_shares", "_right_shares", *salt_cols, "_met")
