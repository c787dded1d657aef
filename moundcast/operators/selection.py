"""Top-N selection and deduplication by key. Rows are pruned map-side before the shuffle, so duplicates are cheap."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order``. Null keys are treated as equal."""
    # Spark sorts fastest on the first column, so lead with a hash that distinguishes nearly all keys.
    window = Window.partitionBy("_key_hash", *keys).orderBy(*order)
    ranked = df.withColumn("_key_hash", F.xxhash64(*keys)).withColumn(
        "_rank", F.row_number().over(window)
    )
    return ranked.filter(F.col("_rank") <= limit).drop("_key_hash", "_rank")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order`` values."""
    return top_per_key(df, keys, order, 1)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the ``limit`` rows per key with the highest ``order`` values."""
    return top_per_key(df, keys, [F.desc(column) for column in order], limit)


def join_first_per_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Return one row per key that combines the first row of each table, with nulls where a table lacks the key.

    Each keyword names the ordering column of its table, which must have no ties. The tables are unioned and
    combined in a single aggregation, so each is shuffled once and none is joined or broadcast.
    """
    first_row_aggs = [
        F.min_by(name, order_col).alias(name)
        for order_col, df in tables.items()
        for name in df.columns
        if name not in keys
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables.values()
    )
    return (
        unioned.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(*first_row_aggs)
        .drop("_key_hash")
    )
