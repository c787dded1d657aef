"""Similarity join that finds all string pairs within edit distance 2, without a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so a matching string
contains all the others unchanged, shifted by at most one character per edit. For each pair of segments, the
remaining segments are hashed into a signature, which serves as the blocking key. A signature covers about
three quarters of a string, so a common first or last name alone never produces a candidate pair, and the
number of signatures does not grow with string length. Oversized blocks are split by applying the same
scheme to the remaining quarter.
"""

import json
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.operators.joins import broadcast_if_small
from moundcast.operators.tasks import repartition_by_keys
from moundcast.storage.scratch import materialize

MAX_EDITS = 2
_NUM_SEGMENTS = 8


def _refine_signatures(df: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    """Explode into one row per pair of ``_rest`` segments and per combination of their length changes.

    The other segments are hashed into ``_signature``, and the two excluded segments become the new ``_rest``.
    """
    # Adjacent segments have no text between them to shift, so only their combined length change matters.
    segment_choices = {
        (
            first_idx,
            second_idx,
            first_delta if second_idx > first_idx + 1 else 0,
            first_delta + second_delta,
        )
        for first_idx, second_idx in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    }
    choices_array = F.from_json(
        F.lit(json.dumps(sorted(segment_choices))), "array<array<int>>"
    )
    first_idx, second_idx, shift, total_delta = (
        F.col("_choice")[index] for index in range(4)
    )
    text = F.col("_rest")
    length = F.length("_rest") - total_delta

    def get_offset(segment_idx: Column) -> Column:
        return F.floor(segment_idx * length / _NUM_SEGMENTS).cast("int")

    def slice_text(begin: Column, end: Column) -> Column:
        return F.substr(text, begin + 1, end - begin)

    boundaries = [
        F.lit(0),
        get_offset(first_idx),
        get_offset(first_idx + 1) + shift,
        get_offset(second_idx) + shift,
        get_offset(second_idx + 1) + total_delta,
        F.length(text),
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        slice_text(begin, end) for begin, end in pairwise(boundaries)
    )
    signature_update = {
        "_signature": F.xxhash64(
            "_signature", length, first_idx, second_idx, prefix, middle, suffix
        )
    }
    variants = repartition_by_keys(df, "_signature", "_rest").withColumn(
        "_choice", F.explode(choices_array)
    )
    return variants.withColumns(
        signature_update | {"_rest": F.concat(first_segment, second_segment)}
    ).drop("_choice")


def edit_distance_join(
    query_df: DataFrame,
    query_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_block_size: int = 1000,
) -> DataFrame:
    """Join two materialized DataFrames on strings at most two edits apart, adding a ``distance`` column.

    Strings should be distinct within each input. A pair appears once per shared signature. Signatures shared
    by more than ``max_block_size`` reference strings are refined before joining, until no block is oversized.
    """
    query_df = query_df.withColumns({"_signature": F.lit(0), "_rest": F.col(query_col)})
    reference_df = reference_df.withColumns(
        {"_signature": F.lit(0), "_rest": F.col(reference_col)}
    )
    candidates = []
    while True:
        query_df, reference_df = _refine_signatures(
            query_df, (-1, 0, 1)
        ), _refine_signatures(reference_df, (0,))
        block_sizes = (
            reference_df.filter(F.length("_rest") > MAX_EDITS)
            .groupBy("_signature")
            .count()
        )
        skewed_keys = materialize(
            block_sizes.filter(F.col("count") > max_block_size).drop("count")
        )
        num_skewed_keys = skewed_keys.count()
        skewed_keys = broadcast_if_small(skewed_keys, num_skewed_keys)
        # Size estimates ignore the rows added by exploding signatures, so force a sort-merge join to prevent a broadcast.
        unskewed_df = query_df.join(skewed_keys, "_signature", "left_anti").drop(
            "_rest"
        )
        candidates.append(
            unskewed_df.join(
                reference_df.drop("_rest").hint("merge"), "_signature"
            ).drop("_signature")
        )
        if num_skewed_keys == 0:
            break
        query_df, reference_df = (
            materialize(df.join(skewed_keys, "_signature", "left_semi"))
            for df in (query_df, reference_df)
        )
    distance = F.levenshtein(query_col, reference_col, MAX_EDITS)
    return (
        reduce(DataFrame.unionByName, candidates)
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
    )
