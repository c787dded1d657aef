"""Utilities for running Python functions in Spark tasks and running independent Spark jobs concurrently."""

import gc
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import moundcast
from moundcast.session import shuffle_tasks

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(moundcast)

MAX_CONCURRENT_JOBS = 8

# The garbage collector scans this many objects in a few milliseconds.
_GC_FREEZE_THRESHOLD = 10_000


class _PickleByValueWrapper:
    """Wrapper that serializes a value with cloudpickle and deserializes to the unwrapped value."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of known size. Instances of this package's classes are supported."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def freeze_worker_gc() -> None:
    """Reduce garbage collection overhead. Call this inside tasks of a job that has thousands of short ones.

    A Python worker runs GC after every task, and scanning all imported modules can take longer than the task
    itself. Freezing excludes currently live objects from that scan; reference counting still frees them.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function from this package, which is serialized with the task."""
    return df.mapInArrow(func, schema)


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, one batch at a time. The other columns stay in the JVM."""

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return F.arrow_udf(apply, return_type)(column)


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    batch_size: int = 4096,
) -> DataFrame:
    """Call ``func`` with the values of each row and return the tuples that it yields, without a shuffle."""
    record_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            values
            for batch in batches
            for values in zip(*(c.to_pylist() for c in batch.columns))
        )
        output_rows = (row for values in input_rows for row in func(*values))
        while chunk := list(islice(output_rows, batch_size)):
            yield from pa.Table.from_struct_array(
                pa.array(chunk, record_type)
            ).to_batches()

    return map_batches(df, flat_map_batches, schema)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, for rows that are expensive to process.

    Compressed documents occupy few row groups, and each row group is read by one task. A scan that already
    has more partitions than the cluster has cores is returned unchanged, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle by ``keys`` into a fixed number of partitions, before a step that explodes rows or is slow per row.

    Adaptive query execution would otherwise coalesce them into too few partitions based on their current size.
    """
    return df.repartition(shuffle_tasks(df.sparkSession), *keys)


def run_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Call ``func`` on each item in a thread pool so the Spark jobs run concurrently, and return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each call needs its own copy of the caller's job group, scheduler pool and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
