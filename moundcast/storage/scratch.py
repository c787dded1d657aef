"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from moundcast.session import default_setting
from moundcast.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_tables: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set Spark's checkpoint directory if it is unset.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "moundcast").location
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(spark, shared_folder(spark), prefix)
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    _tables.add(
        materialized_df := rows.sparkSession.read.schema(rows.schema).parquet(
            f"{folder}/data"
        )
    )
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` came directly from ``materialize`` and so need not be materialized again."""
    return rows in _tables


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read it back.

    Unlike a cache, the result survives executor loss, and downstream plans get accurate size statistics
    and column pruning.
    """
    return _store(rows, scratch_folder(rows.sparkSession, "rows"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and clean up its intermediate files.

    Shuffle files are deleted as soon as the table they feed is written; scratch tables are deleted at the end.
    """
    folder = scratch_folder(spark, "rows")
    with scratch_scope(), default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        return _store(build(), folder)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` and delete the checkpoint when the block exits.

    Use instead of ``materialize`` for training data whose partitions and their order must be preserved.
    """
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    try:
        yield checkpointed_df
    finally:
        release_checkpoint(
            rows.sparkSession,
            checkpointed_df._jdf.queryExecution().logical().rdd().id(),
        )


def release_checkpoint(spark: SparkSession, rdd_id: int) -> None:
    """Delete a checkpoint that this application created and no longer needs."""
    if (cleaner := spark._jsc.sc().cleaner()).isDefined():
        cleaner.get().doCleanCheckpoint(rdd_id)
