"""Named Parquet outputs of a job."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moundcast.storage.files import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    create_marker,
    exists,
)
from moundcast.storage.journal import Journal


def claim_output(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve and return the path of output ``name`` under ``folder``. Fail if it exists but was never reserved.

    A hidden marker next to the output records ownership, so a mistyped folder cannot overwrite unrelated data.
    """
    location = f"{folder}/{name}"
    parent, basename = posixpath.split(location)
    marker = f"{parent}/.{basename}.moundcast"
    if not exists(spark, marker):
        if exists(spark, location):
            raise FileExistsError(
                f"{location} exists, and is not an output of this library"
            )
        create_marker(spark, marker)
    return location


def publish(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as output ``name`` under ``folder``, overwriting any previous version, and read it back."""
    location = claim_output(rows.sparkSession, folder, name)
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(location, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def require_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Record a new run's settings in ``folder``, or raise if they differ from those already recorded."""
    commit_log = Journal(spark, f"{folder}/settings")
    current = {name: repr(value) for name, value in settings.items()}
    if (recorded := commit_log.last()) is None:
        commit_log.append(current)
    elif mismatches := [
        f"{name} was {recorded.get(name)}"
        for name in current
        if current[name] != recorded.get(name)
    ]:
        raise ValueError(
            f"The run in {folder} cannot go on with other settings: {', '.join(mismatches)}"
        )


def resume(
    spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read output ``name`` if an earlier run completed it; otherwise build and publish it."""
    if exists(spark, f"{folder}/{name}/{SUCCESS_MARKER}"):
        return spark.read.parquet(f"{folder}/{name}")
    return publish(build(), folder, name)
