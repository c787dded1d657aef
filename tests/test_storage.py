"""Tests for keyed tables, the commit log, pipeline stages and scratch storage."""

from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from moundcast.storage import journal
from moundcast.storage.journal import Journal
from moundcast.storage.keyed_table import KeyedTable
from moundcast.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from moundcast.storage.stages import publish, resume
from tests.support.data import make_df
from tests.support.stops import stopped_before_its_record

KEY_VALUE_SCHEMA = "key string, value int"


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.read().collect() == []
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 5), (None, 6), (None, 7)]))
    assert table.read().orderBy("value").collect() == [
        ("b", 3),
        ("a", 5),
        (None, 6),
        (None, 7),
    ]
    assert table.read(before=1).agg(F.sum("value")).first()[0] == 10


def test_upsert_is_atomic_and_idempotent_per_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), version=0)
    with stopped_before_its_record():
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]), version=1)
    assert table.read().collect() == [("a", 1)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 3)]), version=1)
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 4)]), version=1)
    assert table.read().collect() == [("a", 3)]


def test_single_key_batch_reads_and_compacts_only_its_partition(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        period="length(key)",
        most_layers=2,
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(str(i), 0) for i in range(100)]))
    file_contents = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    other_partition_files = [
        path
        for path in file_contents
        if "42" not in pq.ParquetFile(path).read()["key"].to_pylist()
    ]
    assert len(other_partition_files) == len(file_contents) - 1 > 4
    for path in other_partition_files:
        path.write_text("made unreadable for the test")
    for value in (1, 2, 3):
        batch_df = make_df(spark, KEY_VALUE_SCHEMA, [("42", value)])
        assert table.rows_for(batch_df).collect() == [("42", value - 1)]
        table.upsert(batch_df)
    for path in other_partition_files:
        path.write_bytes(file_contents[path])

    assert dict(table.read().collect()) == {str(i): 0 for i in range(100)} | {"42": 3}
    assert table.read(periods=[1]).count() == 10
    referenced_files = " ".join(
        table.read().inputFiles() + table.read(before=3).inputFiles()
    )
    assert [folder in referenced_files for folder in table.superseded_folders()] == [
        False
    ] * 3


def test_commit_log_finds_last_record_with_logarithmic_lookups(
    spark, tmp_path, monkeypatch
):
    commit_log = Journal(spark, str(tmp_path))
    lookups = []
    monkeypatch.setattr(
        journal,
        "exists",
        lambda spark, path: lookups.append(path) or Path(path).exists(),
    )
    for version in range(300):
        lookups.clear()
        assert len(commit_log) == version
        assert len(lookups) <= 2 * version.bit_length() + 1
        (tmp_path / f"{version:012d}.json").write_text(f'{{"number": {version}}}')
    assert commit_log.last() == {"number": 299}


def test_resume_rebuilds_stage_only_if_incomplete(spark, tmp_path):
    assert resume(spark, str(tmp_path), "stage", lambda: spark.range(1)).count() == 1
    assert resume(spark, str(tmp_path), "stage", lambda: spark.range(2)).count() == 1
    (tmp_path / "stage" / "_SUCCESS").unlink()
    assert resume(spark, str(tmp_path), "stage", lambda: spark.range(3)).count() == 3


@pytest.mark.parametrize("write", [publish])
def test_write_refuses_to_overwrite_non_output_folder(spark, tmp_path, write):
    (tmp_path / "games").mkdir()
    (tmp_path / "games" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path), "games")
    assert (tmp_path / "games" / "notes.txt").read_text() == "keep"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(5)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    earlier_folder = scratch_folder(spark, "kept")
    with scratch_scope():
        scoped_folder = scratch_folder(spark, "given-back")
    later_folder = scratch_folder(spark, "kept")
    assert [
        Path(folder).exists()
        for folder in (earlier_folder, scoped_folder, later_folder)
    ] == [True, False, True]


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = materialize_with_cleanup(
        spark,
        lambda: materialize(materialize(spark.range(9)).distinct()).filter("id > 4"),
    )
    assert (result_df.count(), len(set(checkpoint_dir.iterdir()) - paths_before)) == (
        4,
        1,
    )


@pytest.fixture
def troublesome(spark):
    rng = Random(4)

    def generate_text():
        return rng.choice(
            [None, *["".join(rng.choices("\",\\\n\r\t #é'a", k=rng.randrange(5)))] * 9]
        )

    values = [None, 1 / 3, -1e-300, float("inf"), float("-inf"), float("nan")]
    timestamps = [None, datetime(2025, 3, 9, 2, 30), datetime(900, 1, 1)]
    rows = [
        (
            generate_text(),
            n,
            generate_text(),
            rng.choice(values),
            rng.choice(timestamps),
            generate_text(),
        )
        for n in range(3000)
    ]
    return make_df(
        spark,
        "first string, n int, middle string, value double, at timestamp_ntz, last string",
        rows,
    )
