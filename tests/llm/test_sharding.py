import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from moundcast.llm import queries, sharding
from moundcast.llm.mixing import Recipe, mix_documents
from moundcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    only,
    table,
    with_clashing_columns,
)
from tests.support.compare import as_dicts, assert_same_rows


def assert_balanced(rows, n_shards, tolerance):
    """Assert that slots are contiguous and each shard's byte offset is within ``tolerance`` of an even split."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    for shard in range(n_shards):
        assert (
            abs(sum(sizes[i] for i in range(shard)) - sizes.total() * shard / n_shards)
            <= tolerance
        )


def test_sample_manifest_is_correct_and_balanced(corpus):
    rows = corpus.run(queries.shard_manifest)
    texts = {row["doc_id"]: row["text"].encode() for row in corpus.rows()}
    expected = [
        {
            "doc_id": doc_id,
            "size": len(text) + 8,
            "text_crc32": zlib.crc32(text),
            "law": "bytes",
            "grown_shard": None,
        }
        for doc_id, text in texts.items()
    ]
    assert_same_rows(only(rows, *expected[0]), expected)
    assert_balanced(rows, 24, max(row["size"] for row in rows) / 2)


def test_skewed_text_is_split_and_result_is_independent_of_task_count(
    spark, monkeypatch
):
    docs_df = table(
        spark,
        [
            make_doc(doc_id, f"text {doc_id if doc_id % 3 else 0:05}")
            for doc_id in range(6000)
        ],
    )
    rows = as_dicts(assign_shards(docs_df, 8))
    assert_balanced(rows, 8, 18)
    monkeypatch.setattr(sharding, "shuffle_tasks", lambda spark: 40)
    repartitioned_rows = as_dicts(
        assign_shards(docs_df.repartition(3), 8).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert_same_rows(only(repartitioned_rows, *rows[0]), rows)
    assert (
        max(Counter(row["task"] for row in repartitioned_rows).values())
        <= 1.25 * 6000 / 40
    )


def test_skewed_key_is_split_across_shards_and_tasks_preserving_order(spark):
    docs_df = table(
        spark, [make_doc(doc_id, f"text {doc_id:05}") for doc_id in range(4800)]
    )
    grade = F.when(F.col("doc_id") % 10 < 7, 5).when(
        F.col("doc_id") % 10 < 9, F.col("doc_id") % 7
    )
    sharded_df = assign_shards(
        docs_df.withColumn("grade", grade), 16, key=F.col("grade")
    )
    rows = as_dicts(sharded_df.withColumn("task", F.spark_partition_id()))
    assert_balanced(rows, 16, 9)
    assert max(Counter(row["task"] for row in rows).values()) <= 300
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    grades = [-1 if row["grade"] is None else row["grade"] for row in sorted_rows]
    assert grades == sorted(grades)


def test_shards_are_written_in_key_order_for_nonuniform_keys(spark, tmp_path):
    ids = [
        -(1 << 63),
        *range(300),
        *(1 << power for power in range(10, 63)),
        (1 << 63) - 1,
    ]
    sharded_df = assign_shards(
        table(spark, [make_doc(doc_id, "ab") for doc_id in ids[::-1]]),
        3,
        key=F.col("doc_id"),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == ids
    assert_balanced(pq.read_table(tmp_path / "shards").to_pylist(), 3, 5)


def test_sharding_mix_by_shuffle_key_spreads_document_epochs_across_shards(spark):
    docs_df = table(
        spark, [make_doc(doc_id, f"text {doc_id:03}") for doc_id in range(200)]
    )
    mixed_df = mix_documents(docs_df, Recipe({}, corpus_share=2, max_epochs=2))
    rows = as_dicts(assign_shards(mixed_df, 8, key=mixed_df["place"]))
    assert_balanced(rows, 8, 8)
    assert len(rows) == 400
    assert len({(row["doc_id"], row["shard"]) for row in rows}) > 350


def test_all_edge_case_rows_are_assigned_and_duplicates_share_a_shard(spark):
    docs = make_edge_case_documents()
    rows = as_dicts(assign_shards(with_clashing_columns(table(spark, docs)), 24))
    expected = [
        row | {"size": len((row["text"] or "").encode()) + 8, "key": "theirs"}
        for row in docs
    ]
    assert_same_rows(only(rows, *expected[0]), expected)
    assert_balanced(rows, 24, max(row["size"] for row in rows) / 2)
    assert (
        len({(row["doc_id"], row["text"], row["shard"]) for row in rows})
        == len(docs) - 2
    )
