import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from moundcast.llm.tables import read_table
from moundcast.storage.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import (
    make_edge_case_documents,
    only,
    table,
    with_clashing_columns,
)
from tests.support.compare import as_dicts, assert_same_rows


def test_each_stage_produces_expected_output(corpus):
    docs_df = read_table(corpus.spark, corpus.folder, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(corpus.spark, docs_df, corpus.folder))
        results.append(as_dicts(docs_df))
    filtered, deduplicated, decontaminated, mixed, sharded = results
    assert all(
        list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in results[:-1]
    )
    assert (
        len(corpus.rows())
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > len({row["doc_id"] for row in mixed})
    )

    def assert_same_texts(rows, expected):
        assert_same_rows(only(rows, "doc_id", "text"), only(expected, "doc_id", "text"))
        assert all(row["n_chars"] == len(row["text"]) for row in rows)

    assert_same_texts(
        filtered, [row for row in plain.quality(corpus.rows()) if row["kept"]]
    )
    representative_ids = {row["component_id"] for row in plain.simhash_groups(filtered)}
    assert_same_texts(
        deduplicated, [row for row in filtered if row["doc_id"] in representative_ids]
    )
    contamination_report = plain.contamination(deduplicated, corpus.rows("benchmark"))
    assert_same_texts(
        decontaminated, [row for row in contamination_report if not row["contaminated"]]
    )
    assert {tuple(row.values()) for row in mixed} < {
        tuple(row.values()) for row in decontaminated
    }
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    assert_same_texts(sharded, mixed)
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(mixed)
    assert_same_rows(corpus.run(corpus_pipeline.run), sharded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(corpus, name, stage):
    docs_df = with_clashing_columns(table(corpus.spark, make_edge_case_documents()))
    rows = as_dicts(stage(corpus.spark, docs_df, corpus.folder))
    empty_result_df = stage(corpus.spark, table(corpus.spark, []), corpus.folder)
    assert list(rows[0]) == empty_result_df.columns
    assert empty_result_df.columns[:5] == corpus_pipeline.DOCUMENT_COLUMNS
    assert empty_result_df.collect() == []
    assert {row["doc_id"] for row in rows} <= {
        row["doc_id"] for row in make_edge_case_documents()
    }


def test_interrupted_run_with_custom_recipe_resumes_after_last_completed_stage(
    corpus, tmp_path, monkeypatch, capsys
):
    recipe = {
        "domains": {"web": {"weight": 1, "sources": {"src0": 0, "src1": 1}}},
        "total_tokens": 50_000,
    }
    (tmp_path / "recipe.json").write_text(json.dumps(recipe))
    argv = [
        "--tables",
        corpus.folder,
        "--output",
        f"{tmp_path}/shards",
        "--work",
        f"{tmp_path}/work",
    ]
    argv += ["--recipe", f"{tmp_path}/recipe.json", "--shards", "3"]

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "find_contamination", raise_interrupted)
        corpus_pipeline.main(argv)
    with pytest.raises(ValueError, match="shards was 3"):
        corpus_pipeline.main([*argv, "--shards", "4"])
    monkeypatch.setattr(corpus_pipeline, "assess_quality", raise_interrupted)
    corpus_pipeline.main(argv)

    rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert {row["shard"] for row in rows} == {0, 1, 2}
    assert {row["source"] for row in rows} & {"src0", "src1"} == {"src1"}
    report = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in report] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    assert (
        report[-1]
        == f"sharding: {len(rows):,} rows, {sum(len(row['text']) for row in rows):,} characters"
    )
