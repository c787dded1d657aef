import random

import pyarrow as pa

from moundcast.llm import queries
from moundcast.llm.line_dedup import (
    _find_duplicates_in_batches,
    apply_bitmaps,
    build_keep_bitmaps,
)
from moundcast.session import default_setting
from tests.llm import plain
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    only,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def test_sample_matches_sql_reference(corpus):
    expected = corpus.stated("deduplicated_lines")
    assert_same_rows(corpus.run(queries.deduplicated_lines), expected)
    assert any(row["n_dropped"] for row in expected)


def test_edge_cases_match_python_reference(spark):
    docs_df = with_clashing_columns(table(spark, make_edge_case_documents()))
    expected = plain.line_dedup(make_edge_case_documents())
    assert_same_rows(
        only(apply_bitmaps(docs_df, build_keep_bitmaps(docs_df)), *expected[0]),
        expected,
    )


def test_deduplicates_lines_across_partition_and_batch_boundaries(spark):
    rng = random.Random(1)
    lines_by_doc = [[] for _ in range(60)]
    for line_id, doc_frequency in enumerate([60, *[3, 4, 5, 6] * 6]):
        for lines in rng.sample(lines_by_doc, doc_frequency):
            lines += [f"line {line_id}"] * rng.randint(1, 4)
    rows = [
        make_doc(doc_id, "\n".join(rng.sample(lines, len(lines))))
        for doc_id, lines in enumerate(lines_by_doc)
    ]
    docs_df = table(spark, rows)
    expected = plain.line_dedup(rows, min_chars=1)
    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert_same_rows(
            only(
                apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_chars=1)),
                *expected[0],
            ),
            expected,
        )


def test_bitmaps_encode_kept_line_ranges_and_min_chars_counts_code_points(spark):
    long_line, short_line = "é" * 40, "é" * 39
    docs_df = table(
        spark,
        [
            make_doc(doc_id, f"{short_line}\n\n{long_line}\n {long_line}\nend {doc_id}")
            for doc_id in range(5)
        ],
    )
    bitmaps = {
        row.id: [tuple(run) for run in row.keep]
        for row in build_keep_bitmaps(docs_df).collect()
    }
    assert bitmaps == dict.fromkeys(range(4), [(0, 2), (4, 5)]) | {4: [(0, 5)]}


def test_skewed_id_is_counted_once_across_batches(spark):
    rows = [make_doc(None, f"common\nrare\nown {i}") for i in range(100)] + [
        make_doc(9, "common\nrare")
    ] * 100
    rows += [
        make_doc(doc_id, "common\nrare" if doc_id < 2 else "common")
        for doc_id in range(3)
    ]
    docs_df = table(spark, rows)
    expected = plain.line_dedup(rows, min_chars=1)
    assert sum(row["n_dropped"] for row in expected) == 103
    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_same_rows(
            only(
                apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_chars=1)),
                *expected[0],
            ),
            expected,
        )


def test_skewed_id_rows_are_emitted_without_buffering():
    batch = pa.record_batch({"high": [1] * 100, "low": [2] * 100, "id": [7] * 100})
    batches = iter([batch] * 50)
    first_output = next(_find_duplicates_in_batches(batches, min_documents=5))
    assert (first_output["settled"].to_pylist(), len(list(batches))) == (
        [False] * 100,
        49,
    )
