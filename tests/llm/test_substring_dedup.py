import random

import numpy as np
import pyarrow as pa
import pytest

from moundcast.llm import queries, substring_dedup
from moundcast.llm.substring_dedup import (
    _Passes,
    estimate_counts,
    remove_repeated_windows,
)
from tests.llm import plain
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    only,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.compare import as_dicts, assert_same_rows


def assert_matches_reference(result, docs, width):
    expected = plain.window_dedup(docs, width)
    rows = [
        row | {"text": " ".join(plain.words(row["text"]))}
        for row in only(result, *expected[0])
    ]
    assert_same_rows(rows, expected)


def test_sample_matches_sql_reference(corpus):
    expected = corpus.stated("deduplicated_windows")
    assert_same_rows(corpus.run(queries.deduplicated_windows), expected)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)


def test_edge_cases_match_python_reference(spark):
    docs = make_edge_case_documents()
    assert_matches_reference(
        remove_repeated_windows(with_clashing_columns(table(spark, docs))), docs, 13
    )


@pytest.mark.parametrize("counters_per_window", [0.01, 4])
def test_small_blocks_and_saturated_sketch_do_not_affect_result(
    spark, counters_per_window
):
    rng = random.Random(1)
    docs = [
        make_doc(doc_id, " ".join(rng.choices("abcdefG", k=rng.randint(0, 40))))
        for doc_id in range(200)
    ]
    result_df = remove_repeated_windows(
        table(spark, docs), 5, block_bytes=300, counters_per_window=counters_per_window
    )
    assert_matches_reference(result_df, docs, 5)


def test_duplicate_rows_exceeding_block_size_are_processed_once(spark, monkeypatch):
    passage = random_text(0, 20)
    docs = [
        make_doc(doc_id, f"{random_text(doc_id, 20)} {passage}")
        for doc_id in range(1, 30)
    ]
    docs += [make_doc(None, f"{passage} end", source=f"copy {i}") for i in range(300)]
    docs += (
        [make_doc(0, passage)] * 300
        + [make_doc(None, None)] * 300
        + [make_doc(40, passage)] * 2
    )
    original_func = substring_dedup._judged
    input_counts = []

    def record_input_count(df, *args):
        input_counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(substring_dedup, "_judged", record_input_count)
    result = as_dicts(
        remove_repeated_windows(
            with_clashing_columns(table(spark, docs)), block_bytes=2000
        )
    )
    assert_matches_reference(result, docs, 13)
    assert_same_rows(only(result, "doc_id", "source"), only(docs, "doc_id", "source"))
    assert input_counts == [29 + 3 + 2]


def test_merged_sketches_never_underestimate_and_have_low_false_positive_rate():
    hashes = np.random.default_rng(1).integers(0, 1 << 32, 20_000, np.uint32)
    estimates = estimate_counts(
        [hashes[:12_000], hashes[10_000:]], hashes, width_bits=17
    )
    assert estimates.min() >= 1
    assert estimates[10_000:12_000].min() >= 2
    assert (estimates[:10_000] > 1).mean() < 0.01


def test_only_sketch_slices_with_duplicates_emit_block_estimates():
    passes = _Passes("text", 13, slices=500, counters_per_window=1000)
    passage = random_text(0, 14)
    blocks = [
        pa.table(
            {
                "id": [key],
                "block": [key],
                "text": [f"{random_text(key, 500)} {passage}"],
            }
        )
        for key in (1, 2)
    ]
    sketches = pa.concat_tables(map(passes.sketch, blocks))
    assert len(sketches) > 500
    assert sorted(passes.estimate(sketches)["block"].to_pylist()) == [1, 1, 2, 2]


def test_preserves_whitespace_around_removed_span(spark):
    docs_df = table(spark, [make_doc(1, "a b c"), make_doc(2, "é\n\na  b\tc\nend")])
    row = remove_repeated_windows(docs_df, 3).filter("doc_id = 2").first()
    assert (row.text, [tuple(span) for span in row.spans]) == ("é\n\n\nend", [(4, 10)])
