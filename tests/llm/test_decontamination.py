import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundcast.llm import queries
from moundcast.llm.decontamination import find_contamination
from moundcast.llm.fm_index import FMIndex
from tests.llm import plain
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    only,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def items(*pairs):
    return [{"item_id": item_id, "text": text} for item_id, text in pairs]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_fm_index_locates_exact_phrase_occurrences(text, phrase):
    text = [*text, 4, *text]
    index = FMIndex(np.array(text))
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start, window in enumerate(plain.windows(text, len(phrase)))
        if window == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_sample_matches_sql_reference(corpus):
    expected = corpus.stated("contamination_report")
    assert_same_rows(corpus.run(queries.contamination_report), expected)
    assert any(row["contaminated"] for row in expected)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1, "block_bytes": 250}])
def test_edge_cases_match_reference_across_shard_and_block_sizes(spark, sizes):
    passage = random_text(1, 90).split()
    benchmark = items(
        *[(9 + i, ", ".join(passage[15 * i : 15 * i + 15 + i])) for i in range(4)],
        (9, "TWO words"),
        (2, "ha ha"),
        (3, "Ha-ha!"),
        (4, "école"),
        (None, "one"),
        (5, None),
        (6, "?!"),
    )
    docs_df = table(spark, make_edge_case_documents())
    expected = plain.contamination(make_edge_case_documents(), benchmark)
    result_df = find_contamination(
        with_clashing_columns(docs_df), table(spark, benchmark, "benchmark"), **sizes
    )
    assert_same_rows(only(result_df, *expected[0]), expected)


def test_threshold_is_inclusive_and_windows_do_not_span_documents(spark):
    docs = [
        make_doc(1, "alpha beta " + random_text(1, 38)),
        make_doc(2, f"alpha beta {random_text(2, 38)} alpha"),
        make_doc(3, "beta"),
    ]
    result_df = find_contamination(
        table(spark, docs).coalesce(1),
        table(spark, items((1, "alpha beta")), "benchmark"),
    )
    assert [(row.n_hit, row.contaminated) for row in result_df.collect()] == [
        (2, True),
        (2, False),
        (0, False),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    (row,) = find_contamination(
        table(spark, [make_doc(1, "some words")]), table(spark, [], "benchmark")
    ).collect()
    assert (row.text, row.n_words, row.item_ids, row.contaminated) == (
        "some words",
        2,
        [],
        False,
    )
