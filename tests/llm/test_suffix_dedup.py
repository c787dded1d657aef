import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundcast.llm import queries
from moundcast.llm.batches import counts_to_bounds
from moundcast.llm.suffix_array import build_suffix_arrays
from moundcast.llm.suffix_dedup import remove_repeated_bytes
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

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"abb", b"\x00", b"\xff"]), max_size=60
).map(b"".join)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=40), min_size=1, max_size=5))
def test_suffix_arrays_match_naive_sort(texts):
    data = b"".join(texts)
    bounds = counts_to_bounds([len(text) for text in texts])
    expected = [
        pos
        for start, end in pairwise(bounds)
        for pos in sorted(range(start, end), key=lambda pos: data[pos:end])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(data, np.uint8), bounds).tolist() == expected
    )


def test_sample_matches_brute_force_reference(corpus):
    expected = [
        row
        | {
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in plain.byte_dedup(corpus.rows())
    ]
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert_same_rows(corpus.run(queries.deduplicated_bytes), only(expected, *columns))
    assert any(row["n_spans"] > 1 for row in expected)


def test_handles_edge_cases_and_duplicates_at_min_length_boundary(spark):
    shared = random_text(70, 200).replace("é", "e")
    docs = make_edge_case_documents() + [
        make_doc(20, f"1{shared[:400]}2{shared[500:899]}3"),
        make_doc(21, f"4{shared[:400]}5{shared[500:899]}6"),
        make_doc(22, "y" * 400),
        make_doc(23, "z" * 401),
        make_doc(24, "é" * 200 + "è"),
        make_doc(25, "ê" + "é" * 200 + "ê"),
    ]
    expected = plain.byte_dedup(docs)
    assert_same_rows(
        only(
            remove_repeated_bytes(with_clashing_columns(table(spark, docs))),
            *expected[0],
        ),
        expected,
    )
    assert [row["n_removed"] for row in expected[-6:]] == [400, 400, 0, 401, 401, 401]


@pytest.mark.parametrize(("min_bytes", "segments_per_array"), [(30, 3), (30, 10_000)])
def test_skewed_anchors_are_split_without_missing_duplicates(
    spark, min_bytes, segments_per_array
):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "ab" * 9,
        "a passage of only 29 bytes...",
        "a longer passage that very many documents share",
    ]
    docs = [
        make_doc(doc_id, "".join(rng.choices(parts, [40, 40, 2, 1, 1], k=60)))
        for doc_id in range(120)
    ]
    docs += docs[:3]
    expected = plain.byte_dedup(docs, min_bytes)
    result_df = remove_repeated_bytes(table(spark, docs), min_bytes, segments_per_array)
    assert_same_rows(only(result_df, *expected[0]), expected)
