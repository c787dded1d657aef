import random

import pytest

from moundcast.llm import queries, simhash
from moundcast.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm import plain
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.compare import as_dicts, assert_same_rows
from tests.support.data import make_df


def make_near_duplicates():
    return [
        make_doc(100 + i, f"{random_text(50, 400)} {random_text(i, 3)}")
        for i in range(400)
    ]


def test_sample_matches_all_pairs_reference(corpus):
    expected = plain.simhash_groups(corpus.rows())
    assert_same_rows(corpus.run(queries.simhash_groups), expected)
    assert len({row["component_id"] for row in expected}) < len(expected)


def test_handles_edge_cases_and_dense_cluster_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", 200)
    docs = make_edge_case_documents() + make_near_duplicates()
    groups = as_dicts(
        find_near_duplicate_groups(with_clashing_columns(table(spark, docs)))
    )
    hex_rows = [
        row | {"fingerprint": f"{row['fingerprint'] % (1 << 64):016x}"}
        for row in groups
    ]
    assert_same_rows(hex_rows, plain.simhash_groups(docs))
    assert len({row["component_id"] for row in groups}) + 50 < len(
        {row["fingerprint"] for row in groups}
    )


@pytest.mark.parametrize(
    ("distance", "longest_list"), [(1, 3), (2, 1000), (2, 4), (2, 1), (3, 12)]
)
def test_edges_preserve_connectivity_for_any_posting_list_limit(
    spark, distance, longest_list
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    while len(fingerprints) < 400:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    nodes = {fp - (fp >> 63 << 64) for fp in fingerprints}
    fingerprints_df = make_df(spark, "fingerprint bigint", [(node,) for node in nodes])
    edges = {
        frozenset(edge)
        for edge in find_near_duplicate_edges(
            fingerprints_df, distance, longest_list
        ).collect()
    }

    def is_near_duplicate(a, b):
        return ((a ^ b) % (1 << 64)).bit_count() <= distance

    assert all(is_near_duplicate(*edge) for edge in edges)
    assert plain.connected_components(
        nodes, lambda *pair: frozenset(pair) in edges
    ) == plain.connected_components(nodes, is_near_duplicate)


def test_keeps_exactly_one_row_per_group(spark):
    docs = [
        *make_edge_case_documents(),
        *make_near_duplicates(),
        make_doc(100, random_text(50, 400).upper().replace("É", "é")),
    ]
    deduplicated = as_dicts(
        drop_near_duplicates(with_clashing_columns(table(spark, docs)))
    )
    labels = {
        int(row["fingerprint"], 16): row["component_id"]
        for row in plain.simhash_groups(docs)
    }
    components = plain.connected_components(
        set(labels), lambda a, b: (a ^ b).bit_count() <= 2
    )
    fingerprints = [plain.fingerprint(row["text"]) for row in deduplicated]
    assert sorted(components[fp] for fp in fingerprints) == sorted(
        set(components.values())
    )
    assert [(row["doc_id"], row["id"]) for row in deduplicated] == [
        (labels[fp], "theirs") for fp in fingerprints
    ]
