from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from moundcast.llm import queries
from moundcast.llm.mixing import Domain, Recipe, mix_documents, plan_mix
from moundcast.llm.tables import read_table
from tests.llm import plain
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support.compare import as_dicts

DOMAINS = {
    "web": Domain(3, {"forum": 1, "blog": 1, "spam": 0}, {"en": 2, "de": 1}),
    "books": Domain(1, {"novels": 1}, {"en": 1}),
}


@pytest.mark.parametrize(
    ("supply", "budgets"),
    [
        pytest.param(
            (900, 900, 900, 900),
            (100, 100, 100, 100),
            id="weights multiply down the tree",
        ),
        pytest.param(
            (30, 900, 900, 900),
            (30, 170, 100, 100),
            id="a shortage goes to the sibling",
        ),
        pytest.param(
            (30, 50, 900, 900), (30, 50, 220, 100), id="then to the other language"
        ),
        pytest.param(
            (30, 50, 70, 900), (30, 50, 70, 250), id="then to the other domain"
        ),
        pytest.param(
            (30, 50, 70, 90), (30, 50, 70, 90), id="and stays when nothing is left"
        ),
    ],
)
def test_budgets_match_hand_computed_values(spark, supply, budgets):
    leaves = [
        ("en", "forum"),
        ("en", "blog"),
        ("de", "blog"),
        ("en", "novels"),
        ("en", "spam"),
    ]
    docs = [
        make_doc(0, "x" * size, *leaf) for leaf, size in zip(leaves, (*supply, 900))
    ]
    plan = plan_mix(
        table(spark, docs), Recipe(DOMAINS, total_tokens=400), F.col("n_chars")
    ).collect()
    assert {(leaf.lang, leaf.source): leaf.budget for leaf in plan} == dict(
        zip(leaves, (*budgets, 0))
    )


def test_each_leaf_samples_in_epoch_order_until_budget_is_met(corpus):
    docs_df = read_table(corpus.spark, corpus.folder, "documents")
    budgets = {
        (leaf.lang, leaf.source): leaf.budget
        for leaf in plan_mix(docs_df, queries.RECIPE).collect()
    }
    token_counts = {
        row["doc_id"]: len(plain.words(row["text"])) for row in corpus.rows()
    }
    assert sum(budgets.values()) == round(0.8 * sum(token_counts.values()))

    candidates = as_dicts(
        mix_documents(docs_df, replace(queries.RECIPE, corpus_share=9)).drop("text")
    )
    assert Counter(row["doc_id"] for row in candidates) == dict.fromkeys(
        token_counts, 2
    )
    expected, ids_by_epoch = [], defaultdict(list)
    for row in sorted(candidates, key=lambda row: (row["epoch"], row["place"])):
        ids_by_epoch[row["epoch"]].append(row["doc_id"])
        if budgets[row["lang"], row["source"]] > 0:
            budgets[row["lang"], row["source"]] -= token_counts[row["doc_id"]]
            expected.append((row["doc_id"], row["epoch"], token_counts[row["doc_id"]]))
    actual = [
        (row["doc_id"], row["epoch"], row["n_tokens"])
        for row in corpus.run(queries.training_mix)
    ]
    assert sorted(actual) == sorted(expected)
    assert ids_by_epoch[0] != ids_by_epoch[1]
    assert {epoch for _, epoch, _ in actual} == {0, 1}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = table(
        spark, [make_doc(doc_id, f"word {doc_id}") for doc_id in range(200)]
    )

    def sample_ids(df, seed):
        return {
            row.doc_id
            for row in mix_documents(
                df, Recipe({}, corpus_share=0.5, seed=seed)
            ).collect()
        }

    baseline_ids = sample_ids(docs_df, 1)
    assert len(baseline_ids) == 100
    assert (
        sample_ids(docs_df.repartition(5), 1) == baseline_ids != sample_ids(docs_df, 2)
    )


def test_edge_case_rows_are_pooled_and_only_zero_token_rows_are_excluded(spark):
    docs = make_edge_case_documents()
    sampled_rows = as_dicts(
        mix_documents(
            with_clashing_columns(table(spark, docs)),
            Recipe(DOMAINS, corpus_share=5, max_epochs=2),
        )
    )
    expected = Counter(
        (row["doc_id"], row["lang"], row["source"])
        for row in docs * 2
        if plain.words(row["text"])
    )
    assert (
        Counter((row["doc_id"], row["lang"], row["source"]) for row in sampled_rows)
        == expected
    )
    assert {(row["domain"], row["a.b"]) for row in sampled_rows} == {(None, "theirs")}


def test_rejects_invalid_recipe():
    with pytest.raises(ValueError, match="only one domain"):
        Recipe({"a": Domain(1, {"blog": 1}), "b": Domain(1, {"blog": 1})})
    with pytest.raises(ValueError, match="negative"):
        Recipe({"a": Domain(-1, {})})
