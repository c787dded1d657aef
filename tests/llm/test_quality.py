from moundcast.llm import queries
from moundcast.llm.quality import QualityRules, assess_quality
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


def test_sample_matches_python_reference(corpus):
    expected = plain.quality(corpus.rows())
    columns = list(expected[0])[:-1]
    report = corpus.run(queries.quality_report)
    assert_same_rows(only(report, *columns), only(expected, *columns))
    assert any(row["n_removed_lines"] for row in report)


def test_edge_cases_match_python_reference(spark):
    expected = plain.quality(make_edge_case_documents())
    assert_same_rows(
        only(
            assess_quality(
                with_clashing_columns(table(spark, make_edge_case_documents()))
            ),
            *expected[0],
        ),
        expected,
    )


def test_metrics_match_hand_computed_values(spark):
    (row,) = assess_quality(
        table(spark, [make_doc(1, "a b c d\na b c d\n\n\n<é> a b")])
    ).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (11, 13, 2, 1, 8)


def test_boilerplate_is_counted_per_host_and_per_distinct_text(spark):
    menu = random_text(0, 60)
    docs = [
        make_doc(
            doc_id,
            f"{random_text(doc_id, 100)}\nPage  {doc_id * 7}\n{menu}",
            source="shop",
        )
        for doc_id in range(1, 5)
    ]
    docs += [
        make_doc(5, f"PAGE 1\n{menu.upper()}\nonly this is new", source="shop"),
        make_doc(6, menu, source="blog"),
    ]
    docs += [
        make_doc(doc_id, random_text(7, 80), source="shop") for doc_id in range(7, 20)
    ]
    rows = {row.doc_id: row for row in assess_quality(table(spark, docs)).collect()}
    assert (rows[1].text, rows[1].n_removed_lines, rows[1].kept) == (
        random_text(1, 100),
        2,
        True,
    )
    assert (rows[5].text, rows[5].base_failed, rows[5].depleted) == (
        "only this is new",
        False,
        True,
    )
    assert [doc_id for doc_id, row in rows.items() if not row.kept] == [5]
    assert (rows[6].text, rows[19].text) == (menu, random_text(7, 80))


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    hosts = {"small": (20, 6), "large": (70, 6), "huge": (200, 9)}
    docs = [
        make_doc(
            doc_id,
            random_text(doc_id, 3) + "\nfooter" * (doc_id < n_with_footer),
            source=host,
        )
        for host, (n_docs, n_with_footer) in hosts.items()
        for doc_id in range(n_docs)
    ]
    result_df = assess_quality(
        table(spark, docs), QualityRules(line_share=0.1, highest_line_limit=8)
    )
    assert dict(result_df.groupBy("source").sum("n_removed_lines").collect()) == {
        "small": 6,
        "large": 0,
        "huge": 9,
    }
