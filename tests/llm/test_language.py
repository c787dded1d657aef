import numpy as np
import pytest
from pyspark.sql import functions as F

from moundcast.llm import queries
from moundcast.llm.language import fit_text_model, identify_languages
from moundcast.llm.tables import read_table
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support.compare import as_dicts

# These texts and all URLs below are synthetic test data.
ENGLISH_TEXT = "the weather with which they thought the night would end " * 9
GERMAN_TEXT = "zwischen übrigen büchern schläft ein kätzchen ganz still " * 9


@pytest.fixture(scope="module")
def model(spark):
    return fit_text_model(
        table(spark, [make_doc(1, ENGLISH_TEXT, "en"), make_doc(2, GERMAN_TEXT, "de")])
    )


def identify_page_languages(spark, model, pages):
    rows = [
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in enumerate(pages)
    ]
    predictions = as_dicts(
        identify_languages(with_clashing_columns(table(spark, rows, "pages")), model)
    )
    return sorted(predictions, key=lambda row: row["page_id"])


def test_sample_page_languages_match_url_paths(corpus):
    rows = corpus.run(queries.page_languages)
    assert len(rows) == len(corpus.rows("pages"))
    n_correct_combined, n_correct_text = (
        sum(row[column] == row["url"].split("/")[3] for row in rows)
        for column in ("language", "text_language")
    )
    assert n_correct_combined >= max(n_correct_text, 0.98 * len(rows))


def test_classifies_held_out_documents_from_text_only(corpus):
    docs_df = read_table(corpus.spark, corpus.folder, "documents")
    model = fit_text_model(docs_df.filter("doc_id % 2 = 0"), documents_per_language=30)
    pages_df = docs_df.filter("doc_id % 2 = 1").select(
        "lang", F.lit("").alias("url"), F.col("text").alias("html")
    )
    assert (
        identify_languages(pages_df, model)
        .agg(F.avg(F.expr("int(language = lang)")))
        .first()[0]
        >= 0.97
    )


def test_posterior_matches_hand_computed_value(spark, model):
    pages = [
        ("http://a.one.de/", '<html lang="en-GB">'),
        ("http://a.one.de/", GERMAN_TEXT),
        ("http://b.one.de/", ENGLISH_TEXT),
    ]
    pages += [("http://two.de/", GERMAN_TEXT), ("http://three.com/", ENGLISH_TEXT)]
    german_prior = 10 / 11
    for german_votes in (1, 0, 1):
        german_prior = (german_votes + 10 * german_prior) / 11
    row = identify_page_languages(spark, model, pages)[0]
    assert (row["text_language"], row["prior_language"], row["language"]) == (
        None,
        "de",
        "en",
    )
    assert row["confidence"] == pytest.approx(
        20 * (1 - german_prior) / (20 * (1 - german_prior) + german_prior)
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    cases = [
        (
            "http://news.english.com/",
            f'<html lang="en"><script>{ENGLISH_TEXT * 3}</script>{GERMAN_TEXT}',
            "de",
        ),
        ("http://new.org/", '<meta content="de" http-equiv="Content-Language">', "de"),
        ("https://me@Forum.German.com:8080/?a=b", "<p>2024</p>", "de"),
        ("http://shop.german.com/", None, "de"),
        ("http://new.at/", "", "de"),
        ("http://new.org/", "", "en"),
    ]
    background_pages = [("http://news.english.com/", ENGLISH_TEXT)] * 60 + [
        ("http://forum.german.com/", GERMAN_TEXT)
    ] * 20
    rows = identify_page_languages(
        spark, model, [case[:2] for case in cases] + background_pages
    )
    assert [row["language"] for row in rows[: len(cases)]] == [
        case[2] for case in cases
    ]
    assert rows[2]["host"] == "forum.german.com"


def test_handles_edge_case_pages(spark, model):
    pages = [
        (None, None),
        ("no address", "<html lang=tlh><!-- never closed"),
        ("http://.", "<" * 50_000),
    ]
    rows = identify_page_languages(
        spark,
        model,
        pages
        + [(None, GERMAN_TEXT.replace("ü", "&uuml;") * 3000), ("//x", ENGLISH_TEXT)],
    )
    assert [(row["host"], row["language"], row["confidence"]) for row in rows[:3]] == [
        (None, "de", 0.5)
    ] * 3
    assert [(row["language"], row["id"]) for row in rows[3:]] == [
        ("de", "theirs"),
        ("en", "theirs"),
    ]


def test_fit_handles_edge_cases_and_empty_input(spark):
    base_model, model_with_duplicates = (
        fit_text_model(
            with_clashing_columns(table(spark, make_edge_case_documents() * n))
        )
        for n in (1, 2)
    )
    assert base_model.languages == ("en", "xx")
    assert np.array_equal(
        base_model.log_probabilities, model_with_duplicates.log_probabilities
    )
    assert (
        identify_page_languages(
            spark, fit_text_model(table(spark, [])), [(None, ENGLISH_TEXT)]
        )[0]["language"]
        == "und"
    )
