import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from moundcast.llm import queries
from moundcast.llm.token_counts import Trie, count_tokens, load_pieces
from tests.llm import plain
from tests.llm.corpora import (
    make_doc,
    make_edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support.compare import as_dicts


def test_trie_has_one_node_per_distinct_prefix():
    strings = [b"tea", b"to", b"t", b"inn", b"ten", b"in", b"\xff\x00", b"team"]
    trie = Trie(pa.array(strings))

    def get_prefix(node):
        return (
            get_prefix(trie.parents[node]) + bytes([trie.labels[node]]) if node else b""
        )

    prefixes = {string[:length] for string in strings for length in range(5)}
    assert sorted(map(get_prefix, range(len(trie.parents)))) == sorted(prefixes)
    assert list(map(get_prefix, trie.terminals)) == strings


def test_edge_cases_and_ties_match_reference_segmentation(spark):
    pieces = {
        "a": -1.0,
        "b": -1.5,
        "ab": -2.5,
        "abb": -6.0,
        "ba": -1.25,
        " ": -2.0,
        " a": -2.0,
        "a b": -3.0,
    }
    pieces |= {"é": -3.0, "xx": -1.0, "xxx": -1.5, "bé": -2.0}
    rng = random.Random(1)
    docs = make_edge_case_documents() + [
        make_doc(i, "".join(rng.choices("aabb é?", k=i))) for i in range(80)
    ]
    rows = as_dicts(count_tokens(with_clashing_columns(table(spark, docs)), pieces))
    assert len(rows) == len(docs)
    for row in rows:
        expected = plain.best_segmentation(
            f" {row['text']}" if row["text"] else "", pieces
        )
        assert (-row["log_probability"], row["n_tokens"]) == expected


def test_table_of_only_null_or_empty_texts_has_zero_tokens(spark):
    result_df = count_tokens(
        table(spark, [make_doc(1, None), make_doc(2, "")]), {"a": -1.0}
    )
    assert [row.n_tokens for row in result_df.collect()] == [0, 0]


def test_sample_counts_match_huggingface_and_approximate_sentencepiece(corpus):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    byte_fallback_pieces = [(f"<0x{byte:02X}>", -100.0) for byte in range(256)]
    vocabulary = [
        ("<unk>", -100.0),
        *byte_fallback_pieces,
        *load_pieces(model_file).items(),
    ]
    unigram = Tokenizer(models.Unigram(vocabulary, 0, True))
    counts = {
        row["doc_id"]: row["n_tokens"] for row in corpus.run(queries.token_counts)
    }
    assert counts == {
        row["doc_id"]: len(unigram.encode(" " + row["text"]).ids)
        for row in corpus.rows()
    }
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_file=model_file
    ).encode([row["text"] for row in corpus.rows()])
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.05
    )
