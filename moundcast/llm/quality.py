"""Quality rules and boilerplate removal by cross-document line frequency, using only DataFrame functions.

A single scan computes each text's metrics and hashes its normalised lines. Only the hashes are shuffled to compute
each line's document frequency per host. Lines above the host's threshold are removed, and a document that loses
most of its content as a result is rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.llm.tables import DOCUMENT_KEY, PassthroughColumns, document_key, named
from moundcast.llm.text import (
    WORD_PATTERN,
    let,
    lines,
    select_lines,
    null_to_empty,
    spans_excluding,
    total,
    words,
)
from moundcast.operators.joins import skew_aware_join, null_safe_join
from moundcast.storage.scratch import materialize, materialize_with_cleanup

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_DOCUMENT_HOST_KEY = [*DOCUMENT_KEY, "host"]
_MAX_POSITIONS = 1 << 31


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A line is boilerplate if it occurs in more than ``line_share`` of a host's documents, with that document count
    clamped between ``lowest_line_limit`` and ``highest_line_limit``. At least ``min_left_percent`` of the word
    characters must remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.01
    lowest_line_limit: int = 4
    highest_line_limit: int = 1000
    min_left_percent: int = 50


def _filter_adjacent_matches(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and keep the elements that satisfy ``is_match`` with an adjacent element."""

    def filter_sorted(array: Column) -> Column:
        return F.filter(
            array,
            lambda x, i: is_match(F.get(array, i - 1), x)
            | is_match(x, F.get(array, i + 1)),
        )

    return let(F.sort_array(values), filter_sorted)


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Integers sort much faster than strings, so each n-gram is first packed into one, with its hash in the high bits
    and its position in the low bits. Only n-grams that may share a hash are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get(text_words, start + offset if offset else start)
            for offset in range(WINDOW_WORDS)
        ]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_MAX_POSITIONS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)
                ),
            )
        )

    last_start = F.size(text_words) - WINDOW_WORDS
    hashed = F.transform(
        F.sequence(F.lit(0), last_start),
        lambda start: F.hash(*get_ngram(start)) * _MAX_POSITIONS + start,
    )
    candidates = _filter_adjacent_matches(
        hashed, lambda lower, higher: higher - lower < _MAX_POSITIONS
    )
    repeated = _filter_adjacent_matches(
        F.transform(candidates, unpack_ngram), lambda x, y: x["words"] == y["words"]
    )
    return F.when(
        last_start > 0, let(F.sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def _line_fingerprint(line_words: Column) -> Column:
    """Return a line's hash, ignoring whitespace, case and numeric values, and its word character count."""

    def build_fingerprint(joined: Column) -> Column:
        normalised = F.regexp_replace(F.lower(joined), "[0-9]+", "0")
        return F.struct(
            F.xxhash64(normalised).alias("line"), F.length(joined).alias("chars")
        )

    return let(F.concat_ws("", line_words), build_fingerprint)


def _profile_documents(docs: DataFrame, key_cols: dict[str, Column]) -> DataFrame:
    """Compute each document's text metrics and line fingerprints (``prints``)."""
    non_blank_lines = F.filter("lines", lambda line: line.rlike(WORD_PATTERN))
    df = docs.select(
        *named(
            **key_cols,
            lines=lines("text"),
            n_symbols=F.regexp_count(null_to_empty("text"), F.lit(SYMBOLS)),
        )
    )
    df = df.withColumn("line_words", F.transform("lines", words))
    df = df.withColumn("prints", F.transform("line_words", _line_fingerprint))
    metrics = {
        "n_words": total(F.transform("line_words", lambda line: F.size(line))),
        "word_chars": total(F.transform("prints", lambda line: line["chars"])),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": let(
            non_blank_lines,
            lambda values: F.size(values) - F.size(F.array_distinct(values)),
        ),
        "n_repeat_words": let(F.flatten("line_words"), _count_repeated_words),
    }
    return df.select(
        *key_cols,
        *[metrics[name].cast("bigint").alias(name) for name in MEASURES],
        "prints",
    )


def _find_boilerplate_lines(occurrences: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines whose document frequency exceeds their host's threshold, with their occurrence counts."""
    doc_count = F.count_distinct("text_hash")
    host_limits = occurrences.groupBy("host").agg(
        (doc_count * rules.line_share).alias("limit")
    )
    line_counts = occurrences.groupBy("host", "line").agg(
        doc_count.alias("documents"), F.count("*").alias("occurrences")
    )
    candidates = null_safe_join(
        line_counts.filter(F.col("documents") > rules.lowest_line_limit),
        host_limits,
        ["host"],
    )
    exceeds_limit = F.col("documents") > F.least(
        "limit", F.lit(rules.highest_line_limit)
    )
    return candidates.filter(exceeds_limit).select("host", "line", "occurrences")


def _compute_quality_metrics(
    docs: DataFrame, key_cols: dict[str, Column], rules: QualityRules
) -> DataFrame:
    """Return one row per document with its text metrics and boilerplate removal results."""
    profiles = materialize(_profile_documents(docs, key_cols))
    occurrences = profiles.select(
        *_DOCUMENT_HOST_KEY, F.posexplode("prints").alias("position", "print")
    )
    occurrences = occurrences.select(*_DOCUMENT_HOST_KEY, "position", "print.*").filter(
        "chars > 0"
    )
    boilerplate = materialize(_find_boilerplate_lines(occurrences, rules))
    removed = skew_aware_join(
        occurrences, boilerplate, ["host", "line"], "occurrences", "inner"
    )
    removed_by_doc = removed.groupBy(*_DOCUMENT_HOST_KEY).agg(
        F.sort_array(F.collect_set(F.struct("position", "chars"))).alias("lost")
    )
    metrics = profiles.select(
        *_DOCUMENT_HOST_KEY, *MEASURES, F.size("prints").alias("n_lines")
    ).dropDuplicates(_DOCUMENT_HOST_KEY)
    removed_lines = F.coalesce("lost", F.array())
    return metrics.join(removed_by_doc, _DOCUMENT_HOST_KEY, "left").select(
        *_DOCUMENT_HOST_KEY,
        *MEASURES,
        F.size(removed_lines).cast("bigint").alias("n_removed_lines"),
        total(removed_lines["chars"]).alias("removed_chars"),
        spans_excluding(removed_lines["position"], F.col("n_lines")).alias(
            "kept_lines"
        ),
    )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Remove boilerplate from each row's ``text`` and add quality metrics and flags.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words in repeated word trigrams) are computed on the original text.
    ``n_removed_lines`` and ``removed_chars`` report what was removed. A document is flagged ``base_failed`` if it
    is too short or repetitive, ``depleted`` if too little content remains, and ``kept`` if neither applies.

    Identical texts, including duplicate rows, count as one document per host, so copies of an article are not
    treated as boilerplate. A null host is treated like any other host, and ids do not affect the result. Blank
    lines are always kept. A null or empty text is unchanged, has 0 for every metric and fails as too short.
    """
    passthrough = PassthroughColumns(docs)
    key_cols = document_key() | {"host": F.xxhash64(host)}
    metrics = materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_quality_metrics(docs, key_cols, rules)
    )
    joined = passthrough.beside(**key_cols).join(
        metrics.hint("shuffle_hash"), _DOCUMENT_HOST_KEY, "left"
    )
    text = F.col(passthrough["text"])
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (
        100 * (word_chars - F.col("removed_chars"))
        < rules.min_left_percent * word_chars
    )
    return passthrough.restore(
        joined,
        *MEASURES,
        "n_removed_lines",
        "removed_chars",
        text=F.when(
            F.col("n_removed_lines") > 0, select_lines(text, F.col("kept_lines"))
        ).otherwise(text),
        base_failed=base_failed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )
