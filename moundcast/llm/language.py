"""Language identification of web pages by Bayesian evidence fusion.

The posterior of a language is the product of three factors: the likelihood of the page text under a byte
trigram model, the likelihood of the language declared in the markup, and a prior derived from the URL. The prior
is smoothed hierarchically: corpus, domain suffix, site, host. Each level excludes the votes of the child being
scored (leave-one-out), so no page is counted twice or contributes to its own host-level prior.
"""

import html
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundcast.llm.batches import (
    chunk_bounds,
    flatten_bytes,
    list_array,
    map_texts,
    bounds_to_part_indices,
    translate,
)
from moundcast.llm.tables import PassthroughColumns, named
from moundcast.llm.text import let, null_to_empty
from moundcast.operators.joins import skew_aware_join
from moundcast.operators.tasks import broadcast_value, map_batches
from moundcast.storage.scratch import materialize, materialize_with_cleanup

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs in which each language is common.
COUNTRY_SUFFIXES = {
    "de": "at ch de li lu",
    "en": "au ca ie nz uk us za",
    "es": "ar cl es mx pe uy ve",
    "fr": "be ca ch fr lu sn",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "zh": "cn hk tw",
}

_BUCKET_BITS = 16
_CHUNK_BYTES = 1 << 20
_LETTER_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
_SITE_PATTERN = (
    r"(?:^|\.)((?:[^.]+\.)?(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
)
_SUFFIX_PATTERN = r"(?:^|\.)([^.]+)$"
_NON_CONTENT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^<>]*+>)"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of hashed byte trigrams, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    ``text_weight`` compensates for each byte appearing in three trigrams. A declaration is ``declared_odds`` times
    as likely to name the true language as any other given language, and a country-code TLD makes its languages
    ``country_odds`` times as likely. ``smoothing_pages`` is the pseudo-count, in pages, of the parent level's prior.
    """

    text_weight: float = 1 / 3
    declared_odds: float = 20.0
    country_odds: float = 10.0
    smoothing_pages: float = 10.0


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of the trigram centred on each letter."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    data = translate(data, _LETTER_TRANSLATION).astype(np.uint32)
    starts = np.flatnonzero(data[1:-1] != 32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[starts]
    return bounds_to_part_indices(np.searchsorted(starts, bounds)), np.int64(
        codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES):
            text_indices, buckets = _hash_trigrams(batch["text"][start:end])
            counts = np.bincount(
                batch["language"][start:end].to_numpy()[text_indices] << _BUCKET_BITS
                | buckets
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )


def fit_text_model(docs: DataFrame, documents_per_language: int = 2000) -> TextModel:
    """Fit a naive Bayes model on a sample of at most ``documents_per_language`` documents per ``lang``.

    Documents are sampled by hash across the whole table. Rows with a null text or language are dropped, and
    duplicate rows count once. If no rows remain, the model contains only the language ``und``.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can hold at most {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts) or [UNDETERMINED]
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / (1 << 53)
    keyed = labelled.select(
        "text",
        *named(
            language=F.array_position(F.lit(languages), F.col("lang")) - 1,
            draw=sample_key,
        ),
    )
    # Pre-sample during the scan so that little more than the final sample is shuffled and ranked.
    fractions = [
        (1.1 * documents_per_language + 10) / doc_counts.get(language, 1)
        for language in languages
    ]
    candidates = keyed.filter(
        F.col("draw") < F.get(F.lit(fractions), F.col("language").cast("int"))
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("language").orderBy("draw", "text"))
    sample = (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= documents_per_language)
        .select("language", "text")
    )
    cell_counts = (
        map_batches(sample, _count_trigrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << _BUCKET_BITS), 0.1)
    counts.flat[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()
    return TextModel(
        tuple(languages),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def _log_likelihoods(texts: pa.Array, model: TextModel) -> pa.Array:
    text_indices, buckets = _hash_trigrams(
        pa.array(map(html.unescape, texts.to_pylist()), pa.large_string())
    )
    sums = np.stack(
        [
            np.bincount(text_indices, row[buckets], len(texts))
            for row in model.log_probabilities
        ],
        axis=1,
    )
    return list_array(
        np.arange(len(texts) + 1) * len(model.languages),
        pa.array(sums.ravel(), pa.float64()),
    )


def _extract_lowercase(text: Column | str, pattern: str) -> Column:
    return let(
        F.regexp_extract(text, pattern, 1),
        lambda match: F.when(match != "", F.lower(match)),
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_score: F.transform(
                values, lambda score: F.exp(score - max_score)
            ),
        )

    return _normalise(let(scores, shifted_exp))


def _aggregate_votes(
    df: DataFrame, keys: list[str], languages: tuple[str, ...]
) -> DataFrame:
    votes = F.array(*[F.sum(F.col("votes")[i]) for i in range(len(languages))])
    return df.groupBy(*keys).agg(F.count("*").alias("members"), votes.alias("votes"))


def _propagate_prior(
    members: DataFrame, groups: DataFrame, join_key: str, weights: EvidenceWeights
) -> DataFrame:
    """Add each member's group ``prior``, updated with leave-one-out votes unless the join key is null."""
    groups = groups.select(
        join_key, "prior", *named(all_votes=F.col("votes"), load=F.col("members"))
    )
    other_votes = F.zip_with(
        "all_votes", "votes", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    smoothed = _normalise(
        F.zip_with(
            other_votes,
            "prior",
            lambda votes, prior: votes + weights.smoothing_pages * prior,
        )
    )
    prior = F.when(F.col(join_key).isNull(), F.col("prior")).otherwise(smoothed)
    return (
        skew_aware_join(members, groups, [join_key], "load")
        .withColumn("prior", prior)
        .drop("all_votes", "load")
    )


def _compute_host_priors(
    pages: DataFrame, languages: tuple[str, ...], weights: EvidenceWeights
) -> DataFrame:
    """Return each host's page count, summed votes and the prior inherited from its parent levels."""
    hosts = materialize(
        _aggregate_votes(pages, ["host"], languages).withColumn(
            "site", _extract_lowercase("host", _SITE_PATTERN)
        )
    )
    sites = materialize(
        _aggregate_votes(hosts, ["site"], languages).withColumn(
            "suffix", _extract_lowercase("site", _SUFFIX_PATTERN)
        )
    )
    prior_weights = []
    for language, votes in zip(
        languages, _aggregate_votes(sites, [], languages).first()["votes"]
    ):
        matches_country = F.col("suffix").isin(
            COUNTRY_SUFFIXES.get(language, "").split()
        )
        prior_weights.append(
            F.when(matches_country, weights.country_odds).otherwise(1)
            * ((votes or 0.0) + weights.smoothing_pages)
        )
    suffixes = materialize(
        _aggregate_votes(sites, ["suffix"], languages).withColumn(
            "prior", _normalise(F.array(*prior_weights))
        )
    )
    return _propagate_prior(
        hosts,
        materialize(_propagate_prior(sites, suffixes, "suffix", weights)),
        "site",
        weights,
    )


def identify_languages(
    pages: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Add the predicted ``language`` to each row of ``pages`` (``url``, ``html``) and drop ``html``.

    ``confidence`` is that language's posterior probability. ``host``, ``declared_language``, ``text_language`` and
    ``prior_language`` report the evidence. Scripts, styles, comments, navigation and footers are not scored.

    Missing evidence, such as a null URL or a page without letters, is reported as null and favours no language.
    A declared language that is not in the model has no effect. Ties are broken alphabetically. Duplicate rows
    each contribute a vote, and ids are ignored.
    """
    broadcast_model = broadcast_value(pages.sparkSession, model)
    content = F.regexp_replace(null_to_empty("html"), _NON_CONTENT_PATTERN, " ")
    passthrough = PassthroughColumns(pages, leaving="html")
    scored = passthrough.beside(
        host=_extract_lowercase(F.lower("url"), _HOST_PATTERN),
        declared_language=F.coalesce(
            *[
                _extract_lowercase("html", pattern)
                for pattern in _LANG_DECLARATION_PATTERNS
            ]
        ),
        scores=map_texts(
            content,
            lambda texts: _log_likelihoods(texts, broadcast_model.value),
            "array<double>",
            _CHUNK_BYTES,
        ),
    )
    has_text = F.array_min("scores") < 0
    text_scores = F.transform("scores", lambda score: score * weights.text_weight)
    scored = materialize(scored).withColumn(
        "votes", F.when(has_text, _softmax(text_scores)).otherwise(F.col("scores"))
    )
    hosts = materialize_with_cleanup(
        pages.sparkSession,
        lambda: _compute_host_priors(scored, model.languages, weights),
    )
    languages = F.lit(list(model.languages))

    def score_metadata(language: Column, prior: Column) -> Column:
        return F.log(prior) + F.when(
            language == F.col("declared_language"), math.log(weights.declared_odds)
        ).otherwise(0)

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            languages, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )

    log_posterior = F.zip_with(
        F.zip_with(languages, "prior", score_metadata), text_scores, lambda x, y: x + y
    )
    return passthrough.restore(
        _propagate_prior(scored, hosts, "host", weights).withColumn(
            "posterior", _softmax(log_posterior)
        ),
        "host",
        "declared_language",
        text_language=F.when(has_text, argmax_language("scores")),
        prior_language=argmax_language("prior"),
        language=argmax_language("posterior"),
        confidence=F.array_max("posterior"),
    )
