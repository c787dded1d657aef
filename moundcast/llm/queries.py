"""Queries that run each corpus operator with production settings, given a Spark session and a folder of tables.

For operators that rewrite text, the query returns a SHA-256 digest of the output instead of the text itself.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.llm.decontamination import find_contamination
from moundcast.llm.language import fit_text_model, identify_languages
from moundcast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from moundcast.llm.mixing import Domain, Recipe, mix_documents
from moundcast.llm.quality import MEASURES, assess_quality
from moundcast.llm.sharding import assign_shards
from moundcast.llm.simhash import find_near_duplicate_groups
from moundcast.llm.substring_dedup import remove_repeated_windows
from moundcast.llm.suffix_dedup import remove_repeated_bytes
from moundcast.llm.tables import named, read_table
from moundcast.llm.text import null_to_empty, words
from moundcast.llm.token_counts import count_tokens, load_pieces

SHARDS = 24
TOKENIZER_FILE = "piece_bpe_32k.model"

RECIPE = Recipe(
    domains={
        "web": Domain(
            55,
            {f"src{i}": 1 for i in range(12)},
            {"en": 55, "de": 15, "es": 15, "fr": 15},
        ),
        "news": Domain(
            20,
            {f"src{i}": 1 for i in range(12, 17)},
            {"en": 40, "de": 20, "es": 20, "fr": 20},
        ),
        "books": Domain(
            25,
            {"src17": 2, "src18": 1, "src19": 1},
            {"en": 40, "de": 20, "es": 20, "fr": 20},
        ),
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def statement(query_name: str) -> str:
    """Return the reference DuckDB SQL for ``query_name``."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents sampled by ``RECIPE``, with one row per document and epoch."""
    sampled = mix_documents(read_table(spark, folder, "documents"), RECIPE)
    return sampled.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "place"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def with_manifest(sharded: DataFrame) -> DataFrame:
    """Add the columns needed to validate shards: each text's checksum and the balancing strategy (``law``).

    Balancing by bytes does not guarantee stable assignments when a shard is added, so ``grown_shard`` is null.
    """
    checksum = F.crc32(null_to_empty("text").cast("binary"))
    return sharded.withColumns(
        {
            "text_crc32": checksum,
            "law": F.lit("bytes"),
            "grown_shard": F.lit(None).cast("int"),
        }
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum and position in one of 24 shards balanced by byte size."""
    sharded = with_manifest(
        assign_shards(read_table(spark, folder, "documents"), SHARDS)
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, the amount of per-source boilerplate removed and whether it is kept."""
    assessed = assess_quality(read_table(spark, folder, "documents"))
    return assessed.select(
        "doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_chars",
        "depleted",
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web page's language and supporting evidence, using a text model fitted on the documents."""
    model = fit_text_model(read_table(spark, folder, "documents"))
    return identify_languages(read_table(spark, folder, "pages"), model)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the one with the largest id."""
    docs = read_table(spark, folder, "documents")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which benchmark items match."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_cols = named(
        n_items=F.size("item_ids").cast("bigint"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's tokens. ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    pieces = load_pieces(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(read_table(spark, folder, "documents"), pieces).select(
        "doc_id", "n_tokens", "log_probability"
    )


def deduplicated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the 13-word windows that appear in an earlier document."""
    deduplicated = remove_repeated_windows(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document every 400-byte substring that occurs more than once in the corpus."""
    deduplicated = remove_repeated_bytes(read_table(spark, folder, "documents"))
    summary_cols = named(
        n_spans=F.size("spans").cast("bigint"), kept_sha256=F.sha2("kept", 256)
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_cols)
