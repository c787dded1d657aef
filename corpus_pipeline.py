"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Run it as ``spark-submit corpus_pipeline.py --tables FOLDER --output NEW_FOLDER``. With ``--work FOLDER``, an
interrupted run resumes after its last completed stage.

Each stage takes a session, the previous stage's output and the input table directory. All but the last return
only the columns of the documents table. The first stage drops null and empty texts, and the second removes
duplicate rows; if a stage still receives such rows, its underlying operator defines how they are handled.
No stage truncates long texts, and empty input produces empty output.
"""

import argparse
import json
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.llm.decontamination import find_contamination
from moundcast.llm.mixing import Recipe, mix_documents
from moundcast.llm.quality import assess_quality
from moundcast.llm.queries import RECIPE, SHARDS, with_manifest
from moundcast.llm.sharding import assign_shards, write_shards
from moundcast.llm.simhash import drop_near_duplicates
from moundcast.llm.tables import read_table
from moundcast.session import build_session
from moundcast.storage.journal import Journal
from moundcast.storage.scratch import (
    materialize_with_cleanup,
    scratch_folder,
    scratch_scope,
)
from moundcast.storage.stages import require_settings

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return _recompute_n_chars(assess_quality(docs).filter("kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash distance of at most two bits and keep one row each, with the lowest id."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those with only minor overlap."""
    return _recompute_n_chars(
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "NOT contaminated"
        )
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, recipe: Recipe = RECIPE
) -> DataFrame:
    """Sample documents according to the recipe, one row per document and epoch. Documents with no words are dropped."""
    return mix_documents(docs, recipe).select(*DOCUMENT_COLUMNS)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign rows to shards of roughly equal byte size and add the manifest columns."""
    return with_manifest(assign_shards(docs.select(*DOCUMENT_COLUMNS), shards))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each stage's output is materialized as Parquet and retained until the next one is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_with_checkpoints(
    spark: SparkSession,
    sf_dir: str,
    work: str,
    recipe: Recipe = RECIPE,
    shards: int = SHARDS,
) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``work`` so that a rerun skips completed stages.

    The commit log at ``work/finished`` records each completed stage's output table, row count and character count.
    Only the latest table is read on resume. Resuming with different inputs, recipe or shard count is rejected.
    """
    require_settings(spark, work, tables=sf_dir, recipe=recipe, shards=shards)
    commit_log = Journal(spark, f"{work}/finished")
    stage_kwargs = {mix_sources: {"recipe": recipe}, shard: {"shards": shards}}

    def read_latest_table() -> DataFrame:
        record = commit_log.last()
        return (
            spark.read.parquet(f"{work}/{record['table']}")
            if record
            else read_table(spark, sf_dir, "documents")
        )

    for name, stage in STAGES[len(commit_log) :]:
        table = f"{name}-{uuid.uuid4().hex}"
        with scratch_scope():
            stage(
                spark, read_latest_table(), sf_dir, **stage_kwargs.get(stage, {})
            ).write.parquet(f"{work}/{table}")
        row_count, char_count = (
            spark.read.parquet(f"{work}/{table}")
            .agg(F.count("*"), F.sum("n_chars"))
            .first()
        )
        commit_log.append(
            {"stage": name, "table": table, "rows": row_count, "chars": char_count or 0}
        )
    return read_latest_table()


def _read_recipe(file: str) -> Recipe:
    return Recipe.from_settings(json.loads(Path(file).read_text(encoding="utf-8")))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, write the shards and print each stage's row and character counts."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    parser.add_argument(
        "--recipe",
        type=_read_recipe,
        default=RECIPE,
        help="JSON file with the weights of the mix",
    )
    parser.add_argument("--shards", type=int, default=SHARDS, help="number of shards")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    work = options.work or scratch_folder(spark, "stages")
    write_shards(
        run_with_checkpoints(
            spark, options.tables, work, options.recipe, options.shards
        ),
        options.output,
    )
    for record in Journal(spark, f"{work}/finished"):
        print("{stage}: {rows:,} rows, {chars:,} characters".format(**record))


if __name__ == "__main__":
    main()
