"""Corpus table schemas, and helpers that keep operators' working columns from colliding with input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

LOWEST_ID, HIGHEST_ID = -(1 << 63), (1 << 63) - 1

# Join key for matching per-document results back to their documents.
DOCUMENT_KEY = ["id", "text_hash"]

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` from a directory. Small tables with fewer files than cores get one partition per core."""
    rows = spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return (
        rows.repartition(cores)
        if size_bytes <= _SMALL_TABLE_BYTES and len(rows.inputFiles()) < cores
        else rows
    )


def document_key() -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` expressions, which are never null and distinguish texts that share an id."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST_ID)),
        "text_hash": F.xxhash64("text"),
    }


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


class PassthroughColumns:
    """Pass input columns through an operator under temporary aliases that cannot collide with its working columns."""

    def __init__(self, rows: DataFrame, leaving: str | None = None) -> None:
        self._rows = rows
        self._aliases = [
            f"_carried_{position}" for position in range(len(rows.columns))
        ]
        self._names = {
            alias: name
            for alias, name in zip(self._aliases, rows.columns)
            if name.lower() != leaving
        }
        self.columns = list(self._names)

    def __getitem__(self, name: str) -> str:
        """Return the temporary alias of an input column."""
        return {
            original_name.lower(): alias for alias, original_name in self._names.items()
        }[name]

    def beside(self, **working_cols: Column) -> DataFrame:
        """Return the aliased input plus working columns, whose expressions refer to the original column names."""
        return (
            self._rows.select("*", *working_cols.values())
            .toDF(*self._aliases, *working_cols)
            .select(*self.columns, *working_cols)
        )

    def restore(
        self, rows: DataFrame, *result_cols: str, **computed_cols: Column
    ) -> DataFrame:
        """Restore the original column names and add the result columns, replacing input columns of the same name."""
        columns = {
            name.lower(): F.col(alias).alias(name)
            for alias, name in self._names.items()
        }
        columns |= {name: F.col(name) for name in result_cols} | dict(
            zip(computed_cols, named(**computed_cols))
        )
        return rows.select(*columns.values())
