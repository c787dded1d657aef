"""Helpers for reading the sample corpus and building small synthetic test corpora."""

import random
from dataclasses import dataclass

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.llm.queries import statement
from moundcast.llm.tables import SCHEMAS
from tests.support.compare import as_dicts
from tests.support.data import make_df

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = [
    "id",
    "TEXT_HASH",
    "_carried_1",
    "_salt",
    "key",
    "block",
    "Spans",
    "n_words",
    "kept",
    "a.b",
    "odd `name`",
]


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def run(self, query) -> list[dict]:
        return as_dicts(query(self.spark, self.folder))

    def rows(self, table_name: str = "documents") -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def stated(self, query_name: str) -> list[dict]:
        """Run the named SQL statement in DuckDB and return its rows."""
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{self.folder}/{table}.parquet'"
                )
            result = connection.sql(statement(query_name))
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "src0",
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def table(
    spark: SparkSession, rows: list[dict], table_name: str = "documents"
) -> DataFrame:
    return make_df(spark, SCHEMAS[table_name], [tuple(row.values()) for row in rows])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("theirs").alias(name) for name in CLASHING_COLUMNS],
        F.create_map(F.lit(1), F.lit(2)),
    )


def only(rows: DataFrame | list[dict], *columns: str) -> list[dict]:
    """Select ``columns`` after collecting the full result, so that every column is still evaluated."""
    return [{name: row[name] for name in columns} for row in as_dicts(rows)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, empty and very long texts, odd whitespace, and duplicate IDs and rows."""
    passage = random_text(1, 90)
    footer = "Subscribe to our letter, and never miss a thing: " + random_text(2, 4)
    rows = [
        make_doc(
            doc_id,
            f"{random_text(doc_id, 60)}\n{footer}\n{random_text(-doc_id - 100, 5)}",
        )
        for doc_id in range(10, 18)
    ]
    return rows + [
        make_doc(0, None, None, None),
        make_doc(1, ""),
        make_doc(2, " \t\r\n\v\f\n"),
        make_doc(3, "one"),
        make_doc(
            4,
            "Two Words \x1c\x85 ÉCOLE 😀 nul\x00byte #*$%&|<>\n\nsame\nsame\n same",
            None,
        ),
        make_doc(
            -5,
            f"{random_text(3, 30)} {passage}\n  {footer.upper().replace('É', 'é')}\r",
            source=None,
        ),
        make_doc(
            6, f"{passage.replace(' ', '\t ')}\n{footer}\n{footer}", "xx", "elsewhere"
        ),
        make_doc(None, f"{random_text(4, 70)} {passage}\n{footer}"),
        make_doc(None, random_text(5, 80)),
        make_doc(None, None),
        *[make_doc(7, f"{random_text(6, 100)}\n{footer}")] * 3,
        make_doc(7, f"{random_text(7, 100)}\n{passage}"),
        make_doc(8, "ha " * 2000),
        make_doc(9, "x" * 20_000),
        make_doc(
            1 << 62,
            "\n".join(
                [
                    *(random_text(seed, 12) for seed in range(1000, 6000)),
                    footer,
                    passage,
                    footer,
                ]
            ),
        ),
    ]
