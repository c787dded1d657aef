"""Test datasets stored as folders of input tables, readable from Spark, DuckDB and plain Python."""

from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundcast.queries.definitions import build_query_sql
from moundcast.sources.tables import SCHEMAS, Tables
from tests.support import plain_readers


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``table_name``; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame that can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


class DataSet:
    """A folder containing all input tables."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.tables = Tables(spark, str(folder))

    @classmethod
    def write(
        cls, spark: SparkSession, folder: Path, tables: Mapping[str, list[dict]]
    ) -> "DataSet":
        """Write all input tables to ``folder`` as Parquet; those missing from ``tables`` are written empty."""
        folder.mkdir(exist_ok=True)
        for table_name in SCHEMAS:
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])),
                folder / f"{table_name}.parquet",
            )
        return cls(spark, folder)

    def run(self, query) -> DataFrame:
        return query(self.spark, self.folder)

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{self.folder}/{table_name}.parquet'"
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def defined(self, query_name: str) -> list[dict]:
        """Run the SQL definition of ``query_name`` in DuckDB and return its rows."""
        return self.sql(build_query_sql(query_name))

    @cached_property
    def read_plainly(self) -> plain_readers.Results:
        """The reference readers' results for the workbooks, log files and pages, keyed by query name."""
        return (
            plain_readers.read_workbooks(self.rows("workbooks"))
            | plain_readers.read_log_files(self.rows("log_files"))
            | plain_readers.read_pages(self.rows("player_pages"))
        )
