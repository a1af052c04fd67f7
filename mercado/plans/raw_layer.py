"""Loading the CSV exports into the raw layer, and typed reads for feature work.

The raw load declares every column as text, bound by header position, and
keeps null (unquoted empty field) apart from the empty string (quoted
empty field). All seven tables are staged first; only when none has a
ragged record are they made current, in one commit - so a bad file leaves
the previous raw layer in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercado.operators.staging import SPECS
from mercado.sources.catalog import Catalog
from mercado.sources.csv_io import (
    RaggedRecordError, ragged_records, read_raw_csv, read_typed_csv, text_schema,
)

LOAD_SCHEMA = "table string, rows bigint, cols int"


def load_raw_layer(
    spark: SparkSession, exports: dict[str, str], catalog: Catalog, multiline: bool = False
) -> DataFrame:
    """Load ``exports`` (raw table name -> CSV path) and replace the raw tables together.

    Returns one row per table: its name without ``raw_``, rows read and columns.
    """
    staged = {}
    for name, path in exports.items():
        columns = SPECS[name.removeprefix("raw_")].raw_columns
        staged[name] = (catalog.stage(read_raw_csv(spark, path, columns, multiline=multiline), name),
                        columns)
    counts = []
    for name, (path, columns) in staged.items():
        written = spark.read.parquet(path)
        bad = ragged_records(written)
        if bad:
            raise RaggedRecordError(
                f"{exports[name]}: {bad} record(s) do not match the header"
                + ("" if multiline else " (use multiline=True if quoted fields hold line breaks)")
            )
        counts.append((name.removeprefix("raw_"), written.count(), len(columns)))
    catalog.commit(replace={n: ([p], text_schema(cols)) for n, (p, cols) in staged.items()})
    return spark.createDataFrame(counts, LOAD_SCHEMA)


def read_exports_typed(
    spark: SparkSession, sales_path: str, employees_path: str
) -> dict[str, DataFrame]:
    """Sales and employee exports with inferred types and parsed dates."""
    return {
        "sales": read_typed_csv(spark, sales_path, date_cols=["SalesDate"]),
        "employees": read_typed_csv(spark, employees_path, date_cols=["BirthDate", "HireDate"]),
    }

