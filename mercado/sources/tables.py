"""Reading the landing tables.

Each landing table is one Parquet dataset named ``<name>.parquet`` inside a
data folder. The seven ``raw_*`` tables are the all-text copies of the CSV
exports; ``sale_inserts`` holds sales entered later and ``landing_files``
is a binary listing of raw CSV files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_sales",
    "raw_customers",
    "raw_products",
    "raw_employees",
    "raw_cities",
    "raw_countries",
    "raw_categories",
)

# The tables a profiling run looks at by default: the raw layer plus the typed inserts.
PROFILED_TABLES = RAW_TABLES + ("sale_inserts",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Where a file stream over table ``name`` reads, and the reader options it needs.

    A table stored as a directory of files is streamed directly. A table
    stored as a single file is streamed from its folder, filtered by the
    file name, since a file stream watches a folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, {}
    return data_dir.rstrip("/"), {"pathGlobFilter": f"{name}.parquet"}


def files_stamp(spark: SparkSession, data_dir: str, name: str) -> str:
    """A value that changes when any file of table ``name`` is replaced, added or removed."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()
