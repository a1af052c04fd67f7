"""A small versioned table catalog on a shared file system.

Every write lands in a fresh directory and only becomes visible when a
commit record is written; nothing is ever overwritten or deleted. That gives
the jobs the guarantees they need without a table format:

* a refused or failed load leaves the previous tables readable,
* several tables can be replaced together or not at all,
* an append adds one directory to a table instead of rewriting it,
* readers never see a half-written table.

The catalog lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (see :func:`catalog_for`). Commit records are tiny
JSON files in ``<root>/_log``, written under a temporary name and renamed
into place; the newest one is the current state.
Old data directories stay until an operator removes them.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T



_MARK = "~mark:"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Where it is unset, the folder
    given to ``SparkContext.setCheckpointDir`` is used (Spark keeps each
    context's checkpoints in a subfolder of it). Lineage checkpoints are
    pointed at the same folder if nothing else was.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root and context_dir:
        root = context_dir.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A stable, readable folder name for the tables derived from ``data_dir``."""
    norm = os.path.normpath(data_dir)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "data"
    return f"{base}-{digest}"


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Catalog:
    spark: SparkSession
    root: str
    max_concurrent_writes: int = 4

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _latest_commit(self) -> str | None:
        fs, hpath = self._fs(f"{self.root}/_log")
        if not fs.exists(hpath):
            return None
        names = [
            st.getPath().getName()
            for st in fs.listStatus(hpath)
            if st.isFile() and st.getPath().getName().endswith(".json")
        ]
        return f"{self.root}/_log/{max(names)}" if names else None

    def _read_text(self, path: str) -> str:
        fs, hpath = self._fs(path)
        stream = fs.open(hpath)
        try:
            data = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def _write_text_atomically(self, path: str, text: str) -> None:
        """Write to a hidden temporary name, then rename into place."""
        folder, name = path.rsplit("/", 1)
        fs, tmp = self._fs(f"{folder}/.{name}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        _, final = self._fs(path)
        if not fs.rename(tmp, final):
            raise OSError(f"could not commit {path}")

    # -- reading -------------------------------------------------------------
    def snapshot(self) -> dict[str, tuple[list[str], str]]:
        """Current tables: name -> (data directories, schema as JSON)."""
        latest = self._latest_commit()
        if latest is None:
            return {}
        entries = json.loads(self._read_text(latest))
        return {e["table"]: (list(e["paths"]), e["schema"]) for e in entries}

    def exists(self, table: str) -> bool:
        return table in self.snapshot()

    def read(self, table: str, snapshot: dict | None = None) -> DataFrame:
        snap = self.snapshot() if snapshot is None else snapshot
        if table not in snap:
            raise KeyError(f"table {table!r} is not in the catalog at {self.root}")
        paths, schema_json = snap[table]
        schema = T.StructType.fromJson(json.loads(schema_json))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writing -------------------------------------------------------------
    def stage(self, df: DataFrame, table: str, partition_by: str | None = None) -> str:
        """Write ``df`` to a new directory that no reader sees yet."""
        path = f"{self.root}/data/{table}/{new_version()}"
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return path

    def mark(self, key: str, snapshot: dict | None = None) -> str | None:
        """A small value stored with the tables, such as a stream's last applied batch."""
        snap = self.snapshot() if snapshot is None else snapshot
        entry = snap.get(f"{_MARK}{key}")
        return entry[0][0] if entry else None

    def commit(
        self,
        replace: dict[str, tuple[list[str], T.StructType]] | None = None,
        append: dict[str, list[str]] | None = None,
        marks: dict[str, str] | None = None,
    ) -> None:
        """Make staged directories (and marks) visible, all in one commit record."""
        snap = self.snapshot()
        for key, value in (marks or {}).items():
            snap[f"{_MARK}{key}"] = ([value], "{}")
        for table, (paths, schema) in (replace or {}).items():
            snap[table] = (list(paths), schema.json())
        for table, paths in (append or {}).items():
            if table not in snap:
                raise KeyError(f"cannot append to missing table {table!r}")
            old, schema_json = snap[table]
            snap[table] = (old + list(paths), schema_json)
        entries = [{"table": t, "paths": p, "schema": s} for t, (p, s) in sorted(snap.items())]
        self._write_text_atomically(f"{self.root}/_log/{new_version()}.json", json.dumps(entries))

    def replace_tables(
        self, tables: dict[str, DataFrame], append: dict[str, DataFrame] | None = None,
        marks: dict[str, str] | None = None,
    ) -> dict[str, str]:
        """Write every table, then replace (or append to) them all in a single commit.

        The writes are independent Spark jobs and are submitted together, so
        small tables fill the cores a large one leaves idle. A table appended
        to that does not exist yet is created.
        """
        jobs = [("replace", n, df) for n, df in tables.items()]
        jobs += [("append", n, df) for n, df in (append or {}).items()]
        with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), self.max_concurrent_writes))) as pool:
            paths = list(pool.map(lambda j: self.stage(j[2], j[1]), jobs))
        staged, extra = {}, {}
        for (kind, name, df), path in zip(jobs, paths):
            (staged if kind == "replace" else extra)[name] = (path, df.schema)
        snap = self.snapshot()
        replace = {n: ([p], s) for n, (p, s) in staged.items()}
        appended = {}
        for n, (p, s) in extra.items():
            if n in snap:
                appended[n] = [p]
            else:
                replace[n] = ([p], s)
        self.commit(replace=replace, append=appended, marks=marks)
        return {n: p for n, (p, _) in {**staged, **extra}.items()}

    def stream_checkpoint(self, name: str) -> str:
        """The checkpoint folder of stream ``name``, kept with the tables it writes.

        The location is committed as a mark, so the stream's progress and
        the tables it has written always belong together: a catalog without
        the mark starts the stream afresh in a new folder.
        """
        key = f"{name}.checkpoint"
        location = self.mark(key)
        if location is None:
            location = f"{self.root}/_streams/{name}/{new_version()}"
            self.commit(marks={key: location})
        return location

    def read_written(self, written: dict[str, str], table: str, like: DataFrame) -> DataFrame:
        """Read back a directory this job just wrote, with the schema of ``like``."""
        return self.spark.read.schema(like.schema).parquet(written[table])

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``table`` and return it as written."""
        written = self.replace_tables({table: df})
        return self.read_written(written, table, df)


def catalog_for(spark: SparkSession, data_dir: str, area: str = "warehouse") -> Catalog:
    """The catalog holding the tables derived from ``data_dir``."""
    return Catalog(spark, f"{shared_root(spark)}/mercado/{area}/{dataset_tag(data_dir)}")
