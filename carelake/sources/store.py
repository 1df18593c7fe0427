"""A writable table store with snapshot switching, layered over a seed store.

Parquet files cannot be updated in place and Spark cannot overwrite a table
it is reading, so every change to a table is written as a new snapshot
folder ``<root>/<table>/v=<n>``.  The snapshot becomes current only when its
write job commits (Spark's commit protocol writes ``_SUCCESS`` last), so a
failed load leaves the previous snapshot current.  Until a table has a
snapshot, reads fall through to the seed store (for example the folder the
raw tables were first delivered in), or give an empty table without a seed.
Earlier snapshots are kept, so a bad load can be rolled back by reading an
older version.

Append-only tables (the run log) are written with ``mode('append')`` into
``<root>/<table>/appended`` and read together with the seed rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import TABLE_SCHEMAS
from carelake.sources.tables import read_table

_VERSION = re.compile(r"^v=(\d+)$")


class Store:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    # -- file system helpers (Hadoop FileSystem, so any cluster store works)
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    # -- snapshots
    def versions(self, name: str) -> list[int]:
        """Committed snapshot numbers of a table, oldest first."""
        base = f"{self.root}/{name}"
        out = []
        for d in self._list_dirs(base):
            m = _VERSION.match(d)
            if m and self._exists(f"{base}/{d}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def snapshot_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:08d}"

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return self.snapshot_path(name, v[-1]) if v else None

    def read(self, name: str) -> DataFrame:
        """The current content of a table."""
        path = self.current_path(name)
        if path is not None:
            schema = TABLE_SCHEMAS.get(name)
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(path)
        if name in APPEND_ONLY:
            return self._read_append_only(name)
        if self.seed is None:
            if name in TABLE_SCHEMAS:
                return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
            raise FileNotFoundError(f"table {name!r} has no snapshot in {self.root} and no seed")
        return read_table(self.spark, self.seed, name)

    def write_snapshot(self, name: str, df: DataFrame, partition: str | None = None) -> str:
        """Write ``df`` as the next snapshot of ``name``; it is current once committed."""
        existing = self.versions(name)
        uncommitted = [int(m.group(1)) for d in self._list_dirs(f"{self.root}/{name}")
                       if (m := _VERSION.match(d))]
        version = max(existing + uncommitted + [0]) + 1
        path = self.snapshot_path(name, version)
        df.write.mode("errorifexists").partitionBy(*[partition] if partition else []).parquet(path)
        return path

    # -- append-only tables
    def _read_append_only(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        parts = []
        if self.seed is not None:
            parts.append(read_table(self.spark, self.seed, name))
        appended = f"{self.root}/{name}/appended"
        if self._exists(appended):
            parts.append(self.spark.read.schema(schema).parquet(appended))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.root}/{name}/appended")


APPEND_ONLY = {"load_runs"}
