"""Vault tables kept as plain Parquet folders with atomic, per-run versions.

Plain Parquet has no ``MERGE`` and no atomic overwrite, and overwriting a
folder that the same query reads deletes the input before it is read. So
every load writes a *new* folder and never touches an old one:

    <root>/<table>/<kind>_<run_id>_<attempt>/part-*.parquet, _SUCCESS

* ``kind`` is ``snapshot`` for a whole copy of the table, ``batch`` for rows
  added by one run (hubs and row links only grow), and ``slices`` for the parts
  of a table that a merge has rewritten. The table is its latest committed
  snapshot plus every batch committed after it, so an insert-only run writes
  only its new rows.
* Large merged tables are partitioned by a hash of their key, in folders named
  ``key_slice=<number>of<count>``. A later ``slices`` version replaces the
  slices that it holds; the other ones stay where they are.
* ``run_id`` names the load run (or stream micro-batch). Versions are ordered
  by when they were committed, whatever their run is called.
* ``attempt`` is unique per write, so a restarted run never writes into a
  folder left half-written by a stopped one.

A version is committed once Spark's output committer has written
``_SUCCESS``, which it does after every file is in place. Readers see
committed versions only, so no reader ever sees a half-written table, and a
restarted run skips every table whose version for that run is committed, so
nothing is loaded twice. ``replace`` writes a whole table anew and then removes
its older versions, as far as this process has written them. The new version
names the runs that went into it, so that none of them is ever loaded again.

Paths go through Hadoop's ``FileSystem``, so the root can be any file system
Spark can write to (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT = "snapshot"
BATCH = "batch"
SLICES = "slices"
_RUN_ID = re.compile(r"^[A-Za-z0-9]+$")
_RUNS = "_runs"
_VERSION_DIR = re.compile(r"^(snapshot|batch|slices)_([A-Za-z0-9]+)_([A-Za-z0-9]+)$")
_SLICE = "key_slice"
_SLICE_DIR = re.compile(rf"^{_SLICE}=(\d+of(\d+))$")

#: Stored bytes that one slice of a merged table holds, about.
SLICE_BYTES = 2 << 30

_written: set[str] = set()  # version folders of this process


@dataclass(frozen=True)
class Version:
    kind: str
    run_id: str
    attempt: str
    path: str
    committed_at: int = 0  # milliseconds


def slice_of(key: str | list[str], count: int) -> Column:
    """The name of the slice, of so many, that holds the rows of a key."""
    keys = [key] if isinstance(key, str) else key
    return F.concat(F.pmod(F.xxhash64(*(F.col(k).cast("string") for k in keys)), F.lit(count)), F.lit(f"of{count}"))


class TableStore:
    """A folder of vault tables, each a list of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system ---------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(p).getFileSystem(conf)

    def is_folder(self, path: str) -> bool:
        fs, at = self._fs(path), self._path(path)
        return fs.exists(at) and fs.getFileStatus(at).isDirectory()

    def file_state(self, path: str) -> tuple:
        """Name, size and change time of a file, or of every file of a folder."""
        fs, at = self._fs(path), self._path(path)
        if not fs.exists(at):
            return ()
        return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(at)))

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[Version]:
        """Committed versions of a table, in the order of their commits.

        When one run has several committed attempts (only possible with
        concurrent writers) the first attempt by name is used.
        """
        tpath = self.table_path(table)
        fs = self._fs(tpath)
        jpath = self._path(tpath)
        if not fs.exists(jpath):
            return []
        found: dict[str, Version] = {}
        for status in fs.listStatus(jpath):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            m = _VERSION_DIR.match(name)
            if not m:
                continue
            vpath = f"{tpath}/{name}"
            mark = self._path(f"{vpath}/_SUCCESS")
            if not fs.exists(mark):
                continue
            committed_at = fs.getFileStatus(mark).getModificationTime()
            v = Version(m.group(1), m.group(2), m.group(3), vpath, committed_at)
            prev = found.get(v.run_id)
            if prev is None or v.attempt < prev.attempt:
                found[v.run_id] = v
        return sorted(found.values(), key=lambda v: (v.committed_at, v.run_id))

    def committed(self, table: str, run_id: str) -> bool:
        """Whether the run ``run_id`` has already written this table."""
        versions = self.versions(table)
        return any(v.run_id == run_id for v in versions) or any(run_id in self._runs_in(v) for v in versions)

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    # -- reading -------------------------------------------------------
    def read(self, table: str, exclude_run: str | None = None) -> DataFrame | None:
        """The current contents of a table, or ``None`` if it has none.

        ``exclude_run`` leaves out the version of one run: a run that merges
        into a table reads the table as it was before that run.
        """
        # One scan over every folder: tables that grow by batches keep one
        # schema, and tables that gain columns are read from one snapshot.
        folders = self._folders(table, exclude_run)
        return self.spark.read.parquet(*folders.values()) if folders else None

    def _slice_folders(self, path: str) -> dict[str, str]:
        names = [f.getPath().getName() for f in self._fs(path).listStatus(self._path(path)) if f.isDirectory()]
        return {m.group(1): f"{path}/{name}" for name in names if (m := _SLICE_DIR.match(name))}

    def _folders(self, table: str, exclude_run: str | None = None) -> dict[str, str]:
        """The folders that make up a table now, by the name of their slice, or by their path where they have none."""
        found: dict[str, str] = {}
        for v in self.versions(table):
            if v.run_id == exclude_run:
                continue
            if v.kind == SNAPSHOT:
                found = {}
            found |= {v.path: v.path} if v.kind == BATCH else self._slice_folders(v.path) or {v.path: v.path}
        return found

    def slice_count(self, table: str) -> int:
        """How many slices a table has; 1 if it is stored whole."""
        return max((int(m.group(2)) for f in self._folders(table).values() if (m := _SLICE_DIR.match(f.rsplit("/", 1)[-1]))), default=1)

    def fitting_slices(self, table: str) -> int:
        """How many slices suit the table's stored size: a power of two, 1 for small tables."""
        size = sum(self._fs(f).getContentSummary(self._path(f)).getLength() for f in self._folders(table).values())
        return 1 << (size // SLICE_BYTES).bit_length()

    def read_slices(self, table: str, names: list[str]) -> DataFrame:
        """The rows of some slices of a table."""
        folders = self._folders(table)
        wanted = [folders[n] for n in names if n in folders]
        return self.spark.read.parquet(*wanted) if wanted else self.read(table).limit(0)

    def read_run(self, table: str, run_id: str) -> DataFrame | None:
        """Only what one run wrote to a table."""
        for v in self.versions(table):
            if v.run_id == run_id:
                return self.spark.read.parquet(*(self._slice_folders(v.path).values() or [v.path]))
        return None

    # -- writing -------------------------------------------------------
    def write(self, table: str, df: DataFrame, run_id: str, kind: str, key: str | list[str] | None = None, slices: int = 1) -> str:
        """Writes one version of a table into a fresh folder and commits it.

        With more than one of ``slices`` the rows are partitioned by their ``key``.
        """
        if kind not in (SNAPSHOT, BATCH, SLICES):
            raise ValueError(f"unknown version kind {kind!r}")
        if not _RUN_ID.match(run_id):
            raise ValueError(f"run id must be letters and digits, got {run_id!r}")
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.table_path(table)}/{kind}_{run_id}_{attempt}"
        if slices > 1:
            # Spark then splits large slices among tasks and lets one task write several small ones.
            df = df.withColumn(_SLICE, slice_of(key, slices)).hint("rebalance", _SLICE)
            df.write.mode("errorifexists").partitionBy(_SLICE).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        _written.add(path)
        return path

    def _runs_in(self, version: Version) -> set[str]:
        """The earlier runs whose rows a version took over."""
        if version.kind != SNAPSHOT:
            return set()
        path = self._path(f"{version.path}/{_RUNS}")
        fs = self._fs(version.path)
        if not fs.exists(path):
            return set()
        file = fs.open(path)
        try:
            return set(bytes(file.readAllBytes()).decode().split())
        finally:
            file.close()

    def replace(self, table: str, df: DataFrame, run_id: str, key: str | list[str] | None = None) -> list[str]:
        """Writes ``df`` as the whole table and removes its older versions.

        A table that is merged on a ``key`` keeps its slices.

        Readers see the old versions until the new one is committed. Returns the
        replaced folders that other processes have written: these are left for
        their owners to remove.
        """
        old = self.versions(table)
        runs = {v.run_id for v in old}.union(*map(self._runs_in, old))
        path = self.write(table, df, run_id, SNAPSHOT, key, self.slice_count(table) if key else 1)
        fs = self._fs(path)
        file = fs.create(self._path(f"{path}/{_RUNS}"))
        file.write(bytearray(" ".join(sorted(runs)).encode()))
        file.close()
        left = []
        for version in old:
            if version.path in _written:
                fs.delete(self._path(version.path), True)
                _written.discard(version.path)
            else:
                left.append(version.path)
        return left
