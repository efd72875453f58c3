"""A folder of star-schema tables with append-only, all-or-nothing writes.

Each append writes its rows into a new batch folder ``<root>/<table>/<batch id>/``; only after
the write job has succeeded is a commit marker created in ``<root>/_ledger/``.  Readers take a
table's rows only from committed batches, so a stopped or failed write is never visible and a
restart simply writes a new batch.  The marker's name carries the commit: sequence number,
operation, table, step label, batch id, row count and the range of generated ids, so reading
the ledger is one directory listing.  Dropping a table commits a ``drop`` marker; batches
committed before it are no longer read (their files stay in place).  Removing rows commits a
``rewrite`` marker per changed batch, which names the batch it stands for and keeps its place,
label and ids.

Step labels make reruns of a job idempotent when asked: ``append(..., label)`` with a label
already committed for that table is skipped.  One writer at a time is assumed.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_ids
from starmart.operators.quality import guard
from starmart.schemas import SPECS, TableSpec
from starmart.session import written_meanwhile

_SEP = "__"
_SAFE = re.compile(r"[^A-Za-z0-9_.-]")


@dataclass(frozen=True)
class Commit:
    seq: int
    op: str
    table: str
    label: str
    batch: str
    rows: int
    id_start: int
    id_end: int

    def name(self) -> str:
        return _SEP.join([
            f"{self.seq:08d}", self.op, self.table, self.label or "-", self.batch or "-",
            str(self.rows), str(self.id_start), str(self.id_end),
        ])

    @staticmethod
    def parse(name: str) -> Commit | None:
        parts = name.split(_SEP)
        if len(parts) != 8 or not parts[0].isdigit():
            return None
        seq, op, table, label, batch, rows, a, b = parts
        return Commit(int(seq), op, table, "" if label == "-" else label,
                      "" if batch == "-" else batch, int(rows), int(a), int(b))


def _safe(label: str) -> str:
    """The label as part of a file name; one that had to be changed gets a hash of the original."""
    plain = re.sub("_+", "_", _SAFE.sub("_", label))
    return plain if plain == label else f"{plain.strip('_')}-{hashlib.sha1(label.encode()).hexdigest()[:12]}"


class Warehouse:
    """Tables of the specs in ``starmart.schemas`` (plus any extra specs) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, extra_specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {**SPECS, **(extra_specs or {})}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._ledger = f"{self.root}/_ledger"
        self._written: dict[str, list[str]] = {}  # batches this object wrote, per table

    # ledger -------------------------------------------------------------------------------
    def commits(self) -> list[Commit]:
        p = self._Path(self._ledger)
        if not self._fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(p))
        names = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths).strip("{}").split(",")  # one call for all markers
        found = [Commit.parse(name.rpartition("/")[2]) for name in names]
        return sorted((c for c in found if c is not None), key=lambda c: c.seq)

    def _commit(self, op: str, table: str, label: str = "", batch: str = "", rows: int = 0,
                id_start: int = -1, id_end: int = -1) -> Commit:
        seq = max((c.seq for c in self.commits()), default=0) + 1
        c = Commit(seq, op, table, _safe(label), batch, rows, id_start, id_end)
        self._fs.mkdirs(self._Path(self._ledger))
        self._fs.createNewFile(self._Path(f"{self._ledger}/{c.name()}"))
        return c

    def _live(self, table: str) -> list[Commit]:
        """Commits of ``table`` since its latest drop."""
        out: list[Commit] = []
        for c in self.commits():
            if c.table != table:
                continue
            if c.op == "drop":
                out = []
            elif c.op == "replace":
                out = [Commit(c.seq, "create", c.table, "", "", 0, -1, -1), Commit(
                    c.seq, "append", c.table, c.label, c.batch, c.rows, c.id_start, c.id_end)]
            elif c.op.startswith("rewrite-"):
                out = [replace(x, batch=c.batch, rows=c.rows) if x.seq == int(c.op[8:]) else x for x in out]
            else:
                out.append(c)
        return out

    # table management ---------------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return any(c.op == "create" for c in self._live(table))

    def create(self, table: str, if_not_exists: bool = True) -> None:
        if self.exists(table):
            if if_not_exists:
                return
            raise ValueError(f"table {table} already exists")
        self._commit("create", table)

    def drop(self, table: str) -> None:
        """Drop if present; dropping a missing table is not an error."""
        if self.exists(table):
            self._commit("drop", table)

    def batches(self, table: str) -> list[Commit]:
        return [c for c in self._live(table) if c.op == "append"]

    def committed_batch(self, table: str, label: str) -> Commit | None:
        return next((c for c in self.batches(table) if c.label == _safe(label)), None)

    def is_committed(self, table: str, label: str) -> bool:
        return self.committed_batch(table, label) is not None

    def next_id(self, table: str) -> int:
        """First unused generated id of a table, over every batch ever committed to it, so ids
        stay unique even across drops."""
        ends = [c.id_end for c in self.commits() if c.table == table and c.op == "append"]
        return max(ends, default=-1) + 1

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise ValueError(f"table {table} does not exist")
        return self.read_batches(table, self.batches(table))

    def read_batches(self, table: str, commits: list[Commit]) -> DataFrame:
        schema = self.specs[table].schema
        paths = [f"{self.root}/{table}/{c.batch}" for c in commits if c.rows > 0]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def row_count(self, table: str) -> int:
        return sum(c.rows for c in self.batches(table))

    # writes -------------------------------------------------------------------------------
    def replace(self, table: str, rows: DataFrame, label: str = "", guarded: bool = True) -> Commit:
        """Make ``rows`` the table's whole content in one commit (for merges that rewrite)."""
        spec = self.specs[table]
        rows = rows.select(*spec.columns)
        if guarded:
            rows = guard(rows, spec)
        batch, n = self._write(table, rows, label)
        return self._commit("replace", table, label, batch, n)

    def _write(self, table: str, rows: DataFrame, label: str) -> tuple[str, int]:
        """A new batch folder with ``rows``, not committed yet, and their number."""
        batch = f"{_safe(label) or 'batch'}-{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{batch}"
        self._written.setdefault(table, []).append(batch)
        rows.write.mode("errorifexists").parquet(path)
        return batch, self.spark.read.parquet(path).count()

    def remove_rows(self, table: str, matching: Callable[[DataFrame, str], DataFrame]) -> int:
        """Remove the rows that ``matching(rows, "left_semi")`` keeps, and return their number.

        ``matching(rows, "left_anti")`` must keep all others.  Only batches with such rows are written again.
        """
        held = [c for c in self.batches(table) if c.rows]
        if not held:
            return 0
        folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
        rows = self.read_batches(table, held).withColumn("_batch", folder)
        touched = {r["_batch"] for r in matching(rows, "left_semi").select("_batch").distinct().collect()}
        removed = 0
        for c in held:
            if c.batch in touched:
                batch, n = self._write(table, matching(self.read_batches(table, [c]), "left_anti"), c.label)
                self._commit(f"rewrite-{c.seq}", table, c.label, batch, n)
                removed += c.rows - n
        return removed

    def append(self, table: str, rows: DataFrame, label: str = "", id_column: str | None = None,
               guarded: bool = True, skip_if_committed: bool = False, stable: bool = False) -> Commit | None:
        """Append ``rows`` (in any column order) as one committed batch.

        ``id_column`` is generated densely from the table's next free id; ``stable`` says that the
        rows come from written files, so that numbering them needs no other copy.  With ``guarded`` the
        write fails, and commits nothing, at the first required-column or byte-limit violation.
        With ``skip_if_committed`` a label already committed to the table is not written again.
        """
        if not self.exists(table):
            raise ValueError(f"table {table} does not exist")
        if skip_if_committed and label and self.is_committed(table, label):
            return None
        spec = self.specs[table]
        start = -1
        if id_column is not None:
            start = self.next_id(table)
            rows = rows.drop(id_column) if id_column in rows.columns else rows
        unnumbered = id_column is not None and not stable
        with written_meanwhile(rows, "unnumbered") if unnumbered else nullcontext(rows) as rows:
            if id_column is not None:
                rows = with_dense_ids(rows, id_column, start, materialize=False)
            rows = rows.select(*spec.columns)
            if guarded:
                rows = guard(rows, spec)
            batch, n = self._write(table, rows, label)
        end = start + n - 1 if id_column is not None else -1
        return self._commit("append", table, label, batch, n, start, end)

    def delete_old_copies(self, table: str) -> list[str]:
        """Delete the folders of batches that readers no longer see, if this object wrote them.

        Returns the folders that others wrote, which are theirs to delete."""
        live = {c.batch for c in self.batches(table)}
        own = [b for b in self._written.get(table, []) if b not in live]
        for batch in own:
            self._fs.delete(self._Path(f"{self.root}/{table}/{batch}"), True)
        self._written[table] = [b for b in self._written.get(table, []) if b in live]
        folder = self._Path(f"{self.root}/{table}")
        found = [s.getPath() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(str(path) for path in found if path.getName() not in live)
