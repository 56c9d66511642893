"""Named tables stored as versioned Parquet folders under one root.

These tables play the part of the relational tables the jobs fill (``products``,
``predicts``, ``train_data``, ``test_data``, ``model_predictions``).  Each
table is a folder of versions; a version becomes visible only when its
write job has committed (Spark writes ``_SUCCESS`` last), and readers take
the newest committed version.  That gives the database semantics the jobs
rely on on any shared file system:

* ``append`` adds a new part to the current version -- a rerun adds the rows
  again, and a failed append leaves nothing visible;
* ``replace`` writes a complete new version, so a failure during a reload
  leaves the old contents in place (all or nothing).

For a real database use :mod:`granary.sources.jdbc`, which has the same
operations over Spark's JDBC data source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.session import list_dir, path_exists, read_text_file, write_text_file


class TableStore:
    """Versioned Parquet tables under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        out = []
        for entry in list_dir(self.spark, self._table_dir(name)):
            if entry.startswith("v="):
                out.append(int(entry[2:]))
        return sorted(out)

    def _committed(self, name: str, version: int) -> list[str]:
        """Committed part folders of a version, in write order."""
        base = f"{self._table_dir(name)}/v={version:06d}"
        parts = []
        for entry in list_dir(self.spark, base):
            if entry.startswith("part=") and path_exists(self.spark, f"{base}/{entry}/_SUCCESS"):
                parts.append(f"{base}/{entry}")
        return parts

    def _current(self, name: str) -> int | None:
        for v in reversed(self._versions(name)):
            if self._committed(name, v):
                return v
        return None

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def create_if_absent(self, name: str, schema: T.StructType) -> bool:
        """Create an empty table; leave an existing one alone.  True if created."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        self._write(empty, name, max(self._versions(name), default=0) + 1, 0)
        return True

    def _write(self, df: DataFrame, name: str, version: int, part: int) -> None:
        path = f"{self._table_dir(name)}/v={version:06d}/part={part:06d}"
        df.write.mode("errorifexists").parquet(path)

    def read(self, name: str) -> DataFrame:
        v = self._current(name)
        if v is None:
            raise ValueError(f"table {name} does not exist")
        return self.spark.read.parquet(*self._committed(name, v))

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows (columns matched by name to the table's schema)."""
        v = self._current(name)
        if v is None:
            raise ValueError(f"table {name} does not exist")
        target = self.schema(name)
        aligned = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                              for f in target.fields])
        # Failed appends leave a folder without a commit marker; number past it.
        folders = list_dir(self.spark, f"{self._table_dir(name)}/v={v:06d}")
        last = max(int(p.rsplit("part=", 1)[1]) for p in folders if p.startswith("part="))
        self._write(aligned, name, v, last + 1)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the contents with ``df`` in one commit (a new version)."""
        v = self._current(name)
        if v is None:
            raise ValueError(f"table {name} does not exist")
        target = self.schema(name)
        aligned = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                              for f in target.fields])
        newest = max(self._versions(name))
        self._write(aligned, name, newest + 1, 0)

    def max_id(self, name: str, id_col: str = "id") -> int:
        """Largest id in the current version (0 when empty).

        Each part written by :meth:`append_with_ids` records its largest id in
        a small marker file, so this reads one marker per part instead of
        scanning the table; a part without a marker is scanned once.
        """
        v = self._current(name)
        if v is None:
            raise ValueError(f"table {name} does not exist")
        best = 0
        for part in self._committed(name, v):
            marker = f"{part}/_max_{id_col}"
            if path_exists(self.spark, marker):
                value = int(read_text_file(self.spark, marker))
            else:
                row = self.spark.read.parquet(part).agg(F.max(id_col).alias("m")).first()
                value = int(row["m"]) if row and row["m"] is not None else 0
            best = max(best, value)
        return best

    def append_with_ids(self, name: str, rows: DataFrame, id_col: str = "id") -> None:
        """Append ``rows`` under fresh distinct ids above every existing one."""
        start = self.max_id(name, id_col)
        self.append(name, with_serial_id(rows, start, id_col))
        v = self._current(name)
        last = self._committed(name, v)[-1]
        row = self.spark.read.parquet(last).agg(F.max(id_col).alias("m")).first()
        top = int(row["m"]) if row and row["m"] is not None else start
        write_text_file(self.spark, f"{last}/_max_{id_col}", str(top))


def with_serial_id(df: DataFrame, start: int, id_col: str = "id") -> DataFrame:
    """Prefix a distinct ``bigint`` id, all above ``start``.

    Ids come from ``monotonically_increasing_id`` (partition index in the
    high bits), so they are distinct without a shuffle or a single-task
    numbering pass; they are not consecutive.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(start + 1)).alias(id_col), "*")
