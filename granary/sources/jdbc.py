"""Relational tables over Spark's JDBC data source, read in parallel ranges.

Without partitioning options a JDBC read is one task over one connection.
``range_predicates`` cuts a key into non-overlapping ranges that together
cover every row -- values below the first bound, between bounds, above the
last bound, and NULL keys -- so a parallel read neither drops nor
duplicates rows.  Each predicate becomes one task's ``WHERE`` clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(v)


def range_predicates(column: str, bounds: list) -> list[str]:
    """``WHERE`` clauses over ``column`` split at sorted ``bounds`` (NULLs included)."""
    col = f'"{column}"' if not column.isidentifier() else column
    bounds = sorted(set(bounds))
    if not bounds:
        return [f"{col} IS NOT NULL OR {col} IS NULL"]
    preds = [f"{col} < {_literal(bounds[0])} OR {col} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{col} >= {_literal(lo)} AND {col} < {_literal(hi)}")
    preds.append(f"{col} >= {_literal(bounds[-1])}")
    return preds


def even_bounds(lower: float, upper: float, parts: int) -> list:
    """``parts - 1`` evenly spaced inner bounds between ``lower`` and ``upper``."""
    if parts < 2:
        return []
    step = (upper - lower) / parts
    return [lower + step * i for i in range(1, parts)]


def read_table(spark: SparkSession, url: str, table: str, predicates: list[str] | None = None,
               properties: dict | None = None, fetchsize: int = 10000) -> DataFrame:
    """Read a whole table, one task per predicate (or one task without any)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batchsize: int = 10000, max_connections: int = 16) -> None:
    """Append rows in batches; a rerun appends the same rows again; errors raise."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    props.setdefault("numPartitions", str(max_connections))
    df.write.mode("append").jdbc(url, table, properties=props)


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batchsize: int = 10000) -> None:
    """Truncate and insert (the table definition is kept).

    Spark's JDBC writer commits per partition, so ``df`` is written from a
    materialised copy and all-or-nothing needs a staging table swapped in
    by the database; this writes into ``table`` directly.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    props["truncate"] = "true"
    df.write.mode("overwrite").jdbc(url, table, properties=props)


def read_partitioned(reader, predicates: list[str]) -> DataFrame:
    """Union of ``reader(predicate)`` over all predicates (one scan per range)."""
    parts = [reader(p) for p in predicates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
