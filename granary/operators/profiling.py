"""Column profiling: numeric candidates, missing and distinct ratios, means.

All per-column statistics come from one profile query whose job count does
not grow with the number of columns.  Rows are unpivoted to
``(column, value)`` pairs, counted per pair with map-side partial
aggregation (so a value that fills a third of a column collapses before the
shuffle), then folded per column.  Only one row per column ever reaches the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types whose values convert to double without two values merging.
_EXACT_AS_DOUBLE = (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer, floating and decimal types; not booleans or timestamps."""
    return isinstance(dt, _NUMERIC)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric-typed columns in schema order."""
    return [f.name for f in df.schema.fields
            if is_numeric_type(f.dataType) and f.name not in exclude]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns, in table order, values unchanged."""
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("the table has no numeric column")
    return df.select(*[F.col(f"`{c}`") for c in cols])


def _is_missing(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_rows(df: DataFrame, column: str, keys: tuple[str, ...] = ("code",)) -> DataFrame:
    """Rows whose ``column`` is NULL or NaN, with their keys."""
    dt = df.schema[column].dataType
    c = F.col(f"`{column}`")
    return df.filter(_is_missing(c, dt)).select(*keys, c.alias("value"))


def _short_key(text: Column) -> Column:
    """The text, or its SHA-256 digest if that is no longer, so long texts are not shuffled."""
    return F.when(F.length(text) >= 64, F.sha2(text, 256)).otherwise(text)


def _profile_entry(index: int, c: Column, dt: T.DataType) -> Column:
    """One unpivoted ``(column index, value)`` struct for a column value.

    The value is kept in a slot that compares exactly in the column's own
    type: ``d`` for types that widen to double losslessly, ``l`` for longs
    and instants, ``s`` (text) for everything else.  ``m`` is the value as
    double for means; it is a function of the value, so grouping on it too
    changes nothing.
    """
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")
    null_s = F.lit(None).cast("string")
    if isinstance(dt, _EXACT_AS_DOUBLE):
        d, l, s = c.cast("double"), null_l, null_s
    elif isinstance(dt, T.LongType):
        d, l, s = null_d, c, null_s
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        d, l, s = null_d, F.unix_micros(c.cast("timestamp")), null_s
    elif isinstance(dt, T.DateType):
        d, l, s = null_d, F.unix_date(c).cast("long"), null_s
    elif isinstance(dt, T.BooleanType):
        d, l, s = null_d, c.cast("long"), null_s
    elif isinstance(dt, T.BinaryType):
        d, l, s = null_d, null_l, _short_key(F.hex(c))
    else:
        d, l, s = null_d, null_l, _short_key(c.cast("string"))
    nan = F.isnan(c) if isinstance(dt, (T.FloatType, T.DoubleType)) else F.lit(False)
    m = c.cast("double") if is_numeric_type(dt) else null_d
    return F.struct(
        F.lit(index).alias("i"), d.alias("d"), l.alias("l"), s.alias("s"),
        c.isNull().alias("n"), F.coalesce(nan, F.lit(False)).alias("nan"), m.alias("m"),
    )


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column with exact counts, from a single two-stage aggregation.

    Columns: ``column``, ``position`` (1-based among ``columns``), ``type``,
    ``rows``, ``nulls``, ``nans``, ``distinct_with_null`` (NULL and NaN each
    one value), ``distinct_non_null``, ``valid_mean`` (mean of values that
    are neither NULL nor NaN), ``mean`` (mean of non-NULL values; NaN when a
    NaN is present, as ``avg`` gives).
    """
    columns = list(columns if columns is not None else df.columns)
    if not columns:
        raise ValueError("no column to profile")
    fields = {f.name: f.dataType for f in df.schema.fields}
    entries = [_profile_entry(i, F.col(f"`{c}`"), fields[c]) for i, c in enumerate(columns)]
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    per_value = pairs.groupBy("i", "d", "l", "s", "n", "nan", "m").agg(
        F.count(F.lit(1)).alias("cnt"))
    valid = ~F.col("n") & ~F.col("nan")
    per_column = per_value.groupBy("i").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(F.col("n"), F.col("cnt")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("nan"), F.col("cnt")).otherwise(0)).alias("nans"),
        F.count(F.lit(1)).alias("distinct_with_null"),
        F.count_if(~F.col("n")).alias("distinct_non_null"),
        F.sum(F.when(valid, F.col("m") * F.col("cnt"))).alias("valid_sum"),
        F.sum(F.when(valid, F.col("cnt"))).alias("valid_rows"),
    )
    names = F.array(*[F.lit(c) for c in columns])
    types = F.array(*[F.lit(fields[c].simpleString()) for c in columns])
    valid_mean = F.try_divide(F.col("valid_sum"), F.col("valid_rows"))
    return per_column.select(
        F.element_at(names, F.col("i") + 1).alias("column"),
        (F.col("i") + 1).cast("int").alias("position"),
        F.element_at(types, F.col("i") + 1).alias("type"),
        F.col("rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.col("nans").cast("long").alias("nans"),
        F.col("distinct_with_null").cast("long").alias("distinct_with_null"),
        F.col("distinct_non_null").cast("long").alias("distinct_non_null"),
        valid_mean.alias("valid_mean"),
        F.when(F.col("nans") > 0, F.lit(float("nan"))).otherwise(valid_mean).alias("mean"),
    )


def require_rows(df: DataFrame) -> None:
    """Fail clearly on an empty input instead of dividing by zero later."""
    if df.isEmpty():
        raise ValueError("the input table has no rows")


def missing_ratio(df: DataFrame) -> DataFrame:
    """Per numeric column: rows NULL or NaN, all rows, and their ratio."""
    require_rows(df)
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("the table has no numeric column")
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
        F.struct(F.lit(c).alias("column"), F.count_if(_is_missing(F.col(f"`{c}`"), df.schema[c].dataType)).alias("missing"))
        for c in cols]).alias("columns"))
    return counts.select("rows", F.inline("columns")).select(
        "column", "missing", "rows", (F.col("missing") / F.col("rows")).alias("missing_ratio"))


def unique_ratio(df: DataFrame) -> DataFrame:
    """Per numeric column: exact distinct values (NULL and NaN one value each)."""
    require_rows(df)
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("the table has no numeric column")
    prof = column_profile(df, cols)
    return prof.select(
        "column", F.col("distinct_with_null").alias("distinct"), "rows",
        (F.col("distinct_with_null") / F.col("rows")).alias("unique_ratio"),
    )


def _sketch_input(c: Column, dt: T.DataType) -> Column:
    """A value the sketch accepts, one per distinct value of the column.

    Integers go in as they are; other types as text (``Double.toString`` is
    one-to-one), after mapping every NaN and both zeros to one value each.
    """
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        canonical = (F.when(F.isnan(c), F.lit(float("nan")).cast(dt))
                     .when(c == 0, F.lit(0.0).cast(dt)).otherwise(c))
        return canonical.cast("string")
    return c.cast("string")


def unique_ratio_approx(df: DataFrame, lg_config_k: int = 14, exact_below: int = 200) -> DataFrame:
    """Distinct-value ratio per numeric column from HyperLogLog sketches.

    One scan builds a DataSketches HLL sketch per column (``lg_config_k``
    14: about 0.8% relative standard error, a fixed few KB per column and
    task, merged in a single aggregation) and notes whether NULL occurs;
    NULL adds one value.  Columns whose estimate is at most ``exact_below``
    are then counted exactly in a second, cheap aggregation (few distinct
    values collapse map-side), so small cardinalities are exact.
    """
    require_rows(df)
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("the table has no numeric column")
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        sketch = F.hll_sketch_agg(_sketch_input(col, fields[c]), lg_config_k)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"a{i}"))
        aggs.append(F.max(col.isNull().cast("int")).alias(f"n{i}"))
    sketch = df.agg(*aggs).first()
    rows = int(sketch["__rows"])
    estimates = {c: int(sketch[f"a{i}"] or 0) + int(sketch[f"n{i}"] or 0) for i, c in enumerate(cols)}
    small = [c for c in cols if estimates[c] <= exact_below]
    if small:
        exact = column_profile(df, small).select("column", "distinct_with_null").collect()
        for r in exact:
            estimates[r["column"]] = int(r["distinct_with_null"])
    spark = df.sparkSession
    out = spark.createDataFrame(
        [(c, rows, estimates[c]) for c in cols],
        "column string, rows bigint, distinct bigint",
    )
    return out.withColumn("unique_ratio", F.col("distinct") / F.col("rows"))


def column_stats(df: DataFrame) -> DataFrame:
    """Per column, text included: type, distinct non-NULL values, non-NULL rows."""
    prof = column_profile(df, df.columns)
    return prof.select(
        "column", "type",
        F.col("distinct_non_null").alias("distinct"),
        (F.col("rows") - F.col("nulls")).alias("non_null"),
        "position",
    ).orderBy("position").drop("position")


def column_means(df: DataFrame) -> DataFrame:
    """One row: the mean of each numeric column, ignoring NULL (NaN propagates)."""
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("the table has no numeric column")
    return df.agg(*[F.avg(F.col(f"`{c}`")).cast("double").alias(c) for c in cols])


@dataclass(frozen=True)
class ColumnVerdict:
    column: str
    position: int
    missing_ratio: float
    unique_ratio: float
    passed: bool
    reasons: str


def judge_columns(profile_rows, max_missing: float, min_unique: float) -> list[ColumnVerdict]:
    """Apply the keep rule to collected profile rows (one per column).

    A column is kept when ``missing_ratio < max_missing`` and
    ``unique_ratio >= min_unique``; a column exactly at ``max_missing`` is
    dropped.  Reasons list the failed rules with two-decimal ratios.
    """
    verdicts = []
    for r in sorted(profile_rows, key=lambda r: r["position"]):
        rows = r["rows"]
        mr = (r["nulls"] + r["nans"]) / rows
        ur = r["distinct_with_null"] / rows
        reasons = []
        if not mr < max_missing:
            reasons.append(f"missing_ratio {_half_up(mr)} >= {_half_up(max_missing)}")
        if not ur >= min_unique:
            reasons.append(f"unique_ratio {_half_up(ur)} < {_half_up(min_unique)}")
        verdicts.append(ColumnVerdict(r["column"], r["position"], mr, ur,
                                      not reasons, "; ".join(reasons)))
    return verdicts


def _half_up(x: float) -> str:
    from decimal import ROUND_HALF_UP, Decimal
    return str(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _two_places(x: Column) -> Column:
    return F.format_string("%.2f", x)


def verdict_report(df: DataFrame, max_missing: float = 0.3, min_unique: float = 0.3) -> DataFrame:
    """Per numeric column: ratios, whether it passes, and the failed rules.

    Built lazily from the profile with column expressions, so it runs as one
    distributed job like the profile itself.
    """
    require_rows(df)
    cols = numeric_columns(df)
    if not cols:
        raise ValueError("the table has no numeric column")
    prof = column_profile(df, cols)
    mr = (F.col("nulls") + F.col("nans")) / F.col("rows")
    ur = F.col("distinct_with_null") / F.col("rows")
    miss_fail = ~(mr < F.lit(max_missing))
    uniq_fail = ~(ur >= F.lit(min_unique))
    reasons = F.concat_ws(
        "; ",
        F.when(miss_fail, F.concat(F.lit("missing_ratio "), _two_places(mr), F.lit(" >= "), _two_places(F.lit(max_missing)))),
        F.when(uniq_fail, F.concat(F.lit("unique_ratio "), _two_places(ur), F.lit(" < "), _two_places(F.lit(min_unique)))),
    )
    return prof.select(
        "column", mr.alias("missing_ratio"), ur.alias("unique_ratio"),
        (~miss_fail & ~uniq_fail).alias("passed"), reasons.alias("reasons"),
    )


def quality_filter(df: DataFrame, max_missing: float = 0.3, min_unique: float = 0.3,
                   exclude: tuple[str, ...] = ()) -> list[ColumnVerdict]:
    """Profile the numeric columns and return every column's verdict."""
    require_rows(df)
    cols = numeric_columns(df, exclude)
    if not cols:
        raise ValueError("the table has no numeric column")
    rows = column_profile(df, cols).collect()
    return judge_columns(rows, max_missing, min_unique)


def kept_columns(df: DataFrame, max_missing: float = 0.3, min_unique: float = 0.3,
                 exclude: tuple[str, ...] = ()) -> DataFrame:
    """The usable numeric columns with their 1-based place among numeric columns."""
    verdicts = quality_filter(df, max_missing, min_unique, exclude)
    kept = [(v.column, v.position) for v in verdicts if v.passed]
    if not kept:
        raise ValueError("no numeric column passes the quality rules")
    return df.sparkSession.createDataFrame(kept, "column string, position int")
