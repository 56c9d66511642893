"""Estimates of missing numbers from the other numbers of the same row.

The columns follow one multivariate t distribution, whose heavy tails give
wildly wrong entries little weight.  It is fitted to rows with gaps by
expectation maximisation: every round is one pass over the rows that returns a
few sums.  An estimate is the expected value of a column, given whichever other
columns the row states.

Rows are dealt into two halves by key.  Each half is estimated by the
distribution of the other one, so no row's key takes part in its own estimate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 15
# Degrees of freedom: the smaller, the less an outlier counts.
TAIL = 3.0
# Added to each variance (in squared typical spreads), so that equal columns can be told apart.
RIDGE = 1e-6


@dataclass
class Spread:
    """Location and shape of one half's rows, in units of ``scale`` around ``middle``."""
    middle: np.ndarray
    scale: np.ndarray
    centre: np.ndarray
    shape: np.ndarray

    def standard(self, values: np.ndarray) -> np.ndarray:
        """``values`` in these units; what this half never states is missing."""
        return (values - self.middle) / self.scale


def _patterns(known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each combination of known columns and the places of its rows."""
    codes = known @ (1 << np.arange(known.shape[1]))
    for code in np.unique(codes):
        at = np.flatnonzero(codes == code)
        yield known[at[0]], at


def moment_sums(values: np.ndarray, spread: Spread) -> np.ndarray:
    """What a round needs of some rows: row count, weights, weighted deviations and their products."""
    width = values.shape[1]
    rows, weights, first, second = 0, 0.0, np.zeros(width), np.zeros((width, width))
    z = spread.standard(values)
    for known, at in _patterns(np.isfinite(z)):
        if not known.any():
            continue
        seen = z[np.ix_(at, known)] - spread.centre[known]
        pull = np.linalg.solve(spread.shape[np.ix_(known, known)], spread.shape[known])
        whole = seen @ pull
        whole[:, known] = seen
        distance = (seen @ np.linalg.inv(spread.shape[np.ix_(known, known)]) * seen).sum(axis=1)
        weight = (TAIL + known.sum()) / (TAIL + np.maximum(distance, 0))
        rows, weights = rows + len(at), weights + weight.sum()
        first += weight @ whole
        second += (whole * weight[:, None]).T @ whole
        gaps = np.ix_(~known, ~known)
        second[gaps] += len(at) * (spread.shape - spread.shape[:, known] @ pull)[gaps]
    return np.concatenate([[rows, weights], first, second.ravel()])


def conditional_means(values: np.ndarray, spread: Spread) -> np.ndarray:
    """Each column's expected value given the row's other columns; NaN where the half never states it."""
    z = spread.standard(values)
    out = np.empty_like(z)
    for known, at in _patterns(np.isfinite(z)):
        for column in range(z.shape[1]):
            others = known.copy()
            others[column] = False
            pull = np.linalg.solve(spread.shape[np.ix_(others, others)], spread.shape[others, column])
            out[at, column] = spread.centre[column] + (z[np.ix_(at, others)] - spread.centre[others]) @ pull
    return out * spread.scale + spread.middle


def row_half(key: Column) -> Column:
    """0 or 1, the same for all rows of one key."""
    return F.pmod(F.xxhash64(key), F.lit(2)).cast("int")


def _finite(column: str) -> Column:
    x = F.col(f"`{column}`").cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def fit_spreads(df: DataFrame, columns: list[str], half: str, rounds: int = ROUNDS) -> dict[int, Spread]:
    """The distribution of ``columns`` in each half; only sums reach the driver."""
    quarters = df.groupBy(half).agg(*[F.percentile_approx(_finite(c), [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
                                      for i, c in enumerate(columns)]).collect()
    spreads, width = {}, len(columns)
    for row in quarters:
        q = np.array([row[f"q{i}"] or [np.nan] * 3 for i in range(width)], dtype=float)
        gap = q[:, 2] - q[:, 0]
        spreads[row[half]] = Spread(q[:, 1], np.where(gap == 0, 1.0, gap), np.zeros(width), np.eye(width))
    narrow = df.select(half, *[_finite(c).alias(f"c{i}") for i, c in enumerate(columns)])
    for _ in range(rounds):
        current = dict(spreads)

        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {side: 0.0 for side in current}
            for batch in batches:
                sides = batch.column(0).to_numpy()
                values = np.column_stack([batch.column(i + 1).to_numpy(zero_copy_only=False) for i in range(width)])
                for side in np.unique(sides).tolist():
                    totals[side] = totals[side] + moment_sums(values[sides == side].astype(float), current[side])
            for side, total in totals.items():
                if np.ndim(total):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([side] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()), pa.array(total)],
                        ["side", "at", "value"])

        found = narrow.mapInArrow(sums, "side int, at int, value double").groupBy("side", "at").agg(F.sum("value").alias("value"))
        totals = {side: np.zeros(2 + width + width * width) for side in spreads}
        for row in found.collect():
            totals[row["side"]][row["at"]] = row["value"]
        for side, total in totals.items():
            rows, weights = total[:2]
            if rows:
                old, move = spreads[side], total[2: 2 + width] / weights
                second = total[2 + width:].reshape(width, width) - weights * np.outer(move, move)
                spreads[side] = Spread(old.middle, old.scale, old.centre + move,
                                       (second + second.T) / (2 * rows) + RIDGE * np.eye(width))
    return spreads


def estimate_columns(df: DataFrame, columns: list[str], key: str, out_col: str = "estimates") -> DataFrame:
    """Add an array with an estimate of each column, known or not, learnt from rows with other keys.

    NaN and infinite values count as missing, and NULL keys as one key.  Estimates
    are at least 0.  One is NULL only if no other key states the column.
    """
    own = F.coalesce(F.concat(F.lit("="), F.col(f"`{key}`").cast("string")), F.lit(""))
    keyed = df.withColumn("__key", own).withColumn("__half", row_half(F.col("__key")))
    spreads = fit_spreads(keyed, columns, "__half")
    # For tables of a few keys, which may all lie in one half: the stated values of two keys.
    ends = keyed.agg(*[end(F.when(_finite(c).isNotNull(), F.struct(F.col("__key").alias("key"), _finite(c).alias("value")))).alias(f"{name}{i}")
                       for i, c in enumerate(columns) for name, end in (("first", F.min), ("last", F.max))]).first()

    @F.pandas_udf("array<double>")
    def estimates(half: pd.Series, *values: pd.Series) -> pd.Series:
        table = np.column_stack([v.to_numpy(dtype=float) for v in values])
        out = np.full(table.shape, np.nan)
        for side in (0, 1):
            at = (half == side).to_numpy()
            if at.any() and 1 - side in spreads:
                out[at] = conditional_means(table[at], spreads[1 - side])
        return pd.Series(list(out))

    def other_key(i: int) -> Column:
        value = F.lit(None).cast("double")
        for end in (ends[f"last{i}"], ends[f"first{i}"]):
            if end is not None:
                value = F.when(F.col("__key") != end["key"], F.lit(end["value"])).otherwise(value)
        return value

    learnt = keyed.withColumn("__learnt", estimates("__half", *[_finite(c) for c in columns]))
    best = [F.greatest(F.coalesce(F.nanvl(F.get("__learnt", F.lit(i)), F.lit(None).cast("double")), other_key(i)), F.lit(0.0))
            for i in range(len(columns))]
    # greatest() skips NULL, so an estimate that nothing supports is put back.
    supported = [F.get("__learnt", F.lit(i)).isNotNull() & ~F.isnan(F.get("__learnt", F.lit(i))) | other_key(i).isNotNull()
                 for i in range(len(columns))]
    return learnt.withColumn(out_col, F.array(*[F.when(s, b) for s, b in zip(supported, best)])).drop("__key", "__half", "__learnt")
