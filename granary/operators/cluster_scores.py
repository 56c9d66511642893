"""Cost and silhouette of many clusterings of the same vectors, in two passes over them.

The mean squared distance of a row to a cluster follows from the cluster's
size, sum and sum of squares.  So the first pass gathers those for every
clustering at once, and the second compares each row with them; rows are never
compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ClusterScore:
    clusters: int
    cost: float
    silhouette: float


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    out = np.zeros((len(x), len(centres)))
    for axis in range(x.shape[1]):
        out += (x[:, axis, None] - centres[None, :, axis]) ** 2
    return out


def _totals(vectors: DataFrame, column: str, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``measure``'s ``size`` numbers; one partial sum leaves each task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "part"])

    sums = np.zeros(size)
    for row in vectors.select(column).mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("s")).collect():
        sums[row["place"]] = row["s"]
    return sums


def score_clusterings(vectors: DataFrame, centres: dict[int, np.ndarray], column: str = "features") -> dict[int, ClusterScore]:
    """The score of each clustering of the array column, every row in the cluster of its nearest centre.

    ``cost`` is the sum of squared distances to the centres.  ``silhouette`` is
    the mean of ``(b - a) / max(a, b)`` over all rows, with ``a`` a row's mean
    squared distance to the others of its cluster and ``b`` the smallest mean
    to another cluster; rows alone in their cluster, without another cluster
    or with ``a = b = 0`` count as 0.
    """
    keys = sorted(centres)
    width = len(next(iter(centres.values()))[0])
    ends = np.cumsum([0] + [len(centres[k]) * (width + 3) for k in keys])

    def shapes(x: np.ndarray) -> np.ndarray:
        parts = []
        for k in keys:
            near = _squares(x, centres[k])
            own = near.argmin(1)
            member = np.eye(len(centres[k]))[own]
            parts.append(np.column_stack([member.sum(0), member.T @ x, member.T @ (x * x).sum(1),
                                          member.T @ near[np.arange(len(x)), own]]).ravel())
        return np.concatenate(parts)

    flat = _totals(vectors, column, int(ends[-1]), shapes)
    sums = {k: flat[a:b].reshape(-1, width + 3) for k, a, b in zip(keys, ends, ends[1:])}
    with np.errstate(invalid="ignore", divide="ignore"):
        # A mean squared distance is the one to the cluster's mean plus the cluster's own spread.
        means = {k: s[:, 1:-2] / s[:, :1] for k, s in sums.items()}
        spread = {k: np.maximum(s[:, -2] / s[:, 0] - (means[k] ** 2).sum(1), 0) for k, s in sums.items()}

    def widths(x: np.ndarray) -> np.ndarray:
        totals = []
        for k in keys:
            size, rows = sums[k][:, 0], np.arange(len(x))
            own = _squares(x, centres[k]).argmin(1)
            away = _squares(x, means[k]) + spread[k]
            with np.errstate(invalid="ignore", divide="ignore"):
                a = away[rows, own] * size[own] / (size[own] - 1)
                away[rows, own] = np.inf
                b = np.where(size > 0, away, np.inf).min(1)
                value = np.where((size[own] > 1) & np.isfinite(b) & (np.maximum(a, b) > 0), (b - a) / np.maximum(a, b), 0.0)
            totals.append(value.sum())
        return np.array(totals)

    silhouettes = _totals(vectors, column, len(keys), widths)
    return {k: ClusterScore(int((sums[k][:, 0] > 0).sum()), float(sums[k][:, -1].sum()),
                            float(total / max(sums[k][:, 0].sum(), 1))) for k, total in zip(keys, silhouettes)}
