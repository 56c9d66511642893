"""Cluster counts, cluster profiles, new products and record checks; small tables are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from granary.operators.cluster_scores import score_clusterings


def pairwise_silhouette(points, own):
    """By its definition, from all pairs of rows."""
    total = 0.0
    for i, x in enumerate(points):
        gaps = {}
        for j, y in enumerate(points):
            if i != j:
                gaps.setdefault(own[j], []).append(math.dist(x, y) ** 2)
        if own[i] in gaps and len(gaps) > 1:
            a = np.mean(gaps.pop(own[i]))
            b = min(map(np.mean, gaps.values()))
            total += (b - a) / max(a, b) if max(a, b) else 0.0
    return total / len(points)


def test_scores_equal_the_pairwise_definition(spark):
    pick = random.Random(8)
    points = [[pick.gauss(3 * (i % 3), 1), pick.gauss(0, 1)] for i in range(90)] + [[50.0, 50.0]]
    centres = {3: np.array([[0.0, 0.0], [3.0, 0.0], [50.0, 49.0]]), 4: np.array([[0, 0], [3, 0], [6, 0], [900, 900.0]]),
               1: np.array([[1.0, 1.0]])}
    scores = score_clusterings(spark.createDataFrame([(p,) for p in points], "features array<double>").repartition(4), centres)
    for k, middle in centres.items():
        near = ((np.array(points)[:, None] - middle) ** 2).sum(2)
        assert scores[k].silhouette == pytest.approx(pairwise_silhouette(points, near.argmin(1).tolist()))
        assert scores[k].cost == pytest.approx(near.min(1).sum())
        assert scores[k].clusters == len(set(near.argmin(1)))
