"""The product data mart: usable numeric columns, cleaned and mean-filled.

``ProductDataMart`` is an MLlib ``Estimator``: fitting profiles the numeric
candidates once (one distributed job), keeps those with few missing and
enough distinct values, and records their means.  The fitted
``ProductDataMartModel`` is a plain projection, so it can sit first in a
``Pipeline`` and be saved and reloaded with the rest of the model.
"""

from __future__ import annotations

import logging

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.profiling import column_profile, judge_columns, numeric_columns

log = logging.getLogger(__name__)


class _DataMartParams(Params):
    maxMissing = Param(Params._dummy(), "maxMissing",
                       "keep a column only when its missing ratio is below this",
                       typeConverter=TypeConverters.toFloat)
    minUnique = Param(Params._dummy(), "minUnique",
                      "keep a column only when its unique ratio is at least this",
                      typeConverter=TypeConverters.toFloat)
    keyCols = Param(Params._dummy(), "keyCols",
                    "columns carried through and never used as features",
                    typeConverter=TypeConverters.toListString)
    featuresCol = Param(Params._dummy(), "featuresCol",
                        "vector column of the kept values, empty for none",
                        typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(maxMissing=0.3, minUnique=0.3, keyCols=["code"], featuresCol="")


class ProductDataMart(Estimator, _DataMartParams, DefaultParamsReadable, DefaultParamsWritable):
    """Profile numeric candidates and keep the usable ones (see module doc)."""

    @keyword_only
    def __init__(self, *, maxMissing=0.3, minUnique=0.3, keyCols=None, featuresCol=""):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "ProductDataMartModel":
        keys = tuple(self.getOrDefault(self.keyCols))
        candidates = numeric_columns(dataset, keys)
        if not candidates:
            raise ValueError("the table has no numeric column")
        rows = column_profile(dataset, candidates).collect()
        if not rows or rows[0]["rows"] == 0:
            raise ValueError("the input table has no rows")
        verdicts = judge_columns(rows, self.getOrDefault(self.maxMissing),
                                 self.getOrDefault(self.minUnique))
        for v in verdicts:
            log.info("column %s: %s (missing %.4f, unique %.4f) %s", v.column,
                     "kept" if v.passed else "rejected", v.missing_ratio, v.unique_ratio, v.reasons)
        kept = [v.column for v in verdicts if v.passed]
        if not kept:
            raise ValueError("no numeric column passes the quality rules")
        by_name = {r["column"]: r for r in rows}
        means = [float(by_name[c]["valid_mean"]) for c in kept]
        model = ProductDataMartModel(
            candidateCols=candidates, keptCols=kept, means=means,
            keyCols=list(keys), featuresCol=self.getOrDefault(self.featuresCol))
        model.verdicts = verdicts
        return model


class ProductDataMartModel(Model, _DataMartParams, DefaultParamsReadable, DefaultParamsWritable):
    """Keys, then every candidate as double: kept ones NaN-free and mean-filled,
    rejected ones NULL; other columns pass through unchanged.  Optionally adds
    a vector of the kept values."""

    candidateCols = Param(Params._dummy(), "candidateCols", "numeric candidate columns",
                          typeConverter=TypeConverters.toListString)
    keptCols = Param(Params._dummy(), "keptCols", "columns that passed the rules",
                     typeConverter=TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "fill value of each kept column",
                  typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, candidateCols=None, keptCols=None, means=None, keyCols=None,
                 featuresCol=None, maxMissing=None, minUnique=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        self.verdicts = []

    def kept(self) -> list[str]:
        return list(self.getOrDefault(self.keptCols))

    def candidates(self) -> list[str]:
        return list(self.getOrDefault(self.candidateCols))

    def clean_kept(self, dataset: DataFrame) -> DataFrame:
        """Keys and the kept columns only, cleaned: the published view's shape."""
        keys = list(self.getOrDefault(self.keyCols))
        fills = dict(zip(self.kept(), self.getOrDefault(self.means)))
        return dataset.select(*[F.col(k) for k in keys],
                              *[self._clean(c, fills[c]) for c in self.kept()])

    @staticmethod
    def _clean(name: str, mean: float):
        x = F.col(f"`{name}`").cast("double")
        return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(mean)).alias(name)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = list(self.getOrDefault(self.keyCols))
        fills = dict(zip(self.kept(), self.getOrDefault(self.means)))
        cols = [F.col(k) for k in keys]
        for c in self.candidates():
            if c in fills:
                cols.append(self._clean(c, fills[c]))
            else:
                cols.append(F.lit(None).cast("double").alias(c))
        passthrough = [F.col(f"`{c}`") for c in dataset.columns
                       if c not in keys and c not in self.candidates()]
        out = dataset.select(*cols, *passthrough)
        features = self.getOrDefault(self.featuresCol)
        if features:
            from pyspark.ml.feature import VectorAssembler
            out = VectorAssembler(inputCols=self.kept(), outputCol=features).transform(out)
        return out
