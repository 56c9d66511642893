"""Rule-based quality filter whose cutoffs carry a statistical guarantee.

Labelled good documents show how many a cutoff would reject by mistake.  A
cutoff is used only where an exact binomial bound keeps that share below the
permitted risk, for all rules together and in every length stratum at once.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil, exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.columns import pinned
from granary.session import fresh_path

SYMBOLS = "#*$%&|<>"
# First word count of each length stratum.
STRATA = (0, 50, 200, 1000)
RULES = ("symbol_share", "dup_line_share", "repeat_share", "word_length_gap")
# Cutoffs are multiples of 1 / LEVELS, tried from the most lenient down.
LEVELS = 50
# Each rule's cutoff at every step of strictness, strictest first.  Ordinary text has next to no
# symbols and word lengths close to the mean, so these two tighten faster; the last step rejects nothing.
PATH = {"symbol_share": [max(0, 2 * step - LEVELS) for step in range(LEVELS)] + [LEVELS],
        "dup_line_share": list(range(LEVELS + 1)),
        "repeat_share": list(range(LEVELS + 1)),
        "word_length_gap": [ceil(step / 3) for step in range(LEVELS)] + [LEVELS]}
WINDOW = 5


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur at least twice, by sorting window hashes."""
    def covered(w: Column) -> Column:
        last = F.size(w) - WINDOW
        windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]).alias("h"), i.alias("at")))

        def starts(s: Column) -> Column:
            same = lambda x, i: x["h"] == F.get(s, i)["h"]
            marked = F.transform(s, lambda x, i: F.when(
                F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)),
                x["at"]))
            return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return F.when(last < 1, F.lit(0).cast("long")).otherwise(
            pinned(pinned(F.sort_array(windows), starts), total))
    return pinned(words, covered)


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the word, symbol, repeated-line and repeated-word counts of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    blank = " \t\n\x0b\f\r"
    return docs.select(
        "doc_id",
        pinned(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, blank, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        pinned(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        F.size(lines).alias("n_lines"),
    ).select("doc_id", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "n_lines")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _rule_values() -> dict[str, Column]:
    """Each rule's value, 0 (unsuspicious) to 1."""
    gap = F.abs(_share("word_chars", "n_words") - F.lit(6.0)) / F.lit(20.0)
    return {"symbol_share": _share("n_symbols", "word_chars"),
            "dup_line_share": _share("n_dup_lines", "n_lines"),
            "repeat_share": _share("n_repeat_words", "n_words"),
            "word_length_gap": F.least(F.lit(1.0), gap)}


def _stratum() -> Column:
    return sum((F.col("n_words") >= first).cast("int") for first in STRATA[1:])


def risk_bound(rejected: int, total: int, delta: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a rejection rate, at confidence 1 - ``delta``."""
    if rejected >= total:
        return 1.0

    def at_most(p: float) -> float:
        return sum(exp(lgamma(total + 1) - lgamma(k + 1) - lgamma(total - k + 1)
                       + k * log(p) + (total - k) * log1p(-p)) for k in range(rejected + 1))

    low, high = rejected / total, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        if middle <= 0 or at_most(middle) > delta:
            low = middle
        else:
            high = middle
    return high


def merged_strata(good: list[int], needed: int) -> list[list[int]]:
    """Neighbouring strata joined until each group has ``needed`` good documents, if there are as many."""
    groups, current = [], []
    for stratum in range(len(good)):
        current.append(stratum)
        if sum(good[s] for s in current) >= needed:
            groups.append(current)
            current = []
    return [*groups[:-1], [*groups[-1], *current]] if groups else [current]


def fit_cutoffs(measures: DataFrame, good: DataFrame, risk: float = 0.02,
                delta: float = 0.05) -> dict[tuple[int, str], float]:
    """The strictest safe cutoff per (stratum, rule); empty without enough good documents.

    ``good`` holds the ``doc_id`` of documents known to be good.  All rules of
    a stratum tighten together along ``PATH`` and testing stops at the first
    failure, so neither rules nor steps need a correction; only ``delta`` is
    divided, among strata.  A stratum needs 217 good documents by default; one
    with fewer is joined with its neighbour, and the bound holds for both together.
    Only one count per stratum and step is collected.
    """
    passed_at = [F.element_at(F.array(*[F.lit(bisect_left(PATH[name], level)) for level in range(LEVELS + 1)]),
                              F.ceil(value * LEVELS).cast("int") + 1)
                 for name, value in _rule_values().items()]
    counts = (measures.join(good.select("doc_id").distinct(), "doc_id", "left_semi")
              .groupBy(_stratum().alias("stratum"), F.greatest(*passed_at).alias("step")).count().collect())
    each = delta / len(STRATA)
    totals = [sum(r["count"] for r in counts if r["stratum"] == stratum) for stratum in range(len(STRATA))]
    cutoffs = {}
    for group in merged_strata(totals, ceil(log(each) / log1p(-risk))):
        total = sum(totals[stratum] for stratum in group)
        for step in range(LEVELS, -1, -1):
            rejected = sum(r["count"] for r in counts if r["stratum"] in group and r["step"] > step)
            if not total or risk_bound(rejected, total, each) > risk:
                break
            cutoffs.update({(stratum, rule): PATH[rule][step] / LEVELS for stratum in group for rule in RULES})
    return cutoffs


def apply_rules(measures: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """Add ``base_failed`` and ``kept``: past the fixed rules and every fitted cutoff."""
    values, rejected = _rule_values(), F.lit(False)
    for (stratum, rule), cutoff in cutoffs.items():
        rejected = rejected | ((_stratum() == stratum) & (F.ceil(values[rule] * LEVELS) > round(cutoff * LEVELS)))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures.withColumn("base_failed", base).withColumn("kept", ~base & ~rejected).drop("n_lines")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and verdict of every document, with cutoffs fitted on the labelled ones.

    NULL and blank texts have no words and fail.  Rows repeat as in the input.
    """
    path = fresh_path(spark, "text_measures")
    text_measures(spark.read.parquet(f"{root}/documents.parquet")).write.parquet(path)
    measures = spark.read.parquet(path)
    good = spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1")
    return apply_rules(measures, fit_cutoffs(measures, good))
