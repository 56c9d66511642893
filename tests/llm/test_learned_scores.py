"""Learned scores on labelled documents they have not seen, and what they are built from."""

from __future__ import annotations

import random

import pytest

from granary.llm.quality_classifier import fit_quality, quality_scores
from granary.llm.quality_rules import merged_strata, quality_verdicts
from granary.llm.toxicity import EXACT, MISSPELLED, FuzzyLexicon, score_toxicity, fit_toxicity, text_evidence, toxicity_scores


def _held_out(spark, scores, root, label):
    """Predictions for the held-out documents of each label."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label).dropna()
    rows = scores.filter("held_out").join(labels, "doc_id").select(label, "predicted").collect()
    return {value: [r["predicted"] for r in rows if int(r[label]) == value] for value in (0, 1)}


def test_quality_of_unseen_documents(spark, mid_root):
    found = _held_out(spark, quality_scores(spark, mid_root), mid_root, "quality")
    assert sum(found[1]) >= 0.85 * len(found[1])
    assert sum(found[0]) <= 0.25 * len(found[0])


def test_toxicity_of_unseen_documents(spark, mid_root):
    found = _held_out(spark, toxicity_scores(spark, mid_root), mid_root, "toxic")
    assert sum(found[1]) >= 0.6 * len(found[1])
    assert sum(found[0]) <= 0.02 * len(found[0])


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in score_toxicity(docs, *fit_toxicity(docs, labels)).collect()] == [0.0] * 4
    assert fit_quality(docs, labels.select("doc_id"))("some text") == 0.5


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_matches_equal_brute_force():
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("ab", k=pick.randint(3, 8)))
    terms = {word(): 1.0 for _ in range(6)}
    lexicon = FuzzyLexicon(terms)
    for _ in range(500):
        w = word()
        near = [t for t in terms if _edits(w, t) <= 1 and len(t) >= 5]
        weight, kind = lexicon.match(w)
        assert (weight > 0) == bool(near or w in terms)
        assert not weight or kind == (EXACT if w in terms else MISSPELLED)


def test_quoted_terms_count_less():
    lexicon = FuzzyLexicon({"badword": 2.0})
    plain, quoted = (text_evidence(t, lexicon)[0] for t in ("you are a badword here", 'he wrote "a badword here" once'))
    assert 0 < quoted < plain


@pytest.mark.parametrize("good, groups", [
    ([14, 123, 178, 26], [[0, 1, 2, 3]]), ([300, 300, 10, 300], [[0], [1], [2, 3]]), ([300, 0, 0, 5], [[0, 1, 2, 3]]), ([0, 0], [[0, 1]])])
def test_small_strata_join_their_neighbours(good, groups):
    assert merged_strata(good, 217) == groups


def test_rejections_of_good_documents_stay_bounded(spark, mid_root):
    good = spark.read.parquet(f"{mid_root}/labels.parquet").filter("quality = 1").select("doc_id").distinct()
    rows = quality_verdicts(spark, mid_root).filter("not base_failed").join(good, "doc_id").select("kept").collect()
    assert sum(not r["kept"] for r in rows) <= 0.02 * len(rows)
