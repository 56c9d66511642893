"""Tokenising, counting and CSV round trips of words."""

from __future__ import annotations

from granary.operators import text as T
from granary.plans.text import run_word_count
from granary.sinks.files import read_csv_text


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_tokens_keep_empty_pieces(spark):
    df = _lines(spark, ["a  b ", "", "tab\there", "Text text, text."])
    toks = [(r["line_id"], r["position"], r["word"]) for r in
            T.tokenize_on_space(df).orderBy("line_id", "position").collect()]
    assert toks[:4] == [(0, 1, "a"), (0, 2, ""), (0, 3, "b"), (0, 4, "")]
    assert (1, 1, "") in toks and (2, 1, "tab\there") in toks
    for lid, value in enumerate(["a  b ", "", "tab\there", "Text text, text."]):
        assert " ".join(w for i, p, w in toks if i == lid) == value


def test_counts_are_exact_code_points(spark):
    # The same word composed and decomposed, and case and punctuation variants.
    df = _lines(spark, ["café café Votu votu votu, votu"])
    counts = {r["word"]: r["count"] for r in T.word_count(df).collect()}
    assert counts == {"café": 1, "café": 1, "Votu": 1, "votu": 2, "votu,": 1}


def test_top_words_order_and_ties(spark):
    df = _lines(spark, ["b a c b a d"])
    top = [(r["rank"], r["word"], r["count"]) for r in T.top_words(T.word_count(df), 3).collect()]
    assert top == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_csv_round_trip_of_awkward_words(spark, tmp_path):
    # Made up for the test: words with commas, quotes, tabs, spaces and the empty word.
    df = _lines(spark, ['x,y "q" \ttab  lead\\ "a\\"b"'])
    out = str(tmp_path / "counts")
    spark.createDataFrame([("stale", "9")], "word string, count string").write.csv(out)
    run_word_count(df, out)
    back = {(r["word"] or ""): r["count"] for r in read_csv_text(spark, out).collect()}
    want = {r["word"]: str(r["count"]) for r in T.word_count(df).collect()}
    assert back == want and "stale" not in back


def test_split_laws_hold_for_arbitrary_lines(spark):
    from collections import Counter

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([" ", "  ", "\t", "a", "B", ",", ".", "é", "é", "語", "x y"])
    lines_strategy = st.lists(st.lists(alphabet, max_size=12).map("".join), min_size=1, max_size=8)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines_strategy)
    def check(values):
        df = _lines(spark, values)
        toks = T.tokenize_on_space(df).collect()
        for lid, value in enumerate(values):
            words = [r["word"] for r in sorted((t for t in toks if t["line_id"] == lid),
                                               key=lambda r: r["position"])]
            assert " ".join(words) == value
        counts = {r["word"]: r["count"] for r in T.word_count(df).collect()}
        want = Counter(w for v in values for w in v.split(" "))
        assert counts == dict(want)

    check()
