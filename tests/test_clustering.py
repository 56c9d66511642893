"""K-means laws on the products table and on separated blobs; model reload."""

from __future__ import annotations

import numpy as np

from granary.operators.kmeans import assign_nearest
from granary.plans import products as P


def test_clustering_laws(spark, small_root):
    df = P.products(spark, small_root)
    model = P.fit_clustering(df)
    out = P.apply_clustering(model, df).collect()
    assert len(out) == df.count()
    assert {r["prediction"] for r in out} <= set(float(i) for i in range(11))
    kept = P.mart_of(model).kept()
    assert kept == [r["column"] for r in
                    P.profiling.kept_columns(df, P.JOB_MAX_MISSING, P.JOB_MIN_UNIQUE, ("code",)).collect()]
    x = np.array([[r[c] for c in kept] for r in out])
    ids = np.array([int(r["prediction"]) for r in out])
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) == 0, 1, x.std(axis=0, ddof=1))
    centres = {c: z[ids == c].mean(axis=0) for c in set(ids)}
    d = np.stack([((z - centres[c]) ** 2).sum(axis=1) for c in sorted(centres)], axis=1)
    nearest = np.array(sorted(centres))[d.argmin(axis=1)]
    assert (nearest == ids).mean() >= 0.99
    total = sum(((z[ids == c] - centres[c]) ** 2).sum() for c in centres)
    assert total < ((z - z.mean(axis=0)) ** 2).sum()


def test_blobs_are_recovered(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i, centre in enumerate([(0, 0), (20, 0), (0, 20)]):
        for j in range(60):
            p = rng.normal(centre, 0.5)
            rows.append((f"{i}-{j}", float(p[0]), float(p[1])))
    df = spark.createDataFrame(rows, "code string, a double, b double")
    model = P.fit_clustering(df, min_unique=0.0, k=3)
    got = P.apply_clustering(model, df).collect()
    groups = {}
    for r in got:
        groups.setdefault(r["code"].split("-")[0], set()).add(r["prediction"])
    assert all(len(v) == 1 for v in groups.values()) and len(set().union(*groups.values())) == 3


def test_round_trip_predictions_equal(spark, small_root, tmp_path):
    rows = P.clustering_model_round_trip(P.products(spark, small_root), str(tmp_path / "m")).collect()
    assert rows and all(r["before"] == r["after"] for r in rows)


def test_assign_nearest_ties_to_smaller_id(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 2.0), ("c", None)], "code string, x double")
    got = {r["code"]: r["cluster"] for r in
           assign_nearest(df, ["x"], [(1, [1.0]), (0, [-1.0]), (2, [3.0])]).collect()}
    assert got["a"] == 0 and got["b"] == 1


def test_clustering_on_latest_versions_counts_each_code_once(spark, small_root):
    rows = P.clustering_on_latest_versions(spark, small_root).collect()
    codes = P.products(spark, small_root).select("code").distinct().count()
    assert sum(r["rows"] for r in rows) == codes and len(rows) <= 11
    assert len({r["kept"] for r in rows}) == 1


def test_duplicate_report_matches_python(spark, mid_root):
    import math

    df = P.products(spark, mid_root)
    measures = P.profiling.numeric_columns(df, ("code",))
    rows = df.collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["code"], []).append(r)

    def key(r):
        return tuple((0, 0) if r[c] is None else (1, r[c]) if not (isinstance(r[c], float) and math.isnan(r[c]))
                     else (2, 0) for c in ["last_modified_t"] + measures)

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return a == b

    want = {}
    for code, recs in groups.items():
        if len(recs) > 1:
            old, new = min(recs, key=key), max(recs, key=key)
            want[code] = (len(recs), ",".join(c for c in measures if not same(old[c], new[c])))
    got = {r["code"]: (r["records"], r["changed"]) for r in P.duplicate_product_report(spark, mid_root).collect()}
    assert got == want and want


def test_file_clustering_uses_nutrients_with_junk(spark, tmp_path):
    # Made-up export with junk in a nutrient field.
    lines = ["code\tcreated_t\tfat_100g\tsalt_100g"]
    lines += [f"{i:04d}\t{1_700_000_000 + i}\t{'junk' if i == 5 else i % 17 + 0.5}\t{i % 13}" for i in range(60)]
    (tmp_path / "export.tsv").write_text("\n".join(lines) + "\n")
    found = P.run_file_clustering(spark, str(tmp_path / "export.tsv"), str(tmp_path / "out"), str(tmp_path / "model"))
    assert found.columns == ["code", "prediction", "fat_100g", "salt_100g"] and found.count() == 60
