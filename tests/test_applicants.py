import numpy as np
import pandas as pd
import pytest
from duck_compare import duckdb_frame
from pyspark.sql import functions as F
from quarry.plans import applicants as A


def test_simple_imputation_mean_matches_sql(spark, sf01):
    got = A.simple_imputation_job(spark, sf01).toPandas().sort_values("SK_ID_CURR")
    want = duckdb_frame("SELECT SK_ID_CURR, coalesce(AMT_ANNUITY, avg(AMT_ANNUITY) OVER ()) AS a, "
                        "coalesce(EXT_SOURCE_1, avg(EXT_SOURCE_1) OVER ()) AS e FROM application "
                        "ORDER BY SK_ID_CURR", sf01)
    assert np.allclose(got.AMT_ANNUITY.values, want.a.values)
    assert np.allclose(got.EXT_SOURCE_1.values, want.e.values)


@pytest.mark.parametrize("method", ["std", "minmax", "robust"])
def test_scaling_round_trip(spark, sf01, method):
    df = A.scaling_round_trip_job(spark, sf01, method).toPandas()
    app = pd.read_parquet(f"{sf01}/application.parquet")
    for c, part in df.groupby("column_name"):
        orig = app.set_index("SK_ID_CURR").loc[part.SK_ID_CURR, c].to_numpy()
        ok = ~np.isnan(orig)
        assert np.allclose(part.restored.to_numpy()[ok], orig[ok])
        s = part.scaled.dropna()
        if method == "std":
            assert abs(s.mean()) < 1e-9 and abs(s.std(ddof=0) - 1) < 1e-9
        if method == "minmax":
            assert s.min() >= -1e-12 and s.max() <= 1 + 1e-12


def test_yeo_johnson_lambda_is_a_maximum(spark, sf01):
    df = A.yeo_johnson_scaling_job(spark, sf01).toPandas()
    app = pd.read_parquet(f"{sf01}/application.parquet")
    for c, part in df.groupby("column_name"):
        lam = part["lambda"].iloc[0]
        x = app[c].dropna().to_numpy(dtype=float)

        def ll(l):
            pos = x >= 0
            psi = np.empty_like(x)
            psi[pos] = np.log1p(x[pos]) if abs(l) < 1e-12 else ((x[pos] + 1) ** l - 1) / l
            psi[~pos] = -np.log1p(-x[~pos]) if abs(l - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - l) - 1) / (2 - l)
            return -len(x) / 2 * np.log(psi.var()) + (l - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))
        grid = np.linspace(-5, 5, 2001)
        best = max(ll(g) for g in grid if np.isfinite(ll(g)))
        assert ll(lam) >= best - 1e-6 * abs(best)


def test_correlations_match_sql(spark, sf01):
    got = A.correlation_matrix_job(spark, sf01).toPandas().set_index(["x", "y"])
    want = duckdb_frame("SELECT corr(AMT_CREDIT, AMT_GOODS_PRICE) AS r, "
                        "count(*) FILTER (WHERE AMT_CREDIT IS NOT NULL AND AMT_GOODS_PRICE IS NOT NULL) AS n "
                        "FROM application", sf01)
    row = got.loc[("AMT_CREDIT", "AMT_GOODS_PRICE")]
    assert row.r == pytest.approx(want.r[0]) and row.n == want.n[0]
    assert ((got.r >= -1) & (got.r <= 1)).all()


def nearest_means(train, test, ks):
    """Inverse-distance means of AMT_ANNUITY over the k nearest training rows, for each k, by comparing all pairs."""
    mean, std = train[A.KNN_FEATURES].mean(), train[A.KNN_FEATURES].std(ddof=0)
    x, y = (((t[A.KNN_FEATURES] - mean) / std).to_numpy() for t in (train, test))
    target, out = train.AMT_ANNUITY.to_numpy(), []
    for row in y:
        dist = np.sqrt(((x - row) ** 2).sum(axis=1))
        near = np.lexsort((train.SK_ID_CURR, dist))
        means = []
        for k in ks:
            d, t = dist[near[:k]], target[near[:k]]
            means.append(t[d == 0].mean() if d[0] == 0 else (t / d).sum() / (1 / d).sum())
        out.append(means)
    return np.array(out)


def test_knn_prediction_matches_all_pairs(spark, sf01):
    rows = A._knn_rows(spark, sf01).toPandas().astype(float)
    test = rows[rows.SK_ID_CURR % 5 == 0]
    want = nearest_means(rows[rows.SK_ID_CURR % 5 != 0], test, [10])[:, 0]
    found = A.knn_prediction_job(spark, sf01).toPandas().set_index("SK_ID_CURR").predicted
    assert found.index.is_unique and len(found) == len(test)
    assert np.allclose(found.loc[test.SK_ID_CURR], want)


def test_best_k_has_the_smallest_error(spark, sf01):
    rows = A._knn_rows(spark, sf01).toPandas().astype(float)
    errors = []
    for r in range(2):
        test = rows[rows.SK_ID_CURR % 2 == r]
        missed = nearest_means(rows[rows.SK_ID_CURR % 2 != r], test, range(2, 6)) - test.AMT_ANNUITY.to_numpy()[:, None]
        errors.append(100 * (missed ** 2).sum(axis=0) / ((test.AMT_ANNUITY - test.AMT_ANNUITY.mean()) ** 2).sum())
    found = A.best_knn_k_job(spark, sf01, 2, 6, 2).toPandas().set_index("k")
    assert np.allclose(found.loc[range(2, 6)].min_error, np.min(errors, axis=0))
    assert np.allclose(found.loc[range(2, 6)].mean_error, np.mean(errors, axis=0))
    assert found.index[found.best].tolist() == [2 + int(np.argmin(np.min(errors, axis=0)))]


def test_masked_knn_imputation(spark):
    # row 3 misses b; its shared coordinate a is closest to rows 1 and 2
    df = spark.createDataFrame([(1, 1.0, 10.0), (2, 1.1, 20.0), (3, 1.05, None), (4, 9.0, 99.0)],
                               "id long, a double, b double")
    cells = A.knn_impute_cells(df, "id", ["a", "b"], k=2).collect()
    assert len(cells) == 1 and cells[0].value == pytest.approx(15.0)


def test_pca_laws(spark, sf001):
    pcs = A.pca_projection_job(spark, sf001).toPandas()
    x = pcs[[f"pc{i}" for i in range(1, 6)]].to_numpy()
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    cov = np.cov(x, rowvar=False)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-8)
    assert all(np.diff(np.diag(cov)) <= 1e-9)
    comps = A.pca_components_job(spark, sf001).toPandas()
    assert np.allclose(comps.groupby("component").weight.apply(lambda w: (w ** 2).sum()), 1)


def test_stratified_split_counts(spark, sf01):
    split = A.stratified_split_job(spark, sf01, 0.8, 0.1, seed=5).toPandas()
    app = pd.read_parquet(f"{sf01}/application.parquet").dropna(subset=["TARGET"])
    merged = split.merge(app[["SK_ID_CURR", "TARGET"]], on="SK_ID_CURR")
    assert len(merged) == len(app) and split.SK_ID_CURR.is_unique
    for t, part in merged.groupby("TARGET"):
        n = len(part)
        assert (part.role == "train").sum() == round(n * 0.8)
        assert (part.role == "validation").sum() == round(n * 0.1)
    again = A.stratified_split_job(spark, sf01, 0.8, 0.1, seed=5).toPandas()
    assert again.sort_values("SK_ID_CURR").role.tolist() == split.sort_values("SK_ID_CURR").role.tolist()


def test_peer_comparison_selected_row(spark, sf01):
    df = A.applicant_peer_comparison_job(spark, sf01).toPandas()
    sel = df[df.grp == "selected"]
    assert ((sel.n <= 1) & ((sel.n == 0) | (sel["min"] == sel["max"]))).all()


def test_factor_analysis_recovers_planted_loadings():
    rng = np.random.default_rng(0)
    w = np.array([[0.9, 0.0], [0.8, 0.1], [0.0, 0.7], [0.1, 0.9], [0.5, 0.5]])
    psi = np.array([0.1, 0.2, 0.3, 0.1, 0.2])
    cov = w @ w.T + np.diag(psi)
    got_w, got_psi = A.factor_analysis_fit(cov, 2)
    assert np.allclose(got_w @ got_w.T + np.diag(got_psi), cov, atol=1e-4)


def test_kernel_pca_components_uncorrelated(spark, sf001):
    pdf = A.kernel_pca_landmarks_job(spark, sf001, n_landmarks=20).toPandas()
    x = pdf[[f"kpc{i}" for i in range(1, 6)]].to_numpy()
    cov = np.cov(x, rowvar=False)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-8)
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)


def test_factor_scores_follow_planted_factors(spark):
    """Made-up rows with two factors; scores equal the regression of the factors on the rows."""
    rng = np.random.default_rng(3)
    w, psi = np.array([[2.0, 0], [1.5, 0], [0, 1.0], [0, 2.0]]), np.array([0.2, 0.3, 0.1, 0.4])
    z = rng.normal(size=(300, 2))
    x = 5 + z @ w.T + rng.normal(size=(300, 4)) * np.sqrt(psi)
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double, d double")
    found = A.factor_scores(rows, "id", list("abcd"), np.full(4, 5.0), w, psi).toPandas().pivot(index="id", columns="factor", values="score").to_numpy()
    assert np.allclose(found, (x - 5) @ np.linalg.inv(w @ w.T + np.diag(psi)) @ w)
    assert np.corrcoef(found[:, 0], z[:, 0])[0, 1] > 0.95
