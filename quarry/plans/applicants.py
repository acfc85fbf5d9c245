"""Applicant-table statistics and models: imputation, scaling, associations,
peer comparison, splits, k-nearest-neighbour regression and principal
components."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import numeric_columns
from quarry.operators import factorisation
from quarry.operators import metrics as M
from quarry.operators import neighbours as NB
from quarry.operators import prep
from quarry.operators import reduction as R
from quarry.operators import stats
from quarry.operators.neighbour_index import nearest_neighbours
from quarry.operators.cleaning import faceted_filter
from quarry.plans.credit import application_clean
from quarry.session import cut_lineage
from quarry.sources import read_table

IMPUTE_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "OWN_CAR_AGE", "CNT_FAM_MEMBERS", "EXT_SOURCE_1",
                  "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE", "AMT_REQ_CREDIT_BUREAU_YEAR"]
SCALE_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_2"]
POWER_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH"]
KNN_IMPUTE_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_1", "EXT_SOURCE_2",
                      "EXT_SOURCE_3", "DAYS_BIRTH"]
PCA_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
               "DAYS_EMPLOYED", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
KNN_FEATURES = ["AMT_CREDIT", "AMT_GOODS_PRICE", "AMT_INCOME_TOTAL", "DAYS_BIRTH"]
PEER_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_2", "DAYS_BIRTH"]


def _app(spark, data_dir):
    return read_table(spark, data_dir, "application")


def _clean(spark, data_dir):
    return application_clean(_app(spark, data_dir))


def simple_imputation_job(spark, data_dir, strategy: str = "mean"):
    return prep.simple_impute(_app(spark, data_dir), "SK_ID_CURR", IMPUTE_COLUMNS, strategy)


def scaling_round_trip_job(spark, data_dir, method: str = "std"):
    return prep.scale_long(_app(spark, data_dir), "SK_ID_CURR", SCALE_COLUMNS, method)


def yeo_johnson_scaling_job(spark, data_dir):
    return prep.yeo_johnson_long(_app(spark, data_dir), "SK_ID_CURR", POWER_COLUMNS)


def correlation_matrix_job(spark, data_dir, threshold: float = 0.0, squared: bool = True):
    app = _app(spark, data_dir)
    return stats.correlation_matrix(app, numeric_columns(app, exclude=("SK_ID_CURR",)), threshold, squared)


def correlation_pruning_job(spark, data_dir, threshold: float = 0.8):
    app = _app(spark, data_dir)
    pairs = stats.correlation_matrix(app, numeric_columns(app, exclude=("SK_ID_CURR",)), threshold,
                                     squared=False)
    return stats.correlation_pruning(pairs)


def pair_regression_report_job(spark, data_dir):
    return stats.pair_regression_report(_app(spark, data_dir),
                                        ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"],
                                        "NAME_CONTRACT_TYPE")


def eta_squared_anova_job(spark, data_dir):
    return stats.eta_squared_anova(_app(spark, data_dir), "NAME_INCOME_TYPE",
                                   ["AMT_INCOME_TOTAL", "AMT_CREDIT", "EXT_SOURCE_2", "DAYS_BIRTH"])


def chi2_contingency_job(spark, data_dir, correction: bool = True):
    return stats.chi2_contingency(_app(spark, data_dir), "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
                                  correction)


def peer_comparison(df: DataFrame, applicant: int, cols: list[str], peer_facets: dict | None = None,
                    key: str = "SK_ID_CURR") -> DataFrame:
    """Summary statistics of the chosen applicant and of the filtered peers per column."""
    peers = faceted_filter(df, peer_facets or {}).filter(F.col(key) != applicant)
    me = df.filter(F.col(key) == applicant)
    parts = []
    for grp, part in (("selected", me), ("peers", peers)):
        long = part.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]))
            .alias("e")).select("e.column_name", "e.v")
        agg = long.groupBy("column_name").agg(
            F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"), F.percentile("v", 0.25).alias("p25"),
            F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.75).alias("p75"),
            F.max("v").alias("max"))
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        full = names.join(agg, "column_name", "left").select(
            "column_name", F.lit(grp).alias("grp"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "mean", "std", "min", "p25", "p50", "p75", "max")
        parts.append(full)
    return parts[0].unionByName(parts[1])


def applicant_peer_comparison_job(spark, data_dir, applicant: int | None = None, facets: dict | None = None):
    clean = _clean(spark, data_dir)
    if applicant is None:
        applicant = clean.agg(F.min("SK_ID_CURR")).first()[0]
    return peer_comparison(clean, applicant, PEER_COLUMNS, facets)


def stratified_split_job(spark, data_dir, train_size: float = 0.8, validation_size: float = 0.0,
                         seed: int = 0):
    labelled = _app(spark, data_dir).filter(F.col("TARGET").isNotNull())
    return M.stratified_split(labelled, "SK_ID_CURR", "TARGET", train_size, validation_size, seed)


# --------------------------------------------------------------------------- neighbours

def _knn_rows(spark, data_dir) -> DataFrame:
    cols = ["AMT_ANNUITY"] + KNN_FEATURES
    return _clean(spark, data_dir).select("SK_ID_CURR", *cols).dropna(subset=cols)


def _standardise_on(train: DataFrame, other: DataFrame, cols: list[str]):
    row = train.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()

    def apply(df):
        return df.select("SK_ID_CURR", "AMT_ANNUITY",
                         *[((F.col(c) - row[f"m_{c}"]) / (row[f"s_{c}"] or 1.0)).alias(c) for c in cols])
    return apply(train), apply(other)


def knn_prediction(rows: DataFrame, test_mask, k: int = 10) -> DataFrame:
    train, test = rows.filter(~test_mask), rows.filter(test_mask)
    train, test = _standardise_on(train, test, KNN_FEATURES)
    nb = nearest_neighbours(test, train, "SK_ID_CURR", KNN_FEATURES, k)
    pred = NB.weighted_vote_mean(nb, train, "SK_ID_CURR", "AMT_ANNUITY")
    return pred.select(F.col("q").alias("SK_ID_CURR"), "predicted")


def knn_prediction_job(spark, data_dir, k: int = 10):
    return knn_prediction(_knn_rows(spark, data_dir), F.pmod(F.col("SK_ID_CURR"), F.lit(5)) == 0, k)


def best_knn_k_job(spark, data_dir, k_min: int = 2, k_max: int = 30, repeats: int = 10):
    """Error 100 (1 - R^2) of every k in [k_min, k_max) over ten mod-10 splits.

    One neighbour search per split finds the k_max - 1 nearest rows; running
    sums over the neighbour rank then give the prediction of every k in the
    same pass.
    """
    rows = _knn_rows(spark, data_dir).persist()
    by_rank = Window.partitionBy("q").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)

    def split_errors(r: int) -> list:
        mask = F.pmod(F.col("SK_ID_CURR"), F.lit(repeats)) == r
        train, test = _standardise_on(rows.filter(~mask), rows.filter(mask), KNN_FEATURES)
        nb = nearest_neighbours(test, train, "SK_ID_CURR", KNN_FEATURES, k_max - 1)
        j = nb.join(train.select(F.col("SK_ID_CURR").alias("r"), F.col("AMT_ANNUITY").alias("t")), "r")
        zero = F.col("dist") == 0
        j = j.select("q", "rank",
                     F.sum(F.when(zero, F.col("t")).otherwise(0.0)).over(by_rank).alias("zt"),
                     F.sum(F.when(zero, 1).otherwise(0)).over(by_rank).alias("zn"),
                     F.sum(F.when(~zero, F.col("t") / F.col("dist")).otherwise(0.0)).over(by_rank).alias("wt"),
                     F.sum(F.when(~zero, 1 / F.col("dist")).otherwise(0.0)).over(by_rank).alias("w"))
        pred = j.filter(F.col("rank") >= k_min).select(
            "q", F.col("rank").alias("k"),
            F.when(F.col("zn") > 0, F.col("zt") / F.col("zn")).otherwise(F.col("wt") / F.col("w")).alias("p"))
        truth = test.select(F.col("SK_ID_CURR").alias("q"), F.col("AMT_ANNUITY").alias("y"))
        return pred.join(truth, "q").groupBy("k").agg(
            F.sum(F.pow(F.col("y") - F.col("p"), 2)).alias("sse"),
            (F.var_pop("y") * F.count(F.lit(1))).alias("sst")).collect()

    errors: dict[int, list[float]] = {k: [] for k in range(k_min, k_max)}
    with ThreadPoolExecutor(repeats) as pool:  # a search is several short jobs, so the splits share the cluster
        for row in (row for found in pool.map(split_errors, range(repeats)) for row in found):
            if row["k"] in errors and row["sst"]:
                errors[row["k"]].append(100 * row["sse"] / row["sst"])
    rows.unpersist()
    table = []
    for k, errs in errors.items():
        table.append((k, min(errs) if errs else None, sum(errs) / len(errs) if errs else None))
    valid = [t for t in table if t[1] is not None]
    best = min(valid, key=lambda t: (t[1], t[0]))[0] if valid else None
    return spark.createDataFrame([(k, mn, me, k == best) for k, mn, me in table],
                                 "k int, min_error double, mean_error double, best boolean")


def knn_impute_cells(df: DataFrame, key: str, cols: list[str], k: int = 10) -> DataFrame:
    """(key, column_name, value) for every missing cell, from its k nearest donors."""
    values = cut_lineage(df.select(key, *[F.col(c).cast("double") for c in cols]))

    def fill(c: str) -> DataFrame:
        missing, donors = values.filter(F.col(c).isNull()), values.filter(F.col(c).isNotNull())
        pred = NB.weighted_vote_mean(nearest_neighbours(missing, donors, key, cols, k), donors, key, c)
        return (missing.select(key).join(pred.withColumnRenamed("q", key), key, "left")
                .select(key, F.lit(c).alias("column_name"), F.col("predicted").alias("value")))

    counts = values.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    with ThreadPoolExecutor(len(cols)) as pool:  # a search is several short jobs, so the columns share the cluster
        parts = list(pool.map(fill, [c for c in cols if counts[c]]))
    if not parts:
        return values.select(key, F.lit("").alias("column_name"), F.lit(0.0).alias("value")).limit(0)
    return reduce(DataFrame.unionByName, parts)


def knn_imputation_job(spark, data_dir, k: int = 10):
    return knn_impute_cells(_app(spark, data_dir), "SK_ID_CURR", KNN_IMPUTE_COLUMNS, k)


# --------------------------------------------------------------------------- components

def prepared_for_pca(spark, data_dir, scale: str = "std") -> DataFrame:
    clean = _clean(spark, data_dir).select("SK_ID_CURR", *[F.col(c).cast("double") for c in PCA_COLUMNS])
    cells = knn_impute_cells(clean, "SK_ID_CURR", PCA_COLUMNS, 10)
    wide = cells.groupBy("SK_ID_CURR").pivot("column_name", PCA_COLUMNS).agg(F.first("value"))
    filled = clean.join(wide.select("SK_ID_CURR", *[F.col(c).alias(f"__f_{c}") for c in PCA_COLUMNS]),
                        "SK_ID_CURR", "left").select(
        "SK_ID_CURR", *[F.coalesce(F.col(c), F.col(f"__f_{c}")).alias(c) for c in PCA_COLUMNS])
    filled = cut_lineage(filled)
    if scale == "none":
        return filled
    params = prep.fit_scaler(filled, PCA_COLUMNS, "std" if scale == "std" else "minmax")
    return filled.select("SK_ID_CURR", *[((F.col(c) - params[c][0]) / params[c][1]).alias(c)
                                         for c in PCA_COLUMNS])


def pca_fit(spark, data_dir, n_comp: int = 5, scale: str = "std"):
    prepared = prepared_for_pca(spark, data_dir, scale).persist()
    mean, vals, vecs, _ = R.moment_pca(prepared, PCA_COLUMNS)
    return prepared, mean, vals, vecs[:, :min(n_comp, len(PCA_COLUMNS))]


def pca_projection_job(spark, data_dir, n_comp: int = 5, scale: str = "std"):
    prepared, mean, _, w = pca_fit(spark, data_dir, n_comp, scale)
    names = [f"pc{j + 1}" for j in range(w.shape[1])]
    return prepared.select("SK_ID_CURR", *R.project(prepared, PCA_COLUMNS, w, names, mean))


def pca_components_table(spark: SparkSession, vals, w) -> DataFrame:
    total = float(sum(vals))
    rows = []
    cum = 0.0
    for j in range(w.shape[1]):
        ratio = float(vals[j]) / total
        cum += ratio
        for i, c in enumerate(PCA_COLUMNS):
            rows.append((j + 1, c, float(w[i, j]), float(vals[j]), ratio, cum))
    return spark.createDataFrame(rows, "component int, column_name string, weight double, "
                                       "explained_variance double, explained_ratio double, "
                                       "cumulative_ratio double")


def pca_components_job(spark, data_dir, n_comp: int = 5, scale: str = "std"):
    _, _, vals, w = pca_fit(spark, data_dir, n_comp, scale)
    return pca_components_table(spark, vals, w)


def fixed_component_projection(df: DataFrame, weights: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """comp_j = sum of value x weight over columns, without centring or scaling."""
    w = weights.collect()
    comps = sorted({r["component"] for r in w})
    exprs = []
    for j in comps:
        terms = [F.col(r["column_name"]).cast("double") * float(r["weight"]) for r in w if r["component"] == j]
        exprs.append(sum(terms[1:], terms[0]).alias(f"comp{j}"))
    return df.select(key, *exprs)


def fixed_component_projection_job(spark, data_dir):
    weights = pca_components_job(spark, data_dir)
    return fixed_component_projection(_clean(spark, data_dir), weights)


# --------------------------------------------------------------------------- other reducers

def factor_analysis_fit(cov: np.ndarray, k: int, iterations: int = 500, tol: float = 1e-9):
    """Maximum-likelihood factor analysis of a covariance matrix by EM.

    Returns loadings W (d x k) and noise variances psi (d).
    """
    d = cov.shape[0]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    w = vecs[:, order] * np.sqrt(np.maximum(vals[order], 1e-12))
    psi = np.maximum(np.diag(cov) - (w * w).sum(axis=1), 1e-6)
    for _ in range(iterations):
        inv = np.linalg.inv(w @ w.T + np.diag(psi))
        beta = w.T @ inv
        ezz = np.eye(k) - beta @ w + beta @ cov @ beta.T
        w_new = cov @ beta.T @ np.linalg.inv(ezz)
        psi_new = np.maximum(np.diag(cov - w_new @ beta @ cov), 1e-6)
        delta = max(np.abs(w_new - w).max(), np.abs(psi_new - psi).max())
        w, psi = w_new, psi_new
        if delta < tol:
            break
    for j in range(k):
        if w[np.argmax(np.abs(w[:, j])), j] < 0:
            w[:, j] = -w[:, j]
    return w, psi


def factor_scores(rows: DataFrame, key: str, cols: list[str], mean: np.ndarray, w: np.ndarray, psi: np.ndarray) -> DataFrame:
    """``key``, ``factor`` (from 1) and ``score``: the expected value of each factor given a row."""
    weights = np.linalg.solve(np.eye(w.shape[1]) + (w.T / psi) @ w, w.T / psi).T
    names = [f"f{j}" for j in range(w.shape[1])]
    wide = rows.select(key, *R.project(rows, cols, weights, names, mean))
    return wide.select(key, F.posexplode(F.array(*names)).alias("factor", "score")).withColumn("factor", F.col("factor") + 1)


def factor_analysis_job(spark, data_dir, n_factors: int = 3):
    """Factors of the scaled, imputed columns.

    Rows with a ``column_name`` have its loading and noise variance; rows with
    an applicant have the factor's score for it.
    """
    prepared = cut_lineage(prepared_for_pca(spark, data_dir, "std"))
    mean, vals, vecs, _ = R.moment_pca(prepared, PCA_COLUMNS)
    w, psi = factor_analysis_fit((vecs * vals) @ vecs.T, n_factors)
    loadings = spark.createDataFrame([(j + 1, c, float(w[i, j]), float(psi[i])) for j in range(n_factors) for i, c in enumerate(PCA_COLUMNS)],
                                     "factor int, column_name string, loading double, noise_variance double")
    return loadings.unionByName(factor_scores(prepared, "SK_ID_CURR", PCA_COLUMNS, mean, w, psi), allowMissingColumns=True)


def nmf_factorisation_job(spark, data_dir, n_comp: int = 4, seed: int = 0):
    """Applicants as non-negative mixtures of a few profiles over columns scaled to 0-1.

    ``part`` is ``row`` for an applicant's weight of a component and
    ``profile`` for a column's value in it.  Missing values take their
    column's mean.
    """
    filled = prep.simple_impute(_clean(spark, data_dir), "SK_ID_CURR", PCA_COLUMNS)
    params = prep.fit_scaler(filled, PCA_COLUMNS, "minmax")
    scaled = filled.select("SK_ID_CURR", *[((F.col(c) - params[c][0]) / params[c][1]).alias(c) for c in PCA_COLUMNS]).persist()
    profiles, _ = factorisation.factorise(scaled, PCA_COLUMNS, n_comp, seed=seed)
    table = spark.createDataFrame([("profile", None, c, j + 1, float(profiles[j, i])) for j in range(n_comp) for i, c in enumerate(PCA_COLUMNS)],
                                  "part string, SK_ID_CURR long, column_name string, component int, value double")
    weights = factorisation.row_weights(scaled, "SK_ID_CURR", PCA_COLUMNS, profiles)
    return table.unionByName(weights.select(F.lit("row").alias("part"), "SK_ID_CURR", F.lit(None).cast("string").alias("column_name"),
                                            "component", "value"))


def kernel_pca_landmarks_job(spark, data_dir, gamma: float = 10.0, n_comp: int = 5,
                             n_landmarks: int = 200, seed: int = 0):
    """RBF kernel principal components by the Nystroem method.

    A seeded hash picks a bounded set of landmark rows; each row's kernel
    values against the landmarks are column expressions, mapped through the
    landmark eigenbasis, and the resulting features go through the moment
    PCA.  Only the landmark and feature-covariance matrices reach the driver.
    """
    prepared = prepared_for_pca(spark, data_dir, "std").persist()
    ranked = prepared.withColumn("__h", F.xxhash64(F.lit(seed), F.col("SK_ID_CURR")))
    marks = np.array([[r[c] for c in PCA_COLUMNS] for r in
                      ranked.orderBy("__h", "SK_ID_CURR").limit(n_landmarks).collect()], dtype=float)
    m = len(marks)
    sq = ((marks[:, None, :] - marks[None, :, :]) ** 2).sum(axis=2)
    kmm = np.exp(-gamma * sq)
    vals, vecs = np.linalg.eigh(kmm)
    keep = vals > 1e-10 * vals.max()
    proj = vecs[:, keep] / np.sqrt(vals[keep])
    r = proj.shape[1]
    marks_flat, proj_flat = marks.ravel().tolist(), proj.ravel().tolist()

    def nystroem(batches):
        lm = np.array(marks_flat).reshape(m, len(PCA_COLUMNS))
        pj = np.array(proj_flat).reshape(m, r)
        for pdf in batches:
            x = pdf[PCA_COLUMNS].to_numpy(dtype=float)
            k = np.exp(-gamma * ((x[:, None, :] - lm[None, :, :]) ** 2).sum(axis=2))
            z = k @ pj
            out = pd.DataFrame(z, columns=[f"z{j}" for j in range(r)])
            out.insert(0, "SK_ID_CURR", pdf["SK_ID_CURR"].to_numpy())
            yield out

    schema = "SK_ID_CURR long, " + ", ".join(f"z{j} double" for j in range(r))
    feats = prepared.select("SK_ID_CURR", *PCA_COLUMNS).mapInPandas(nystroem, schema)
    zcols = [f"z{j}" for j in range(proj.shape[1])]
    feats = feats.persist()
    mean, _, w, _ = R.moment_pca(feats, zcols)
    out = feats.select("SK_ID_CURR", *R.project(feats, zcols, w[:, :n_comp],
                                                [f"kpc{j + 1}" for j in range(n_comp)], mean))
    prepared.unpersist()
    return out
