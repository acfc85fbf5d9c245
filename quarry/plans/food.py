"""Food-product export cleaning and the energy regression leaderboard."""

from __future__ import annotations

import random
import time

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.cleaning import drop_all_null_columns, keep_most_complete
from quarry.operators.neighbour_index import nearest_neighbours
from quarry.operators.prep import fit_scaler
from quarry.session import cut_lineage, new_result_dir
from quarry.sources import write_parquet

TEXT_COLUMNS = ["code", "creator", "created_t", "last_modified_t", "product_name", "quantity", "brands",
                "categories_tags", "countries_tags", "cities", "allergens", "pnns_groups_1",
                "nutrition_grade_fr"]
NUTRIENTS = ["energy_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
             "fiber_100g", "proteins_100g", "salt_100g", "sodium_100g", "nutrition_score_fr_100g", "ph_100g"]
PRODUCT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
                              + [T.StructField(c, T.DoubleType()) for c in NUTRIENTS])
RANGE_CHECKED = [c for c in NUTRIENTS if c not in ("energy_100g", "nutrition_score_fr_100g")]


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with declared types: codes, dates and tags stay text."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/food_products.parquet")


#: End of the year 9999; later values are no dates.
LAST_SECOND = 253_402_300_799


def epoch_text(c: str):
    t = F.trim(F.col(c))
    seconds = t.try_cast("long")
    return F.when(t.rlike("^[0-9]+$") & (seconds <= LAST_SECOND), F.timestamp_seconds(seconds))


def clean_products(products: DataFrame) -> DataFrame:
    rows = products.filter(F.col("code").isNotNull()).withColumn("created", epoch_text("created_t")) \
        .withColumn("last", epoch_text("last_modified_t"))
    rows = drop_all_null_columns(rows)
    if "ph_100g" in rows.columns:
        rows = rows.withColumn("ph_100g", F.when(F.col("ph_100g") == 0, F.lit(7.0)).otherwise(F.col("ph_100g")))
    keep = F.lit(True)
    for c in RANGE_CHECKED:
        if c in rows.columns:
            keep = keep & (F.col(c).isNull() | F.col(c).between(0, 100))
    return rows.filter(keep)


def food_products_cleaning_job(spark, data_dir, out_dir: str | None = None):
    """The cleaned products, also written to ``out_dir`` (a new folder if not given)."""
    cleaned = cut_lineage(clean_products(read_products(spark, data_dir)))
    write_parquet(cleaned, f"{out_dir or new_result_dir(spark, 'food_products')}/food_products_clean")
    return cleaned


GRADE_FEATURES = ["fat_100g", "saturated_fat_100g", "sugars_100g", "salt_100g", "proteins_100g", "fiber_100g"]


def predict_grades(queries: DataFrame, graded: DataFrame, k: int = 10) -> DataFrame:
    """``code``, ``predicted`` grade and ``vote_share`` of each query, by a vote of the k most similar graded products.

    A vote weighs 1/distance over the standardised nutrients; if any voter is
    at distance 0, only those vote, with equal weight.  Equal totals go to the
    first grade of the alphabet.  Without graded products both are null.
    """
    scale = fit_scaler(graded, GRADE_FEATURES)
    constant = graded.agg(*[(F.min(c) == F.max(c)).alias(c) for c in GRADE_FEATURES]).first()
    known = [c for c in GRADE_FEATURES if constant[c] is False]
    scaled = lambda df: df.select("code", *[((F.col(c) - scale[c][0]) / scale[c][1]).alias(c) for c in known])
    voters = nearest_neighbours(scaled(queries), scaled(graded), "code", known, k).join(
        graded.select(F.col("code").alias("r"), F.col("nutrition_grade_fr").alias("grade")), "r")
    votes = voters.groupBy("q").agg(F.sort_array(F.collect_list(F.struct("rank", "dist", "grade"))).alias("votes"))
    weight = F.when(F.col("votes")[0].dist == 0, F.transform("votes", lambda v: F.when(v.dist == 0, 1.0).otherwise(0.0))).otherwise(
        F.transform("votes", lambda v: F.try_divide(F.lit(1.0), v.dist)))
    total = lambda weights: F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    weighed = votes.select("q", F.zip_with("votes", weight, lambda v, w: F.struct(v.grade.alias("grade"), w.alias("w"))).alias("votes"))
    of_grade = lambda g: total(F.transform(F.filter("votes", lambda v: v.grade == g), lambda v: v.w))
    best = weighed.select(F.col("q").alias("code"), total(F.col("votes.w")).alias("all"), F.array_min(F.transform(
        F.array_distinct("votes.grade"), lambda g: F.struct((-of_grade(g)).alias("w"), g.alias("grade")))).alias("best"))
    return queries.select("code").join(best.select("code", F.col("best.grade").alias("predicted"), (-F.col("best.w") / F.col("all")).alias("vote_share")),
                                       "code", "left")


def missing_grade_prediction_job(spark, data_dir, out_dir: str | None = None):
    """Grades for ungraded products; the error on a held-out fifth of the graded ones is written to ``out_dir``.

    One row per code is used, its most complete, if all six nutrients lie in 0-100.
    """
    valid = F.lit(True)
    for c in GRADE_FEATURES:
        valid = valid & F.col(c).between(0, 100)
    rows = cut_lineage(keep_most_complete(read_products(spark, data_dir), "code").filter(valid).select("code", "nutrition_grade_fr", *GRADE_FEATURES))
    graded = rows.filter(F.col("nutrition_grade_fr").isNotNull())
    held_out = F.pmod(F.xxhash64("code"), F.lit(5)) == 0
    tried = predict_grades(graded.filter(held_out), graded.filter(~held_out)).join(graded.select("code", "nutrition_grade_fr"), "code")
    error = tried.agg((100 * (1 - F.avg((F.col("predicted") == F.col("nutrition_grade_fr")).cast("double")))).alias("error"))
    write_parquet(error, f"{out_dir or new_result_dir(spark, 'missing_grades')}/error")
    return predict_grades(rows.filter(F.col("nutrition_grade_fr").isNull()), graded)


REGRESSION_FEATURES = ["fat_100g", "carbohydrates_100g", "proteins_100g", "sugars_100g"]


def regression_rows(spark, data_dir) -> DataFrame:
    cleaned = clean_products(read_products(spark, data_dir))
    rows = cleaned.filter(F.col("energy_100g").between(0, 3800)).dropna(subset=REGRESSION_FEATURES)
    # the split is a seeded hash of the whole row, so exact repeats land on the same side
    h = F.pmod(F.xxhash64(F.lit(7), *[F.col(c) for c in cleaned.columns]), F.lit(100))
    return rows.withColumn("is_test", h < 20).withColumn("label", F.col("energy_100g"))


def _scores(pred: DataFrame) -> tuple[float, float, float]:
    p = F.greatest(F.col("prediction"), F.lit(0.0))
    row = pred.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
                   F.sqrt(F.avg(F.pow(F.log1p(p) - F.log1p(F.col("label")), 2))).alias("rmsle"),
                   F.sum(F.pow(F.col("prediction") - F.col("label"), 2)).alias("sse"),
                   (F.var_pop("label") * F.count(F.lit(1))).alias("sst")).first()
    r2 = 1 - row["sse"] / row["sst"] if row["sst"] else None
    return row["rmse"], row["rmsle"], r2


def regression_leaderboard_job(spark, data_dir, seed: int = 0):
    rows = regression_rows(spark, data_dir).persist()
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))
    n_train, n_test = train.count(), test.count()
    schema = "model string, rmse double, rmsle double, r2 double, fit_seconds double"
    if n_train == 0 or n_test == 0:
        # nothing to fit or to score: the table still lists every model
        rows.unpersist()
        return spark.createDataFrame([(m, None, None, None, None) for m in
                                      ("linear", "forest", "boosting", "boosting_search")], schema)
    assembler = VectorAssembler(inputCols=REGRESSION_FEATURES, outputCol="features")
    models = {
        "linear": LinearRegression(featuresCol="features", labelCol="label"),
        "forest": RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50, seed=seed),
        "boosting": GBTRegressor(featuresCol="features", labelCol="label", maxIter=50, seed=seed),
    }
    out = []
    for name, est in models.items():
        t0 = time.perf_counter()
        fitted = Pipeline(stages=[assembler, est]).fit(train)
        secs = time.perf_counter() - t0
        out.append((name, *_scores(fitted.transform(test)), secs))
    gbt = GBTRegressor(featuresCol="features", labelCol="log_label", seed=seed)
    rnd = random.Random(seed)
    draws = [(rnd.choice([2, 3, 4, 5]), rnd.choice([10, 20, 40, 60]), rnd.choice([0.05, 0.1, 0.2]))
             for _ in range(10)]
    maps = [{gbt.maxDepth: d, gbt.maxIter: i, gbt.stepSize: s} for d, i, s in draws]
    # mean squared log error is the squared error of log1p-transformed targets
    search = Pipeline(stages=[assembler, gbt])
    t0 = time.perf_counter()
    # equal rows share a fold; with very few rows, some of the five folds have none and are left out
    hashed = F.pmod(F.xxhash64(F.lit(seed), "label", *REGRESSION_FEATURES), F.lit(5))
    folds = sorted(r[0] for r in train.select(hashed).distinct().collect())
    data = train.withColumn("log_label", F.log1p("label")).withColumn(
        "fold", (F.array_position(F.array(*map(F.lit, folds)), hashed) - 1).cast("int"))
    if len(folds) > 1:
        best = CrossValidator(estimator=search, estimatorParamMaps=maps, numFolds=len(folds), foldCol="fold", seed=seed,
                              evaluator=RegressionEvaluator(labelCol="log_label", metricName="mse"), parallelism=8).fit(data)
    else:
        best = search.fit(data, maps[0])
    secs = time.perf_counter() - t0
    pred = best.transform(test).withColumn("prediction", F.expm1("prediction"))
    out.append(("boosting_search", *_scores(pred), secs))
    rows.unpersist()
    return spark.createDataFrame(out, schema)


FOOD_PRODUCTS_CLEANING_SQL = """
WITH r AS (
  SELECT * EXCLUDE (cities),
    CASE WHEN regexp_full_match(trim(created_t), '[0-9]+') THEN to_timestamp(trim(created_t)::BIGINT) END AS created,
    CASE WHEN regexp_full_match(trim(last_modified_t), '[0-9]+') THEN to_timestamp(trim(last_modified_t)::BIGINT) END
      AS last
  FROM food_products WHERE code IS NOT NULL
), p AS (SELECT * REPLACE (CASE WHEN ph_100g = 0 THEN 7.0 ELSE ph_100g END AS ph_100g) FROM r)
SELECT * FROM p WHERE
  (fat_100g IS NULL OR fat_100g BETWEEN 0 AND 100) AND
  (saturated_fat_100g IS NULL OR saturated_fat_100g BETWEEN 0 AND 100) AND
  (carbohydrates_100g IS NULL OR carbohydrates_100g BETWEEN 0 AND 100) AND
  (sugars_100g IS NULL OR sugars_100g BETWEEN 0 AND 100) AND
  (fiber_100g IS NULL OR fiber_100g BETWEEN 0 AND 100) AND
  (proteins_100g IS NULL OR proteins_100g BETWEEN 0 AND 100) AND
  (salt_100g IS NULL OR salt_100g BETWEEN 0 AND 100) AND
  (sodium_100g IS NULL OR sodium_100g BETWEEN 0 AND 100) AND
  (ph_100g IS NULL OR ph_100g BETWEEN 0 AND 100)
"""
