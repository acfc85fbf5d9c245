import pytest
from duck_compare import assert_frames_match

from quarry.plans import food


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_cleaning_matches_sql(spark, request, scale):
    d = request.getfixturevalue(scale)
    assert_frames_match(food.food_products_cleaning_job(spark, d), food.FOOD_PRODUCTS_CLEANING_SQL, d)


def test_cleaning_laws(spark, sf01, scratch_dir):
    df = food.food_products_cleaning_job(spark, sf01, out_dir=scratch_dir)
    assert df.filter("code IS NULL").count() == 0
    assert "cities" not in df.columns
    assert spark.read.parquet(f"{scratch_dir}/food_products_clean").count() == df.count()


def test_leaderboard_linear_fit(spark, sf01):
    rows = {r.model: r for r in food.regression_leaderboard_job(spark, sf01).collect()}
    assert set(rows) == {"linear", "forest", "boosting", "boosting_search"}
    assert rows["linear"].r2 >= 0.9


def test_leaderboard_scores_every_model_on_few_rows(spark, sf001):
    rows = food.regression_leaderboard_job(spark, sf001).collect()
    assert {r.model for r in rows} == {"linear", "forest", "boosting", "boosting_search"}
    assert all(r.rmse >= 0 and r.rmsle >= 0 for r in rows)
