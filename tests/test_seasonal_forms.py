import math

import numpy as np
import pytest

from quarry.operators import seasonal_forms as SF
from quarry.plans import series

HOURS = np.arange(240)


def likelihood(y, power):
    z = (y ** power - 1) / power if power else np.log(y)
    return (power - 1) * np.log(y).sum() - len(y) / 2 * np.log(z.var())


@pytest.mark.parametrize("shape", [lambda x: np.exp(x), lambda x: (x + 5) ** 2, lambda x: x + 5, lambda x: np.sqrt(x + 5)])
def test_power_maximises_the_likelihood(shape):
    y = shape(np.random.default_rng(1).normal(size=300))
    fine = np.arange(-5000, 5001) / 1000
    best = fine[np.argmax([likelihood(y, p) for p in fine])]
    assert SF.box_cox_lambda(y) == pytest.approx(best, abs=0.001)


@pytest.mark.parametrize("power", [-2.0, 0.0, 0.3, 3.0])
def test_transform_round_trip(power):
    y = np.array([0.2, 1.0, 7.5])
    assert SF.undo_box_cox(SF.box_cox(y, power), power) == pytest.approx(y)
    assert not power or math.isnan(SF.undo_box_cox(np.array([-2 / power]), power)[0])


def test_steady_growth_goes_on():
    """It is a product, and a sum for its logarithm; the start of the recursion fades out."""
    growth = 1.01 ** np.arange(120)
    ahead = 1.01 ** np.arange(120, 144)
    assert SF.smoothed_forecast(growth, "mul", "mul", 24, period=1) == pytest.approx(ahead, rel=0.02)
    assert np.exp(SF.smoothed_forecast(np.log(growth), "add", "add", 24, period=1)) == pytest.approx(ahead, rel=0.02)


def test_short_flat_and_negative_series_have_no_error():
    for y in (np.ones(0), np.arange(1.0, 48), np.full(100, 3.0), np.arange(100.0) - 5):
        assert [row[2:] for row in SF.form_errors(y)] == [(None, None)] * 4
    assert SF.form_errors(np.arange(1.0, 49))[0][2] is not None


def test_values_below_one_rule_out_products():
    """Their logarithms and powers are negative after the transform."""
    y = 0.5 + 0.1 * np.sin(HOURS / 24 * 2 * np.pi) + 0.01 * np.random.default_rng(3).random(240)
    assert [row[3] is None for row in SF.form_errors(y)] == [False, True, True, True]


def test_job_ranks_all_forms(spark, odd):
    rows = series.seasonal_form_selection_job(spark, odd).toPandas()
    for _, forms in rows.groupby("series_key"):
        forms = forms.sort_values("rank")
        assert list(forms["rank"]) == [1, 2, 3, 4]
        assert forms["rmse"].dropna().is_monotonic_increasing
        assert not forms["rmse"].isna().to_numpy()[:forms["rmse"].count()].any()
