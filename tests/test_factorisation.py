import itertools

import numpy as np
import pytest

from quarry.operators import factorisation as N

COLS = ["a", "b", "c", "d", "e", "f"]


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows mixed from three profiles; each column belongs to one of them."""
    rng = np.random.default_rng(5)
    profiles = np.array([[3, 1, 0, 0, 0, 0], [0, 0, 2, 2, 0, 0], [0, 0, 0, 0, 1, 4]], float)
    x = rng.exponential(size=(400, 3)) * (rng.random((400, 3)) < 0.7) @ profiles
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, " + ", ".join(f"{c} double" for c in COLS))
    return rows.repartition(3).persist(), x, profiles / np.linalg.norm(profiles, axis=1, keepdims=True)


def test_planted_profiles_return(planted):
    rows, x, profiles = planted
    found, errors = N.factorise(rows, COLS, 3, tolerance=1e-9)
    assert (found >= 0).all() and errors[-1] < 1e-3 * (x ** 2).sum()
    assert all(later <= earlier * (1 + 1e-9) for earlier, later in itertools.pairwise(errors))
    assert np.allclose(np.sort((found @ profiles.T).max(axis=1)), 1, atol=1e-2)
    weights = N.row_weights(rows, "id", COLS, found).toPandas()
    assert (weights.value >= 0).all()
    w = weights.pivot(index="id", columns="component", values="value").to_numpy()
    assert np.abs(w @ found - x).max() < 0.2


def test_fit_is_the_best_on_a_fine_grid():
    rng = np.random.default_rng(1)
    profiles, x = rng.random((2, 5)), rng.normal(size=(20, 5))
    w = N.nonnegative_fit(profiles @ profiles.T, x @ profiles.T)
    grid = np.array(list(itertools.product(np.linspace(0, 4, 161), repeat=2)))
    best = ((grid @ profiles)[None] - x[:, None]) ** 2
    own = ((w @ profiles - x) ** 2).sum(axis=1)
    assert (w >= 0).all() and (own <= best.sum(axis=2).min(axis=1) + 1e-12).all()


def test_no_rows(planted):
    rows, _, _ = planted
    profiles, errors = N.factorise(rows.limit(0), COLS, 2)
    assert not profiles.any() and errors[0] == 0
