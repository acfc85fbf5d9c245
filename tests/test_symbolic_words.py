import numpy as np
import pandas as pd
import pytest

from quarry.operators import symbolic_words as SW

SCHEMA = "series_id long, observations array<double>, label int"


def waves(n, seed=0, length=48):
    """Noisy waves whose label is their speed."""
    rng = np.random.default_rng(seed)
    speeds = np.array([0.3, 0.7, 1.3])
    label = np.arange(n) % 3
    x = np.sin(speeds[label][:, None] * np.arange(length) + rng.uniform(0, 6, (n, 1))) + rng.normal(0, 0.2, (n, length))
    return x, label


def table(spark, x, label, first=0):
    rows = [(first + i, [float(v) for v in row], None if label is None else int(label[i])) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, SCHEMA)


def test_coefficients_are_those_of_the_normalised_windows():
    x = np.random.default_rng(1).normal(3, 2, (2, 20))
    got = SW.coefficients(x, SW.WordShape(9, 4))
    for i in range(2):
        for t in range(12):
            window = x[i, t:t + 9]
            fourier = np.fft.rfft((window - window.mean()) / window.std())
            assert got[i, t] == pytest.approx([fourier[1].real, -fourier[1].imag, fourier[2].real, -fourier[2].imag])
    assert not SW.coefficients(np.full((1, 20), 5.0), SW.WordShape(9, 4)).any()


def test_bins_are_equally_filled(spark):
    x, label = waves(40)
    shape = SW.WordShape(12, 2)
    bounds, = SW.learn_bins(table(spark, x, label), [shape])
    letters = (SW.coefficients(x, shape)[..., None] > bounds).sum(axis=3)
    for place in range(2):
        assert np.bincount(letters[..., place].ravel()) / letters[..., place].size == pytest.approx([0.25] * 4, abs=0.01)


def test_histograms_count_runs_once(monkeypatch):
    monkeypatch.setattr(SW, "words", lambda *a: np.array([[3, 3, 1, 3], [0, 0, 0, 0]]))
    got = SW.histograms(None, SW.WordShape(4, 1), None)
    assert got.tolist() == [[0, 1, 0, 2], [1, 0, 0, 0]]


def test_distances_against_brute_force():
    rng = np.random.default_rng(2)
    q, r = rng.integers(0, 3, (5, 8)).astype(float), rng.integers(0, 3, (6, 8)).astype(float)
    brute = [[sum((a - b) ** 2 for a, b in zip(x, y) if a) for y in r] for x in q]
    assert SW.histogram_distances(q, r) == pytest.approx(np.array(brute))


def test_selected_words_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    rows = [(int(label), [f"w{int(w)}" for w in rng.integers(0, 12, 30) // (1 + label)]) for label in rng.integers(0, 3, 50)]
    counts = pd.DataFrame([pd.Series(words).value_counts() for _, words in rows]).fillna(0)
    label = np.array([r[0] for r in rows])
    seen = np.array([counts[label == c].sum() for c in range(3)])
    expected = np.outer(np.bincount(label) / len(label), counts.sum())
    chi = pd.Series(((seen - expected) ** 2 / expected).sum(0), counts.columns)
    named = spark.createDataFrame(rows, "label int, words array<string>")
    assert SW.chi_squared_words(named, 5) == list(chi.sort_values(ascending=False).index[:5])


@pytest.mark.parametrize("classify", [SW.nearest_histogram_labels, SW.word_pair_labels])
def test_waves_are_told_apart(spark, classify):
    (x, label), (y, truth) = waves(90), waves(60, seed=9)
    got = classify(table(spark, x, label), table(spark, y, None, first=1000), 48).toPandas().set_index("series_id")["predicted"]
    assert len(got) == 60 and np.mean(got.loc[1000 + np.arange(60)].to_numpy() == truth) > 0.9


@pytest.mark.parametrize("classify", [SW.nearest_histogram_labels, SW.word_pair_labels])
def test_nothing_to_learn_from_gives_no_labels(spark, classify):
    x, label = waves(6)
    df = table(spark, x, label)
    assert classify(df.where("false"), df, 48).count() == 0
    assert classify(df, df.where("false"), 48).count() == 0
