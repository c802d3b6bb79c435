"""Forecasts with outside drivers and the choice between models, against plain readings of both."""

from __future__ import annotations

import numpy as np
import pytest
from wattcast.operators.driver_regression import fit_with_drivers

KEYS = ["Entity", "EnergyType"]


def dense_fit(values, drivers, phi, theta):
    """Objective and best b from the dense covariance of the increments between complete rows."""
    at = np.flatnonzero(~np.isnan(values) & ~np.isnan(drivers).any(axis=1))
    lags = np.abs(np.subtract.outer(np.arange(len(values)), np.arange(len(values))))
    g0 = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    gamma = np.where(lags == 0, g0, g1 * phi ** np.maximum(lags - 1, 0))
    steps = np.zeros((len(at) - 1, len(values)))
    for row, (a, b) in enumerate(zip(at, at[1:])):
        steps[row, a + 1 : b + 1] = 1
    root = np.linalg.inv(np.linalg.cholesky(steps @ gamma @ steps.T))
    y, x = root @ np.diff(values[at]), root @ np.diff(drivers[at], axis=0)
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    s = ((y - x @ b) ** 2).sum()
    return len(y) * np.log(s / len(y)) - 2 * np.log(np.diag(root)).sum(), b


@pytest.fixture(scope="module")
def driven(spark):
    """Made-up series that follow their drivers with b = (2, -0.5, 3), some with gaps."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(12):
        x = np.cumsum(rng.normal(size=(20, 3)), axis=0) * [1, 1000, 0.01]
        y = x @ [2, -0.0005, 300] + np.cumsum(rng.normal(size=20)) * 0.05 + 100
        if i % 3:
            y[rng.choice(20, 2)] = np.nan
            x[rng.integers(20), 1] = np.nan
        rows.append((f"e{i}", y, x))
    clean = lambda v: [None if np.isnan(a) else float(a) for a in v]
    table = [(e, "M", clean(y), [clean(r) for r in x]) for e, y, x in rows]
    table += [("flat", "M", [5.0] * 20, table[0][3]), ("short", "M", table[0][2][:9], table[0][3][:9]), ("same", "M", table[0][2], [[r[0], r[0], r[2]] for r in table[0][3]])]
    frame = spark.createDataFrame(table, "Entity string, EnergyType string, values array<double>, drivers array<array<double>>")
    return {r.Entity: r for r in fit_with_drivers(frame).collect()}, rows


def test_effects_are_recovered_and_likelihood_is_best(driven):
    fits, rows = driven
    for entity, y, x in rows:
        fit = fits[entity]
        assert np.allclose(np.array(fit.effects) * [1, 1000, 0.01], [2, -0.5, 3], atol=0.2)
        objective, b = dense_fit(y, x, fit.phi, fit.theta)
        assert np.allclose(fit.effects, b, rtol=1e-5, atol=1e-9)
        others = [dense_fit(y, x, p, t)[0] for p in np.arange(-0.98, 0.99, 0.14) for t in np.arange(-0.98, 0.99, 0.14)]
        assert objective <= min(others) + 0.01


def test_series_without_clear_effects(driven):
    fits, _ = driven
    assert fits["flat"].effects == [0, 0, 0] and fits["flat"].phi is None and fits["flat"].level == 5
    assert fits["short"].effects is None and fits["same"].effects is None


def line(values):
    """Last known value, slope between the first and last ones, and rows since then."""
    at = [i for i, v in enumerate(values) if v is not None]
    slope = (values[at[-1]] - values[at[0]]) / (at[-1] - at[0]) if len(at) > 1 else 0
    return values[at[-1]], slope, len(values) - 1 - at[-1]
