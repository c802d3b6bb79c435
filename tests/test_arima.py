"""ARIMA(1,1,1) kernel, search and forecast expressions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattcast.columns import Z95
from wattcast.operators import arima_kernel as K
from wattcast.operators import likelihood_search
from wattcast.operators.forecast import fit_arima, forecast_from_fits
from wattcast.plans.tables import TableFolder
from wattcast.operators.reshape import panel_series

SERIES = [10, 12, 15, 17, 22, 24, 29, 33]


def series_frame(spark, rows):
    """rows: (entity, years, values)."""
    return spark.createDataFrame(
        [(e, "M", list(y), [None if v is None else float(v) for v in vals]) for e, y, vals in rows],
        "Entity string, EnergyType string, years array<int>, values array<double>",
    )


def dense_objective(values, phi, theta):
    """Concentrated Gaussian objective from the dense covariance of the observed increments."""
    y = np.asarray(values, dtype=float)
    idx = np.flatnonzero(~np.isnan(y))
    z = np.diff(y[idx])
    n = len(y)
    lags = np.arange(n)
    g0 = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    gamma = np.where(lags == 0, g0, g1 * phi ** np.maximum(lags - 1, 0))
    # increment j covers differences idx[j]+1 .. idx[j+1]
    spans = [np.arange(idx[j] + 1, idx[j + 1] + 1) for j in range(len(idx) - 1)]
    k = len(spans)
    S = np.empty((k, k))
    for a in range(k):
        for b in range(k):
            d = np.abs(spans[a][:, None] - spans[b][None, :])
            S[a, b] = gamma[d].sum()
    sol = np.linalg.solve(S, z)
    q = z @ sol
    return k * math.log(q / k) + np.linalg.slogdet(S)[1], q / k


@pytest.mark.parametrize(
    "phi,theta,J,sigma2,means,halves",
    [
        (0.0, 0.0, 17.639986, 12.428571, [33] * 5, [6.909692, 9.771780, 11.967938, 13.819384, 15.450541]),
        (0.5, 0.3, 13.537472, 6.292901, [35.044154, 36.066231, 36.577270, 36.832789, 36.960549],
         [4.916698, 10.124101, 14.815505, 18.940459, 22.579370]),
        (0.95, -0.5, 8.620183, 2.834621, [36.558882, 39.939821, 43.151712, 46.203009, 49.101741],
         [3.299916, 5.812466, 8.495317, 11.355985, 14.372044]),
    ],
)
def test_fixed_parameters_give_published_forecasts(spark, phi, theta, J, sigma2, means, halves):
    df = series_frame(spark, [("A", range(2000, 2008), SERIES)])
    fits = fit_arima(df, fixed=(phi, theta), partitions=1)
    fit = fits.first()
    assert fit["objective"] == pytest.approx(J, abs=1e-6)
    assert fit["sigma2"] == pytest.approx(sigma2, abs=1e-6)
    rows = forecast_from_fits(fits).orderBy("Year").collect()
    assert [r["Year"] for r in rows] == list(range(2008, 2013))
    for r, m, h in zip(rows, means, halves):
        assert r["Forecast"] == pytest.approx(m, abs=1e-6)
        assert r["Upper_CI"] - r["Forecast"] == pytest.approx(h, abs=1e-6)
        assert r["Forecast"] - r["Lower_CI"] == pytest.approx(h, abs=1e-6)


def test_search_beats_coarse_grid_best():
    out = K.fit_series(np.arange(2000, 2008), np.array(SERIES, dtype=float), np.array([0, 8]))
    assert out["status"][0] == "ok"
    assert out["objective"][0] <= 8.620183 + 1e-9
    assert abs(out["phi"][0]) <= 0.995 and abs(out["theta"][0]) <= 0.995


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_kalman_matches_dense_likelihood_with_gaps(seed):
    rng = np.random.default_rng(seed)
    y = np.cumsum(rng.normal(size=12)) + 5
    y[[3, 4, 9]] = np.nan
    obs = ~np.isnan(y)
    for phi, theta in [(0.3, -0.4), (-0.7, 0.6), (0.9, 0.2)]:
        J, S, k, _ = K.kalman(np.where(obs, y, 0)[None, :], obs[None, :], np.array([[phi]]), np.array([[theta]]))
        Jd, s2 = dense_objective(y, phi, theta)
        assert J[0, 0] == pytest.approx(Jd, abs=1e-9)
        assert S[0, 0] / k[0, 0] == pytest.approx(s2, abs=1e-9)


def test_kalman_equals_innovations_without_gaps():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=15))
    obs = np.ones(15, dtype=bool)
    for phi, theta in [(0.2, 0.1), (-0.9, 0.95), (0.99, -0.99)]:
        J1, S1, a1, r1 = K.innovations(np.diff(y)[None, :], np.array([[phi]]), np.array([[theta]]))
        J2, S2, _, st = K.kalman(y[None, :], obs[None, :], np.array([[phi]]), np.array([[theta]]))
        assert J1[0, 0] == pytest.approx(J2[0, 0], abs=1e-9)
        assert a1[0, 0] == pytest.approx(st["a"][0, 0], abs=1e-9)
        assert r1[0, 0] - 1 == pytest.approx(st["c_uu"][0, 0], abs=1e-9)


def test_one_recursion_per_theta_gives_the_likelihood_at_every_phi():
    rng = np.random.default_rng(4)
    spans = np.array([14, 9, 12])
    values = np.full((3, 14), np.nan)
    for i, span in enumerate(spans):
        values[i, :span] = np.cumsum(rng.normal(size=span)) + 5
    values[:, [3, 4]] = np.nan
    phi, theta = np.array([-0.995, -0.3, 0.6, 0.99]), np.array([-0.99, 0.2, 0.995])
    data, n_missing = likelihood_search.columns(values, spans)
    got = likelihood_search.evaluate(data, n_missing, spans - 1, spans - 3.0, phi[:, None], theta[:, None])
    for i, span in enumerate(spans):
        wanted = [[dense_objective(values[i, :span], p, t)[0] for t in theta] for p in phi]
        assert np.allclose(got[:, :, i], wanted, atol=1e-7)


def test_polynomials_in_theta_give_the_likelihood_on_the_lattice():
    rng = np.random.default_rng(5)
    spans = np.array([25, 5, 18])
    values = np.full((3, 25), np.nan)
    for i, span in enumerate(spans):
        values[i, :span] = (np.cumsum(rng.normal(size=span)) + 5) * [1, 1e-30, 1e30][i]
    values[:, 2] = np.nan
    data, n_missing = likelihood_search.columns(values, spans)
    curves = likelihood_search.Curves(data, n_missing, spans - 1, spans - 2.0)
    phi, theta = np.array([[-199], [-40], [77], [199]]), np.arange(-199, 200)[:, None]
    wanted = likelihood_search.evaluate(data, n_missing, spans - 1, spans - 2.0, phi / 200, theta / 200)
    assert np.allclose(curves.objective(np.arange(3), phi, theta, np.float64), wanted, atol=1e-6)
    assert np.allclose(curves.objective(np.arange(3), phi, theta, np.float32), wanted, atol=1e-2)


def test_matrix_products_give_the_likelihood_on_the_grid():
    rng = np.random.default_rng(8)
    values = np.cumsum(rng.normal(size=(4, 25)), axis=1)
    values[:3, 6] = values[:2, 11] = np.nan
    spans = np.full(4, 25)
    data, n_missing = likelihood_search.columns(values, spans)
    k = spans - 1.0 - np.isnan(values).sum(axis=1)
    curves = likelihood_search.Curves(data, n_missing, spans - 1, k)
    grid = likelihood_search.DENSE
    wanted = likelihood_search.evaluate(data, n_missing, spans - 1, k, grid[:, None] / 200, grid[:, None] / 200)
    assert np.allclose(curves.surface(np.arange(4), grid).transpose(1, 0, 2), wanted, atol=1e-2)


def test_windows_take_fewer_points_than_a_coarse_grid(monkeypatch):
    objective, points = likelihood_search.Curves.objective, []

    def noted(self, *given):
        points.append(objective(self, *given))
        return points[-1]

    monkeypatch.setattr(likelihood_search.Curves, "objective", noted)
    values = np.cumsum(np.random.default_rng(9).normal(size=(300, 24)), axis=1)
    likelihood_search.search(values, np.full(300, 24))
    assert sum(x.size for x in points) < 300 * len(likelihood_search.COARSE) ** 2 / 2


def test_one_recursion_serves_the_whole_search(monkeypatch):
    runs, recursion = [], likelihood_search.moments
    monkeypatch.setattr(likelihood_search, "moments", lambda *given: runs.append(1) or recursion(*given))
    values = np.cumsum(np.random.default_rng(6).normal(size=(40, 20)), axis=1)
    likelihood_search.search(values, np.full(40, 20))
    assert len(runs) == 1


def test_only_starts_that_can_be_best_take_the_fine_window(monkeypatch):
    starts, objective, found, fine = likelihood_search._starts, likelihood_search.Curves.objective, [], []

    def noted(self, series, phi, theta, precision):
        if precision is np.float64 and len(phi) > 1:
            fine.append(series)
        return objective(self, series, phi, theta, precision)

    monkeypatch.setattr(likelihood_search, "_starts", lambda *given: found.append(starts(*given)) or found[-1])
    monkeypatch.setattr(likelihood_search.Curves, "objective", noted)
    values = np.cumsum(np.random.default_rng(7).normal(size=(300, 24)), axis=1)
    likelihood_search.search(values, np.full(300, 24))
    assert len(np.unique(fine[0])) == 300
    assert len(fine[0]) < 0.8 * len(found[0][0])


def test_series_are_told_apart_by_their_rows():
    nan, inf = np.nan, np.inf
    series = [[4, 4, nan, 4], [], [nan, 1, 2, 4, 3, nan], [1, inf, 2, 3], [1, nan, 2], [3, 1, 2, 5]]
    years = np.concatenate([np.arange(2000, 2000 + len(s)) for s in series])
    years[-1] = years[-2]
    out = K.fit_series(years.astype(int), np.concatenate(series), np.cumsum([0, *map(len, series)]))
    assert list(out["status"]) == ["constant", "too_few_values", "ok", "non_finite_value", "too_few_values", "duplicate_year"]
    assert list(out["n_obs"]) == [3, 0, 4, 4, 2, 4]
    assert list(out["last_year"]) == [2003, 0, 2005, 2003, 2002, 2002]
    assert out["level"][0] == 4 and out["sigma2"][0] == 0


def test_search_is_within_tolerance_of_full_grid_on_real_series(spark, sf001):
    arrays = panel_series(TableFolder(sf001).clean_panel(spark)).limit(60).toPandas()
    grid = np.arange(-199, 200) / 200
    P, T = np.meshgrid(grid, grid, indexing="ij")
    P, T = P.ravel()[None, :], T.ravel()[None, :]
    checked = 0
    for _, row in arrays.iterrows():
        vals = np.array([np.nan if v is None else v for v in row["values"]], dtype=float)
        out = K.fit_series(np.asarray(row["years"]), vals, np.array([0, len(vals)]))
        if out["status"][0] != "ok":
            continue
        obs = ~np.isnan(vals)
        first = int(np.argmax(obs))
        v = vals[first:]
        o = obs[first:]
        if o.all():
            J = K.innovations(np.diff(v)[None, :], P, T)[0]
        else:
            J = K.kalman(np.where(o, v, 0)[None, :], o[None, :], P, T)[0]
        assert out["objective"][0] <= J.min() + 0.01
        checked += 1
    assert checked > 30


def test_edge_cases_constant_short_duplicate_and_trailing_null(spark):
    df = series_frame(
        spark,
        [
            ("const", range(2000, 2006), [4, 4, 4, 4, 4, 4]),
            ("short", range(2000, 2006), [1, None, None, None, 2, None]),
            ("dup", [2000, 2001, 2001, 2002, 2003], [1, 2, 3, 4, 5]),
            ("tail", range(2000, 2007), [1, 3, 2, 5, 4, 6, None]),
            ("ok", range(2000, 2008), SERIES),
        ],
    )
    fits = fit_arima(df, partitions=2)
    status = {r["Entity"]: r["status"] for r in fits.collect()}
    assert status == {"const": "constant", "short": "too_few_values", "dup": "duplicate_year", "tail": "ok", "ok": "ok"}
    fc = forecast_from_fits(fits)
    const = fc.where("Entity = 'const'").collect()
    assert all(r["Forecast"] == 4 and r["Lower_CI"] == 4 and r["Upper_CI"] == 4 for r in const)
    assert fc.where("Entity in ('short', 'dup')").count() == 0
    assert sorted(r["Year"] for r in fc.where("Entity = 'tail'").collect()) == list(range(2007, 2012))
    bad = fc.where(~((F.col("Lower_CI") <= F.col("Forecast")) & (F.col("Forecast") <= F.col("Upper_CI")))).count()
    assert bad == 0


def test_shift_and_scale_carry_to_forecasts(spark):
    base = np.array(SERIES, dtype=float)
    df = series_frame(spark, [("a", range(2000, 2008), base), ("b", range(2000, 2008), base * 3 + 100)])
    rows = {(r["Entity"], r["Year"]): r for r in forecast_from_fits(fit_arima(df, partitions=1)).collect()}
    for y in range(2008, 2013):
        a, b = rows[("a", y)], rows[("b", y)]
        assert b["Forecast"] == pytest.approx(3 * a["Forecast"] + 100, rel=1e-9)
        assert b["Upper_CI"] - b["Forecast"] == pytest.approx(3 * (a["Upper_CI"] - a["Forecast"]), rel=1e-9)


def dense_forecast(values, phi, theta, h):
    """Conditional mean and variance (units of sigma2) of y[n+h] from the dense
    joint Gaussian of all differences, given the observed increments."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    idx = np.flatnonzero(~np.isnan(y))
    total = n - 1 + h  # differences w[1..n-1+h] after the first row
    lags = np.arange(total)
    g0 = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    gamma = np.where(lags == 0, g0, g1 * phi ** np.maximum(lags - 1, 0))
    cov = gamma[np.abs(lags[:, None] - lags[None, :])]
    # observed increments: rows of A sum differences between observed values
    A = np.zeros((len(idx) - 1, total))
    for j in range(len(idx) - 1):
        A[j, idx[j] : idx[j + 1]] = 1.0
    z = np.diff(y[idx])
    b = np.zeros(total)
    b[idx[-1] :] = 1.0  # y[n+h] - y[last observed]
    Szz = A @ cov @ A.T
    Stz = b @ cov @ A.T
    mean = y[idx[-1]] + Stz @ np.linalg.solve(Szz, z)
    var = b @ cov @ b - Stz @ np.linalg.solve(Szz, Stz)
    return mean, var


@pytest.mark.parametrize("phi,theta", [(-0.725, -0.995), (0.6, 0.3), (-0.2, 0.7)])
@pytest.mark.parametrize("gaps", [False, True])
def test_forecast_mean_and_variance_match_dense_gaussian(spark, phi, theta, gaps):
    rng = np.random.default_rng(11)
    y = np.cumsum(rng.normal(size=9)) + 20
    if gaps:
        y[[2, 8]] = np.nan  # a gap inside and a missing last value
    df = series_frame(spark, [("s", range(2000, 2009), [None if np.isnan(v) else v for v in y])])
    fits = fit_arima(df, fixed=(phi, theta), partitions=1)
    sigma2 = fits.first()["sigma2"]
    rows = forecast_from_fits(fits, 6).orderBy("Year").collect()
    for h, r in enumerate(rows, start=1):
        mean, var = dense_forecast(y, phi, theta, h)
        assert r["Forecast"] == pytest.approx(mean, abs=1e-8)
        half = Z95 * math.sqrt(sigma2 * var)
        assert r["Upper_CI"] - r["Forecast"] == pytest.approx(half, rel=1e-7)


def test_bounds_widen_when_phi_is_not_negative(spark, sf0001):
    fits = fit_arima(panel_series(TableFolder(sf0001).clean_panel(spark)))
    fc = forecast_from_fits(fits.where((F.col("phi") >= 0) & (F.col("c_yu") >= 0)), 15)
    from pyspark.sql import Window

    w = Window.partitionBy("Entity", "EnergyType").orderBy("Year")
    width = F.col("Upper_CI") - F.col("Lower_CI")
    assert fc.withColumn("prev", F.lag(width).over(w)).where(width < F.col("prev") - 1e-9).count() == 0
    assert fc.count() > 0
    assert os.path.isdir(sf0001)
