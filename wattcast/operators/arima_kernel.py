"""Batched ARIMA(1,1,1) maximum-likelihood fits in NumPy, one Arrow batch at a time.

This module is the Python step of the per-series forecast. Spark groups each
series into two arrays (years and values); ``fit_arrow_batches`` is handed to
``DataFrame.mapInArrow`` and returns one parameter and state row per series.
It is shipped to Python workers by value, together with ``likelihood_search``.

Model: the differences w of the series follow
``w[t] = phi*w[t-1] + e[t] + theta*e[t-1]`` with |phi|, |theta| < 1 and no
constant. The Gaussian likelihood is conditioned on the first observed value
and concentrated over sigma2, giving the objective

    J(phi, theta) = k*ln(S/k) + sum(ln r_t),   sigma2 = S/k,

where k is the number of observed values minus one, v_t are the one-step
prediction errors, r_t their variances in units of sigma2 and
S = sum(v_t^2 / r_t). A series without missing values uses the innovations
recursion (Brockwell and Davis, 1991); one with missing values uses a Kalman
filter on (level, difference, theta*e) that skips updates at missing rows
(Jones, 1980). Both give the same J where both apply.

The parameters come from ``likelihood_search``: approximate maximum likelihood,
a point whose objective is at or near the least over the grid of step 0.005.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattcast.operators import likelihood_search

CHUNK = 256
MIN_VALUES = 3

STATUS_OK = "ok"
STATUS_CONSTANT = "constant"
STATUS_TOO_FEW = "too_few_values"
STATUS_DUPLICATE = "duplicate_year"
STATUS_NON_FINITE = "non_finite_value"

OUTPUT_SCHEMA = pa.schema(
    [
        ("Entity", pa.string()),
        ("EnergyType", pa.string()),
        ("n_rows", pa.int64()),
        ("n_obs", pa.int64()),
        ("last_year", pa.int32()),
        ("status", pa.string()),
        ("phi", pa.float64()),
        ("theta", pa.float64()),
        ("sigma2", pa.float64()),
        ("objective", pa.float64()),
        ("level", pa.float64()),
        ("a", pa.float64()),
        ("c_yy", pa.float64()),
        ("c_yu", pa.float64()),
        ("c_uu", pa.float64()),
    ]
)
OUTPUT_DDL = (
    "Entity string, EnergyType string, n_rows bigint, n_obs bigint, last_year int, status string, "
    "phi double, theta double, sigma2 double, objective double, level double, a double, "
    "c_yy double, c_yu double, c_uu double"
)


# ---------------------------------------------------------------------------
# Objectives, vectorised over series (rows) and candidate parameters (columns)
# ---------------------------------------------------------------------------

def innovations(W: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Innovations recursion for complete series.

    W is (n, m): the m differences of n series of equal length. phi and theta
    broadcast against (n, c): one row of candidates shared by every series, or
    one row per series. Returns J, S, a and r; a is the predicted next
    difference and r the next innovation variance after the last step.

    The variances r_t depend on the parameters only, so with shared candidates
    they are computed once for all series; ln r_t is summed as a running
    product, taking the logarithm every 32 steps (r_t <= 400 at the first step
    and <= 2 afterwards, so the product cannot overflow).
    """
    n, m = W.shape
    phi = np.asarray(phi, dtype=float)
    theta = np.asarray(theta, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        th2 = theta * theta
        r = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi)
        a = None
        S = None
        log_r = np.zeros(np.broadcast(phi, theta).shape)
        prod_r = np.ones_like(log_r)
        for t in range(m):
            w = W[:, t : t + 1]
            inv_r = 1.0 / r
            v = w if a is None else w - a
            vr = v * inv_r
            S = v * vr if S is None else S + v * vr
            prod_r = prod_r * r
            if t % 32 == 31:
                log_r += np.log(prod_r)
                prod_r = np.ones_like(prod_r)
            a = phi * w + theta * vr
            r = 1.0 + th2 - th2 * inv_r
        log_r += np.log(prod_r)
        J = m * np.log(S / m) + log_r
    J = np.where(np.isfinite(J), J, np.inf)
    return J, S, a, np.broadcast_to(r, J.shape)


def kalman(Y: np.ndarray, observed: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Kalman filter on (level, difference, theta*e) for series with gaps.

    Y is (n, T) with the first column observed for every series; observed is
    the (n, T) mask of non-missing values. Returns J, S and the state after the
    last row: level, a (expected next difference) and the covariances c_yy,
    c_yu, c_uu in units of sigma2.
    """
    n, T = Y.shape
    phi = np.asarray(phi, dtype=float)
    theta = np.asarray(theta, dtype=float)
    k = observed[:, 1:].sum(axis=1).astype(float)[:, None]
    mask = observed.astype(float)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        shape = (n, np.broadcast(phi, theta).shape[1])
        phi = np.broadcast_to(phi, shape)
        theta = np.broadcast_to(theta, shape)
        th2 = theta * theta
        phi2 = phi * phi
        two_phi = 2.0 * phi
        y = np.broadcast_to(Y[:, :1], shape).copy()
        w = np.zeros(shape)
        e = np.zeros(shape)
        pyy = np.zeros(shape)
        pyw = np.zeros(shape)
        pye = np.zeros(shape)
        pww = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi2)
        pwe = theta
        pee = th2
        S = np.zeros(shape)
        L = np.zeros(shape)
        for t in range(1, T):
            # Predict one step; e (theta times the new shock) has mean zero.
            q = phi * w + e
            vq = phi2 * pww + two_phi * pwe + pee
            cyq = phi * pyw + pye
            y = y + q
            w = q
            e = np.zeros(shape)
            pww = vq + 1.0
            pyw = cyq + pww
            pyy = pyy + cyq + pyw
            pye = theta
            pwe = theta
            pee = th2
            o = mask[:, t : t + 1]
            if not o.any():
                continue
            # Update where observed: a zero innovation leaves the means as they
            # are, and the mask zeroes the covariance change elsewhere.
            v = o * (Y[:, t : t + 1] - y)
            F = pyy
            vf = v / F
            S = S + v * vf
            L = L + o * np.log(F)
            w = w + pyw * vf
            e = e + pye * vf
            y = y + v
            of = o / F
            pww = pww - of * pyw * pyw
            pwe = pwe - of * pyw * pye
            pee = pee - of * pye * pye
            keep = 1.0 - o
            pyy = pyy * keep
            pyw = pyw * keep
            pye = pye * keep
        J = k * np.log(S / k) + L
        state = {
            "level": y,
            "a": phi * w + e,
            "c_yy": pyy,
            "c_yu": phi * pyw + pye,
            "c_uu": phi2 * pww + two_phi * pwe + pee,
        }
    J = np.where(np.isfinite(J), J, np.inf)
    return J, S, k, state


# ---------------------------------------------------------------------------
# Per-batch entry point
# ---------------------------------------------------------------------------

def _gather(flat: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return flat[starts[:, None] + np.arange(length)[None, :]]


def _searched(values_flat, first, spans, rows):
    """phi and theta of the series ``rows``; the others keep NaN. Each has its first known value at ``first`` and the last one ``spans`` - 1 rows on.

    Long series are searched apart from short ones, which saves padding.
    """
    phi, theta = np.full(len(first), np.nan), np.full(len(first), np.nan)
    rows = rows[np.argsort(spans[rows], kind="stable")]
    while rows.size:
        some, rows = np.split(rows, [max(1, int(np.searchsorted(spans[rows], 2 * spans[rows[0]], side="right")))])
        place = np.arange(spans[some].max())
        inside = place < spans[some][:, None]
        values = np.where(inside, values_flat[np.where(inside, first[some][:, None] + place, 0)], np.nan)
        phi[some], theta[some], _ = likelihood_search.search(values, spans[some])
    return phi, theta


def _count(marked, offsets):
    """How many entries of each series are marked."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[offsets])


def fit_series(years_flat, values_flat, offsets, fixed=None):
    """Fit every series of one batch.

    years_flat and values_flat hold the concatenated series (NaN for a missing
    value); series i spans offsets[i]:offsets[i+1] and is sorted by year.
    fixed=(phi, theta) skips the search. Returns a dict of output columns.
    """
    n = len(offsets) - 1
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    out = {
        "n_rows": lengths.astype(np.int64),
        "n_obs": np.zeros(n, dtype=np.int64),
        "last_year": np.zeros(n, dtype=np.int32),
        "status": np.empty(n, dtype=object),
        "phi": np.full(n, np.nan),
        "theta": np.full(n, np.nan),
        "sigma2": np.full(n, np.nan),
        "objective": np.full(n, np.nan),
        "level": np.full(n, np.nan),
        "a": np.full(n, np.nan),
        "c_yy": np.full(n, np.nan),
        "c_yu": np.full(n, np.nan),
        "c_uu": np.full(n, np.nan),
    }
    owner = np.repeat(np.arange(n), lengths)
    observed = ~np.isnan(values_flat)
    n_obs = _count(observed, offsets)
    known = np.append(np.flatnonzero(observed), 0)
    before = np.cumsum(n_obs) - n_obs
    first, last = known[before], known[before + n_obs - (n_obs > 0)]
    repeated = np.zeros(len(owner), dtype=bool)
    repeated[1:] = (np.diff(years_flat) <= 0) & (owner[1:] == owner[:-1])
    level = np.append(values_flat, np.nan)[first]
    out["n_obs"][:] = n_obs
    out["last_year"][lengths > 0] = years_flat[offsets[1:][lengths > 0] - 1]
    out["status"][:] = np.select(
        [_count(repeated, offsets) > 0, _count(np.isinf(values_flat), offsets) > 0, n_obs < MIN_VALUES, _count(observed & (values_flat != level[owner]), offsets) == 0],
        [STATUS_DUPLICATE, STATUS_NON_FINITE, STATUS_TOO_FEW, STATUS_CONSTANT],
        STATUS_OK,
    )
    constant, valid_fit = out["status"] == STATUS_CONSTANT, out["status"] == STATUS_OK
    out["level"][constant] = level[constant]
    for key in ("sigma2", "a", "c_yy", "c_yu", "c_uu"):
        out[key][constant] = 0.0
    has_gap = valid_fit & (n_obs < lengths)
    first_obs = np.where(valid_fit, first - starts, 0)

    if fixed is None:
        phi, theta = _searched(values_flat, first, last - first + 1, np.flatnonzero(valid_fit))
    else:
        phi, theta = (np.full(n, float(x)) for x in fixed)

    def assign(idx, bp, bt, J, S, k, state):
        out["phi"][idx] = bp
        out["theta"][idx] = bt
        out["objective"][idx] = J
        out["sigma2"][idx] = S / k
        for key in ("level", "a", "c_yy", "c_yu", "c_uu"):
            out[key][idx] = state[key]

    # Complete series: innovations recursion, grouped by length.
    complete = np.flatnonzero(valid_fit & ~has_gap)
    for L in np.unique(lengths[complete]):
        group = complete[lengths[complete] == L]
        for c0 in range(0, group.size, CHUNK):
            idx = group[c0 : c0 + CHUNK]
            Y = _gather(values_flat, starts[idx], int(L))
            W = np.diff(Y, axis=1)
            bp, bt = phi[idx], theta[idx]
            J, S, a, r = innovations(W, bp[:, None], bt[:, None])
            state = {
                "level": Y[:, -1],
                "a": a[:, 0],
                "c_yy": np.zeros(idx.size),
                "c_yu": np.zeros(idx.size),
                "c_uu": r[:, 0] - 1.0,
            }
            assign(idx, bp, bt, J[:, 0], S[:, 0], W.shape[1], state)

    # Series with missing values: Kalman filter from the first observed row.
    gapped = np.flatnonzero(valid_fit & has_gap)
    spans = lengths - first_obs
    for T in np.unique(spans[gapped]):
        group = gapped[spans[gapped] == T]
        for c0 in range(0, group.size, CHUNK):
            idx = group[c0 : c0 + CHUNK]
            Y = _gather(values_flat, starts[idx] + first_obs[idx], int(T))
            observed = ~np.isnan(Y)
            Y = np.where(observed, Y, 0.0)
            bp, bt = phi[idx], theta[idx]
            J, S, k, state = kalman(Y, observed, bp[:, None], bt[:, None])
            assign(idx, bp, bt, J[:, 0], S[:, 0], k[:, 0], {key: v[:, 0] for key, v in state.items()})
    return out


def fit_arrow_batches(batches, fixed=None):
    """mapInArrow body: (Entity, EnergyType, years, values) -> OUTPUT_SCHEMA rows."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        years = batch.column("years")
        values = batch.column("values")
        lengths = pc.list_value_length(values).fill_null(0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        years_flat = years.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        values_flat = values.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).astype(float)
        out = fit_series(years_flat, values_flat, offsets, fixed)
        arrays = [batch.column("Entity"), batch.column("EnergyType")]
        for field in OUTPUT_SCHEMA:
            if field.name in ("Entity", "EnergyType"):
                continue
            col = out[field.name]
            if field.type == pa.float64():
                arrays.append(pa.array(col, type=pa.float64(), from_pandas=True))
            elif field.name == "status":
                arrays.append(pa.array(list(col), type=pa.string()))
            else:
                arrays.append(pa.array(col, type=field.type))
        yield pa.RecordBatch.from_arrays(arrays, schema=OUTPUT_SCHEMA)
