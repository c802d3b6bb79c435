"""Finds the ARIMA(1,1,1) parameters of many short series at once, with or without missing values and drivers.

For given phi and theta the likelihood of a series is a quadratic form in its differences. A missing value is
one more unknown: its row is filled with any value, and a column that shifts this row is fitted along. A
driver is a further column. So one small matrix of products between columns gives the objective in every case,
by elimination; a missing value also adds the logarithm of its pivot, a driver does not.

Differences less phi times their predecessors follow a moving average. Only the variance of the first one depends
on phi, so a recursion that takes the first one last runs once for each theta and serves every phi. What it yields is
smooth in theta. So it runs at a few dozen values only, and polynomials through these serve every other theta.

The search starts from the local minima of a grid. A window then descends on the lattice of step 0.005 until its
centre is best. J falls with each move, so this ends. Without drivers the grid is dense, and only starts that can
still be the best of their series go on. With drivers it is coarse, and a wide window goes first from every start.

The module imports NumPy only, so it can be shipped to Python workers by value.
"""

from __future__ import annotations

import numpy as np

LATTICE = 200  # lattice positions per unit: step 0.005
EDGE = 199  # +-0.995
COARSE = np.concatenate([[-EDGE], np.arange(-190, 191, 10), [EDGE]])
#: Closer to the edges, as the likelihood changes about evenly with the arcsine of a parameter.
DENSE = np.unique(np.round(EDGE * np.sin(np.linspace(-np.pi / 2, np.pi / 2, 43))).astype(int))
#: Step of the wide window.
WIDE = 4
#: Starts whose J is that much, for each row, above their series' least on the dense grid are given up.
HOPELESS = 0.01
#: Radius of these windows, and of the area that is worked out at once after so many rounds.
RADIUS, SHORT, FAR = 4, 3, 8
#: Series searched together, and numbers in the grids that are held at once.
CHUNK, GRIDS = 1024, 200_000
#: Columns, over all series, that one recursion takes at once.
BLOCK = 256
#: Numbers in the working arrays of one step, and series in them: few enough to stay near the processor.
ELEMENTS, TOGETHER = 50_000, 128
#: Most numbers that the polynomials of a chunk may take, which bounds the memory of a task.
HELD = 8_000_000


def columns(values: np.ndarray, spans: np.ndarray, drivers: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """Differences of each series, then one column per missing value (0 where a series has fewer), then those of drivers; and how many are for missing values.

    ``values`` (series, rows) starts and, at ``spans``, ends with known values; NaN is missing. ``drivers``: (series, rows, drivers).
    """
    n, rows = values.shape
    place = np.arange(rows)
    inside = place < spans[:, None]
    missing = np.isnan(values) & inside
    last = np.maximum.accumulate(np.where(missing, 0, place), axis=1)
    last = np.minimum(last, spans[:, None] - 1)
    filled = np.take_along_axis(values, last, axis=1)
    count = int(missing.sum(axis=1).max(initial=0))
    shifts = np.zeros((n, count, rows))
    series, row = np.nonzero(missing)
    shifts[series, (np.cumsum(missing, axis=1) - 1)[series, row], row] = 1.0
    parts = [np.diff(filled, axis=1)[:, None, :], np.diff(shifts, axis=2)]
    if drivers is not None:
        known = np.take_along_axis(drivers, last[:, :, None], axis=1)
        parts.append(np.diff(known, axis=1).transpose(0, 2, 1))
    return np.concatenate(parts, axis=1), count


def profiled(products: list[list[np.ndarray]], log_r: tuple[np.ndarray, np.ndarray], n_missing: int, k: np.ndarray) -> np.ndarray:
    """Objective J, with missing values and drivers at their best. ``products`` is used up; ``log_r`` is as there."""
    size, (log_r, factor) = len(products), log_r
    with np.errstate(divide="ignore", invalid="ignore"):
        for c in range(1, size):
            # A column of zeros stands for no missing value.
            pivot = products[c][c] + (products[c][c] <= 0)
            inverse = 1.0 / pivot
            if c <= n_missing:
                factor = factor * pivot
                if c % 16 == 0:
                    log_r, factor = log_r + np.log(factor), 1.0
            rest = [0, *range(c + 1, size)]
            for i in rest:
                scaled = products[min(i, c)][max(i, c)] * inverse
                for j in rest:
                    if j >= i:
                        products[i][j] -= scaled * products[min(j, c)][max(j, c)]
        objective = k * np.log(np.maximum(products[0][0], 0.0) / k) + (log_r + np.log(factor))
    objective[np.isnan(objective)] = np.inf
    return objective


def moments(data: np.ndarray, lengths: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """What ``products`` needs of each series at every ``theta``, for any phi: (numbers, theta, series).

    The series are the last axis of all arrays here, which keeps NumPy's inner loops long.
    """
    n, size, steps = data.shape
    live = np.arange(1, steps)[:, None] < lengths
    # Of each column its changes and its predecessors: with weight 1 - phi for the latter, their sum is the moving average.
    both = np.concatenate([np.diff(data, axis=2), data[:, :, :-1]], axis=1).transpose(2, 1, 0) * live[:, None, :]
    both = np.ascontiguousarray(both)[:, :, None, :]
    squares = theta * theta
    start = 1.0 + squares
    sums = np.zeros((2 * size, 2 * size, len(theta), n))
    expected = np.zeros(sums.shape[1:])
    r, factor, log_r = start, 1.0, 0.0
    all_live = lengths.min() - 1
    for t in range(steps - 2, -1, -1):
        inverse = 1.0 / r
        errors = both[t] - expected
        scaled = errors * inverse
        for i in range(2 * size):
            sums[i, i:] += errors[i] * scaled[i:]
        expected = theta * scaled
        following = start - squares * inverse
        if t >= all_live:
            # Shorter series begin later.
            r, following = np.where(live[t], r, 1.0), np.where(live[t], following, start)
        factor, r = factor * r, following
        if t % 32 == 0:
            # r is at most 2, so the product can't overflow in between.
            log_r, factor = log_r + np.log(factor), 1.0
    i, j = np.triu_indices(size)
    first = np.ascontiguousarray(data[:, :, 0].T)[:, None, :]
    last = np.broadcast_to(np.stack([r - start, log_r + np.zeros_like(r)]), (2, len(theta), n))
    return np.concatenate([sums[i, j], sums[i, size + j] + sums[j, size + i], sums[size + i, size + j], first - expected[:size], expected[size:], last])


def products(parts: np.ndarray, size: int, phi: np.ndarray, theta: np.ndarray) -> tuple[list[list[np.ndarray]], tuple[np.ndarray, np.ndarray]]:
    """Products between the ``size`` columns, (phi, theta, series) each; the sum of ln r for all steps but the first, and the first r."""
    pairs = size * (size + 1) // 2
    own, mixed, before, (near, far, (known, log_r)) = parts[:pairs], parts[pairs : 2 * pairs], parts[2 * pairs : 3 * pairs], np.split(parts[3 * pairs :], [size, 2 * size])
    phi = phi[:, None, :]
    rest = 1.0 - phi
    r = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi) + known
    inverse = 1.0 / r
    errors = [near[i] - rest * far[i] for i in range(size)]
    found = [[None] * size for _ in range(size)]
    for pair, (i, j) in enumerate(zip(*np.triu_indices(size), strict=True)):
        found[i][j] = (rest * before[pair] + mixed[pair]) * rest + own[pair] + errors[i] * inverse * errors[j]
    return found, (log_r, r)


class Curves:
    """The ``moments`` of each series as polynomials in theta, so that the recursion runs once for all parameters tried.

    They are analytic in theta, with the nearest poles on the unit circle as far from 1 as pi over the number of steps.
    So the error falls with each Chebyshev node by a factor, and the nodes needed grow with the root of the steps.
    """

    def __init__(self, data: np.ndarray, n_missing: int, lengths: np.ndarray, k: np.ndarray):
        self.size, self.n_missing = data.shape[1], n_missing
        degrees = np.arange(nodes(data.shape[2]))
        angles = (degrees + 0.5) * np.pi / len(degrees)
        # Differences of at most 1 suit single precision; the change of unit adds the same to J everywhere.
        unit = np.abs(data[:, 0]).max(axis=1)
        unit = np.where(unit > 0, unit, 1.0)
        data = np.concatenate([data[:, :1] / unit[:, None, None], data[:, 1:]], axis=1)
        theta, some = np.cos(angles)[:, None] * EDGE / LATTICE, max(1, BLOCK // self.size)
        parts = np.concatenate([moments(data[begin : begin + some], lengths[begin : begin + some], theta) for begin in range(0, len(data), some)], axis=2)
        parts[-1] += 2 * k * np.log(unit)
        weights = np.cos(degrees[:, None] * angles) * np.where(degrees, 2.0, 1.0)[:, None] / len(angles)
        lattice = np.arange(-EDGE, EDGE + 1)
        polynomials = np.cos(np.arccos(lattice / EDGE)[:, None] * degrees)
        exact = polynomials, weights @ np.ascontiguousarray(parts.transpose(2, 1, 0)), k, lattice / LATTICE
        #: By precision: the polynomials at each lattice position, their coefficients, k and the parameters' values.
        self.known = {np.float64: exact, np.float32: tuple(x.astype(np.float32) for x in exact)}

    def objective(self, series: np.ndarray, phi: np.ndarray, theta: np.ndarray, precision: type) -> np.ndarray:
        """J (phi, theta, series) of ``series`` at lattice positions, with a column for each series or one for all."""
        polynomials, coefficients, k, values = self.known[precision]
        out = np.empty((len(phi), len(theta), len(series)), precision)
        for begin in range(0, len(series), TOGETHER):
            some = slice(begin, begin + TOGETHER)
            p, t = (x[:, some] + EDGE if x.shape[1] > 1 else x + EDGE for x in (phi, theta))
            parts = np.ascontiguousarray((polynomials[t.T] @ coefficients[series[some]]).transpose(2, 1, 0))
            block = max(1, ELEMENTS // (len(phi) * parts.shape[2]))
            for at in range(0, len(t), block):
                rows = slice(at, at + block)
                found = products(parts[:, rows], self.size, values[p], values[t[rows]])
                out[:, rows, some] = profiled(*found, self.n_missing, k[series[some]])
        return out

    def surface(self, series: np.ndarray, grid: np.ndarray) -> np.ndarray:
        """J (theta, phi, series) at all pairs of lattice positions in ``grid``, for ``series`` of one length.

        Their innovation variances are the same. So each product between columns is a sum of six numbers that depend on
        theta only, with weights that all series share: a matrix product for each theta.
        """
        polynomials, coefficients, k, _ = self.known[np.float32]
        parts = np.ascontiguousarray((polynomials[grid + EDGE] @ coefficients[series]).transpose(1, 2, 0))
        pairs = self.size * (self.size + 1) // 2
        sums = parts[:, : 3 * pairs].reshape(len(grid), 3, pairs, -1)
        near, far = parts[:, 3 * pairs : 3 * pairs + self.size], parts[:, 3 * pairs + self.size : -2]
        known, log_r = parts[:, -2, :1], parts[:, -1, :, None].transpose(0, 2, 1)
        phi, theta = grid / LATTICE, grid[:, None] / LATTICE
        r, rest = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi) + known, 1.0 - phi + 0.0 * theta
        weights = np.stack([np.ones_like(r), rest, rest * rest, 1.0 / r, -rest / r, rest * rest / r], axis=2).astype(np.float32)
        found = [[None] * self.size for _ in range(self.size)]
        for pair, (i, j) in enumerate(zip(*np.triu_indices(self.size), strict=True)):
            ends = np.stack([near[:, i] * near[:, j], near[:, i] * far[:, j] + far[:, i] * near[:, j], far[:, i] * far[:, j]], axis=1)
            found[i][j] = weights @ np.concatenate([sums[:, :, pair], ends], axis=1)
        return profiled(found, (log_r, r[:, :, None].astype(np.float32)), self.n_missing, k[series])


def nodes(steps: int) -> int:
    """Chebyshev nodes that leave an error near 1e-7."""
    return 8 + int(10 * np.sqrt(steps + 1))


def evaluate(data: np.ndarray, n_missing: int, lengths: np.ndarray, k: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """J (phi, theta, series) at every pair of a series' candidates. ``phi`` and ``theta`` have a column for each series, or one for all."""
    return profiled(*products(moments(data, lengths, theta), data.shape[1], phi, theta), n_missing, k)


def effects(data: np.ndarray, n_missing: int, lengths: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Best coefficients of each series' drivers at its parameters ``phi`` and ``theta``."""
    size = data.shape[1]
    found, _ = products(moments(data, lengths, theta[None, :]), size, phi[None, :], theta[None, :])
    full = np.array([[found[min(i, j)][max(i, j)][0, 0] for j in range(size)] for i in range(size)]).transpose(2, 0, 1)
    unused = np.einsum("nii->ni", full) == 0
    full[:, np.arange(size), np.arange(size)] += unused
    return np.linalg.solve(full[:, 1:, 1:], full[:, 1:, :1])[:, n_missing:, 0]


def _local_minima(objective: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions (theta, phi, series) of grid points that none of their eight neighbours beats; of equal neighbours the first counts.

    At the least and greatest phi, only neighbours there count: a narrow minimum often lies beside another one further in.
    """
    around = np.full((objective.shape[0] + 2, *objective.shape[1:]), np.inf, objective.dtype)
    around[1:-1] = objective
    row = around.copy()
    np.minimum(row[:, 1:], around[:, :-1], out=row[:, 1:])
    np.minimum(row[:, :-1], around[:, 1:], out=row[:, :-1])
    row[:, [0, -1]] = around[:, [0, -1]]
    least = (objective < row[:-2]) & (objective <= row[2:])
    least[:, 1:-1] &= (objective[:, 1:-1] < objective[:, :-2]) & (objective[:, 1:-1] <= objective[:, 2:])
    return np.nonzero(least)


def _starts(curves: Curves, lengths: np.ndarray, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Series, phi, theta and J of all local minima of the grid. ``lengths`` ascend."""
    found, together = [], max(1, GRIDS // len(grid) ** 2)
    for same in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(lengths)) + 1):
        for begin in range(0, len(same), together):
            some = same[begin : begin + together]
            objective = curves.surface(some, grid)
            j, i, series = _local_minima(objective)
            found.append((some[series], grid[i], grid[j], objective[j, i, series]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _hopeful(series: np.ndarray, objective: np.ndarray, rows: int) -> np.ndarray:
    """Which starts can still be the best of their series, of at most ``rows`` rows."""
    lowest = np.full(series.max(initial=0) + 1, np.inf)
    np.minimum.at(lowest, series, objective)
    return np.flatnonzero(objective <= lowest[series] + HOPELESS * rows)


def _descend(curves: Curves, series: np.ndarray, phi: np.ndarray, theta: np.ndarray, stride: int, precision: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Moves each start to the best point around it, in steps of ``stride``, until it is the best one itself. Returns phi, theta and J."""
    around, phi, theta = np.arange(-RADIUS, RADIUS + 1), phi.copy(), theta.copy()
    best, active, rounds = np.full(len(phi), np.inf), np.arange(len(phi)), 0
    while active.size:
        # A start that keeps moving follows a long valley: a wider area then serves several moves.
        reach, rounds = FAR if stride == 1 and rounds >= SHORT else RADIUS, rounds + 1
        steps = np.arange(-reach, reach + 1) * stride
        p, t = (np.clip(x[active] + steps[:, None], -EDGE, EDGE) for x in (phi, theta))
        found = curves.objective(series[active], p, t, precision)
        going, leaving = np.arange(len(active)), []
        up = across = np.full(len(active), reach)
        while going.size:
            rows, columns = around[:, None] + up, around[:, None] + across
            near = found[rows[:, None], columns, going].reshape(-1, len(going))
            place, each = near.argmin(axis=0), np.arange(len(going))
            i, j = np.divmod(place, len(around))
            least, start = near[place, each], active[going]
            up, across = p[rows[i, each], going], t[columns[j, each], going]
            better = least < best[start]
            shifted = better & ((up != phi[start]) | (across != theta[start]))
            best[start[better]], phi[start[better]], theta[start[better]] = least[better], up[better], across[better]
            up, across = up - p[reach, going] + reach, across - t[reach, going] + reach
            inside = (np.maximum(abs(up - reach), abs(across - reach)) <= reach - RADIUS) & shifted
            leaving.append(going[shifted & ~inside])
            going, up, across = going[inside], up[inside], across[inside]
        active = active[np.sort(np.concatenate(leaving))]
    return phi, theta, best


def search(values: np.ndarray, spans: np.ndarray, drivers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """phi and theta of each series, at or near the least J over the lattice, and its drivers' coefficients there. Arguments as in ``columns``."""
    n, count = len(values), 0 if drivers is None else drivers.shape[2]
    phi, theta, found = np.zeros(n), np.zeros(n), np.zeros((n, count))
    gaps = (np.isnan(values) & (np.arange(values.shape[1]) < spans[:, None])).sum(axis=1)
    order = np.lexsort((spans, gaps))
    for same in np.split(order, np.flatnonzero(np.diff(gaps[order])) + 1):
        size = 1 + int(gaps[same[0]]) + count
        chunk = max(1, min(CHUNK, HELD // (nodes(values.shape[1]) * 4 * size * size)))
        for begin in range(0, len(same), chunk):
            rows = same[begin : begin + chunk]
            wide = int(spans[rows].max())
            data, n_missing = columns(values[rows, :wide], spans[rows], None if drivers is None else drivers[rows, :wide])
            lengths, k = spans[rows] - 1, (spans[rows] - gaps[rows] - 1).astype(float)
            curves = Curves(data, n_missing, lengths, k)
            series, p, t, least = _starts(curves, lengths, COARSE if count else DENSE)
            if count:
                # Single precision is enough to come near a minimum, but with drivers too coarse to judge starts by.
                p, t, _ = _descend(curves, series, p, t, WIDE, np.float32)
            else:
                series, p, t = (x[_hopeful(series, least, wide)] for x in (series, p, t))
            p, t, best = _descend(curves, series, p, t, 1, np.float64)
            first = np.lexsort((t, p, best.round(9), series))
            first = first[np.searchsorted(series[first], np.unique(series))]
            phi[rows[series[first]]], theta[rows[series[first]]] = p[first] / LATTICE, t[first] / LATTICE
            if count:
                found[rows] = effects(data, n_missing, lengths, phi[rows], theta[rows])
    return phi, theta, found
