"""Regression on outside drivers with ARIMA(1,1,1) errors, fitted to every series at once.

``value = b . drivers + u`` with u under the model of ``arima_kernel``; b, phi and theta are fitted together.
A row without its value or one of its drivers is a missing observation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions.forecast_expr import forecast_mean, forecast_variance
from wattcast.operators import arima_kernel, likelihood_search
from wattcast.operators.reshape import SERIES_KEYS
from wattcast.session import fit_partitions

for _module in (arima_kernel, likelihood_search):
    cloudpickle.register_pickle_by_value(_module)

STATE = ["phi", "theta", "sigma2", "level", "a", "c_yy", "c_yu", "c_uu"]


def align_drivers(series: DataFrame, drivers: DataFrame, measures: list[str], years: dict[str, str]) -> DataFrame:
    """Adds to each series the drivers of its area, one array of arrays for each column of years.

    ``drivers`` has one row per ``entity`` and ``Year``. ``years`` maps a column of years to the name of the new
    column; years without drivers give arrays of NULLs.
    """
    row = F.struct("Year", F.array(*measures).alias("drivers"))
    known = drivers.groupBy(F.col("entity").alias("Entity")).agg(F.map_from_entries(F.collect_list(row)).alias("known"))
    nothing = F.array(*[F.lit(None).cast("double")] * len(measures))

    def at(column: str) -> Column:
        return F.transform(column, lambda y: F.coalesce(F.try_element_at("known", y), nothing))

    return series.join(known, "Entity", "left").withColumns({new: at(column) for column, new in years.items()}).drop("known")


def _padded(series: pa.ListArray, drivers: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values (series, rows) and drivers (series, rows, drivers), NaN where missing or past a series' end, and the rows of each series."""
    lengths = pc.list_value_length(series).fill_null(0).to_numpy(zero_copy_only=False)
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    given = drivers.flatten()
    flat = given.flatten().to_numpy(zero_copy_only=False).reshape(len(given), -1)
    values, aligned = np.full(inside.shape, np.nan), np.full((*inside.shape, flat.shape[1]), np.nan)
    values[inside], aligned[inside] = series.flatten().to_numpy(zero_copy_only=False), flat
    return values, aligned, lengths


def _fit(values: np.ndarray, drivers: np.ndarray, lengths: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """State after the last row (series, ``STATE``) and effects (series, drivers); NaN where the drivers can't be told apart."""
    usable = ~np.isnan(values) & ~np.isnan(drivers).any(axis=2)
    state, effects = np.full((len(values), len(STATE)), np.nan), np.full((len(values), drivers.shape[2]), np.nan)
    known, first = usable.sum(axis=1), usable.argmax(axis=1)
    moves = np.where(usable[:, :, None], drivers - drivers[np.arange(len(values)), first][:, None], 0.0)
    scales = np.abs(moves).max(axis=1)
    rows = np.flatnonzero((known >= min_rows) & (scales > 0).all(axis=1))
    rank = np.linalg.matrix_rank(moves[rows] / scales[rows, None], tol=1e-9 * np.sqrt(known[rows]))
    rows = rows[rank == drivers.shape[2]]
    values = np.where(usable, values, np.nan)
    level = values[rows, first[rows]]
    flat = (np.isnan(values[rows]) | (values[rows] == level[:, None])).all(axis=1)
    effects[rows[flat]] = 0.0
    state[rows[flat], 2:] = 0.0
    state[rows[flat], STATE.index("level")] = level[flat]
    rows = rows[~flat]
    if not rows.size:
        return state, effects
    # From here on every series starts at its first usable row.
    place = first[rows, None] + np.arange(values.shape[1])
    past, place = place >= values.shape[1], np.minimum(place, values.shape[1] - 1)
    y = np.where(past, np.nan, values[rows[:, None], place])
    x = np.nan_to_num(drivers[rows[:, None], place])
    observed = ~np.isnan(y)
    spans = values.shape[1] - observed[:, ::-1].argmax(axis=1)
    phi, theta, scaled = likelihood_search.search(y, spans, x / scales[rows, None])
    effects[rows] = scaled / scales[rows]
    rest = np.where(observed, y - np.einsum("nrd,nd->nr", x, effects[rows]), 0.0)
    remaining = lengths[rows] - first[rows]
    for length in np.unique(remaining):
        some = np.flatnonzero(remaining == length)
        _, s, k, last = arima_kernel.kalman(rest[some, :length], observed[some, :length], phi[some, None], theta[some, None])
        state[rows[some]] = np.column_stack([phi[some], theta[some], s / k, *(last[c] for c in STATE[3:])])
    return state, effects


def fit_with_drivers(series: DataFrame, min_rows: int = 10, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fits series of (Entity, EnergyType, values, drivers): ``effects`` (b), the parameters and the state after the last row.

    ``effects`` is NULL with fewer than ``min_rows`` complete rows, or if these don't determine b. Constant values
    have no effects and NULL phi and theta. Columns ``carry`` are passed through.
    """
    kept = [*SERIES_KEYS, *carry]
    types = ", ".join(f"`{c}` {series.schema[c].dataType.simpleString()}" for c in kept)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                state, effects = _fit(*_padded(batch.column("values"), batch.column("drivers")), min_rows)
                columns = {c: batch.column(c) for c in kept} | {c: pa.array(state[:, i], pa.float64(), from_pandas=True) for i, c in enumerate(STATE)}
                clear = ~np.isnan(effects).any(axis=1)
                yield pa.RecordBatch.from_pydict(columns | {"effects": pa.array([b if c else None for b, c in zip(effects.tolist(), clear, strict=True)], pa.list_(pa.float64()))})

    spread = series.select(*dict.fromkeys([*kept, "values", "drivers"])).repartition(fit_partitions(series.sparkSession), *SERIES_KEYS)
    return spread.mapInArrow(fit, f"{types}, {', '.join(f'{c} double' for c in STATE)}, effects array<double>")


def forecast_at(h: Column, drivers: Column) -> tuple[Column, Column]:
    """Mean and variance ``h`` steps after a fit's last row, given that step's drivers; b itself is taken as known."""
    phi, theta = F.coalesce("phi", F.lit(0.0)), F.coalesce("theta", F.lit(0.0))
    part = F.aggregate(F.zip_with("effects", drivers, lambda b, x: b * x), F.lit(0.0), lambda a, b: a + b)
    variance = forecast_variance(phi, theta, F.col("sigma2"), F.col("c_yy"), F.col("c_yu"), F.col("c_uu"), h)
    return forecast_mean(phi, F.col("level"), F.col("a"), h) + part, F.greatest(variance, F.lit(0.0))
