"""Per-series ARIMA(1,1,1) fits and forecasts as Spark jobs.

The fit is the only Python step: series arrays are spread over a fixed number
of partitions (the work is CPU, not bytes, so adaptive coalescing by size
would starve it) and handed to a NumPy kernel through ``mapInArrow``. Means
and intervals are then native column expressions.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.columns import ENERGY_TYPE, ENTITY, YEAR, Z95
from wattcast.functions.forecast_expr import expand_forecasts, forecast_mean
from wattcast.operators import arima_kernel, likelihood_search
from wattcast.operators.reshape import SERIES_KEYS
from wattcast.session import fit_partitions

# Python workers receive the kernel by value, so they need not import this package.
cloudpickle.register_pickle_by_value(arima_kernel)
cloudpickle.register_pickle_by_value(likelihood_search)

FORECAST_COLUMNS = [ENTITY, ENERGY_TYPE, YEAR, "Forecast", "Lower_CI", "Upper_CI"]


def fit_arima(series: DataFrame, fixed: tuple[float, float] | None = None, partitions: int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fit row per series of (Entity, EnergyType, years, values), with the columns ``carry`` passed through.

    status is 'ok', 'constant' (all observed values equal), 'too_few_values'
    (below three observed values), 'duplicate_year' or 'non_finite_value'.
    ``fixed=(phi, theta)`` evaluates those parameters instead of searching.
    """
    n = partitions or fit_partitions(series.sparkSession)
    kernel = arima_kernel.fit_arrow_batches

    def fit(batches, fixed=fixed, carry=carry):
        for batch in batches:
            for fitted in kernel([batch], fixed):
                for name in carry:
                    fitted = fitted.append_column(name, batch.column(name))
                yield fitted

    passed = [f"`{name}` {series.schema[name].dataType.simpleString()}" for name in carry]
    return series.select(*SERIES_KEYS, "years", "values", *carry).repartition(n, *SERIES_KEYS).mapInArrow(
        fit, ", ".join([arima_kernel.OUTPUT_DDL, *passed])
    )


#: A series with fewer values than this gets no forecast, for the reason ``TOO_FEW``.
MIN_VALUES = arima_kernel.MIN_VALUES
TOO_FEW = arima_kernel.STATUS_TOO_FEW


def value_count():
    """Number of known values of a series array."""
    return F.size(F.filter("values", lambda v: v.isNotNull()))


def arima_parameters(fits: DataFrame) -> DataFrame:
    """Parameter and status row per series, as reported to users."""
    return fits.select(
        ENTITY, ENERGY_TYPE, "n_obs", "last_year", "status", "phi", "theta", "sigma2", "objective"
    )


def forecast_failures(fits: DataFrame) -> DataFrame:
    """Series that get no forecast, with the reason; the others are unaffected."""
    return fits.where(~F.col("status").isin("ok", "constant")).select(
        ENTITY, ENERGY_TYPE, F.col("status").alias("reason"), F.col("n_rows"), F.col("n_obs").alias("n_values")
    )


def mean_after(h: Column) -> Column:
    """Forecast ``h`` steps after a fit's last row."""
    return forecast_mean(F.coalesce("phi", F.lit(0.0)), F.col("level"), F.col("a"), h.cast("double"))


def forecast_from_fits(fits: DataFrame, horizon: int = 5, z: float = Z95) -> DataFrame:
    """Forecast rows for every fitted series: Year = last row's Year + 1..horizon."""
    usable = fits.where(F.col("status").isin("ok", "constant"))
    return expand_forecasts(usable, horizon, z).select(*FORECAST_COLUMNS)
