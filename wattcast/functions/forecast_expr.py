"""ARIMA(1,1,1) forecast means and intervals as native column expressions.

A fitted series is summarised by its parameters (phi, theta, sigma2) and the
filter state after its last row: ``level`` (expected level), ``a`` (expected
next difference) and the scaled covariances ``c_yy``, ``c_yu``, ``c_uu`` of
the level and the next difference. With g(h) = (1 - phi^h) / (1 - phi):

    mean(h)     = level + g(h) * a
    variance(h) = sigma2 * (sum_{j<h} (1 + (phi + theta) g(j))^2
                            + c_yy + 2 g(h) c_yu + g(h)^2 c_uu)

For a series without missing values c_yy = c_yu = 0 and c_uu = r - 1, the
innovations form. The sum has a closed form, so the whole forecast stays in
generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattcast.columns import Z95


def growth(phi: Column, h: Column) -> Column:
    """g(h) = 1 + phi + ... + phi^(h-1)."""
    return (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi)


def psi_square_sum(phi: Column, theta: Column, h: Column) -> Column:
    """sum_{j=0}^{h-1} (1 + (phi + theta) g(j))^2 in closed form."""
    d = (phi + theta) / (F.lit(1.0) - phi)
    b = F.lit(1.0) + d
    return (
        h * b * b
        - F.lit(2.0) * b * d * growth(phi, h)
        + d * d * (F.lit(1.0) - F.pow(phi, F.lit(2.0) * h)) / (F.lit(1.0) - phi * phi)
    )


def forecast_mean(phi: Column, level: Column, a: Column, h: Column) -> Column:
    return level + growth(phi, h) * a


def forecast_variance(phi, theta, sigma2, c_yy, c_yu, c_uu, h) -> Column:
    g = growth(phi, h)
    return sigma2 * (psi_square_sum(phi, theta, h) + c_yy + F.lit(2.0) * g * c_yu + g * g * c_uu)


def expand_forecasts(fits, horizon: int, z: float = Z95, keys=("Entity", "EnergyType")):
    """One row per fitted series and step h = 1..horizon.

    ``fits`` needs the key columns, ``last_year``, ``phi``, ``theta``,
    ``sigma2``, ``level``, ``a``, ``c_yy``, ``c_yu`` and ``c_uu``. A series
    fitted as constant carries NULL parameters and zero state, giving a flat
    forecast with zero-width bounds.
    """
    phi = F.coalesce(F.col("phi"), F.lit(0.0))
    theta = F.coalesce(F.col("theta"), F.lit(0.0))
    h = F.col("h").cast("double")
    mean = forecast_mean(phi, F.col("level"), F.col("a"), h)
    var = forecast_variance(phi, theta, F.col("sigma2"), F.col("c_yy"), F.col("c_yu"), F.col("c_uu"), h)
    half = F.lit(z) * F.sqrt(F.greatest(var, F.lit(0.0)))
    return (
        fits.select(*keys, "last_year", "phi", "theta", "sigma2", "level", "a", "c_yy", "c_yu", "c_uu",
                    F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
        .select(
            *keys,
            (F.col("last_year") + F.col("h")).cast("int").alias("Year"),
            mean.alias("Forecast"),
            (mean - half).alias("Lower_CI"),
            (mean + half).alias("Upper_CI"),
            F.col("h").cast("int").alias("h"),
        )
    )
