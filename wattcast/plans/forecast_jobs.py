"""Per-series ARIMA(1,1,1) forecasting jobs and the views built on them."""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from wattcast.functions.forecast_expr import expand_forecasts
from wattcast.columns import ENERGY_TYPE, ENTITY, GENERATION, TOTAL_RENEWABLES, VALUE, YEAR
from wattcast.operators import analytics, forecast, reshape
from wattcast.plans.tables import folder
from wattcast.session import warehouse_dir
from wattcast.sources.catalog import check_columns, replace_table, write_csv_folder

log = logging.getLogger(__name__)

KEYS = [ENTITY, ENERGY_TYPE]

PUBLISH_SOURCE_SCHEMA = StructType(
    [
        StructField(ENTITY, StringType()),
        StructField(ENERGY_TYPE, StringType()),
        StructField(YEAR, IntegerType()),
        StructField("Forecast", DoubleType()),
        StructField("Lower_CI", DoubleType()),
        StructField("Upper_CI", DoubleType()),
    ]
)


def eligible_arrays(spark: SparkSession, tables_dir, min_rows: int = 5) -> DataFrame:
    """Series arrays (years, values) of every series with at least ``min_rows`` rows."""
    return reshape.panel_series(folder(tables_dir).clean_panel(spark), min_rows)


def series_fits(spark: SparkSession, tables_dir, min_rows: int = 5, fixed=None) -> DataFrame:
    return forecast.fit_arima(eligible_arrays(spark, tables_dir, min_rows), fixed)


def arima_parameters(spark: SparkSession, tables_dir) -> DataFrame:
    """Fitted phi, theta, sigma2 and objective with a status per eligible series."""
    return forecast.arima_parameters(series_fits(spark, tables_dir))


def _fittable(arrays: DataFrame) -> DataFrame:
    """Series with enough values to be fitted."""
    return arrays.where(forecast.value_count() >= forecast.MIN_VALUES)


def forecast_failures(spark: SparkSession, tables_dir) -> DataFrame:
    """Eligible series that get no forecast, found by counting values; nothing is fitted."""
    short = eligible_arrays(spark, tables_dir).where(forecast.value_count() < forecast.MIN_VALUES)
    return short.select(*KEYS, F.lit(forecast.TOO_FEW).alias("reason"), F.size("years").cast("long").alias("n_rows"), forecast.value_count().cast("long").alias("n_values"))


def forecasts(spark: SparkSession, tables_dir, horizon: int = 5) -> DataFrame:
    """Forecast rows of every fitted series, not written anywhere."""
    return forecast.forecast_from_fits(series_fits(spark, tables_dir), horizon)


def _complete_series_forecast(spark, tables_dir, phi, theta, horizon):
    arrays = eligible_arrays(spark, tables_dir).where(F.forall("values", lambda v: v.isNotNull()))
    fits = forecast.fit_arima(arrays, fixed=(phi, theta))
    return forecast.forecast_from_fits(fits, horizon)


def arima_fixed_forecast(spark: SparkSession, tables_dir, phi: float = 0.5, theta: float = 0.3,
                         horizon: int = 5) -> DataFrame:
    """Forecasts at fixed parameters for series without missing values."""
    return _complete_series_forecast(spark, tables_dir, phi, theta, horizon)


def naive_forecast_baseline(spark: SparkSession, tables_dir, horizon: int = 5) -> DataFrame:
    """Random-walk forecasts (phi = theta = 0) for series without missing values."""
    return _complete_series_forecast(spark, tables_dir, 0.0, 0.0, horizon)


def long_horizon_forecast(spark: SparkSession, tables_dir, horizon: int = 15) -> DataFrame:
    return forecasts(spark, tables_dir, horizon)


def forecast_preview(spark: SparkSession, tables_dir, n: int = 20) -> DataFrame:
    """The first ``n`` forecast rows by Entity, EnergyType and Year; only the series they need are fitted."""
    horizon = 5
    first = _fittable(eligible_arrays(spark, tables_dir)).orderBy(*KEYS).limit(-(-n // horizon))
    return forecast.forecast_from_fits(forecast.fit_arima(first, partitions=1), horizon).orderBy(ENTITY, ENERGY_TYPE, YEAR).limit(n)


def series_forecast_lookup(spark: SparkSession, tables_dir, entity: str = "World",
                           energy_type: str = TOTAL_RENEWABLES) -> DataFrame:
    """Forecast rows of one series; the filter is applied before fitting."""
    panel = folder(tables_dir).clean_panel(spark).where(F.col(ENTITY) == entity)
    arrays = reshape.panel_series(panel).where(F.col(ENERGY_TYPE) == energy_type)
    return forecast.forecast_from_fits(forecast.fit_arima(arrays, partitions=1))


def forecast_with_history(spark: SparkSession, tables_dir) -> DataFrame:
    """Observed history and forecasts of every fitted series, stacked with a Period label."""
    tables = folder(tables_dir)
    series = _fittable(reshape.panel_series(tables.clean_panel(spark)))
    fits = forecast.fit_arima(series)
    null = F.lit(None).cast("double")
    history = series.select(*KEYS, F.inline(F.arrays_zip(F.col("years").alias(YEAR), F.col("values").alias(VALUE)))).select(
        *KEYS, YEAR, F.col(VALUE), null.alias("Lower_CI"), null.alias("Upper_CI"), F.lit("Historical").alias("Period")
    )
    ahead = forecast.forecast_from_fits(fits).select(
        *KEYS, YEAR, F.col("Forecast").alias(VALUE), "Lower_CI", "Upper_CI", F.lit("Forecast").alias("Period")
    )
    return history.unionByName(ahead)


def forecast_renewable_share(spark: SparkSession, tables_dir) -> DataFrame:
    """Forecast renewables over forecast generation per area and future year."""
    series = reshape.panel_series(folder(tables_dir).clean_panel(spark), measures=[TOTAL_RENEWABLES, GENERATION])
    f = forecast.forecast_from_fits(forecast.fit_arima(series))
    wide = f.groupBy(ENTITY, YEAR).agg(
        F.max(F.when(F.col(ENERGY_TYPE) == TOTAL_RENEWABLES, F.col("Forecast"))).alias("renewables"),
        F.max(F.when(F.col(ENERGY_TYPE) == GENERATION, F.col("Forecast"))).alias("generation"),
        F.count(F.lit(1)).alias("n"),
    )
    return wide.where(F.col("n") == 2).select(
        ENTITY, YEAR, "renewables", "generation", F.try_divide(F.col("renewables"), F.col("generation")).alias("share")
    )


def period_label(df: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Adds Period: 'Historical' when Year <= as_of_year (default: this year), else 'Forecast'."""
    as_of = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    return df.withColumn("Period", F.when(F.col(YEAR) <= as_of, F.lit("Historical")).otherwise(F.lit("Forecast")))


def default_export_path(spark: SparkSession) -> str:
    return os.path.join(warehouse_dir(spark), "exports", "energy_forecasts_csv")


def energy_forecast_run(spark: SparkSession, tables_dir, table: str = "energy_forecasts",
                        export_path: str | None = None, failures_table: str = "forecast_failures",
                        as_of_year: int | None = None, horizon: int = 5) -> DataFrame:
    """Forecast job: fit every eligible series, replace ``table`` with five
    forecasts per series, record failed series and export a labelled CSV.

    The fits are persisted because three sinks read them; the returned
    DataFrame reads the written table, so it does not refit.
    """
    fits = series_fits(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        failures = replace_table(forecast.forecast_failures(fits), failures_table)
        n_failed = failures.count()
        if n_failed:
            log.warning("%d series could not be forecast; see table %s", n_failed, failures_table)
        out = replace_table(forecast.forecast_from_fits(fits, horizon), table)
    finally:
        fits.unpersist()
    write_csv_folder(period_label(out, as_of_year), export_path or default_export_path(spark))
    return out


def forecast_csv_export(spark: SparkSession, tables_dir, path: str | None = None,
                        as_of_year: int | None = None) -> DataFrame:
    """Export job: forecasts with a Period label as a headered CSV folder; returns what was written."""
    target = path or default_export_path(spark)
    labelled = period_label(forecasts(spark, tables_dir), as_of_year)
    write_csv_folder(labelled, target)
    schema = "Entity string, EnergyType string, Year int, Forecast double, Lower_CI double, Upper_CI double, Period string"
    return spark.read.schema(schema).option("header", True).csv(target)


def publish_forecasts(df: DataFrame, target: str = "serving.energy_forecasts") -> DataFrame:
    """Replace the serving table under its fixed schema, Year as decimal text.

    The six mapped source columns and their types are checked before the
    target is touched; a second run with the same input leaves the same rows.
    """
    check_columns(df, PUBLISH_SOURCE_SCHEMA)
    rows = df.select(ENTITY, ENERGY_TYPE, F.col(YEAR).cast("string").alias(YEAR), "Forecast", "Lower_CI", "Upper_CI")
    return replace_table(rows, target)


def publish_forecasts_serving(spark: SparkSession, tables_dir, target: str = "serving.energy_forecasts") -> DataFrame:
    """Publish job: compute the forecasts and replace the serving table with them."""
    return publish_forecasts(forecasts(spark, tables_dir), target)


def split_for_backtest(series: DataFrame, holdout: int = 5, min_rows: int = 10) -> DataFrame:
    """Series of at least ``min_rows`` rows without their last ``holdout`` ones, which become ``held_years`` and ``held_values``."""
    n = F.size("years")
    return series.where(n >= min_rows).withColumns({
        "held_years": F.slice("years", n - holdout + 1, F.lit(holdout)),
        "held_values": F.slice("values", n - holdout + 1, F.lit(holdout)),
        "years": F.slice("years", F.lit(1), n - holdout),
        "values": F.slice("values", F.lit(1), n - holdout),
    })


def forecast_backtest(spark: SparkSession, tables_dir, holdout: int = 5, min_rows: int = 10) -> DataFrame:
    """Refit each series of at least ``min_rows`` rows without its last ``holdout``
    rows and compare step h's forecast with the h-th held-out row."""
    return backtest(eligible_arrays(spark, tables_dir), holdout, min_rows)


def backtest(series: DataFrame, holdout: int = 5, min_rows: int = 10) -> DataFrame:
    """As ``forecast_backtest``, for given series arrays."""
    held = ("held_years", "held_values")
    fits = forecast.fit_arima(split_for_backtest(series, holdout, min_rows), carry=held).where(F.col("status").isin("ok", "constant"))
    step = F.col("h") - 1
    ahead = expand_forecasts(fits, holdout, keys=(*KEYS, *held)).select(
        *KEYS, "h", F.get("held_years", step).alias(YEAR), F.get("held_values", step).alias("actual"), "Forecast", "Lower_CI", "Upper_CI"
    )
    return ahead.where(F.col("actual").isNotNull()).select(
        *KEYS,
        "h",
        YEAR,
        "actual",
        "Forecast",
        "Lower_CI",
        "Upper_CI",
        F.abs(F.col("Forecast") - F.col("actual")).alias("abs_error"),
        ((F.col("Lower_CI") <= F.col("actual")) & (F.col("actual") <= F.col("Upper_CI"))).alias("covered"),
    )


def backtest_interval_coverage(spark: SparkSession, tables_dir) -> DataFrame:
    """Interval coverage, MAE and MAPE of the holdout check per measure and step."""
    bt = forecast_backtest(spark, tables_dir)
    return bt.groupBy(ENERGY_TYPE, "h").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("covered").cast("double")).alias("coverage"),
        F.avg("abs_error").alias("mae"),
        F.avg(F.when(F.col("actual") != 0, F.col("abs_error") / F.abs(F.col("actual")))).alias("mape"),
    )


def regional_forecast_totals(spark: SparkSession, tables_dir) -> DataFrame:
    """Area forecasts summed by world region, energy measure and future year."""
    tables = folder(tables_dir)
    regions = analytics.entity_regions(tables.current_codes(spark), tables.countries(spark))
    placed = eligible_arrays(spark, tables).join(regions, ENTITY, "left_semi")
    f = forecast.forecast_from_fits(forecast.fit_arima(placed)).join(regions, ENTITY, "inner")
    return f.groupBy("region", ENERGY_TYPE, YEAR).agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("Forecast").alias("forecast_total")
    )


def forecast_accuracy_by_region(spark: SparkSession, tables_dir, holdout: int = 5) -> DataFrame:
    """Where forecasts can be trusted: held-out errors and interval coverage by world region and measure.

    ``naive_mae`` is the error of repeating each series' last known value; forecasts add something
    where ``mae`` is below it.
    """
    tables = folder(tables_dir)
    regions = analytics.entity_regions(tables.current_codes(spark), tables.countries(spark))
    series = eligible_arrays(spark, tables).join(regions, ENTITY, "left_semi")
    known = F.filter(F.slice("values", F.lit(1), F.size("values") - holdout), lambda v: v.isNotNull())
    last = series.where(F.size("values") > holdout).select(*KEYS, F.try_element_at(known, F.lit(-1)).alias("last"))
    rows = backtest(series, holdout).join(regions, ENTITY).join(last, KEYS)
    return rows.groupBy("region", ENERGY_TYPE).agg(
        F.count_distinct(ENTITY).alias("n_areas"),
        F.count("*").alias("n"),
        F.avg(F.col("covered").cast("double")).alias("coverage"),
        F.avg("abs_error").alias("mae"),
        F.try_divide(F.sum("abs_error"), F.sum(F.abs("actual"))).alias("relative_error"),
        F.avg(F.abs(F.col("actual") - F.col("last"))).alias("naive_mae"),
    )
