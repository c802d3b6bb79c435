"""Wide to long, series lengths, the history gate and per-series arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.columns import ENERGY_MEASURES, ENERGY_TYPE, ENTITY, URBANIZATION, VALUE, YEAR

SERIES_KEYS = [ENTITY, ENERGY_TYPE]


def unpivot_measures(panel: DataFrame, measures: list[str] = ENERGY_MEASURES) -> DataFrame:
    """Long panel: one row per (Entity, Year, measure); NULL values keep their rows."""
    return panel.unpivot([ENTITY, YEAR, URBANIZATION], measures, ENERGY_TYPE, VALUE).select(
        ENTITY, YEAR, URBANIZATION, ENERGY_TYPE, VALUE
    )


def series_lengths(long: DataFrame) -> DataFrame:
    """Rows (NULL values included), non-NULL values and year span per series."""
    return long.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("count"),
        F.count(VALUE).alias("n_values"),
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
    )


def eligible_series(long: DataFrame, min_rows: int = 5) -> DataFrame:
    """Rows of series with at least ``min_rows`` rows, each with its series' row count.

    A window count replaces aggregate-and-join-back: one shuffle, one scan.
    Rows with a NULL key never match a series and are dropped.
    """
    w = Window.partitionBy(*SERIES_KEYS)
    return (
        long.where(F.col(ENTITY).isNotNull() & F.col(ENERGY_TYPE).isNotNull())
        .withColumn("count", F.count(F.lit(1)).over(w))
        .where(F.col("count") >= min_rows)
        .select(ENTITY, ENERGY_TYPE, "count", YEAR, URBANIZATION, VALUE)
    )


def series_arrays(eligible: DataFrame) -> DataFrame:
    """One row per series: its (Year, Value) points ascending by Year, NULLs kept."""
    return (
        eligible.groupBy(*SERIES_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(YEAR), F.col(VALUE)))).alias("points"))
        .select(*SERIES_KEYS, "points", F.size("points").alias("n_points"))
    )


def _field(name: str):
    return lambda r: r[name]


def panel_series(panel: DataFrame, min_rows: int = 5, measures: list[str] = ENERGY_MEASURES) -> DataFrame:
    """Series arrays straight from the wide panel, with one shuffle.

    Every measure of an entity has one row per panel row, so all seven series
    of an entity share its row count: the history gate is applied per entity,
    and the seven arrays are cut from one ordered list of panel rows. An
    entity holds at most one row per year, so the list is small and bounded.
    Output: Entity, EnergyType, years array<int>, values array<double>.
    """
    rows = panel.where(F.col(ENTITY).isNotNull() & F.col(YEAR).isNotNull()).groupBy(ENTITY).agg(
        F.sort_array(F.collect_list(F.struct(YEAR, *measures))).alias("rows")
    )
    rows = rows.where(F.size("rows") >= min_rows)
    per_measure = F.array(
        *[F.struct(F.lit(m).alias(ENERGY_TYPE), F.transform("rows", _field(m)).alias("values")) for m in measures]
    )
    return rows.select(
        ENTITY, F.transform("rows", lambda r: r[YEAR]).alias("years"), F.inline(per_measure)
    ).select(ENTITY, ENERGY_TYPE, "years", "values")
