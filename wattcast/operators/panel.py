"""Typing, validation and assembly of the wide (Entity, Year) modelling panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.columns import (
    ENTITY,
    GENERATION,
    NON_RENEWABLES,
    OTHER,
    PANEL_COLUMNS,
    PANEL_MEASURES,
    PANEL_SOURCE_COLUMNS,
    SOLAR,
    TOTAL_RENEWABLES,
    URBANIZATION,
    WIND,
    YEAR,
    HYDRO,
)
from wattcast.functions.parsing import finite_or_null, parse_measure, parse_year


def cast_panel_measures(raw: DataFrame) -> DataFrame:
    """Typed panel: year and the eight measures parsed from text, columns renamed.

    Keeps every row, repeats and NULL entities included; the entity text is
    kept byte for byte. Unparseable text becomes NULL; NaN and infinities stay.
    """
    entity, year, *measures = PANEL_SOURCE_COLUMNS
    return raw.select(
        F.col(entity).alias(ENTITY),
        parse_year(year).alias(YEAR),
        *[parse_measure(src).alias(dst) for src, dst in zip(measures, PANEL_MEASURES)],
    )


def _finite_keyed(typed: DataFrame) -> DataFrame:
    return typed.where(F.col(ENTITY).isNotNull() & F.col(YEAR).isNotNull()).select(
        ENTITY, YEAR, *[finite_or_null(m).alias(m) for m in PANEL_MEASURES]
    )


def version_bounds(typed: DataFrame) -> DataFrame:
    """Least and greatest measure row per (Entity, Year), NaN and infinities as NULL.

    The two bounds are equal exactly when every row of the key is the same, so
    one aggregate with a constant-size buffer finds repeats and conflicts; it
    combines map-side, so a key repeated many times costs no shuffle volume.
    """
    row = F.struct(*PANEL_MEASURES)
    return _finite_keyed(typed).groupBy(ENTITY, YEAR).agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("n_rows")
    )


def clean_energy_panel(typed: DataFrame) -> DataFrame:
    """One row per (Entity, Year): NULL keys dropped, non-finite figures set to
    NULL, repeats collapsed, and keys with several different rows dropped."""
    return (
        version_bounds(typed)
        .where(F.col("lo").eqNullSafe(F.col("hi")))
        .select(ENTITY, YEAR, *[F.col(f"lo.{m}").alias(m) for m in PANEL_MEASURES])
    )


def conflicting_keys(typed: DataFrame) -> DataFrame:
    """(Entity, Year) keys dropped for differing rows, with their distinct row count."""
    x = _finite_keyed(typed)
    bounds = version_bounds(typed).where(~F.col("lo").eqNullSafe(F.col("hi"))).select(ENTITY, YEAR)
    versions = x.join(bounds, [ENTITY, YEAR], "left_semi").distinct()
    return versions.groupBy(ENTITY, YEAR).agg(F.count(F.lit(1)).alias("n_versions"))


def assemble_panel(production: DataFrame, generation: DataFrame, population: DataFrame) -> DataFrame:
    """Merge the current extracts into the wide panel with derived columns.

    Inner joins on exact entity text and Year. Total renewables is the sum of
    the four sources (NULL if any is NULL); non-renewables is generation minus
    that total; urbanization is 100 * urban / (urban + rural), NULL when either
    is NULL or the sum is zero. Each input has one row per (entity, Year), so
    the joins reuse the partitioning of the aggregates that produced them.
    """
    p = production.select(
        F.col("entity").alias(ENTITY),
        YEAR,
        F.col("electricity_from_wind_twh").alias(WIND),
        F.col("electricity_from_hydro_twh").alias(HYDRO),
        F.col("electricity_from_solar_twh").alias(SOLAR),
        F.col("other_renewables_twh").alias(OTHER),
    )
    g = generation.select(F.col("entity").alias(ENTITY), YEAR, F.col("electricity_generation_twh").alias(GENERATION))
    u = population.select(F.col("entity").alias(ENTITY), YEAR, "urban_population", "rural_population")
    return with_derived(p.join(g, [ENTITY, YEAR], "inner").join(u, [ENTITY, YEAR], "inner")).select(*PANEL_COLUMNS)


def with_derived(measured: DataFrame) -> DataFrame:
    """Adds the totals and urbanization to rows that have the sources, generation and both populations."""
    urban = F.col("urban_population")
    return (
        measured.withColumn(TOTAL_RENEWABLES, F.col(WIND) + F.col(HYDRO) + F.col(SOLAR) + F.col(OTHER))
        .withColumn(NON_RENEWABLES, F.col(GENERATION) - F.col(TOTAL_RENEWABLES))
        .withColumn(URBANIZATION, F.lit(100.0) * F.try_divide(urban, urban + F.col("rural_population")))
    )
