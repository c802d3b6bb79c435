"""Versions of the merged panel, each with the time from which and until which it held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.columns import ENTITY, EXTRACT_MEASURES, GENERATION, HYDRO, LOADED_AT, OTHER, PANEL_MEASURES, SOLAR, WIND, YEAR
from wattcast.operators.panel import with_derived
from wattcast.operators.versions import typed_extract

#: Panel names of the extracts' columns, where they differ.
PANEL_NAMES = {
    "electricity_from_wind_twh": WIND,
    "electricity_from_hydro_twh": HYDRO,
    "electricity_from_solar_twh": SOLAR,
    "other_renewables_twh": OTHER,
    "electricity_generation_twh": GENERATION,
}


def panel_history(extracts: dict[str, DataFrame]) -> DataFrame:
    """One row per area, year and unbroken period with the same measures: ``valid_from``, ``valid_to`` (NULL: still valid).

    An area-year begins once every extract has a row for it. Each load changes only the extract it belongs to, so
    the panel at a load is the latest version of each extract up to then. Loads are reduced to one version per
    area-year before they are put in order; loads that change no measure start no period. The rows are dealt by
    area-year once: both steps need all loads of an area-year in one place and in the same order.
    """

    def loads(table: str) -> DataFrame:
        typed = typed_extract(extracts[table].drop("code"), EXTRACT_MEASURES[table])
        return typed.select("entity", YEAR, LOADED_AT, F.struct("year_text", *EXTRACT_MEASURES[table]).alias(table))

    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [loads(t) for t in extracts])
    changes = every.repartition("entity", YEAR).groupBy("entity", YEAR, LOADED_AT).agg(*[F.min(t).alias(t) for t in extracts])
    in_order = Window.partitionBy("entity", YEAR).orderBy(LOADED_AT)
    known = changes.select("entity", YEAR, LOADED_AT, *[F.last(t, ignorenulls=True).over(in_order).alias(t) for t in extracts])
    complete = known.where(reduce(lambda a, b: a & b, [F.col(t).isNotNull() for t in extracts]))
    measured = complete.select("entity", YEAR, LOADED_AT, *[F.col(f"{t}.{m}").alias(PANEL_NAMES.get(m, m)) for t in extracts for m in EXTRACT_MEASURES[t]])
    panel = with_derived(measured).select("entity", YEAR, LOADED_AT, F.struct(*PANEL_MEASURES).alias("row"))
    starts = panel.withColumn("before", F.lag("row").over(in_order)).where(~F.col("row").eqNullSafe(F.col("before")))
    return starts.select(F.col("entity").alias(ENTITY), YEAR, F.col(LOADED_AT).alias("valid_from"), F.lead(LOADED_AT).over(in_order).alias("valid_to"), "row.*")


def panel_as_of(history: DataFrame, instant: str) -> DataFrame:
    """The panel as it stood at ``instant``, loads of that very moment included."""
    at = F.lit(instant).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
