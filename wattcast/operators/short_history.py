"""Figures for areas whose own history is too short to fit: they grow as the fitted areas around them do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.columns import ENERGY_TYPE, ENTITY, YEAR
from wattcast.operators.reshape import SERIES_KEYS

PERIOD = ["region", ENERGY_TYPE, "base_year", YEAR]


def planned_years(short: DataFrame, horizon: int = 5) -> DataFrame:
    """A row for each of the ``horizon`` years after a series' last row, with its last known value and that value's year."""
    points = F.filter(F.arrays_zip("years", "values"), lambda p: p["values"].isNotNull())
    last = F.try_element_at("years", F.lit(-1))
    base = short.withColumn("base", F.try_element_at(points, F.lit(-1))).where("base IS NOT NULL")
    return base.select(
        "region", *SERIES_KEYS, F.explode(F.sequence(last + 1, last + horizon)).alias(YEAR), F.col("base.years").alias("base_year"), F.col("base.values").alias("base_value")
    )


def grow_with_peers(planned: DataFrame, peers: DataFrame) -> DataFrame:
    """Forecasts that grow from ``base_value`` as the summed levels of the region's ``peers`` do.

    ``peers`` has one row per fitted series: ``region``, ``EnergyType`` and ``levels``, a map from year to known or
    forecast value. A peer counts if it has a level in both years. The sums are made once for each pair of years that
    a region needs, however many areas share it. Without peers, or where a sum isn't positive, there is no forecast.
    """
    periods = planned.select(*PERIOD).distinct()
    old, new = (F.try_element_at("levels", F.col(c)) for c in ("base_year", YEAR))
    met = periods.join(peers, ["region", ENERGY_TYPE]).select(*PERIOD, old.alias("old"), new.alias("new")).where("old IS NOT NULL AND new IS NOT NULL")
    sums = met.groupBy(*PERIOD).agg(F.count("*").alias("n_peers"), F.sum("old").alias("old"), F.sum("new").alias("new"))
    growth = F.when((F.col("old") > 0) & (F.col("new") > 0), F.col("new") / F.col("old"))
    grown = planned.join(sums, PERIOD, "left").withColumn("growth", growth)
    return grown.select(ENTITY, ENERGY_TYPE, YEAR, "base_year", "base_value", F.coalesce("n_peers", F.lit(0)).alias("n_peers"), "growth", (F.col("base_value") * F.col("growth")).alias("Forecast"))
