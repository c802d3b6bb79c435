"""Versions of the panel against panels built from the loads up to a moment; driver effects against NumPy."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from wattcast.operators.panel_history import panel_history
from wattcast.plans import forecast_jobs, history_jobs
from wattcast.sources.tables import extract_schema


def test_history_deals_rows_once_and_keeps_odd_ones(spark):
    """Made-up loads: one row twice, one area without a name, two spellings of a year in one load, a bad year, a NULL figure."""

    def extract(table, rows):
        texts = [c for c in extract_schema(table).names if c != "loaded_at"]
        loaded = [(*r[:-1], datetime(2025, 1, r[-1])) for r in rows]
        return spark.createDataFrame([r for r in loaded for _ in range(2)], ", ".join(f"{c} string" for c in texts) + ", loaded_at timestamp_ntz")

    history = panel_history({
        "renewable_production": extract("renewable_production", [("A", None, "2020", "1", "2", "3", "4", 1), (None, None, "2020", "1", "1", "1", "1", 1), ("A", None, "year", "9", "9", "9", "9", 9)]),
        "electricity_generation": extract("electricity_generation", [("A", None, "2020", "20", 2), ("A", None, " 2020", "30", 2), ("A", None, "2020", None, 4), (None, None, "2020", "5", 1)]),
        "urban_rural_population": extract("urban_rural_population", [("A", None, "2020", "1", "3", 1), ("A", None, "2020", "2", "6", 3), (None, None, "2020", "1", "1", 2)]),
    })
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    rows = history.select("Entity", "Year", F.day("valid_from"), F.day("valid_to"), "Electricity_generation_TWh", "Urbanization").collect()
    assert sorted(map(tuple, rows), key=str) == [("A", 2020, 2, 4, 30.0, 25.0), ("A", 2020, 4, None, None, 25.0), (None, 2020, 2, None, 5.0, 50.0)]


def test_past_forecasts_can_be_repeated(spark, sf0001):
    history_jobs.panel_version_history(spark, sf0001)
    now = forecast_jobs.naive_forecast_baseline(spark, history_jobs.PastPanel(sf0001)).count()
    assert now > 0 == forecast_jobs.naive_forecast_baseline(spark, history_jobs.PastPanel(sf0001, instant="1990-01-01 00:00:00")).count()


def measured_rows(spark, rows):
    return spark.createDataFrame(rows, "entity string, region string, Year int, electricity_generation_twh double, mean_temperature_c double, gdp_per_capita_usd double, electricity_price_usd_mwh double")
