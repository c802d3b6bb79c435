"""The whole refresh, revised forecasts, regional outlook and forecasts that add up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from wattcast.operators.short_history import grow_with_peers, planned_years
from wattcast.plans.tables import folder

KEYS = ["Entity", "EnergyType", "Year"]


def test_peers_need_both_years(spark):
    short = spark.createDataFrame([("N", "A", "wind", [2000, 2001], [4.0, None]), ("N", "B", "hydro", [2000], [1.0]), ("N", "C", "wind", [2000], [None])], "region string, Entity string, EnergyType string, years array<int>, values array<double>")
    peers = spark.createDataFrame([("N", "wind", {2000: 2.0, 2002: 3.0}), ("N", "wind", {2000: 2.0, 2002: 5.0, 2003: None}), ("N", "wind", {2002: 9.0}), ("N", "hydro", {2000: -1.0, 2001: 2.0})], "region string, EnergyType string, levels map<int,double>")
    got = grow_with_peers(planned_years(short, 2), peers).orderBy("Entity", "Year").collect()
    assert [tuple(r) for r in got] == [("A", "wind", 2002, 2000, 4.0, 2, 2.0, 8.0), ("A", "wind", 2003, 2000, 4.0, 0, None, None), ("B", "hydro", 2001, 2000, 1.0, 1, None, None), ("B", "hydro", 2002, 2000, 1.0, 0, None, None)]


def test_areas_are_placed_without_reading_measures(spark, tmp_path):
    rows = [("A", "OLD", "2020", "1", "2024-01-01"), ("A", "NEW", "2020", "2", "2025-01-01"), ("B", "Y", "2020", "3", "2024-01-01"), ("B", "X", "2020", "4", "2024-01-01"), ("C", "Z", "n/a", "5", "2024-01-01")]
    raw = spark.createDataFrame(rows, "entity string, code string, year string, electricity_from_wind_twh string, loaded_at string")
    raw.withColumn("loaded_at", raw["loaded_at"].cast("timestamp_ntz")).write.parquet(str(tmp_path / "renewable_production.parquet"))
    tables = folder(str(tmp_path))
    codes = tables.current_codes(spark)
    assert sorted((r["entity"], r["code"]) for r in codes.collect()) == [("A", "NEW"), ("B", "X")]
    assert sorted((r["entity"], r["code"]) for r in tables.current(spark, "renewable_production").collect()) == [("A", "NEW"), ("B", "X")]
    assert "twh" not in codes._jdf.queryExecution().executedPlan().toString()
