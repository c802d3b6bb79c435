"""Parsing, features, regression and sink behaviour on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattcast.columns import PANEL_MEASURES
from wattcast.functions.parsing import parse_measure, parse_year
from wattcast.operators.panel import clean_energy_panel
from wattcast.plans.forecast_jobs import period_label, publish_forecasts
from wattcast.sources.catalog import replace_table


def test_measure_and_year_text(spark):
    # Malformed figures made up for the test, in the forms dirty extracts carry.
    texts = ["n/a", "-", "1,234", " 1.5 ", "1e3", "NaN", "Infinity", "2.5 ", "\t7\n", None, "1.2e-3", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_measure("t")).collect()]
    assert got[:3] == [None, None, None]
    assert got[3:5] == [1.5, 1000.0]
    assert got[5] != got[5] and got[6] == float("inf")
    assert got[7] is None and got[8] == 7.0 and got[9] is None and got[10] == 0.0012 and got[11] == 0.5
    years = spark.createDataFrame([(t,) for t in ["2020", " 2021", "2020.0", "FY2020", None]], "t string")
    assert [r[0] for r in years.select(parse_year("t")).collect()] == [2020, 2021, None, None, None]


def panel_rows(spark, rows):
    """Made-up panel rows: (Entity, Year, renewables, generation, urbanization); other measures 1.0."""
    schema = "Entity string, Year int, " + ", ".join(f"{m} double" for m in PANEL_MEASURES)
    data = []
    for e, y, ren, gen, urb in rows:
        vals = {m: 1.0 for m in PANEL_MEASURES}
        vals["Total_Renewable_Electricity_TWh"] = ren
        vals["Electricity_generation_TWh"] = gen
        vals["Urbanization"] = urb
        data.append((e, y, *[vals[m] for m in PANEL_MEASURES]))
    return spark.createDataFrame(data, schema)


FEATURE_FIXTURE = [
    ("A", 2000, 10.0, 100.0, 20.0, 0, 1, None, 0.1, None, None),
    ("A", 2001, 12.0, 0.0, 21.0, 10, 2, 1, None, 10, None),
    ("A", 2002, None, 110.0, 23.0, 12, 3, 2, None, 12, 10),
    ("A", 2004, 18.0, 120.0, 24.0, 0, 4, 1, 0.15, None, 12),
    ("A", 2005, 20.0, 125.0, 26.0, 18, 5, 2, 0.16, 18, None),
    ("A", 2006, 26.0, 130.0, 27.0, 20, 6, 1, 0.2, 20, 18),
    ("B", 2000, 5.0, 50.0, 60.0, 0, 1, None, 0.1, None, None),
    ("B", 2001, 6.0, 60.0, 61.0, 5, 2, 1, 0.1, 5, None),
    ("B", 2002, 7.0, None, 61.0, 6, 3, 0, None, 6, 5),
    ("B", 2003, 9.0, 90.0, 63.0, 7, 4, 2, 0.1, 7, 6),
]


def test_clean_panel_drops_conflicts_and_collapses_repeats(spark):
    base = panel_rows(spark, [("A", 2000, 1.0, 2.0, 3.0), ("A", 2000, 1.0, 2.0, 3.0), ("B", 2000, 1.0, 2.0, 3.0),
                              ("B", 2000, 1.5, 2.0, 3.0), ("C", 2000, float("nan"), 2.0, 3.0),
                              ("C", 2000, None, 2.0, 3.0), (None, 2000, 1.0, 1.0, 1.0)])
    got = sorted(r["Entity"] for r in clean_energy_panel(base).collect())
    assert got == ["A", "C"]


def test_period_label_pins_as_of_year(spark):
    df = spark.createDataFrame([(2025,), (2026,), (2027,)], "Year int")
    assert [r["Period"] for r in period_label(df, 2026).orderBy("Year").collect()] == [
        "Historical", "Historical", "Forecast"]


def test_publish_checks_schema_before_writing_and_is_repeatable(spark):
    good = spark.createDataFrame([("A", "M", 2027, 1.0, 0.5, 1.5)],
                                 "Entity string, EnergyType string, Year int, Forecast double, "
                                 "Lower_CI double, Upper_CI double")
    out = publish_forecasts(good, "serving_test.energy_forecasts")
    assert out.collect()[0]["Year"] == "2027"
    assert publish_forecasts(good, "serving_test.energy_forecasts").count() == 1
    with pytest.raises(ValueError):
        publish_forecasts(good.drop("Upper_CI"), "serving_test.energy_forecasts")
    assert spark.table("serving_test.energy_forecasts").count() == 1


def test_replace_table_can_read_its_own_target(spark):
    t = replace_table(spark.range(3).withColumnRenamed("id", "x"), "self_replace")
    again = replace_table(t.withColumn("x", F.col("x") + 1), "self_replace")
    assert sorted(r["x"] for r in again.collect()) == [1, 2, 3]


def test_load_micros_ignores_session_time_zone(spark):
    from wattcast.operators.versions import load_micros

    df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00.123456' AS loaded_at "
                   "UNION ALL SELECT TIMESTAMP_NTZ'2025-03-09 03:30:00' AS loaded_at")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted(r[0] for r in df.select(load_micros()).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [1741487400123456, 1741491000000000]


def test_latest_version_shuffles_its_load_time_once(spark):
    from wattcast.operators.versions import current_versions

    loads = ["2025-03-30 02:30:00.000001", "2025-03-30 02:30:00", "1960-01-01 00:00:00.5", "9999-12-31 23:59:59.999999", "0001-01-01 00:00:00", None]
    rows = [(f"area {i}", "2020", str(i), at) for i, at in enumerate(loads)]
    rows += [("area 1", "2020", "9", "2025-03-30 01:59:59"), (None, "2020", None, loads[0]), (None, "2020", None, loads[0]), (None, None, "1", loads[0])]
    raw = spark.createDataFrame(rows, "entity string, year string, x string, loaded_at string").withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        current = current_versions(raw, ["x"])
        assert current.schema["loaded_at"].dataType == raw.schema["loaded_at"].dataType
        got = {tuple(r) for r in current.select("entity", "x", F.col("loaded_at").cast("string")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = raw.where("year IS NOT NULL AND (x IS NULL OR x <> '9')").select("entity", F.col("x").cast("double"), F.col("loaded_at").cast("string"))
    assert got == {tuple(r) for r in expected.collect()}
    assert ", loaded_at, loaded_at#" not in current._jdf.queryExecution().optimizedPlan().toString()
