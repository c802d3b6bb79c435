"""Jobs against plain readings of the same tables in Python, sinks included."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from wattcast.columns import EXTRACT_TABLES, GENERATION_TABLE, TOTAL_RENEWABLES
from wattcast.plans import analytics_jobs, forecast_jobs
from wattcast.sources.tables import extract_schema
from wattcast.streaming import jobs as streaming_jobs

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN")


def measure(text):
    text = None if text is None else text.strip(" \t\n\r")
    return float(text) if text and NUMBER.fullmatch(text) else None


def year(text):
    text = None if text is None else text.strip(" \t\n\r")
    return int(text) if text and re.fullmatch(r"[+-]?\d+", text) else None


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    """Each table's rows as tuples of stored values."""
    return {t: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").collect()] for t in [*EXTRACT_TABLES, "energy_panel", "countries"]}


def write_extract(spark, root, table, rows):
    """Made-up extract rows: (entity, code, year, *measures); loaded in order, a day apart."""
    names = extract_schema(table).names
    frame = spark.createDataFrame([(*r, f"2025-02-{i + 1:02d}") for i, r in enumerate(rows)], ", ".join(f"{n} string" for n in names))
    frame.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz")).write.parquet(f"{root}/{table}.parquet")


def least_squares(frame):
    x = np.column_stack([np.ones(len(frame)), frame[["lag1", "lag2", "Urbanization"]]])
    return np.linalg.lstsq(x, frame[TOTAL_RENEWABLES], rcond=None)[0], x


def test_views_and_exports_of_forecasts(spark, sf0001, tmp_path):
    full = forecast_jobs.forecasts(spark, sf0001).toPandas()
    one = full[full["EnergyType"] == TOTAL_RENEWABLES].iloc[0]
    got = forecast_jobs.series_forecast_lookup(spark, sf0001, one["Entity"], TOTAL_RENEWABLES).toPandas()
    same_rows(got, full[(full["Entity"] == one["Entity"]) & (full["EnergyType"] == TOTAL_RENEWABLES)], rel=1e-6)
    assert forecast_jobs.series_forecast_lookup(spark, sf0001, one["Entity"].swapcase()).count() == 0

    wide = full.pivot(index=["Entity", "Year"], columns="EnergyType", values="Forecast")[[TOTAL_RENEWABLES, "Electricity_generation_TWh"]].dropna()
    wide = wide.set_axis(["renewables", "generation"], axis=1).reset_index()
    same_rows(forecast_jobs.forecast_renewable_share(spark, sf0001).toPandas(), wide.assign(share=wide["renewables"] / wide["generation"]), rel=1e-6)

    for _ in range(2):
        forecast_jobs.forecast_csv_export(spark, sf0001, str(tmp_path / "out"), as_of_year=2026)
    files = pd.concat([pd.read_csv(f, keep_default_na=False) for f in (tmp_path / "out").glob("*.csv")])
    assert files.columns.tolist() == [*full.columns, "Period"] and len(files) == len(full)
    assert (files["Period"] == np.where(files["Year"] <= 2026, "Historical", "Forecast")).all()


def test_backtest_refits_without_the_last_years_and_its_summary_agrees(spark, sf0001):
    rows = forecast_jobs.forecast_backtest(spark, sf0001).toPandas()
    series = {(r.Entity, r.EnergyType): r for r in forecast_jobs.eligible_arrays(spark, sf0001).collect() if len(r.years) >= 10}
    wanted = {(*k, h): (r.years[-6 + h], r["values"][-6 + h]) for k, r in series.items() for h in range(1, 6) if r["values"][-6 + h] is not None and sum(v is not None for v in r["values"][:-5]) >= 3}
    assert {(r.Entity, r.EnergyType, r.h): (r.Year, r.actual) for r in rows.itertuples()} == wanted
    assert np.allclose(rows["abs_error"], (rows["Forecast"] - rows["actual"]).abs()) and (rows["covered"] == rows["actual"].between(rows["Lower_CI"], rows["Upper_CI"])).all()
    key, one = next((k, r) for k, r in series.items() if (*k, 1) in wanted)
    cut = spark.createDataFrame([(*key, one.years[:-5], one["values"][:-5])], "Entity string, EnergyType string, years array<int>, values array<double>")
    alone = forecast_jobs.forecast.forecast_from_fits(forecast_jobs.forecast.fit_arima(cut, partitions=1)).toPandas().sort_values("Year")
    mine = rows[(rows["Entity"] == key[0]) & (rows["EnergyType"] == key[1])].sort_values("h")
    assert np.allclose(mine["Forecast"], alone["Forecast"].to_numpy()[mine["h"] - 1])

    rows["ratio"] = (rows["abs_error"] / rows["actual"].abs()).where(rows["actual"] != 0)
    summary = rows.groupby(["EnergyType", "h"]).agg(n=("h", "size"), coverage=("covered", "mean"), mae=("abs_error", "mean"), mape=("ratio", "mean")).reset_index()
    same_rows(forecast_jobs.backtest_interval_coverage(spark, sf0001).toPandas(), summary, rel=1e-6)


def test_fastest_source_follows_the_yearly_trend(spark, sf0001):
    trend = {r.Year: r for r in analytics_jobs.renewable_trend_by_year(spark, sf0001).collect()}
    got = analytics_jobs.fastest_growing_source(spark, sf0001).toPandas().sort_values("rank")
    for r in got.itertuples():
        a, b = (next(trend[y][c] for c in trend[y].asDict() if c.startswith(r.source)) for y in (2010, 2024))
        assert (r.from_twh, r.to_twh, r.increase_twh) == pytest.approx((a, b, b - a)) and r.cagr == pytest.approx((b / a) ** (1 / 14) - 1)
    assert got["rank"].tolist() == [1, 2, 3, 4] and got["cagr"].is_monotonic_decreasing


def test_csv_streams_find_columns_by_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("code,entity,loaded_at,year,electricity_generation_twh\nKEN,Kenya,2025-02-01 00:00:00,2020,7\n")
    stream = streaming_jobs.file_stream(spark, str(tmp_path / "in"), extract_schema(GENERATION_TABLE), "csv")
    found = []
    streaming_jobs.run_until_caught_up(stream, lambda batch, _: found.extend(batch.collect()), str(tmp_path / "progress"))
    assert [(r.entity, r.code, r.year, r.electricity_generation_twh) for r in found] == [("Kenya", "KEN", "2020", "7")]
