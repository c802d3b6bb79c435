"""Results worked out by hand on small inputs, and jobs over both table layouts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from wattcast.columns import EXTRACT_TABLES, PRODUCTION
from wattcast.operators.forecast import forecast_failures
from wattcast.operators.versions import duplicate_entity_years
from wattcast.plans import analytics_jobs, forecast_jobs
from wattcast.plans.tables import TableFolder
from wattcast.sources.catalog import write_csv_folder
from wattcast.sources.tables import extract_schema, read_countries
from wattcast.streaming import jobs


@pytest.fixture(scope="module")
def as_folders(spark, sf0001):
    """The small tables with each one stored as a folder of part files."""
    root = tempfile.mkdtemp(prefix="table-folders-")
    for table in [*EXTRACT_TABLES, "energy_panel", "countries"]:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


def test_a_later_file_is_picked_up(spark, as_folders):
    state = tempfile.mkdtemp(prefix="stream-state-")
    before = jobs.streaming_latest_extract(spark, as_folders, state).count()
    row = spark.createDataFrame([("New area", "QWR", "2020", "1", "2", "3", "4")], "entity string, code string, year string, a string, b string, c string, d string")
    new = row.withColumn("at", F.lit("2025-06-01").cast("timestamp_ntz")).toDF(*extract_schema(PRODUCTION).names)
    new.write.mode("append").parquet(f"{as_folders}/{PRODUCTION}.parquet")
    assert jobs.streaming_latest_extract(spark, as_folders, state).count() == before + 1


def test_distinct_areas_exact_for_small_codes(spark, sf001):
    got = {r.code: r.areas_estimate for r in analytics_jobs.approx_distinct_areas(spark, sf001).collect()}
    exact = TableFolder(sf001).extract(spark, PRODUCTION).groupBy("code").agg(F.count_distinct("entity").alias("n")).collect()
    for r in exact:
        assert got[r.code] == r.n if r.n < 100 else abs(got[r.code] - r.n) <= 0.05 * r.n


def test_csv_keeps_spaces_and_follows_the_header(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    write_csv_folder(spark.createDataFrame([(" Kenya", 1), ("Kenya ", 2)], "name string, n int"), f"{root}/out")
    read = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{root}/out")
    assert {r.name for r in read.collect()} == {" Kenya", "Kenya "}
    with open(os.path.join(root, "countries.csv"), "w") as f:
        f.write("country_name,code,income_group,region\nKenya,KEN,Low,Africa\n")
    assert read_countries(spark, f"{root}/countries.csv", "csv").first().asDict() == {"code": "KEN", "country_name": "Kenya", "region": "Africa", "income_group": "Low"}


def test_year_texts_are_versions_of_their_own(spark):
    rows = spark.createDataFrame([("A", "X", y, "1", "1", "1", "1", None) for y in ("2020", " 2020", "2020")], "entity string, code string, year string, a string, b string, c string, d string, at timestamp_ntz")
    got = duplicate_entity_years(rows.toDF(*extract_schema(PRODUCTION).names), PRODUCTION).first()
    assert (got.n_rows, got.n_versions) == (3, 2)


def test_views_of_the_forecasts_agree_with_the_full_run(spark, sf0001):
    fits = forecast_jobs.series_fits(spark, sf0001).persist()
    full = forecast_jobs.forecasts(spark, sf0001).toPandas().sort_values(["Entity", "EnergyType", "Year"], ignore_index=True)
    same_rows(forecast_jobs.forecast_failures(spark, sf0001).toPandas(), forecast_failures(fits).toPandas())
    same_rows(forecast_jobs.forecast_preview(spark, sf0001).toPandas(), full.head(20))
    stacked = forecast_jobs.forecast_with_history(spark, sf0001).toPandas()
    ahead = stacked[stacked["Period"] == "Forecast"]
    assert len(ahead) == len(full)
    used = fits.where("status IN ('ok', 'constant')").agg(F.sum("n_rows")).first()[0]
    assert (stacked["Period"] == "Historical").sum() == used
    totals = forecast_jobs.regional_forecast_totals(spark, sf0001).toPandas()
    assert 0 < totals["n_series"].sum() <= len(full)


def test_accuracy_by_region_sums_up_the_backtest(spark, sf0001):
    rows = forecast_jobs.forecast_backtest(spark, sf0001).toPandas()
    got = forecast_jobs.forecast_accuracy_by_region(spark, sf0001).toPandas()
    assert 0 < got["n"].sum() <= len(rows) and got["coverage"].between(0, 1).all() and (got["naive_mae"] >= 0).all()
    areas = set(rows["Entity"])
    assert got["n_areas"].max() <= len(areas)
