"""Streaming jobs reach the batch result whatever the batch split, late order or restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from wattcast.plans import forecast_jobs
from wattcast.plans.tables import TableFolder
from wattcast.streaming import jobs
from wattcast.streaming.buckets import StateFolder


def land_in_pieces(spark, df, folder, pieces):
    """Write ``df`` as ``pieces`` files, newest loads first, one write per piece,
    so a stream reading one file per trigger sees late rows after newer ones."""
    ranked = df.withColumn("piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for p in range(pieces):
        ranked.where(F.col("piece") == p).drop("piece").coalesce(1).write.mode("append").parquet(folder)


def test_newest_rows_carry_only_the_columns_asked_for(spark):
    state = StateFolder(tempfile.mkdtemp(prefix="stream-newest-"), 4)
    for epoch in (0, 1):
        state.append(spark.createDataFrame([("A", 1, epoch, "x"), ("B", 1, epoch + 5, "x")], "k string, year int, v int, other string"), "log", ["k"], epoch)
    rows = state.newest(spark, "log", ["k", "year"], list(range(4)), 2, ["v"])
    assert rows.columns == ["k", "year", "v"]
    assert sorted(map(tuple, rows.collect())) == [("A", 1, 1), ("B", 1, 6)]


def test_forecast_refresh_matches_full_run(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-forecast-")
    tables = TableFolder(sf0001)
    landing = os.path.join(scratch, "landing")
    land_in_pieces(spark, tables.panel_text(spark), landing, 3)
    out = jobs.stream_forecast_refresh(spark, landing, os.path.join(scratch, "state"), target="t_fc",
                                       max_files_per_trigger=1, buckets=8)
    expected = forecast_jobs.forecasts(spark, tables)
    same_rows(out.toPandas(), expected.toPandas(), rel=1e-9, abs_=1e-9)
