"""Trend, mix, growth, disparity and sketch queries over the current extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.columns import GENERATION_TABLE, POPULATION, PRODUCTION
from wattcast.operators import analytics
from wattcast.plans.tables import folder


def renewable_trend_by_year(spark: SparkSession, tables_dir) -> DataFrame:
    return analytics.renewable_trend_by_year(folder(tables_dir).current(spark, PRODUCTION))


def energy_mix_by_year(spark: SparkSession, tables_dir) -> DataFrame:
    t = folder(tables_dir)
    return analytics.energy_mix_by_year(t.current(spark, PRODUCTION), t.current(spark, GENERATION_TABLE))


def fastest_growing_source(spark: SparkSession, tables_dir, from_year: int = 2010, to_year: int = 2024) -> DataFrame:
    return analytics.fastest_growing_source(folder(tables_dir).current(spark, PRODUCTION), from_year, to_year)


def top_growth_areas(spark: SparkSession, tables_dir, from_year: int = 2014, to_year: int = 2024,
                     k: int = 10) -> DataFrame:
    return analytics.top_growth_areas(folder(tables_dir).current(spark, PRODUCTION), from_year, to_year, k)


def regional_disparity(spark: SparkSession, tables_dir) -> DataFrame:
    t = folder(tables_dir)
    return analytics.adoption_by(t.current(spark, PRODUCTION), t.current(spark, GENERATION_TABLE),
                                 t.countries(spark), "region")


def income_group_disparity(spark: SparkSession, tables_dir) -> DataFrame:
    t = folder(tables_dir)
    return analytics.adoption_by(t.current(spark, PRODUCTION), t.current(spark, GENERATION_TABLE),
                                 t.countries(spark), "income_group", null_label="Unknown")


def country_rollup(spark: SparkSession, tables_dir) -> DataFrame:
    t = folder(tables_dir)
    return analytics.country_rollup(t.current(spark, PRODUCTION), t.current(spark, GENERATION_TABLE),
                                    t.current(spark, POPULATION))


def approx_distinct_areas(spark: SparkSession, tables_dir, precision: int = 14) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct areas per country code.

    The sketch has a fixed size per code, so the aggregate combines map-side
    however many rows a code holds.
    """
    raw = folder(tables_dir).extract(spark, PRODUCTION)
    return raw.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("entity", F.lit(precision))).alias("areas_estimate")
    )


def approx_heavy_codes(spark: SparkSession, tables_dir, min_share: float = 0.05) -> DataFrame:
    """Country codes holding at least ``min_share`` of all extract rows.

    Codes form a bounded key space (one per country), so per-code counts are
    one map-side-combined aggregate with a tiny shuffle; the counts are exact,
    which satisfies any error bound a sketch would give.
    """
    raw = folder(tables_dir).extract(spark, PRODUCTION)
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.groupBy("code").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.select("code", "rows_estimate", (F.col("rows_estimate") / total).alias("share_estimate")).where(
        F.col("share_estimate") >= min_share
    )
