"""Readers for the raw extracts and the delivered panel.

Every text column is read under a declared schema: no type inference, so a
malformed value stays text until the parsing functions decide what it means.
Tables can be Parquet, CSV with a header, or any other Spark source format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from wattcast.columns import EXTRACT_MEASURES, LOADED_AT, PANEL_SOURCE_COLUMNS


def extract_schema(table: str) -> StructType:
    """Declared schema of a raw extract: all text, plus the load timestamp."""
    names = ["entity", "code", "year"] + EXTRACT_MEASURES[table]
    return StructType([StructField(n, StringType(), True) for n in names] + [StructField(LOADED_AT, TimestampNTZType(), True)])


PANEL_SCHEMA = StructType([StructField(n, StringType(), True) for n in PANEL_SOURCE_COLUMNS])

COUNTRIES_SCHEMA = StructType(
    [StructField(n, StringType(), True) for n in ("code", "country_name", "region", "income_group")]
)


def read_text_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table under a declared schema; CSV columns are found by the names in their header."""
    if fmt == "csv":
        found = spark.read.option("header", True).csv(path)
        return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).format(fmt).load(path)


def read_extract(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract (renewable_production, electricity_generation or urban_rural_population)."""
    return read_text_table(spark, path, extract_schema(table), fmt)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The delivered wide panel, all ten columns as text."""
    return read_text_table(spark, path, PANEL_SCHEMA, fmt)


def read_countries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_text_table(spark, path, COUNTRIES_SCHEMA, fmt)
