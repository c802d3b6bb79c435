"""Catalog tables and file sinks.

Tables are replaced by writing a new versioned folder under the warehouse and
re-pointing the catalog entry at it. A job may therefore replace a table it
reads from (the old files stay readable until the swap), a leftover folder
the catalog does not know never blocks a write, and readers never see a
half-written table. Earlier version folders are kept, as table formats keep
old snapshots until a clean-up.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattcast.session import run_folder, warehouse_dir


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, name)


def ensure_database(spark: SparkSession, name: str) -> None:
    db, _ = _split(name)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace table ``name`` with the rows of ``df``; returns the new table."""
    spark = df.sparkSession
    ensure_database(spark, name)
    db, table = _split(name)
    folder = os.path.join(warehouse_dir(spark), f"{db}.db" if db else "", table, f"v-{uuid.uuid4().hex}")
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    is_view = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"
    spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source=fmt)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def replace_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace view ``name``, also where a table had that name; returns its rows."""
    ensure_database(spark, name)
    if table_location(spark, name):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Append rows to table ``name``, creating it on first use."""
    spark = df.sparkSession
    ensure_database(spark, name)
    if not spark.catalog.tableExists(name):
        return replace_table(df, name, fmt)
    df.write.mode("append").format(fmt).save(table_location(spark, name))
    spark.catalog.refreshTable(name)
    return spark.table(name)


def keep_rows(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written to a fresh folder of the shared checkpoint storage and read back, for results that are used several times."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_columns(df: DataFrame, expected: StructType) -> None:
    """Fail unless every expected column exists with the expected type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in fields:
            problems.append(f"missing column {f.name}")
        elif fields[f.name] != f.dataType:
            problems.append(f"column {f.name} is {fields[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("cannot publish: " + "; ".join(problems))


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Replace a headered CSV folder (one file per partition, no index column); text keeps its spaces."""
    df.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
