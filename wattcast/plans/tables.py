"""Where a job finds its input tables, and the shared first steps on them."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattcast.columns import EXTRACT_TABLES
from wattcast.operators.panel import cast_panel_measures, clean_energy_panel
from wattcast.operators.reshape import unpivot_measures
from wattcast.operators.versions import current_extract, current_versions
from wattcast.sources.tables import read_countries, read_extract, read_panel


@dataclass(frozen=True)
class TableFolder:
    """A folder holding one file or folder per table, named ``<table>.<format>``."""

    root: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return os.path.join(self.root, f"{table}.{self.fmt}")

    def extract(self, spark: SparkSession, table: str) -> DataFrame:
        return read_extract(spark, self.path(table), table, self.fmt)

    def extracts(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: self.extract(spark, t) for t in EXTRACT_TABLES}

    def current(self, spark: SparkSession, table: str) -> DataFrame:
        return current_extract(self.extract(spark, table), table)

    def current_codes(self, spark: SparkSession) -> DataFrame:
        """Entity, Year and code of the current renewable_production rows, to place areas; its measures aren't read.

        They are the last to decide between versions, so the codes are those of ``current``.
        """
        return current_versions(self.extract(spark, "renewable_production"), [])

    def panel_text(self, spark: SparkSession) -> DataFrame:
        return read_panel(spark, self.path("energy_panel"), self.fmt)

    def typed_panel(self, spark: SparkSession) -> DataFrame:
        return cast_panel_measures(self.panel_text(spark))

    def clean_panel(self, spark: SparkSession) -> DataFrame:
        return clean_energy_panel(self.typed_panel(spark))

    def long_panel(self, spark: SparkSession) -> DataFrame:
        return unpivot_measures(self.clean_panel(spark))

    def countries(self, spark: SparkSession) -> DataFrame:
        return read_countries(spark, self.path("countries"), self.fmt)


def folder(tables_dir: str | TableFolder) -> TableFolder:
    return tables_dir if isinstance(tables_dir, TableFolder) else TableFolder(tables_dir)
