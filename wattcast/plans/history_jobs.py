"""Keeps every version of the merged panel, so that a past forecast can be repeated on the data it saw."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattcast.operators.panel_history import panel_as_of, panel_history
from wattcast.plans.tables import TableFolder, folder
from wattcast.sources.catalog import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PastPanel(TableFolder):
    """Job input whose panel is the one of an earlier moment, read from the history table.

    ``forecast_jobs.forecasts(spark, PastPanel(root, instant="2025-04-01 00:00:00"))`` repeats the forecasts of that day.
    """

    instant: str = "9999-12-31 00:00:00"
    history_table: str = "modelling_history"

    def typed_panel(self, spark: SparkSession) -> DataFrame:
        return panel_as_of(spark.table(self.history_table), self.instant)


def panel_version_history(spark: SparkSession, tables_dir, table: str = "modelling_history", as_of: str = "2025-04-01 00:00:00") -> DataFrame:
    """Every version of the panel with its period of validity; replaces table ``table``.

    Reports how many area-years the table holds as of ``as_of``.
    """
    history = replace_table(panel_history(folder(tables_dir).extracts(spark)), table)
    log.info("%s: %d area-years as of %s", table, panel_as_of(history, as_of).count(), as_of)
    return history
