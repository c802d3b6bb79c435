"""Streaming upserts of the extracts and the delivered panel.

Sources are append-only folders of files read with Structured Streaming under
the declared text schemas; ``foreachBatch`` appends what each micro-batch
changes to the job's logs, and a catalog view shows the newest rows. No watermark is set: a row that lands months late
is merged like any other, and its load time decides whether it wins.
Progress is kept in the checkpoint of the state folder, so a stopped job
restarts after its last committed batch; a batch replayed after a failure
appends the same rows again, which changes no result.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattcast.columns import (
    ENERGY_TYPE,
    ENTITY,
    EXTRACT_MEASURES,
    EXTRACT_TABLES,
    GENERATION_TABLE,
    LOADED_AT,
    PANEL_COLUMNS,
    PANEL_MEASURES,
    POPULATION,
    PRODUCTION,
    YEAR,
)
from wattcast.functions.parsing import parse_year
from wattcast.operators.forecast import FORECAST_COLUMNS, fit_arima, forecast_from_fits
from wattcast.operators.panel import assemble_panel, cast_panel_measures, clean_energy_panel
from wattcast.operators.reshape import SERIES_KEYS, panel_series
from wattcast.operators.versions import pick_latest, typed_extract
from wattcast.plans.tables import TableFolder, folder
from wattcast.session import checkpoint_root
from wattcast.sources.catalog import replace_view
from wattcast.sources.tables import PANEL_SCHEMA, extract_schema
from wattcast.streaming.buckets import DEFAULT_BUCKETS, EPOCH, StateFolder, touched_buckets

PANEL_DDL = ", ".join(["Entity string", "Year int"] + [f"{m} double" for m in PANEL_MEASURES])
VERSION_KEYS = ["entity", YEAR]
ALL_MEASURES = [m for t in EXTRACT_TABLES for m in EXTRACT_MEASURES[t]]


def file_stream(spark: SparkSession, source: str, schema, fmt: str = "parquet", file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only files in ``source`` as a stream; ``file_glob`` picks file names.

    CSV columns are found by the names in the header of the files that are there at the start; a file whose header differs stops the stream.
    """
    options = {"pathGlobFilter": file_glob} if file_glob else {}
    stored = schema
    if fmt == "csv":
        options |= {"header": True, "enforceSchema": False}
        names = spark.read.options(**options).csv(source).columns
        stored = StructType([schema[n] if n in schema.names else StructField(n, StringType()) for n in names])
    reader = spark.readStream.schema(stored).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select(*schema.names)


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def _merge_current(state: StateFolder, spark: SparkSession, table: str, rows: DataFrame, epoch: int) -> None:
    """Append the current versions of the area-years that raw extract rows touch."""
    measures, name = EXTRACT_MEASURES[table], f"current_{table}"
    typed = typed_extract(rows, measures)
    touched = touched_buckets(typed, VERSION_KEYS, state.buckets)
    if not touched:
        return
    fresh = pick_latest(typed, measures)
    old = state.newest(spark, name, VERSION_KEYS, touched, epoch)
    if old is not None:
        landed = fresh.select(F.col("entity").alias("landed_entity"), F.col(YEAR).alias("landed_year"))
        same_key = F.col("entity").eqNullSafe(F.col("landed_entity")) & (F.col(YEAR) == F.col("landed_year"))
        fresh = pick_latest(fresh.unionByName(old.join(landed, same_key, "left_semi")), measures)
    state.append(fresh, name, VERSION_KEYS, epoch)


def stream_latest_versions(spark: SparkSession, source: str, state_root: str, table: str = PRODUCTION,
                           target: str | None = None, fmt: str = "parquet", file_glob: str | None = None,
                           max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert an extract stream into its current-version table keyed by (entity, Year)."""
    state = StateFolder(state_root, buckets)
    stream = file_stream(spark, source, extract_schema(table), fmt, file_glob, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        _merge_current(state, spark, table, batch, epoch)

    run_until_caught_up(stream, handle, state.checkpoint)
    columns = ["entity", "code", YEAR, *EXTRACT_MEASURES[table], LOADED_AT]
    return state.publish_newest(spark, f"current_{table}", VERSION_KEYS, columns, target or f"current_{table}")


def _unified(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        "entity",
        "code",
        "year",
        *[F.col(m) if m in EXTRACT_MEASURES[table] else F.lit(None).cast("string").alias(m) for m in ALL_MEASURES],
        LOADED_AT,
    )


def extract_streams(spark: SparkSession, sources: dict[str, str], fmt: str = "parquet",
                    file_globs: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three extract streams as one, tagged with their table name."""
    parts = [
        _unified(file_stream(spark, sources[t], extract_schema(t), fmt, (file_globs or {}).get(t), max_files_per_trigger), t)
        for t in EXTRACT_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def stream_panel_ingest(spark: SparkSession, sources: dict[str, str], state_root: str, target: str = "modelling",
                        fmt: str = "parquet", file_globs: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Incremental ingest: keep the merged modelling panel current as extract rows land.

    Each batch updates the current versions of the extracts it carries and
    then the panel rows of its own area-years.
    """
    state = StateFolder(state_root, buckets)
    stream = extract_streams(spark, sources, fmt, file_globs, max_files_per_trigger)

    def upsert(batch: DataFrame, epoch: int) -> None:
        for t in EXTRACT_TABLES:
            rows = batch.where(F.col("table_name") == t).select("entity", "code", "year", *EXTRACT_MEASURES[t], LOADED_AT)
            _merge_current(state, spark, t, rows, epoch)
        landed = batch.select("entity", parse_year("year").alias(YEAR)).where(F.col(YEAR).isNotNull())
        touched = touched_buckets(landed, VERSION_KEYS, buckets)
        current = {t: state.newest(spark, f"current_{t}", VERSION_KEYS, touched, epoch + 1, EXTRACT_MEASURES[t]) for t in EXTRACT_TABLES}
        if any(rows is None for rows in current.values()):
            return
        if epoch:
            keys = landed.distinct()
            current = {t: rows.join(keys, VERSION_KEYS, "left_semi") for t, rows in current.items()}
        # The first batch has landed all there is, so all of it has changed.
        state.append(assemble_panel(current[PRODUCTION], current[GENERATION_TABLE], current[POPULATION]), "panel", [ENTITY, YEAR], epoch)

    run_until_caught_up(stream, _kept(upsert), state.checkpoint)
    if state.log(spark, "panel") is None:
        return spark.createDataFrame([], PANEL_DDL)
    return state.publish_newest(spark, "panel", [ENTITY, YEAR], PANEL_COLUMNS, target)


def _kept(handle):
    """``handle`` with the batch kept in memory or on disk, as its steps read it several times."""

    def run(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            handle(batch, epoch)
        finally:
            batch.unpersist()

    return run


def stream_load_counts(spark: SparkSession, sources: dict[str, str], state_root: str, fmt: str = "parquet",
                       file_globs: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                       target: str = "extract_load_counts") -> DataFrame:
    """Rows landed per extract and load day, with distinct areas; late rows count.

    Each batch appends its counts per (table, day, area). A replayed batch appends
    the same counts under the same batch number, and these count once.
    """
    state = StateFolder(state_root)
    stream = extract_streams(spark, sources, fmt, file_globs, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        partial = batch.groupBy("table_name", F.to_date(LOADED_AT).alias("load_date"), "entity").agg(F.count("*").alias("n"))
        state.append(partial, "landed", ["entity"], epoch)

    run_until_caught_up(stream, handle, state.checkpoint)
    if state.log(spark, "landed") is None:
        return spark.createDataFrame([], "table_name string, load_date date, n_rows bigint, n_areas bigint")
    return replace_view(spark, target, f"""
        SELECT table_name, load_date, sum(n) AS n_rows, count(DISTINCT entity) AS n_areas
        FROM (SELECT table_name, load_date, entity, max(n) AS n FROM parquet.`{state.path("landed")}`
              GROUP BY table_name, load_date, entity, {EPOCH})
        GROUP BY table_name, load_date""")


def stream_forecast_refresh(spark: SparkSession, source: str, state_root: str, target: str = "energy_forecasts",
                            fmt: str = "parquet", file_glob: str | None = None,
                            max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS,
                            horizon: int = 5) -> DataFrame:
    """Keep the forecast table current as delivered panel rows arrive.

    Panel rows are kept by entity bucket. For the areas of a batch the clean panel
    and its series are rebuilt and compared with the stored series; only those
    whose points changed are refitted. A series and its forecasts are stored as
    one row; one that stops qualifying gets a row without forecasts.
    """
    state = StateFolder(state_root, buckets)
    stream = file_stream(spark, source, PANEL_SCHEMA, fmt, file_glob, max_files_per_trigger)

    def refit(batch: DataFrame, epoch: int) -> None:
        areas = batch.select("entity").where("entity IS NOT NULL").distinct()
        touched = touched_buckets(areas, ["entity"], buckets)
        if not touched:
            return
        state.append(batch, "panel_rows", ["entity"], epoch)
        raw = state.log(spark, "panel_rows", touched).join(areas, "entity", "left_semi")
        series = panel_series(clean_energy_panel(cast_panel_measures(raw)))
        old = state.newest(spark, "series", SERIES_KEYS, touched, epoch)
        changed = series
        if old is not None:
            old = old.where("years IS NOT NULL").join(areas.select(F.col("entity").alias(ENTITY)), ENTITY, "left_semi")
            before = old.select(*SERIES_KEYS, F.struct("years", "values").alias("before"))
            both = series.join(before, SERIES_KEYS, "full")
            changed = both.where(~F.struct("years", "values").eqNullSafe(F.col("before"))).drop("before")
        changed = changed.persist()
        fits = fit_arima(changed.where("years IS NOT NULL"))
        ahead = forecast_from_fits(fits, horizon).groupBy(*SERIES_KEYS).agg(F.collect_list(F.struct(*FORECAST_COLUMNS[2:])).alias("forecasts"))
        state.append(changed.join(ahead, SERIES_KEYS, "left"), "series", [ENTITY], epoch)
        changed.unpersist()

    run_until_caught_up(stream, _kept(refit), state.checkpoint)
    if state.log(spark, "series") is None:
        return spark.createDataFrame([], "Entity string, EnergyType string, Year int, Forecast double, Lower_CI double, Upper_CI double")
    return replace_view(spark, target, f"""
        SELECT {ENTITY}, {ENERGY_TYPE}, inline(forecasts)
        FROM (SELECT {ENTITY}, {ENERGY_TYPE}, max_by(forecasts, {EPOCH}) AS forecasts FROM parquet.`{state.path("series")}`
              GROUP BY {ENTITY}, {ENERGY_TYPE})""")


# ---------------------------------------------------------------------------
# Runs over a folder of tables, each table file read as a one-file stream
# ---------------------------------------------------------------------------

def _state_of(spark: SparkSession, purpose: str, root: str) -> str:
    """The folder where a job over this source keeps its progress, the same in every run."""
    return os.path.join(checkpoint_root(spark), "stream-logs", f"{purpose}-{hashlib.md5(root.encode()).hexdigest()}")


def _source(tables: TableFolder, table: str) -> str:
    """A glob that finds the table both as one file and as a folder of part files."""
    return f"{tables.root.rstrip('/')}/{{{table}.{tables.fmt}}}"


def streaming_latest_extract(spark: SparkSession, tables_dir, state_root: str | None = None) -> DataFrame:
    """Stream renewable_production into its current-version table, from where the last run stopped."""
    t = folder(tables_dir)
    return stream_latest_versions(spark, _source(t, PRODUCTION), state_root or _state_of(spark, "latest_extract", t.root),
                                  PRODUCTION, target="current_renewable_production", fmt=t.fmt)


def incremental_extract_ingest(spark: SparkSession, tables_dir, state_root: str | None = None) -> DataFrame:
    """Stream new rows of the three extracts into the merged panel, table ``modelling``."""
    t = folder(tables_dir)
    return stream_panel_ingest(spark, {x: _source(t, x) for x in EXTRACT_TABLES},
                               state_root or _state_of(spark, "extract_ingest", t.root), target="modelling", fmt=t.fmt)


def streaming_load_counts(spark: SparkSession, tables_dir, state_root: str | None = None) -> DataFrame:
    """Stream the three extracts into per-day landing counts."""
    t = folder(tables_dir)
    return stream_load_counts(spark, {x: _source(t, x) for x in EXTRACT_TABLES},
                              state_root or _state_of(spark, "load_counts", t.root), fmt=t.fmt)


def incremental_forecast_refresh(spark: SparkSession, tables_dir, state_root: str | None = None) -> DataFrame:
    """Stream the delivered panel into table ``energy_forecasts``, refitting changed series."""
    t = folder(tables_dir)
    return stream_forecast_refresh(spark, _source(t, "energy_panel"), state_root or _state_of(spark, "forecast_refresh", t.root),
                                   target="energy_forecasts", fmt=t.fmt)
