"""Current versions, repeats and revisions of the raw extracts.

Extract rows are keyed by exact entity text and parsed Year. Rows arrive in
several loads; a later ``loaded_at`` revises an earlier row. The current
version of a key is its row with the greatest ``loaded_at`` and, among rows
sharing it, the one whose raw year text sorts first by bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.columns import EXTRACT_MEASURES, LOADED_AT, YEAR
from wattcast.functions.parsing import parse_finite, parse_year

def load_micros(c: str = LOADED_AT) -> Column:
    """Microseconds since the epoch of a time-zone-free load timestamp.

    Built from the calendar date and the time of day, so no session time zone
    (and no daylight-saving gap) is involved.
    """
    ts = F.col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60
    micros = (F.expr(f"extract(SECOND FROM {c})") * 1000000).cast("long")
    return days * 86400000000 + seconds * 1000000 + micros


def _code(raw: DataFrame) -> list[str]:
    return ["code"] if "code" in raw.columns else []


def typed_extract(raw: DataFrame, measures: list[str]) -> DataFrame:
    """Parse year and measures; non-finite measures become NULL; NULL years dropped.

    The code column is carried when present.
    """
    return raw.select(
        "entity",
        *_code(raw),
        F.col("year").alias("year_text"),
        parse_year("year").alias(YEAR),
        *[parse_finite(m).alias(m) for m in measures],
        LOADED_AT,
    ).where(F.col(YEAR).isNotNull())


def pick_latest(typed: DataFrame, measures: list[str]) -> DataFrame:
    """Reduce typed rows (with ``year_text``) to one row per (entity, Year).

    A single aggregate takes the least of (-load time, year text, row): it
    combines map-side, so repeated and revised rows shrink before the shuffle
    and a key loaded many times never gathers its rows in one task. Applying
    it again to its own output plus new rows gives the same answer as applying
    it once to everything, which makes incremental upserts exact. The load time
    is shuffled once, as the number that orders the rows, and read back from it.
    """
    code = _code(typed)
    pick = F.struct((-load_micros()).alias("order_load"), F.col("year_text").alias("order_text"), *code, *measures)
    loaded_at = F.timestamp_add("MICROSECOND", -F.col("v.order_load"), F.lit("1970-01-01").cast("timestamp_ntz"))
    return (
        typed.groupBy("entity", YEAR)
        .agg(F.min(pick).alias("v"))
        .select("entity", *[F.col(f"v.{c}").alias(c) for c in code], YEAR, F.col("v.order_text").alias("year_text"),
                *[F.col(f"v.{m}").alias(m) for m in measures], loaded_at.alias(LOADED_AT))
    )


def current_versions(raw: DataFrame, measures: list[str]) -> DataFrame:
    """One row per (entity, Year): the latest load wins, ties by year text."""
    return pick_latest(typed_extract(raw, measures), measures).drop("year_text")


def current_extract(raw: DataFrame, table: str) -> DataFrame:
    """Current versions of a named extract, with that table's measures."""
    return current_versions(raw, EXTRACT_MEASURES[table])


def duplicate_entity_years(raw: DataFrame, table: str) -> DataFrame:
    """(entity, Year) keys with more than one row: row count, distinct rows, load span."""
    cols = raw.columns
    # The stored text keeps a name of its own, as column names ignore case.
    stored = [F.col(c).alias("year_text") if c.lower() == "year" else F.col(c) for c in cols]
    parsed = raw.select(*stored, parse_year("year").alias(YEAR)).where(F.col(YEAR).isNotNull())
    # Distinct stored rows per key in one aggregate: a hash of the whole row
    # would risk collisions, so count the distinct row structs exactly.
    per_version = parsed.groupBy("entity", YEAR, *["year_text" if c.lower() == "year" else c for c in cols if c != "entity"]).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_version.groupBy("entity", YEAR)
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min(LOADED_AT).alias("first_loaded_at"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
        .where(F.col("n_rows") > 1)
        .select(F.lit(table).alias("table_name"), "entity", YEAR, "n_rows", "n_versions", "first_loaded_at",
                "last_loaded_at")
    )


def revision_history(raw: DataFrame, measures: list[str]) -> DataFrame:
    """Each change of a measure between successive loads of an (entity, Year).

    Rows identical in all stored columns count once. Successive rows are
    ordered by load time, then raw year text; a NULL differs from a number.
    """
    distinct = raw.dropDuplicates()
    t = typed_extract(distinct, measures)
    w = Window.partitionBy("entity", YEAR).orderBy(LOADED_AT, "year_text")
    with_prev = t.select(
        "entity",
        YEAR,
        LOADED_AT,
        F.lag(LOADED_AT).over(w).alias("old_loaded_at"),
        *[F.struct(F.lag(m).over(w).alias("old"), F.col(m).alias("new")).alias(m) for m in measures],
    ).where(F.col("old_loaded_at").isNotNull())
    changes = with_prev.select(
        "entity",
        YEAR,
        "old_loaded_at",
        F.col(LOADED_AT).alias("new_loaded_at"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("pair")) for m in measures])).alias("c"),
    )
    return changes.where(~F.col("c.pair.old").eqNullSafe(F.col("c.pair.new"))).select(
        "entity",
        YEAR,
        F.col("c.measure").alias("measure"),
        F.col("c.pair.old").alias("old_value"),
        F.col("c.pair.new").alias("new_value"),
        "old_loaded_at",
        "new_loaded_at",
    )
