"""Deletes runs of lines that an earlier place already holds.

Winnowing: among each ``window`` consecutive line hashes the smallest one is selected as a fingerprint, so
two places that share a run of that length share a fingerprint in it. Most lines are never selected, and
fingerprints seen once are dropped. The places of the others are extended both ways, by as many lines as a
run can reach around them, and compared with the earliest place that holds the same run. Overlapping runs
add up to the whole repeated stretch.

The edges of a document count as a line: a heading or a licence line that many documents open or close with
is a run of two. A line too long to repeat by chance is a run by itself; short ones such as "And." need a
repeated neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.shared import stored

LAST_ID = (1 << 63) - 1
#: A line of so many words, or of so many characters where words have no spaces between them, is long.
LONG_WORDS = 10
LONG_CHARACTERS = 60
#: Keys sent to all tasks. Each other key has less than one in so many of the rows.
COMMON = 1000


def _lines(text: Column) -> Column:
    """The lines, trimmed; blank ones don't count."""
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _line_hashes(lines: Column) -> Column:
    """Hashes of the lines, with one for the document's start and end; these are large, so a line beside them is selected."""
    start, end = (F.array(F.lit(LAST_ID - i)) for i in (0, 1))
    return F.concat(start, F.transform(lines, lambda line: F.xxhash64(line)), end)


def _long_lines(lines: Column) -> Column:
    """Places of the long lines among the hashes, from 1."""
    places = F.transform(lines, lambda line, i: F.when((F.length(line) >= LONG_CHARACTERS) | (F.size(F.split(line, r"\s+")) >= LONG_WORDS), i + 2))
    return F.filter(places, lambda i: i.isNotNull())


def _fingerprints(window: int) -> Column:
    """Selected places of the hashes ``h``, each with the hashes that its runs can reach."""

    def selected(start: Column) -> Column:
        run = F.slice("h", start, F.lit(window))
        return (start + F.array_position(run, F.array_min(run)) - 1).cast("int")

    def around(place: Column, length: int) -> Column:
        begin = F.greatest(place - length + 1, F.lit(1))
        return F.struct(F.element_at("h", place).alias("fingerprint"), place.alias("at"), begin.alias("begin"), F.slice("h", begin, place + length - begin).alias("around"), F.lit(length).alias("length"))

    starts = F.when(F.size("h") >= window, F.sequence(F.lit(1), F.size("h") - window + 1)).otherwise(F.array().cast("array<int>"))
    minima = F.array_distinct(F.transform(starts, selected))
    return F.concat(F.transform(minima, lambda i: around(i, window)), F.transform("long", lambda i: around(i, 1)))


def _extended() -> Column:
    """The runs around a fingerprint that it is the smallest hash of: ``start`` and ``run``, a hash of their lines."""

    def run(start: Column) -> Column:
        lines = F.slice("around", start - F.col("begin") + 1, F.col("length"))
        own = (F.size(lines) == F.col("length")) & (F.array_min(lines) == F.col("fingerprint")) & (F.array_position(lines, F.col("fingerprint")) == F.col("at") - start + 1)
        return F.when(own, F.struct(start.alias("start"), F.xxhash64(lines).alias("run")))

    return F.filter(F.transform(F.sequence("begin", "at"), run), lambda found: found.isNotNull())


def _looked_up(rows: DataFrame, table: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The rows whose keys are in ``table``, with its ``value``.

    The ``COMMON`` keys with the largest ``n`` travel to the rows, so no task gets all rows of a common line.
    """
    common = table.orderBy(F.desc("n"), *keys).limit(COMMON).select(*keys, F.col(value).alias("near"))
    rare = table.select(F.col(keys[0]).alias("dealt"), *keys[1:], F.col(value).alias("far"))
    dealt = F.when(F.col("near").isNull(), F.col(keys[0])).otherwise(F.xxhash64("doc", "at"))
    met = rows.join(F.broadcast(common), keys, "left").withColumn("dealt", dealt).join(rare, ["dealt", *keys[1:]], "left")
    return met.withColumn(value, F.coalesce("near", "far")).where(F.col(value).isNotNull()).drop("dealt", "near", "far")


def repeated_lines(documents: DataFrame, window: int = 2) -> DataFrame:
    """Lines to delete: ``doc``, ``text_code``, ``lines`` (positions among non-blank lines, from 1)."""
    lines = _keyed(documents).select("doc", "text_code", _lines(F.col("text")).alias("lines"))
    hashed = lines.select("doc", "text_code", _line_hashes(F.col("lines")).alias("h"), _long_lines(F.col("lines")).alias("long")).where(F.size("h") > 2)
    selected = hashed.select("doc", "text_code", F.explode(_fingerprints(window)).alias("f")).select("doc", "text_code", "f.*")
    shared = stored(selected.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1"), "fingerprints")
    runs = _looked_up(selected, shared, ["fingerprint"], "n").select("doc", "text_code", "fingerprint", "at", "length", F.explode(_extended()).alias("r"))
    runs = stored(runs.select("doc", "text_code", "fingerprint", "at", "length", "r.*"), "line-runs")

    place = F.struct("doc", "text_code", "start")
    repeated = runs.groupBy("fingerprint", "run").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).where("first < last")
    later = _looked_up(runs, stored(repeated, "line-runs"), ["fingerprint", "run"], "first").where(place > F.col("first"))
    covered = F.sequence(F.col("start") - 1, F.col("start") + F.col("length") - 2)
    return later.groupBy("doc", "text_code").agg(F.array_distinct(F.flatten(F.collect_list(covered))).alias("lines"))


def _keyed(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc"), F.xxhash64(text).alias("text_code"), text.alias("text"))


def remove_repeated_lines(documents: DataFrame, window: int = 2) -> DataFrame:
    """The columns of ``documents`` with the shortened ``text``, and ``n_lines`` and ``n_removed``.

    A line goes when it lies in a run of ``window`` lines that starts at an earlier place too: in a
    smaller ``doc_id``, or further up in the same document. A line of ``LONG_WORDS`` words or
    ``LONG_CHARACTERS`` characters goes whenever an earlier place holds it. All runs are judged on the texts as they
    came in. Lines are compared without the spaces around them; blank ones are no lines, and go only
    where others do. Null texts count as empty; rows without an id come last; equal rows share their verdict.
    """
    own = [c for c in documents.columns if c.lower() not in ("n_lines", "n_removed")]
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc"), F.xxhash64(text).alias("text_code"), text.alias("whole"), F.struct(*[c for c in own if c.lower() != "text"]).alias("rest"))
    marked = rows.join(repeated_lines(documents, window), ["doc", "text_code"], "left")
    filled = F.filter(F.split("whole", "\n"), lambda line: F.trim(line) != "")
    kept = F.filter(filled, lambda line, i: ~F.array_contains("lines", i + 1))
    short = F.when(F.col("lines").isNull(), F.col("whole")).otherwise(F.concat_ws("\n", kept))
    removed = F.when(F.col("lines").isNull(), 0).otherwise(F.size(filled) - F.size(kept))
    judged = marked.select("rest", short.alias("short"), F.size(filled).cast("long").alias("n_lines"), removed.cast("long").alias("n_removed"))
    columns = [F.col("short" if c.lower() == "text" else f"rest.`{c}`").alias(c) for c in own]
    return judged.select(*columns, "n_lines", "n_removed")
