"""Append-only change logs that hold the state of a streaming job.

Every micro-batch appends the rows it changed, tagged with its batch number, and
a key's newest row counts. A batch therefore writes in proportion to its own
size, no earlier file is ever touched, and a crash in the middle of a write
loses nothing: the replayed batch appends the same rows again, which changes no
result. Files are split by a hash bucket of the key, so a small batch reads back
only the buckets of its keys.

Logs live under a state folder together with the stream's checkpoint, so a
restart that reuses the folder resumes, and a new folder starts afresh.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.sources.catalog import replace_view

BUCKET = "bucket"
EPOCH = "epoch"
DEFAULT_BUCKETS = 64
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class StateFolder:
    """The checkpoint and change logs of one streaming job."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root
        self.buckets = buckets

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def path(self, name: str) -> str:
        return os.path.join(self.root, "logs", name)

    def append(self, df: DataFrame, name: str, keys: list[str], epoch: int) -> None:
        """Add the rows that batch ``epoch`` changed."""
        tagged = df.withColumn(BUCKET, bucket_of(keys, self.buckets)).withColumn(EPOCH, F.lit(epoch).cast("long"))
        tagged.write.mode("append").partitionBy(BUCKET, EPOCH).parquet(self.path(name))

    def log(self, spark: SparkSession, name: str, touched: list[int] | None = None) -> DataFrame | None:
        """All rows of a log (only of the buckets ``touched``), or None before its first row."""
        try:
            df = spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() in NOT_WRITTEN:
                return None
            raise
        return df if touched is None else df.where(F.col(BUCKET).isin(touched))

    def newest(self, spark: SparkSession, name: str, keys: list[str], touched: list[int], before: int, columns: list[str] | None = None) -> DataFrame | None:
        """Each key's newest row as it stood before batch ``before``: its keys and ``columns``, or all columns."""
        rows = self.log(spark, name, touched)
        if rows is None:
            return None
        others = [c for c in columns or rows.columns if c not in (BUCKET, EPOCH, *keys)]
        latest = rows.where(F.col(EPOCH) < before).groupBy(*keys).agg(F.max_by(F.struct(*others), EPOCH).alias("newest"))
        return latest.select(*keys, "newest.*")

    def publish_newest(self, spark: SparkSession, name: str, keys: list[str], columns: list[str], target: str) -> DataFrame:
        """Catalog view ``target`` over each key's newest row."""
        shown = ", ".join(f"`{c}`" if c in keys else f"newest.`{c}`" for c in columns)
        others, grouped = (", ".join(f"`{c}`" for c in names) for names in ([c for c in columns if c not in keys], keys))
        return replace_view(spark, target, f"SELECT {shown} FROM (SELECT {grouped}, max_by(struct({others}), {EPOCH}) AS newest "
                                           f"FROM parquet.`{self.path(name)}` GROUP BY {grouped})")


def touched_buckets(keyed: DataFrame, keys: list[str], buckets: int) -> list[int]:
    """Bucket numbers of the keys in a batch: at most the bucket count."""
    return sorted(r[0] for r in keyed.select(bucket_of(keys, buckets)).distinct().collect())
