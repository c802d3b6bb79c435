"""What several text operators need: shared storage, hold-out folds and bounded label samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.session import checkpoint_root


def stored(df: DataFrame, purpose: str, narrow: bool = False) -> DataFrame:
    """The rows of ``df`` written as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor costs a file read and not the whole job. ``narrow`` rows
    of a few numbers go to a few files per core, not to one for each shuffle partition.
    """
    spark = df.sparkSession
    if narrow:
        df = df.coalesce(spark.sparkContext.defaultParallelism * 4)
    path = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """The stable fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys are in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled training documents: ``text``, ``label``.

    Documents of fold 0 are left out. The sample takes the smallest hashes of ``doc_id``, so it is
    the same in every run; rows without a label are ignored and repeated labels count once (the
    larger one).
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def text_megabytes(documents: DataFrame) -> float:
    """Size of all texts, to choose how many buckets a job deals them into."""
    return (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 1e6
