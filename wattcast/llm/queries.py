"""The text operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm import class_lm, decontaminate, line_dedup, mixing, near_dedup, packing, quality, substring_dedup
from wattcast.llm import toxicity as toxicity_grammar


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once passages of 13 words or more from earlier documents are gone."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.near_duplicate_classes(_table(spark, folder, "documents"), similarity=0.8).select("doc_id", "class_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, with sources weighted 3, 1, 2 in turn."""
    return mixing.mix(_table(spark, folder, "documents"), cycle=(3, 1, 2), share=1.5, repeats=2).drop("text_code")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the runs of lines that earlier places hold."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"), window=2).select("doc_id", "text", "n_lines", "n_removed")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item's text, with at most a fifth of its words edited."""
    return decontaminate.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), max_edits=0.2)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a class-based language model learned from six sevenths of them."""
    return class_lm.score_texts(_table(spark, folder, "documents"), folds=7, held_out=2)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    scored = toxicity_grammar.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from four fifths of the labelled ones."""
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document, cut into pieces, in training sequences of 1024 tokens.

    ``tokenizer`` is a JSON file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), path, size=1024, end_id=2)
