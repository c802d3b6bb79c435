"""Mixes sources to target weights by dealing out equal blocks of words.

Sainte-Laguë apportionment: each next block goes to the source with the highest quotient of its target
and ``2 * blocks + 1``. That gives whole numbers of blocks near the targets; each source's blocks are
dealt to its shards in the same way, by size. In a shard the documents lie end to end in a seeded
order, and the blocks are taken from the start, more than once where the target asks for repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattcast.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_DOCUMENTS = 20_000


def apportion(weights: np.ndarray, blocks: int, most: np.ndarray) -> np.ndarray:
    """Whole numbers that add up to ``blocks``, by highest quotients, none above its ``most``.

    Equal quotients go to the earlier entry. The divisor is found by halving, so the cost doesn't
    depend on the number of blocks.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    blocks = int(min(blocks, most[weights > 0].sum()))

    def given(quotient: float) -> np.ndarray:
        return np.where(weights > 0, np.minimum(most, np.floor((weights / quotient + 1) / 2)), 0).astype(np.int64)

    low, high = 0.0, float(weights.max(initial=0)) * 2 + 1
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high) or not middle:
            break
        low, high = (middle, high) if given(middle).sum() >= blocks else (low, middle)
    quota = given(high)
    while (missing := blocks - int(quota.sum())) > 0:
        quotients = np.where(quota < most, weights / (2 * quota + 1), 0)
        quota[np.argsort(-quotients, kind="stable")[: min(missing, int((quotients > 0).sum()))]] += 1
    return quota


def capped_targets(sizes: np.ndarray, weights: np.ndarray, share: float, repeats: float) -> np.ndarray:
    """Targets in proportion to ``weights`` that add up to ``share`` of all sizes, none above ``repeats`` times its size."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    left = share * sizes.sum()
    while open_.any():
        aim = np.where(open_, weights * left / weights[open_].sum(), 0)
        over = open_ & (aim > repeats * sizes)
        if not over.any():
            return np.where(open_, aim, targets)
        targets[over] = repeats * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


def mix(documents: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_code``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    Sources in code-point order, null last, take their weights from ``cycle`` in turn; ``taken`` counts
    the words that the mix uses of a document, at most ``repeats`` times its size. Null texts have no
    words. The driver holds one row per shard of ``SHARD_DOCUMENTS`` documents, never documents.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_code"), "source", words.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("order")), "sizes")
    counts = sized.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / SHARD_DOCUMENTS).alias("shards"))
    dealt = sized.join(counts, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "text_code", "source", "size", "order", F.pmod("order", "shards").alias("shard"))
    table = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words")).toPandas()
    table["key"] = [(s is None, (s or "").encode()) for s in table["source"]]
    table = table.sort_values(["key", "shard"], ignore_index=True)
    table["place"] = (table["key"] != table["key"].shift()).cumsum() - 1
    sizes = table.groupby("place")["words"].sum().to_numpy(np.int64)
    targets = capped_targets(sizes, np.resize(cycle, len(sizes)) if len(sizes) else sizes, share, repeats)
    quotas = apportion(targets, round(targets.sum() / BLOCK_WORDS), -(-repeats * sizes // BLOCK_WORDS))
    rows = []
    for place, shards in table.groupby("place"):
        held = shards["words"].to_numpy(np.int64)
        blocks = apportion(held, quotas[place], -(-repeats * held // BLOCK_WORDS))
        for shard, has, n in zip(shards["shard"], held, blocks, strict=True):
            rows.append((shards["source"].iloc[0], int(shard), int(has), int(sizes[place]), float(targets[place]), int(min(n * BLOCK_WORDS, repeats * has))))
    plan = documents.sparkSession.createDataFrame(rows, "of string, part long, words long, source_size long, target double, quota long")
    planned = dealt.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))).select("doc_id", "text_code", "source", "shard", "size", "order", "words", "source_size", "target", "quota")
    before = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    whole = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0)
    rest = F.least(F.col("size"), F.greatest(F.lit(0), F.col("quota") - whole * F.col("words") - F.coalesce(before, F.lit(0))))
    return planned.select("doc_id", "text_code", "source", "size", "source_size", "target", (whole * F.col("size") + rest).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``documents``, one row each time that a document is taken.

    A document at the edge of its source's share is cut after the last word that is taken. Texts
    without words have no part in a mix. Equal rows are taken together.
    """
    plan = mix(documents, cycle, share, repeats, seed).groupBy(F.col("doc_id").alias("of"), F.col("text_code").alias("code"), F.col("size").alias("words")).agg(F.sum("taken").alias("taken"))
    rows = documents.select(F.struct("*").alias("d"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("own")).dropDuplicates(["own", "d"])
    joined = rows.join(plan.where("taken > 0"), (F.col("own") == F.col("code")) & F.col("d.doc_id").eqNullSafe(F.col("of")))
    parts = F.concat(F.array_repeat("words", F.floor(F.col("taken") / F.col("words")).cast("int")), F.array(F.col("taken") % F.col("words")))
    each = joined.select("d", "words", F.explode(parts).alias("n")).where("n > 0")
    cut = F.array_join(F.slice(F.regexp_extract_all("d.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("n").cast("int")), " ")
    text = F.when(F.col("n") == F.col("words"), F.col("d.text")).otherwise(cut)
    return each.select(*[text.alias(c) if c.lower() == "text" else F.col("d")[c].alias(c) for c in documents.columns])
