"""Groups documents whose wording is nearly the same.

ProbMinHash: every distinct run of five words (a shingle) starts a Poisson process whose rate is its
weight; each arrival falls on a random register, which keeps the earliest one. Two documents agree in
a register with their probability Jaccard similarity. A shingle stops as soon as its next arrival is
later than every register's, so most shingles draw one number. Registers are joined in bands; texts
that share a band are candidates, and their exact Jaccard similarity decides.

Copies collapse to one text first. In each band's bucket, all texts are compared with the one that
shares most buckets with others, not with each other: that links nearly all of a group of copies. A text
that was compared with its whole bucket leaves it. Of the others, those outside the bucket's largest
group are compared with the rest, first a few and then all. Shingles that no other text has bound the
similarity that a pair can reach; pairs whose bound is too low can't be links and are not compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.components import components
from wattcast.llm.shared import stored
from wattcast.llm.wordcodes import BASE, U64, chained, encode, inside, mix, slices

SHINGLE = 5
BANDS, ROWS = 24, 5
#: Texts of a bucket that are compared with all others before the rest are.
FIRST_CENTRES = 16


def text_code():
    """Identity of a text; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def shingle_sets(texts: list[str], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, code and count, in that order.

    A text with fewer than ``size`` words has one shingle, made of all its words.
    """
    words = encode(texts)
    at = np.flatnonzero(inside(words.first, size))
    owner, codes = words.text_of[at], chained(words.codes, size)[at]
    n = np.diff(words.first)
    short = np.flatnonzero(n < size)
    brief = [mix(np.array([len(c), *c], dtype=U64)).sum(dtype=U64) if len(c) < 2 else chained(c, len(c))[0] for c in (words.codes[words.first[i] : words.first[i + 1]] for i in short)]
    owner, codes = np.concatenate([owner, short]), np.concatenate([codes, np.array(brief, dtype=U64)])
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], codes[at], np.diff(np.append(at, len(codes)))


def signatures(owner: np.ndarray, codes: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row for each text."""
    earliest = np.full(texts * registers, np.inf)
    held = np.zeros(texts * registers, dtype=U64)
    time, draw = np.zeros(len(codes)), 0
    while len(codes):
        draw += 1
        bits = mix(codes + U64(draw * BASE & (1 << 64) - 1))
        time = time - np.log(((bits >> U64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        slot = owner * registers + (mix(bits) % U64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = time == earliest[slot]
        held[slot[won]] = codes[won]
        alive = time < earliest.reshape(texts, registers).max(axis=1)[owner]
        owner, codes, weight, time = owner[alive], codes[alive], weight[alive], time[alive]
    return held.reshape(texts, registers)


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts):
            owner, codes, count = shingle_sets(texts[part])
            held = signatures(owner, codes, 1 + np.log(count), part.stop - part.start, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.arange(1, BANDS + 1, dtype=U64) * np.ones((len(held), 1), dtype=U64)
            for i in range(ROWS):
                bands = mix(bands * U64(BASE) + held[:, :, i])
            yield pd.DataFrame({"code": batch["code"].to_numpy()[part], "bands": list(bands.view(np.int64))})


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's shingles as a sorted array of 32-bit codes."""
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts):
            owner, codes, _ = shingle_sets(texts[part])
            cuts = np.searchsorted(owner, np.arange(part.stop - part.start + 1))
            small = (codes >> U64(32)).astype(np.uint32)
            yield pd.DataFrame({"code": batch["code"].to_numpy()[part], "shingles": [small[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]})


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        likeness = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            a, b = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
            both = len(np.intersect1d(a, b, assume_unique=True))
            likeness.append(both / max(1, len(a) + len(b) - both))
        yield pd.DataFrame({"u": batch["u"], "v": batch["v"], "likeness": likeness})


def similar_texts(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups of different texts, by text code: ``node``, ``component``."""
    texts = documents.select(text_code().alias("code"), F.coalesce("text", F.lit("")).alias("text"))
    banded = texts.mapInPandas(_banded, "code long, bands array<long>").groupBy("code").agg(F.first("bands").alias("bands"))
    candidates = banded.select("code", F.explode("bands").alias("bucket"))

    def sets(wanted: DataFrame) -> DataFrame:
        return texts.join(wanted, "code", "left_semi").dropDuplicates(["code"]).mapInPandas(_shingled, "code long, shingles binary")

    return linked(candidates, sets, similarity)


def linked(rows: DataFrame, sets: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Groups of codes that meet in a bucket and whose sets are alike: ``node``, ``component``.

    ``rows`` has ``code`` and ``bucket``; ``sets`` returns ``code`` and ``shingles`` (sorted 32-bit
    codes as bytes) for the codes it is given.
    """
    crowded = rows.groupBy("bucket").agg(F.min("code").alias("least"), F.max("code").alias("most"), F.count("*").alias("size")).where("least < most")
    left = rows.join(crowded.select("bucket", "size"), "bucket")
    standing = left.groupBy("code").agg(F.sum("size").alias("standing"))
    rows = stored(left.join(standing, "code").select("bucket", "code", "standing"), "buckets", narrow=True)
    shingles = stored(sets(standing.select("code")), "shingles")

    hubs = rows.groupBy("bucket").agg(F.max_by("code", F.struct("standing", "code")).alias("centre"))
    met = rows.join(hubs, "bucket").where("code <> centre")
    links = _alike(met, shingles, similarity)
    found = components(links)
    apart = _apart(met.select("bucket", "code", "standing"), found)
    rows = apart.drop("group", "main").join(_own_shingles(apart, shingles), "code").where(F.col("shared") >= similarity * (F.col("shared") + F.col("own")))

    most_shared, least_shared = F.greatest("shared", "its_shared"), F.least("shared", "its_shared")
    may_be_alike = least_shared >= similarity * (most_shared + F.col("own") + F.col("its_own"))
    rows = _apart(rows, found)
    if rows.isEmpty():
        return found
    its = F.struct(F.col("code").alias("centre"), F.col("group").alias("its_group"), F.col("shared").alias("its_shared"), F.col("own").alias("its_own"))
    next_up = rows.where("group <> main").groupBy("bucket", F.pmod(F.xxhash64("code"), F.lit(FIRST_CENTRES))).agg(F.max_by(its, F.struct("standing", "code")).alias("c")).select("bucket", "c.*")
    found = _joined(found, _alike(rows.join(next_up, "bucket").where((F.col("group") != F.col("its_group")) & may_be_alike), shingles, similarity))
    rows = _apart(rows.drop("group", "main").join(next_up.select("bucket", F.col("centre").alias("code")), ["bucket", "code"], "left_anti"), found)
    return found if rows.isEmpty() else _joined(found, _alike(_possible_links(rows, shingles, similarity), shingles, similarity))


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after adding ``links``."""
    return found if links.isEmpty() else components(found.select(F.col("node").alias("u"), F.col("component").alias("v")).union(links))


def _possible_links(rows: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``code``, ``centre`` of different groups in a bucket that can be alike, at least one of them outside its largest group.

    Each text is described beside the shingles that most texts around the largest group hold: how many of these it has,
    and the further ones. Two texts share at most the smaller of these numbers and their common further ones. So pairs
    are judged by two numbers each, and by further shingles that meet in a join; no other pair can be alike. One text
    in place of these shingles would not do: where it was edited, all others would meet.
    """
    texts = rows.groupBy("main", "code", "group").agg(F.max(F.col("group") != F.col("main")).alias("outside"))
    held = texts.join(shingles.select("code", F.col("shingles").alias("left")), "code")
    sets = held.join(_held_by_most(held), "main", "left")
    kind = "main long, code long, group long, outside boolean, shared int, further int"
    beside = stored(sets.select("main", "code", "group", "outside", "left", "right").mapInPandas(_beside, f"{kind}, shingles binary"), "beside")

    def other(frame: DataFrame) -> DataFrame:
        return frame.select(*[F.col(c).alias({"code": "centre"}.get(c, c if c in ("bucket", "main", "shingle") else f"its_{c}")) for c in frame.columns])

    def alike(common: Column) -> Column:
        union = F.greatest("shared", "its_shared") + F.col("further") + F.col("its_further") - common
        return (F.col("group") != F.col("its_group")) & (F.least("shared", "its_shared") + common >= similarity * union)

    described = rows.select("bucket", "main", "code").join(beside.drop("shingles"), ["main", "code"])
    apart = described.where(F.col("outside") & (F.col("shared") >= similarity * (F.col("shared") + F.col("further"))))
    near = apart.join(other(described), ["bucket", "main"]).where(alike(F.lit(0))).select("code", "centre")

    each = beside.mapInPandas(_each_further, f"{kind}, shingle int")
    met = each.where("outside").join(other(each), ["main", "shingle"]).where("group <> its_group")
    both = ["code", "centre", "group", "its_group", "shared", "its_shared", "further", "its_further"]
    return near.union(met.groupBy("main", *both).agg(F.count("*").alias("common")).where(alike(F.col("common"))).select("code", "centre"))


def _held_by_most(texts: DataFrame) -> DataFrame:
    """The shingles that more than half of the texts of each ``main`` have in ``left``: ``main``, ``right``."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"main": np.repeat(batch["main"].to_numpy(), batch["left"].str.len() // 4), "shingle": np.frombuffer(b"".join(batch["left"]), np.int32)})

    each = texts.select("main", "left").mapInPandas(listed, "main long, shingle int").groupBy("main", "shingle").agg(F.count("*").alias("holders"))
    common = each.join(texts.groupBy("main").agg(F.count("*").alias("texts")), "main").where("2 * holders > texts")
    return common.groupBy("main").agg(F.collect_list("shingle").alias("right"))


def _beside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        common = [np.array([] if b is None else b, np.int32) for b in batch["right"]]
        further = [np.setdiff1d(np.frombuffer(a, np.int32), b, assume_unique=True) for a, b in zip(batch["left"], common, strict=True)]
        shared = [len(a) // 4 - len(f) for a, f in zip(batch["left"], further, strict=True)]
        yield batch.drop(columns=["left", "right"]).assign(shared=shared, further=[len(f) for f in further], shingles=[f.tobytes() for f in further])


def _each_further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = batch.drop(columns="shingles")
        yield rows.loc[rows.index.repeat(rows["further"])].assign(shingle=np.frombuffer(b"".join(batch["shingles"]), np.int32))


def _apart(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of buckets that hold several groups, with ``group`` and the bucket's largest one, ``main``."""
    named = rows.join(found, F.col("code") == F.col("node"), "left").select(*rows.columns, F.coalesce("component", "code").alias("group"))
    main = named.groupBy("bucket", "group").count().groupBy("bucket").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"))
    return stored(named.join(main.where("groups > 1").select("bucket", "main"), "bucket"), "buckets", narrow=True)


def _own_shingles(rows: DataFrame, shingles: DataFrame) -> DataFrame:
    """How many shingles of each text in ``rows`` no other one has, and how many are left: ``code``, ``own``, ``shared``."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for code, held in zip(batch["code"], batch["shingles"], strict=True):
                yield pd.DataFrame({"shingle": np.frombuffer(held, np.int32), "code": code})

    wanted = shingles.join(rows.select("code"), "code", "left_semi")
    places = wanted.mapInPandas(listed, "shingle int, code long").groupBy("shingle").agg(F.min("code").alias("code"), F.max("code").alias("last"))
    own = places.where("code = last").groupBy("code").agg(F.count("*").alias("own"))
    size = F.octet_length("shingles") / 4
    return wanted.join(own, "code", "left").select("code", F.coalesce("own", F.lit(0)).alias("own"), (size - F.coalesce("own", F.lit(0))).alias("shared"))


def _alike(paired: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``code``, ``centre`` whose shingles are alike enough, as ``u``, ``v``."""
    pairs = paired.select(F.greatest("code", "centre").alias("u"), F.least("code", "centre").alias("v")).distinct()
    sets = pairs.join(shingles.select(F.col("code").alias("u"), F.col("shingles").alias("left")), "u").join(shingles.select(F.col("code").alias("v"), F.col("shingles").alias("right")), "v")
    judged = sets.select("u", "v", "left", "right").mapInPandas(_compared, "u long, v long, likeness double")
    return stored(judged.where(F.col("likeness") >= similarity).select("u", "v"), "links", narrow=True)


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_code``, ``class_id`` (the smallest ``doc_id`` of its group).

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts are alike when the Jaccard
    similarity of their five-word shingles reaches ``similarity``; groups join what is linked directly or through others.
    Equal texts always share a group, all null and empty ones too. Rows without an id take part; a
    group of only such rows has a null ``class_id``.
    """
    grouped = _grouped(documents, similarity)
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return grouped.join(least, "component").select("doc_id", "text_code", "class_id")


def _grouped(documents: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``text_code`` and the ``component`` of each row."""
    found = similar_texts(documents, similarity)
    members = documents.select("doc_id", text_code().alias("text_code"))
    return members.join(found, members["text_code"] == found["node"], "left").select("doc_id", "text_code", F.coalesce("component", "text_code").alias("component"))


def keep_one_of_each(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with its columns as they were.

    Rows without an id come last. Repeated rows leave one; texts that share an id but are not alike all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_code")).alias("first")
    keys = _grouped(documents, similarity).groupBy("component").agg(first).select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_code").alias("chosen"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_code().alias("code"))
    kept = rows.join(keys, (F.col("code") == F.col("chosen")) & F.col("own_id").eqNullSafe(F.col("chosen_id")), "left_semi")
    return kept.dropDuplicates(["own_id", "code"]).select("row.*")
