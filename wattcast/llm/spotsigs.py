"""Fingerprints from the words that follow common words.

SpotSigs: each common word of a text is an anchor, and the ``CHAIN`` content words after it form a
signature with it. Headings, menus and lists hold few common words, so the fingerprint follows the
running text. Words whose code is divisible by ``SPARSE`` serve as anchors too, and so does the start
of a text, so that lists, tables and very short texts have a fingerprint as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.near_dedup import linked, text_code
from wattcast.llm.wordcodes import BASE, NON_LETTERS, U64, encode, mix, slices

#: Frequent function words of English, French, German and Spanish.
COMMON = (
    "the of and to in is that it for was on are as with be at by this from or an have not "
    "le la les de des du et en un une est que qui dans pour par sur au pas avec ce "
    "der die das und ist von zu den mit sich auf für nicht ein eine dem im es auch als "
    "el los las que y en del se por con para una su al lo como más"
).split()
CHAIN = 2
SPARSE = 16


def signature_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 32-bit signatures of each text; never empty."""
    out: list[np.ndarray] = []
    anchors = np.sort(encode([" ".join(COMMON)]).codes)
    for part in slices(texts):
        words = encode(texts[part], NON_LETTERS, fold_case=True)
        owner, codes = words.text_of, words.codes
        place = np.minimum(np.searchsorted(anchors, codes), len(anchors) - 1)
        common = anchors[place] == codes
        spots = np.flatnonzero(common | (codes % U64(SPARSE) == 0))
        content = np.append(np.flatnonzero(~common), [len(codes)] * CHAIN)
        n = part.stop - part.start
        from_start = np.arange(n)
        begin = np.concatenate([np.searchsorted(content, spots, side="right"), np.searchsorted(content, words.first[:-1])])
        whose = np.concatenate([owner[spots], from_start])
        held = np.concatenate([codes[spots], np.full(n, BASE, dtype=U64)])
        padded, owners = np.append(codes, U64(0)), np.append(owner, -1)
        for i in range(CHAIN):
            at = content[np.minimum(begin + i, len(content) - 1)]
            held = mix(held * U64(BASE) + np.where(owners[at] == whose, padded[at], U64(7)))
        keys = np.unique((whose.astype(U64) << U64(32)) | (held >> U64(32)))
        cuts = np.searchsorted(keys, np.arange(n + 1, dtype=U64) << U64(32))
        small = (keys & U64(0xFFFFFFFF)).astype(np.uint32)
        out += [small[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two signature sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def add_fingerprints(frame: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]]) -> DataFrame:
    """``frame`` without its texts but with their fingerprints and likenesses.

    ``texts`` maps text columns to fingerprint columns (hexadecimal signatures in order); ``compared``
    maps new columns to the two text columns whose likeness, 0 to 1, they hold. Null texts count as
    empty, and equal texts have equal fingerprints. Columns of ``compared`` need not be in ``texts``.
    """
    used = list(dict.fromkeys([*texts, *(c for pair in compared.values() for c in pair)]))
    kept = [c for c in frame.columns if c not in used]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {c: signature_sets(batch[c].fillna("").tolist()) for c in used}
            new = {name: [s.astype(">u4").tobytes().hex() for s in sets[c]] for c, name in texts.items()}
            new |= {name: [likeness(x, y) for x, y in zip(sets[a], sets[b], strict=True)] for name, (a, b) in compared.items()}
            yield batch[kept].assign(**new)

    schema = frame.select(*kept).schema
    for name in texts.values():
        schema = schema.add(name, "string")
    for name in compared:
        schema = schema.add(name, "double")
    return frame.mapInPandas(work, schema)


def similar_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups of different texts with like fingerprints, by text code: ``node``, ``component``.

    Sets are partitioned by length, as sets of very different lengths can't be alike. In a partition
    two sets meet in one of their first signatures or are too unlike: only so many are compared on.
    """
    coded = documents.select(text_code().alias("code"), F.coalesce("text", F.lit("")).alias("text"))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"code": batch["code"], "shingles": [s.tobytes() for s in signature_sets(batch["text"].tolist())]})

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for code, held in zip(batch["code"], signature_sets(batch["text"].tolist()), strict=True):
                front = held[: len(held) - math.ceil(similarity * len(held) - 1e-9) + 1].astype(U64)
                size = int(math.log(len(held)) / -math.log(similarity) + 1e-9)
                bucket = np.concatenate([mix(front * U64(BASE) + U64(size + i)) for i in (0, 1)]).view(np.int64)
                yield pd.DataFrame({"code": code, "bucket": bucket})

    def sets(wanted: DataFrame) -> DataFrame:
        return coded.join(wanted, "code", "left_semi").dropDuplicates(["code"]).mapInPandas(signed, "code long, shingles binary")

    return linked(coded.mapInPandas(dealt, "code long, bucket long").distinct(), sets, similarity)
