"""Finds passages of benchmark items in documents, edited ones too.

Edit distance is costly to search by, so each run of words is embedded by a CGK random walk: a pointer
moves along the words, a random bit of the current word and step decides whether it advances, and the
word under it is written out at every step. Runs at a small edit distance mostly fall in step again, so
their embeddings agree in most places. A few of these places form a key (bit sampling), and equal keys
make a candidate. Every walk starts at each word of an item, so that some start lies in an intact part;
short items, whose intact parts are short, get shorter walks besides. The edit distance of every candidate
is then computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.wordcodes import BASE, NON_LETTERS, U64, chained, encode, inside, mix, slices

#: Walks, places sampled and steps of each kind of walk, and the longest items that it serves.
KINDS = ((12, 4, 14, math.inf), (6, 3, 7, 14))
STEPS = 14
BLOCK_ITEMS = 20_000
FOUND = "doc_id long, item_id long, edits int, similarity double, start_word int"


def _plan(seed: int = 11) -> list[tuple[int, tuple[int, ...], float]]:
    """For each walk, its multiplier, the steps it samples and the longest items it serves."""
    rng = np.random.default_rng(seed)
    return [(int(rng.integers(1, 1 << 62)) * 2 + 1, tuple(int(rng.integers(0, 2)) + i * (steps - 2) // (samples - 1) for i in range(samples)), longest) for walks, samples, steps, longest in KINDS for _ in range(walks)]


def _walk(codes: np.ndarray, bits: np.ndarray, at: np.ndarray, begin: int, end: int) -> np.ndarray:
    for step in range(begin, end):
        at = at + ((bits[at] >> U64(63 - step)) & U64(1)).astype(np.int64)
    return at


def _edits(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each number of words of the text, the fewest edits that make the item end there."""
    row = np.zeros(len(text) + 1, dtype=np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(i, row[:-1] + (text != word)))
        row = np.minimum.accumulate(new - steps) + steps
    return row


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest words to insert, delete or change so that the item is a part of the text."""
    return int(_edits(item, text).min())


class Items:
    """Embedded benchmark items, to look up in a batch of texts."""

    def __init__(self, ids: list[int], texts: list[str], max_edits: float, min_words: int):
        words = encode([t.lower() for t in texts], NON_LETTERS)
        self.max_edits, self.tables = max_edits, []
        self.ids, self.words = ids, [words.codes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        sizes = np.diff(words.first)
        self.item_of = words.text_of
        self.offset = np.arange(len(words.codes)) - words.first[self.item_of]
        padded = np.arange(len(words.codes)) + self.item_of * STEPS  # so that no walk leaves its item
        own = np.zeros(len(words.codes) + (len(texts) + 1) * STEPS, dtype=U64)
        own[padded] = words.codes
        bits = max(16, len(words.codes).bit_length() + 3)
        self.mask = U64((1 << bits) - 1)
        self.known = self._marked(words.codes)
        keyed = np.zeros(len(texts), dtype=bool)
        for factor, steps, longest in _plan():
            place = np.flatnonzero((sizes >= min_words)[self.item_of] & (sizes <= longest)[self.item_of])
            at, key, before, sampled, pairs = padded[place], np.zeros(len(place), U64), 0, [], None
            for step in steps:
                at = _walk(own, own * U64(factor), at, before, step)
                before = step
                sampled.append(at)
                key = mix(key * U64(BASE) + own[at])
                pairs = key if len(sampled) == 2 else pairs
            full = (own[at] != 0) & (np.diff(sampled, axis=0) > 0).all(axis=0)  # else the key says too little
            keyed[self.item_of[place[full]]] = True
            order = np.argsort(key[full], kind="stable")
            self.tables.append((factor, steps, self._marked(pairs[full]), key[full][order], place[full][order].astype(np.int32)))
        self.whole: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero(~keyed & (sizes > 0)):
            self.whole.setdefault(int(sizes[i]), {}).setdefault(int(chained(self.words[i], int(sizes[i]))[0]), []).append(int(i))

    def _marked(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(int(self.mask) + 1, dtype=bool)
        out[(keys & self.mask).astype(np.int64)] = True
        return out

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, float, int]]:
        """Text number, item id, edits, similarity and first word of every passage found."""
        words = encode([t.lower() for t in texts], NON_LETTERS)
        codes = np.concatenate([words.codes, np.zeros(STEPS + 1, U64)])
        for size, items in self.whole.items():
            runs = chained(words.codes, size)
            begins = np.flatnonzero(inside(words.first, size) & np.isin(runs, np.array(list(items), dtype=U64)))
            held = np.searchsorted(words.first, begins, "right") - 1
            seen = set()
            for begin, text in zip(begins.tolist(), held.tolist(), strict=True):
                if (text, key := int(runs[begin])) not in seen:
                    seen.add((text, key))
                    yield from ((text, self.ids[i], 0, 1.0, begin - int(words.first[text])) for i in items[key])
        met: dict[tuple[int, int], set[int]] = {}
        known = self.known[(codes & self.mask).astype(np.int64)]
        for factor, steps, pairs, keys, places in self.tables:
            if not len(keys):
                continue
            bits = codes * U64(factor)
            start = np.arange(len(words.codes))
            at, key, before = start, np.zeros(len(start), U64), 0
            for number, step in enumerate(steps):
                at = _walk(codes, bits, at, before, step)
                before = step
                left = known[at]
                start, at, key = start[left], at[left], key[left]
                key = mix(key * U64(BASE) + codes[at])
                if number == 1:
                    left = pairs[(key & self.mask).astype(np.int64)]
                    start, at, key = start[left], at[left], key[left]
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            for i in np.flatnonzero(high > low):
                begin = int(start[i])
                text = int(np.searchsorted(words.first, begin, "right")) - 1
                for place in places[low[i] : high[i]]:
                    met.setdefault((text, int(self.item_of[place])), set()).add(begin - int(self.offset[place]))
        for (text, item), starts in met.items():
            own, size = self.words[item], len(self.words[item])
            slack = math.floor(self.max_edits * size)
            best, tried = None, -math.inf
            for begin in sorted(starts):
                if begin - tried <= slack // 2:  # the stretch compared last holds this one
                    continue
                tried = begin
                a = max(int(words.first[text]), begin - slack)
                window = words.codes[a : min(int(words.first[text + 1]), begin + size + slack + slack // 2)]
                edits = edit_distance(own, window)
                if edits <= slack and (best is None or edits < best[0]):
                    begins = len(window) - int(np.argmin(_edits(own[::-1], window[::-1])))
                    best = edits, a + begins - int(words.first[text])
                if best and not best[0]:
                    break
            if best:
                yield text, self.ids[item], best[0], 1 - best[0] / size, best[1]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """One row for each document and benchmark item whose text it holds: ``doc_id``, ``item_id``, ``edits``, ``similarity``, ``start_word``.

    An item is held when at most ``max_edits`` of its words must be inserted, deleted or changed. Case
    and punctuation don't count. Items under ``min_words`` words must be held word for word; items without
    words are not searched, and null texts hold nothing. Every block of ``BLOCK_ITEMS`` items is sent to all
    tasks, so the benchmark may be of any size; documents are read where they lie, without a shuffle.
    """
    found = None
    for index in _blocks(benchmark, max_edits, min_words):

        def search(batches: Iterator[pd.DataFrame], index: Items = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts, ids = batch["text"].tolist(), batch["doc_id"].tolist()
                for part in slices(texts):
                    hits = [(ids[part.start + i], *rest) for i, *rest in index.find(texts[part])]
                    yield pd.DataFrame(hits, columns=["doc_id", "item_id", "edits", "similarity", "start_word"]).astype({"doc_id": "Int64"})

        hits = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(search, FOUND)
        found = hits if found is None else found.union(hits)
    return found


def _blocks(benchmark: DataFrame, max_edits: float, min_words: int) -> Iterator[Items]:
    """The benchmark's items, so many at a time; at least one block, which may be empty."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows], max_edits, min_words)


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """The rows that hold no benchmark item, with their columns; nothing is shuffled."""
    for index in _blocks(benchmark, max_edits, min_words):

        def keep(batches: Iterator[pa.RecordBatch], index: Items = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                clean = np.ones(len(texts), dtype=bool)
                for part in slices(texts):
                    clean[[part.start + hit[0] for hit in index.find(texts[part])]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
