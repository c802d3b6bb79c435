"""Scores texts with a class-based bigram model (Brown et al.).

Every token belongs to an item: a word seen ``LEAST_COUNT`` times stands for itself, a rarer word for its
ending, and the end of a text for itself. Exchange clustering deals the items to classes so that
neighbouring classes predict each other best. A token's probability is that of its class after the class
before it, times the item's share of its class, times (for rare words) the word's share of its ending.

All counts cover all training texts. Clustering starts from the ``FREQUENT`` commonest words and the
endings, whose pair counts fit the driver. Then all items move: their pair counts stay in buckets, where
each item picks its best class from the shared class table (Uszkoreit and Brants). Tasks hold the code,
count and class of every clustered word; rare words stay in buckets, where texts meet their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.shared import fold, stored, text_megabytes
from wattcast.llm.wordcodes import U64, Words, encode, pack, slices, unpack

LEAST_COUNT = 20
FREQUENT = 512
ENDINGS = 255
ITEMS = 1 + FREQUENT + ENDINGS
CLASSES = 32
SWEEPS = 12
ROUNDS = 12
HELD_PAIRS = 3_000_000
BUCKET_MB = 24.0


def _endings(words: Words) -> np.ndarray:
    """Number of each word's ending: its last two bytes, A-Z read as a-z."""
    low = words.data | np.where((words.data >= 65) & (words.data <= 90), 32, 0).astype(np.uint8)
    last = low[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, low[np.maximum(words.end - 2, 0)], 0).astype(np.int64)
    return (last * 257 + before) * 40503 % 65521 % ENDINGS


def _items(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's items with an end after its last word: items, texts, and which tokens are words."""
    item = 1 + len(frequent) + _endings(words)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words.codes), len(frequent) - 1)
        item = np.where(frequent[at] == words.codes, 1 + at, item)
    ends = words.first[1:]
    texts = len(ends)
    return np.insert(item, ends, 0), np.insert(words.text_of, ends, np.arange(texts)), np.insert(np.ones(len(item), bool), ends, False)


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _fit(table: np.ndarray) -> float:
    """How well classes predict their neighbours: the part of the log-likelihood that depends on them."""
    return float(_f(table).sum() - _f(table.sum(axis=0)).sum() - _f(table.sum(axis=1)).sum())


def _move(table: np.ndarray, a: int, after: np.ndarray, before: np.ndarray, self_: float) -> int:
    """The class where an item of class ``a`` (-1: none yet) gains most; ``table`` follows the move.

    ``after`` and ``before`` count the item's neighbours by class, ``self_`` those that are the item itself.
    """
    if a >= 0:
        after[a] -= self_
        before[a] -= self_
        table[a] -= after
        table[:, a] -= before
        table[a, a] -= self_
    gain = (_f(table + after) - _f(table)).sum(axis=1) + (_f(table + before[:, None]) - _f(table)).sum(axis=0)
    both = np.diagonal(table)
    gain += _f(both + after + before + self_) - _f(both + after) - _f(both + before) + _f(both)
    rows, columns = table.sum(axis=1) + before, table.sum(axis=0) + after
    gain -= _f(rows + after.sum() + self_) - _f(rows) + _f(columns + before.sum() + self_) - _f(columns)
    b = int(np.argmax(gain)) if a < 0 or gain.max() > gain[a] + 1e-6 else a
    table[b] += after
    table[:, b] += before
    table[b, b] += self_
    return b


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each item, from the counts of item pairs.

    The most frequent items open a class each, the others join in turn where they gain most; then items
    move between classes until none gains by it, or for ``sweeps`` rounds.
    """
    n = len(pairs)
    pairs = pairs.astype(float)
    volume = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-volume, kind="stable")
    own = np.full(n, -1)
    own[order[:classes]] = np.arange(min(n, classes))
    member = (own[:, None] == np.arange(classes)).astype(float)
    for sweep in range(sweeps + 1):
        table, moved = member.T @ pairs @ member, False
        for w in order if sweep else order[classes:]:
            b = _move(table, own[w], pairs[w] @ member, pairs[:, w] @ member, pairs[w, w])
            if b != own[w]:
                own[w], moved = b, True
                member[w] = np.arange(classes) == b
        if not moved:
            break
    return own


@dataclass
class ClassModel:
    """What every task needs to score a text but for the words behind endings."""

    frequent: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    step: np.ndarray
    share: np.ndarray


def _word_counts(training: DataFrame) -> DataFrame:
    """Every word's ``code``, ``ending`` and number ``n`` of places."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                words = encode(texts[part], fold_case=True)
                codes, at, counts = np.unique(words.codes, return_index=True, return_counts=True)
                yield pd.DataFrame({"code": codes.view(np.int64), "ending": _endings(words)[at], "n": counts})

    return training.mapInPandas(count, "code long, ending int, n long").groupBy("code").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _neighbours(training: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Each bucket's items with their neighbours, as packed keys and counts.

    A key is ``(item * 2 + side) * items + neighbour``; on side 0 the neighbour comes after the item.
    """
    items = 1 + len(frequent) + ENDINGS

    def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)

    def dealt(pairs: list[np.ndarray], counts: list[np.ndarray]) -> pd.DataFrame:
        pair, n = summed(pairs, counts)
        first, second = np.divmod(pair, items)
        rows = []
        for side, item, other in ((0, first, second), (1, second, first)):
            order = np.argsort(item % buckets, kind="stable")
            cuts = np.searchsorted((item % buckets)[order], np.arange(buckets + 1))
            key = ((item * 2 + side) * items + other)[order]
            rows += [(i, pack(key[a:b], n[order][a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pd.DataFrame(rows, columns=["bucket", "packed"])

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, counts = [], []
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                item, _, _ = _items(encode(texts[part], fold_case=True), frequent)
                pair, n = np.unique(np.concatenate([[0], item[:-1]]) * items + item, return_counts=True)
                pairs.append(pair)
                counts.append(n)
                if sum(map(len, pairs)) > HELD_PAIRS:
                    yield dealt(pairs, counts)
                    pairs, counts = [], []
        if pairs:
            yield dealt(pairs, counts)

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"packed": [pack(*summed(*zip(*map(unpack, group["packed"]), strict=True)))]})

    return stored(training.mapInPandas(follow, "bucket int, packed binary").groupBy("bucket").applyInPandas(gather, "packed binary"), "word-neighbours")


def _class_table(neighbours: DataFrame, own: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other one when items have the classes ``own``."""
    items = len(own)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["packed"]:
                key, n = unpack(packed)
                item, other = np.divmod(key, items)
                ahead = item % 2 == 0
                pair, place = np.unique(own[item[ahead] // 2].astype(np.int64) * classes + own[other[ahead]], return_inverse=True)
                yield pd.DataFrame({"pair": pair, "n": np.bincount(place, n[ahead], len(pair)).astype(np.int64)})

    table = np.zeros(classes * classes)
    found = neighbours.mapInPandas(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(classes, classes)


def _moved(neighbours: DataFrame, own: np.ndarray, table: np.ndarray, turn: int) -> np.ndarray:
    """The classes after every second item (by ``turn``) has picked its best one, each bucket by itself."""
    items = len(own)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["packed"]:
                key, n = unpack(packed)
                item, other = np.divmod(key, items)
                chosen = (item // 2 * 40503 >> 4) % 2 == turn % 2
                item, other, n = item[chosen], other[chosen], n[chosen]
                held, at = np.unique(item // 2, return_inverse=True)
                near = np.bincount((at * 2 + item % 2) * CLASSES + own[other], n, len(held) * 2 * CLASSES).reshape(-1, 2, CLASSES)
                itself = np.bincount(at, n * ((item % 2 == 0) & (item // 2 == other)), len(held))
                local = table.copy()
                new = np.array([_move(local, int(own[w]), *near[i], itself[i]) for i, w in enumerate(held)], dtype=np.int64)
                left = new != own[held]
                yield pd.DataFrame({"item": held[left], "class": new[left]})

    found = neighbours.mapInPandas(pick, "item long, class int").toArrow()
    out = own.copy()
    out[found["item"].to_numpy()] = found["class"].to_numpy()
    return out


def fit_classes(training: DataFrame, buckets: int = 1) -> ClassModel:
    """Clustered words, classes and their probabilities from the column ``text`` of all rows."""
    words = stored(_word_counts(training), "words", narrow=True)
    top = words.orderBy(F.desc("n"), "code").limit(FREQUENT)
    found = words.where(F.col("n") >= LEAST_COUNT).union(top).distinct().toArrow()
    code, ending, n = found["code"].to_numpy().view(U64), found["ending"].to_numpy().astype(np.int64), found["n"].to_numpy()
    order = np.argsort(code)
    frequent, ending, n = code[order], ending[order], n[order]
    neighbours = _neighbours(training, frequent, buckets)

    first = np.lexsort((frequent.view(np.int64), -n))[:FREQUENT]
    coarse = np.concatenate([[0], 1 + FREQUENT + ending, 1 + FREQUENT + np.arange(ENDINGS)])
    coarse[1 + first] = 1 + np.arange(len(first))
    pairs = _class_table(neighbours, coarse, ITEMS)
    own = exchange_classes(pairs)[coarse].astype(np.uint8)
    table = _class_table(neighbours, own, CLASSES)
    gained = [True, True]
    for turn in range(ROUNDS):
        new = _moved(neighbours, own, table, turn)
        changed = _class_table(neighbours, new, CLASSES)
        gained.append(_fit(changed) > _fit(table) + 1e-4 * abs(table.sum()))
        if _fit(changed) > _fit(table):
            own, table = new, changed
        if not any(gained[-2:]):
            break

    behind = np.ones(len(n), dtype=bool)
    behind[first] = False
    rest = pairs.sum(axis=0)[1 + FREQUENT :] - np.bincount(ending[behind], n[behind], ENDINGS)
    counts = np.concatenate([[pairs[:, 0].sum()], n, rest]).astype(np.int64)
    step = np.log10((table + 0.1) / (table.sum(axis=1, keepdims=True) + 0.1 * CLASSES))
    share = np.log10((counts + 0.1) / np.bincount(own, counts + 0.1, CLASSES)[own])
    return ClassModel(frequent, counts, own, step, share)


def score_texts(documents: DataFrame, folds: int = 7, held_out: int = 2, buckets: int | None = None) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Rows whose id falls in fold ``held_out`` are scored but not learned from. A-Z count as a-z; a text's
    tokens are its words and one end, so null and empty texts have one. ``base_score`` is the log10
    probability under single-word counts with add-one smoothing, ``score`` that of the class model.
    """
    aside = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), aside.alias("held_out"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text"))
    buckets = buckets or max(1, math.ceil(text_megabytes(documents) / BUCKET_MB))
    model = fit_classes(rows.where("NOT held_out").select("text"), buckets)
    own_items = 1 + len(model.frequent)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keys, learned = batch["text"].tolist(), batch["key"].to_numpy(np.int64), ~batch["held_out"].to_numpy(bool)
            for part in slices(texts):
                yield pd.DataFrame(_sent(encode(texts[part], fold_case=True), keys[part], learned[part], model, buckets), columns=["bucket", "packed"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        return _counted([unpack(x) for x in group["packed"]])

    partial = "key long, ending int, texts long, tokens long, known long, common double, classes double, rare double, endings binary"
    parts = stored(rows.select("text", "key", "held_out").mapInPandas(send, "bucket int, packed binary").groupBy("bucket").applyInPandas(count, partial), "word-counts")
    kinds = np.zeros(ENDINGS)
    for r in parts.where("ending IS NOT NULL").groupBy("ending").agg(F.sum("known").alias("n")).collect():
        kinds[r.ending] = r.n
    total = int(model.counts.sum())
    distinct = int(kinds.sum() + (model.counts[:own_items] > 0).sum())
    spread = np.log10(model.counts[own_items:] + kinds + 1)
    sums = parts.where("ending IS NULL").groupBy("key").agg(*[F.sum(c).alias(c) for c in ("texts", "tokens", "known", "common", "classes", "rare")], F.max("endings").alias("endings"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = batch["texts"].to_numpy()
            tokens = batch["tokens"].to_numpy() // n
            behind = np.array([_weighted(e, spread) for e in batch["endings"]])
            rare = batch["rare"].to_numpy() / n
            base = batch["common"].to_numpy() / n + rare - tokens * np.log10(total + distinct + 1)
            yield pd.DataFrame({"key": batch["key"], "n_tokens": tokens, "n_known": batch["known"].to_numpy() // n, "base_score": base, "score": batch["classes"].to_numpy() / n + rare - behind})

    scored = sums.mapInPandas(finish, "key long, n_tokens long, n_known long, base_score double, score double")
    return rows.select("doc_id", "held_out", "key").join(scored, "key").select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _weighted(endings: bytes, spread: np.ndarray) -> float:
    pairs = np.frombuffer(endings, dtype=[("ending", "u1"), ("n", "<u4")])
    return float(spread[pairs["ending"]] @ pairs["n"])


def _sent(words: Words, keys: np.ndarray, learned: np.ndarray, model: ClassModel, buckets: int) -> list[tuple[int, bytes]]:
    """A slice's words outside the frequent ones by bucket, and in the first row what is known without them."""
    item, text, is_word = _items(words, model.frequent)
    texts = len(keys)
    own = model.own[item]
    previous = np.concatenate([[model.own[0]], own[:-1]])
    chance = np.bincount(text, model.step[previous, own] + model.share[item], texts)
    common = item <= len(model.frequent)
    logs = np.bincount(text[common], np.log10(model.counts[item[common]] + 1), texts)
    known = np.bincount(text[common], model.counts[item[common]] > 0, texts).astype(np.int64)
    tokens = np.bincount(text, minlength=texts)

    rare = ~common[is_word]
    code, ending, of = words.codes[rare], (item[is_word][rare] - 1 - len(model.frequent)), words.text_of[rare]
    per_text = np.unique(of * ENDINGS + ending, return_counts=True)
    record = np.zeros(len(per_text[0]), dtype=[("ending", "u1"), ("n", "<u4")])
    record["ending"], record["n"] = per_text[0] % ENDINGS, per_text[1]
    cuts = np.searchsorted(per_text[0], np.arange(texts + 1) * ENDINGS)
    endings = np.array([record[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] + [None], dtype=object)[:-1]
    local = (keys, tokens, known, logs, chance, endings)

    order = np.lexsort((of, code, code % U64(buckets)))
    code, ending, of = code[order], ending[order], of[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = code[1:] != code[:-1]
    word_at = np.flatnonzero(new)
    number = np.cumsum(new) - 1
    trained = np.add.reduceat(learned[of].astype(np.int64), word_at) if len(code) else np.zeros(0, np.int64)
    bucket = (code[word_at] % U64(buckets)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        low, high = word_at[a], word_at[b] if b < len(word_at) else len(code)
        held, place = np.unique(of[low:high], return_inverse=True)
        out.append((int(bucket[a]), pack(code[word_at[a:b]], ending[word_at[a:b]].astype(np.uint8), trained[a:b].astype(np.uint32), (number[low:high] - a).astype(np.uint32), place.astype(np.uint32), keys[held], *([] if out else local))))
    return out or [(0, pack(np.zeros(0, U64), *[np.zeros(0, np.int64)] * 5, *local))]


def _counted(rows: list[tuple]) -> pd.DataFrame:
    """One bucket's words counted over all slices: sums for each text, and distinct words by ending."""
    codes, ending, trained = (np.concatenate([r[i] for r in rows]) for i in range(3))
    distinct, at, place = np.unique(codes, return_index=True, return_inverse=True)
    counts = np.bincount(place, trained, len(distinct)) if len(codes) else np.zeros(0)
    kinds = np.bincount(ending[at[counts > 0]].astype(np.int64), minlength=ENDINGS) if len(codes) else np.zeros(ENDINGS, np.int64)
    out = [pd.DataFrame({"key": 0, "ending": pd.array(np.arange(ENDINGS), "Int32"), "known": kinds})]
    begin = 0
    for row in rows:
        own = counts[place[begin : begin + len(row[0])]]
        begin += len(row[0])
        if len(row[0]):
            seen = own[row[3]]
            out.append(pd.DataFrame({"key": row[5], "known": np.bincount(row[4], seen > 0, len(row[5])).astype(np.int64), "rare": np.bincount(row[4], np.log10(seen + 1), len(row[5]))}))
        if len(row) > 6:
            out.append(pd.DataFrame(dict(zip(("key", "tokens", "known", "common", "classes", "endings"), row[6:], strict=True)) | {"texts": 1}))
    table = pd.concat(out, ignore_index=True).reindex(columns=["key", "ending", "texts", "tokens", "known", "common", "classes", "rare", "endings"])
    table = table.fillna({"texts": 0, "tokens": 0, "common": 0.0, "classes": 0.0, "rare": 0.0})
    return table.astype({"texts": "int64", "tokens": "int64", "endings": "object"}).assign(endings=[x if isinstance(x, bytes) else None for x in table["endings"]])
