"""Rates the quality of texts with a logistic regression over hashed word n-grams.

Each word is read twice: as spelled, and by its form (kind of first and last character, whether it
repeats the word before). Single words and pairs of either reading are hashed into one weight table, so
a text's score is a sparse dot product. The weights are learned one text at a time with
follow-the-regularised-leader updates, which leave most of them at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.shared import fold, labelled_sample
from wattcast.llm.wordcodes import BASE, U64, Words, encode, mix, slices

WEIGHTS = 1 << 18
READINGS = 4
PASSES = 4
RATE, EASE, SPARSITY, SHRINKAGE = 2.0, 1.0, 0.002, 0.001


def _forms(words: Words) -> np.ndarray:
    """A code for each word's looks: kinds of its first and last byte, and whether it repeats."""
    kind = np.arange(256, dtype=np.int64)
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 1, 2, 3, 3
    repeats = np.zeros(len(words.codes), dtype=np.int64)
    repeats[1:] = words.codes[1:] == words.codes[:-1]
    return mix((kind[words.data[words.start]] << 20 | kind[words.data[words.end - 1]] << 8 | repeats).astype(U64))


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight numbers of all words, one row for each reading; the text of each word; words of each text."""
    words = encode(texts, fold_case=True)
    out = []
    for number, codes in enumerate((words.codes, _forms(words))):
        previous = np.concatenate([[U64(0)], codes[:-1]]) if len(codes) else codes
        previous = previous.copy()
        previous[words.first[:-1][np.diff(words.first) > 0]] = 0
        out += [mix(codes + U64(2 * number + 1)), mix(codes * U64(BASE) + previous + U64(2 * number + 2))]
    return (np.array(out) % U64(WEIGHTS)).astype(np.int32), words.text_of, np.diff(words.first)


def learn(texts: list[str], labels: list[int]) -> np.ndarray:
    """Weights after ``PASSES`` rounds of updates over the texts; the last one is the bias."""
    examples = []
    for text in texts:
        places, _, count = features([text])
        index, times = np.unique(places, return_counts=True)
        examples.append((np.append(index, WEIGHTS), np.append(times / max(1, count[0]), 1.0)))
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - SPARSITY, 0) / ((EASE + np.sqrt(n)) / RATE + SHRINKAGE)

    for _ in range(PASSES):
        for (index, value), label in zip(examples, labels, strict=True):
            held = weights(z[index], n[index])
            slope = (1 / (1 + np.exp(-np.clip(held @ value, -30, 30))) - label) * value
            z[index] += slope - (np.sqrt(n[index] + slope**2) - np.sqrt(n[index])) / RATE * held
            n[index] += slope**2
    return weights(z, n)


def rate(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The chance, 0 to 1, that each text is good."""
    out = np.empty(len(texts))
    for part in slices(texts):
        places, text_of, count = features(texts[part])
        sums = np.bincount(text_of, weights[places].sum(axis=0), len(count))
        out[part] = 1 / (1 + np.exp(-np.clip(sums / np.maximum(1, count) + weights[-1], -30, 30)))
    return out


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5, max_rows: int = 4000) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``score``.

    Learns from at most ``max_rows`` labelled texts outside fold 0, in one task of bounded size, and
    scores every whole text where it lies. Null and empty texts get the bias alone; without any
    labelled text all scores are 0.5.
    """

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        weights = learn(sample["text"].tolist(), sample["label"].tolist())
        held = np.flatnonzero(weights)
        yield pd.DataFrame({"place": held, "weight": weights[held]})

    sample = labelled_sample(documents, labels, label, folds, max_rows)
    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text").select("text", "label").mapInPandas(train, "place int, weight double").toPandas()
    weights = np.zeros(WEIGHTS + 1)
    weights[found["place"].to_numpy(np.int64)] = found["weight"].to_numpy(float)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": rate(batch["text"].tolist(), weights)})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(F.col("doc_id"), folds) == 0).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(judge, "doc_id long, held_out boolean, score double")
