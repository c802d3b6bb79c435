"""Scores texts for toxicity with a weighted finite-state grammar over clauses.

Small transducers read a clause word by word: who is addressed, what is denied, what is quoted, and who is
threatened. Their composition is one table of states. An insult counts by its own weight and by the state it
is met in: less after a negation. A threat is a verb with a person as its object, so "kill the lights" is none.
When the clause ends, its last state weighs the whole of it: more if it addresses someone, before or after the
insult, and less if it reports what others said. Insults are words and word beginnings learned from labelled
texts; what a text's clauses add up to, and their share of its words, give the score.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.shared import fold, labelled_sample

OTHER, TARGET, OBJECT, NEGATION, REPORT, THREAT = LABEL_KINDS = range(6)
LEXICON = {
    TARGET: "you your yours he she they him her them tu vous il elle ils du ihr sie usted ustedes ellos ellas",
    OBJECT: "te toi dich dir euch ihn",  # stand before their verb too: "je vais te frapper"
    NEGATION: "not no never without isn't aren't don't pas jamais sans nicht kein keine nie ohne nunca sin",
    REPORT: "said says wrote called quoted quote reported dit écrit cité sagte schrieb zitiert dijo escribió",
    THREAT: "kill hurt destroy hunt burn strangle tuer frapper töten schlagen matar golpear",
}
LABELS = {word: label for label, words in LEXICON.items() for word in words.split()}


class Transducer(NamedTuple):
    """States from 0. ``moves`` has each state's next one by label; a label it doesn't name leads to ``others``."""

    moves: tuple[dict[int, int], ...]
    others: tuple[int, ...]
    #: What is added on arrival in each state.
    output: tuple[float, ...]
    #: Factor for what is said in each state.
    within: tuple[float, ...]
    #: Factor for a clause that ends in each state.
    final: tuple[float, ...]


def _switch(labels: tuple[int, ...], within: float = 1.0, final: float = 1.0) -> Transducer:
    """Is on from the first of ``labels`` to the end of the clause."""
    return Transducer(({label: 1 for label in labels}, {}), (0, 1), (0.0, 0.0), (1.0, within), (1.0, final))


ADDRESSED = _switch((TARGET, OBJECT), final=1.5)
DENIED = _switch((NEGATION,), within=0.5)
REPORTED = _switch((REPORT,), final=0.6)
_IDLE = {OBJECT: 1, THREAT: 2}
#: Idle, after an object, after a verb, and where both have met.
THREATENED = Transducer((_IDLE, {OBJECT: 1, THREAT: 3}, {TARGET: 3, OBJECT: 3, THREAT: 2}, _IDLE), (0, 0, 0, 0), (0.0, 0.0, 0.0, 3.0), (1.0,) * 4, (1.0,) * 4)

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
SHORTEST, LONGEST = 4, 8


class Composed(NamedTuple):
    """The product of transducers: next state by state and label, and what each state adds and weighs."""

    steps: list[list[int]]
    output: list[float]
    within: list[float]
    final: list[float]


def composed(*transducers: Transducer) -> Composed:
    states = list(itertools.product(*[range(len(t.moves)) for t in transducers]))
    number = {state: i for i, state in enumerate(states)}
    steps = [[number[tuple(t.moves[at].get(label, t.others[at]) for at, t in zip(state, transducers, strict=True))] for label in LABEL_KINDS] for state in states]
    parts = [[(t.output[at], t.within[at], t.final[at]) for at, t in zip(state, transducers, strict=True)] for state in states]
    return Composed(steps, [sum(p[0] for p in part) for part in parts], [math.prod(p[1] for p in part) for part in parts], [math.prod(p[2] for p in part) for part in parts])


CLAUSE = composed(ADDRESSED, DENIED, REPORTED, THREATENED)


def arcs_of(word: str) -> list[str]:
    """The whole word, closed by ``$``, and its beginnings."""
    return [word + "$", *(word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1))]


class Grammar:
    """Insults by word or beginning, each with a weight."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.heads = {arc.rstrip("$")[:SHORTEST] for arc in insults}

    def weight(self, word: str) -> float:
        return max((self.insults.get(arc, 0.0) for arc in arcs_of(word)), default=0.0)

    def measures(self, text: str) -> tuple[float, float]:
        """The clauses' summed score, and that sum for each word."""
        text = text.lower()
        words = WORD.findall(text)
        heads = self.heads
        if not any(w[:SHORTEST] in heads or LABELS.get(w) == THREAT for w in words):
            return 0.0, 0.0
        steps, output, within, final = CLAUSE
        total, clause, state = 0.0, 0.0, 0
        for token in TOKEN.findall(text + "\n"):
            if token in ".!?;\n":
                total += clause * final[state]
                clause, state = 0.0, 0
                continue
            if token[:SHORTEST] in heads:
                clause += self.weight(token) * within[state]
            state = steps[state][LABELS.get(token, OTHER)]
            clause += output[state] * within[state]
        return total, total / len(words)


def learn_insults(sample: DataFrame) -> Grammar:
    """Words and beginnings that far more of the toxic texts hold than of the others, from ``text`` and ``label``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, label in zip(batch["text"], batch["label"], strict=True):
                for arc in {arc for word in set(WORD.findall(text.lower())) for arc in arcs_of(word)}:
                    seen.setdefault(arc, [0, 0])[label] += 1
            yield pd.DataFrame([(a, *r) for a, r in seen.items()], columns=["arc", "clean", "toxic"])

    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    counts = sample.select("text", "label").mapInPandas(count, "arc string, clean long, toxic long").groupBy("arc").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic")])
    odds = F.log((F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean))
    best = counts.where(F.col("toxic") >= max(2, toxic / 100)).withColumn("odds", odds).where("odds >= 2").collect()
    return Grammar({r.arc: r.odds / 3 for r in best})


def _bent(total: np.ndarray, share: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.minimum(share * 100, 5)])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps, with a little shrinkage."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return w


class ToxicityModel:
    """A learned grammar and the scale that turns its measures into a chance."""

    def __init__(self, grammar: Grammar, scale: np.ndarray):
        self.grammar, self.scale = grammar, scale

    def rate(self, texts: list[str]) -> np.ndarray:
        found = np.array([self.grammar.measures(t) for t in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(_bent(found[:, 0], found[:, 1]) @ self.scale, -30, 30)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 5, max_rows: int = 10_000) -> ToxicityModel:
    """Insults and scale from at most ``max_rows`` labelled texts outside fold 0."""
    sample = labelled_sample(documents, labels, label, folds, max_rows).select("text", "label")
    grammar = learn_insults(sample)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [grammar.measures(t) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "total": [f[0] for f in found], "share": [f[1] for f in found]})

    seen = sample.mapInPandas(measure, "label int, total double, share double").toPandas()
    return ToxicityModel(grammar, fit_logistic(_bent(seen["total"].to_numpy(float), seen["share"].to_numpy(float)), seen["label"].to_numpy(float)))


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """One row per input row: ``doc_id``, ``held_out``, ``score``.

    Every whole text is scored where it lies. Null and empty texts have no clause and get the lowest
    score; without labelled texts all scores are 0.5.
    """
    model = learn_toxicity(documents, labels, folds=folds)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": model.rate(batch["text"].tolist())})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), (fold(F.col("doc_id"), folds) == 0).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(judge, "doc_id long, held_out boolean, score double")


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows that score below ``threshold``, with their columns; nothing is shuffled."""
    model = learn_toxicity(documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.rate([t or "" for t in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(scores < threshold))

    return documents.mapInArrow(keep, documents.schema)
