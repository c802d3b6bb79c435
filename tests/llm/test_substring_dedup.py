"""Repeated passages against a plain reading of the rule."""

import random
import re

from wattcast.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window):
    words = [WORD.findall(text or "") for _, text in rows]
    order = [float("inf") if i is None else i for i, _ in rows]
    least = {}
    for i, w in zip(order, words, strict=True):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            least[key] = min(i, least.get(key, i))
    out = []
    for (doc, _), i, w in zip(rows, order, words, strict=True):
        gone = {k + j for k in range(len(w) - window + 1) if least[tuple(w[k : k + window])] < i for j in range(window)}
        out.append((doc, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


def test_equals_the_rule(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)) for n in (4, 9, 20, 60)]
    rows = []
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 6))]
        rows.append((rng.randint(0, 120), rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += [(3, None), (4, ""), (None, passages[3]), (None, passages[3]), (7, "Of " * 300), (8, "Of " * 200), (9, "é ü " * 30), (10, "é ü " * 30), rows[0]]
    for window in (1, 2, 5, 13):
        documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS doc", "2 AS start").repartition(3)
        got = sorted(map(tuple, remove_repeated_passages(documents, window).collect()), key=repr)
        assert got == sorted(by_hand(rows, window), key=repr)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
