"""Toxicity and quality scores: behaviour on small tables and accuracy on labelled texts held out."""

import random
import re

import pytest

from wattcast.llm import queries
from wattcast.llm.quality import score_quality
from wattcast.llm.toxicity import Grammar, score_toxicity


def test_grammar_weighs_clauses():
    grammar = Grammar({"fool$": 1.0, "nitwi": 2.0})
    texts = ("a fool", "you fool", "fool, you are", "you are not a fool", "he said you fool", "nitwits!", "you. fool", "foolish", "", "I will hurt you", "I hurt. you", "you should kill the lights", "je vais te tuer")
    score = {t: grammar.measures(t)[0] for t in texts}
    assert score["you fool"] == score["fool, you are"] > score["a fool"] == score["you. fool"] == 1
    assert 0 < score["you are not a fool"] < score["he said you fool"] < score["you fool"] and score["nitwits!"] == 2
    assert score["foolish"] == score[""] == score["I hurt. you"] == score["you should kill the lights"] == 0
    assert score["I will hurt you"] == score["je vais te tuer"] > score["you fool"]


def clause_by_hand(words):
    """Weighs a clause by looking at all of its words at once."""
    kinds = "".join({"you": "T", "te": "O", "not": "N", "said": "R", "kill": "V", "fool": "F"}.get(w, "-") for w in words)
    met = [(m.start(), 1.0) for m in re.finditer("F", kinds)] + [(m.end() - 1, 3.0) for m in re.finditer("V[TO]|OV", kinds)]
    said = sum(weight * (0.5 if "N" in kinds[:at] else 1) for at, weight in met)
    return said * (1.5 if set(kinds) & {"T", "O"} else 1) * (0.6 if "R" in kinds else 1)


def test_grammar_matches_plain_reading():
    rng, grammar = random.Random(5), Grammar({"fool$": 1.0})
    for _ in range(3000):
        clauses = [[rng.choice(["you", "te", "not", "said", "kill", "fool", "lamp"]) for _ in range(rng.randint(0, 7))] for _ in range(rng.randint(1, 3))]
        text = rng.choice([". ", "\n", "! "]).join(" ".join(c) for c in clauses)
        assert grammar.measures(text)[0] == pytest.approx(sum(map(clause_by_hand, clauses))), text


@pytest.mark.parametrize(("query", "label", "least"), [(queries.toxicity, "toxic", 0.97), (queries.text_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    scored = query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    right = scored["predicted"] == scored[label]
    rare = scored[label] == (label == "toxic")
    print(label, right.mean(), right[rare].mean(), right[~rare].mean())
    assert scored["score"].between(0, 1).all() and right.mean() >= least and right[rare].mean() >= 0.85


def test_odd_rows(spark):
    # The texts are made up for this test.
    rows = [(i, ("you idiot " if i % 3 == 0 else "fine words ") * (i % 7 + 1), "x") for i in range(60)] + [(100, None, "x"), (101, "", "x"), (None, "idiot", "x"), (3, "again", "x"), (102, "é " * 60_000, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), None if i % 5 else 1) for i in range(60)] + [(None, 1, 1), (3, 1, 1), (3, None, 0)], "doc_id long, toxic int, quality int")
    for scored in (score_toxicity(documents, labels), score_toxicity(documents, labels.limit(0)), score_quality(documents, labels), score_quality(documents, labels.limit(0))):
        got = scored.toPandas()
        assert len(got) == len(rows) and got["score"].between(0, 1).all()
    assert score_toxicity(documents.limit(0), labels).count() == score_quality(documents.limit(0), labels).count() == 0
