"""Benchmark passages and SpotSigs fingerprints on small tables built here."""

import random

import numpy as np

from wattcast.llm.decontaminate import Items, edit_distance, find_benchmark_passages, without_benchmark_passages
from wattcast.llm.near_dedup import text_code
from wattcast.llm.spotsigs import add_fingerprints, likeness, signature_sets, similar_classes


def words(rng, n):
    return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_edit_distance_by_hand():
    text = np.array([9, 1, 2, 3, 4, 5, 9])
    for item, edits in (([1, 2, 3], 0), ([1, 7, 3], 1), ([1, 3, 4], 1), ([1, 2, 8, 3, 4], 1), ([7, 7], 2), ([], 0)):
        assert edit_distance(np.array(item), text) == edits


def test_recall_of_edited_passages():
    rng = random.Random(8)
    items = [words(rng, rng.randint(14, 60)) for _ in range(150)]
    index = Items(list(range(150)), [" ".join(x) for x in items], 0.2, 8)
    for share, recall in ((0.0, 1.0), (0.05, 0.99), (0.1, 0.97), (0.15, 0.9)):
        texts = []
        for item in items:
            held = list(item)
            for _ in range(int(share * len(item))):
                at = rng.randrange(len(held))
                rng.choice([lambda: held.__setitem__(at, "new"), lambda: held.pop(at), lambda: held.insert(at, "new")])()
            texts.append(" ".join(words(rng, rng.randint(0, 50)) + held + words(rng, 20)))
        found = {(i, item) for i, item, *_ in index.find(texts)}
        assert found <= {(i, i) for i in range(150)} and len(found) >= recall * 150, (share, len(found))


def test_recall_of_short_edited_items():
    rng = random.Random(3)
    for low, high in ((8, 9), (10, 14), (15, 20)):
        items = [words(rng, rng.randint(low, high)) for _ in range(300)]
        texts = []
        for item in items:
            held = list(item)
            for _ in range(int(0.2 * len(item))):
                at = rng.randrange(len(held))
                rng.choice([lambda: held.__setitem__(at, "new"), lambda: held.pop(at), lambda: held.insert(at, "new")])()
            texts.append(" ".join(words(rng, rng.randint(0, 50)) + held + words(rng, 20)))
        found = {(i, item) for i, item, *_ in Items(list(range(300)), [" ".join(x) for x in items], 0.2, 8).find(texts)}
        assert len(found & {(i, i) for i in range(300)}) >= 0.98 * 300, (low, len(found))


def test_short_and_repetitive_items():
    index = Items([1, 2, 3, 4, 5], ["Short item, here", "no " * 9, "", "here", "short item here"], 0.2, 8)
    texts = ["a short item; here! short item here", "short item not here", "no " * 8, "yes " + "no " * 12, "short item", "here"]
    got = sorted((text, item, edits, start) for text, item, edits, _, start in index.find(texts))
    assert got == [(0, 1, 0, 1), (0, 4, 0, 3), (0, 5, 0, 1), (1, 4, 0, 3), (2, 2, 1, 0), (3, 2, 0, 1), (5, 4, 0, 0)]


def test_passages_in_documents(spark):
    rng = random.Random(1)
    items = [(i, " ".join(words(rng, 30)).capitalize() + ".") for i in range(5)] + [(7, None), (8, "too short"), (9, "")]
    rows = [(i, " ".join(words(rng, 200))) for i in range(40)] + [(50, "x " + items[2][1].upper() + "\ny"), (51, items[0][1]), (52, None), (53, ""), (None, items[1][1]), (54, "w " * 30_000 + items[3][1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item_id", "0 AS tainted_by").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in find_benchmark_passages(documents, benchmark).collect()}
    assert got == {(50, 2, 0), (51, 0, 0), (None, 1, 0), (54, 3, 0)}
    clean = without_benchmark_passages(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == len(rows) - 4
    assert find_benchmark_passages(documents, benchmark.limit(0)).count() == find_benchmark_passages(documents.limit(0), benchmark).count() == 0


def test_fingerprints(spark):
    rng = random.Random(6)
    base = words(rng, 300)
    texts = [" ".join(base), " ".join(base[:200] + words(rng, 100)), " ".join(words(rng, 300)), "", " ", "one", "two", "| a1 | b2 | c3", None, "the the the"]
    frame = spark.createDataFrame([(i, t, texts[0]) for i, t in enumerate(texts)], "doc_id long, text string, other string")
    got = add_fingerprints(frame, {"text": "fingerprint"}, {"near": ("text", "other")}).orderBy("doc_id").collect()
    assert got[0].near == 1 and 0.3 < got[1].near < 0.7 and got[2].near < 0.1
    assert got[3].fingerprint == got[4].fingerprint == got[8].fingerprint and got[5].fingerprint != got[6].fingerprint
    assert len({r.fingerprint for r in got}) == 8


def test_similar_fingerprints_match_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for _ in range(15):
        base = words(rng, rng.randint(5, 250))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts = sorted(set(texts))
    documents = spark.createDataFrame([(t,) for t in texts], "text string")
    code = {r.text: r.code for r in documents.select("text", text_code().alias("code")).collect()}
    group = dict(map(tuple, similar_classes(documents).collect()))
    sets = dict(zip(texts, signature_sets(texts), strict=True))
    names = {t: t for t in texts}
    for a in texts:
        for b in texts:
            if names[a] != names[b] and likeness(sets[a], sets[b]) >= 0.8:
                names = {t: names[a] if n == names[b] else n for t, n in names.items()}
    for a in texts:
        for b in texts:
            assert (names[a] == names[b]) == (group.get(code[a], code[a]) == group.get(code[b], code[b]))
