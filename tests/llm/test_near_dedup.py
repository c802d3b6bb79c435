"""Near-duplicate groups against all-pairs comparison of small tables."""

import itertools
import random
from collections import Counter

import numpy as np

from wattcast.llm import near_dedup
from wattcast.llm.components import components
from wattcast.llm.near_dedup import keep_one_of_each, near_duplicate_classes, shingle_sets, signatures


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def groups_by_hand(rows, similarity=0.8):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= similarity:
            parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return [(doc, least.get(root(i))) for i, (doc, _) in enumerate(rows)]


def make_rows():
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        base = [rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("qrstu") for _ in range(rng.randint(120, 300))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((len(rows), " ".join(copy)))
    return [*rows, (900, None), (901, ""), (902, "two words"), (903, "two words"), (904, "word"), (None, rows[0][1]), (0, rows[0][1]), (None, "no id here at all for this text"), (905, "Of " * 400)]


def test_groups_match_all_pairs(spark):
    rows = make_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS class_id", "8 AS component", "9 AS code")
    got = [tuple(r) for r in near_duplicate_classes(documents).select("doc_id", "class_id").collect()]
    expected = groups_by_hand(rows)
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted({c for _, c in expected}, key=repr)


def test_texts_at_the_edge_of_a_large_group(spark):
    """Many edits from few words: most texts lie near the threshold, and edits coincide."""
    rng, rows = random.Random(9), []
    base = [f"{rng.choice('abcdefghij')}{i}" for i in range(220)]
    for version in range(3):
        for n in range(70):
            copy = list(base)
            for i in range(version * 8):
                copy[i * 9] = f"v{version}"
            for _ in range(rng.choice([0, 1, 3, 5, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(["red", "blue"])
            rows.append((len(rows), " ".join(copy[: len(copy) - rng.choice([0, 0, 25, 45])])))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "class_id")
    assert sorted(map(tuple, got.collect())) == sorted(groups_by_hand(rows))


def test_texts_that_share_an_id_all_stay(spark):
    a, b = ("one text about %s " % " ".join(f"{w}{i}" for i in range(40)) for w in "xy")
    rows = [(5, a), (5, b), (9, b), (None, a), (None, "nameless"), (None, "nameless")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS _text_code", "2 AS chosen"))
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=repr) == sorted([(5, a), (5, b), (None, "nameless")], key=repr)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(documents).count() == keep_one_of_each(documents).count() == 0


def test_registers_estimate_similarity():
    a = [f"w{i}" for i in range(1000)]
    b = a[:900] + [f"v{i}" for i in range(100)]
    held = signatures(*shingle_sets([" ".join(a), " ".join(b)]), 2, 2000)
    exact = len(shingles(" ".join(a)) & shingles(" ".join(b))) / len(shingles(" ".join(a)) | shingles(" ".join(b)))
    assert abs(np.mean(held[0] == held[1]) - exact) < 0.04


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (200, 300), (5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 160), 100), 200: 200, 300: 200}


def test_an_edit_in_the_leading_text_does_not_make_all_others_meet(spark, monkeypatch):
    kept, store = [], near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df, purpose, **how: kept.append(store(df, purpose, **how)) or kept[-1])
    common = list(range(100))
    sets = {code: [*common, 1000 + code] for code in range(20)}
    sets[20] = [*common[:50], *common[51:], 1020]  # leads, and lacks a shingle that all others have
    sets[21], sets[22] = [*common[:45], *range(2000, 2050)], [*common[:45], *range(2000, 2051)]  # alike, and apart from the rest
    rows = spark.createDataFrame([(1, code, code if code < 21 else 0, code if code > 20 else 20, 20) for code in sets], "bucket long, code long, standing long, group long, main long")
    shingles = spark.createDataFrame([(code, bytearray(np.array(sorted(held), np.uint32).tobytes())) for code, held in sets.items()], "code long, shingles binary")
    pairs = near_dedup._possible_links(rows, shingles, 0.8)
    assert {frozenset(pair) for pair in pairs.collect()} == {frozenset((21, 22))}
    further = Counter(shingle for row in kept[0].collect() for shingle in np.frombuffer(row["shingles"], np.int32).tolist())
    assert max(further.values()) == 2
