"""Spelling variants against a comparison of all words with each other. All words are made up."""

import random
import re
from collections import Counter

from wattcast.llm.spelling import spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, letters, count):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    runs = [r.translate(lower) for t in texts if t for r in re.findall("[A-Za-zÀ-ÿ]+", t)]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= letters and n >= count}
    rows = {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        rows[word] = [form, n, len(others), counts.get(form)]
    roots = {}
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        roots[word] = root
    return {w: (r[0], roots[w], *r[1:]) for w, r in rows.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(11)
    words = {"".join(draw.choices("aabcÉ×", k=draw.randint(3, 6))) for _ in range(150)}
    texts = [None, "", "42", "a" * 5000]
    for word in sorted(words):
        texts += [draw.choice(["{}. ", "<{}>\n", "{}9"]).format(draw.choice([word, word.upper() if word.isascii() else word])) * draw.choice([1, 2, 3, 12, 70, 400])]
    table = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "1 AS word", "2 AS n", "'x' AS root").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table, min_letters=4, min_count=2).collect()}
    wanted = expected(texts, 4, 2)
    assert got == wanted
    assert any(r[0] and r[1] != r[0] for r in wanted.values()), "the sample should hold chains"


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
