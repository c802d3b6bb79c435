"""URL rules, repeated lines and source mixing against plain readings of their rules."""

import random
import re

import numpy as np

from wattcast.llm.line_dedup import remove_repeated_lines
from wattcast.llm.mixing import apportion, mix
from wattcast.llm.url_filter import judge_urls


def judge_by_hand(url, rules):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split(r"[/?#]", after, maxsplit=1)[0]
    path = re.split(r"[?#]", after[len(host) :], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("a.b.com", "", "block")]
    urls = [None, "", "no scheme", "http://", "http://Example.ORG/es/1?x#y", "https://www.example.org/en/12", "http://notexample.org/es/", "ftp://x.a.b.com", "http://a.b.com?q=/fr/", "http://É.com/fr/é://x/", "http://org/", "http://example.org", "x://y\nz.org/\n/a#b", "http://a..org//", "http://example.org/" + "a" * 50_000]
    pages = spark.createDataFrame([(i % 12, u, "old") for i, u in enumerate([*urls, urls[4]])], "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted([tuple(r)[2:] for r in got], key=repr) == sorted([judge_by_hand(u, rules) for u in [*urls, urls[4]]], key=repr)
    none = judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {(r.rule, r.verdict) for r in none.collect()} == {(None, "allow")}


def lines_by_hand(rows, window):
    split = [[x.strip(" ") for x in (t or "").split("\n") if x.strip(" ")] for _, t in rows]
    first, places = {}, []
    for (doc, text), lines in zip(rows, split, strict=True):
        full = ["<start>", *lines, "<end>"] if lines else []
        for k in range(len(full) - window + 1):
            place = (float("inf") if doc is None else doc, text, k)
            key = tuple(full[k : k + window])
            first[key] = min(first.get(key, place), place)
            places.append((place, key))
    gone = {(p[0], p[1], p[2] + j - 1) for p, key in places if first[key] < p for j in range(window)}
    return [(doc, [x for i, x in enumerate(lines) if (float("inf") if doc is None else doc, text, i) not in gone]) for (doc, text), lines in zip(rows, split, strict=True)]


def test_repeated_lines(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(["Header"] * rng.randint(0, 1) + [rng.choice("abcdefgh") for _ in range(rng.randint(0, 7))] + ["Licence"] * rng.randint(0, 1))) for i in range(80)]
    rows += [(200, None), (201, ""), (None, "a\nb\n \nc"), (202, " a \n\nb\nzzz"), (203, "same\n" * 50), rows[5]]
    for window in (2, 3):
        documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS lines", "2 AS first").repartition(3)
        got = [(r.doc_id, [x.strip(" ") for x in r.text.split("\n") if x.strip(" ")]) for r in remove_repeated_lines(documents, window).collect()]
        assert sorted(got, key=repr) == sorted(lines_by_hand(rows, window), key=repr)
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_lines_need_no_repeated_neighbour(spark):
    words, unspaced = "one two three four five six seven eight nine ten", "永" * 60
    texts = [f"a\n{words}\nb\nAnd.\nc\n{unspaced}\nd", f"e\n {words}\nf\nAnd.\ng\n{unspaced}\nh", f"i\n{words[:-4]}\nj\n{words}\nk\n{words}\nl"]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "e\nf\nAnd.\ng\nh", f"i\n{words[:-4]}\nj\nk\nl"]


def test_apportion_by_highest_quotients():
    rng = np.random.default_rng(1)
    for _ in range(50):
        weights, blocks = rng.integers(0, 9, 6), int(rng.integers(0, 60))
        most = rng.integers(0, 30, 6)
        expected = np.zeros(6, int)
        for _ in range(min(blocks, most[weights > 0].sum())):
            expected[np.argmax(np.where(expected < most, weights / (2 * expected + 1), 0))] += 1
        assert apportion(weights, blocks, most).sum() == expected.sum()
        assert (np.sort(weights / (2 * apportion(weights, blocks, most) + 1)) == np.sort(weights / (2 * expected + 1))).all()


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 300)), rng.choice(["a", "b", "é", "c", None, "a", "a"])) for i in range(600)] + [(9, None, "a"), (None, "no id", None), (7, "w " * 5000, "only")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS shard", "3 AS target").repartition(4)
    got = mix(documents).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all() and (got["taken"] >= 0).all()
    by = got.fillna({"source": "~"}).groupby("source").agg(size=("size", "sum"), own=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by["own"]).all() and abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6
    assert (abs(by["taken"] - by["target"]) <= 100).all()
    assert sorted(map(tuple, mix(documents.repartition(7)).collect()), key=repr) == sorted(map(tuple, mix(documents).collect()), key=repr)
    assert mix(documents.limit(0)).count() == 0
