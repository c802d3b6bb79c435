"""Packing: every piece in one place, sequences without gaps, and few of them."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from wattcast.llm.packing import Complements, pack_documents, plan_sequences


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with byte_bpe_50k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths, size):
    """Fewest sequences, by trying all places."""
    best = len(lengths)

    def place(i, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if i == len(lengths):
            best = len(gaps)
            return
        for j in {g: k for k, g in enumerate(gaps) if g >= lengths[i]}.values():
            place(i + 1, [g - lengths[i] * (k == j) for k, g in enumerate(gaps)])
        place(i + 1, [*gaps, size - lengths[i]])

    place(0, [])
    return best


def test_plans_hold_all_pieces_in_almost_the_fewest_sequences():
    draw, more = random.Random(3), 0
    for _ in range(150):
        lengths = sorted((draw.randint(1, 20) for _ in range(draw.randint(1, 9))), reverse=True)
        plan = plan_sequences(Counter(lengths), 20)
        held = Counter(x for filled, n in plan for x in filled for _ in range(n))
        assert held == Counter(lengths) and all(sum(filled) <= 20 for filled, _ in plan)
        more += sum(n for _, n in plan) - fewest(lengths, 20)
    assert 0 <= more <= 3


def test_complements_fill_gaps_exactly_while_counts_last():
    counts = np.zeros(21, dtype=np.int64)
    counts[[3, 4, 6]] = 2, 1, 1
    found = Complements(counts)
    assert found.find(6) == (6,) and found.find(10) == (6, 4) and found.find(13) == (6, 4, 3) and found.find(9) == (6, 3)
    counts[6] = 0
    assert found.find(6) == (3, 3) and found.find(10) == (4, 3, 3) and found.find(9) is None and found.find(12) is None


def test_pieces_equal_the_tokenizer_and_sequences_have_no_gaps(spark, tokenizer):
    import tokenizers

    draw = random.Random(5)
    words = ["one", " two", "  three", "\n", "é", " 12", "'s", "<|endoftext|>", "!", "\t ", " ", "naïve"]
    texts = [None, "", " ", *("".join(draw.choices(words, k=draw.choice([1, 5, 30, 90, 400]))) for _ in range(300))]
    rows = [(i // 2, t) for i, t in enumerate(texts)] + [(7, "again")] * 3 + [(None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS piece", "2 AS length", "3 AS sequence_id").repartition(5)
    got = pack_documents(table, tokenizer, size=64).toPandas()
    encoder, expected = tokenizers.Tokenizer.from_file(tokenizer), Counter()
    for doc, text in rows:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 64 + 1
        edges = [0, *range(first, len(ids) + 1, 64)]
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            expected[-1 if doc is None else doc, i, a, b - a, zlib.crc32(np.array(ids[a:b], dtype="<u4").tobytes())] += 1
    found = got.assign(doc_id=got["doc_id"].fillna(-1).astype(int))
    assert Counter(found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        ends = rows["length"].cumsum()
        assert rows["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 64
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 64) * 1.05


def test_an_empty_table_has_no_pieces(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
