"""Packs tokenized documents into as few training sequences as possible.

Exact-complement hashing: only how many pieces have each length matters, so the plan works on counts. An
index by sum holds the lengths, pairs and triples that fill a gap exactly. From the longest piece down, each
length takes the combinations that fill its sequences to the end, as many as the counts allow. What has no
exact complement is placed by best fit. The plan says where the first, second, ... piece of each length goes,
so that pieces are placed by a join with their number.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattcast.llm.shared import stored

#: Pieces that are numbered together; a length with more of them is spread over several groups.
GROUP_PIECES = 5_000
#: How byte-level vocabularies split a text into words before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


class Complements:
    """Combinations of one, two or three lengths by their sum, largest length first, under falling counts."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        present = np.flatnonzero(counts)
        pairs = [(int(a), int(b)) for a in present[::-1] for b in present[present <= min(a, len(counts) - 1 - a)][::-1]]
        self.pairs: dict[int, list] = {}
        for a, b in reversed(pairs):
            self.pairs.setdefault(a + b, []).append((a, b))

    def _pair(self, total: int, most: int) -> tuple | None:
        """The available pair with the largest length, none above ``most``; used-up pairs leave the index."""
        found = self.pairs.get(total, [])
        while found and not self._fits(found[-1]):
            found.pop()
        return next((p for p in reversed(found) if p[0] <= most and self._fits(p)), None)

    def _fits(self, lengths: tuple) -> bool:
        return all(self.counts[x] >= lengths.count(x) for x in lengths)

    def find(self, gap: int) -> tuple | None:
        """Available lengths that add up to ``gap``."""
        if self.counts[gap]:
            return (gap,)
        if pair := self._pair(gap, gap):
            return pair
        for a in range(gap - 2, (gap - 1) // 3, -1):
            if self.counts[a] and (pair := self._pair(gap - a, a)) and self._fits((a, *pair)):
                return (a, *pair)
        return None


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences of ``size``: (lengths, number of sequences filled like that), for pieces counted by length."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    index, plan, rest = Complements(left), [], {}
    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1
            others = index.find(size - length) if length < size else ()
            left[length] += 1
            if others is None:
                rest[length] = int(left[length])
                left[length] = 0
                break
            lengths = (length, *others)
            n = min(int(left[x]) // lengths.count(x) for x in set(lengths))
            for x in lengths:
                left[x] -= n
            plan.append((lengths, n))
    return _completed(plan, rest, size)


def _completed(plan: list, rest: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """The plan with ``rest`` placed by best fit.

    What has no complement is long, so it would leave gaps. No tenth, one tenth, two tenths, ... of the exact
    sequences are opened again to fill them, those with most pieces first; the shortest plan counts.
    """
    plan = sorted(plan, key=lambda entry: -len(entry[0]))
    total, options = sum(n for _, n in plan), []
    for tenths in range(11):
        kept, free, left = [], dict(rest), total * tenths // 10
        for lengths, n in plan:
            used = min(n, left)
            left -= used
            for x in lengths if used else ():
                free[x] = free.get(x, 0) + used
            if n > used:
                kept.append((lengths, n - used))
        options.append(kept + _best_fit(free, size))
    return min(options, key=lambda option: sum(n for _, n in option))


def _best_fit(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each into the fullest sequence that has room."""
    filled: dict[int, list] = {}
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            gap = next((g for g in range(length, size) if filled.get(g)), size)
            lengths, most = filled[gap].pop() if filled.get(gap) else ((), n)
            # As many as fit go into one sequence, then into the next; the last one may get fewer.
            each = min(gap // length, n)
            used = min(n // each, most)
            if most > used and lengths:
                filled[gap].append((lengths, most - used))
            filled.setdefault(gap - each * length, []).append((lengths + (length,) * each, used))
            n -= used * each
    return [x for group in filled.values() for x in group]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, list[tuple[int, int, int, int]]]:
    """By length: its pieces ``low`` <= number < ``high`` start at ``offset`` of the sequences from ``sequence`` on."""
    slots: dict[int, list] = {}
    sequence = 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            own = slots.setdefault(length, [])
            low = own[-1][1] if own else 0
            own.append((low, low + n, sequence, offset))
            offset += length
        sequence += n
    return slots


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others, in order, as the letters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}


@lru_cache(maxsize=1)
def _encoder(path: str) -> Callable[[str], np.ndarray]:
    """Ids of a text as the ``tokenizers`` library gives them for the JSON file.

    Byte-level vocabularies run on ``tiktoken``, which gives the same ids in a fraction of the time.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    model, before = saved["model"], saved["pre_tokenizer"] or {}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model.get("merges", [])]
    byte_level = before.get("type") == "ByteLevel" and not before["add_prefix_space"] and before.get("use_regex", True) and not saved["normalizer"]
    if byte_level and [model["vocab"][m] for m in merged] == [*range(256, 256 + len(merged))]:
        import tiktoken

        special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        byte = _bytes_of_letters()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut_into_pieces(documents: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the token ids of every text, each closed by ``end_id``.

    Documents longer than ``size`` are cut so that all pieces but the first are full. ``tokenizer`` is a JSON
    file that every executor can read.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = encode(text).astype("<u4").tobytes() + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % size + 1, total + 1, size)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
            found = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            found.insert(0, "doc_id", batch["doc_id"].take(found["row"]).to_numpy())
            yield found.drop(columns="row")

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, PIECES.format(id=documents.schema["doc_id"].dataType.simpleString()))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies: the columns of ``cut_into_pieces``, ``sequence_id`` and ``offset``.

    Sequences hold at most ``size`` ids and have no gaps. Null texts count as empty ones, which consist of ``end_id``; repeated rows
    are packed like others. The driver sees counts by length and group only, never pieces.
    """
    pieces = stored(cut_into_pieces(documents, tokenizer, size, end_id), "pieces")
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, size))
    lengths = [(length, -(-n // GROUP_PIECES), slots[length]) for length, n in counts.items()]
    table = documents.sparkSession.createDataFrame(lengths, "length long, groups long, slots array<struct<low: long, high: long, sequence: long, offset: long>>")
    # At most ``size`` lengths, with a few slots each.
    dealt = pieces.join(F.broadcast(table), "length").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups")))
    sizes = dealt.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = dealt.withColumn("within", within).join(sizes.select("length", "group", before.alias("before")), ["length", "group"]).withColumn("number", F.col("before") + F.col("within"))
    slot = F.filter("slots", lambda s: (s["low"] <= F.col("number")) & (F.col("number") < s["high"]))[0]
    placed = numbered.withColumn("slot", slot)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("slot.sequence") + F.col("number") - F.col("slot.low")).alias("sequence_id"), F.col("slot.offset").alias("offset"))
