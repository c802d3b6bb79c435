"""Removes passages that an earlier document already holds, however they are embedded.

A window is ``window`` consecutive words. A word goes when a window that covers it also starts in a
document with a smaller ``doc_id``; all windows are judged on the texts as they came in.

The windows are counted exactly without sending each of them: a window's minimiser is the smallest
code among its short word runs, neighbouring windows mostly share it, and such a stretch (a
super-k-mer) travels as one packed string to the minimiser's bucket, where the windows are sorted.
A task settles repeats among its own documents first and sends only what is new to it, so a passage
that a third of all documents share reaches its bucket once per slice of input, not once per document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.shared import text_megabytes
from wattcast.llm.wordcodes import U64, Words, chained, encode, encode_bytes, inside, pack, slices, spans, unpack

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = 2
#: Characters whose windows a task settles among themselves before it sends them; more of them find more repeats and compress better.
SLICE = 2_000_000
#: Compression of what is sent: its time is small beside that of writing more.
LEVEL = 6
BUCKET_MB = 4.0
LAST_ID = (1 << 63) - 1
COVERED = "doc long, text_code int, start int, words int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def _seen_earlier(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows also occur in a smaller document."""
    order = np.lexsort((doc, codes))
    ordered = codes[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    least = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.empty(len(codes), dtype=bool)
    out[order] = doc[order] > least
    return out


def _runs(flag: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each stretch of true flags within one group."""
    held = np.flatnonzero(flag)
    if not len(held):
        return held, held
    new = np.ones(len(held), dtype=bool)
    new[1:] = (np.diff(held) > 1) | (group[held[1:]] != group[held[:-1]])
    at = np.flatnonzero(new)
    return held[at], np.diff(np.append(at, len(held)))


def _stretches(words: Words, doc: np.ndarray, text_code: np.ndarray, window: int, buckets: int) -> Iterator[tuple]:
    """Packed rows of one slice: super-k-mers by bucket, and what is already known to repeat."""
    at = np.flatnonzero(inside(words.first, window))
    if not len(at):
        return
    text_of = words.text_of
    owner = text_of[at]
    known = _seen_earlier(chained(words.codes, window)[at], doc[owner])
    start, length = _runs(known, owner)
    first_word = at[start] - words.first[owner[start]]
    local = (doc[owner[start]], text_code[owner[start]], first_word, length)

    run = min(RUN, window)
    least = _smallest(chained(words.codes, run), window - run + 1)[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    fresh = np.add.reduceat((~known).astype(np.int64), head) > 0
    head, count = head[fresh], count[fresh]
    bucket = (least[head] % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    head, count, bucket = head[order], count[order], bucket[order]
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        h, n = head[a:b], count[a:b]
        begin, stop = words.start[at[h]], words.end[at[h] + n + window - 2] + 1
        text = words.data[spans(begin, stop - begin)].tobytes()
        own = owner[h]
        repeats = local if i == 0 else ()
        held, place = np.unique(own, return_inverse=True)
        yield int(bucket[a]), pack(np.frombuffer(text, np.uint8), (stop - begin).astype(np.int32), doc[held], text_code[held].astype(np.int32), place.astype(np.int32), (at[h] - words.first[own]).astype(np.int32), *repeats, level=LEVEL)
    if len(cuts) < 2 and len(start):
        yield 0, pack(*([np.zeros(0, np.int64)] * 6), *local)


def _judge(packed: pd.Series, window: int) -> pd.DataFrame:
    """Stretches of one bucket's windows that an earlier document holds, and those known before."""
    rows = [unpack(x) for x in packed]
    text, size, start = (np.concatenate([r[i] for r in rows]) for i in (0, 1, 5))
    doc, code = (np.concatenate([r[i][r[4]] for r in rows]) for i in (2, 3))
    found = [np.concatenate([r[i] for r in rows if len(r) > 6] or [np.zeros(0, np.int64)]) for i in range(6, 10)]
    if len(doc):
        words = encode_bytes(text.astype(np.uint8).tobytes(), np.cumsum(size, dtype=np.int64))
        at = np.flatnonzero(inside(words.first, window))
        owner = words.text_of[at]
        hit, length = _runs(_seen_earlier(chained(words.codes, window)[at], doc[owner]), owner)
        own = owner[hit]
        here = (doc[own], code[own], start[own] + at[hit] - words.first[own], length)
        found = [np.concatenate(pair) for pair in zip(found, here, strict=True)]
    return pd.DataFrame({"doc": found[0].astype(np.int64), "text_code": found[1].astype(np.int32), "start": found[2].astype(np.int32), "words": (found[3] + window - 1).astype(np.int32)})


def repeated_stretches(documents: DataFrame, window: int = 13, buckets: int | None = None) -> DataFrame:
    """Word ranges to remove: ``doc``, ``text_code``, ``start``, ``words``; ranges may overlap."""
    buckets = buckets or max(1, math.ceil(text_megabytes(documents) / BUCKET_MB))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            doc, code = batch["doc"].to_numpy(np.int64), batch["text_code"].to_numpy(np.int64)
            for part in slices(texts, SLICE):
                rows = list(_stretches(encode(texts[part]), doc[part], code[part], window, buckets))
                yield pd.DataFrame(rows, columns=["bucket", "packed"])

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        return _judge(group["packed"], window)

    return _keyed(documents).mapInPandas(send, "bucket int, packed binary").groupBy("bucket").applyInPandas(judge, COVERED)


def _keyed(documents: DataFrame) -> DataFrame:
    """Rows by id and text, so that rows which share an id keep their own verdicts; a null id comes last."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc"), F.hash(text).alias("text_code"), text.alias("text"))


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """One row per input row: ``doc_id``, ``text`` (kept words joined by one space), ``n_words``, ``n_removed``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts give an empty text
    and zeros. Rows with the same ``doc_id`` never remove each other's words; a row without an id counts
    as later than all others. Texts shorter than a window are kept whole.
    """
    ranges = repeated_stretches(documents, window).groupBy("doc", "text_code").agg(F.collect_list("start").alias("start"), F.collect_list("words").alias("words"))
    joined = _keyed(documents).join(ranges, ["doc", "text_code"], "left").select("doc_id", "text", "start", "words")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, start, words in zip(batch["text"], batch["start"], batch["words"], strict=True):
                found = WORD.findall(text)
                sizes.append(len(found))
                if start is not None:
                    gone = np.zeros(len(found) + 1, dtype=np.int64)
                    np.add.at(gone, start, 1)
                    np.add.at(gone, np.asarray(start) + words, -1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
                removed.append(sizes[-1] - len(found))
                texts.append(" ".join(found))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_words": sizes, "n_removed": removed})

    return joined.mapInPandas(keep, "doc_id long, text string, n_words long, n_removed long")
