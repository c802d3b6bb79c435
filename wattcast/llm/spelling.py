"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

Permuterm rotations: every word is closed by a terminator and turned around in all ways, so that each letter
comes last once. Words that differ in that letter only then share all that stands before it, and a word
without the letter is itself that prefix. Sorting the rotations by prefix brings neighbours together; each group
holds at most one word per letter of the alphabet, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.shared import stored

#: Latin letters, and the two signs that lie among them.
LETTERS = "A-Za-zÀ-ÿ"
#: A-Z in lower case; other letters stay as they are.
LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
END = "$"
#: Different words that a task counts before it passes them on.
COUNTED = 200_000


def count_words(documents: DataFrame, min_letters: int) -> DataFrame:
    """``word`` (A-Z lower-cased) and how often it occurs, ``n``, for all runs of letters that are long enough. Null texts have none."""
    find = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(find(text.translate(LOWER)))
                if len(counts) > COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    texts = documents.where("text IS NOT NULL").select("text")
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``prefix`` of every rotation, and its word: ``whole`` if the prefix is all of it, else one letter follows.

    ``own`` marks the first of several equal letters in a row: leaving out any of them gives the same word.
    """
    word, length = F.col("word"), F.length("word")

    def turned(after: Column, before: Column) -> Column:
        """What follows position ``after``, the terminator, and the first ``before`` letters."""
        return F.concat(F.substring(word, after + 1, length), F.lit(END), F.substring(word, F.lit(1), before))

    def letter(i: Column) -> Column:
        return F.substring(word, i, F.lit(1))

    skipped = F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(turned(i, i - 1).alias("prefix"), F.lit(False).alias("whole"), ((i == 1) | (letter(i) != letter(i - 1))).alias("own")))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(turned(i, i).alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("own")))
    return words.select("word", "n", F.inline(F.concat(skipped, whole)))


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct ``word``, ``n`` that has near ones: their number ``n_near`` and the commonest, ``best`` (``word``, ``n``)."""
    member = F.struct((-F.col("n")).alias("order"), "word", "whole", "own")
    groups = _rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1)

    def near(x: Column) -> Column:
        replaced = ~x["whole"]
        return F.filter("members", lambda y: (y["word"] != x["word"]) & ((replaced & ~y["whole"]) | (x["whole"] & y["own"]) | (y["whole"] & x["own"])))

    each = groups.select(F.explode(F.transform("members", lambda x: F.struct(x["word"].alias("word"), near(x).alias("others")))).alias("m"))
    found = each.where(F.size("m.others") > 0).select("m.word", F.size("m.others").alias("n"), F.col("m.others")[0].alias("first"))
    best = F.min(F.struct("first.order", "first.word"))
    return found.groupBy("word").agg(F.sum("n").alias("n_near"), best.alias("best")).select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.order")).alias("n")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the end of its chain, ``root``, from the links ``word``, ``form``. Each round doubles the length of the jumps."""
    links = stored(forms.select("word", F.col("form").alias("root")), "roots", narrow=True)
    while True:
        onward = links.select(F.col("word").alias("from"), F.col("root").alias("next"))
        jumps = stored(links.join(onward, F.col("root") == F.col("from"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots", narrow=True)
        links = jumps.select("word", "root")
        if jumps.where("moved").isEmpty():
            return links


def spelling_variants(documents: DataFrame, min_letters: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Each word of the corpus with the commoner word that it is a variant of.

    Returns ``word``, ``form`` (its near word with the largest count, if that is at least ``factor`` times its own; equal ones in
    code-point order), ``root`` (where the forms lead), ``n``, ``n_near`` and ``form_n``. Null and empty texts have no words;
    repeated rows count again. ``factor`` must be over 1, so that chains end.
    """
    words = stored(count_words(documents, min_letters).where(F.col("n") >= min_count), "words")
    near = near_words(words)
    common = F.col("best.n") >= factor * F.col("n")
    judged = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.word")).alias("form"), F.when(common, F.col("best.n")).alias("form_n"))
    judged = stored(judged, "forms")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
