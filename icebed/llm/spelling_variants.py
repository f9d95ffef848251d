"""Spelling variants of words, grouped through an index of variable-length grams.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Each word points to its most frequent near word if that is frequent enough to be the
intended form; following these pointers leads to the root of its group.

1. Words are counted over all texts.
2. The gram dictionary holds all grams of two letters and extends only those that are
   frequent among the words, by one letter at a time.
3. A word is decomposed into one gram per starting letter, the shortest that is not
   extended further.
4. An edit can affect only the grams that touch its place.  All others stand in both words,
   those before the place as far from the start and those behind it as far from the end.
   So for every place of a word the inverted lists of the unaffected grams are merged:
   words are filed under one hash of these grams, and near words meet at least once.
5. Words that meet are verified by their edit distance.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
Null and empty texts have no words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icebed.llm.scratch import Scratch

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Lengths of grams; a shorter gram is extended if it stands at more than ``OFTEN`` places of the words.
SHORT, LONG, OFTEN = 2, 3, 100
#: In longer words, neighbouring places share a list, so that the index stays linear in the text.
PLACES = 64
#: The most grams that are extended; with more words, a gram has to be more frequent.
EXTENDED = 100_000
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000


def count_words(documents: DataFrame, text: str) -> DataFrame:
    """(word, n): how often each word stands in all texts."""

    def count(batches):
        found: Counter[str] = Counter()

        def take() -> pa.RecordBatch:
            words = pa.array([w.encode().lower() for w in found], pa.binary())  # of bytes, only A-Z have a lower case
            out = pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    found.update(LETTERS.findall(value.as_py()))
                    if len(found) > HELD_WORDS:
                        yield take()
        yield take()

    return documents.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> set[str]:
    """The grams that are extended: those at more than ``OFTEN`` places, ``EXTENDED`` of them at most."""
    grams = F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(1), F.char_length("word") - size + 1), lambda k, size=size: F.substr("word", k, F.lit(size)))
        for size in range(SHORT, LONG))))
    counts = words.where(F.char_length("word") >= LONG).select(F.explode(grams).alias("gram")).groupBy("gram").count()
    places = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    often = max(OFTEN, places * (LONG - SHORT) // EXTENDED)
    return {r[0] for r in counts.where(F.col("count") > often).collect()}


def merged_lists(word: str, extended: set[str]) -> set[int]:
    """One hash of the unaffected grams for each place where a letter may be changed, deleted or inserted."""
    n = len(word)
    ends = []
    for start in range(n - SHORT + 1):
        end = start + SHORT
        while end < n and end - start < LONG and word[start:end] in extended:
            end += 1
        ends.append(end)
    grams = [word[a:b].encode() for a, b in enumerate(ends)]
    first, last = [0], [0]  # hashes of the first and of the last k grams
    for gram in grams:
        first.append(crc32(gram, first[-1]))
    for gram in reversed(grams):
        last.append(crc32(gram, last[-1]))
    # A gram that the end of the word cut short grows when a letter is added there.
    closed = sum(b < n or b - a == LONG or word[a:b] not in extended for a, b in enumerate(ends))
    lists = set()
    for size in (n, n - 1):  # of the shorter word, to which a letter is added; replacing one is seen from n - 1
        step = 1 + size // PLACES
        for place in range(0, size + 1, step):
            before = bisect_right(ends, place) if place < n else closed
            behind = len(grams) - min(place + step, size + 1) + size - n + 1
            lists.add(hash((size, place, first[before], last[max(0, behind)])))
    return lists


def near_words(words: DataFrame, extended: set[str]) -> DataFrame:
    """(word, n, near, near_n): every two words at edit distance one, both ways round."""
    sent = words.sparkSession.sparkContext.broadcast(extended)

    def file(batches):
        for batch in batches:
            lists = [list(merged_lists(w, sent.value)) for w in batch.column(0).to_pylist()]
            owner = pa.array([k for k, one in enumerate(lists) for _ in one], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for one in lists for x in one], pa.int64()), batch.column(0).take(owner), batch.column(1).take(owner)],
                names=["list", "word", "n"])

    filed = words.select("word", "n").mapInArrow(file, "list long, word string, n long")
    # The index holds many rows for each word, but the planner takes it to be as small as the table of words.
    a, b = filed.alias("a"), filed.alias("b").hint("merge")
    pairs = (a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.word") < F.col("b.word"))
                    & (F.levenshtein("a.word", "b.word", 1) == 1))
             .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct())
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the pointers from each ``word`` to its ``form`` end.

    Every round doubles the length of the steps; pointers must not run in circles."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = steps.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return steps


def spelling_variants(documents: DataFrame, text: str = "text", letters: int = 5, times: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with enough letters and occurrences.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it occurs at
    least ``ratio`` (2 or more) times as often as the word, else null; ``root`` is the last form
    reached from the word, or the word itself."""
    if letters <= SHORT or ratio < 2:
        raise ValueError(f"words need more than {SHORT} letters, and a form must be at least twice as frequent")
    scratch = Scratch(documents.sparkSession)
    words = scratch.keep("words", count_words(documents, text).where((F.char_length("word") >= letters) & (F.col("n") >= times)))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    found = scratch.keep("near", near_words(words, frequent_grams(words)).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                         .select("word", "n_near", F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best.near")).alias("form"),
                                 F.when(-F.col("best.rank") >= ratio * F.col("n"), -F.col("best.rank")).alias("form_n")))
    # Files of words are much smaller than the words in memory, so none of these tables is sent through Spark's driver.
    ends = roots(found.where("form IS NOT NULL"))
    return (words.join(found.hint("merge"), "word", "left").join(ends.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
