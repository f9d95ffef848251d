"""Passages that repeat one phrase over and over, found as runs of words.

A run is a stretch of words in which words ``period`` apart are equal, that holds at
least ``repeats`` periods and ``shortest`` words, and that no neighbouring word extends.
Only its first period is worth keeping.

1. In a run every string of a few words stands at least twice.  Stretches without such
   strings are passed over at once; almost nothing of ordinary prose is left.
2. Phase one of Baier's suffix sorter groups the positions of each stretch by the longest
   Lyndon word that starts there, once under an order of the words and once under its
   reverse.  Every run is a chain of equal Lyndon words under one of them.
3. Each chain is extended to both sides while words one period apart agree.

Words are parted by ASCII white space and compared byte for byte.  Null texts have no
words.  Time and memory are linear in the text, whatever its length.  Repeated rows and
ids are kept as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icebed.llm.words import WordHasher, blank_separated, chunks, mix, runs

SHORTEST, REPEATS = 24, 3


def lyndon_words(seq: list[int]) -> tuple[list[int], list[int]]:
    """(length, group) of the longest Lyndon word at each position; equal words share a group.

    Groups start as single symbols.  The highest open group is closed next, and each of its
    words is appended to the nearest open word on its left, which moves to a higher group."""
    n = len(seq)
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))  # open positions, from 1
    ranks = {x: k for k, x in enumerate(sorted(set(seq)))}
    group = [-1, *(ranks[x] for x in seq)]
    members: list[list[int]] = [[] for _ in ranks]
    for i in range(1, n + 1):
        members[group[i]].append(i)
    length = [1] * len(ranks)
    below, above = list(range(-1, len(ranks) - 1)), list(range(1, len(ranks) + 1))
    above[-1:] = [-1] * bool(ranks)
    now = len(ranks) - 1
    while now >= 0:
        followed: dict[int, int] = {}
        for i in members[now]:
            if group[i] == now:
                a, b = left[i], right[i]
                right[a], left[b] = b, a
                if a:
                    followed[a] = followed.get(a, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for i, times in followed.items():
            moves.setdefault((-times, group[i]), []).append(i)
        for times, old in sorted(moves):
            new, up = len(length), above[old]
            length.append(length[old] - times * length[now])
            members.append(moves[times, old])
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
            for i in members[new]:
                group[i] = new
        now = below[now]
    return [length[g] for g in group[1:]], group[1:]


def word_runs(seq: list[int], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``seq``, in order; ``repeats`` is 3 or more."""
    n, found = len(seq), set()
    for order in (seq, [-x for x in seq]):
        length, group = lyndon_words(order)
        for i in range(n):
            p = length[i]
            if i + p >= n or group[i + p] != group[i] or (i >= p and group[i - p] == group[i]):
                continue
            a, b = i, i + p
            while b < n and group[b] == group[i]:
                b += p
            while a and seq[a - 1] == seq[a - 1 + p]:
                a -= 1
            while b < n and seq[b] == seq[b - p]:
                b += 1
            if b - a >= max(shortest, repeats * p):
                found.add((a, b - a, p))
    return sorted(found)


def _stretches(hashes: np.ndarray, first_word: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, ...]:
    """(text, start, end) of the stretches whose strings of ``width`` words all recur in their text."""
    width = shortest * (repeats - 2) // repeats
    grams = runs(hashes, width)
    text = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))[:len(grams)]
    inside = np.arange(len(grams)) + width <= first_word[1:][text]
    places = np.flatnonzero(inside)
    keys = grams[places] + mix(text[places] + 1)
    _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    recurs = np.zeros(len(grams) + 2, bool)
    recurs[places[times[back] > 1] + 1] = True
    # A string that runs over the end of its text never recurs, so stretches keep to their text.
    edges = np.flatnonzero(recurs[1:] != recurs[:-1])
    a, b = edges[0::2], edges[1::2] + width - 1
    long = b - a >= shortest
    return text[a[long]], a[long], b[long]


def periodic_runs(documents: DataFrame, doc: str = "doc_id", text: str = "text", shortest: int = SHORTEST,
                  repeats: int = REPEATS) -> DataFrame:
    """(doc, n_words, runs, collapsed) of every document.

    ``runs`` are (start, length, period) in words, sorted; ``collapsed`` holds the words that no run
    contains after its first period, parted by single spaces."""
    if repeats < 3 or shortest < repeats:
        raise ValueError("a run has at least three periods and three words")

    def find(batches):
        lower, word = blank_separated()
        hasher = WordHasher((np.arange(256, dtype=np.uint8), word))
        for batch in batches:
            for c in chunks(batch.column(1)):
                w = hasher(c)
                data, found = c.data.tobytes(), [[] for _ in c.bounds[1:]]
                for k, a, b in zip(*(x.tolist() for x in _stretches(w.hashes, w.first_word, shortest, repeats)), strict=True):
                    numbers: dict[bytes, int] = {}
                    seq = [numbers.setdefault(data[s:e], len(numbers)) for s, e in zip(w.starts[a:b].tolist(), w.ends[a:b].tolist(), strict=True)]
                    start = a - int(w.first_word[k])
                    found[k] += [(start + s, n, p) for s, n, p in word_runs(seq, shortest, repeats)]
                texts = []
                for k, (a, b) in enumerate(zip(c.bounds[:-1].tolist(), c.bounds[1:].tolist(), strict=True)):
                    words = data[a:b].split()
                    if found[k]:
                        keep = np.ones(len(words), bool)
                        for s, n, p in found[k]:
                            keep[s + p:s + n] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(c.first, len(texts)), pa.array(np.diff(w.first_word).astype(np.int64)),
                     pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in one] for one in found], kind),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["doc", "n_words", "runs", "collapsed"])

    kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
    return documents.select(doc, text).mapInArrow(
        find, f"doc {documents.schema[doc].dataType.simpleString()}, n_words long, "
              "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: its runs, the one with the most periods, and digests of the runs and of the collapsed text."""
    # Lengths over periods are compared as fractions, so that ties are exact.
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    best = F.aggregate("runs", F.element_at("runs", 1), lambda a, b: F.when(more(a, b), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(documents).withColumn("best", F.when(F.size("runs") > 0, best))
    return found.select(
        F.col("doc").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
