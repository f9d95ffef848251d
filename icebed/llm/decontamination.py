"""Benchmark decontamination by winnowed word fingerprints.

Finds the words of training documents that lie inside a passage shared with a
benchmark item.  A passage is a window of ten consecutive item words; an item
with fewer words is one window as a whole.  Case of A-Z, punctuation and blanks
do not matter.

Winnowing keeps, of every six neighbouring 5-word hashes, the smallest.  Any ten
words that two texts share contain six such hashes, so both texts keep the same
one: no shared window is missed.  Documents are matched on these fingerprints
first; a hit is then extended to the windows around it, which are joined with
the benchmark's windows.

Null and empty texts have no words and are never hit.  Items without words match
nothing; items with equal texts are all reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.words import WordHasher, alphanumeric, chunks, runs
from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root

WINDOW = 10
GRAM = 5
#: Benchmarks of up to this many fingerprints (16 MB) are sent to the tasks to
#: drop other fingerprints early; larger ones are matched by the join alone.
SENT_FINGERPRINTS = 2_000_000

_HITS = "array<struct<start:int,words:int,code:long>>"


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes, the index of its smallest (the last of equals)."""
    n = len(grams) - width + 1
    if n < 1:
        return np.zeros(0, np.int64)
    best, at = grams[:n].copy(), np.arange(n)
    for j in range(1, width):
        other = grams[j:n + j]
        take = other <= best
        best[take] = other[take]
        at[take] = np.flatnonzero(take) + j
    return at


def _marks(words: np.ndarray, short: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, window code, fingerprint) of every window of one word sequence."""
    whole = runs(words, WINDOW)
    grams = runs(words, GRAM)
    picked = winnow(grams, WINDOW - GRAM + 1)
    parts = [(np.arange(len(whole)), np.full(len(whole), WINDOW), whole, grams[picked])]
    for n in short:
        code = runs(words, n)
        parts.append((np.arange(len(code)), np.full(len(code), n), code, code))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _benchmark_windows(items: DataFrame, item: str, text: str) -> DataFrame:
    """(item, words, code, fingerprint) of each distinct window of each item."""
    kind = items.schema[item].dataType.simpleString()

    def split(batches):
        hasher = WordHasher(alphanumeric())
        for batch in batches:
            rows, found = [], []
            for chunk in chunks(batch.column(1)):
                w = hasher(chunk)
                for k, (a, b) in enumerate(zip(w.first_word[:-1], w.first_word[1:], strict=True)):
                    if b > a:
                        short = [int(b - a)] if b - a < WINDOW else []
                        found.append(_marks(w.hashes[a:b], short))
                        rows.append(np.full(len(found[-1][0]), chunk.first + k))
            if rows:
                _, words, code, mark = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(words.astype(np.int32)),
                     pa.array(code.view(np.int64)), pa.array(mark.view(np.int64))],
                    names=["item", "words", "code", "mark"])

    return items.select(item, text).mapInArrow(split, f"item {kind}, words int, code long, mark long").distinct()


def matched_windows(documents: DataFrame, items: DataFrame, windows: DataFrame,
                    keep: list[str], text: str = "text") -> DataFrame:
    """Per document ``keep``, n_words and the windows whose fingerprint the benchmark also has."""
    short = sorted(r.words for r in windows.where(F.col("words") < WINDOW).select("words").distinct().collect())
    marks = windows.select("mark").distinct()
    known = None
    if marks.count() <= SENT_FINGERPRINTS:
        known = np.sort(np.array([r.mark for r in marks.collect()], np.int64))
    sent = documents.sparkSession.sparkContext.broadcast(known)

    def split(batches):
        hasher, known = WordHasher(alphanumeric()), sent.value
        for batch in batches:
            counts, sizes, found = [], [], []
            for chunk in chunks(batch.column(len(keep))):
                w = hasher(chunk)
                counts.append(np.diff(w.first_word))
                start, words, code, mark = _marks(w.hashes, short)
                if known is not None:
                    at = np.searchsorted(known, mark.view(np.int64))
                    near = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == mark.view(np.int64)) \
                        if len(known) else np.zeros(0, np.int64)
                    start, words, code = start[near], words[near], code[near]
                row = np.searchsorted(w.first_word, start, "right") - 1
                inside = start + words <= w.first_word[row + 1]  # not across two texts
                start, words, code, row = start[inside], words[inside], code[inside], row[inside]
                order = np.argsort(row, kind="stable")
                found.append((start[order] - w.first_word[row[order]], words[order], code[order]))
                sizes.append(np.bincount(row, minlength=len(chunk.bounds) - 1))
            if counts:
                start, words, code = (np.concatenate(x) for x in zip(*found, strict=True))
                hits = pa.StructArray.from_arrays(
                    [pa.array(start.astype(np.int32)), pa.array(words.astype(np.int32)), pa.array(code.view(np.int64))],
                    names=["start", "words", "code"])
                ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(keep)], pa.array(np.concatenate(counts).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), hits)], names=[*keep, "n_words", "hits"])

    kept = ", ".join(f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keep)
    return documents.select(*keep, text).mapInArrow(split, f"{kept}, n_words long, hits {_HITS}")


def contamination(documents: DataFrame, items: DataFrame, doc: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``doc``, n_words, n_hit (words inside a shared window)
    and items (the ids, as sorted strings, of the items with a shared window).
    ``doc`` must be unique."""
    checkpoint_root(documents.sparkSession)
    windows = _benchmark_windows(items, item, item_text).checkpoint()
    docs = matched_windows(documents, items, windows, [doc], text).checkpoint()
    hits = docs.select(doc, F.explode("hits").alias("hit")).select(doc, "hit.*")
    codes = windows.select("words", "code", F.col("item").cast("string").alias("item"))
    real = hits.join(codes.select("words", "code").distinct(), ["words", "code"])
    # Words covered by the sorted windows: each adds what lies beyond the furthest end so far.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("words")).alias("to"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["to"] - F.greatest(a["end"], s["start"]))).alias("n"),
                              F.greatest(a["end"], s["to"]).alias("end")))["n"]
    words = real.groupBy(doc).agg(covered.cast("long").alias("n_hit"))
    named = (real.select(doc, "words", "code").distinct().join(codes, ["words", "code"])
             .groupBy(doc).agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (docs.select(doc, "n_words").join(words.join(named, doc), doc, "left")
            .select(doc, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is shared with the benchmark, and with which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
