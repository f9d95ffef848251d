"""Removal of passages that stand earlier in the corpus, byte for byte.

A byte goes when it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller id, or further left in the same one.  Strings are judged on
the input and never cross documents.

Every 100-byte string is filed under its anchor, the smallest hash of the 32-byte
grams inside it, so equal strings share an anchor wherever they stand.  Neighbouring
strings with one anchor form a stretch.  Anchors that occur once are dropped, and
equal stretches are merged by a 64-bit digest, before any text moves: a passage
copied a million times is looked at once.  Only anchors with different stretches
around them are left; those stretches are dealt over shards by anchor.  Each shard
orders its suffixes to a depth of 100 bytes by Larsson-Sadakane refinement, and
suffixes of equal rank are equal strings.  An anchor with more stretches than a shard
holds, such as a short licence line between ever different words, is not dealt to one:
its strings are compared by 128-bit digests, whose groups need no common task.

Null texts are empty; texts under 100 bytes stay whole.  Ids must be unique integers.
"""

from __future__ import annotations

import functools
import itertools
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icebed.llm.scratch import Scratch
from icebed.llm.words import BYTE_CODE, chunks, mix
from icebed.sources.tables import read_table

LENGTH, GRAM = 100, 32
#: Grams in a string.
WIDTH = LENGTH - GRAM + 1
#: Strings whose anchors are found together; the arrays for them fit a processor's cache.
STEP = 1 << 17
#: Stretches sorted together, and the most that one anchor may bring; the number of shards follows the table.
SHARD_STRETCHES = 10_000
#: Stretches cut out of their texts at a time.
CUT_ROWS = 10_000
_BASE = 0x9E3779B97F4A7C15


def _slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` neighbours, by doubling."""
    size = 1
    while size < width:
        step = min(size, width - size)
        x = best(x[:-step], x[step:])
        size += step
    return x


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for a step and the bytes after it."""
    up, down = np.ones((2, STEP + LENGTH), np.uint64)
    up[1:], down[1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first string, strings, anchor, digest, times) of each stretch in ``data``, at most a step and
    99 bytes of texts that end at ``ends``.  ``times`` counts the anchor's places in the stretch."""
    n, m = len(data), len(data) - LENGTH + 1
    up, down = _powers()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * up[:n], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1]) | np.uint64(1)
    # Strings that would run over the end of a text have no anchor (0).
    over = np.zeros(m + 1, np.int64)
    np.add.at(over, np.clip(ends - LENGTH + 1, 0, m), 1)
    np.add.at(over, np.clip(ends, 0, m), -1)
    least = _slide(grams, WIDTH, np.minimum)
    least[np.cumsum(over[:-1]) > 0] = 0
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    strings, anchor = np.diff(np.append(first, m)), least[first]
    # A gram is an anchor where it equals the largest minimum of the strings around it.
    places = np.flatnonzero(grams == _slide(np.pad(least, WIDTH - 1), WIDTH, np.maximum))
    owner = np.searchsorted(first, places, "right") - 1
    while len(back := np.flatnonzero(anchor[owner] != grams[places])):
        owner[back] -= 1
    times = np.bincount(owner, minlength=len(first))
    digest = mix((sums[first + strings + LENGTH - 1] - sums[first]) * down[first])
    return tuple(x[anchor != 0] for x in (first, strings, anchor.view(np.int64), digest.view(np.int64), times))


def equal_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each of the 100-byte strings of ``data`` at ``starts``; equal strings have equal numbers.

    Suffixes are ranked by their first 8 bytes; each refinement doubles the depth and sorts only
    suffixes whose rank is still shared."""
    n = len(data) + LENGTH
    key = np.append(data, np.zeros(LENGTH + 7, np.uint8)).astype(np.uint64)
    for size in (1, 2, 4):
        key = (key[:-size] << np.uint64(8 * size)) | key[size:]
    rank, depth = np.unique(key, return_inverse=True)[1], 8
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        counts = np.bincount(rank)
        shared = np.flatnonzero(counts[rank] > 1)
        after = rank[np.minimum(shared + step, n - 1)]
        pair, back = np.unique(rank[shared] * n + after, return_inverse=True)
        # A group of k suffixes owns k ranks; its parts take the ranks at which they begin.
        place = np.cumsum(np.bincount(back)) - np.bincount(back)
        owner = pair // n
        begin = place[np.searchsorted(owner, owner)]
        room = np.cumsum(counts) - counts
        rank = room[rank]
        rank[shared] = room[owner[back]] + (place - begin)[back]
        depth += step
    return rank[starts]


def _all_stretches(documents: DataFrame, doc: str, text: str) -> DataFrame:
    def split(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for c in chunks(batch.column(1)):
                for at in range(0, len(c.data) - LENGTH + 1, STEP):
                    first, *rest = stretches(c.data[at:at + STEP + LENGTH - 1], c.bounds[1:] - at)
                    owner = np.searchsorted(c.bounds, first + at, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (ids[c.first + owner], first + at - c.bounds[owner], *rest)],
                        names=["doc", "start", "strings", "anchor", "digest", "times"])

    return documents.select(F.col(doc).cast("long"), text).mapInArrow(
        split, "doc long, start long, strings long, anchor long, digest long, times long")


def later_strings(open_ones: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc, start, end) of the runs of strings in ``open_ones`` that stand earlier there, found by digest."""

    def digests(batches):
        for batch in batches:
            for doc, start, data in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                n = len(data) - LENGTH + 1
                for a in range(0, n, CUT_ROWS):
                    places = range(a, min(n, a + CUT_ROWS))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(places), pa.int64()), pa.array([start + k for k in places], pa.int64()),
                         pa.array([blake2b(data[k:k + LENGTH], digest_size=16).digest() for k in places], pa.binary())],
                        names=["doc", "start", "digest"])

    strings = scratch.keep("strings", open_ones.select("doc", "start", "bytes").mapInArrow(digests, "doc long, start long, digest binary"))
    earliest = strings.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("at")).select("at.*")
    run = F.col("start") - F.row_number().over(Window.partitionBy("doc").orderBy("start"))
    return (strings.select("doc", "start").join(earliest, ["doc", "start"], "left_anti").withColumn("run", run)
            .groupBy("doc", "run").agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).drop("run"))


def repeated_spans(documents: DataFrame, scratch: Scratch, doc: str, text: str) -> DataFrame:
    """(doc, spans): the stretches of each document, as (start, end) bytes, that stand earlier."""
    everything = scratch.keep("all", _all_stretches(documents, doc, text))
    many = everything.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    repeated = scratch.keep("repeated", everything.join(many, "anchor"))
    scratch.remove("all")
    first = scratch.keep("first", repeated.groupBy("anchor", "digest").agg(F.min(F.struct("doc", "start", "strings", "times")).alias("at"))
                         .select("anchor", "at.*"))
    mixed = first.groupBy("anchor").agg(F.count("*").alias("n"), F.max("times").alias("times")).where("n > 1 OR times > 1")
    wanted = (first.drop("times").join(mixed.select("anchor"), "anchor").groupBy("doc")
              .agg(F.collect_list(F.struct("start", "strings", "anchor")).alias("found")))

    def cut(batches):
        for batch in batches:
            places, sizes = batch.column(2).flatten(), batch.column(2).value_lengths().to_numpy()
            start, strings, anchor = places.flatten()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            places = zip(owner.tolist(), start.to_pylist(), strings.to_pylist(), strict=True)
            at, now = -1, b""
            for first in range(0, len(owner), CUT_ROWS):
                parts = []
                for k, a, n in itertools.islice(places, CUT_ROWS):
                    if k != at:
                        at, now = k, batch.column(1)[k].as_py()
                    parts.append(now[a:a + n + LENGTH - 1])
                rows = slice(first, first + len(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[rows])), start[rows], anchor[rows], pa.array(parts, pa.binary())],
                    names=["doc", "start", "anchor", "bytes"])

    texts = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).cast("binary").alias("text")).join(wanted, "doc")
    open_ones = scratch.keep("open", texts.mapInArrow(cut, "doc long, start long, anchor long, bytes binary"))
    shards = open_ones.count() // SHARD_STRETCHES + 1
    often = scratch.keep("often", open_ones.groupBy("anchor").count().where(F.col("count") > SHARD_STRETCHES).select("anchor"))
    any_often = not often.isEmpty()
    few = open_ones.join(often, "anchor", "left_anti") if any_often else open_ones

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc", "start"])
        sizes = part["bytes"].str.len().to_numpy()
        strings = sizes - LENGTH + 1
        inner = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        starts = np.repeat(np.cumsum(sizes) - sizes, strings) + inner
        same = equal_strings(np.frombuffer(b"".join(part["bytes"]), np.uint8), starts)
        docs, places = np.repeat(part["doc"].to_numpy(), strings), np.repeat(part["start"].to_numpy(), strings) + inner
        order = np.lexsort((places, docs, same))
        later = order[1:][same[order][1:] == same[order][:-1]]
        return pd.DataFrame({"doc": docs[later], "start": places[later], "end": places[later] + LENGTH}).pipe(_join_spans)

    partly = (few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
              .applyInPandas(lambda part: compare(part), "doc long, start long, end long"))
    if any_often:
        partly = partly.unionByName(later_strings(open_ones.join(often, "anchor", "left_semi"), scratch))
    copies = (repeated.select("doc", "start", "strings").join(first.select("doc", "start"), ["doc", "start"], "left_anti")
              .select("doc", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end")))
    return partly.unionByName(copies).groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _join_spans(spans: pd.DataFrame) -> pd.DataFrame:
    """Overlapping and touching spans of a document made one."""
    spans = spans.sort_values(["doc", "start"])
    new = (spans["doc"] != spans["doc"].shift()) | (spans["start"] > spans.groupby("doc")["end"].cummax().shift())
    return spans.groupby(new.cumsum()).agg({"doc": "first", "start": "first", "end": "max"}).reset_index(drop=True)


def remove_repeats(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_bytes, removed spans, kept bytes) of every document."""
    scratch = Scratch(documents.sparkSession)
    spans = scratch.keep("spans", repeated_spans(documents, scratch, doc, text))
    scratch.remove("repeated", "first", "open", "often", "strings")

    def cut(batches):
        for batch in batches:
            removed, kept, sizes = [], [], []
            for value, found in zip(batch["text"], batch["spans"], strict=True):
                data, parts, merged, at = (value or "").encode(), [], [], 0
                for s in found if found is not None else ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append({"start": s["start"], "end": s["end"]})
                for s in merged:
                    parts.append(data[at:s["start"]])
                    at = s["end"]
                removed.append(merged)
                kept.append(b"".join(parts) + data[at:])
                sizes.append(len(data))
            yield pd.DataFrame({"doc": batch["doc"], "n_bytes": sizes, "removed": removed, "kept": kept})

    rows = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text")).join(spans, "doc", "left")
    return rows.mapInPandas(cut, "doc long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return remove_repeats(read_table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
