"""Near-duplicate documents by bottom-k sketches from one hash function.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold.  One 64-bit hash per shingle serves every step:

1. Documents with equal sets are merged first, so a text copied a million times
   is compared once.
2. Each set retains its k smallest values in a common order, rare shingles first
   and equals by hash, with k = (1 - threshold) * size + 1.  Two sets that reach
   the threshold always share a retained value, so inverted lists of retained
   values lose no pair; where in the order the shared value stands also limits the
   overlap that is still possible, which drops most other pairs.  A list keeps only
   members that have a partner of like size in it.
3. Each list links its members to its first one.  Only members that are then
   still in different components are paired with each other, so a large group of
   copies is never expanded into all its pairs.  A signature of 128 bits, from the
   least of all shingles under 128 multiples of the same hash, keeps apart those that
   merely share a passage.
4. A uniform bottom-k sketch of the union estimates the similarity of each pair
   and drops clear misses; the exact similarity of the full sets decides the rest.

Shingles are runs of words parted by ASCII white space, A-Z lower-cased; a text
with fewer words is one shingle.  Null and wordless texts have empty sets and are
linked with nothing.  Document ids must be unique and not null.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.components import components
from icebed.llm.scratch import Scratch
from icebed.llm.words import WordHasher, blank_separated, chunks, mix, runs
from icebed.operators.joins import join_group_stats
from icebed.sources.tables import read_table
from icebed.workspace import limit_batches

#: Cells of the table that tells rare from frequent shingles (8 MB, sent to every task).
RARITY_CELLS = 1 << 22
#: Values in the uniform sketch, and how far its estimate may lie below the
#: threshold: six standard errors.
SKETCH, SLACK = 64, 6 * (0.25 / 64) ** 0.5
#: Shingles of whole documents that a task hands over at a time (2 MB).
SENT_VALUES = 1 << 18
_BLOCK = 1 << 14
#: A signature has one bit for each multiple of the shingle hash.
_FACTORS = (mix(np.arange(1, 129, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, words: int, hasher: WordHasher):
    """The sorted distinct shingle hashes of every text, in order."""
    for chunk in chunks(texts):
        w = hasher(chunk)
        grams = runs(w.hashes, words)
        for a, b in zip(w.first_word[:-1].tolist(), w.first_word[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            else:
                yield runs(w.hashes[a:b], b - a) if b > a else grams[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """128 bits as two integers; sets of similarity s agree in each with chance (1 + s) / 2."""
    short = mix(shingles).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at:at + 512, None] * _FACTORS).min(0), out=least)
    return np.packbits((least >> np.uint32(6)).astype(np.uint8) & 1).view(np.int64)


def _alike(threshold: int):
    """Do two signatures agree as often as similar sets do, less six standard errors?"""
    agree, bits = (1 + threshold / 100) / 2, len(_FACTORS)
    most = bits * (1 - agree) + 6 * (bits * agree * (1 - agree)) ** 0.5
    apart = [F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in ("bits_1", "bits_2")]
    return apart[0] + apart[1] <= most


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def rarity(documents: DataFrame, text: str, words: int) -> np.ndarray:
    """How many documents have a shingle in each cell, over the whole table.

    Only the order of the counts matters, so a task reports at most 255 for a cell."""

    def table(counts: np.ndarray, blocks: list[int], most: type) -> pa.RecordBatch:
        short = np.minimum(counts, np.iinfo(most).max).astype(most).reshape(-1, _BLOCK)
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([x.tobytes() for x in short], pa.binary())], names=["block", "n"])

    def count(batches):
        hasher, total = WordHasher(blank_separated()), np.zeros(RARITY_CELLS, np.int32)
        for batch in batches:
            group: list[np.ndarray] = []
            for k, one in enumerate(shingle_sets(batch.column(0), words, hasher), 1):
                group.append(one)
                if len(group) == 500 or k == batch.num_rows:
                    np.add.at(total, np.concatenate(group) % RARITY_CELLS, 1)
                    group = []
        yield table(total, list(range(RARITY_CELLS // _BLOCK)), np.uint8)

    def add(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found[block] = found.get(block, 0) + np.frombuffer(n, np.uint8).astype(np.int64)
        if found:
            yield table(np.concatenate(list(found.values())), list(found), np.uint16)

    kind = "block int, n binary"
    parts = documents.select(text).mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    out = np.zeros((RARITY_CELLS // _BLOCK, _BLOCK), np.uint16)
    for row in parts.toLocalIterator():
        out[row.block] = np.frombuffer(row.n, np.uint16)
    return out.ravel()


def sketches(documents: DataFrame, doc: str, text: str, words: int, threshold: int, cells: np.ndarray) -> DataFrame:
    """(doc, n, digest of the set, its signature, retained values in order) of every document."""
    sent = documents.sparkSession.sparkContext.broadcast(cells)

    def sketch(batches):
        hasher, cells = WordHasher(blank_separated()), sent.value
        for batch in batches:
            sizes, digests, bits, kept = [], [], [np.zeros((0, 2), np.int64)], []
            for one in shingle_sets(batch.column(1), words, hasher):
                n = len(one)
                sizes.append(n)
                digests.append(mix(one).sum(dtype=np.uint64))
                bits.append(signature(one)[None])
                k = n - -(-threshold * n // 100) + 1 if n else 0
                order = np.lexsort((one, cells[one % RARITY_CELLS]))[:k] if n else []
                kept.append(one[order])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64)),
                 *(pa.array(x) for x in np.concatenate(bits).T.copy()), _lists(kept)],
                names=["doc", "n", "digest", "bits_1", "bits_2", "kept"])

    kind = documents.schema[doc].dataType.simpleString()
    return documents.select(doc, text).mapInArrow(
        sketch, f"doc {kind}, n long, digest long, bits_1 long, bits_2 long, kept array<long>")


def _size_class(threshold: int) -> Column:
    """1 to 62; sets of sizes ``n`` that can reach the threshold are at most one class apart."""
    step = max(1.25, 100 / threshold) * 1.0001
    return F.least(F.floor(F.log("n") / math.log(step)) + 1, F.lit(62)).cast("int")


def _close(threshold: int):
    """Can sets of sizes n and m, whose first shared values have i and j values before them, reach it?"""
    n, m, i, j = (F.col(x) for x in ("a.n", "b.n", "a.place", "b.place"))
    rest = F.least(n - i, m - j)
    return (100 * F.least(n, m) >= threshold * F.greatest(n, m)) & (100 * rest >= threshold * (n + m - rest))


def similar_pairs(pairs: DataFrame, documents: DataFrame, doc: str, text: str, words: int, threshold: int) -> DataFrame:
    """Those of ``pairs`` (x, y) whose full shingle sets reach the threshold."""
    kind = documents.schema[doc].dataType.simpleString()

    def values(pairs: DataFrame, most: int | None) -> DataFrame:
        """(doc, values): the smallest ``most`` or all shingles of the documents in ``pairs``."""

        def split(batches):
            hasher = WordHasher(blank_separated())
            for batch in batches:
                found: list[np.ndarray] = []
                held = 0
                for k, one in enumerate(shingle_sets(batch.column(1), words, hasher), 1):
                    found.append(one[:most].copy())
                    held += len(found[-1])
                    if held >= SENT_VALUES or k == batch.num_rows:
                        yield pa.RecordBatch.from_arrays([batch.column(0).slice(k - len(found), len(found)), _lists(found)], names=["doc", "values"])
                        found, held = [], 0

        wanted = pairs.select(F.explode(F.array("x", "y")).alias(doc)).distinct()
        texts = join_group_stats(documents.select(doc, text), wanted, doc, "left_semi")
        return texts.select(doc, text).mapInArrow(split, f"doc {kind}, values array<long>")

    def sides(pairs: DataFrame, found: DataFrame) -> DataFrame:
        a, b = (found.select(F.col("doc").alias(s), F.col("values").alias(f"of_{s}")) for s in "xy")
        return pairs.join(a, "x").join(b, "y").select("x", "y", "of_x", "of_y")

    low = sides(pairs, values(pairs, SKETCH))
    union = F.slice(F.array_sort(F.array_union("of_x", "of_y")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("of_x", "of_y")))
    likely = low.where(shared >= (threshold / 100 - SLACK) * F.size(union)).select("x", "y").checkpoint()

    def compare(batches):
        for batch in batches:
            a, b = batch.column(2), batch.column(3)
            good = []
            for k in range(batch.num_rows):
                p, q = a[k].values.to_numpy(), b[k].values.to_numpy()
                same = len(np.intersect1d(p, q, assume_unique=True))
                good.append(100 * same >= threshold * (len(p) + len(q) - same))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return sides(likely, values(likely, None)).mapInArrow(compare, f"x {kind}, y {kind}").checkpoint()


def near_duplicates(documents: DataFrame, doc: str = "doc_id", text: str = "text", words: int = 5,
                    threshold: int = 80) -> DataFrame:
    """(doc, n, component) of every document: its set size and the smallest linked id.

    ``threshold`` is a similarity in hundredths."""
    limit_batches(documents.sparkSession)
    scratch = Scratch(documents.sparkSession)
    sets = scratch.keep("sets", sketches(documents, doc, text, words, threshold, rarity(documents, text, words)))
    sizes = sets.select("doc", "n", "digest").checkpoint()
    signatures = sets.select("doc", "bits_1", "bits_2").checkpoint()
    first = sizes.where("n > 0").groupBy("n", "digest").agg(F.min("doc").alias("doc")).checkpoint()
    copies = (sizes.join(first.withColumnRenamed("doc", "__first"), ["n", "digest"]).where("doc != __first").select("doc"))
    members = join_group_stats(sets.where("n > 0").select("doc", "n", "kept"), copies, "doc", "left_anti")
    # Only documents of like size can be similar, and the first value they share stands early in one of them.
    early = F.col("place") * (100 + threshold) <= F.col("n") * (100 - threshold)
    size = _size_class(threshold)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), size)
    entries = members.select("n", F.posexplode("kept").alias("place", "value"))
    lists = (entries.groupBy("value").agg(F.count("*").alias("members"), F.bit_or(bit).alias("sizes"), F.bit_or(F.when(early, bit)).alias("early"))
             .where("members > 1 and early is not null"))
    near = lambda sizes, *steps: reduce(or_, (F.getbit(sizes, size + k) == 1 for k in steps))
    # A list with more members than sizes has two of one size, perhaps this one's.
    partner = F.when(early, near(F.col("sizes"), -1, 1) | (F.col("members") > F.bit_count("sizes"))).otherwise(near(F.col("early"), -1, 0, 1))
    shared = scratch.keep("shared", members.select("doc", "n", F.posexplode("kept").alias("place", "value")).join(lists, "value")
                          .where(partner).select("value", "doc", "n", "place", "members"))
    scratch.remove("sets")
    hubs = shared.groupBy("value").agg(F.min(F.struct("doc", "n", "place")).alias("a"))
    star = (shared.join(hubs, "value").select("a", F.struct("doc", "n", "place").alias("b")).where("a.doc != b.doc")
            .where(_close(threshold)).select(F.col("a.doc").alias("x"), F.col("b.doc").alias("y")).distinct().checkpoint())
    links = similar_pairs(star, documents, doc, text, words, threshold)
    found = components(links, "x", "y").checkpoint()
    # Lists of three or more that are not yet all together: pair members of different components.
    known = (signatures.join(found.withColumnRenamed("node", "doc"), "doc", "left")
             .withColumn("component", F.coalesce("component", "doc")))
    placed = shared.where("members > 2").drop("members").join(known, "doc")
    mixed = (placed.groupBy("value").agg(F.count("*").alias("left"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("left > 2 and low < high"))
    open_lists = scratch.keep("open", placed.join(mixed.select("value"), "value", "left_semi"))
    rest = (open_lists.alias("a").join(open_lists.alias("b"), (F.col("a.value") == F.col("b.value"))
                                       & (F.col("a.component") < F.col("b.component")) & _close(threshold) & _alike(threshold))
            .select(F.least("a.doc", "b.doc").alias("x"), F.greatest("a.doc", "b.doc").alias("y")).distinct()
            .join(star, ["x", "y"], "left_anti").checkpoint())
    scratch.remove("shared", "open")
    more = similar_pairs(rest, documents, doc, text, words, threshold)
    if not more.isEmpty():
        found = components(links.unionByName(more), "x", "y").checkpoint()
    merged = (first.join(found.withColumnRenamed("node", "doc"), "doc", "left")
              .select("n", "digest", F.coalesce("component", "doc").alias("component")))
    return (sizes.join(merged, ["n", "digest"], "left")
            .select("doc", "n", F.coalesce("component", "doc").alias("component")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: two-word shingles, similarity 0.8 or more."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=2)
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("doc") == F.col("component")).alias("kept"))
