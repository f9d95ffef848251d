"""Exact copies found through an extendible-hash index on shared files.

Texts are equal when the same bytes are left without ASCII white space.

1. Every task reads its documents in blocks and merges equal texts within a block by
   comparing bytes.  One entry per text and block goes to the shared index files, with its
   key (a hash of the text), so a text copied a million times moves once a block.
2. The directory maps the leading bits of a key to a bucket.  It starts with one bucket;
   an overfull one is split by one more bit, and the directory doubles whenever that bit
   is beyond its depth.
3. Owner tasks take the entries of whole buckets in the order of their keys.  Entries with
   one key form a chain and are compared byte for byte, so keys that collide are harmless.
   Only the chain of the current key is in memory.

Of equal texts the one with the most code points as written stays, then the smallest id.
Null texts are empty, and all empty texts are equal.  Ids must not be null; repeated rows
count as copies of each other, and each has a row in the result.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.scratch import Scratch
from icebed.sources.tables import read_table

#: Bytes of text merged at once in a task, and the most rows with them.
BLOCK_BYTES, BLOCK_ROWS = 16 << 20, 100_000
#: A bucket with more bytes of text than this is split, unless one short prefix of keys holds them all.
BUCKET_BYTES = 32 << 20
KEY_BITS = 63
BLANKS = b" \t\n\x0b\f\r"


def split_buckets(sizes: dict[int, int], finest: int, most: int) -> tuple[int, list[int]]:
    """(depth, directory): the bucket of each prefix of ``depth`` bits.

    ``sizes`` are bytes by prefix of ``finest`` bits.  A bucket with more than ``most`` bytes is
    split, down to prefixes of ``finest`` bits."""
    sums = [dict(sizes)]  # by prefix of finest, ..., 1, 0 bits
    for _ in range(finest):
        shorter: dict[int, int] = {}
        for prefix, n in sums[-1].items():
            shorter[prefix >> 1] = shorter.get(prefix >> 1, 0) + n
        sums.append(shorter)
    depth, directory, buckets = 0, [0], 1
    waiting = [(0, 0)]  # (bits, prefix) of the buckets still to be judged
    while waiting:
        bits, prefix = waiting.pop()
        if bits == finest or sums[finest - bits].get(prefix, 0) <= most:
            continue
        if bits == depth:
            depth, directory = depth + 1, [b for b in directory for _ in range(2)]
        width = 1 << (depth - bits - 1)
        upper = (2 * prefix + 1) * width
        directory[upper:upper + width] = [buckets] * width
        buckets += 1
        waiting += [(bits + 1, 2 * prefix), (bits + 1, 2 * prefix + 1)]
    return depth, directory


def _better(one: tuple, other: tuple) -> tuple:
    """Of two (code points, id) the row that stays."""
    return other if (-other[0], other[1]) < (-one[0], one[1]) else one


def index_entries(documents: DataFrame, doc: str, text: str, key_bits: int = KEY_BITS) -> DataFrame:
    """(doc, entry, ...) of every row.  The first row of each text in a block also carries the
    text (``body``), its key and size, and the tally of its copies in the block."""

    def merge(batches):
        base, entries = TaskContext.get().partitionId() << 40, 0
        rows: list[list] = []  # doc, entry, and for the first of a text what its entry holds
        found: dict[bytes, list] = {}
        held = 0

        def block(kind: pa.DataType) -> pa.RecordBatch:
            for body, row in found.items():
                key = int.from_bytes(blake2b(body, digest_size=8).digest(), "big") >> 1
                row[2:4] = body, key >> (KEY_BITS - key_bits) << (KEY_BITS - key_bits)
            types = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), kind]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                names=["doc", "entry", "body", "key", "size", "copies", "points", "keep"])

        for batch in batches:
            kind = batch.column(0).type
            points = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()
            for d, value, n in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), points, strict=True):
                body = (value.as_py() or b"").translate(None, BLANKS)
                first = found.get(body)
                if first is None:
                    found[body] = first = [d, base + entries, None, None, len(body), 1, n, d]
                    rows.append(first)
                    entries += 1
                    held += len(body)
                else:
                    rows.append([d, first[1], *[None] * 6])
                    first[5] += 1
                    first[6:] = _better(first[6:], [n, d])
                if held > BLOCK_BYTES or len(rows) >= BLOCK_ROWS:
                    yield block(kind)
                    rows, found, held = [], {}, 0
        if rows:
            yield block(kind)

    kind = documents.schema[doc].dataType.simpleString()
    return documents.select(doc, text).mapInArrow(
        merge, f"doc {kind}, entry long, body binary, key long, size long, copies long, points long, keep {kind}")


def merge_chains(entries: DataFrame) -> DataFrame:
    """(entry, keep, copies, digest) of ``entries``, whose partitions hold all entries of a key side by side."""

    def compare(batches):
        key, chain, out = None, {}, []

        def close() -> None:
            for body, (ids, copies, best) in chain.items():
                digest = sha256(body).hexdigest()
                out.extend((x, best[1], copies, digest) for x in ids)

        def flush(kind: pa.DataType):
            if out:
                types = [pa.int64(), kind, pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names=["entry", "keep", "copies", "digest"])
                out.clear()

        for batch in batches:
            kind = batch.column(5).type
            narrow = zip(*(batch.column(k).to_pylist() for k in (0, 1, 3, 4, 5)), strict=True)
            for body, (now, entry, copies, points, keep) in zip(batch.column(2), narrow, strict=True):
                if now != key:
                    close()
                    key, chain = now, {}
                one = chain.setdefault(body.as_py(), [[], 0, (points, keep)])
                one[0].append(entry)
                one[1] += copies
                one[2] = _better(one[2], (points, keep))
            yield from flush(kind)
        close()
        if out:
            yield from flush(kind)

    kind = entries.schema["keep"].dataType.simpleString()
    return entries.select("key", "entry", "body", "copies", "points", "keep").mapInArrow(
        compare, f"entry long, keep {kind}, copies long, digest string")


def exact_duplicates(documents: DataFrame, doc: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES,
                     key_bits: int = KEY_BITS) -> DataFrame:
    """(doc, keep, copies, digest) of every row: the id that stays of its equals, their number, and the
    SHA-256 of their common text in hexadecimal."""
    spark = documents.sparkSession
    scratch = Scratch(spark)
    index = scratch.keep("index", index_entries(documents, doc, text, key_bits))
    texts = index.where("key IS NOT NULL")
    total = texts.agg(F.sum("size")).first()[0] or 0
    # Eight counts for a full bucket tell where to split; the directory is never longer than that.
    finest = min(40, (8 * total // bucket_bytes).bit_length())
    prefix = lambda bits: F.shiftright("key", KEY_BITS - bits)
    sizes = dict(map(tuple, texts.groupBy(prefix(finest)).agg(F.sum("size")).collect()))
    depth, directory = split_buckets(sizes, finest, bucket_bytes)
    buckets = spark.createDataFrame(list(enumerate(directory)), "prefix long, bucket int")
    owned = (texts.withColumn("prefix", prefix(depth)).join(F.broadcast(buckets), "prefix")
             .repartition(len(set(directory)), "bucket").sortWithinPartitions("key"))
    return index.select("doc", "entry").join(merge_chains(owned), "entry").drop("entry")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays, for every document."""
    found = exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("doc") == F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))
