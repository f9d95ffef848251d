"""Resharding that moves the fewest bytes.

Given the shard that holds each row now and the capacity of each new shard, a
minimum-cost flow from old to new shards decides how many bytes go where: staying
costs nothing, moving costs one per byte.  The flow sees shards only, so it stays
small for any number of rows.  Rows then follow it in groups drawn by hash: the groups
of an old shard form a line, large rows first, and each new shard takes its share of the
line; the cuts among movers fall between groups of small rows, so sizes come out near equal.
All of this is decided on counts.  The rows themselves move once, to the file they end in.

A row's size is the UTF-8 length of its text plus one; null texts have length 0.
Rows without an old shard are all moved.  Repeated rows and ids are kept as they
are, each with a slot of its own.
"""

from __future__ import annotations

import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root

#: Hash values by which the rows of an old shard and a size class are dealt into groups.  The table of
#: groups is sent to every task; it has at most this many rows for each old shard and size class.
GROUPS = 256
#: Rows that a file of a new shard holds at least, but for the last.
FILE_ROWS = 10_000


def transfers(sizes: dict[int, int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard that fill the capacities and move the fewest bytes.

    Successive shortest paths over the shard graph; ``capacities`` must sum to the sizes."""
    old, new = sorted(sizes), range(len(capacities))
    flow = {(i, j): 0 for i in old for j in new}
    left, room = dict(sizes), list(capacities)
    while any(left.values()):
        # Cheapest way from any shard with bytes left to any with room; moving back returns the cost.
        cost = {("old", i): 0 for i in old if left[i]}
        came: dict = {}
        queue = deque(cost)
        while queue:
            side, k = node = queue.popleft()
            if side == "old":
                steps = [(("new", j), int(k != j)) for j in new]
            else:
                steps = [(("old", i), -int(i != k)) for i in old if flow[i, k]]
            for other, price in steps:
                if cost[node] + price < cost.get(other, 1 << 30):
                    cost[other], came[other] = cost[node] + price, node
                    queue.append(other)
        node = end = min((("new", j) for j in new if room[j]), key=lambda x: (cost[x], x))
        path = []
        while node in came:
            path.append((came[node], node))
            node = came[node]
        n = min(left[node[1]], room[end[1]], *(flow[b[1], a[1]] for a, b in path if a[0] == "new"), 1 << 62)
        for a, b in path:
            if a[0] == "old":
                flow[a[1], b[1]] += n
            else:
                flow[b[1], a[1]] -= n
        left[node[1]] -= n
        room[end[1]] -= n
    return {k: v for k, v in flow.items() if v}


def plan(rows: DataFrame, size: str, old: str, shares: list[float], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """(``rows`` with their group, the groups): where every row goes, found without moving any.

    ``size`` is a positive long, ``old`` the present shard (int, may be null) and ``order``
    tells rows apart.  ``shares`` are the new shards' relative capacities.  A group has a
    shard, the slot of its first row, and the file it starts in."""
    key = ["_old", "_class", "_group"]
    line = rows.withColumns({
        "_old": F.coalesce(F.col(old), F.lit(-1)), "_class": -F.floor(4 * F.log2(size)).cast("int"),
        "_group": F.pmod(F.xxhash64(*order), F.lit(GROUPS)).cast("int")})
    sums = line.groupBy(*key).agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows")).checkpoint()
    sizes = {r[0]: r[1] for r in sums.groupBy("_old").agg(F.sum("_bytes")).collect()}
    whole, ends = sum(sizes.values()), [0]
    for k in range(len(shares)):
        ends.append(round(whole * sum(shares[:k + 1]) / sum(shares)))
    flow = transfers(sizes, [b - a for a, b in zip(ends, ends[1:])])
    # What stays comes first on each old shard's line, then the movers by target.
    along = Window.partitionBy("_old").orderBy("_class", "_group")
    middle = F.sum("_bytes").over(along) - F.col("_bytes") / 2
    target = F.lit(None).cast("int")
    for i in sizes:
        at, inner = 0, F.lit(None).cast("int")
        for j in sorted((j for a, j in flow if a == i), key=lambda j: (j != i, j)):
            inner = F.when(F.col("_middle") >= at, j).otherwise(inner)
            at += flow[i, j]
        target = F.when(F.col("_old") == i, inner).otherwise(target)
    before = Window.partitionBy("shard").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    groups = (sums.withColumn("_middle", middle).withColumn("shard", target)
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .withColumn("_file", F.floor(F.col("_start") / FILE_ROWS))
              .withColumn("_first", F.min("_start").over(Window.partitionBy("shard", "_file")))
              .select(*key, "shard", "_start", "_file", "_first"))
    return line, groups.checkpoint()


def place(line: DataFrame, groups: DataFrame, order: list[str]) -> DataFrame:
    """The rows with shard and slot (gapless from 0 in each shard), those of a file side by side and in slot order."""
    within = Window.partitionBy("shard", "_file").orderBy("_start", *order)
    placed = line.join(F.broadcast(groups), ["_old", "_class", "_group"])
    return (placed.withColumn("slot", F.col("_first") + F.row_number().over(within) - 1)
            .drop("_old", "_class", "_group", "_start", "_file", "_first"))


def affected_shards(groups: DataFrame) -> list[int]:
    """New shards whose set of rows differs from the old shard of the same number."""
    moved = groups.where("_old != shard")
    return sorted(r[0] for r in moved.select(F.explode(F.array("shard", "_old"))).distinct().where("col >= 0").collect())


def reshard(rows: DataFrame, path: str, size: str, old: str, shares: list[float], order: list[str]) -> tuple[DataFrame, list[int]]:
    """Write the affected shards of ``rows`` to ``path`` as shard=<n> folders, each file in slot order.

    Returns the placed rows of all other shards, whose files stay valid as they are, and the
    numbers of the shards written.  ``path`` must not exist."""
    line, groups = plan(rows, size, old, shares, order)
    changed = affected_shards(groups)
    place(line, groups.where(F.col("shard").isin(changed)), order).write.partitionBy("shard").parquet(path)
    return place(line, groups.where(~F.col("shard").isin(changed)), order), changed


def balance_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents, now stored by source, over 16 shards of near equal bytes.

    Affected shards are written with their whole documents to a new folder shards-<id> of the
    checkpoint folder; the rows returned for them are read from those files."""
    text = F.coalesce("document.text", F.lit(""))
    size, crc = (F.octet_length(text) + 1).cast("long"), F.crc32(text.cast("binary"))
    rows = read_table(spark, folder, "documents").select(F.struct("*").alias("document")).select(
        "document", F.col("document.doc_id").alias("id"), size.alias("size"),
        F.pmod(F.crc32(F.coalesce("document.source", F.lit("")).cast("binary")), F.lit(16)).cast("int").alias("old_shard"))
    path = f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"
    same, _ = reshard(rows, path, "size", "old_shard", [1.0] * 16, ["id", "size"])
    written = spark.read.schema(same.schema).parquet(path)
    return written.unionByName(same).select(
        F.col("id").alias("doc_id"), "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "old_shard")
