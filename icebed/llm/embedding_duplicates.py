"""Near-duplicate embeddings by navigable small-world graphs, one per shard.

Vectors link when they carry the same label and their cosine reaches a threshold.
Equal vectors are merged first.  The rest of a label is dealt over shards; each
shard gets a hierarchy of neighbour graphs, and every vector of the label is
looked up in every shard, in blocks of bounded size that each bring the shard's
nodes along.  A look-up widens its beam until the worst vector in it
lies below the threshold, so whole neighbourhoods are found; one that is still
full at the widest beam compares itself with the shard exactly.  Each look-up job
first audits its recall on links known from exact comparison, both of the shard's
own vectors and of those looked up, and widens all beams until it passes.
Found pairs are verified in double precision.

Null labels, and vectors that are null, empty, zero or hold null or non-finite
components, link with nothing; neither do vectors of different lengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.components import components
from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root

SHARD_ROWS = 8192
BLOCK_SHARDS = 4  # shards' worth of look-ups in one block
DEGREE = 24  # links of a node
BEAM, WIDEST = 48, 384
AUDITED, RECALL = 256, 0.995  # links that an audit wants to test, and the share it must find
_BLOCK = 512  # look-ups that walk together


def _cosines(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    found = np.einsum("qmd,qd->qm", vectors[ids], queries)
    return np.where(ids >= 0, found, -np.inf)


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes (ids, cosines; -1 where none) that each query meets in a graph."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1)
    ids[:, :starts.shape[1]] = starts[:, :beam]
    near = _cosines(queries, vectors, ids)
    fresh, seen = ids >= 0, np.zeros((n, len(vectors) + 1), bool)
    seen[rows, ids] = True
    active = np.arange(n)
    while len(active):
        best = np.argpartition(-np.where(fresh[active], near[active], -np.inf), 3, axis=1)[:, :4]
        at = active[:, None]
        todo = np.where(fresh[at, best], ids[at, best], -1)
        fresh[at, best] = False
        new = np.sort(np.where(todo[..., None] >= 0, links[todo], -1).reshape(len(active), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[at, new]] = -1
        seen[at, new] = True
        all_ids = np.concatenate([ids[active], new], 1)
        all_near = np.concatenate([near[active], _cosines(queries[active], vectors, new)], 1)
        all_fresh = np.concatenate([fresh[active], new >= 0], 1)
        top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        ids[active], near[active], fresh[active] = (np.take_along_axis(x, top, 1) for x in (all_ids, all_near, all_fresh))
        active = active[fresh[active].any(1)]
    return ids, near


def spread_links(vectors: np.ndarray, nodes: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """For each node up to DEGREE of its ``choices``: first those nearer to it than to any
    already taken, which keeps clusters connected, then the nearest of the rest."""
    choices = np.sort(np.where(choices == nodes[:, None], -1, choices), axis=1)
    choices[:, 1:][choices[:, 1:] == choices[:, :-1]] = -1
    near = _cosines(vectors[nodes], vectors, choices)
    order = np.argsort(-near, axis=1, kind="stable")[:, :2 * DEGREE]
    choices, near = np.take_along_axis(choices, order, 1), np.take_along_axis(near, order, 1)
    between = np.einsum("qad,qbd->qab", vectors[choices], vectors[choices])
    taken = np.zeros(choices.shape, bool)
    for c in range(choices.shape[1]):
        crowded = (taken[:, :c] & (between[:, c, :c] > near[:, c, None])).any(1)
        taken[:, c] = ~crowded & (choices[:, c] >= 0) & (taken.sum(1) < DEGREE // 2)
    order = np.argsort(np.where(choices < 0, 2, ~taken), axis=1, kind="stable")[:, :DEGREE]
    out = np.full((len(nodes), DEGREE), -1)
    out[:, :order.shape[1]] = np.take_along_axis(choices, order, 1)
    return out


class Graphs:
    """Nested neighbour graphs: each holds the first sixteenth of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.upper = Graphs(vectors[:len(vectors) // 16]) if len(vectors) > 1024 else None
        self.links = np.full((len(vectors), DEGREE), -1)
        done = 0
        while done < len(vectors):
            batch = np.arange(done, min(len(vectors), done + max(64, min(done, _BLOCK))))
            own = vectors[batch] @ vectors[batch].T
            k = min(DEGREE + 1, len(batch))
            choices = batch[np.argpartition(-own, k - 1, axis=1)[:, :k]]
            if done:
                choices = np.concatenate([choices, self.search(vectors[batch], BEAM, done)[0]], 1)
            self.links[batch] = spread_links(vectors, batch, choices)
            self._answer(batch)
            done = batch[-1] + 1

    def _answer(self, batch: np.ndarray) -> None:
        """Offer each new node to the nodes that it links to."""
        source, target = np.repeat(batch, DEGREE), self.links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, sizes = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, sizes)
        few = place < 2 * DEGREE
        offers = np.full((len(nodes), 2 * DEGREE), -1)
        offers[np.repeat(np.arange(len(nodes)), sizes)[few], place[few]] = source[few]
        for a in range(0, len(nodes), _BLOCK):
            part = nodes[a:a + _BLOCK]
            self.links[part] = spread_links(self.vectors, part, np.concatenate([self.links[part], offers[a:a + _BLOCK]], 1))

    def search(self, queries: np.ndarray, beam: int, built: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        built = len(self.vectors) if built is None else built
        starts = np.broadcast_to(np.linspace(0, built - 1, min(built, 8)).astype(int), (len(queries), min(built, 8)))
        if self.upper is not None and built >= len(self.upper.vectors):
            starts = self.upper.search(queries, 8)[0]
        return walk(self.vectors[:built], self.links[:built], queries, starts, beam)


def known_links(graphs: Graphs, queries: np.ndarray, least: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Some of the queries that have a link, and all links of each, by exact comparison.

    Queries are compared until AUDITED links are known, or as many queries as the graph has
    nodes.  A node's own place is no link."""
    order = np.random.default_rng(1).permutation(len(queries))[:len(graphs.vectors)]
    asked, links, n = [order[:0]], [], 0
    for a in range(0, len(order), _BLOCK):
        near = queries[order[a:a + _BLOCK]] @ graphs.vectors.T
        true = (near >= least) & (near < 1 - 1e-6)
        some = np.flatnonzero(true.any(1))
        asked.append(order[a:a + _BLOCK][some])
        links += [np.flatnonzero(true[k]) for k in some]
        n += int(true.sum())
        if n >= AUDITED:
            break
    return np.concatenate(asked), links


def within(graphs: Graphs, queries: np.ndarray, least: float, beam: int) -> list[np.ndarray]:
    """For each query the nodes with a cosine of ``least`` or more that a beam finds."""
    found: list[np.ndarray] = []
    for a in range(0, len(queries), _BLOCK):
        block, width = queries[a:a + _BLOCK], beam
        part: list = [None] * len(block)
        open_ = np.arange(len(block))
        while len(open_):
            if width > WIDEST or width >= len(graphs.vectors):  # the neighbourhood is larger than any beam: compare with all
                for k in open_:
                    part[k] = np.flatnonzero(graphs.vectors @ block[k] >= least)
                break
            ids, near = graphs.search(block[open_], width)
            full = near.min(1) >= least
            for k, i, x in zip(open_[~full], ids[~full], near[~full], strict=True):
                part[k] = i[x >= least]
            open_, width = open_[full], 2 * width
        found += part
    return found


def neighbours(graphs: Graphs, queries: np.ndarray, least: float) -> list[np.ndarray]:
    """For each query the nodes with a cosine of ``least`` or more."""
    beam = BEAM
    for audited in (graphs.vectors, queries):
        asked, links = known_links(graphs, audited, least)
        while beam <= WIDEST and beam < len(graphs.vectors):
            found = within(graphs, audited[asked], least, beam)
            hits = sum(len(np.intersect1d(x, y)) for x, y in zip(found, links, strict=True))
            if hits >= RECALL * sum(map(len, links)):
                break
            beam *= 2
    return within(graphs, queries, least, beam)


def _unit(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def look_up_jobs(dealt: DataFrame) -> DataFrame:
    """Rows of each look-up job (kind, target, block).

    A vector is a query (``asked``) in one block of every shard of its kind, and a node in all
    blocks of its own shard."""
    blocks = F.ceil(F.col("many") / BLOCK_SHARDS).cast("int")
    own, node = F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int"), F.col("shard") == F.col("target")
    return (dealt.withColumn("target", F.explode(F.sequence(F.lit(0).cast("long"), F.col("many").cast("long") - 1)))
            .withColumn("block", F.explode(F.when(node, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))))
            .select("kind", "target", "block", "id", "copies", "v", node.alias("node"), (F.col("block") == own).alias("asked")))


def embedding_duplicates(rows: DataFrame, key: str, vector: str, label: str, threshold: float = 0.93) -> DataFrame:
    """(key, n_links, component): how many others each vector links to and the smallest key reachable.

    ``key`` is a unique, non-null integer."""
    checkpoint_root(rows.sparkSession)
    usable = (F.col(label).isNotNull() & (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    good = rows.where(usable).select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    kind = F.struct("label", F.size("v").alias("size"))
    once = good.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("kind", kind)
    shards = {tuple(r.kind): -(-r["count"] // SHARD_ROWS) for r in once.groupBy("kind").count().collect()}
    parts = F.lit(1)
    for (name, size), n in shards.items():
        if n > 1:
            parts = F.when((F.col("kind.label") == name) & (F.col("kind.size") == size), n).otherwise(parts)
    dealt = once.withColumn("shard", F.pmod(F.xxhash64("id"), parts)).withColumn("many", parts).checkpoint()
    jobs = look_up_jobs(dealt)

    def look_up(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("id").sample(frac=1, random_state=1)  # the order decides who is in the upper graphs
        ids, copies, exact = batch["id"].to_numpy(), batch["copies"].to_numpy(), _unit(batch["v"])
        nodes = np.flatnonzero(batch["node"])
        near = exact.astype(np.float32)
        asked = np.flatnonzero(batch["asked"])
        found = neighbours(Graphs(near[nodes]), near[asked], threshold - 1e-4)
        links, ends = np.zeros(len(ids), np.int64), [nodes[:0]] * len(ids)
        for k, other in zip(asked, found, strict=True):
            other = nodes[other]
            other = other[(exact[other] @ exact[k] >= threshold) & (other != k)]
            links[k] = copies[other].sum()
            ends[k] = other
        # Join the shard's own nodes here; only one link to each of its groups leaves the task.
        root = np.arange(len(ids))

        def find(x):
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for k in nodes:
            for other in ends[k]:
                a, b = find(k), find(other)
                root[max(a, b)] = min(a, b)
        group = np.array([find(k) for k in range(len(ids))])
        to = [ids[np.unique(group[np.append(e, k)] if batch["node"].iat[k] else group[e])] for k, e in enumerate(ends)]
        return pd.DataFrame({"id": ids, "n": links, "to": to})

    found = jobs.groupBy("kind", "target", "block").applyInPandas(look_up, "id long, n long, to array<long>").checkpoint()
    groups = components(found.select("id", F.explode("to").alias("to")), "id", "to")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    merged = (dealt.select("id", "label", "v", "copies").join(counts, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "v", (F.col("n") + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")))
    placed = good.join(merged, ["label", "v"]).select("id", "n", "component")
    return (rows.select(F.col(key).alias("id")).join(placed, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all stored embeddings with equal labels and a cosine of 0.93 or more."""
    found = embedding_duplicates(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
