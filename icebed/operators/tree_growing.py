"""Growing boosted regression trees in one barrier stage of Spark.

The training rows are spread over the tasks of the stage, and every row stays with its task
for all rounds.  At each level of a tree the tasks count their rows and sum up their targets
for each node, feature and bin, share these histograms and choose the same splits.  What is
shared depends on the size of the trees, not on the number of rows.  It goes through files in a
folder that all tasks see, as Spark's own exchange between barrier tasks takes a second each time.

Targets are rounded to whole multiples of a unit so small that all sums are exact.  The trees
are therefore the same however rows are spread and ordered.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame

#: Rows handled at a time, so that what is derived from them stays in the processor's cache.
BLOCK = 1 << 16
#: Columns of the nodes of fitted trees.
NODES = "tree long, id long, rows long, total double, gain double, left long, right long, feature long, threshold double"


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds that cut ``values`` into ``bins`` bins at most: between all distinct values, or else near even quantiles."""
    found, counts = np.unique(values, return_counts=True)
    last = np.arange(len(found) - 1)
    if len(found) > bins:
        last = np.unique(np.searchsorted(counts.cumsum(), np.arange(1, bins) * len(values) / bins))
        last = last[last < len(found) - 1]
    low, high = found[last], found[last + 1]
    middle = low / 2 + high / 2
    return np.where(middle < high, middle, low)


def best_splits(rows: np.ndarray, sums: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(gain, feature, bin, rows and sum on the left) of each node's best split, from histograms by node, feature and bin.

    Bins up to the returned one go left.  The gain is the drop in summed squared error, 0 if no split has
    ``least`` rows on both sides."""
    left, left_sum = rows.cumsum(2), sums.cumsum(2)
    every, total = left[:, :1, -1:], left_sum[:, :1, -1:]
    right = every - left
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = left_sum / left - (total - left_sum) / right
        gain = np.where(np.minimum(left, right) >= least, left * right / every * apart**2, 0.0).reshape(len(rows), -1)
    best = gain.argmax(1)
    node = np.arange(len(rows))
    return gain[node, best], best // rows.shape[2], best % rows.shape[2], left.reshape(gain.shape)[node, best], left_sum.reshape(gain.shape)[node, best]


def grow(codes: np.ndarray, labels: np.ndarray, draws: np.ndarray, unit: float, bins: int, rounds: int, depth: int, step: float,
         subsample: float, least: int, seed: int, shared: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Iterator[list[tuple]]:
    """For each tree, the levels of (rows, sum, gain, feature, bin) of its nodes; node k has the children 2k and 2k + 1.

    ``codes`` holds the bin of every row and feature.  The first tree is fitted to the labels, each later one
    to twice the residuals.  ``shared`` adds up the histograms of all tasks."""
    n, width = codes.shape
    blocks = [slice(a, min(a + BLOCK, n)) for a in range(0, n, BLOCK)]
    fitted, slots, drawn = np.zeros(n), np.zeros(n, np.uint16), np.ones(n, bool)
    odd = np.random.default_rng(seed).integers(1 << 63, size=rounds, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = np.arange(BLOCK) * width
    for tree in range(rounds):
        targets = np.rint((2 * (labels - fitted) if tree else labels) / unit)
        if subsample < 1:
            drawn = draws * odd[tree] < np.uint64(int(subsample * 2**64))
        levels, counted = [], np.array([True])
        for level in range(depth + 1):
            parents = max(1, 1 << level >> 1)
            rows, sums = np.zeros((2, width, parents * bins))
            for block in blocks:
                slot = slots[block].astype(np.intp) if level > 1 else np.zeros(block.stop - block.start, np.intp)
                part = codes[block]
                if level:
                    code = part.ravel().take(offsets[:len(slot)] + feature.take(slot))
                    slot = 2 * slot + (code > cut.take(slot))
                    slots[block] = slot
                if level == depth:
                    fitted[block] += (step if tree else 1.0) * value.take(slot)
                    continue
                picked = np.flatnonzero(counted.take(slot) & drawn[block])
                start, part, target = (slot.take(picked) >> 1) * bins, part.take(picked, 0), targets[block].take(picked)
                for f in range(width):
                    at = start + part[:, f]
                    rows[f] += np.bincount(at, minlength=parents * bins)
                    sums[f] += np.bincount(at, target, parents * bins)
            if level == depth:
                break
            rows, sums = (x.reshape(width, parents, bins).swapaxes(0, 1) for x in shared(rows, sums))
            if level:  # only the smaller child of each node was counted; the other one has the rest
                both = np.empty((2, parents, 2, width, bins))
                for x, part, whole in zip(both, (rows, sums), above, strict=True):
                    x[np.arange(parents), smaller], x[np.arange(parents), 1 - smaller] = part, whole - part
                rows, sums = both.reshape(2, 2 * parents, width, bins)
            above = rows, sums
            if not level:
                count, total = rows[:, 0].sum(1), sums[:, 0].sum(1)
                value = total / np.maximum(count, 1) * unit
            gain, feature, cut, left, left_sum = best_splits(rows, sums, least)
            ends = ~(gain > 0)
            feature[ends], cut[ends], left[ends], left_sum[ends] = 0, bins, count[ends], total[ends]  # all rows go left
            levels.append((count, total * unit, np.where(ends, 0.0, gain * unit**2), feature, cut))
            smaller = (left * 2 > count).astype(int)
            count, total = np.stack([left, count - left], 1).ravel(), np.stack([left_sum, total - left_sum], 1).ravel()
            value = np.where(np.repeat(ends, 2), np.repeat(value, 2), total / np.maximum(count, 1) * unit)
            counted = np.stack([smaller == 0, smaller == 1], 1).ravel()
        levels.append((count, total * unit, np.zeros(len(count)), np.zeros(len(count), int), np.zeros(len(count), int)))
        yield levels


def node_rows(tree: int, levels: list[tuple], edges: list[np.ndarray]) -> list[tuple]:
    """The nodes of a tree as rows of ``NODES``, numbered from the root down; leaves have no children (-1)."""
    out, here, free = [], [(0, 0)], 1
    for count, total, gain, feature, cut in levels:
        below = []
        for k, number in here:
            node = (tree, number, int(count[k]), float(total[k]))
            if gain[k] > 0:
                out.append((*node, float(gain[k]), free, free + 1, int(feature[k]), float(edges[feature[k]][cut[k]])))
                below += [(2 * k, free), (2 * k + 1, free + 1)]
                free += 2
            else:
                out.append((*node, 0.0, -1, -1, -1, 0.0))
        here = below
    return out


def sums_of_tasks(folder: str, task: int, tasks: int) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that adds up the (counts, sums) with which each of the ``tasks`` calls it, in step with each other."""
    os.makedirs(folder, exist_ok=True)
    step = 0

    def shared(rows, sums):
        nonlocal step
        own = f"{folder}/{step}_{task}"
        with open(f"{own}.part", "wb") as out:
            out.write(rows.astype(np.uint32).tobytes() + sums.tobytes())
        os.replace(f"{own}.part", own)
        rows, sums = np.zeros(rows.shape), np.zeros(sums.shape)
        for other in range(tasks):
            path = f"{folder}/{step}_{other}"
            while not os.path.exists(path):
                time.sleep(0.0005)
            with open(path, "rb") as file:
                data = file.read()
            rows += np.frombuffer(data, np.uint32, rows.size).reshape(rows.shape)
            sums += np.frombuffer(data, np.uint8, offset=4 * rows.size).view(float).reshape(sums.shape)
        if step:  # every task has taken this step, so none still reads the files of the last one
            os.remove(f"{folder}/{step - 1}_{task}")
        step += 1
        return rows, sums

    return shared


def boosted_trees(train: DataFrame, edges: list[np.ndarray], n_rows: int, largest: float, folder: str, **settings) -> DataFrame:
    """The nodes (``NODES``) of the trees that :func:`grow` fits to ``train``.

    ``train`` holds one column for each feature, cut at its ``edges``, then a finite label and a random long
    that decides in which rounds a row takes part; no label is farther from 0 than ``largest``.  Each task keeps
    one partition in memory, and all tasks run at the same time: the cluster needs as many free cores, and no
    dynamic allocation of executors.  ``folder`` is a path that all of them see."""
    tasks, bins = train.rdd.getNumPartitions(), max(map(len, edges)) + 1
    names = [column.split()[0] for column in NODES.split(", ")]

    def fit(batches):
        context = BarrierTaskContext.get() if tasks > 1 else None
        codes, labels, draws = [np.empty((0, len(edges)), np.uint8)], [np.empty(0)], [np.empty(0, np.int64)]
        for batch in batches:
            *features, label, draw = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            codes.append(np.stack([np.searchsorted(e, x) for e, x in zip(edges, features, strict=True)], 1).astype(np.uint8))
            labels.append(label)
            draws.append(draw)
        codes, labels, draws = np.concatenate(codes), np.concatenate(labels), np.concatenate(draws).view(np.uint64)
        # Sums of all rows fit into the 53 bits of a double; three bits are left for residuals larger than the labels.
        unit = 2.0 ** (int(np.frexp(largest)[1]) + n_rows.bit_length() + 3 - 53)

        shared = lambda rows, sums: (rows, sums)
        if context:  # the name is new for every attempt
            shared = sums_of_tasks(f"{folder}/{context.allGather(uuid.uuid4().hex)[0]}", context.partitionId(), tasks)
        for tree, levels in enumerate(grow(codes, labels, draws, unit, bins, shared=shared, **settings)):
            if not context or context.partitionId() == 0:
                yield pa.RecordBatch.from_pylist([dict(zip(names, node, strict=True)) for node in node_rows(tree, levels, edges)])

    return train.mapInArrow(fit, NODES, barrier=tasks > 1)
