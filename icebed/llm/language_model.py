"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts over all training documents give the vocabulary.  A recurrent network
predicts each token in two steps: first its class, then the token within the class.
Frequent words share classes by rank and are told apart by the network; all other
words fall into classes by how they end, and within those the smoothed corpus
counts decide.  So every word, seen or not, has a probability, and the output of a
step stays small however large the vocabulary grows.

The network learns from every training document by truncated backpropagation.  The
documents are dealt into blocks; in each pass, every block starts from the same
weights, and the weights that the blocks end with are averaged.  Scoring walks many documents side by side and carries each
one's state through all its windows, from the first word to the end token.

Tokens are runs without ASCII white space, A-Z lower-cased, then one end token.
Null and empty texts are just the end.  Without training documents the network keeps
its starting weights and every word is unseen.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.words import WordHasher, blank_separated, chunks
from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root, limit_batches

#: Words with weights of their own and their classes; classes of all other words; state size.
FREQUENT, CLASSES, ENDINGS, STATE = 2048, 64, 64, 32
#: Words whose counts are sent to the tasks (4 MB); the counts of others are joined.
SENT_WORDS = 200_000
#: Passes over the training documents, and learning rate.
PASSES, RATE = 3, 0.01
#: Tokens that are learned from in one task; the number of blocks follows the training texts.
BLOCK_TOKENS = 1_000_000
#: Tokens that a task scores at a time, whole texts at least; its memory follows them, not the batch.
SCORED_TOKENS = 1_000_000
#: Neighbouring weights that are averaged in one group.
SLICE = 1024
#: Steps between truncations, and documents that are walked side by side.
WINDOW, STREAMS = 24, 256
END = np.uint64(1)  # code of the end token


class Counts(NamedTuple):
    codes: np.ndarray  # sorted codes of the words that are sent
    n: np.ndarray  # their counts
    ids: np.ndarray  # 0 to FREQUENT - 1 for frequent words, else -1
    frequent: np.ndarray  # counts by id
    endings: np.ndarray  # (tokens, distinct words) of each ending class, frequent words left out
    tokens: int
    distinct: int


def tokenize(texts: pa.Array, hasher: WordHasher):
    """(codes, ending classes, first token of each text and the total) of groups of texts."""
    for chunk in chunks(texts):
        w = hasher(chunk)
        low = hasher.table[chunk.data].astype(np.int64)
        ending = (low[w.ends - 1] * 31 + np.where(w.ends - w.starts > 1, low[w.ends - 2], 0)) % ENDINGS
        at = w.first_word[1:]
        first = w.first_word + np.arange(len(w.first_word))
        yield np.insert(w.hashes, at, END), np.insert(ending, at, 0), first


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """(code, ending, n) of every distinct token in all ``texts``."""

    def count(batches):
        hasher, held = WordHasher(blank_separated()), []

        def flush():
            codes, endings, n = (np.concatenate(x) for x in zip(*held, strict=True))
            codes, first, back = np.unique(codes, return_index=True, return_inverse=True)
            return codes, endings[first], np.bincount(back, n).astype(np.int64)

        def out(codes, endings, n):
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)],
                                              names=["code", "ending", "n"])

        for batch in batches:
            for codes, endings, _ in tokenize(batch.column(0), hasher):
                held.append((codes, endings, np.ones(len(codes), np.int64)))
                if sum(len(h[0]) for h in held) > 3_000_000:
                    held = [flush()]
                    if len(held[0][0]) > 1_500_000:
                        yield out(*held.pop())
        if held:
            yield out(*flush())

    return (texts.select(text).mapInArrow(count, "code long, ending int, n long")
            .groupBy("code").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def gather_counts(words: DataFrame) -> Counts:
    top = words.orderBy(F.desc("n"), "code").limit(SENT_WORDS).toArrow().to_pandas()
    if top.empty:
        top.loc[0] = [int(END), 0, 0]
    codes, n = top["code"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    ids = np.where(np.arange(len(codes)) < FREQUENT, np.arange(len(codes)), -1)
    endings = np.zeros((ENDINGS, 2), np.int64)
    for r in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        endings[r.ending] = r.n, r.v
    tokens, distinct = endings.sum(0)
    np.subtract.at(endings, top["ending"].to_numpy(np.int64)[:FREQUENT], np.stack([n, np.ones_like(n)], 1)[:FREQUENT])
    order = np.argsort(codes)
    frequent = np.zeros(FREQUENT, np.int64)
    frequent[:min(FREQUENT, len(n))] = n[:FREQUENT]
    return Counts(codes[order], n[order], ids[order], frequent, np.maximum(endings, 0), int(tokens), int(distinct))


def symbols(codes: np.ndarray, endings: np.ndarray, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
    """What the network sees of each token (frequent word or ending class), and its count or -1 if not sent."""
    at = np.minimum(np.searchsorted(counts.codes, codes), len(counts.codes) - 1)
    known = counts.codes[at] == codes
    ids = np.where(known, counts.ids[at], -1)
    return np.where(ids >= 0, ids, FREQUENT + endings), np.where(known, counts.n[at], -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


class Network:
    """One gated recurrent layer with a class-factored softmax."""

    START = FREQUENT + ENDINGS  # input before the first token
    SIZE = FREQUENT // CLASSES

    def __init__(self, counts: Counts):
        rng, f = np.random.default_rng(5), np.float32
        draw = lambda *shape: (rng.normal(size=shape) * 0.1).astype(f)
        of_class = np.concatenate([counts.frequent.reshape(CLASSES, -1).sum(1), counts.endings[:, 0]]) + 1.0
        self.w = {
            "input": draw(self.START + 1, 3 * STATE), "state": draw(STATE, 3 * STATE),
            "classes": draw(STATE, CLASSES + ENDINGS) * f(0.1), "class_bias": np.log(of_class / of_class.sum()).astype(f),
            "words": draw(CLASSES, STATE, self.SIZE) * f(0.1),
            "word_bias": np.log(counts.frequent + 0.5).reshape(CLASSES, -1).astype(f)}

    def step(self, x: np.ndarray, h: np.ndarray):
        a, s = self.w["input"][x], h @ self.w["state"]
        gates = _sigmoid(a[:, :2 * STATE] + s[:, :2 * STATE])
        z, r = gates[:, :STATE], gates[:, STATE:]
        n = np.tanh(a[:, 2 * STATE:] + r * s[:, 2 * STATE:])
        return n + z * (h - n), (x, h, z, r, n, s[:, 2 * STATE:])

    def log_probability(self, h: np.ndarray, y: np.ndarray, grad: dict | None = None):
        """Natural log-probability of the class and frequent word of each ``y`` after state ``h``; with
        ``grad``, adds the gradients of its sum there and returns that of ``h``."""
        word = y < FREQUENT
        kind = np.where(word, y // self.SIZE, y - FREQUENT + CLASSES)
        logs, rows = _log_softmax(h @ self.w["classes"] + self.w["class_bias"]), np.arange(len(y))
        out = logs[rows, kind].astype(np.float64)
        if grad is not None:
            d = -np.exp(logs)
            d[rows, kind] += 1
            grad["classes"] += h.T @ d
            grad["class_bias"] += d.sum(0)
            back = d @ self.w["classes"].T
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(cuts)):
            at = order[cuts[c]:cuts[c + 1]]
            place = y[at] % self.SIZE
            inner = _log_softmax(h[at] @ self.w["words"][c] + self.w["word_bias"][c])
            out[at] += inner[np.arange(len(at)), place]
            if grad is not None:
                d = -np.exp(inner)
                d[np.arange(len(at)), place] += 1
                grad["words"][c] += h[at].T @ d
                grad["word_bias"][c] += d.sum(0)
                back[at] += d @ self.w["words"][c].T
        return out if grad is None else back

    def learn(self, texts: list[np.ndarray]) -> None:
        """One pass of truncated backpropagation through time with Adam, ``texts`` joined into parallel streams."""
        line = np.concatenate(texts) if texts else np.zeros(0, np.int64)
        if not len(line):
            return
        width = min(STREAMS, len(line) // (2 * WINDOW) + 1)
        starts = np.zeros(len(line), bool)
        starts[np.cumsum([0, *map(len, texts)])[:-1]] = True
        before = np.where(starts, self.START, np.roll(line, 1))
        # The last windows are filled up from the beginning, so no token is left out.
        steps = -(-len(line) // (width * WINDOW)) * WINDOW
        x, y, new = (np.resize(v, (width, steps)).T for v in (before, line, starts))
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        h = np.zeros((width, STATE), np.float32)
        for count, a in enumerate(range(0, steps, WINDOW), 1):
            grad, saved, states = {k: np.zeros_like(v) for k, v in self.w.items()}, [], []
            for t in range(a, a + WINDOW):
                h = np.where(new[t][:, None], np.float32(0), h)
                h, memory = self.step(x[t], h)
                saved.append(memory)
                states.append(h)
            outer = self.log_probability(np.concatenate(states), y[a:a + WINDOW].ravel(), grad).reshape(WINDOW, width, STATE)
            carried, into = np.zeros_like(h), np.zeros((WINDOW, width, 3 * STATE), np.float32)
            for t in range(WINDOW - 1, -1, -1):
                _, old, z, r, n, s = saved[t]
                d = outer[t] + carried
                dn = d * (1 - z) * (1 - n * n)
                dz, dr = d * (old - n) * z * (1 - z), dn * s * r * (1 - r)
                into[t] = np.concatenate([dz, dr, dn], 1)
                inner = np.concatenate([dz, dr, dn * r], 1)
                grad["state"] += old.T @ inner
                carried = np.where(new[a + t][:, None], np.float32(0), d * z + inner @ self.w["state"].T)
            seen = x[a:a + WINDOW].ravel()
            order = np.argsort(seen, kind="stable")
            symbol, first = np.unique(seen[order], return_index=True)
            grad["input"][symbol] = np.add.reduceat(into.reshape(-1, 3 * STATE)[order], first)
            for k, g in grad.items():
                g /= WINDOW * width
                mean[k] += np.float32(0.1) * (g - mean[k])
                square[k] += np.float32(0.01) * (g * g - square[k])
                self.w[k] += np.float32(RATE / (1 - 0.9**count)) * mean[k] / (np.sqrt(square[k] * np.float32(1 / (1 - 0.99**count))) + np.float32(1e-6))

    def score(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each text; text k is tokens[first[k]:first[k + 1]]."""
        sizes = np.diff(first)
        streams = [(0, k) for k in range(min(STREAMS, len(sizes)))]
        place = np.zeros((len(sizes), 2), np.int64)  # (stream, step) at which a text begins
        for k in np.argsort(-sizes, kind="stable"):
            load, s = streams[0]
            place[k] = s, load
            heapq.heapreplace(streams, (load + int(sizes[k]), s))
        steps, width = max(s[0] for s in streams), len(streams)
        owner = np.full((steps, width), -1, np.int32)
        at = np.arange(len(tokens)) - np.repeat(first[:-1] - place[:, 1], sizes)
        stream = np.repeat(place[:, 0], sizes)
        owner[at, stream] = np.repeat(np.arange(len(sizes)), sizes)
        x, y = np.full((steps, width), self.START, np.int32), np.zeros((steps, width), np.int32)
        y[at, stream] = tokens
        begins = np.zeros((steps, width), bool)
        begins[place[:, 1], place[:, 0]] = True
        x[1:] = np.where(begins[1:], self.START, y[:-1])
        total, h = np.zeros(len(sizes)), np.zeros((width, STATE), np.float32)
        for a in range(0, steps, 64):
            states, alive = [], owner[a:a + 64] >= 0
            live = np.flatnonzero(alive.any(0))  # streams run out one by one
            for t in range(a, min(a + 64, steps)):
                h[live], _ = self.step(x[t, live], np.where(begins[t, live][:, None], np.float32(0), h[live]))
                states.append(h[live])
            use = alive[:, live]
            logs = self.log_probability(np.stack(states)[use], y[a:a + 64, live][use])
            total += np.bincount(owner[a:a + 64, live][use], logs, len(sizes))
        return total


def train_network(network: Network, counts: Counts, texts: DataFrame, key: str, text: str) -> None:
    """Passes over all ``texts``; after each, ``network`` has the blocks' weights, averaged by tokens."""
    context = texts.sparkSession.sparkContext
    known = context.broadcast(counts)

    def encode(batches):
        hasher = WordHasher(blank_separated())
        for batch in batches:
            at = 0
            for codes, endings, first in tokenize(batch.column(1), hasher):
                seen, _ = symbols(codes, endings, known.value)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(seen.astype(np.int16)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lists)), lists], names=["key", "seen"])
                at += len(lists)

    kind = texts.schema[key].dataType.simpleString()
    blocks = (texts.select(key, text).mapInArrow(encode, f"key {kind}, seen array<smallint>")
              .repartition(counts.tokens // BLOCK_TOKENS + 1, "key").sortWithinPartitions(F.xxhash64("key")).checkpoint())

    def learn(batches, start):
        held = [batch.column(0) for batch in batches]
        if not held:
            return
        net = start.value
        lines = [np.asarray(x) for column in held for x in np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths())[:-1])]
        net.learn(lines)
        flat = np.concatenate([w.ravel() for w in net.w.values()])
        parts = [flat[a:a + SLICE].tobytes() for a in range(0, len(flat), SLICE)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([sum(map(len, lines))] * len(parts), pa.int64()),
                                          pa.array(parts, pa.binary())], names=["slice", "tokens", "weights"])

    def average(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(part["tokens"], part["weights"], strict=True))
        return pd.DataFrame({"slice": part["slice"][:1], "weights": [(total / part["tokens"].sum()).astype(np.float32).tobytes()]})

    for _ in range(PASSES):
        start = context.broadcast(network)
        learned = blocks.select("seen").mapInArrow(lambda batches, start=start: learn(batches, start), "slice int, tokens long, weights binary")
        means = learned.groupBy("slice").applyInPandas(lambda part: average(part), "slice int, weights binary").collect()
        if not means:
            return
        flat, at = np.frombuffer(b"".join(r.weights for r in sorted(means)), np.float32), 0
        for k, w in network.w.items():
            network.w[k] = flat[at:at + w.size].reshape(w.shape).copy()
            at += w.size


def score_texts(rows: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every text, in log10.

    ``train`` tells which rows to learn from; ``key`` must be unique.  The base score is that of
    the smoothed word counts alone."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    limit_batches(spark)
    learned = rows.where(train)
    words = count_words(learned, text).checkpoint()
    counts = gather_counts(words)
    network = Network(counts)
    train_network(network, counts, learned, key, text)
    sent = spark.sparkContext.broadcast((counts, network))

    def score(batches):
        counts, network = sent.value
        hasher = WordHasher(blank_separated())
        whole = np.log10(counts.tokens + counts.distinct + 1)
        inner = np.log10(counts.endings.sum(1) + 1.0)

        def scored(keys, parts):
            seen, n, codes, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
            first = np.concatenate([[0], np.cumsum(sizes)])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            add = lambda v: np.bincount(owner, v, len(sizes))
            own = np.log10(np.maximum(n, 0) + 1.0)
            rare = seen >= FREQUENT
            model = network.score(seen, first) / np.log(10) + add(np.where(rare, own - inner[np.where(rare, seen - FREQUENT, 0)], 0))
            open_ = n < 0
            ends = np.concatenate([[0], np.cumsum(add(open_))]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [keys, pa.array(sizes.astype(np.int64)), pa.array(add(n > 0).astype(np.int64)), pa.array(add(own - whole)),
                 pa.array(model), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[open_].view(np.int64)))],
                names=["key", "n_tokens", "known", "base", "model", "open"])

        for batch in batches:
            parts, held, at, to = [], 0, 0, 0
            for c, e, f in tokenize(batch.column(1), hasher):
                parts.append((*symbols(c, e, counts), c, np.diff(f)))
                held += len(c)
                to += len(f) - 1
                if held >= SCORED_TOKENS or to == batch.num_rows:
                    yield scored(batch.column(0).slice(at, to - at), parts)
                    parts, held, at = [], 0, to

    kind = rows.schema[key].dataType.simpleString()
    found = rows.select(key, text).mapInArrow(
        score, f"key {kind}, n_tokens long, known long, base double, model double, open array<long>").checkpoint()
    # Words whose counts were not sent add the same to both scores.
    rest = (found.select("key", F.explode("open").alias("code")).join(words.select("code", "n"), "code")
            .groupBy("key").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra")))
    more, extra = F.coalesce("more", F.lit(0)), F.coalesce("extra", F.lit(0.0))
    return found.join(rest, "key", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + more).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + extra).alias("base_score"), (F.col("model") + extra).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
