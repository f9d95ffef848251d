"""Toxic passages as maximum-scoring segments of token log-odds.

Every word, and every word beginning of four to six characters, gets the log-odds
of appearing in toxic rather than clean labelled texts, smoothed by a Dirichlet
prior that follows its overall frequency.  Those with clear evidence form the
model, so unseen forms of a known toxic stem count too; a word takes the best
score among itself and its beginnings, and other words cost a small constant.
One linear scan of a text then finds all its maximal segments, the passages whose
words speak for toxicity.  Extreme-value statistics turn segment scores into
chances of arising in a clean text of that length, so long texts gain nothing
from their length, and a logistic curve maps the chance to a score from 0 to 1.

Words are runs of ASCII letters, digits and non-ASCII characters, lower-cased.
Null, empty and wordless texts have no segment and get the score of "no
evidence".  Labels other than 0 and 1 are ignored; without any toxic label every
score is 0.  Repeated labelled texts count once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.words import alphanumeric
from icebed.operators.joins import join_group_stats
from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root

#: Least log-likelihood ratio (chi-square, one degree) for a term to enter the model.
LEAST_EVIDENCE = 20.0
#: Labelled texts that the model learns from; of more, an even draw by hash of the id.  This
#: also bounds the terms with clear evidence, all of which are sent to the tasks.
TRAINING_TEXTS = 500_000
#: Weight of the prior, in terms.
PRIOR_TERMS = 1000.0
#: Score of every word outside the model.
GAP = -0.5
#: Lengths of the word beginnings that are terms of their own, written "begin*".
STEMS = (4, 5, 6)
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED = 500_000
#: Segments that arise in a clean text with at most this chance are significant.
SIGNIFICANT = 0.01
_BINS = 400  # evidence is 0 to 40, in tenths


def _splitter() -> bytes:
    table, word = alphanumeric()
    return bytes(int(table[b]) if word[b] else 32 for b in range(256))


def maximal_segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments (score, first, last) of a token sequence in which
    ``hits`` gives the positive scores by position and every other token costs ``gap``.

    Takes time in proportion to the hits: each open segment knows the nearest one before it
    that starts lower, and segments that nothing can extend any more are put aside."""
    done: list[tuple[float, int, int]] = []
    # Open segments: total before, total after, first, last, and the nearest earlier one that starts lower.
    stack: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, 0
    for place, score in hits:
        left = total + gap * (place - at)
        total, at = left + score, place + 1
        first, j = place, len(stack) - 1
        while True:
            while j >= 0 and stack[j][0] >= left:
                j = stack[j][4]
            if j < 0:
                # Nothing starts lower, so no later word can reach back over this one: all open segments are final.
                done += [(b - a, start, end) for a, b, start, end, _ in stack]
                stack.clear()
                break
            if stack[j][1] >= total:
                break
            left, first = stack[j][0], stack[j][2]
            before = stack[j][4]
            del stack[j:]
            j = before
        stack.append((left, total, first, place, j))
    return done + [(b - a, first, last) for a, b, first, last, _ in stack]


def terms(word: bytes) -> list[str]:
    """The word and its beginnings."""
    w = word.decode("utf-8", "replace")
    return [w, *(w[:n] + "*" for n in STEMS if len(w) >= n)]


class TermScores(dict):
    """Best model score of each word seen so far; GAP for words without one."""

    def __init__(self, model: dict[str, float]):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = score = max((self.model.get(t, GAP) for t in terms(word)), default=GAP)
        return score


def term_counts(rows: DataFrame, text: str, label: str) -> DataFrame:
    """(term, toxic, clean): in how many texts with each label the term occurs.  The term ""
    stands for all terms together; terms of clean texts only are left out."""
    table = _splitter()

    def count(batches):
        for batch in batches:
            found: dict[str, list[int]] = {}
            for value, mark in zip(batch[text], batch[label], strict=True):
                seen = {t for w in set((value or "").encode().translate(table).split()) for t in terms(w)}
                for term in seen:
                    found.setdefault(term, [0, 0])[int(mark)] += 1
                found.setdefault("", [0, 0])[int(mark)] += len(seen)
            yield pd.DataFrame({"term": list(found),
                                "toxic": [x[1] for x in found.values()], "clean": [x[0] for x in found.values()]})

    return (rows.select(text, label).mapInPandas(count, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0"))


def fit_terms(counts: DataFrame) -> tuple[dict[str, float], float]:
    """The model's terms with their log-odds, and the decay of segment scores in clean texts."""
    whole = counts.where("term = ''").first()
    if whole is None or not whole.clean:
        return {}, 1.0
    n1, n0 = whole.toxic, whole.clean
    prior = PRIOR_TERMS * (F.col("toxic") + F.col("clean")) / (n1 + n0)
    y1, y0 = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(y1 / (n1 + PRIOR_TERMS - y1)) - F.log(y0 / (n0 + PRIOR_TERMS - y0))
    expected = (F.col("toxic") + F.col("clean")) * (n1 / (n1 + n0))
    part = lambda seen, due: F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), expected) + part(F.col("clean"), F.col("toxic") + F.col("clean") - expected))
    kept = (counts.where("term != ''").select("term", "clean", odds.alias("odds"), ratio.alias("ratio"))
            .where((F.col("odds") > 0) & (F.col("ratio") >= LEAST_EVIDENCE))
            .orderBy("term").toPandas())
    share = (kept["clean"].to_numpy() + 0.5) / n0
    score = kept["odds"].to_numpy()
    # The decay solves: expected exp(decay * token score) = 1 in clean texts.
    excess = lambda x: (share * np.exp(x * score)).sum() + max(0.0, 1 - share.sum()) * math.exp(x * GAP) - 1
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if excess(middle) > 0 else (middle, high)
    return dict(zip(kept["term"], score, strict=True)), low


def segments(rows: DataFrame, model: dict[str, float], keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, n_words and segments (score, first and last word, from 0) of every whole text."""
    table = _splitter()
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        scores = TermScores(sent.value)
        for batch in batches:
            counts, found = [], []
            for value in batch[text]:
                words = (value or "").encode().translate(table).split()
                hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s > 0]
                counts.append(len(words))
                found.append([{"score": s, "first": a, "last": b} for s, a, b in maximal_segments(hits, GAP)])
            yield batch[keep].assign(n_words=counts, segments=found)

    kept = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keep)
    return rows.select(*keep, text).mapInPandas(
        scan, f"{kept}, n_words long, segments array<struct<score:double,first:long,last:long>>")


def _curve(bins: list[tuple[int, int, int]]) -> tuple[float, float]:
    """Intercept and slope of a logistic curve of the label on evidence, from counts per bin."""
    x, toxic, clean = np.array(bins, float).T
    x, beta = x / 10, np.zeros(2)
    design = np.stack([np.ones_like(x), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        slope = design @ (toxic - (toxic + clean) * p) - 0.02 * beta
        curve = (design * ((toxic + clean) * p * (1 - p))) @ design.T + 0.02 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), max(0.0, float(beta[1]))


def toxicity(documents: DataFrame, labelled: DataFrame, doc: str = "doc_id", text: str = "text",
             label: str = "toxic") -> DataFrame:
    """``doc``, n_words, score and the significant toxic segments of every document.

    ``labelled`` holds ``doc`` and ``label`` of the documents to learn from."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    known = labelled.where(F.col(label).isin(0, 1)).groupBy(doc).agg(F.max(label).alias("__label"))
    share = min(1.0, TRAINING_TEXTS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(doc), F.lit(1 << 30)) < share * (1 << 30))
    texts = join_group_stats(documents.select(doc, text), drawn, doc)
    first = (texts.groupBy(F.md5(text).alias("digest")).agg(F.min(F.struct(doc, "__label")).alias("one")).select("one.*"))
    once = join_group_stats(documents.select(doc, text), first, doc).withColumnsRenamed({text: "text", "__label": "label"})
    model, decay = fit_terms(term_counts(once, "text", "label").checkpoint())
    scanned = segments(documents, model, [doc], text).checkpoint()
    best = F.coalesce(F.array_max("segments.score"), F.lit(0.0))
    clean = (scanned.join(known, doc).where("__label = 0 AND n_words > 0")
             .agg(F.count("*"), F.sum(F.col("n_words") * F.exp(-decay * best))).first())
    scale = clean[0] / clean[1] if clean[1] else 1.0

    def evidence(score):  # -log10 of the chance of a segment this good in a clean text as long
        expected = scale * F.greatest("n_words", F.lit(1)) * F.exp(-decay * score)
        return F.least(F.lit(40.0), F.when(score > 0, -F.log10(-F.expm1(-expected) + 1e-40)).otherwise(0.0))

    rated = scanned.withColumn("evidence", evidence(best))
    bins = (rated.join(known, doc).groupBy(F.least(F.floor(F.col("evidence") * 10), F.lit(_BINS)).alias("bin"))
            .agg(F.sum("__label"), F.sum(1 - F.col("__label"))).collect())
    if not model:
        return scanned.select(doc, "n_words", F.lit(0.0).alias("score"), "segments")
    start, slope = _curve([tuple(b) for b in bins])
    return rated.select(
        doc, "n_words", (1 / (1 + F.exp(-(start + slope * F.floor(F.col("evidence") * 10) / 10)))).alias("score"),
        F.filter("segments", lambda s: evidence(s["score"]) >= -math.log10(SIGNIFICANT)).alias("segments"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = toxicity(documents, labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "segments")
