"""Secret scanning with a random forest that removes false findings.

Candidates are all values assigned to a secret's name, whatever their length and
signs, and elsewhere unbroken runs of at least 16 ASCII letters, digits and
``+/_=-`` with a digit or with both cases inside.  Most are harmless: card and
order numbers, paths, file names, product codes.  A random forest tells them apart
by length, character transitions, how much of the value common words of the corpus
cover, whether it is part of a path or address, and the words before it.

The forest learns from labelled findings.  :func:`seed_findings` labels the clear
cases by their surroundings or issuer's prefix; reviewed findings can be added or
given instead.  Half of the findings are shown without that evidence, so that the
forest also learns what secrets look like where nothing announces them.
:func:`held_out_quality` measures it on findings that it has not seen.  With findings
of one kind only, every candidate gets that kind; without any, none is a secret.
Null, empty and candidate-free texts have no findings; equal candidates are judged
each in its own place.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.operators.joins import join_group_stats
from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[A-Za-z0-9+/_=-]*[a-z][A-Z])[A-Za-z0-9+/_=-]{16,}")
#: Names that announce a secret when they stand before it.
SECRET_NAMES = re.compile(r"(?i)(api|access|auth|private|secret)[_-]?key|secret|token|passw(or)?d|pwd|credential|bearer")
#: How some issuers begin their keys.
ISSUED = re.compile(r"^(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|sk-|sk_live_|xox[abps]-|AIza|eyJ)")
#: A value assigned to such a name: a quoted one whole, else up to the next blank or separator.
ASSIGNED = re.compile(rf"(?:{SECRET_NAMES.pattern[4:]})[\w-]*[\"']?\s*(?:=>|:=|[=:])\s*(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"',;]+))", re.IGNORECASE)
#: Dictionary words are the most frequent words that together make up this share of the words of at
#: least ``WORD_LENGTH`` letters in the corpus.
DICTIONARY_SHARE, WORD_LENGTH = 0.8, 4
#: Labelled findings that the forest learns from; of more, an even draw by hash.
TRAINING_ROWS = 50_000
TREES, DEPTH, SEED = 30, 6, 7
#: Shorter values are no clear secrets, whatever they are assigned to.
CLEAR_LENGTH = 8
MARKER = "[secret]"

_CONTEXT = 40  # characters looked at on either side
#: Features that seed findings are labelled by: word cover, a secret's name, an assignment, an issuer's prefix.
_EVIDENCE = (7, 10, 11, 13)


def corpus_dictionary(rows: DataFrame, text: str = "text") -> dict[str, int]:
    """The frequent words of a-z in all texts with their counts."""

    def count(batches):
        for batch in batches:
            found: dict[bytes, int] = {}
            for value in batch[text]:
                for word in (value or "").encode().lower().split():
                    found[word] = found.get(word, 0) + 1
            plain = {w: n for w, n in found.items() if len(w) >= WORD_LENGTH and w.isalpha() and w.isascii()}
            if plain:
                yield pd.DataFrame({"word": [w.decode() for w in plain], "n": list(plain.values())})

    words = rows.select(text).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = words.withColumn("size", F.floor(8 * F.log2("n"))).checkpoint()
    sizes = sorted(map(tuple, words.groupBy("size").agg(F.sum("n")).collect()), reverse=True)
    most, covered = DICTIONARY_SHARE * sum(n for _, n in sizes), 0
    for size, n in sizes:
        covered += n
        if covered >= most:
            return {r.word: r.n for r in words.where(F.col("size") >= size).collect()}
    return {}


def _kinds(text: str) -> np.ndarray:
    """Class of each character: 0-25 a letter of either case, 26 a digit, 27 another sign."""
    x = np.frombuffer(text.lower().encode("ascii", "replace"), np.uint8).astype(np.int64)
    return np.where((x >= 97) & (x <= 122), x - 97, np.where((x >= 48) & (x <= 57), 26, 27))


def transition_model(dictionary: dict[str, int]) -> np.ndarray:
    """Log-probability of each character class after another, from the dictionary's words."""
    n = np.full((28, 28), 0.5)
    for word, times in dictionary.items():
        k = _kinds(word)
        np.add.at(n, (k[:-1], k[1:]), times)
    return np.log(n / n.sum(1, keepdims=True))


def describe(text: str, start: int, end: int, dictionary: dict[str, int], transitions: np.ndarray) -> list[float]:
    """What the forest sees of the candidate text[start:end]."""
    run, before, after = text[start:end], text[max(0, start - _CONTEXT):start], text[end:end + _CONTEXT]
    kinds = _kinds(run)
    case = np.array([c.isupper() - c.islower() for c in run])
    low, at, covered = run.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(12, WORD_LENGTH - 1, -1) if low[at:at + n] in dictionary and at + n <= len(low)), 0)
        covered, at = covered + size, at + max(1, size)
    counts, mean = np.bincount(kinds, minlength=28) / len(kinds), lambda x: float(x.mean()) if len(x) else 0.0
    return [
        float(len(run)), mean(transitions[kinds[:-1], kinds[1:]]), mean(kinds[1:] // 26 != kinds[:-1] // 26),
        mean(case[1:] * case[:-1] < 0), float(-(counts[counts > 0] * np.log2(counts[counts > 0])).sum()),
        float(counts[26]), float(counts[27]), covered / len(run),
        float(bool(re.search(r"[./\\@?&#]$", before)) or "://" in before.rsplit(" ", 1)[-1]), float(bool(re.match(r"[.@]\w", after))),
        float(bool(SECRET_NAMES.search(before))), float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(before[-1:] in ("'", '"') and after[:1] == before[-1:]), float(bool(ISSUED.match(run)))]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of every candidate, in order; none overlap."""
    spans = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]
    k, out = 0, []
    for m in CANDIDATE.finditer(text):
        while k < len(spans) and spans[k][1] <= m.start():
            k += 1
        if k == len(spans) or spans[k][0] >= m.end():
            out.append(m.span())
    return sorted(spans + out)


def find_candidates(rows: DataFrame, keep: list[str], dictionary: dict[str, int], text: str = "text") -> DataFrame:
    """``keep``, start and end (characters, from 0), value and features of every candidate."""
    sent = rows.sparkSession.sparkContext.broadcast((dictionary, transition_model(dictionary)))

    def scan(batches):
        for batch in batches:
            owner, found = [], []
            for k, value in enumerate(batch[text]):
                for a, b in candidate_spans(value or ""):
                    owner.append(k)
                    found.append((a, b, value[a:b], describe(value, a, b, *sent.value)))
            part = pd.DataFrame(found, columns=["start", "end", "value", "features"])
            yield pd.concat([batch[keep].iloc[owner].reset_index(drop=True), part], axis=1)

    kept = "".join(f"`{k}` {rows.schema[k].dataType.simpleString()}, " for k in keep)
    return rows.select(*keep, text).mapInPandas(scan, f"{kept}start int, end int, value string, features array<double>")


def seed_findings(candidates: DataFrame) -> DataFrame:
    """Clear cases, labelled: a secret is assigned to a secret's name or has an issuer's prefix;
    a false finding has no such name near, or is all digits, or mostly words."""
    f = lambda i: F.col("features")[i]
    secret = ((f(10) == 1) & (f(11) == 1) & (f(7) < 0.5) & (f(0) >= CLEAR_LENGTH)) | (f(13) == 1)
    harmless = ((f(10) == 0) & (f(13) == 0)) | (f(7) >= 0.5)
    return (candidates.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label IS NOT NULL")
            .select("features", "label", "value"))


def _draw(salt: int, by: str = "features") -> Column:
    """An even number from 0 to 1 for each finding; findings equal in ``by`` share it."""
    return F.pmod(F.xxhash64(by, F.lit(salt)), F.lit(1 << 20)) / (1 << 20)


def without_evidence(features: str = "features") -> Column:
    """The features with those that seed findings are labelled by set to 0."""
    return F.transform(features, lambda x, i: F.when(i.isin(*_EVIDENCE), 0.0).otherwise(x))


def fit_forest(labelled: DataFrame, counts: dict[float, int]) -> RandomForestClassificationModel:
    """A forest that learns from ``labelled`` findings, ``counts`` of each label; half of them without the evidence."""
    # An even draw within each label, so that rare secrets are not lost among numbers.
    share = F.lit(1.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, min(1.0, TRAINING_ROWS / 2 / n)).otherwise(share)
    seen = F.when(_draw(1) < 0.5, without_evidence()).otherwise(F.col("features"))
    rows = labelled.where(_draw(0) < share).select(array_to_vector(seen).alias("x"), "label")
    return RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                  probabilityCol="__p", rawPredictionCol="__raw", predictionCol="__y").fit(rows)


def _judged(forest: RandomForestClassificationModel, candidates: DataFrame) -> DataFrame:
    judged = forest.transform(candidates.withColumn("x", array_to_vector("features")))
    return (judged.withColumn("probability", vector_to_array("__p")[1]).drop("x", "__p", "__raw", "__y")
            .withColumn("secret", F.col("probability") > 0.5))


def _counts(labelled: DataFrame) -> dict[float, int]:
    return {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}


def judge(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
    """``candidates`` with probability (of being a secret) and secret (probability over a half)."""
    counts = _counts(labelled)
    if len(counts) < 2:
        chance = F.lit(float(max(counts, default=0.0)))
        return candidates.withColumn("probability", chance).withColumn("secret", chance > 0.5)
    return _judged(fit_forest(labelled, counts), candidates)


def held_out_quality(labelled: DataFrame) -> DataFrame:
    """(evidence, n, secrets, precision, recall) of a forest that learned from four fifths of the
    findings, on the last fifth: with the evidence that labelled them, and without it.  Findings of
    one ``value`` are on the same side."""
    held_out = _draw(2, "value") < 0.2
    learned = labelled.where(~held_out)
    forest = fit_forest(learned, _counts(learned))
    rows = labelled.where(held_out)
    both = (rows.withColumn("evidence", F.lit(True))
            .unionByName(rows.withColumn("features", without_evidence()).withColumn("evidence", F.lit(False))))
    right = F.count_if(F.col("secret") & (F.col("label") == 1))
    return _judged(forest, both).groupBy("evidence").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("secrets"),
        F.try_divide(right, F.count_if("secret")).alias("precision"), F.try_divide(right, F.count_if(F.col("label") == 1)).alias("recall"))


def scan_secrets(rows: DataFrame, keep: list[str], text: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate with its place, value, features, probability and verdict."""
    checkpoint_root(rows.sparkSession)
    candidates = find_candidates(rows, keep, corpus_dictionary(rows, text), text).checkpoint()
    return judge(candidates, seed_findings(candidates) if labelled is None else labelled)


def redact(rows: DataFrame, found: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``rows`` with every secret of ``found`` replaced by a marker; ``key`` must be unique."""
    spans = (found.where("secret").groupBy(key)
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("__spans")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for value, places in zip(texts, spans, strict=True):
            if places is not None and value is not None:
                parts, at = [], 0
                for p in places:
                    parts += [value[at:p["start"]], MARKER]
                    at = p["end"]
                value = "".join(parts) + value[at:]
            out.append(value)
        return pd.Series(out, dtype=object)

    joined = join_group_stats(rows, spans, key, "left")
    return joined.withColumn(text, cut(text, "__spans")).select(*rows.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All candidate secrets of all documents, with the forest's verdict."""
    found = scan_secrets(read_table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability", "secret")
