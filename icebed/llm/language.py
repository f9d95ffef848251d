"""Language identification by Bayesian fusion of text and page evidence.

Four sources speak for each candidate language of a row:

* the text: likelihood of its 3-byte grams under a model of each language,
  counted over all labelled texts;
* the language that the markup declares, and the suffix of the address: how often
  each occurs with each language, by grouped counts over the whole table;
* the host: its own share of each language, smoothed towards the share of its
  domain, which is smoothed towards the whole table's.

The counts use the language that the text alone suggests, and leave out the row
itself.  A row is accepted when one language holds at least half the posterior
and its text is more likely in that language than as random bytes.  Null, empty
and one- or two-byte texts give no text evidence and are not accepted.  Missing
page evidence is no evidence.  Equal posteriors go to the first language by name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.words import chunks, lower_table
from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root, limit_batches

#: Cells of the gram tables; a model holds this many numbers for each language.
GRAM_CELLS = 1 << 14
#: Neighbouring grams overlap and repeat each other's evidence; each counts this much.
GRAM_WEIGHT = 0.3
#: Rows that a domain's and the table's shares are worth in the smoothing below them.
SMOOTHING = 5.0


def _grams(data: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Cell of every 3-byte gram; digits and ASCII signs read as blanks."""
    x = lower[data].astype(np.uint32)
    x[(x < 97) | ((x > 122) & (x < 128))] = 32
    code = (x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA6B) ^ x[2:] * np.uint32(0xC2B2AE35))
    return ((code * np.uint32(0x27D4EB2F)) >> np.uint32(18)) % GRAM_CELLS


def fit_text_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Log-probability of every gram cell in each labelled language."""
    limit_batches(labelled.sparkSession)

    def count(batches):
        lower, found = lower_table(), {}
        for batch in batches:
            codes = batch.column(1).dictionary_encode()
            names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False)
            for c in chunks(batch.column(0)):
                if len(c.data) < 3:
                    continue
                grams = _grams(c.data, lower)
                owner = np.repeat(codes[c.first:c.first + len(c.bounds) - 1], np.diff(c.bounds))[:-2]
                sums = np.bincount(owner * GRAM_CELLS + grams, minlength=len(names) * GRAM_CELLS)
                for name, row in zip(names, sums.reshape(-1, GRAM_CELLS), strict=True):
                    found[name] = found.get(name, 0) + row
        for name, row in found.items():
            cells = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(cells), pa.string()), pa.array(cells.astype(np.int32)), pa.array(row[cells])],
                names=["lang", "cell", "n"])

    rows = (labelled.where(F.col(lang).isNotNull()).select(text, lang)
            .mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")))
    model = {}
    for name, part in rows.toPandas().groupby("lang"):
        n = np.full(GRAM_CELLS, 0.5)
        n[part["cell"]] += part["n"]
        model[str(name)] = np.log(n / n.sum())
    return model


def text_evidence(rows: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """All columns but the text, with ``__grams`` and ``__text``: the log-likelihood of the text
    in each language of the model, in order of name."""
    sent = rows.sparkSession.sparkContext.broadcast(np.array([model[k] for k in sorted(model)]).reshape(-1, GRAM_CELLS))
    rest = [c for c in rows.columns if c != text]

    def score(batches):
        lower, tables = lower_table(), sent.value
        for batch in batches:
            values, sizes = [np.zeros((0, len(tables)))], [np.zeros(0, np.int64)]
            for c in chunks(batch.column(0)):
                ends = np.maximum(c.bounds[1:] - 2, c.bounds[:-1])
                grams = _grams(c.data, lower) if len(c.data) > 2 else np.zeros(0, np.uint32)
                sums = np.zeros((len(tables), len(grams) + 3))
                for table, line in zip(tables, sums, strict=True):
                    np.cumsum(table[grams], out=line[1:len(grams) + 1])
                starts = np.minimum(c.bounds[:-1], len(grams))
                values.append((sums[:, np.minimum(ends, len(grams))] - sums[:, starts]).T)
                sizes.append(ends - c.bounds[:-1])
            flat = np.concatenate(values)
            ends = np.arange(len(flat) + 1, dtype=np.int32) * len(tables)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(np.concatenate(sizes)), pa.ListArray.from_arrays(pa.array(ends), flat.ravel())],
                names=[*rest, "__grams", "__text"])

    kept = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in rest)
    return rows.select(text, *rest).mapInArrow(score, f"{kept}__grams long, __text array<double>")


def identify(rows: DataFrame, model: dict[str, np.ndarray], text: str = "text", declared: Column | None = None,
             suffix: Column | None = None, host: Column | None = None, domain: Column | None = None) -> DataFrame:
    """All columns but the text, with language, probability and accepted (boolean)."""
    checkpoint_root(rows.sparkSession)
    names = sorted(model)
    none = F.lit(None).cast("string")
    own = [c for c in rows.columns if c != text]
    named = {"__declared": declared, "__suffix": suffix, "__host": host, "__domain": domain}
    seen = text_evidence(rows.withColumns({k: none if v is None else v for k, v in named.items()}), model, text)
    if not names:
        return seen.select(*own, none.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    best = F.array_position("__text", F.array_max("__text")).cast("int")
    seen = seen.withColumn("__first", F.when(F.col("__grams") > 0, best)).checkpoint()
    size = len(names)

    def tally(key: str) -> DataFrame:
        """Rows of each value of ``key`` by language; no row for a missing value."""
        counts = [F.count(F.when(F.col("__first") == i + 1, 1)).cast("double") for i in range(size)]
        return seen.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*counts).alias(f"{key}_n"))

    total = seen.agg(*[F.count(F.when(F.col("__first") == i + 1, 1)) for i in range(size)]).first()
    everywhere = F.array(*[F.lit((n + 1.0) / (sum(total) + size)) for n in total])
    for key in named:
        if named[key] is not None:
            seen = seen.join(tally(key), key, "left")
        else:
            seen = seen.withColumn(f"{key}_n", F.lit(None).cast("array<double>"))

    def others(key: str, i: Column) -> Column:  # rows of the same value and language i, without this one
        return F.coalesce(F.get(f"{key}_n", i), F.lit(0.0)) - F.when(
            (F.col("__first") == i + 1) & F.col(f"{key}_n").isNotNull(), 1.0).otherwise(0.0)

    def share(key: str, i: Column, above: Column) -> Column:
        n = F.aggregate(F.coalesce(f"{key}_n", F.array().cast("array<double>")), F.lit(0.0), lambda a, x: a + x)
        n = n - F.when(F.col("__first").isNotNull() & F.col(f"{key}_n").isNotNull(), 1.0).otherwise(0.0)
        return (others(key, i) + SMOOTHING * above) / (n + SMOOTHING)

    def posterior(i: Column) -> Column:
        whole = F.get(everywhere, i)
        prior = share("__host", i, share("__domain", i, whole))
        # A clue's likelihood ratio: its share of the language against the language's overall share.
        clues = F.log(share("__declared", i, whole) / whole) + F.log(share("__suffix", i, whole) / whole)
        return GRAM_WEIGHT * F.get("__text", i) + F.log(prior) + clues

    seen = seen.withColumn("__log", F.transform(F.sequence(F.lit(0), F.lit(size - 1)), posterior))
    top = F.array_max("__log")
    at = F.array_position("__log", top).cast("int")
    chance = 1 / F.aggregate("__log", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    sensible = F.get("__text", at - 1) > F.col("__grams") * float(-np.log(GRAM_CELLS))
    return seen.select(*own, F.element_at(F.array(*map(F.lit, names)), at).alias("language"), chance.alias("probability"),
                       ((chance >= 0.5) & (F.col("__grams") > 0) & sensible).alias("accepted"))


def page_text(html: Column) -> Column:
    """Readable text of a page: its article if it has one, without scripts, styles and tags."""
    article = F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*)</article>", 1)
    body = F.when(article != "", article).otherwise(html)
    return F.regexp_replace(F.regexp_replace(body, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with text models learned from all labelled documents."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.when(host != "", host)
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    pages = read_table(spark, folder, "pages").select(
        "page_id", page_text(F.col("html")).alias("text"), F.when(declared != "", declared).alias("declared"), host.alias("host"))
    found = identify(pages, fit_text_model(read_table(spark, folder, "documents")), declared=F.col("declared"),
                     suffix=F.substring_index("host", ".", -1), host=F.col("host"),
                     domain=F.substring_index("host", ".", -2))
    return found.select("page_id", "host", "declared", "language", "probability", "accepted")
