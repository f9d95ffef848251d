"""From raw documents to encoded, clean training text, stage by stage.

Every stage takes the documents that the stage before it kept and writes what it
keeps to the shared checkpoint folder, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icebed.llm.decontamination import contamination
from icebed.llm.language import fit_text_model, identify
from icebed.llm.near_duplicates import near_duplicates
from icebed.llm.pieces import encode_texts
from icebed.llm.secrets import redact, scan_secrets
from icebed.operators.joins import join_group_stats
from icebed.sources.tables import read_table
from icebed.workspace import checkpoint_root

#: Benchmark items with fewer words may stand in any text.
EVIDENCE_WORDS = 5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that can be told."""
    rows = docs.select("doc_id", "text", "source")
    found = identify(rows, fit_text_model(docs), host=F.col("source"))
    return join_group_stats(docs, found.where(~F.col("accepted")).select("doc_id"), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; five-word shingles, similarity 0.8."""
    copies = near_duplicates(docs).where("doc != component").select(F.col("doc").alias("doc_id"))
    return join_group_stats(docs, copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or hold a shorter item whole.

    Items of fewer than five words are no evidence: any clean document may contain a few common words."""
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    items = read_table(spark, sf_dir, "benchmark").where(words >= EVIDENCE_WORDS)
    hit = contamination(docs, items).where("n_hit > 0").select("doc_id")
    return join_group_stats(docs, hit, "doc_id", "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document and put a marker in place of each secret."""
    clean = redact(docs, scan_secrets(docs, ["doc_id"]), "doc_id")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, with whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model, ["doc_id", "lang", "source"])


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret removal", remove_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the encoded documents."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
