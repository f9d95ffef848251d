import pyarrow as pa
from pyspark.sql import functions as F

from icebed.llm.language_model import SCORED_TOKENS, score_texts
from icebed.workspace import BATCH_BYTES, limit_batches


def test_tasks_get_long_texts_a_few_at_a_time(spark):
    limit_batches(spark)
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    sizes = [r.n for r in texts.mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long").collect()]
    assert sum(sizes) == 300
    assert max(sizes) <= BATCH_BYTES // 100_000 + 1


def test_texts_of_one_batch_that_are_scored_in_groups_keep_their_ids(spark):
    rows = spark.range(0, SCORED_TOKENS // 250, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b "), (F.col("id") % 3 + 199).cast("int")).alias("text"))
    found = score_texts(rows, F.col("doc_id") < 3)
    wrong = found.where(F.col("n_tokens") != 2 * (F.col("doc_id") % 3 + 199) + 1)
    assert (found.count(), wrong.count()) == (rows.count(), 0)
    spread = found.groupBy("n_tokens").agg((F.max("score") - F.min("score")).alias("apart")).agg(F.max("apart")).first()[0]
    assert spread < 0.01
