import corpus_pipeline
from icebed.llm.secrets import MARKER


def test_stages_act_and_keep_clean_documents(spark, table, folder_of, sf_small):
    source = spark.read.parquet(f"{sf_small}/documents.parquet")
    clean = source.where("doc_id IN (0, 1, 8, 11)").collect()
    other = [r.text for r in source.where("doc_id IN (3, 5)").collect()]
    passage = "Some twelve made up words that stand in the benchmark table and here"
    # Made up for the test: a copy, a leaked passage, a credential, and rows without text.
    planted = [(900, clean[0].text + " end", "en", "s", 1), (901, other[0] + " " + passage.upper(), "en", "s", 1),
               (902, other[1] + f' api_key = "{"9f3a7c21be" * 4}" end', "en", "s", 1),
               (903, None, None, None, None), (904, "", "en", "s", 0)]
    rows = table("doc_id long, text string, lang string, source string, n_chars long", [tuple(r) for r in clean] + planted)
    docs = rows.unionByName(source.where("doc_id BETWEEN 20 AND 120"))
    folder = folder_of(documents=docs, benchmark=table("item_id long, text string", [(1, passage), (2, "the"), (3, None)]))
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept.append({r.doc_id: r for r in docs.collect()})
    assert all({r.doc_id for r in clean} <= set(k) for k in kept)
    assert {900, 901, 902} <= set(kept[0]) and not {903, 904} & set(kept[0])
    assert 900 not in kept[1] and 901 in kept[1] and 901 not in kept[2] and 902 in kept[2]
    assert MARKER in kept[3][902].text and "9f3a7c21be" not in kept[3][902].text
    assert all(r.exact and r.pieces for r in kept[4].values())
    assert corpus_pipeline.run(spark, folder).count() == len(kept[4])
