import random

import pytest
from pyspark.sql import functions as F

from icebed.llm.language import fit_text_model, identify, page_languages

# Languages, texts and addresses in this file are made up for the tests.
WORDS = {"aa": ["glomar", "tessil", "orvand", "prolim"], "bb": ["uxqui", "kywaq", "ejuxy", "wyquk"]}


def text(lang, n, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def model(table):
    return fit_text_model(table("text string, lang string", [(text(lang, 60, i), lang) for lang in WORDS for i in range(20)] + [(None, "aa"), ("x", None)]))


def test_text_decides_and_odd_rows_are_not_accepted(table, model):
    rows = [(0, text("aa", 40)), (1, text("bb", 40)), (2, text("aa", 60_000)), (3, None), (4, ""), (5, "ab"), (6, text("aa", 40)), (7, "\x01\x02 9 8 7 " * 40)]
    docs = table("id long, text string, language string, n int", [(*r, "x", 1) for r in rows]).drop("language")
    got = {r.id: r for r in identify(docs, model).collect()}
    assert [got[i].language for i in (0, 1, 2)] == ["aa", "bb", "aa"] and all(got[i].accepted for i in (0, 1, 2))
    assert not any(got[i].accepted for i in (3, 4, 5)) and got[6].probability == got[0].probability


def test_host_and_declared_language_settle_short_texts(table, model):
    # The text of the last page speaks for both languages alike.
    even = "glomar uxqui"
    near = [(i, text("bb", 30, i), "h1.example.bb", "bb") for i in range(30)] + [(100 + i, text("aa", 30, i), "h2.example.aa", "aa") for i in range(30)]
    ask = lambda host, declared: identify(
        table("id long, text string, host string, declared string", [*near, (999, even, host, declared)]), model,
        host=F.col("host"), declared=F.col("declared")).where("id = 999").first()
    for host, declared, lang in (("h1.example.bb", "bb", "bb"), ("h2.example.aa", "aa", "aa"), ("h1.example.bb", None, "bb"), (None, "aa", "aa")):
        got = ask(host, declared)
        assert got.language == lang and got.probability > 0.5


def test_ties_go_to_the_first_name_and_no_model_accepts_nothing(table, model):
    same = {"zz": model["aa"], "cc": model["aa"]}
    docs = table("id long, text string", [(1, text("aa", 30))])
    assert identify(docs, same).first().language == "cc"
    none = identify(docs, {}).first()
    assert none.language is None and not none.accepted
    assert identify(docs.limit(0), model).count() == 0 and fit_text_model(table("text string, lang string", [])) == {}


def test_labelled_documents_are_told_apart(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.where(held_out & (F.length("text") > 200) & F.col("lang").isNotNull())
    got = identify(rows, fit_text_model(docs.where(~held_out))).agg(F.avg((F.col("lang") == F.col("language")).cast("int")), F.count("*")).first()
    assert got[1] > 10 and got[0] >= 0.95


def test_pages(spark, table, folder_of):
    page = lambda lang, i: f"<html lang='{lang}'><script>uxqui uxqui</script><article><p>{text(lang, 30, i)}</p></article></html>"
    pages = [(i, f"https://www.site{i % 3}.{lang}/p", page(lang, i)) for i, lang in enumerate(["aa", "bb"] * 10)] + [(50, None, None), (51, "", "<html>")]
    folder = folder_of(pages=table("page_id long, url string, html string", pages),
                       documents=table("doc_id long, text string, lang string", [(i, text(lang, 60, i), lang) for lang in WORDS for i in range(20)]))
    got = {r.page_id: r for r in page_languages(spark, folder).collect()}
    assert all(got[i].language == ["aa", "bb"][i % 2] and got[i].accepted for i in range(20))
    assert not got[50].accepted and not got[51].accepted
