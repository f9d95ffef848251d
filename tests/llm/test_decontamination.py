import hashlib
import random
import re

from icebed.llm.decontamination import benchmark_overlap
from icebed.sources.tables import read_table

# All texts in this file are made up for the tests.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def brute(documents, items):
    out = {}
    for doc, text in documents:
        w, hit, names = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(w) - n + 1 if n else 0):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(names), digest, bool(hit))
    return out


def check(spark, folder):
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").collect()]
    got = {r[0]: tuple(r[1:]) for r in benchmark_overlap(spark, folder).collect()}
    assert got == brute(docs, items)
    return got


def test_equals_brute_force_on_built_texts(spark, table, folder_of):
    rng = random.Random(3)
    vocabulary = ["Ärger", "a", "b2", "the", "of", "x", "é"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, line(n)) for i, n in enumerate([3, 9, 10, 11, 30, 30, 4])]
    items += [(7, items[4][1].upper()), (8, None), (9, "!!"), (10, "lone")]
    docs = [(i, line(40) + "," + rng.choice(items[:7])[1] + "; " + line(25)) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "..."), (103, "LONE"), (104, items[4][1]), (105, line(30000))]
    folder = folder_of(documents=table("doc_id long, text string, n_words int, hits string", [(*d, 1, "x") for d in docs]),
                       benchmark=table("item_id long, text string", items))
    got = check(spark, folder)
    assert got[103][1] == 1 and got[104][1] == 30 and got[100][:3] == (0, 0, 0)


def test_equals_brute_force_on_stored_tables(spark, sf_small, odd):
    for folder in (sf_small, odd):
        assert any(r[-1] for r in check(spark, folder).values())


def test_empty_tables(spark, table, folder_of):
    docs = table("doc_id long, text string", [(1, "some words")])
    items = table("item_id long, text string", [])
    assert [r.n_hit for r in benchmark_overlap(spark, folder_of(documents=docs, benchmark=items)).collect()] == [0]
    assert benchmark_overlap(spark, folder_of(documents=docs.limit(0), benchmark=items)).count() == 0
